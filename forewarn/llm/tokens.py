"""Batch-encode texts to token ids using a `tokenizers` vocabulary."""

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from forewarn.llm.utf8 import bytes_and_offsets, split_at_offsets
from forewarn.llm.words import iter_chunk_slices

# The pre-tokenization regex that byte-level BPE applies before merging bytes.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Mask of the bytes that can start a word. Excludes the leading bytes of UTF-8 whitespace and of added tokens.
_WORD_START_BYTES = ~np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, ord("<")]
)
# Byte-level vocabularies represent non-printable bytes as characters starting at U+0100.
_REMAPPED_BYTES = dict(
    enumerate(
        (
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ),
        0x100,
    )
)
_CHUNKS_PER_CALL = 128
_MAX_RUN_CHARACTERS = 4096


def _find_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the spaces that precede a word."""
    is_chunk_start = np.zeros(len(data), bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_chunk_start[space_positions] = _WORD_START_BYTES[data[space_positions + 1]]
    return is_chunk_start


def tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text(encoding="utf-8")


def is_byte_level(definition: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, applying only standard pre-tokenization and merges."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary entry to its raw bytes."""
    return token.translate(_REMAPPED_BYTES).encode("latin-1")


def _get_byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks, or return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if not is_byte_level(definition) or not all(
        re.fullmatch(r"<\S+", t["content"]) and not t["rstrip"] for t in added_tokens
    ):
        return None
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != list(range(256, 256 + len(merged_ids))):
        return None
    return {
        token_to_bytes(token): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merged_ids)
    }


class Encoder:
    """Encodes whole texts without adding special tokens.

    A byte-level BPE tokenizer always starts a new token at the space before a word. For such tokenizers, texts are
    split into chunks at those spaces and deduplicated per batch, so each distinct chunk is encoded once, mostly by
    `tiktoken`. This produces the same ids several times faster.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._merger = None
        if ranks := _get_byte_ranks(config):
            self._merger = tiktoken.Encoding(
                "chunks",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            ranks = ranks | {
                content.encode(): token_id for content, token_id in self._added.items()
            }
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Texts must not be null."""
        return (
            self._encode_chunks(texts)
            if self._merger
            else (self._encode_whole(text.as_py()) for text in texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """Load the tokenizer lazily, since it uses a lot of memory and not every task needs it."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_whole(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _encode_run(self, run: str) -> np.ndarray:
        """Encode with `tiktoken`, falling back to `tokenizers` for added tokens or very long runs, which it can't handle."""
        if len(run) > _MAX_RUN_CHARACTERS or any(
            content in run for content in self._added
        ):
            return self._encode_whole(run)
        return np.array(self._merger.encode_ordinary(run), np.uint32)

    def _encode_chunks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        chunks, bounds_per_slice = [], []
        for text_slice in iter_chunk_slices(texts):
            data, offsets = bytes_and_offsets(texts[text_slice])
            is_chunk_start = _find_chunk_starts(data)
            is_chunk_start[offsets[offsets < len(data)]] = True
            starts = np.flatnonzero(is_chunk_start)
            chunks.append(split_at_offsets(data, starts))
            bounds_per_slice.append(np.searchsorted(starts, offsets))
        dict_encoded = (
            pa.chunked_array(chunks, pa.string()).dictionary_encode().combine_chunks()
        )
        distinct_chunk_ids = self._encode_distinct(dict_encoded.dictionary)
        chunk_offset = 0
        for bounds in bounds_per_slice:
            ids = distinct_chunk_ids.take(
                dict_encoded.indices.slice(chunk_offset, bounds[-1])
            )
            chunk_offset += bounds[-1]
            yield from np.split(
                ids.values.to_numpy(), ids.offsets.to_numpy()[bounds[1:-1]]
            )

    def _encode_distinct(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each run of chunks in one call, then split the ids back into chunks using token byte lengths."""
        data, offsets = bytes_and_offsets(chunks)
        continues_run = _find_chunk_starts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        continues_run[::_CHUNKS_PER_CALL] = False
        runs = split_at_offsets(data, offsets[:-1][~continues_run])
        ids = np.concatenate(
            [np.empty(0, np.uint32), *map(self._encode_run, runs.to_pylist())]
        )
        bounds = np.searchsorted(
            np.cumsum(self._token_bytes[ids], dtype=np.int32), offsets, side="right"
        )
        return pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
