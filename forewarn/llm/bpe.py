"""Byte-level BPE encoding and decoding using a tokenization automaton.

The merges in a `tokenizers` file are compiled once into broadcast lookup tables whose size depends only on the
vocabulary. Each task splits its texts into words and runs each distinct word through the automaton. There is no
shuffle, so large sources or duplicate clusters cannot cause skew.
"""

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from forewarn.llm.frames import broadcast_model, nest_row, release, text_or_empty
from forewarn.llm.presplit import WordSplitter
from forewarn.llm.token_automaton import Merge, TokenAutomaton, emit_labels
from forewarn.llm.tokens import is_byte_level, token_to_bytes, tokenizer_definition
from forewarn.llm.utf8 import shards

_SHARD_BYTES = 4 << 20
_DECODED_AT_ONCE = 256


class BytePairCodec:
    """Compiled lookup tables for a byte-level BPE tokenizer. Truncation and padding settings are ignored."""

    def __init__(self, definition: dict):
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        has_options = any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        if not is_byte_level(definition) or model.get("ignore_merges") or has_options:
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        vocab = model["vocab"]
        added_ids = {token["content"]: token["id"] for token in added_tokens}
        labels = {
            token_id: token_to_bytes(token)
            for token, token_id in vocab.items()
            if token not in added_ids
        }
        byte_ids = [token_id for token_id, label in labels.items() if len(label) == 1]
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary must have a token for each byte")
        labels |= {
            token_id: content.encode() for content, token_id in added_ids.items()
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            Merge(vocab[left], vocab[right], vocab[left + right])
            for left, right in merge_pairs
        ]

        self.automaton = TokenAutomaton(
            [labels.get(i, b"") for i in range(max(labels) + 1)], merges, byte_ids
        )
        self._splitter = WordSplitter(added_ids)
        self._added_words = pa.array(list(added_ids), pa.string())
        self._added_paths = pa.array(
            [[token_id] for token_id in added_ids.values()], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text. Texts must be non-null."""
        words, text_offsets = self._splitter.split(texts)
        dict_encoded = words.dictionary_encode()
        distinct_word_tokens = self.automaton.encode(dict_encoded.dictionary)
        added_indices = pc.index_in(dict_encoded.dictionary, self._added_words)
        if added_indices.null_count < len(added_indices):
            distinct_word_tokens = pc.coalesce(
                self._added_paths.take(added_indices), distinct_word_tokens
            )
        word_tokens = distinct_word_tokens.take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(text_offsets), word_tokens.values
        )


def load_codec(tokenizer_path: str | None = None) -> BytePairCodec:
    """Load and compile a tokenizer file, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
    return _compile_codec(tokenizer_definition(tokenizer_path))


@lru_cache(maxsize=1)
def _compile_codec(definition: str) -> BytePairCodec:
    return BytePairCodec(json.loads(definition))


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each document's full text, returning `doc_id` and token `ids`.

    Special tokens are not inserted, but any that appear in the text are encoded as their IDs. Null or empty text
    yields an empty list. Runtime is linear in text length, even for a single very long word. Duplicate rows and null
    `doc_id` values are preserved, other columns are ignored, and empty input produces empty output.
    """
    codec_broadcast = broadcast_model(docs.sparkSession, codec)
    texts = docs.select("doc_id", text_or_empty().alias("text"))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, _SHARD_BYTES):
            yield pa.record_batch(
                [shard["doc_id"], codec_broadcast.value.encode(shard["text"])],
                ["doc_id", "ids"],
            )

    return texts.mapInArrow(
        encode_batches,
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `ids` into a `text` column, including special tokens. All rows and other columns are preserved.

    The IDs need not come from the encoder. A null list decodes to an empty string, and null or unknown IDs are
    skipped. Invalid UTF-8, such as from a list truncated mid-character, is replaced with U+FFFD.
    """
    labels_broadcast = broadcast_model(encoded_df.sparkSession, codec.automaton.labels)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        chunks = (
            ids.slice(start, _DECODED_AT_ONCE)
            for start in range(0, max(len(ids), 1), _DECODED_AT_ONCE)
        )
        return pa.concat_arrays(
            [
                _decode_utf8(emit_labels(labels_broadcast.value, chunk))
                for chunk in chunks
            ]
        )

    return release(nest_row(encoded_df, text=decode_ids("ids")), text=col("text"))


def _decode_utf8(byte_strings: pa.Array) -> pa.Array:
    try:
        return byte_strings.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in byte_strings.to_pylist()],
            pa.string(),
        )
