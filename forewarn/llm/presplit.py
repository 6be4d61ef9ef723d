"""Pre-tokenization for byte-level BPE: split texts into the words within which merges are applied.

A word is an English contraction suffix; a run of letters, digits or symbols with an optional leading space; or a run
of whitespace. Splitting is vectorized over the bytes of a whole batch of texts.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from forewarn.llm.utf8 import bytes_and_offsets, split_at_offsets

_LETTER, _DIGIT, _SIGN, _BLANK = range(4)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}

# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class WordSplitter:
    """Splits texts into words. Each `reserved` token is always a single word, with the longest match preferred."""

    def __init__(self, reserved: Collection[str]):
        longest_first = sorted(reserved, key=len, reverse=True)
        self._reserved = (
            re.compile("|".join(map(re.escape, longest_first)).encode())
            if reserved
            else None
        )
        self._known_kinds: dict[str, int] = {}

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words, and each text's offset into it followed by the total word count."""
        data, offsets = bytes_and_offsets(texts)
        reserved_spans = self._reserved_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(reserved_spans, np.intp)] = True
        is_word_start = self._word_starts(data, is_boundary)
        for start, end in reserved_spans:
            is_word_start[start + 1 : end] = False
        starts = np.flatnonzero(is_word_start[:-1])
        return split_at_offsets(data, starts), np.searchsorted(starts, offsets)

    def _reserved_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._reserved or not self._reserved.search(data.data):
            return []
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        return [
            match.span()
            for start, end in text_spans
            for match in self._reserved.finditer(data.data, start, end)
        ]

    def _word_starts(self, data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of the first byte of each word. No rule crosses a text or reserved-token boundary."""
        char_classes = self._kinds(data)
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split the last whitespace character before a word off its run. If it is a space, attach it to that word.
        last_whitespace = np.flatnonzero(
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~is_boundary[1:-1]
        )
        is_word_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation_byte
        is_word_start[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, byte in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + step]]
                matches = matches[data[matches + step] == byte]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_word_start

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.array(
            [self._kind(chr(code)) for code in range(0x80)], np.uint8
        )[data & 0x7F]
        non_ascii = np.flatnonzero(data >= 0x80)
        lead_offsets = np.flatnonzero(data[non_ascii] >= 0xC0)
        characters = split_at_offsets(data[non_ascii], lead_offsets).dictionary_encode()
        class_lookup = np.array(
            list(map(self._kind, characters.dictionary.to_pylist())), np.uint8
        )
        char_classes[non_ascii] = np.repeat(
            class_lookup[characters.indices.to_numpy()],
            np.diff(lead_offsets, append=len(non_ascii)),
        )
        return char_classes

    def _kind(self, character: str) -> int:
        """Classify a character via `tokenizers` and cache it, since Unicode versions disagree on what is a letter."""
        if character not in self._known_kinds:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            matching_classes = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + character)) == 1
            )
            self._known_kinds[character] = next(matching_classes, _BLANK)
        return self._known_kinds[character]
