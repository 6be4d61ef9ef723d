"""Words and shingles as 64-bit hashes, computed in NumPy for many texts at once inside a task."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_CHUNK_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 64
_HASH_BASE = 0x9E3779B97F4A7C15


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into stretches of whole texts that are small enough to work on in the processor's cache.

    A longer text is a stretch of its own.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    numbers = (np.cumsum(sizes, dtype=np.int64) - sizes) // TEXT_CHUNK_BYTES
    starts = np.flatnonzero(
        np.diff(numbers, prepend=-1) | (sizes > TEXT_CHUNK_BYTES)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges `start, ..., start + count - 1`, one after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def _powers(base: int, count: int) -> np.ndarray:
    low = np.cumprod(np.full(512, base, np.uint64))
    return np.outer(np.cumprod(np.full(count // 512 + 1, low[-1])), low).ravel()[:count]


class RollingHash:
    """Polynomial hashes of any stretches of a sequence, each in constant time."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _powers(_HASH_BASE, len(symbols)), out=self._sums[1:])
        self._shifts = _powers(pow(_HASH_BASE, -1, 1 << 64), len(symbols) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per stretch; equal stretches get equal hashes wherever they lie."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


class Words:
    """The lower-cased words of some texts: the longest runs of characters that `in_word` accepts.

    The texts are laid end to end with every other character turned into a space, so a space stands before and after
    each word. Word `i` covers `starts[i]:ends[i]` there, and text `t` holds the words `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array, in_word: Callable[[str], bool]):
        lowered = pc.utf8_lower(texts.fill_null("")).to_pylist()
        self._joined = " ".join(["", *lowered, ""])
        codes = np.frombuffer(self._joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        accepted = np.zeros(codes.max() + 1, bool)
        accepted[codes] = True
        present = np.flatnonzero(accepted)
        accepted[present] = [in_word(chr(code)) for code in present.tolist()]
        inside = accepted[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in lowered)])
        )
        self.characters = RollingHash(
            ((codes - ord(" ")) * inside + ord(" ")).view(np.uint64)
        )
        self.hashes = self.characters.of(self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def spellings(self, chosen: np.ndarray) -> list[str]:
        """The lower-cased characters of some words."""
        return [
            self._joined[part]
            for part in map(
                slice, self.starts[chosen].tolist(), self.ends[chosen].tolist()
            )
        ]


def iter_word_chunks(slab: pa.Array, in_word: Callable[[str], bool]) -> Iterator[Words]:
    """The words of a slab. A lone text comes in parts that end at white space, so the working arrays stay small."""
    if len(slab) > 1:
        yield Words(slab, in_word)
        return
    for part in re.finditer(
        rf"(?s).{{1,{TEXT_CHUNK_BYTES}}}\S*", slab[0].as_py() or " "
    ):
        yield Words(pa.array([part[0]]), in_word)


def hash_words(slab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The `hashes` and `bounds` of a slab's words, split at white space."""
    parts = iter_word_chunks(slab, lambda character: not character.isspace())
    hashes, bounds = zip(
        *((words.hashes, words.bounds) for words in parts), strict=True
    )
    return np.concatenate(hashes), sum(bounds)


def iter_shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the hashes of all its runs of `width` words. A text with fewer words, or none, is one shingle."""
    for slab in iter_chunk_slices(texts):
        words, bounds = hash_words(texts[slab])
        lengths = np.diff(bounds)
        counts = np.maximum(lengths - width + 1, 1)
        starts = concat_ranges(bounds[:-1], counts)
        hashes = RollingHash(words).of(
            starts, starts + np.repeat(np.minimum(lengths, width), counts)
        )
        yield from np.split(hashes, np.cumsum(counts)[:-1])
