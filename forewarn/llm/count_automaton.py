"""Weighted acyclic automata that map label sequences to counts, stored as NumPy arrays within a task.

Paths with a common prefix share arcs, and an arc's weight is the count of the path that ends with it. Paths are
ordered lexicographically by label, so all paths with a common prefix form one contiguous *prefix range*. The string
form of a path is its labels joined by spaces.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forewarn.llm.utf8 import bytes_and_offsets, split_at_offsets

# Schema of an automaton serialized to one row: the label, depth and weight of each arc, in path order.
PACKED_SCHEMA = "labels binary, depths binary, weights binary"


class Level(NamedTuple):
    """The arcs at one depth, sorted by source state and label. Arc `i` leads to state `i` of the next depth."""

    sources: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def dictionary_encode_sorted(words: pa.DictionaryArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted dictionary of distinct words and each word's index into it."""
    order = pc.array_sort_indices(words.dictionary)
    ranks = np.empty(len(order), np.int32)
    ranks[order.to_numpy()] = np.arange(len(order))
    return words.dictionary.take(order), ranks[words.indices.to_numpy()]


@dataclass(frozen=True)
class CountAutomaton:
    """A weighted trie of path counts.

    Labels are indices into the sorted `alphabet`. All arcs of the first level leave the start state, 0.
    """

    alphabet: pa.Array
    levels: tuple[Level, ...]

    @classmethod
    def from_sorted(cls, alphabet: pa.Array, columns: Iterator[np.ndarray]) -> Self:
        """Count sorted paths and all their prefixes. Each column holds one label per path, or -1 past its end.

        Because the input is sorted, a path's longest common prefix with any earlier path is shared with its
        predecessor. The path increments the arcs of that prefix and adds new arcs from the first mismatch on.
        """
        levels, differs, states = [], False, 0
        for labels in columns:
            differs = differs | (np.diff(labels, prepend=-2) != 0)
            adds_arc = differs & (labels >= 0)
            sources = np.broadcast_to(states, len(labels))[adds_arc]
            states = np.cumsum(adds_arc, dtype=np.int32) - 1
            levels.append(
                Level(sources, labels[adds_arc], np.bincount(states[labels >= 0]))
            )
        return cls(alphabet, tuple(levels))

    @classmethod
    def union_of(cls, packed: pa.RecordBatch) -> Self:
        """Return the deterministic union of packed automata, summing the weights of identical paths."""
        data, _ = bytes_and_offsets(packed["labels"])
        ends = np.flatnonzero(data == ord(" "))
        words = split_at_offsets(
            data[data != ord(" ")], np.append(0, ends - np.arange(len(ends)))[:-1]
        )
        alphabet, labels = dictionary_encode_sorted(words.dictionary_encode())
        depths = bytes_and_offsets(packed["depths"])[0]
        weights = _decode_varints(bytes_and_offsets(packed["weights"])[0])

        levels = []
        parent_arcs = np.array([-1])
        states = np.zeros(1, np.int64)
        while len(arcs := np.flatnonzero(depths == len(levels))):
            keys = (
                states[np.searchsorted(parent_arcs, arcs) - 1] * len(alphabet)
                + labels[arcs]
            )
            (keys, states), parent_arcs = np.unique(keys, return_inverse=True), arcs
            sums = np.zeros(len(keys), np.int64)
            np.add.at(sums, states, weights[arcs])
            levels.append(
                Level(
                    *(part.astype(np.int32) for part in np.divmod(keys, len(alphabet))),
                    sums,
                )
            )
        return cls(alphabet, tuple(levels))

    def pruned(self, min_weight: int) -> Self:
        """Return an automaton with only the paths of at least `min_weight` and the arcs that lead to them."""
        keep_masks = [level.weights >= min_weight for level in self.levels]
        for depth in reversed(range(1, len(keep_masks))):
            keep_masks[depth - 1][self.levels[depth].sources[keep_masks[depth]]] = True
        levels, new_state_ids = [], np.zeros(1, np.int32)
        for level, mask in zip(self.levels, keep_masks, strict=True):
            levels.append(
                Level(
                    new_state_ids[level.sources[mask]],
                    level.labels[mask],
                    level.weights[mask],
                )
            )
            new_state_ids = np.cumsum(mask, dtype=np.int32) - 1
        return type(self)(self.alphabet, tuple(levels))

    def paths(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the paths and their weights, one depth at a time."""
        paths = None
        for level in self.levels:
            words = self.alphabet.take(level.labels)
            paths = (
                words
                if paths is None
                else pc.binary_join_element_wise(paths.take(level.sources), words, " ")
            )
            yield paths, level.weights

    def compose(self, paths: pa.Array) -> np.ndarray:
        """Compose each path, as a linear acceptor, with the automaton and return its weight, or 0 if not accepted."""
        return self._walk(paths)[0]

    def pack(self, boundaries: pa.Array) -> pa.RecordBatch:
        """Serialize to one row per non-empty `prefix_range`, where range `r` starts at `boundaries[r - 1]`.

        A range that starts below the first level also includes the ancestors of its first arc, with zero weight.
        """
        positions = self._places()
        num_arcs = sum(map(len, positions))
        labels = np.empty(num_arcs, np.int32)
        depths = np.empty(num_arcs, np.uint8)
        weights = np.empty(num_arcs, np.int64)
        for depth, (indices, level) in enumerate(
            zip(positions, self.levels, strict=True)
        ):
            labels[indices], depths[indices], weights[indices] = (
                level.labels,
                depth,
                level.weights,
            )

        first_arcs = np.append(0, self._walk(boundaries)[1])
        range_ids = np.flatnonzero(np.diff(first_arcs, append=num_arcs))
        first_arcs = first_arcs[range_ids]
        ancestors = np.zeros((len(first_arcs), len(positions)), np.int64)
        for depth, indices in enumerate(positions):
            ancestors[:, depth] = np.append(0, indices)[
                np.searchsorted(indices, first_arcs)
            ]
        prefix_lens = depths[first_arcs].astype(np.int64)
        ancestors = ancestors[np.arange(len(positions)) < prefix_lens[:, None]]
        insert_at = np.repeat(first_arcs, prefix_lens)
        starts = first_arcs + np.cumsum(prefix_lens) - prefix_lens

        terminated = pc.binary_join_element_wise(self.alphabet, "", " ")
        text, text_offsets = bytes_and_offsets(
            terminated.take(np.insert(labels, insert_at, labels[ancestors]))
        )
        varints, varint_offsets = _encode_varints(np.insert(weights, insert_at, 0))
        buffers = [
            (text, text_offsets[starts]),
            (np.insert(depths, insert_at, depths[ancestors]), starts),
            (varints, varint_offsets[starts]),
        ]
        columns = [
            range_ids.astype(np.int32),
            *(split_at_offsets(*buffer, pa.binary()) for buffer in buffers),
        ]
        return pa.record_batch(columns, ["prefix_range", "labels", "depths", "weights"])

    def _places(self) -> list[np.ndarray]:
        """Return each arc's preorder index: the number of paths that sort before the path ending with that arc."""
        subtree_sizes = [np.ones(len(level.labels), np.int64) for level in self.levels]
        for depth in reversed(range(1, len(subtree_sizes))):
            np.add.at(
                subtree_sizes[depth - 1],
                self.levels[depth].sources,
                subtree_sizes[depth],
            )
        positions, offsets = [], np.zeros(1, np.int64)
        for level, sizes in zip(self.levels, subtree_sizes, strict=True):
            positions.append(offsets[level.sources] + np.cumsum(sizes) - sizes)
            offsets = offsets[level.sources] + np.arange(1, len(sizes) + 1)
        return positions

    def _walk(self, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's weight and the number of the automaton's paths that sort before it."""
        word_lists = pc.split_pattern(paths, " ")
        lengths = word_lists.value_lengths().to_numpy()
        words = word_lists.flatten()
        labels = np.searchsorted(
            self.alphabet.to_numpy(zero_copy_only=False),
            words.to_numpy(zero_copy_only=False),
        )
        in_alphabet = pc.is_in(words, self.alphabet).to_numpy(zero_copy_only=False)

        weights, ranks, states = np.zeros((3, len(paths)), np.int64)
        active = np.ones(len(paths), bool)
        for depth, level in enumerate(self.levels):
            active &= depth < lengths
            word_idx = np.cumsum(lengths) - lengths + depth * active
            keys = np.append(
                level.sources.astype(np.int64) * len(self.alphabet) + level.labels,
                np.iinfo(np.int64).max,
            )
            search_keys = states * len(self.alphabet) + labels[word_idx] * active
            states = np.searchsorted(keys, search_keys)
            active &= in_alphabet[word_idx] & (keys[states] == search_keys)
            accepted = active & (lengths == depth + 1)
            weights[accepted] = level.weights[states[accepted]]
            ranks += states + (active & ~accepted)
        return weights, ranks


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as varints and return the bytes and each value's offset.

    Each byte holds seven data bits and a continuation bit, which saves space because most counts are 1.
    """
    sizes = np.ones(len(values), np.int8)
    for size in range(1, (int(values.max(initial=1)).bit_length() + 6) // 7):
        sizes += values >> 7 * size > 0
    offsets = np.cumsum(sizes, dtype=np.int32) - sizes
    data = np.empty(sizes.sum(), np.uint8)
    positions = offsets
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def _decode_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data <= 0x7F)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(pending):
        has_more = data[positions - 1] > 0x7F
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
    return values
