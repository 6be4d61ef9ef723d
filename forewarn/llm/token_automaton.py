"""Compile BPE merges into a deterministic finite automaton (Berglund, Martens and van der Merwe, 2024).

The automaton reads tokens and accepts exactly the token sequences that the merges produce. It starts as a single state
with a self-loop for every byte. Each merge `left + right` then applies a gadget that makes two changes:

* wherever a path reads `left` and then `right`, an arc for the merged token is added that leads to the same state;
* the arcs of `left` are redirected to a copy of their target state that has no arc for `right`.

Every string is then the concatenated labels of exactly one path, and that path is its encoding.

All arcs of a token share one target state, and each state is missing only a few arcs, so the transition table stores
one target per token plus each state's gaps (ranges of missing arcs). A merged token has arcs exactly where its left
part had them. Columns are therefore assigned so that a token is contiguous with all tokens that later extend it, which
lets a gadget remove a single range.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from forewarn.llm.utf8 import bytes_and_offsets, split_at_offsets

START_STATE = 0

# Words are processed in vectorized lockstep, one byte per step. The few longer than this are cheaper to process singly.
_LOCKSTEP_BYTES = 64


class Merge(NamedTuple):
    """A BPE merge rule: the ids of two adjacent tokens and of the resulting token."""

    left: int
    right: int
    merged: int


class TokenAutomaton:
    """The automaton for `merges`, given in priority order. `labels` holds the bytes of each token id."""

    def __init__(
        self, labels: Sequence[bytes], merges: Sequence[Merge], byte_ids: Sequence[int]
    ):
        columns, gaps_by_token = _apply_gadgets(len(labels), merges, byte_ids)
        states = {id(gaps): gaps for gaps in gaps_by_token.values()}
        state_ids = {
            key: state_id for state_id, key in enumerate(states, START_STATE + 1)
        }
        row_width = max(columns) + 2
        index_dtype = np.min_scalar_type((len(states) + 1) * row_width)

        self.labels = pa.array(labels, pa.binary())
        self.state_count = len(states) + 1
        self._lengths = np.array(list(map(len, labels)), np.int32)
        self._columns = np.array(columns, index_dtype)
        self._has_arcs = np.isin(np.arange(len(labels)), list(gaps_by_token))
        # The table is indexed in row-major order. A state is stored as its row offset, and a gap as a pair of indices.
        self._targets = np.zeros(len(labels), index_dtype)
        self._targets[list(gaps_by_token)] = [
            state_ids[id(gaps)] * row_width for gaps in gaps_by_token.values()
        ]
        self._gaps = np.concatenate(
            [
                np.array(gaps, index_dtype) + state_ids[key] * row_width
                for key, gaps in states.items()
            ]
        )
        self._endings = _SuffixTrie(
            {token: labels[token] for token in gaps_by_token}, len(labels)
        )

    def accepts(self, ids: Sequence[int]) -> bool:
        """Return whether `ids` is the canonical encoding of the word it decodes to."""
        ids = np.asarray(ids, np.intp)
        return bool(
            self._has_arcs[ids].all()
            and self._has_arc(self._targets[ids[:-1]], ids[1:]).all()
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids along each word's path.

        Every prefix of a word also has a unique path. Of the tokens that end at a given byte, exactly one therefore
        has an arc from the state reached by the prefix before that token. A forward pass finds this last token for
        each byte, and the path is then recovered by backtracking from the end of the word.
        """
        data, offsets = bytes_and_offsets(words)
        starts, sizes = offsets[:-1], np.diff(offsets)
        last_tokens = self._endings.longest(data, offsets)
        on_path = np.zeros(len(data), bool)
        is_short = (sizes > 0) & (sizes <= _LOCKSTEP_BYTES)
        self._walk_together(starts[is_short], sizes[is_short], last_tokens, on_path)
        for word_index in np.flatnonzero(sizes > _LOCKSTEP_BYTES):
            word_slice = slice(offsets[word_index], offsets[word_index + 1])
            self._walk_alone(last_tokens[word_slice].data, on_path[word_slice].data)
        token_ends = np.flatnonzero(on_path)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets).astype(np.int32),
            last_tokens[token_ends],
        )

    def _has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(self._gaps, states + self._columns[tokens], "right") % 2
            == 0
        )

    def _walk_together(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        last_tokens: np.ndarray,
        on_path: np.ndarray,
    ) -> None:
        for depth in range(1, sizes.max(initial=0)):
            positions = starts[sizes > depth] + depth
            positions = positions[self._lengths[last_tokens[positions]] <= depth]
            while len(positions):
                tokens = last_tokens[positions]
                rejected = ~self._has_arc(
                    self._targets[last_tokens[positions - self._lengths[tokens]]],
                    tokens,
                )
                positions = positions[rejected]
                last_tokens[positions] = self._endings.shorter[tokens[rejected]]
        positions = starts + sizes - 1
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[last_tokens[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )

    def _walk_alone(self, last_tokens: memoryview, on_path: memoryview) -> None:
        lengths = self._lengths.data
        targets = self._targets.data
        columns = self._columns.data
        gaps = self._gaps.data
        suffix_links = self._endings.shorter.data
        for position, token in enumerate(last_tokens):
            if lengths[token] <= position:
                while (
                    bisect_right(
                        gaps,
                        targets[last_tokens[position - lengths[token]]]
                        + columns[token],
                    )
                    % 2
                ):
                    token = suffix_links[token]
                last_tokens[position] = token
        position = len(last_tokens) - 1
        while position >= 0:
            on_path[position] = True
            position -= lengths[last_tokens[position]]


def emit_labels(labels: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    """Decode each list of token ids to bytes. Null lists are treated as empty, and ids without a label are skipped."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = bytes_and_offsets(
        labels.take(pa.array(ids, mask=(ids < 0) | (ids >= len(labels))))
    )
    counts = id_lists.value_lengths().fill_null(0).to_numpy()
    return split_at_offsets(data, offsets[np.cumsum(counts) - counts], pa.binary())


def _apply_gadgets(
    count: int, merges: Sequence[Merge], byte_ids: Sequence[int]
) -> tuple[list[int], dict[int, array]]:
    """Return each token's column and, for each token that has arcs, the sorted gap bounds of its target state."""
    range_sizes = [1] * count
    for left, _, merged in reversed(merges):
        range_sizes[left] += range_sizes[merged]
    # A token takes the last column of its range. Columns from `next_free` on are reserved for tokens that extend it.
    next_free = [0] * count
    columns = [0] * count
    allocated = 0
    for token in byte_ids:
        next_free[token], allocated = allocated, allocated + range_sizes[token]
        columns[token] = allocated - 1

    gaps_by_token = dict.fromkeys(byte_ids, array("I"))
    forward_refs = set()
    for left, right, merged in merges:
        if left not in gaps_by_token or right not in gaps_by_token:
            forward_refs.update(
                part for part in (left, right) if part not in gaps_by_token
            )
            continue
        gaps = gaps_by_token[left]
        if bisect_right(gaps, columns[right]) % 2:
            continue
        if merged in forward_refs:
            raise ValueError(
                f"token {merged} takes part in a merge before the merge that makes it"
            )
        gaps_by_token[merged] = gaps_by_token[right]
        gaps_by_token[left] = _insert_gap(gaps, next_free[right], columns[right] + 1)
        next_free[merged] = next_free[left]
        next_free[left] += range_sizes[merged]
        columns[merged] = next_free[left] - 1
    return columns, gaps_by_token


def _insert_gap(bounds: array, start: int, end: int) -> array:
    start_index = bisect_left(bounds, start)
    end_index = bisect_right(bounds, end)
    new_bounds = [
        bound
        for bound, index in ((start, start_index), (end, end_index))
        if index % 2 == 0
    ]
    return bounds[:start_index] + array("I", new_bounds) + bounds[end_index:]


class _SuffixTrie:
    """A trie of reversed labels for suffix matching. `shorter` links each token to its longest proper suffix token."""

    def __init__(self, labels: dict[int, bytes], count: int):
        arcs, token_by_node = {}, {}
        self.shorter = np.full(count, -1, np.int32)
        for token, label in sorted(labels.items(), key=lambda item: len(item[1])):
            node, suffix_token = 0, -1
            for byte in reversed(label):
                suffix_token = token_by_node.get(node, suffix_token)
                node = arcs.setdefault(node << 8 | byte, len(arcs) + 1)
            token_by_node[node], self.shorter[token] = token, suffix_token
        self._arcs = pd.Index(list(arcs))
        self._tokens = np.full(len(arcs) + 1, -1, np.int32)
        self._tokens[list(token_by_node)] = list(token_by_node.values())

    def longest(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each byte, return the longest token that ends there and starts within the same word."""
        longest_tokens = np.empty(len(data), np.int32)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[offsets] = True
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(positions):
            nodes = self._arcs.get_indexer(nodes << 8 | data[positions - depth]) + 1
            tokens = self._tokens[nodes]
            matched = np.flatnonzero(tokens >= 0)
            longest_tokens[positions[matched]] = tokens[matched]
            active = np.flatnonzero((nodes > 0) & ~is_word_start[positions - depth])
            positions = positions[active]
            nodes = nodes[active]
            depth = depth + 1
        return longest_tokens
