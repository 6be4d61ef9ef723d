"""NumPy byte-level helpers for vectorized splitting of Arrow strings inside a Spark task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROW_OVERHEAD_BYTES = 64


def bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and its start offsets followed by the total length."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(
    data: np.ndarray, starts: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Split `data` into an Arrow array at the given ascending start offsets."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(
        data_type, len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def find_byte_runs(
    data: np.ndarray, offsets: np.ndarray, allowed: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the maximal runs of allowed bytes within each text, dictionary-encoded, and their start offsets."""
    in_run = allowed[data]
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_run[1:] & in_run[:-1]
    is_continuation[offsets] = False
    is_start = in_run & ~is_continuation[:-1]
    return split_at_offsets(
        data[in_run], np.flatnonzero(is_start[in_run])
    ).dictionary_encode(), np.flatnonzero(is_start)


def shards(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows to about `target_bytes` of `text` per batch, regardless of Spark's batch size."""
    buffered, remaining = [], target_bytes
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES,
            dtype=np.int64,
        )
        while (last := int(np.searchsorted(ends, remaining))) < len(ends):
            yield pa.concat_batches([*buffered, batch[: last + 1]])
            buffered = []
            remaining = target_bytes
            batch = batch[last + 1 :]
            ends = ends[last + 1 :] - ends[last]
        if len(batch):
            buffered.append(pa.concat_batches([batch]))
            remaining -= ends[-1]
    if buffered:
        yield pa.concat_batches(buffered)
