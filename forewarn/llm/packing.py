"""Pack documents into fixed-length training sequences using first-fit decreasing bin packing.

    pieces = tokenize_and_split(docs)              # tokenize, splitting only documents longer than a sequence
    assigned = assign_pieces_to_sequences(pieces)  # assign each piece a sequence and offset
    batches = build_padded_sequences(assigned)     # build the token id arrays for training

Documents are hashed into groups of a few thousand, and each group is packed independently. This costs well under one
percent in padding and keeps group size independent of source size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from forewarn.llm.frames import broadcast_model, nest_row, release, text_or_empty
from forewarn.llm.tokens import Encoder, tokenizer_definition

_TOKEN_ID_DTYPE = "<u4"
_PIECES_PER_BATCH = 1024
_GROUP_SHIFT = 36


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. `tokenizer_path` is a `tokenizers` file on the machine that submits the job."""

    sequence_length: int = 1024
    end_id: int = 0
    pad_id: int = 0
    group_documents: int = 4096
    seed: int = 0
    tokenizer_path: str | None = None

    def tokenizer_definition(self) -> str:
        """Return the contents of the tokenizer file, by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`."""
        return tokenizer_definition(self.tokenizer_path)


class TournamentTree:
    """Tracks free space per bin. Each node stores the maximum of its subtree, so first fit takes O(log n) time."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def put(self, size: int) -> tuple[int, int]:
        """Insert an item into the first bin with enough free space; return the bin index and the item's offset."""
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"a piece of {size} ids does not fit a sequence of {self._capacity}"
            )
        if self._room[1] < size:
            self._double()
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        free_space = (
            [0] * (2 * self._leaves)
            + self._room[self._leaves :]
            + [self._capacity] * self._leaves
        )
        self._leaves *= 2
        for node in reversed(range(1, self._leaves)):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        self._room = free_space


def tokenize_and_split(
    docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each row, append the end token, and split the result into full-length pieces and a remainder.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `doc_tokens` and `ids`
    (little-endian uint32). A null or empty text yields only the end token. Duplicate rows yield duplicate pieces, as
    upsampling requires, and a null `doc_id` is passed through.
    """
    encoder = broadcast_model(docs.sparkSession, Encoder(config.tokenizer_definition()))
    texts = docs.select("doc_id", text_or_empty().alias("text"))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        end_token = np.array([config.end_id], _TOKEN_ID_DTYPE)
        for batch in batches:
            pieces = []
            for row_index, encoded in enumerate(encoder.value.encode(batch["text"])):
                ids = np.concatenate([encoded, end_token], dtype=_TOKEN_ID_DTYPE)
                for start in range(0, len(ids), config.sequence_length):
                    piece = ids[start : start + config.sequence_length]
                    pieces.append(
                        (row_index, start, len(piece), len(ids), piece.tobytes())
                    )
                if len(pieces) >= _PIECES_PER_BATCH or row_index == len(batch) - 1:
                    row_indices, *columns = map(pa.array, zip(*pieces, strict=True))
                    names = ["doc_id", "start", "length", "doc_tokens", "ids"]
                    yield pa.record_batch(
                        [batch["doc_id"].take(row_indices), *columns], names
                    )
                    pieces = []

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    num_docs: int | None = None,
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset`. Offsets are contiguous from 0; sequence ids are not.

    Requires `doc_id`, `start` and `length`. Pass `num_docs` if known, to avoid an extra pass to count the documents.
    The result depends on the seed, but not on how the input is partitioned.
    """
    if num_docs is None:
        num_docs = pieces.filter("start = 0").count()
    num_groups = max(1, round(num_docs / config.group_documents))
    piece_hash = xxhash64("doc_id", "start", "length", lit(config.seed))
    with_group = nest_row(
        pieces,
        group=pmod(piece_hash, lit(num_groups)),
        draw=piece_hash,
        length=col("length"),
    )
    longest_first = with_group.repartition("group").sortWithinPartitions(
        "group", desc("length"), "draw"
    )

    # Only `group` and `length` are sent to Python. The rest of each row, including its token ids, stays in the JVM.
    @arrow_udf("struct<sequence_id: long, offset: long>")
    def first_fit(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        current_group = bins = None
        for groups, lengths in batches:
            placements = np.empty((2, len(lengths)), np.int64)
            for row_index, (group, length) in enumerate(
                zip(groups.to_pylist(), lengths.to_pylist(), strict=True)
            ):
                if group != current_group:
                    current_group = group
                    bins = TournamentTree(config.sequence_length)
                bin_index, offset = bins.put(length)
                placements[:, row_index] = (group << _GROUP_SHIFT) + bin_index, offset
            yield pa.StructArray.from_arrays(
                list(placements), ["sequence_id", "offset"]
            )

    assigned = longest_first.withColumn(
        "place", first_fit.asNondeterministic()("group", "length")
    )
    return release(
        assigned, sequence_id=col("place.sequence_id"), offset=col("place.offset")
    )


def build_padded_sequences(
    assigned: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, padded `input_ids`, and the `doc_ids` and `offsets` of its pieces.

    Sequences are padded to the full length unless their length is already a power of two.
    """

    @arrow_udf("array<int>")
    def pad_sequences(encoded_sequences: pa.Array) -> pa.Array:
        sequences = []
        for encoded in encoded_sequences:
            ids = np.frombuffer(encoded.as_buffer(), _TOKEN_ID_DTYPE).astype(np.int32)
            pad_length = (
                0 if len(ids).bit_count() == 1 else config.sequence_length - len(ids)
            )
            sequences.append(
                np.append(ids, np.full(pad_length, config.pad_id, np.int32))
            )
        return pa.array(sequences, pa.list_(pa.int32()))

    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = assigned.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        pad_sequences(concatenated_ids).alias("input_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_documents(
    docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return the rows of `build_packing_plan` plus each piece's `ids`, ready for `build_padded_sequences`."""
    pieces = tokenize_and_split(docs, config)
    with_checksum = pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    return assign_pieces_to_sequences(with_checksum, config, docs.count())


def build_packing_plan(
    docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return each piece's placement, replacing its token ids with their CRC-32 so only narrow rows are shuffled."""
    pieces = tokenize_and_split(docs, config)
    with_checksum = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_pieces_to_sequences(with_checksum, config, docs.count())
