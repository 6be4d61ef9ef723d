"""Near-duplicate removal by weighted MinHash: consistent weighted sampling over TF-IDF shingles.

Boilerplate that is common across the corpus gets a low weight, so it has little effect on whether documents match.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by

from forewarn.llm.frames import nest_row, release, stored, text_or_empty
from forewarn.llm.linking import SimilarityConfig, copy_classes, cluster_duplicates
from forewarn.llm.selection import DocumentSelector
from forewarn.llm.words import concat_ranges, iter_shingle_hashes

# Added to every shingle's relative document frequency. Without smoothing, the more near-duplicates a text had, the
# less its shared shingles would weigh relative to the edited ones, until the duplicates no longer matched.
IDF_SMOOTHING = 0.02

_NUM_COUNTERS = 1 << 20
_COUNTER_SHARDS = 256
_DRAW_BITS = 12
_CHUNK_SHINGLES = 384


class WeightedMinHash:
    """Estimates weighted Jaccard similarity using Ioffe's improved consistent weighted sampling (2010).

    A shingle that occurs `tf` times has weight `(1 + ln tf) * idf`. Its three random variates per sample come from
    precomputed tables, indexed by separate bits of its hash, so they are the same in every document.
    """

    def __init__(self, idf: np.ndarray, likeness: SimilarityConfig):
        rng = np.random.default_rng(likeness.seed)
        shape = (1 << _DRAW_BITS, likeness.bands * likeness.band_size)
        tables = (
            rng.gamma(2, size=shape),
            np.log(rng.gamma(2, size=shape)),
            rng.random(shape),
        )
        self._draws = [table.astype(np.float32) for table in tables]
        self._idf = idf.astype(np.float32)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        ids, counts = np.unique(hashes, return_counts=True)
        log_weights = np.log(
            (1 + np.log(counts, dtype=np.float32)) * self._idf[_counter_index(ids)]
        )
        table_indices = [
            (ids >> (64 - _DRAW_BITS * i)).astype(np.intp) % (1 << _DRAW_BITS)
            for i in (1, 2, 3)
        ]
        samples = np.arange(self._draws[0].shape[1])
        min_log_a = np.full(len(samples), np.inf, np.float32)
        min_hashes = np.zeros(len(samples), np.uint64)
        for start in range(0, len(ids), _CHUNK_SHINGLES):
            chunk = slice(start, start + _CHUNK_SHINGLES)
            r, log_c, beta = (
                table.take(indices[chunk], axis=0)
                for table, indices in zip(self._draws, table_indices, strict=True)
            )
            t = np.floor(log_weights[chunk, None] / r + beta)
            log_a = log_c - r * (t - beta + 1)
            min_indices = log_a.argmin(axis=0)
            candidates = ids[chunk][min_indices] + t[min_indices, samples].astype(
                np.int64
            ).view(np.uint64)
            min_hashes = np.where(
                log_a[min_indices, samples] < min_log_a, candidates, min_hashes
            )
            min_log_a = np.minimum(min_log_a, log_a[min_indices, samples])
        return min_hashes

    def features(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a feature id and marginal weight per shingle occurrence, so shared ones sum to the smaller weight."""
        ids, counts = np.unique(hashes, return_counts=True)
        ids = np.repeat(ids, counts)
        occurrence_index = concat_ranges(np.zeros_like(counts), counts)
        marginal_tf = np.where(
            occurrence_index == 0,
            1,
            np.log1p(1 / np.maximum(occurrence_index, 1), dtype=np.float32),
        )
        return (
            ids + occurrence_index.view(np.uint64),
            marginal_tf * self._idf[_counter_index(ids)],
        )


def inverse_document_frequencies(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Compute `ln(1 + 1 / (doc_freq + IDF_SMOOTHING))`, where `doc_freq` is the fraction of texts with a shingle.

    Shingles are hashed into a fixed number of counters, so the table size is independent of the corpus size. Hash
    collisions add about a millionth of the mean text length to each frequency, far less than the smoothing does.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_COUNTERS, np.uint32)
        num_texts = 0
        for batch in batches:
            num_texts += len(batch)
            for hashes in iter_shingle_hashes(batch["text"], shingle_words):
                counts[_counter_index(hashes)] += 1
        if num_texts:
            shards = np.insert(
                counts.reshape(_COUNTER_SHARDS, -1), 0, num_texts, axis=1
            )
            yield pa.record_batch(
                [np.arange(_COUNTER_SHARDS), list(map(bytes, shards))],
                ["shard", "counts"],
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(np.int64)
        for batch in batches:
            for shard, counts in zip(
                batch["shard"].to_pylist(), batch["counts"], strict=True
            ):
                totals[shard] += np.frombuffer(counts.as_buffer(), np.uint32)
        for shard, counts in totals.items():
            yield pa.record_batch([[shard], [bytes(counts)]], ["shard", "counts"])

    # The first element of each counter shard is the number of texts.
    schema = "shard long, counts binary"
    doc_freqs = np.zeros((_COUNTER_SHARDS, _NUM_COUNTERS // _COUNTER_SHARDS))
    shard_counts = (
        texts.select("text")
        .mapInArrow(count_shingles, schema)
        .repartition("shard")
        .mapInArrow(merge_counts, schema)
    )
    for shard, count_bytes in shard_counts.collect():
        counts = np.frombuffer(count_bytes, np.int64)
        doc_freqs[shard] = counts[1:] / counts[0]
    return np.log1p(1 / (doc_freqs.ravel() + IDF_SMOOTHING))


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id` and `class_id` per row, linking pairs whose weighted Jaccard similarity meets the threshold.

    See `copy_classes` for the handling of large groups, nulls and duplicate rows. The IDF is computed over all
    documents, counting identical texts once.
    """
    return copy_classes(docs, partial(_fit_weighted_minhash, likeness), likeness)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns. Rows with a null id are all kept.

    If several rows share that id, the one whose text sorts first is kept.
    """
    selector = DocumentSelector(docs)
    clusters = cluster_duplicates(
        selector, partial(_fit_weighted_minhash, likeness), likeness
    ).filter("doc_id is not null")
    duplicate_ids = (
        clusters.groupBy("doc_id", "class_id")
        .count()
        .filter("doc_id != class_id or count > 1")
    )
    duplicate_ids = stored(
        duplicate_ids.selectExpr("doc_id", "doc_id = class_id as stays"), "near-copies"
    )
    unique_docs = selector.besides(duplicate_ids).union(docs.filter("doc_id is null"))
    if duplicate_ids.filter("stays").isEmpty():
        return unique_docs
    tied_rows = nest_row(
        selector.among(duplicate_ids.filter("stays")),
        doc_id=col("doc_id").cast("long"),
        text=text_or_empty(),
    )
    return unique_docs.union(
        release(tied_rows.groupBy("doc_id").agg(min_by("row", "text").alias("row")))
    )


def _fit_weighted_minhash(
    likeness: SimilarityConfig, texts: DataFrame
) -> WeightedMinHash:
    return WeightedMinHash(
        inverse_document_frequencies(texts, likeness.shingle_words), likeness
    )


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_NUM_COUNTERS - 1)).view(np.int64)
