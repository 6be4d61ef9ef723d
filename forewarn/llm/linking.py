"""Near-duplicate clustering with banded locality-sensitive hashing (LSH), for any Jaccard-like similarity measure.

1. Exact duplicates are linked by their digest, and only one representative of each text is bucketed.
2. Signatures are split into bands, and documents that agree on a band share an LSH bucket.
3. Buckets with the same minimum document id form a *cell*, so a text is shuffled a few times, not once per band.
4. A task verifies all pairs in a cell exactly, as one matrix product, and emits at most one edge per document.
5. A cell too large for one task is first verified in random blocks, which merges a large group of duplicates into one
   cluster at linear cost. Documents that only share boilerplate are pruned losslessly, using the weight of their unique
   features. The remaining documents are then compared with the whole cell, block by block, so no edge is missed.

All decisions are made on narrow tables and applied to the texts through a `DocumentSelector`, so the corpus is shuffled
at most once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from forewarn.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_component_roots,
)
from forewarn.llm.frames import (
    broadcast_if_small,
    broadcast_model,
    stored,
    text_or_empty,
)
from forewarn.llm.selection import DocumentSelector, text_digest
from forewarn.llm.words import mixed, iter_shingle_hashes, iter_chunk_slices
from forewarn.operators.joins import lookup_join, salted_join
from forewarn.scratch import get_checkpoint_dir
from forewarn.session import session_options
from forewarn.sources.files import staging_folder

# Every step is materialized to storage, so its shuffle files are not needed afterwards, even if an executor is lost.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_FILE_DOCUMENTS = 50_000
_MATRIX_CELLS = 1 << 21
_ROUNDING = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. With the default bands, about 1 in 20,000 pairs at the threshold is missed.

    A block holds about `block_bytes` of text, or `block_documents` short documents. These only affect task size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    seed: int = 0
    block_bytes: int = 2 << 20
    block_documents: int = 768


class SimilarityMeasure(Protocol):
    """A weighted Jaccard similarity of shingle lists: the weight of the feature intersection over that of the union."""

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return unsigned hash values, each matching between two documents with probability equal to their similarity."""

    def features(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct feature ids and their weights. A feature has the same weight in every document."""


def copy_classes(
    docs: DataFrame,
    fit_measure: Callable[[DataFrame], SimilarityMeasure],
    config: SimilarityConfig,
) -> DataFrame:
    """Return `doc_id` and `class_id` per input row. `class_id` is the minimum id in its cluster (connected component).

    `fit_measure` receives each distinct text once, with its minimum id, and returns the similarity measure. Texts are
    split on whitespace and lowercased. A text shorter than one shingle only matches texts with the same words, so null,
    empty and blank texts form one cluster.

    Rows that share an id are treated as one document, linked through any of their texts. A row with a null id has a
    null `class_id`. The threshold is inclusive. Other columns are ignored, and empty input produces empty output.
    """
    return cluster_duplicates(
        DocumentSelector(_select_texts(docs)), fit_measure, config
    )


def cluster_duplicates(
    corpus: DocumentSelector,
    fit_measure: Callable[[DataFrame], SimilarityMeasure],
    config: SimilarityConfig,
) -> DataFrame:
    """Cluster documents as `copy_classes` does, for callers that reuse the same `DocumentSelector` afterwards.

    The result is materialized, and the intermediate digests, bands and candidate texts are then deleted.
    """
    spark = corpus.docs.sparkSession
    with session_options(spark, _RELEASE_SHUFFLES), staging_folder(
        spark, get_checkpoint_dir(spark)
    ) as staging_dir:
        return stored(
            _build_clusters(corpus, fit_measure, config, staging_dir), "copy-classes"
        )


def _build_clusters(
    corpus: DocumentSelector,
    fit_measure: Callable[[DataFrame], SimilarityMeasure],
    config: SimilarityConfig,
    staging_dir: str,
) -> DataFrame:
    spark = corpus.docs.sparkSession
    digests = stored(
        _select_texts(corpus.docs).select("doc_id", text_digest().alias("digest")),
        "text-digests",
        staging_dir,
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, digests.count() // _FILE_DOCUMENTS
    )

    def materialize(df: DataFrame, name: str) -> DataFrame:
        return stored(df.repartition(num_partitions), name, staging_dir)

    exact_duplicates = materialize(_find_exact_duplicates(digests), "equal-texts")
    unique_texts = _select_texts(corpus.besides(exact_duplicates))
    duplicate_rows = exact_duplicates.filter("count > 1")
    has_duplicate_rows = not duplicate_rows.isEmpty()
    if has_duplicate_rows:
        deduplicated = _select_texts(
            corpus.among(duplicate_rows.filter("doc_id = first"))
        ).distinct()
        unique_texts = unique_texts.union(
            stored(deduplicated, "repeated-rows", staging_dir)
        )
    measure = broadcast_model(spark, fit_measure(unique_texts))
    members = materialize(
        _get_cell_members(
            stored(
                _compute_lsh_buckets(unique_texts, measure, config),
                "bands",
                staging_dir,
            )
        ),
        "cells",
    )
    member_texts = _select_texts(corpus.among(members))
    candidates = stored(
        (member_texts.distinct() if has_duplicate_rows else member_texts).coalesce(
            num_partitions
        ),
        "candidate-texts",
        staging_dir,
    )
    large_cells = materialize(
        members.groupBy("cell")
        .agg(F.sum("load").alias("cell_load"))
        .filter("cell_load > 1"),
        "large-cells",
    )
    members_with_load = lookup_join(members, large_cells, ["cell"], "doc_id", "left")

    edges = _verify_candidate_pairs(
        _assign_random_blocks(members_with_load), candidates, measure, config
    )
    clusters = connected_components(
        edges.union(
            exact_duplicates.filter("doc_id > first").select("doc_id", "first")
        ).repartition(num_partitions)
    )
    if not large_cells.isEmpty():
        large_cell_members = members_with_load.filter("cell_load is not null")
        large_cell_texts = _filter_member_texts(large_cell_members, candidates)
        remaining_members = large_cell_members.join(
            _prune_candidates(large_cell_texts, measure, config), "doc_id"
        )
        edges = _verify_candidate_pairs(
            _block_pairs(
                materialize(_with_class_id(remaining_members, clusters), "crowd")
            ),
            large_cell_texts,
            measure,
            config,
        )
        clusters = connected_components(
            edges.union(clusters).repartition(num_partitions)
        )
    return _with_class_id(digests, clusters).select("doc_id", "class_id")


def pairwise_similarities(features: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Compute the exact pairwise similarity matrix from each document's feature ids and weights."""
    num_docs = len(features)
    ids, weights = map(np.concatenate, zip(*features, strict=True))
    doc_idx = np.repeat(
        np.arange(num_docs), [len(feature_ids) for feature_ids, _ in features]
    )
    total_weights = np.bincount(doc_idx, weights, num_docs).astype(np.float32)

    order = np.argsort(ids, kind="stable")
    equals_next = np.append(ids[order[1:]] == ids[order[:-1]], False)
    equals_previous = np.roll(equals_next, 1)
    is_shared = equals_next | equals_previous
    order = order[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    intersection = np.zeros((num_docs, num_docs), np.float32)
    chunk_width = max(1, _MATRIX_CELLS // num_docs)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        matrix = np.zeros((num_docs, columns[chunk][-1] - start + 1), np.float32)
        matrix[doc_idx[order[chunk]], columns[chunk] - start] = np.sqrt(
            weights[order[chunk]]
        )
        intersection += matrix @ matrix.T
    np.fill_diagonal(intersection, total_weights)
    return intersection / (total_weights + total_weights[:, None] - intersection)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def _with_min_doc_id(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` is shared by multiple documents, and add the group's minimum `doc_id` as `first`."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return salted_join(df, groups.filter("first < last").drop("last"), [key], "doc_id")


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return each `doc_id` and `digest` that duplicates a text, with its row `count` and the text's `first` id."""
    valid_digests = digests.filter("doc_id is not null")
    groups = valid_digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    )
    duplicates = salted_join(
        valid_digests, groups.filter("rows > 1").drop("rows"), ["digest"], "doc_id"
    )
    return (
        duplicates.groupBy("doc_id", "digest", "first")
        .count()
        .filter("doc_id > first or count > 1")
    )


def _with_class_id(df: DataFrame, classes: DataFrame) -> DataFrame:
    joined = df.join(
        broadcast_if_small(classes.toDF("doc_id", "class_id")), "doc_id", "left"
    )
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _filter_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )


def _compute_lsh_buckets(
    texts: DataFrame, measure: Broadcast, config: SimilarityConfig
) -> DataFrame:
    """Replace `text` with LSH `buckets` and `load`, its share of a block. Texts are never split, so any two must fit."""
    positions = np.arange(config.bands * config.band_size, dtype=np.uint64)

    @arrow_udf("array<long>")
    def hash_bands(batch: pa.Array) -> pa.Array:
        keys = np.empty((len(batch), config.bands), np.uint64)
        for row, hashes in enumerate(iter_shingle_hashes(batch, config.shingle_words)):
            signature = measure.value.signature(hashes)[: len(positions)]
            keys[row] = (
                mixed(signature + (positions << 32))
                .reshape(config.bands, -1)
                .sum(axis=1)
            )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * config.bands
        return pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel())

    size_fraction = least(octet_length("text") / config.block_bytes, lit(0.5))
    load = greatest(size_fraction, lit(1 / config.block_documents))
    return texts.withColumns(
        {"load": load.cast("decimal(18, 9)"), "buckets": hash_bands("text")}
    ).drop("text")


def _get_cell_members(bucketed: DataFrame) -> DataFrame:
    postings = bucketed.select("doc_id", "load", explode("buckets").alias("bucket"))
    return (
        _with_min_doc_id(postings, "bucket")
        .selectExpr("first as cell", "doc_id", "load")
        .distinct()
    )


def _block(count: Column, draw: Column | int = 0) -> Column:
    return pmod(xxhash64("cell", "doc_id", lit(draw)), count)


def _assign_random_blocks(members: DataFrame) -> DataFrame:
    """Assign a small cell to one tile. Hash-partition a large cell twice, so its blocks overlap and their edges connect."""
    replicated = members.withColumn(
        "draw", expr("explode(if(cell_load is null, array(0), array(0, 1)))")
    )
    block = _block(coalesce(ceil("cell_load"), lit(1)).cast("long"), col("draw"))
    return replicated.select(
        xxhash64("cell", "draw", block).alias("tile"),
        "doc_id",
        col("doc_id").alias("node"),
    )


def _prune_candidates(
    texts: DataFrame, measure: Broadcast, config: SimilarityConfig
) -> DataFrame:
    """Return the ids of texts that can still reach the threshold, given the weight of features no other text has."""

    def compute_unique_shares(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in (
                batch[chunk] for chunk in iter_chunk_slices(batch["text"])
            ):
                ids, weights = zip(
                    *map(
                        measure.value.features,
                        iter_shingle_hashes(sub_batch["text"], config.shingle_words),
                    )
                )
                doc_keys = np.repeat(sub_batch["owner"].to_numpy(), list(map(len, ids)))
                shares = np.concatenate(
                    [
                        doc_weights / doc_weights.sum(dtype=np.float64)
                        for doc_weights in weights
                    ]
                ).astype(np.float32)
                distinct_ids, first_idx, counts = np.unique(
                    np.concatenate(ids), return_index=True, return_counts=True
                )
                columns = [
                    distinct_ids.view(np.int64),
                    doc_keys[first_idx],
                    shares[first_idx] * (counts == 1),
                ]
                yield pa.record_batch(columns, ["feature", "owner", "share"])

    keyed_texts = texts.withColumn("owner", xxhash64("doc_id", "text"))
    by_feature = keyed_texts.mapInArrow(
        compute_unique_shares, "feature long, owner long, share float"
    ).groupBy("feature")
    unique_shares = by_feature.agg(
        F.min("owner").alias("owner"),
        expr("if(count(*) = 1, min(share), 0)").alias("share"),
    )
    share_totals = (
        unique_shares.filter("share > 0")
        .groupBy("owner")
        .agg(F.sum("share").alias("share"))
    )
    excluded = share_totals.filter(col("share") > 1 - config.threshold + 2 * _ROUNDING)
    return keyed_texts.join(excluded, "owner", "left_anti").select("doc_id").distinct()


def _block_pairs(classed: DataFrame) -> DataFrame:
    """Assign a tile to every pair of blocks in a large cell, except pairs within its largest cluster (the `core`)."""
    cluster_loads = classed.groupBy("cell", "class_id").agg(F.sum("load").alias("load"))
    cores = cluster_loads.groupBy("cell").agg(
        max_by("class_id", struct("load", "class_id")).alias("core"),
        ceil(F.max("load")).cast("long").alias("core_blocks"),
        ceil(F.sum("load") - F.max("load")).cast("long").alias("rest_blocks"),
    )
    in_core = col("class_id") == col("core")
    core_blocks = col("core_blocks")
    rest_blocks = col("rest_blocks")
    block = when(in_core, rest_blocks + _block(core_blocks)).otherwise(
        _block(rest_blocks)
    )
    other_blocks = array_remove(
        sequence(
            lit(0), when(in_core, rest_blocks).otherwise(rest_blocks + core_blocks) - 1
        ),
        block,
    )
    unresolved = salted_join(classed, cores.filter(rest_blocks > 0), ["cell"], "doc_id")
    assignments = unresolved.select(
        "cell",
        "doc_id",
        "class_id",
        block.alias("own"),
        explode(other_blocks).alias("other"),
    )
    tile = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    return assignments.select(
        tile.alias("tile"), "doc_id", col("class_id").alias("node")
    )


def _verify_candidate_pairs(
    seats: DataFrame, texts: DataFrame, measure: Broadcast, config: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the nodes of similar documents within each tile. `seats` assigns documents to tiles."""

    def iter_feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            features = map(
                measure.value.features,
                iter_shingle_hashes(batch["text"], config.shingle_words),
            )
            yield from zip(
                batch["tile"].to_pylist(),
                batch["node"].to_pylist(),
                features,
                strict=True,
            )

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, tile_rows in groupby(iter_feature_rows(batches), itemgetter(0)):
            _, node_ids, features = zip(*tile_rows, strict=True)
            nodes, node_idx = np.unique(node_ids, return_inverse=True)
            left, right = np.nonzero(
                np.triu(
                    pairwise_similarities(features) >= config.threshold - _ROUNDING, 1
                )
            )
            roots = nodes[
                find_component_roots(node_idx[left], node_idx[right], len(nodes))
            ]
            yield from zip(nodes[nodes != roots], roots[nodes != roots], strict=True)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in batched(iter_edges(batches), 10_000):
            yield pa.record_batch(list(np.array(edges).T), ["node", "root"])

    tiles = texts.join(seats, "doc_id").select("tile", "node", "text")
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_partition, EDGE_SCHEMA)
    )
