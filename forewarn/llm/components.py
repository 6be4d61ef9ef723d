"""Connected components for graphs with integer node IDs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode

from forewarn.llm.frames import stored
from forewarn.operators.joins import salted_join

EDGE_SCHEMA = "node long, root long"


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node ID in the component of each node from 0 to `num_nodes - 1`."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def connected_components(edges: DataFrame, task_links: int = 500_000) -> DataFrame:
    """Reduce (`node`, `root`) edges to one row per non-root node, pointing to the smallest node in its component.

    Each task first contracts bounded chunks of edges locally. Components that span chunks are merged with the
    large-star and small-star steps of Kiveris et al. (2014), in a number of iterations logarithmic in component size.
    Each iteration is materialized, and joins are salted to handle skew from high-degree nodes.
    """
    edges = stored(edges, "links")
    while True:
        edges = stored(_contract_edges(edges, task_links), "links")
        if _is_star_forest(edges):
            return edges
        edges = stored(_small_star(stored(_large_star(edges), "links")), "links")


def _contract_edges(edges: DataFrame, task_links: int) -> DataFrame:
    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, (src, dst) = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_component_roots(src, dst, len(nodes))]
        return pa.record_batch(
            [nodes[nodes != roots], roots[nodes != roots]], ["node", "root"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= 2 * task_links:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    num_partitions = max(1, math.ceil(edges.count() / task_links))
    partitioned = (
        edges.coalesce(1)
        if num_partitions == 1
        else edges.repartitionByRange(num_partitions, "root", "node")
    )
    return partitioned.mapInArrow(contract_partition, EDGE_SCHEMA)


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "node"))
    role_counts = endpoints.groupBy("node").agg(
        (F.sum(1 - col("side")) + F.max("side")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = salted_join(
        edges,
        _get_min_parents(edges).withColumnRenamed("node", "root"),
        ["root"],
        "node",
        "left",
    )
    return joined.select("node", coalesce("parent", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined = salted_join(edges, _get_min_parents(edges), ["node"], "root")
    return joined.selectExpr(
        "if(root = parent, node, root) as node", "parent as root"
    ).distinct()
