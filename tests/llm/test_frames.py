import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from forewarn.llm.components import connected_components
from forewarn.llm.expressions import cumulative_sum
from forewarn.llm.frames import nest_row, release
from forewarn.operators.joins import salted_join
from forewarn.schemas import create_small_df
from forewarn.session import session_options

LINK_SCHEMA = {"node": "bigint", "root": "bigint"}
NO_BROADCAST_OR_AQE_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_cumulative_sum_handles_varying_array_lengths(spark):
    arrays = [list(range(3, 3 + size)) for size in (0, 1, 2, 3, 4, 5, 9, 10, 17, 1000)]
    df = create_small_df(
        spark, [(array,) for array in arrays], {"values": "array<bigint>"}
    )
    assert [sums for (sums,) in df.select(cumulative_sum(col("values"))).collect()] == [
        list(accumulate(array)) for array in arrays
    ]


def test_release_overwrites_only_specified_columns(spark):
    df = spark.sql("select 1 as row, 2 as Score, 3 as `a.b`")
    (row,) = release(
        nest_row(df, score=lit(7)), score=col("score"), new=lit(8)
    ).collect()
    assert row.asDict() == {"row": 1, "Score": 7, "a.b": 3, "new": 8}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(6000).selectExpr(
        "id", "case when id % 3 = 0 then 0 when id % 7 != 0 then id % 500 end as key"
    )
    lookup_df = spark.range(600).selectExpr("id % 300 as key", "id as value")
    assert Counter(
        salted_join(skewed_df, lookup_df, ["key"], "id", how).collect()
    ) == Counter(skewed_df.join(lookup_df, "key", how).collect())


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) as key")
    with session_options(spark, NO_BROADCAST_OR_AQE_OPTIONS):
        joined_df = salted_join(
            skewed_df, spark.range(60_000).toDF("key"), ["key"], "id"
        )
        partition_sizes = (
            joined_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 60_000 / 5


def test_connected_components_across_partitions(spark):
    nodes = random.Random(1).sample(range(-500, 500), 460)
    chain = nodes[:40]
    star = nodes[40:400]
    pairs = nodes[400:]
    components = [
        chain,
        star,
        *(pairs[start : start + 2] for start in range(0, len(pairs), 2)),
    ]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *map(tuple, components[2:] * 2),
    ]
    actual = connected_components(
        create_small_df(spark, edges, LINK_SCHEMA), task_links=70
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


def test_connected_components_of_empty_graph(spark):
    assert connected_components(create_small_df(spark, [], LINK_SCHEMA)).isEmpty()
