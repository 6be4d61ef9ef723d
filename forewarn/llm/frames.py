"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from forewarn.operators.joins import can_broadcast
from forewarn.scratch import new_scratch_path


def stored(rows: DataFrame, purpose: str, within: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared scratch directory, so that it survives executor loss.

    Pass `within` to use another shared directory. Each table in that directory needs a unique `purpose`.
    """
    spark = rows.sparkSession
    path = f"{within}/{purpose}" if within else new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count is small enough. Larger tables use a shuffle join."""
    return broadcast(lookup) if can_broadcast(lookup) else lookup


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size using cloudpickle, because a plain broadcast does not include its code."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def document_key() -> Column:
    """Return a join key that distinguishes documents even when their ids are null or duplicated."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def nest_row(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct, so that temporary columns cannot collide with their names."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def release(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the `row` struct and add result columns, replacing any input columns of the same name."""
    row_cols = [
        (
            result_cols.pop(name.lower())
            if name.lower() in result_cols
            else col("row")[name]
        ).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *row_cols, *(column.alias(name) for name, column in result_cols.items())
    )


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so that Catalyst can't inline them into later filters and lambdas."""
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group with a 1-based `rank`, without shuffling a whole group to one task.

    Up to the window group limit threshold, Spark applies the limit within each task before the shuffle. For larger
    `n`, rows are first ranked within salted subgroups.
    """

    def take_top_n(df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(col("rank") <= n)

    get_conf = rows.sparkSession.conf.get
    if n > int(get_conf("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(
            xxhash64(*rows.columns), lit(int(get_conf("spark.sql.shuffle.partitions")))
        )
        rows = take_top_n(rows, *group_cols, salt)
    return take_top_n(rows, *group_cols)
