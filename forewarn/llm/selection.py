"""Filter documents by id lists repeatedly while shuffling their text at most once.

An id list is broadcast if its row count is small enough. The first larger list causes the documents to be written to
shared storage, bucketed by id. From then on, only the id lists are shuffled, to match the document buckets.
"""

from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, broadcast, col, sha2, unhex

from forewarn.llm.frames import nest_row, release, text_or_empty
from forewarn.operators.joins import can_broadcast
from forewarn.scratch import new_scratch_path

_DOCS_PER_BUCKET = 50_000


def text_digest(column: str = "text") -> Column:
    """Return the binary SHA-256 of a text column, treating null as the empty string."""
    return unhex(sha2(text_or_empty(column), 256))


class DocumentSelector:
    """Filters `docs`, keeping all columns, by joining against narrow id tables that are cheap to read twice.

    An id table matches documents on `doc_id`. If it also has a `digest` column, the text digest must match too.
    Rows with a null id are never returned, and duplicate rows are preserved.
    """

    def __init__(self, docs: DataFrame):
        self.docs = docs
        self._rows = nest_row(docs, doc_id=col("doc_id").cast("long")).filter(
            "doc_id is not null"
        )

    def among(self, ids_df: DataFrame) -> DataFrame:
        """Return the rows that have a match in `ids_df` (left semi join)."""
        return self._joined(ids_df, "left_semi")

    def besides(self, ids_df: DataFrame) -> DataFrame:
        """Return the rows that have no match in `ids_df` (left anti join)."""
        return self._joined(ids_df, "left_anti")

    def _joined(self, ids_df: DataFrame, how: str) -> DataFrame:
        lookup_df = ids_df.withColumnRenamed("doc_id", "listed_id")
        join_condition = col("doc_id") == col("listed_id")
        if "digest" in ids_df.columns:
            # An equality would become a second join key, which doesn't match the bucketing and would hash every text.
            join_condition &= array_contains(array("digest"), text_digest("row.text"))
        if can_broadcast(ids_df):
            return release(self._rows.join(broadcast(lookup_df), join_condition, how))
        return release(
            self._buckets.join(lookup_df.hint("shuffle_hash"), join_condition, how)
        )

    @cached_property
    def _buckets(self) -> DataFrame:
        spark = self.docs.sparkSession
        table_name = f"documents_{uuid4().hex}"
        target_buckets = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            self._rows.count() // _DOCS_PER_BUCKET,
        )
        num_buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        writer = self._rows.repartition(num_buckets, "doc_id").write.bucketBy(
            num_buckets, "doc_id"
        )
        writer.saveAsTable(
            table_name, "parquet", path=new_scratch_path(spark, "document-buckets")
        )
        try:
            return spark.table(table_name)
        finally:
            # Dropping an external table only removes its catalog entry. The DataFrame keeps the files and bucketing.
            spark.sql(f"drop table {table_name}")
