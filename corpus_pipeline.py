"""Pipeline from raw documents to packed training token IDs: filter, deduplicate, mask, mix and pack.

Each stage takes `(spark, docs, sf_dir)`, and all but the last preserve the input columns, including extra ones.
The first stage drops null and empty texts and the second drops duplicate rows. Nulls in other columns are kept, and
a null source is mixed as a separate source. Empty input produces empty output. Long texts are evaluated in full and
split only during packing. Ties between duplicates keep the smallest ID; other ties are broken by a seeded hash.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from forewarn.llm.frames import stored
from forewarn.llm.mixing import mix_sources
from forewarn.llm.near_copies import drop_near_duplicates
from forewarn.llm.packing import pack_documents
from forewarn.llm.quality_rules import filter_by_quality
from forewarn.llm.queries import table
from forewarn.llm.secret_scan import mask_secrets


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars`."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Repeated documents keep their ID."""
    return mix_sources(docs, describe=False)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, once per sampled copy of a document. Each segment includes its token `ids`."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
