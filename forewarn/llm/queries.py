"""Predefined corpus queries. Each takes `(spark, data_dir)` and processes its entire input table."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
)

from forewarn.llm import (
    bpe,
    collocations,
    divergence,
    fingerprints,
    language,
    licenses,
    mixing,
    near_copies,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    warc,
)
from forewarn.llm.license_templates import BASE_PHRASES, TEMPLATES
from forewarn.scratch import new_scratch_path

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(</\1>|\z)|<!--.*?(-->|\z)|<[^<>]*>|&#?\w+;"
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables: `documents`, `labels` or `pages`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document chunk with its position in a packed 1024-token sequence and a checksum of its token ids."""
    return packing.build_packing_plan(table(spark, data_dir, "documents"))


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster, linking documents whose shingle sets reach a Jaccard similarity of 0.8."""
    return fingerprints.cluster_by_minhash(table(spark, data_dir, "documents"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern-matched spans, and all spans as text."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    *pattern_counts, random_count = (
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in secret_scan.SECRET_KINDS
    )
    digest = sha2(
        format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256
    ).alias("base_sha256")
    secrets_df = secret_scan.find_secrets(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return secrets_df.select(
        "doc_id",
        *pattern_counts,
        digest,
        format_spans(col("secrets")).alias("spans"),
        random_count,
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, identified by the document that would be kept."""
    return near_copies.cluster_near_duplicates(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared storage, read them back via the index, and return record metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    records = warc.read_records(
        warc.write_archives(table(spark, data_dir, "pages"), archive_dir), archive_dir
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with the quality classifier. They have no URL, so `source` and `lang` act as host and path."""
    docs = table(spark, data_dir, "documents")
    return quality_classifier.score_quality(
        docs, _fit_quality_classifier(spark, data_dir), host="source", path="lang"
    )


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages with the quality classifier, using the markup-stripped text and the URL's host and section."""
    text = regexp_replace(regexp_replace("html", _MARKUP_PATTERN, " "), "  +", " ")
    url = col("url")
    url_features = quality_classifier.url_host(url), quality_classifier.url_section(url)
    pages = (
        table(spark, data_dir, "pages")
        .select("page_id", text, *url_features)
        .toDF("doc_id", "text", "host", "path")
    )
    return quality_classifier.score_quality(
        pages, _fit_quality_classifier(spark, data_dir)
    ).withColumnRenamed("doc_id", "page_id")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics, whether it passes the quality rules, and its posterior quality."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = quality_rules.evaluate_quality(table(spark, data_dir, "documents"))
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase match count and positions, license labels, and best match score."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    matches = col("licenses")
    base_matches = F.filter(
        matches,
        lambda span: span["template"].isin(
            [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
        ),
    )
    return licenses.scan_licenses(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, selected by id hash, are held out of training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = language.fit_language_model(docs.filter("not held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the corpus at the same total size by downsampling large sources and upsampling small ones."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and source, rank the other sources by vocabulary divergence and list the top ten distinctive terms."""
    return divergence.audit_sources(table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, a digest of its token ids, and a digest of the decoded text."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    codec = bpe.load_codec()
    return bpe.decode_documents(
        bpe.encode_documents(table(spark, data_dir, "documents"), codec), codec
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2000 most strongly associated phrases of two to four words for each language."""
    return collocations.mine_collocations(table(spark, data_dir, "documents"))


def _fit_quality_classifier(
    spark: SparkSession, data_dir: str
) -> quality_classifier.TextClassifier:
    return quality_classifier.fit_classifier(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
