"""Learned quality scoring that accounts for a document's site, using hierarchical empirical Bayes.

A logistic classifier scores each text. The scores of a site's other documents determine the site's posterior quality:
a host's is shrunk toward the corpus mean and a path's toward its host's, with stronger shrinkage for fewer documents.
That posterior then replaces the corpus-wide prior in the document's own log-odds.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    xxhash64,
)

from forewarn.llm.expressions import sigmoid
from forewarn.llm.frames import stored
from forewarn.llm.words import iter_chunk_slices, hash_words
from forewarn.operators.joins import salted_join
from forewarn.scratch import checkpoint_df

_BYTES, _WORD_BUCKETS, _SHAPES = 256, 256, 4
_FIT_PARTITIONS = 4
_MAX_LOG_ODDS = 20.0
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e9


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return, per text, the square roots of byte and hashed word frequencies, log length and three repetition rates."""
    word_hashes, offsets = hash_words(texts)
    features = np.zeros((len(texts), _BYTES + _WORD_BUCKETS + _SHAPES), np.float32)
    for row, text, hashes in zip(
        features, texts.fill_null(""), np.split(word_hashes, offsets[1:-1]), strict=True
    ):
        if len(hashes):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            row[:_BYTES] = np.sqrt(np.bincount(data, minlength=_BYTES) / len(data))
            buckets = (hashes % _WORD_BUCKETS).view(np.int64)
            row[_BYTES:-_SHAPES] = np.sqrt(
                np.bincount(buckets, minlength=_WORD_BUCKETS) / len(hashes)
            )
            sequences = hashes, np.sort(hashes), np.sort(3 * hashes[:-1] + hashes[1:])
            repetition_rates = (
                np.count_nonzero(seq[1:] == seq[:-1]) / len(hashes) for seq in sequences
            )
            row[-_SHAPES:] = math.log10(len(hashes)) / 4, *repetition_rates
    return features


@dataclass(frozen=True)
class TextClassifier:
    """A linear model over the output of `extract_text_features`."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, text: Column | str) -> Column:
        """Return the log-odds that a text is high quality. A text with no words gets the minimum value."""

        @arrow_udf("double")
        def text_log_odds(texts: pa.Array) -> pa.Array:
            logits = np.empty(len(texts))
            for chunk in iter_chunk_slices(texts):
                features = extract_text_features(texts[chunk])
                margins = (features * self.weights).sum(axis=1) + self.intercept
                logits[chunk] = np.where(features.any(axis=1), margins, -np.inf)
            return pa.array(logits.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))

        return text_log_odds(text)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    l2_penalty: float = 0.01,
) -> TextClassifier:
    """Fit an L2-regularized logistic regression on a hash-based sample of at most `max_examples` labelled documents.

    `labels` has `doc_id` and `quality` (0 or 1). Null labels are ignored, conflicts are resolved by majority vote
    (ties are positive), and duplicate documents count once. If the sample is missing a class, all texts get the same
    smoothed log-odds.
    """
    labels_by_doc = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    majority_labels = labels_by_doc.agg(
        (avg("quality") >= 0.5).cast("double").alias("label")
    )
    matched_labels = majority_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)

    @arrow_udf("array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for chunk in iter_chunk_slices(texts)
                for row in extract_text_features(texts[chunk])
            ],
            pa.list_(pa.float32()),
        )

    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .filter("trim(text) != ''")
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    examples = deduplicated.select(
        "label", array_to_vector(featurize("text")).alias("features")
    )
    examples = checkpoint_df(examples).coalesce(_FIT_PARTITIONS)
    num_examples, num_positive = examples.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    if num_positive in (0, num_examples):
        return TextClassifier(
            np.zeros(_BYTES + _WORD_BUCKETS + _SHAPES),
            math.log((num_positive + 1) / (num_examples - num_positive + 1)),
        )
    model = LogisticRegression(
        regParam=l2_penalty / num_examples, standardization=False, maxIter=60, tol=1e-5
    ).fit(examples)
    return TextClassifier(model.coefficients.toArray(), model.intercept)


def url_host(url: Column) -> Column:
    """Return a URL's lowercase host without a leading `www.` or `m.`, or null if the URL has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory of a URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: str = "host",
    path: str = "path",
    min_quality: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `host`, `path` and the `shrink_by_site` columns for each row. The texts are scanned once.

    A null, empty or blank text scores near 0 and is not kept. The `min_quality` threshold is inclusive. Null ids are
    passed through, other columns are ignored, and empty input gives empty output.
    """
    text_scores = docs.select("doc_id", host, path, classifier.log_odds("text")).toDF(
        "doc_id", "host", "path", "odds"
    )
    return shrink_by_site(stored(text_scores, "quality-evidence"), min_quality)


def shrink_by_site(text_scores: DataFrame, min_quality: float = 0.5) -> DataFrame:
    """Combine each document's log-odds (`odds`) with the scores of the other documents in its `host` and `path`.

    Returns `text_quality` (classifier only), `host_quality`, `path_quality`, the final `quality`, and `kept`. Site
    posteriors are leave-one-out, so the only document on a host keeps its classifier score, as does a document with a
    null host. A null path is treated as a separate path, and duplicate rows as separate documents.
    """
    text_quality = sigmoid(col("odds"))
    rows = text_scores.select(
        "doc_id",
        "host",
        struct("path").alias("section"),
        "odds",
        text_quality.alias("own"),
    )
    aggregates = (
        F.count("*").alias("n"),
        F.sum("own").alias("good"),
        F.sum(col("own") ** 2).alias("squares"),
    )
    path_stats = stored(
        rows.groupBy("host", "section").agg(*aggregates), "path-quality"
    )
    global_mean = (
        path_stats.agg((F.sum("good") + 1) / (F.sum("n") + 2)).first()[0] or 0.5
    )

    host_stats = (
        path_stats.filter("host is not null")
        .groupBy("host")
        .agg(*(F.sum(c).alias(c) for c in ("n", "good", "squares")))
    )
    host_strength = _estimate_prior_strength(host_stats, lit(global_mean))
    host_sums = host_stats.selectExpr("host", "n as host_n", "good as host_good")
    site_stats = stored(
        salted_join(path_stats, host_sums, ["host"], "section"), "site-quality"
    )
    path_strength = _estimate_prior_strength(
        site_stats,
        _posterior_mean(
            lit(global_mean), host_strength, col("host_good"), col("host_n")
        ),
    )

    def leave_one_out_mean(
        prior: Column, strength: float, sum_col: str, count_col: str
    ) -> Column:
        return coalesce(
            _posterior_mean(
                prior, strength, col(sum_col) - col("own"), col(count_col) - 1
            ),
            prior,
        )

    host_quality = leave_one_out_mean(
        lit(global_mean), host_strength, "host_good", "host_n"
    )
    path_quality = leave_one_out_mean(host_quality, path_strength, "good", "n")
    quality = sigmoid(col("odds") - _logit(lit(global_mean)) + _logit(path_quality))
    return salted_join(rows, site_stats, ["host", "section"], "doc_id", "left").select(
        *("doc_id", "host", "section.path", col("own").alias("text_quality")),
        *(
            host_quality.alias("host_quality"),
            path_quality.alias("path_quality"),
            quality.alias("quality"),
        ),
        (quality >= min_quality).alias("kept"),
    )


def _posterior_mean(
    prior: Column, strength: float, score_sum: Column, count: Column
) -> Column:
    return (strength * prior + score_sum) / (strength + count)


def _logit(probability: Column) -> Column:
    epsilon = lit(math.exp(-_MAX_LOG_ODDS / 2))
    return log(greatest(probability, epsilon) / greatest(1 - probability, epsilon))


def _estimate_prior_strength(group_stats: DataFrame, prior: Column) -> float:
    """Estimate the strength (pseudo-count) of one level's Beta prior by the method of moments.

    The covariance of two documents in a group estimates the between-group variance. If there is none, sites do not
    differ, and the maximum strength is returned so that they have no effect on the score.
    """
    n, score_sum = col("n"), col("good")
    cross_products = (score_sum - n * prior) ** 2 - (
        col("squares") - 2 * prior * score_sum + n * prior**2
    )
    between_var, total_var = group_stats.agg(
        F.sum(cross_products / n), F.sum((n - 1) * prior * (1 - prior))
    ).first()
    if not total_var or between_var * _MAX_STRENGTH <= total_var:
        return _MAX_STRENGTH
    return max(total_var / between_var - 1, _MIN_STRENGTH)
