import math
import random
from itertools import permutations

import pytest
from pyspark.sql.functions import col, expr

from forewarn.llm.quality_classifier import (
    fit_classifier,
    score_quality,
    shrink_by_site,
    url_host,
    url_section,
)
from forewarn.llm.queries import page_quality, table
from forewarn.schemas import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

EVIDENCE_SCHEMA = {
    "doc_id": "bigint",
    "host": "string",
    "path": "string",
    "odds": "double",
}
LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}
SITE_COLUMNS = "source", "lang"


def site(host, path, n_good, n_bad):
    return [(0, host, path, log_odds) for log_odds in [5.0] * n_good + [-5.0] * n_bad]


def shrink_uncertain_documents(spark, rows, site_keys):
    uncertain_rows = [
        (doc_id, *site_key, 0.0) for doc_id, site_key in enumerate(site_keys, 1)
    ]
    return (
        shrink_by_site(create_small_df(spark, rows + uncertain_rows, EVIDENCE_SCHEMA))
        .filter("doc_id > 0")
        .orderBy("doc_id")
        .collect()
    )


def test_shrinkage_toward_site_quality_increases_with_site_size(spark):
    rows = [
        *site("fine", "a", 600, 10),
        *site("spam", "a", 5, 95),
        *site("tiny", "a", 0, 1),
    ]
    rows += [*site("mixed", "docs", 49, 1), *site("mixed", None, 10, 40)]
    site_keys = [
        *((host, "a") for host in ("spam", "tiny", "new", None, "fine")),
        ("mixed", None),
        ("mixed", "docs"),
    ]
    spam, tiny, new, null_host, fine, bad_path, good_path = shrink_uncertain_documents(
        spark, rows, site_keys
    )
    assert spam.quality < tiny.quality < new.quality < fine.quality
    assert (new.quality, null_host.quality) == pytest.approx((0.5, 0.5))
    assert bad_path.host_quality == pytest.approx(good_path.host_quality)
    assert (bad_path.kept, good_path.kept) == (False, True)


def test_identical_sites_leave_score_unchanged(spark):
    rows = [row for host in "abcdef" for row in site(host, "a", 16, 4)]
    (uncertain_doc,) = shrink_uncertain_documents(spark, rows, [("a", "a")])
    assert uncertain_doc.quality == pytest.approx(0.5, abs=1e-4)


def test_prior_strength_is_estimated_from_data(spark):
    rng = random.Random(0)
    rows = site("known", "a", 0, 10)
    for host in range(600):
        n_good = rng.binomialvariate(30, rng.betavariate(7, 3))
        rows += site(str(host), "a", n_good, 30 - n_good)
    (uncertain_doc,) = shrink_uncertain_documents(spark, rows, [("known", "a")])
    assert uncertain_doc.host_quality == pytest.approx(7 / (7 + 3 + 10), abs=0.04)


def _reference_shrinkage(rows):
    probs = [1 / (1 + math.exp(-log_odds)) for *_, log_odds in rows]
    mean = (sum(probs) + 1) / (len(probs) + 2)
    group_priors = [mean] * len(rows)
    priors = [mean] * len(rows)
    for level in (slice(1, 2), slice(1, 3)):
        groups = [
            [n for n, row in enumerate(rows) if row[level] == key]
            for key in {row[level] for row in rows}
        ]
        pairs = [
            (a, b, group_priors[a], 1 / len(group))
            for group in groups
            for a, b in permutations(group, 2)
        ]
        covariance_sum = sum(
            weight * (probs[a] - prior) * (probs[b] - prior)
            for a, b, prior, weight in pairs
        )
        strength = max(
            sum(weight * prior * (1 - prior) for *_, prior, weight in pairs)
            / covariance_sum
            - 1,
            1,
        )
        for group in groups:
            prob_sum = sum(probs[n] for n in group)
            for n in group:
                priors[n] = (strength * priors[n] + prob_sum - probs[n]) / (
                    strength + len(group) - 1
                )
                group_priors[n] = (strength * group_priors[n] + prob_sum) / (
                    strength + len(group)
                )
    posterior_odds = (
        math.exp(row[-1]) * p / (1 - p) * (1 - mean) / mean
        for row, p in zip(rows, priors, strict=True)
    )
    return [odds / (1 + odds) for odds in posterior_odds]


def test_hierarchical_shrinkage_matches_pairwise_reference(spark):
    rng = random.Random(1)
    mean_log_odds = {
        (host, path): host - 2 + 3 * path for host in range(-2, 4) for path in (0, 1)
    }
    site_keys = rng.choices(list(mean_log_odds), k=150)
    rows = [
        (doc_id, *map(str, site_key), rng.gauss(mean_log_odds[site_key], 1))
        for doc_id, site_key in enumerate(site_keys)
    ]
    actual = (
        shrink_by_site(create_small_df(spark, rows, EVIDENCE_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.quality for row in actual] == pytest.approx(_reference_shrinkage(rows))


def test_tied_labels_count_as_positive_and_min_quality_is_inclusive(spark):
    tied_labels = create_small_df(spark, [(1, 0), (1, 1)], LABEL_SCHEMA)
    assert fit_classifier(
        documents(spark, [(1, prose(1))]), tied_labels
    ).intercept == math.log(2)
    (boundary_row,) = shrink_by_site(
        create_small_df(spark, [(1, "a", "a", 0.0)], EVIDENCE_SCHEMA), min_quality=0.5
    ).collect()
    assert (boundary_row.quality, boundary_row.kept) == (0.5, True)


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    docs, labels = (table(spark, medium_dir, name) for name in ("documents", "labels"))
    scored_df = score_quality(
        docs,
        fit_classifier(docs, labels.filter("doc_id % 2 = 0"), max_examples=180),
        *SITE_COLUMNS,
    )
    held_out_df = scored_df.select("doc_id", "kept").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_handles_edge_case_rows_and_labels(spark):
    texts = [
        *map(prose, range(10)),
        *(prose(n).replace(" ", " $$$ ") for n in range(5)),
        *EDGE_CASE_TEXTS,
        prose(0, 80_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, prose(77), None, None)]
    labels = [
        *((n, int(n < 10)) for n in range(17)),
        (0, 1),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scored = score_quality(
        docs,
        fit_classifier(docs, create_small_df(spark, labels, LABEL_SCHEMA)),
        *SITE_COLUMNS,
    ).collect()
    kept_by_id = {row.doc_id: row.kept for row in scored}
    assert len(scored) == len(rows) and all(0 <= row.quality <= 1 for row in scored)
    assert [kept_by_id[n] for n in (*range(18), None)] == [True] * 10 + [False] * 8 + [
        True
    ]


def test_single_class_or_empty_input_uses_smoothed_odds(spark):
    docs = documents(spark, [(1, prose(1))])
    empty_df = documents(spark, [])
    assert fit_classifier(
        docs, create_small_df(spark, [(1, 1)], LABEL_SCHEMA)
    ).intercept == math.log(2)
    assert score_quality(
        empty_df,
        fit_classifier(empty_df, create_small_df(spark, [], LABEL_SCHEMA)),
        *SITE_COLUMNS,
    ).isEmpty()


def test_extracts_host_and_section_from_url(spark):
    urls = [
        "https://WWW.Site.example:8/en/a/b?x=/1/",
        "http://m.site.example/top.html",
        "not a url",
        None,
    ]
    urls_df = create_small_df(spark, [(url,) for url in urls], {"url": "string"})
    parts = urls_df.select(url_host(col("url")), url_section(col("url"))).collect()
    assert parts == [
        ("site.example", "en"),
        ("site.example", ""),
        (None, None),
        (None, None),
    ]


def test_pages_are_scored_by_visible_text(spark, medium_dir):
    pages = page_quality(spark, medium_dir).join(
        table(spark, medium_dir, "pages"), "page_id"
    )
    keep_rates = dict(
        pages.groupBy(col("html").rlike("###|!! "))
        .agg(expr("avg(int(kept))"))
        .collect()
    )
    assert keep_rates[False] > 0.85 and keep_rates[True] < 0.2
