from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, length, lit, pmod, struct, xxhash64

from forewarn.llm.mixing import MixtureConfig, choose_exponent, mix_sources
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    prose,
    with_conflicting_columns,
)

SIZES = {1_000_000: 1, 10_000: 3, 100: 1}


def weights(exponent):
    powers = np.repeat(list(SIZES), list(SIZES.values())) ** float(exponent)
    return powers / powers.sum()


def entropy(exponent):
    return -(weights(exponent) * np.log(weights(exponent))).sum()


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["big"] * 900 + ["middle"] * 200 + [None] * 30
    return documents(
        spark,
        [(n, "w " * (5 + n % 20), "en", source) for n, source in enumerate(sources)],
    )


@pytest.mark.parametrize("evenness", [0, 0.3, 0.75, 1])
def test_exponent_meets_target_entropy(evenness):
    exponent = choose_exponent(SIZES, MixtureConfig(evenness, max_epochs=1e9))
    assert entropy(exponent) == pytest.approx(
        entropy(1) + evenness * (entropy(0) - entropy(1))
    )


def test_max_epochs_takes_precedence_over_evenness():
    exponent = choose_exponent(SIZES, MixtureConfig(evenness=1, max_epochs=4))
    assert weights(exponent)[-1] * 1_030_100 / 100 == pytest.approx(4)


@pytest.mark.parametrize(
    "mixture",
    [
        MixtureConfig(),
        MixtureConfig(1, 2.5, 30_000),
        MixtureConfig(budget_tokens=5000, seed=3),
    ],
)
def test_sources_meet_token_budgets_and_documents_repeat_evenly(docs, mixture):
    sampled = mix_sources(docs, mixture, with_progress=True).collect()
    corpus = docs.collect()
    budget = mixture.budget_tokens or sum(len(row.text.split()) + 1 for row in corpus)
    source_weights = {row.source: row.source_weight for row in sampled}
    assert (
        sum(source_weights.values()) == pytest.approx(1)
        and source_weights["big"] < 900 / 1130
    )
    assert len({(row.doc_id, row.epoch) for row in sampled}) == len(sampled)
    sample_counts = Counter(row.doc_id for row in sampled)
    for source, weight in source_weights.items():
        source_rows = [row for row in sampled if row.source == source]
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(
            weight * budget, abs=12.5
        )
        assert sum(
            row.n_tokens for row in source_rows if row.progress <= 0.5
        ) == pytest.approx(weight * budget / 2, abs=12.5)
        counts = [sample_counts[row.doc_id] for row in corpus if row.source == source]
        assert max(counts) - min(counts) <= 1 and max(counts) <= np.ceil(
            mixture.max_epochs
        )


@pytest.mark.parametrize(
    "mixture", [MixtureConfig(), MixtureConfig(1, 2.5, 30_000, seed=2)]
)
def test_sample_matches_sequential_scan_of_permuted_blocks(
    docs, no_broadcasts, mixture
):
    sampled = mix_sources(docs, mixture).collect()
    doc_hash = xxhash64("doc_id", "text", lit(mixture.seed))
    block = pmod(doc_hash, lit(34))
    epochs = expr("explode(sequence(0L, 4L))")
    block_order = xxhash64(struct("source"), block, "epoch", lit(mixture.seed))
    ordered_rows = (
        docs.withColumn("epoch", epochs)
        .orderBy("epoch", block_order, doc_hash)
        .collect()
    )

    budget = mixture.budget_tokens or sum(
        len(row.text.split()) + 1 for row in ordered_rows if row.epoch == 0
    )
    remaining_budget = {row.source: row.source_weight * budget for row in sampled}
    expected = []
    for row in ordered_rows:
        n_tokens = len(row.text.split()) + 1
        expected += [(row.doc_id, row.epoch)] * (
            n_tokens / 2 <= remaining_budget[row.source]
        )
        remaining_budget[row.source] -= n_tokens
    assert sorted((row.doc_id, row.epoch) for row in sampled) == sorted(expected)


def test_equal_sized_sources_sample_each_document_once(spark):
    balanced_df = documents(
        spark, [(doc_id, "one two", "en", "abc"[doc_id % 3]) for doc_id in range(30)]
    )
    assert sorted(row.doc_id for row in mix_sources(balanced_df).collect()) == list(
        range(30)
    )


def test_sample_depends_on_seed_but_not_partitioning(docs):
    baseline, repartitioned, reseeded = (
        Counter(
            mix_sources(df, MixtureConfig(seed=seed))
            .select("doc_id", "epoch")
            .collect()
        )
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded


def test_zero_evenness_keeps_each_edge_case_row_once(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, ""),
        (None, "no id", None, None),
        (50, prose(0, 50_000), "en", "books"),
    ]
    edge_case_df = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(
        edge_case_df, MixtureConfig(evenness=0), tokens=length("text"), describe=False
    )
    assert Counter(mixed_df.collect()) == Counter(edge_case_df.collect())
    assert_no_python_udfs(mixed_df)


def test_empty_input_returns_empty_mixture(spark):
    assert mix_sources(documents(spark, [])).isEmpty()
