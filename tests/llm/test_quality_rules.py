import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from forewarn.llm.label_model import fit_label_model
from forewarn.llm.quality_rules import evaluate_quality, filter_by_quality
from forewarn.llm.queries import rule_verdicts, table
from forewarn.schemas import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def junk(seed):
    """Return low-quality test text by deliberately corrupting prose in one of four ways."""
    template = ("{0}###", "{0} |", "{1}!!", "{0} {0} {0} {0}")[seed % 4]
    return " ".join(template.format(word, word.upper()) for word in prose(seed).split())


def test_counts_match_brute_force(spark):
    nine_words = "a b c d e f g h i "
    filler = [f"w{i}" for i in range(42)]
    boundary_texts = [
        " ".join(filler[:19]),
        " ".join(filler[:20]),
        *(f"{nine_words}{' '.join(filler[:n])} {nine_words}" for n in (41, 42)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "x " * 9,
        "x " * 8,
        "a\n\n \na\na \n\na",
        "<#*$%&|>!",
        prose(1, 40_000) * 2,
        junk(3),
    ]
    evaluated_df = evaluate_quality(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    ).orderBy("doc_id")
    assert evaluated_df.select(BASE_COLUMNS).collect() == list(map(plain_counts, texts))
    assert [plain_counts(text)[-1] for text in boundary_texts] == [
        True,
        False,
        True,
        False,
    ]
    assert evaluated_df.filter("base_failed and kept").isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.7, 0.97])
    accuracy_on_bad = np.array([0.5, 0.9, 0.8, 0.35, 0.7])
    is_good = rng.random((20_000, 1)) < 0.75
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    votes_df = create_small_df(spark, votes.tolist(), dict.fromkeys("abcde", "int"))
    model = fit_label_model(
        votes_df, list(map(col, votes_df.columns)), kinds=[[True] * 5]
    )
    assert model.shares[0] == pytest.approx(0.75, abs=0.02)
    assert model.accuracies[0] == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracies[1] == pytest.approx(accuracy_on_bad, abs=0.03)


def test_posterior_follows_bayes_rule_and_is_fixed_point_of_fit(spark):
    rng = np.random.default_rng(1)
    votes = np.where(
        rng.random((300, 3)) < rng.choice([0.1, 0.8], (300, 1)),
        -1,
        rng.choice(2, (300, 3)),
    )
    votes_df = create_small_df(spark, votes.tolist(), dict.fromkeys("abc", "int"))
    model = fit_label_model(votes_df, list(map(col, "abc")), kinds=[[True] * 3])

    def reference_posterior(row_votes):
        joint_good, joint_bad = (
            prior
            * math.prod(
                {-1: prob, 0: 1, 1: 1 - prob}[vote]
                for vote, prob in zip(row_votes, reject_probs)
            )
            for prior, reject_probs in zip(model.shares, model.objections, strict=True)
        )
        return joint_good / (joint_good + joint_bad)

    expected = np.array(list(map(reference_posterior, votes)))
    actual = votes_df.select(model.posterior(list(map(col, "abc")))).collect()
    assert [prob for (prob,) in actual] == pytest.approx(expected)
    # Smoothing adds 10 pseudo-counts to each estimate: 7 good items for the class prior, 7 reject votes for the bad class.
    assert model.shares[0] == pytest.approx((expected.sum() + 7) / 310)
    assert model.objections[1] == pytest.approx(
        ((1 - expected) @ (votes < 0) + 7) / ((1 - expected) @ abs(votes) + 10)
    )


def test_filter_drops_junk_but_tolerates_single_rule_failure(spark):
    uppercase_text = prose(999).upper()
    rows = [
        *enumerate([*map(prose, range(80)), uppercase_text]),
        (0, prose(0)),
        (None, prose(500)),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*rows, *enumerate([*map(junk, range(20)), *EDGE_CASE_TEXTS], 100)]
        )
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(filtered_df.select("doc_id", "text").collect()) == Counter(rows)
    assert_no_python_udfs(filtered_df)
    assert "hashpartitioning" not in get_physical_plan(filtered_df)


@pytest.mark.usefixtures("no_broadcasts")
def test_filter_drops_junk_when_too_large_to_broadcast(spark):
    rows = [*enumerate(map(prose, range(60))), (0, prose(0)), (None, prose(500))]
    filtered_df = filter_by_quality(
        documents(spark, [*rows, (None, None), *enumerate(map(junk, range(20)))])
    )
    assert Counter(filtered_df.select("doc_id", "text").collect()) == Counter(rows)


def test_filter_keeps_all_rows_of_clean_corpus(spark):
    assert (
        filter_by_quality(
            documents(spark, ((n, prose(n, 20 + 5 * n)) for n in range(100)))
        ).count()
        == 100
    )


def test_verdicts_agree_with_sample_labels(spark, medium_dir):
    evaluated_df = (
        rule_verdicts(spark, medium_dir)
        .drop("quality")
        .join(table(spark, medium_dir, "labels"), "doc_id")
    )
    keep_rates = dict(
        evaluated_df.filter("not base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_evaluate_quality_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
