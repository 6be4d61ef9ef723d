"""Test count automata and collocation mining against a pure-Python reference. All texts are synthetic."""

import random
import re
from bisect import bisect_right
from collections import Counter
from dataclasses import replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit

from forewarn.llm import queries, queries_sql
from forewarn.llm.collocations import (
    CollocationConfig,
    count_phrases,
    mine_collocations,
)
from forewarn.llm.count_automaton import CountAutomaton, Level
from forewarn.llm.expressions import scaled_ratio
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

ALPHABET = ["", "a", "a\x01", "ab", "b", "é", "😀"]
NO_BOUNDARIES = pa.array([], pa.string())
SMALL_TASK_CONFIG = CollocationConfig(
    min_count=3, per_language=40, shard_bytes=2000, range_words=400, task_lookups=40
)


def _paths_strategy(labels):
    return st.lists(
        st.lists(st.sampled_from(labels), min_size=1, max_size=4).map(tuple),
        max_size=25,
    )


def _build_automaton(paths):
    rows = [[*map(ALPHABET.index, path), -1, -1, -1][:4] for path in sorted(paths)]
    return CountAutomaton.from_sorted(
        pa.array(ALPHABET), np.array(rows, np.int32).reshape(-1, 4).T
    )


def _listed(automaton):
    pairs = (
        pair
        for paths, weights in automaton.paths()
        for pair in zip(paths.to_pylist(), weights, strict=True)
    )
    return {tuple(path.split(" ")): weight for path, weight in pairs if weight}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(_paths_strategy(ALPHABET), min_size=1, max_size=3),
    _paths_strategy([*ALPHABET, "aa", "😀z"]),
)
def test_union_of_shards_matches_global_counts_per_range(shards, boundaries):
    boundaries = sorted(set(boundaries))
    expected = Counter(
        path[:size]
        for shard in shards
        for path in shard
        for size in range(1, len(path) + 1)
    )
    packed = pa.concat_batches(
        [
            _build_automaton(shard).pack(
                pa.array(map(" ".join, boundaries), pa.string())
            )
            for shard in shards
        ]
    )
    lookups = [*expected, *boundaries]
    for range_id in range(len(boundaries) + 1):
        union = CountAutomaton.union_of(
            packed.filter(pa.array(packed["prefix_range"].to_numpy() == range_id))
        )
        range_counts = {
            path: count
            for path, count in expected.items()
            if bisect_right(boundaries, path) == range_id
        }
        assert _listed(union) == range_counts
        assert list(union.compose(pa.array(map(" ".join, lookups), pa.string()))) == [
            range_counts.get(p, 0) for p in lookups
        ]
        frequent = CountAutomaton.union_of(union.pruned(2).pack(NO_BOUNDARIES))
        assert _listed(frequent) == {
            path: count for path, count in range_counts.items() if count >= 2
        }


def test_packing_preserves_small_and_large_weights():
    weights = np.array([1, 127, 128, 16_383, 16_384, 1 << 40, (1 << 62) - 1])
    packed = CountAutomaton(
        pa.array(ALPHABET), (Level(np.zeros(7, int), np.arange(7), weights),)
    ).pack(NO_BOUNDARIES)
    assert list(
        CountAutomaton.union_of(pa.concat_batches([packed] * 2)).levels[0].weights
    ) == list(2 * weights)


def _reference_phrases(rows, config):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n\v\f\r]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words, lang_key = re.findall("[^ \t]+", segment), (
                "und" if lang is None else lang
            )
            counts[lang_key, ()] += len(words)
            spans = (
                (start, size)
                for size in range(1, 5)
                for start in range(len(words) - size + 1)
            )
            counts.update(
                (lang_key, tuple(words[start : start + size])) for start, size in spans
            )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    subsumed = {
        (lang, words[start : start + size])
        for (lang, words), count in candidates.items()
        for size in range(2, len(words))
        for start in range(len(words) - size + 1)
        if 100 * count >= 80 * counts[lang, words[start : start + size]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(split_counts, key=lambda pair: 2_000_000 * count // sum(pair))
        scored.append(
            (
                lang,
                " ".join(words),
                count,
                left,
                right,
                counts[lang, ()],
                2_000_000 * count // (left + right),
            )
        )
    scored.sort(key=lambda row: (row[0], -row[-1], -row[2], row[1]))
    by_language = groupby(scored, lambda row: row[0])
    ranked = (
        (lang, rank, *row[1:])
        for lang, group in by_language
        for rank, row in enumerate(group, 1)
    )
    return [row for row in ranked if row[1] <= config.per_language]


def _generate_text(seed, count=60):
    rng = random.Random(seed)
    phrases = [
        "New York City",
        "of the",
        "of the",
        "É é",
        "a a a a a",
        "x\x01 y",
        "😀 \uffff",
        "end.",
        "b\tc",
        "d;e",
    ]
    return " ".join(rng.choices([*phrases, *"abcdefgh"], k=count))


@pytest.mark.parametrize(
    "mining",
    [SMALL_TASK_CONFIG, CollocationConfig(min_count=3)],
    ids=["many ranges", "one range"],
)
def test_collocations_match_reference(spark, mining):
    languages = ["en", "en", "en", None, "und", "", "two words"]
    rows = [
        (doc_id, _generate_text(doc_id), languages[doc_id % 7]) for doc_id in range(50)
    ]
    rows += [(None, text, "odd") for text in EDGE_CASE_TEXTS * 3] + [
        rows[0],
        (99, _generate_text(99, 3000), "en"),
    ]
    result_df = mine_collocations(
        with_conflicting_columns(documents(spark, rows)).repartition(3), mining
    )
    assert sorted(result_df.collect()) == _reference_phrases(rows, mining)


def test_collocations_match_hand_computed_example(spark):
    rows = [(1, "big red bus. " * 4 + "big red. red bus. red bus. bus", "en")]
    actual = (
        mine_collocations(documents(spark, rows), CollocationConfig(min_count=4))
        .orderBy("rank")
        .collect()
    )
    assert actual == [
        ("en", 1, "red bus", 6, 7, 7, 19, 857_142),
        ("en", 2, "big red bus", 4, 5, 7, 19, 666_666),
    ]


def test_frequent_bigram_does_not_skew_ranges(spark):
    rows = [
        (doc_id, ". ".join(f"of the w{doc_id}x{i} end" for i in range(100)))
        for doc_id in range(20)
    ]
    counts = count_phrases(
        documents(spark, rows), replace(SMALL_TASK_CONFIG, min_count=1)
    )
    arc_counts = [
        size for (size,) in counts.automata.select(length("depths")).collect()
    ]
    assert max(arc_counts) < sum(arc_counts) / 6
    assert counts.paths().filter("slice(path, 2, 4) = array('of', 'the')").select(
        "count"
    ).collect() == [(2000,)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too rare")]])
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    result_df = mine_collocations(documents(spark, rows))
    assert result_df.collect() == [] and result_df.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]


def test_scaled_ratio_is_exact_beyond_64_bits(spark):
    numerator = 9_000_000_000_000_001
    denominator = 18_000_000_000_000_003
    (actual,) = (
        spark.range(1)
        .select(scaled_ratio(2_000_000, lit(numerator), lit(denominator)))
        .first()
    )
    assert actual == 2_000_000 * numerator // denominator == 999_999


def test_top_collocations_query_matches_sql(spark, medium_dir):
    expected = run_sql(queries_sql.TOP_COLLOCATIONS, medium_dir)
    assert len(expected) > 100
    assert_same_rows(queries.top_collocations(spark, medium_dir), expected)
