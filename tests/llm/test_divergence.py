"""Test the source audit against a pure-Python reference. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from forewarn.llm import queries, queries_sql
from forewarn.llm.divergence import AuditConfig, audit_sources, count_terms
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

AUDIT_CONFIG = AuditConfig(min_documents=3, top_terms=4)
SMALL_TASK_CONFIG = replace(
    AUDIT_CONFIG, digest_bits=3, shard_bytes=1500, tile_terms=8, tile_sources=2
)
TERMS = [
    "Alpha",
    "beta",
    "É",
    "é",
    "😀",
    "\uffff",
    "a_b",
    "x1y",
    *(f"t{letter}" for letter in "abcdefghijklmnop"),
]


def _build_corpus():
    rng = random.Random(0)
    sources = ["hot", "hot", "hot", "b", "B", None, "", "😀"]
    rows = [
        (
            doc_id,
            " ".join(rng.choices(TERMS[doc_id % 8 :], k=12)),
            rng.choice(["en", None]),
            sources[doc_id % 8],
        )
        for doc_id in range(120)
    ]
    rows += [(None, text, "en", "odd") for text in EDGE_CASE_TEXTS] + [
        rows[0],
        (200, "beta rare " * 30_000, "en", "long"),
    ]
    tied_rows = [
        (300, "tie f e d c \uffff 😀", "tied", "one"),
        (301, "z z z z z z z z z", "tied", "other"),
    ] * 3
    return [
        *rows,
        *tied_rows,
        (400, None, "en", "silent"),
        (401, "few", "bare", "x"),
        (402, "", "bare", "y"),
    ]


def _reference_audit(rows, config):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
            re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freq[lang or ""].update(set(terms))

    def smoothed_rates(term_counts, vocabulary):
        total = sum(term_counts[term] + 2 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocabulary
        }

    def divergence(p, q):
        return (p - q) ** 2 // (p + q)

    results = []
    for lang, sources in counts.items():
        vocabulary = [
            term
            for term, count in doc_freq[lang].items()
            if count >= config.min_documents
        ]
        baseline = smoothed_rates(sum(sources.values(), Counter()), vocabulary)
        source_rates = {
            source: smoothed_rates(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, p in source_rates.items():
            pairs = [
                (-sum(divergence(p[t], q[t]) for t in vocabulary), other)
                for other, q in source_rates.items()
                if other != source
            ]
            terms = [
                (-divergence(p[t], baseline[t]), t)
                for t in vocabulary
                if sources[source][t] and p[t] > baseline[t]
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[: config.top_terms]),
            ):
                results += [
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                ]
    return sorted(results)


def test_audit_matches_reference(spark):
    result_df = audit_sources(
        with_conflicting_columns(documents(spark, _build_corpus())), AUDIT_CONFIG
    )
    assert sorted(result_df.collect()) == _reference_audit(
        _build_corpus(), AUDIT_CONFIG
    )


def test_audit_is_unaffected_by_hash_collisions_and_small_tiles(spark, no_broadcasts):
    result_df = audit_sources(
        documents(spark, _build_corpus()).repartition(3), SMALL_TASK_CONFIG
    )
    assert sorted(result_df.collect()) == _reference_audit(
        _build_corpus(), AUDIT_CONFIG
    )


def test_colliding_terms_are_split_and_counts_have_only_integer_columns(spark):
    term_stats = count_terms(documents(spark, _build_corpus()), SMALL_TASK_CONFIG)
    term_rows = term_stats.spellings.collect()
    assert (
        len({row.digest for row in term_rows})
        <= 8
        < len({(row.digest, row.split) for row in term_rows})
    )
    assert {dtype for _, dtype in term_stats.counts.dtypes} == {"bigint", "int"}


def test_empty_input_returns_empty_result(spark):
    result_df = audit_sources(documents(spark, []))
    assert result_df.collect() == [] and result_df.dtypes[-2:] == [
        ("value", "bigint"),
        ("rank", "int"),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_source_audit_query_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        queries.source_audit(spark, data_dir),
        run_sql(queries_sql.SOURCE_AUDIT, data_dir),
    )
