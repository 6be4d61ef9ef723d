import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from forewarn.llm import licenses
from forewarn.llm.license_templates import NOTICES, LicenseTemplate
from forewarn.llm.licenses import find_license_spans, scan_licenses
from forewarn.llm.queries import license_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

PHRASES = {
    "cc-by": ["cc", "by"],
    "gpl": ["general", "public", "license"],
    "reserved": ["all", "rights", "reserved"],
}
NOTICE_WORDS = prose(7, 50).split()
NOTICE_TEMPLATE = LicenseTemplate("mine", " ".join(NOTICE_WORDS), min_score=0.6)


def reference_report(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (n, label)
        for n in range(len(words))
        for label, phrase in PHRASES.items()
        if words[n : n + len(phrase)] == phrase
    ]
    starts = [n for n, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def reference_spans(words, template, ngram_size):
    template_words = template.wording.split()
    width = min(ngram_size, len(template_words))
    diagonals = defaultdict(list)
    ngrams = [
        template_words[n : n + width] for n in range(len(template_words) - width + 1)
    ]
    for position, n in product(range(len(words)), range(len(ngrams))):
        if words[position : position + width] == ngrams[n]:
            diagonals[position - n].append((position, n))
    runs = []
    prev_diagonal = -math.inf
    min_frequency = min(map(ngrams.count, ngrams))
    for diagonal, matches in sorted(diagonals.items()):
        if any(ngrams.count(ngrams[n]) == min_frequency for _, n in matches):
            if diagonal - prev_diagonal > math.floor(
                len(template_words) * (1 - template.min_score)
            ):
                runs.append([])
            runs[-1] += matches
            prev_diagonal = diagonal
    for matches in runs:
        text_positions, template_positions = (
            {start + n for start in starts for n in range(width)}
            for starts in zip(*matches)
        )
        score = min(len(text_positions), len(template_positions)) / max(
            len(template_words), max(text_positions) - min(text_positions) + 1
        )
        if score >= template.min_score:
            yield min(text_positions), max(text_positions), score


def collect_spans(spark, words, templates=(NOTICE_TEMPLATE,)):
    spans_df = find_license_spans(documents(spark, [(1, " ".join(words))]), templates)
    return sorted(spans_df.select("first_word", "last_word", "score").collect())


def test_base_phrases_match_brute_force(spark, tmp_path):
    fragments = "CC|by|cc by|General|public license|ALL rights|reserved|RİGHTS|é|-| |_|\n".split(
        "|"
    )
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by",
        "CC-BY cc by " * 10_000,
        *(" ".join(rng.choices(fragments, k=30)) for _ in range(200)),
    ]
    rows = [
        *enumerate(texts),
        (7, "cc by"),
        (7, "all rights reserved"),
        (None, "x cc by"),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = license_report(spark, str(tmp_path))
    actual = report_df.collect()
    assert Counter(row[:6] for row in actual) == Counter(
        (doc_id, *reference_report(text)) for doc_id, text in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == (row.n_base > 0)
        for row in actual
    )
    assert_no_python_udfs(report_df)


@pytest.mark.parametrize(
    ("gram_words", "route"), [(2, "spark"), (3, "spark"), (4, "no_broadcasts")]
)
def test_edited_notice_spans_match_brute_force(spark, request, gram_words, route):
    request.getfixturevalue(route)
    # The synthetic notices use a small vocabulary so that n-grams repeat. Texts are randomly edited copies of them.
    rng = random.Random(gram_words)
    vocabulary = [f"w{n}" for n in range(9)]
    templates = [
        LicenseTemplate(f"t{size}", " ".join(rng.choices(vocabulary, k=size)), 0.6)
        for size in (1, 2, 12, 30, 45)
    ]
    texts = [
        " ".join(template.wording for template in rng.choices(templates, k=4)).split()
        for _ in range(80)
    ]
    for words in texts:
        for position in rng.choices(range(len(words)), k=rng.randrange(12)):
            words[position : position + rng.randrange(3)] = rng.choices(
                vocabulary, k=rng.randrange(4)
            )
    expected = [
        (doc_id, template.label, *span)
        for (doc_id, words), template in product(enumerate(texts), templates)
        for span in reference_spans(words, template, gram_words)
    ]
    docs = documents(spark, enumerate(", ".join(words).upper() for words in texts))
    spans_df = find_license_spans(docs, templates, gram_words).select(
        "doc_id", "label", "first_word", "last_word", "score"
    )
    assert sorted(spans_df.collect()) == sorted(expected)
    assert sum(score < 1 for *_, score in expected) > 30


def test_non_ascii_letters_are_case_sensitive(spark):
    templates = [LicenseTemplate("mine", "clé kept")]
    assert collect_spans(
        spark, ["CLé", "KEPT", "CLÉ", "kept", "clé", "\u212aept"], templates
    ) == [(0, 1, 1.0)]


def test_tokenizes_texts_once_without_python_udfs(spark, monkeypatch):
    stored_dfs, original_stored = [], licenses.stored
    monkeypatch.setattr(
        licenses,
        "stored",
        lambda df, purpose: stored_dfs.append(df) or original_stored(df, purpose),
    )
    scanned_df = scan_licenses(documents(spark, [(1, "cc by")]))
    (matches_df,) = stored_dfs
    assert_no_python_udfs(matches_df)
    assert get_physical_plan(matches_df).count(
        "regexp_extract_all(text"
    ) == 1 and "regexp_extract_all" not in get_physical_plan(scanned_df)


def test_merges_nearby_diagonals_of_edited_notice_into_one_span(spark):
    words = (
        ["pad"] * 10
        + NOTICE_WORDS[:15]
        + ["new"] * 4
        + NOTICE_WORDS[15:30]
        + NOTICE_WORDS[32:]
        + ["pad"] * 10
    )
    assert collect_spans(spark, words) == [(10, 61, pytest.approx(48 / 52))]


def test_consecutive_notices_with_repeated_ngrams_produce_separate_spans(spark):
    words = [
        *NOTICE_WORDS[:10],
        *NOTICE_WORDS[:4],
        *NOTICE_WORDS[10:20],
        *NOTICE_WORDS[:4],
    ]
    assert collect_spans(
        spark, words * 2, [LicenseTemplate("mine", " ".join(words), 0.5)]
    ) == [(0, 27, 1.0), (28, 55, 1.0)]


def test_rejects_partial_and_scattered_matches_below_min_score(spark):
    assert collect_spans(spark, NOTICE_WORDS[:29]) == []
    assert collect_spans(spark, NOTICE_WORDS[:30]) == [(0, 29, 0.6)]
    assert (
        collect_spans(spark, NOTICE_WORDS[:25] + ["pad"] * 200 + NOTICE_WORDS[25:])
        == []
    )


def test_labels_each_standard_notice(spark):
    docs = documents(
        spark,
        [
            (n, f"{prose(n)} {notice.wording.upper()}")
            for n, notice in enumerate(NOTICES)
        ],
    )
    for row in scan_licenses(docs).collect():
        assert (120, NOTICES[row.doc_id].label, 1.0) in [
            (s.first_word, s.label, s.score) for s in row.licenses
        ]


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
