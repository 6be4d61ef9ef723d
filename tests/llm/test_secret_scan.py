"""All keys, passwords and tokens in this file are synthetic test data."""

import ast
import hashlib
import random
import re
from collections import Counter
from pathlib import Path
from statistics import NormalDist
from string import ascii_letters, ascii_lowercase

import numpy as np
import pyspark
import pytest
from pyspark.sql.functions import col

from forewarn.llm.queries import secret_report
from forewarn.llm.randomness import (
    ENCODINGS,
    WEIGHTED_SCORE_STD,
    SCORE_WEIGHTS,
    assess_randomness,
    fit_cutoffs,
    is_random,
)
from forewarn.llm.secret_scan import find_secrets, mask_secrets
from forewarn.schemas import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
FAKE_SECRET = "q7Xk2LmZ9pRw4TbV8nYc3HsJ6dFg1AeU"


def reference_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def random_tokens(encoding, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def make_token_df(spark, tokens):
    return create_small_df(spark, [(token,) for token in tokens], {"token": "string"})


def assess_tokens(spark, tokens):
    return [
        result
        for (result,) in make_token_df(spark, tokens)
        .select(assess_randomness(col("token")))
        .collect()
    ]


def test_known_patterns_match_brute_force(spark, tmp_path):
    fragments = [
        "token",
        "SECRET",
        "Api_Key",
        "apikey",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "😀",
        "AKIA",
        "ABCDEF7",
        "0123abcd",
        "é",
    ]
    rng = random.Random(0)
    boundary_texts = [
        "AKIA" + "B" * 13,
        "AKIA" + "B" * 14,
        "a" * 15,
        "a" * 16,
        "token=" + "x" * 11,
        "token=secret: " + "x" * 12,
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "😀 0123456789abcdef0 " * 20_000,
        *fuzz_texts,
    ]
    rows = [*enumerate(texts), (8, texts[8]), (None, texts[8])]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = secret_report(spark, str(tmp_path)).collect()
    expected = Counter()
    for doc_id, text in rows:
        spans = reference_spans(text)
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        )
        expected[
            doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()
        ] += 1
    assert Counter(row[:5] for row in report) == expected
    for row in report:
        pattern_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("random")
        )
        assert hashlib.sha256(pattern_spans.encode()).hexdigest() == row.base_sha256


@pytest.mark.parametrize(
    ("encoding", "length"),
    [("hex", 40), ("base32", 32), ("base62", 24), ("base64", 300)],
)
def test_random_tokens_have_approximately_uniform_p_values(spark, encoding, length):
    results = assess_tokens(spark, random_tokens(encoding, length, 1500))
    p_values = np.array([result.p_value for result in results])
    assert (
        Counter(result.stratum for result in results)
        .most_common(1)[0][0]
        .startswith(f"{encoding}/")
    )
    assert np.mean(p_values < 0.001) < 0.005
    assert np.mean(p_values < 0.1) == pytest.approx(0.1, abs=0.035)
    assert np.mean(p_values < 0.5) == pytest.approx(0.5, abs=0.08)


def test_patterned_tokens_fail_randomness_test(spark):
    patterned = [
        "a1" * 20,
        "0123456789abcdef" * 3,
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "Version" + "0" * 20,
    ]
    assert all(result.p_value < 0.001 for result in assess_tokens(spark, patterned))


def test_stratum_dominated_by_non_secrets_gets_stricter_cutoff(spark):
    rng = random.Random(0)
    words = "Get Set User Name File Path List Item Read Write Max Count Json Query Block".split()
    names = ["".join(rng.sample(words, 5)) + str(i % 10) for i in range(3000)]
    keys = [*random_tokens("base62", 24, 300), *random_tokens("base62", 48, 300)]
    baseline_cutoffs, mixed_cutoffs = (
        fit_cutoffs(make_token_df(spark, tokens), 0.05)
        for tokens in (keys, keys + names)
    )
    assert (
        baseline_cutoffs["base62/16"]
        == baseline_cutoffs["base62/32"]
        == mixed_cutoffs["base62/32"]
        == 0.001
    )
    assert mixed_cutoffs["base62/16"] > 0.001
    false_positive_flags = [
        result.p_value >= mixed_cutoffs.get(result.stratum, 1)
        for result in assess_tokens(spark, set(names))
    ]
    assert sum(false_positive_flags) <= 0.05 * 300


@pytest.fixture(scope="module")
def identifiers():
    """Return the identifiers of 16 or more characters in PySpark's SQL and ML packages."""
    trees = (
        ast.parse(file.read_text())
        for file in Path(pyspark.__file__).parent.glob("[ms]*l/**/*.py")
    )
    nodes = (node for tree in trees for node in ast.walk(tree))
    names = {
        getattr(node, field, None)
        for node in nodes
        for field in ("id", "attr", "name", "arg")
    }
    return sorted(
        name
        for name in names
        if isinstance(name, str) and re.fullmatch(r"(?a)\w{16,}", name)
    )


@pytest.mark.parametrize(("ordinary", "keys"), [(100, 40), (2000, 100), (2000, 1500)])
def test_observed_false_discovery_rate_is_within_target(
    spark, identifiers, ordinary, keys
):
    rng = random.Random(keys)
    key_formats = [
        (ENCODINGS[name], length)
        for name in ("base32", "base36", "base62", "base64")
        for length in (20, 24, 32, 40)
    ]
    injected_keys = {
        "".join(rng.choices(alphabet, k=length))
        for alphabet, length in rng.choices(key_formats, k=keys)
    }
    tokens_df = make_token_df(
        spark, [*rng.sample(identifiers, ordinary), *sorted(injected_keys)]
    )
    classified = tokens_df.select(
        "token", is_random(col("token"), fit_cutoffs(tokens_df, 0.05))
    ).collect()
    detected = {token for token, is_flagged in classified if is_flagged}
    assert len(detected - injected_keys) <= 0.05 * len(detected)
    assert len(detected & injected_keys) >= 0.9 * keys


def test_randomness_p_values_match_reference_statistics(spark):
    alphabet = ENCODINGS["base62"]
    letters_by_frequency = ENCODINGS["lower_letters"]

    def chi_square_z_score(observed, expected):
        dof = len(expected) - 1
        chi_square = ((np.array(observed) - expected) ** 2 / expected).sum()
        return (np.cbrt(chi_square / dof) - 1 + 2 / (9 * dof)) / np.sqrt(2 / (9 * dof))

    def compute_z_scores(token):
        symbols = np.array(list(map(alphabet.index, token)))
        n = len(token)
        signs = np.sign(symbols - 30.5)
        standardized = (symbols - 30.5) / np.arange(62).std()
        ranks = np.array(
            [
                letters_by_frequency.index(letter)
                for letter in token.lower()
                if letter.isalpha()
            ]
        )
        class_counts = Counter(
            c.isalpha()
            and 1 + 2 * c.isupper() + (letters_by_frequency.index(c.lower()) > 12)
            for c in token
        )
        return (
            chi_square_z_score(np.bincount(symbols, minlength=62), np.full(62, n / 62)),
            signs[1:] @ signs[:-1] / np.sqrt(n - 1),
            standardized[1:] @ standardized[:-1] / np.sqrt(n - 1),
            chi_square_z_score(
                [class_counts[char_class] for char_class in range(5)],
                np.array([10, 13, 13, 13, 13]) * n / 62,
            ),
            (12.5 - ranks).sum() / np.arange(26).std() / np.sqrt(len(ranks)),
        )

    tokens = random_tokens("base62", 400, 40)
    expected = [
        NormalDist().cdf(
            -np.dot(SCORE_WEIGHTS, compute_z_scores(token)) / WEIGHTED_SCORE_STD
        )
        for token in tokens
    ]
    assert [result.p_value for result in assess_tokens(spark, tokens)] == pytest.approx(
        expected, abs=0.01
    )


def test_detects_prefixed_random_keys_and_ignores_prose(spark):
    texts = [
        f"😀 use {FAKE_SECRET}.",
        f"https://a.example/v1/live_{FAKE_SECRET}",
        prose(0, 3000),
        "Donaudampfschifffahrtsgesellschaft",
    ]
    secrets_df = find_secrets(documents(spark, enumerate(texts)))
    spans = [
        [text[s.start : s.end] for s in row.secrets]
        for text, row in zip(texts, secrets_df.collect(), strict=True)
    ]
    assert (
        spans[0] == [FAKE_SECRET] and FAKE_SECRET in spans[1] and spans[2:] == [[], []]
    )
    assert_no_python_udfs(secrets_df)
    assert "Exchange" not in get_physical_plan(secrets_df)


def test_short_and_digit_free_keys_are_masked(spark):
    rng = random.Random(0)
    key_formats = [
        (ENCODINGS["base32"], 16),
        (ENCODINGS["upper_hex"], 18),
        (ascii_letters, 20),
        (ascii_lowercase, 32),
    ]
    rows = [
        (n, "".join(rng.choices(alphabet, k=length)))
        for n, (alphabet, length) in enumerate(key_formats)
        for _ in range(100)
    ]
    masked_counts = Counter(
        row.doc_id
        for row in mask_secrets(documents(spark, rows)).collect()
        if row.text == "[REDACTED]"
    )
    assert min(masked_counts[doc_id] for doc_id in range(len(key_formats))) >= 97


def test_long_words_do_not_raise_cutoff_for_mixed_case_keys(spark):
    rng = random.Random(0)
    words = [
        "".join(rng.sample("inter nation alis ation contra sent ment".split(), 5))
        for _ in range(500)
    ]
    tokens = [*words, *map(str.capitalize, words), *random_tokens("letters", 20, 30)]
    assert fit_cutoffs(make_token_df(spark, tokens), 0.05) == {"letters/16": 0.001}


def test_long_words_and_identifiers_are_not_masked(spark):
    text = "internationalization responsibilities Verantwortlichkeit state-of-the-art usr/share/dictionary"
    text += " covid19vaccination Windows2019Server docs/chapter3/index ISO8601DateFormatter maxRecordsPerBatch"
    assert mask_secrets(documents(spark, [(1, text)])).first().text == text


def test_masking_changes_only_secrets(spark):
    cases = {
        f'😀 token = "{"0a1b2c3d" * 3}" \ufeffend': '😀 token = "[REDACTED]" \ufeffend',
        f"{FAKE_SECRET}\ufeff{FAKE_SECRET}": "[REDACTED]\ufeff[REDACTED]",
        f"\ufeff{'AKIA' + 'Z' * 16}{'f' * 16}": "\ufeff[REDACTED][REDACTED]",
        f"{'f' * 16} é " * 20_000: "[REDACTED] é " * 20_000,
        **{text: text for text in (*EDGE_CASE_TEXTS, prose(1))},
    }
    docs = with_conflicting_columns(documents(spark, enumerate(cases)))
    masked_df = mask_secrets(docs)
    assert [row.text for row in masked_df.collect()] == list(cases.values())
    assert masked_df.drop("text").collect() == docs.drop("text").collect()


def test_mask_secrets_handles_empty_input(spark):
    assert mask_secrets(documents(spark, [])).isEmpty()
