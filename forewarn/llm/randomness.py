"""Detect random tokens, such as keys, using only built-in Spark functions.

A token's encoding is the smallest alphabet that contains it. The tests below share the null hypothesis that its
symbols are independent uniform draws from that alphabet, so p-values are uniform for random tokens and small otherwise:

* chi-squared uniformity: over single symbols, over character pools such as digits, and as a trend toward common letters;
* a runs test over the two halves of the alphabet;
* serial correlation.

The tests have low power on short tokens, so the p-value cutoff is fitted per encoding and length.
Tokens without digits have separate encodings, so long words and identifiers don't raise the cutoff for other keys.
"""

import math
import re
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_remove,
    cbrt,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    exp,
    greatest,
    inline,
    instr,
    least,
    lit,
    lower,
    signum,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from forewarn.llm.expressions import index_range, let, find_matches, total

# Letters in descending order of frequency in prose. Keys are uniform under any ordering, but under this one words
# concentrate in the lower half of the alphabet, which the runs and serial tests detect.
_LETTERS_BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz"
_LETTER_ENCODINGS = {
    "lower_letters": _LETTERS_BY_FREQUENCY,
    "upper_letters": _LETTERS_BY_FREQUENCY.upper(),
    "letters": _LETTERS_BY_FREQUENCY + _LETTERS_BY_FREQUENCY.upper(),
    "base64_letters": "/" + _LETTERS_BY_FREQUENCY + _LETTERS_BY_FREQUENCY.upper() + "+",
    "base64url_letters": "-_" + _LETTERS_BY_FREQUENCY + _LETTERS_BY_FREQUENCY.upper(),
}

# Common key alphabets. The first match wins, so each one is listed before its supersets.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    **_LETTER_ENCODINGS,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
CUTOFFS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.25)

# Character classes, with the letters of each case split into a common and a rare half.
_CHAR_POOLS = (
    digits,
    _LETTERS_BY_FREQUENCY[:13],
    _LETTERS_BY_FREQUENCY[13:],
    _LETTERS_BY_FREQUENCY[:13].upper(),
    _LETTERS_BY_FREQUENCY[13:].upper(),
    "+/-_",
)

# A token is a near miss if its p-value is below the cutoff by at most this factor.
_NEAR_MISS_FACTOR = 30

# The last penalty is effectively infinite, so it forces every stratum to stay within its own budget.
_EXCESS_PENALTIES = (4, 8, 20, 1e30)

# Effect size of a word, in standard deviations per square root of its length. Identifiers and paths deviate more.
_WORD_EFFECT = 0.8

# Weights of the uniformity, runs, serial, pooled and trend scores, and the standard deviation of the weighted sum for
# random tokens. The weights reflect each test's power against source code identifiers.
SCORE_WEIGHTS = (0.4, 0.2, 0.2, 1.0, 1.0)
WEIGHTED_SCORE_STD = 1.65

# A single z-score above this threshold indicates a non-random token regardless of the other scores.
_PLAIN_PATTERN = 4.5


class _CutoffCandidate(NamedTuple):
    """A stratum's discovery count at one cutoff, and its estimated false discoveries in excess of the allowed rate."""

    cutoff: float | None
    passed: int
    excess: float


def assess_randomness(token: Column) -> Column:
    """Return a struct of the token's `stratum` (encoding and length rounded down to a power of two) and `p_value`.

    The token must match one of the encodings and have at least two characters. Capitalized words get separate strata,
    because they would otherwise hide mixed-case keys.
    """

    def build_encoding_struct(name: str, alphabet: str) -> Column:
        shares = [
            len(set(pool) & set(alphabet)) / len(alphabet) for pool in _CHAR_POOLS
        ]
        letters = "".join(
            letter for letter in _LETTERS_BY_FREQUENCY if letter in alphabet.lower()
        )
        fields = {
            "name": name,
            "alphabet": alphabet,
            "shares": shares,
            "letters": letters,
        }
        return struct(*(lit(value).alias(field) for field, value in fields.items()))

    def assess_with_encoding(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        size = F.length(encoding["alphabet"]).cast("double")
        symbols = transform(
            split(token, ""), lambda character: instr(alphabet, character) - 1
        )
        tests = uniformity_score, runs_score, serial_score
        symbol_scores = let(
            symbols, lambda values: array(*(test(values, size) for test in tests))
        )
        pool_scores = array(
            pooled_uniformity_score(token, encoding["shares"]),
            trend_score(token, encoding["letters"]),
        )
        length_bucket = F.pow(2, F.length(F.bin(F.length(token))) - 1).cast("long")
        stratum = concat_ws(
            "/",
            encoding["name"],
            length_bucket,
            when(token.rlike("^[A-Z][a-z]+$"), "capitalized"),
        )
        return struct(
            stratum.alias("stratum"),
            let(concat(symbol_scores, pool_scores), _combined_p_value).alias("p_value"),
        )

    matching_encodings = (
        when(
            token.rlike(f"^[{re.escape(alphabet)}]+$"),
            build_encoding_struct(name, alphabet),
        )
        for name, alphabet in ENCODINGS.items()
    )
    return let(coalesce(*matching_encodings), assess_with_encoding)


def fit_cutoffs(tokens: DataFrame, false_discovery_rate: float) -> dict[str, float]:
    """Return each stratum's minimum p-value for classifying a token as random, omitting strata with no discoveries.

    Each distinct `token` counts once. Only a histogram is collected to the driver: a few bins per encoding and length
    bucket.
    """
    assessed_df = (
        tokens.select("token")
        .distinct()
        .select(inline(array(assess_randomness(col("token")))))
    )
    p_value = col("p_value")
    pass_counts = array(*(count_if(p_value >= cutoff) for cutoff in CUTOFFS))
    near_miss_counts = array(
        *(
            count_if((p_value < cutoff) & (p_value >= cutoff / _NEAR_MISS_FACTOR))
            for cutoff in CUTOFFS
        )
    )
    candidates = {}
    for stratum, *counts in (
        assessed_df.groupBy("stratum").agg(pass_counts, near_miss_counts).collect()
    ):
        length, candidates[stratum] = int(stratum.split("/")[1]), [
            _CutoffCandidate(None, 0, 0.0)
        ]
        for cutoff, passed, near_misses in zip(CUTOFFS, *counts, strict=True):
            excess = (
                estimate_false_discoveries(cutoff, length, passed, near_misses)
                - false_discovery_rate * passed
            )
            candidates[stratum].append(_CutoffCandidate(cutoff, passed, excess))

    # All strata share one false discovery budget, which helps the sparse ones. Each picks its best candidate under a
    # penalty per excess false discovery, and the penalty increases until the overall rate is met.
    for penalty in _EXCESS_PENALTIES:
        selected = {
            name: max(options, key=lambda c: c.passed - penalty * max(c.excess, 0))
            for name, options in candidates.items()
        }
        if sum(candidate.excess for candidate in selected.values()) <= 0:
            break
    return {
        stratum: candidate.cutoff
        for stratum, candidate in selected.items()
        if candidate.passed
    }


def estimate_false_discoveries(
    cutoff: float, length: int, passed: int, near_misses: int
) -> float:
    """Conservatively estimate how many of the tokens that pass a cutoff are not random.

    Non-random tokens get rarer toward high p-values, so the near misses bound how many of them pass, as in the mirror
    estimate of Barber and Candès (2015). The expected number of random near misses is subtracted. A small corpus may
    have no near misses by chance, so one extra word is always added, weighted by the probability that a word of this
    length passes.
    """
    random_near_misses = passed * cutoff * (1 - 1 / _NEAR_MISS_FACTOR) / (1 - cutoff)
    word_pass_probability = NormalDist(_WORD_EFFECT * math.sqrt(length)).cdf(
        NormalDist().inv_cdf(1 - cutoff)
    )
    return max(0.0, near_misses - random_near_misses) + word_pass_probability


def is_random(token: Column, cutoffs: dict[str, float]) -> Column:
    """Return whether the token's p-value meets the cutoff for its stratum."""
    if not cutoffs:
        return lit(False)
    cutoff_map = create_map(
        *(lit(item) for pair in sorted(cutoffs.items()) for item in pair)
    )
    meets_cutoff = let(
        assess_randomness(token),
        lambda result: result["p_value"]
        >= try_element_at(cutoff_map, result["stratum"]),
    )
    return coalesce(meets_cutoff, lit(False))


def uniformity_score(values: Column, size: Column) -> Column:
    """Return Pearson's chi-squared statistic over an alphabet of `size` symbols, as a z-score.

    Tokens are often shorter than their alphabet, so the statistic is matched to a chi-squared distribution by its exact
    mean, variance and skewness before the Wilson-Hilferty transform is applied.
    """
    n = F.size(values).cast("double")
    squared_counts = transform(
        array_distinct(values),
        lambda value: (n - F.size(array_remove(values, value))) ** 2,
    )
    deviation = (
        (total(squared_counts, "double") + _jitter(values, "uniformity")) * size / n
        - n
        - (size - 1)
    )
    variance = 2 * (size - 1) * (n - 1) / n
    third_moment = 2 * variance * (size + 2 * n - 6) / n

    def to_z_score(dof: Column) -> Column:
        cbrt_variance = 2 / (9 * dof)
        return (
            cbrt(1 + deviation * sqrt(2 / (dof * variance))) - 1 + cbrt_variance
        ) / sqrt(cbrt_variance)

    return let(8 * variance**3 / third_moment**2, to_z_score)


def pooled_uniformity_score(token: Column, shares: Column) -> Column:
    """Return Pearson's chi-squared over the character pools as a z-score, given their `shares` of the alphabet."""
    counts = array(*(_count_chars(token, pool) for pool in _CHAR_POOLS))
    n = F.length(token)
    terms = zip_with(
        counts,
        shares,
        lambda count, share: try_divide((count - n * share) ** 2, n * share),
    )

    def to_z_score(cells: Column) -> Column:
        cbrt_variance = 2 / (9 * (F.size(cells) - 1))
        return (
            cbrt(total(cells, "double") / (F.size(cells) - 1)) - 1 + cbrt_variance
        ) / sqrt(cbrt_variance)

    return let(array_compact(terms), to_z_score)


def trend_score(token: Column, letters: Column) -> Column:
    """Return the linear component of chi-squared: the token's bias toward the start of `letters`, ignoring case."""
    size = F.length(letters).cast("double")
    token_letters = find_matches(lower(token), "[a-z]")
    rank_scores = transform(
        token_letters,
        lambda letter: ((size + 1) / 2 - instr(letters, letter))
        / sqrt((size**2 - 1) / 12),
    )
    return let(
        rank_scores,
        lambda scores: total(scores, "double") / sqrt(greatest(F.size(scores), lit(1))),
    )


def runs_score(values: Column, size: Column) -> Column:
    """Return the z-score of a runs test over the lower and upper halves of the alphabet."""
    signs = transform(values, lambda value: signum(value - (size - 1) / 2))
    return (_sum_adjacent_products(signs) + _jitter(values, "runs")) / sqrt(
        F.size(values) - 1
    )


def serial_score(values: Column, size: Column) -> Column:
    """Return the lag-1 serial correlation of the symbols, as a z-score."""
    standardized = transform(
        values, lambda value: (value - (size - 1) / 2) / sqrt((size**2 - 1) / 12)
    )
    return _sum_adjacent_products(standardized) / sqrt(F.size(values) - 1)


def _sum_adjacent_products(numbers: Column) -> Column:
    return let(
        numbers,
        lambda x: total(
            transform(index_range(F.size(x) - 1), lambda i: x[i] * x[i + 1]), "double"
        ),
    )


def _jitter(values: Column, test_name: str) -> Column:
    """Return deterministic per-token noise in [-1, 1). It smooths counts that step by two, keeping p-values uniform."""
    return F.hash(values, lit(test_name)) / float(1 << 31)


def _count_chars(token: Column, characters: str) -> Column:
    return (F.length(token) - F.length(translate(token, characters, ""))).cast("double")


def _combined_p_value(scores: Column) -> Column:
    """Combine the scores into a p-value by Stouffer's weighted method, since words and identifiers raise all of them."""
    combined = (
        sum(weight * scores[i] for i, weight in enumerate(SCORE_WEIGHTS))
        / WEIGHTED_SCORE_STD
    )
    alternation_score = -least(scores[1], scores[2])
    max_score = greatest(array_max(scores), alternation_score)
    return let(
        greatest(combined, when(max_score > _PLAIN_PATTERN, max_score)),
        _normal_upper_tail,
    )


def _normal_upper_tail(z: Column) -> Column:
    """Approximate the standard normal upper tail to within 0.3%, following Börjesson and Sundberg (1979)."""
    tail = (
        exp(-z * z / 2)
        / math.sqrt(2 * math.pi)
        / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
    )
    return when(z >= 0, tail).otherwise(1 - tail)
