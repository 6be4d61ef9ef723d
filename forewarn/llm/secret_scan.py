"""Detect and mask credentials using only built-in Spark functions, without shuffling document text.

Three regex patterns detect secrets with a known format. Any other long token that contains a letter is reported as
kind `random` if it passes the tests in `randomness`, using cutoffs fitted in a first pass over the whole corpus.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    decode,
    encode,
    explode,
    flatten,
    get,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from forewarn.llm.expressions import let, find_matches, cumulative_sum
from forewarn.llm.frames import with_columns_no_inline, nest_row, release, text_or_empty
from forewarn.llm.randomness import fit_cutoffs, is_random

RANDOM_KIND = "random"


@dataclass(frozen=True)
class SecretPattern:
    """A secret regex. Capture `group` is the value, which must end the match and have at least `min_length` characters."""

    pattern: str
    group: int = 0
    min_length: int = 0

    def locate(self, text: Column) -> Column:
        """Return the matches in `text` as structs of `start`, `end` and `value`."""

        def add_offsets(values: Column) -> Column:
            matches = find_matches(text, self.pattern)
            gaps = F.slice(split(text, self.pattern), 1, size(values))
            ends = cumulative_sum(
                zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
            )
            spans = zip_with(
                matches, ends, lambda match, end: array(end - length(match), end)
            )
            match_structs = zip_with(
                spans,
                values,
                lambda span, value: _match_struct(span[0], span[1], value),
            )
            valid_matches = F.filter(
                match_structs, lambda match: length(match["value"]) >= self.min_length
            )
            return when(size(values) > 0, valid_matches).otherwise(array())

        return let(find_matches(text, self.pattern, self.group), add_offsets)


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": SecretPattern(_ASSIGNMENT_PATTERN, group=2, min_length=12),
    "access": SecretPattern("AKIA[A-Z0-9]{14,}"),
    "hex": SecretPattern("[0-9a-f]{16,}"),
}
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)


@dataclass(frozen=True)
class SecretPolicy:
    """The minimum token length and accepted false discovery rate for the randomness tests, and the mask string."""

    min_token_length: int = 16
    false_discovery_rate: float = 0.05
    mask: str = "[REDACTED]"


def find_secrets(docs: DataFrame, policy: SecretPolicy = SecretPolicy()) -> DataFrame:
    """Add `secrets`: structs of `kind`, `start`, `end` and `value_start`, sorted by start, then `SECRET_KINDS` order.

    Offsets are zero-based code points, with `end` exclusive. An `assign` span includes its keyword, and the secret
    itself begins at `value_start`. Spans of different kinds may overlap. Null or empty text has no secrets, and long
    text is scanned in full. All rows (including duplicates) and columns are kept; an existing `secrets` is replaced.
    """
    return release(_scan_documents(docs, policy), secrets=col("secrets"))


def mask_secrets(docs: DataFrame, policy: SecretPolicy = SecretPolicy()) -> DataFrame:
    """Replace each secret in `text` with the mask, merging overlapping spans. Null text stays null."""
    secrets = col("secrets")
    masked = _mask_spans(
        col("text"), secrets["value_start"], secrets["end"], policy.mask
    )
    return release(
        _scan_documents(docs, policy),
        text=when(size(secrets) > 0, masked).otherwise(col("row.text")),
    )


def candidates(text: Column, min_length: int) -> Column:
    """Return the tokens to test, in order: long runs of one alphabet that contain a letter. All-digit runs are `hex`.

    A run joined by `+/` or `-_` is a candidate both whole and in parts, so a prefix or a path can't hide a key.
    """
    alphabet_patterns = [
        SecretPattern(f"[A-Za-z0-9{extra_chars}]{{{min_length},}}")
        for extra_chars in ("", "+/", "_-")
    ]

    def has_letter(match: Column) -> Column:
        return match["value"].rlike("[A-Za-z]")

    def extract_tokens(run: Column) -> Column:
        run_matches = F.filter(
            concat(*(pattern.locate(run["value"]) for pattern in alphabet_patterns)),
            has_letter,
        )
        shifted_matches = transform(
            run_matches,
            lambda m: _match_struct(
                run["start"] + m["start"], run["start"] + m["end"], m["value"]
            ),
        )
        return let(
            sort_array(shifted_matches),
            lambda matches: F.filter(
                matches, lambda m, i: ~m.eqNullSafe(get(matches, i - 1))
            ),
        )

    run_pattern = SecretPattern(f"(?<![\\w+/-])[\\w+/-]{{{min_length},}}")
    return flatten(transform(run_pattern.locate(text), extract_tokens))


def _match_struct(start: Column, end: Column, value: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"), value.alias("value"))


def _scan_documents(docs: DataFrame, policy: SecretPolicy) -> DataFrame:
    nested_df = nest_row(docs, text=text_or_empty())
    text = col("text")
    tokens = candidates(text, policy.min_token_length)
    cutoffs = fit_cutoffs(
        nested_df.select(explode(tokens["value"]).alias("token")),
        policy.false_discovery_rate,
    )
    matches_by_kind = [pattern.locate(text) for pattern in SECRET_PATTERNS.values()]
    matches_by_kind.append(
        F.filter(tokens, lambda token: is_random(token["value"], cutoffs))
    )

    def build_sort_keys(kind_index: int) -> Column:
        def to_sort_key(match: Column) -> Column:
            return array(
                match["start"],
                lit(kind_index),
                match["end"],
                match["end"] - length(match["value"]),
            )

        return transform(matches_by_kind[kind_index], to_sort_key)

    def to_secret_struct(key: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[key[1]].alias("kind")
        return struct(
            kind,
            key[0].alias("start"),
            key[2].alias("end"),
            key[3].alias("value_start"),
        )

    sorted_keys = sort_array(concat(*map(build_sort_keys, range(len(SECRET_KINDS)))))
    return with_columns_no_inline(
        nested_df, secrets=transform(sorted_keys, to_secret_struct)
    )


def _mask_spans(text: Column, starts: Column, ends: Column, mask: str) -> Column:
    """Mask the spans. With starts and ends sorted separately, unmasked text lies between an end and the next start."""
    gap_starts = concat(array(lit(0)), sort_array(ends))
    gap_ends = concat(sort_array(starts), array(length(text)))
    gaps = zip_with(
        gap_starts, gap_ends, lambda start, end: array(start, end).cast("array<int>")
    )
    valid_gaps = F.filter(gaps, lambda gap: gap[0] <= gap[1])

    def build_masked_text(utf32_bytes: Column) -> Column:
        # UTF-32 is fixed-width, so slicing needs no scan from the start. Prepending a BOM preserves a leading U+FEFF.
        def decode_gap(gap: Column) -> Column:
            content = substring(utf32_bytes, 4 * gap[0] + 1, 4 * (gap[1] - gap[0]))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), content), "UTF-32")

        return array_join(transform(valid_gaps, decode_gap), mask)

    return let(encode(text, "UTF-32"), build_masked_text)
