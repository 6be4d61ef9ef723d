"""Quality filtering by weak supervision, using only built-in Spark functions.

Each rule votes for a text, votes against it, or abstains. Rule accuracies are estimated from their agreement across
the corpus, and a text is kept if its posterior probability of being good meets a threshold. Unlike requiring every
rule to pass, this lets a noisy rule be outvoted. There are only two hard limits: minimum word count and maximum
repetition.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from forewarn.llm.expressions import WORD_PATTERN, index_range, let, find_matches, total
from forewarn.llm.frames import (
    broadcast_if_small,
    with_columns_no_inline,
    document_key,
    nest_row,
    release,
    stored,
    text_or_empty,
)
from forewarn.llm.label_model import LabelModel, fit_label_model

WINDOW_WORDS = 8
_LOWERCASE_WORD_PATTERN = r"(?<!\S)\p{Ll}++\s"
_IRREGULAR_WORD_PATTERN = r"(?<!\S)(?!\p{P}?[\p{L}\p{M}'’-]++\p{P}?(?!\S))\S++"
_NON_ALPHA_WORD_PATTERN = r"(?<!\S)[^\s\p{L}]++(?!\S)"


@dataclass(frozen=True)
class QualityRule:
    """A labeling function: votes good if `part / whole` is at most `good`, bad if at least `bad`, else abstains.

    `part` and `whole` are SQL expressions over the columns of `text_counts`. A rule also abstains when the denominator
    is zero. `knows` lists the categories of low-quality text that the rule is meant to detect.
    """

    name: str
    part: str
    whole: str
    good: float
    bad: float
    knows: tuple[str, ...] = ("junk",)

    def vote(self) -> Column:
        ratio = try_divide(expr(self.part), expr(self.whole))
        return when(ratio <= self.good, 1).when(ratio >= self.bad, -1).otherwise(0)


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.02, 0.1, ("noise", "tables")),
    QualityRule(
        "marks", "n_marks", "word_chars", 0.08, 0.2, ("noise", "tables", "shouting")
    ),
    QualityRule(
        "letterless_words", "n_letterless_words", "n_words", 0.05, 0.15, ("tables",)
    ),
    QualityRule(
        "irregular_words",
        "n_irregular_words",
        "n_words",
        0.1,
        0.2,
        ("noise", "tables", "shouting"),
    ),
    QualityRule(
        "doubled_marks", "n_mark_runs", "n_words", 0.01, 0.1, ("noise", "shouting")
    ),
    QualityRule(
        "capitals", "n_capitals", "word_chars - n_marks", 0.15, 0.4, ("shouting",)
    ),
    QualityRule("long_words", "word_chars", "n_words", 8, 15, ("noise",)),
    QualityRule("stutter", "n_stutters", "n_words", 0.08, 0.2, ("repetition",)),
    QualityRule(
        "long_stutter", "n_long_stutters", "n_words", 0.02, 0.1, ("repetition",)
    ),
    QualityRule(
        "small_vocabulary",
        "ln(n_words) - ln(n_distinct_words)",
        "ln(n_words)",
        0.15,
        0.3,
        ("repetition",),
    ),
    QualityRule(
        "repeated_passages", "n_repeat_words", "n_words", 0.05, 0.2, ("repetition",)
    ),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.4, ("repetition",)),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality filter settings: the rules, the minimum posterior probability, and the two hard limits."""

    rules: tuple[QualityRule, ...] = RULES
    min_quality: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30

    def votes(self) -> list[Column]:
        return [rule.vote() for rule in self.rules]

    def fit(self, counts: DataFrame) -> LabelModel:
        """Fit a label model that estimates rule accuracies from the counts of all texts."""
        categories = sorted(
            {category for rule in self.rules for category in rule.knows}
        )
        return fit_label_model(
            counts,
            self.votes(),
            [
                [category in rule.knows for rule in self.rules]
                for category in categories
            ],
        )

    def verdict(self, model: LabelModel) -> dict[str, Column]:
        """Build the `base_failed` (a hard limit is violated), `kept` and posterior `quality` columns from the counts."""
        n_words = col("n_words")
        quality = model.posterior(self.votes())
        base_failed = (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return {
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= self.min_quality),
            "quality": quality,
        }


def text_counts(df: DataFrame) -> DataFrame:
    """Replace the `text` column, which must not be null, with the counts used by the rules.

    Words are split on ASCII whitespace and lines on line feeds. Blank lines are not counted.
    """
    text, words, lines, residual_text = map(col, ("text", "words", "lines", "unusual"))
    temp_columns = {
        "words": find_matches(text, WORD_PATTERN),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        # Strip plain lowercase words first: they make up most of the text, and none of the patterns below needs them.
        "unusual": regexp_replace(text, _LOWERCASE_WORD_PATTERN, ""),
    }

    def count_matches(pattern: str) -> Column:
        return size(find_matches(residual_text, pattern))

    def equals_previous(word: Column, i: Column) -> Column:
        return word.eqNullSafe(get(words, i - 1))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": size(lines),
        "n_marks": count_matches(r"[^\p{L}\p{M}\p{N}\s]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_letterless_words": count_matches(_NON_ALPHA_WORD_PATTERN),
        "n_irregular_words": count_matches(_IRREGULAR_WORD_PATTERN),
        "n_mark_runs": count_matches(r"[!?#*$%&|~=_]{2,}"),
        "n_stutters": size(F.filter(words, equals_previous)),
        "n_long_stutters": size(
            F.filter(
                words,
                lambda word, i: equals_previous(word, i) & equals_previous(word, i - 1),
            )
        ),
        "n_distinct_words": size(array_distinct(words)),
    }
    with_counts = with_columns_no_inline(
        with_columns_no_inline(df, **temp_columns),
        **{name: count.cast("long") for name, count in counts.items()}
    )
    return with_counts.drop("text", *temp_columns)


def evaluate_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return `doc_id`, the counts, `base_failed`, `kept` and `quality` for each row. The texts are scanned once.

    A null or empty text has no words, so it fails. Duplicate rows get the same result, and each contributes to the
    label model fit. Limits are inclusive. Null ids are passed through, other columns are ignored, and empty input
    gives empty output.
    """
    counts = stored(
        text_counts(docs.select("doc_id", text_or_empty().alias("text"))), "text-counts"
    )
    return counts.withColumns(policy.verdict(policy.fit(counts)))


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as kept, with all their columns."""
    scored = evaluate_quality(
        docs.select(document_key().alias("doc_id"), "text"), policy
    )
    rejected_ids = stored(
        scored.filter("not kept").select("doc_id").distinct(), "rejected"
    )
    return release(
        nest_row(docs, doc_id=document_key()).join(
            broadcast_if_small(rejected_ids), "doc_id", "left_anti"
        )
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a window (n-gram) that occurs more than once, including its first occurrence.

    Windows are compared by 64-bit hash, and only within one text, so the collision risk is negligible.
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, i - 1)["window"],
                get(sorted_entries, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
            )
        )

    def count_repeated_words(windows: Column) -> Column:
        entries = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(
            let(let(sort_array(entries), find_duplicate_starts), count_covered_words)
        )

    def hash_windows(bigrams: Column) -> Column:
        starts = index_range(size(words) - WINDOW_WORDS + 1)
        return transform(
            starts,
            lambda start: xxhash64(
                *(bigrams[start + offset] for offset in range(0, WINDOW_WORDS, 2))
            ),
        )

    bigram_hashes = transform(words, lambda word, i: xxhash64(word, get(words, i + 1)))
    return let(let(bigram_hashes, hash_windows), count_repeated_words)
