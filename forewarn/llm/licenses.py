"""License text detection by n-gram matching and diagonal voting, using only built-in Spark functions.

Each word n-gram of a document is joined on its hash to its occurrences in the templates. A match votes for a
*diagonal*: its position in the document minus its position in the template. All matches of an exact copy fall on one
diagonal. An inserted or deleted word shifts later matches to an adjacent one, so nearby diagonals are merged into a span.

Each text is tokenized once and each word is hashed once. An n-gram's hash is computed from its word hashes, and its
text is compared only after a hash match. Only the matches are shuffled, never the document texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from forewarn.llm.expressions import index_range, find_matches
from forewarn.llm.frames import (
    with_columns_no_inline,
    document_key,
    stored,
    text_or_empty,
)
from forewarn.llm.license_templates import TEMPLATES, LicenseTemplate
from forewarn.operators.joins import get_broadcast_limit

# Matches runs of any characters except ASCII punctuation, space and control characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_ABOUT = ["document", "template", "label", "min_score", "length", "width"]


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
) -> DataFrame:
    """Return one row per document span that matches a license template.

    Columns are `doc_id`, `text_hash`, `template` (its index), `label`, `first_word` and `last_word` (zero-based) and
    `score`: the number of verified matching words divided by the template or span length, whichever is greater. Only
    A-Z are lowercased. Duplicate rows produce each span once, and null or empty texts produce none.
    """
    return _merge_matches_into_spans(_match_ngrams(docs, templates, gram_words))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `licenses` (a sorted array of `find_license_spans` structs) for each input row.

    A null or empty text has zero words and an empty array. Rows with a duplicate or null id each get the spans of their
    own text. Other columns are ignored, and empty input produces empty output.
    """
    matches = stored(_match_ngrams(docs, templates, gram_words), "license-votes")
    span = struct("first_word", "last_word", "template", "label", "score")
    by_document = _merge_matches_into_spans(matches).groupBy(
        struct("doc_id", "text_hash").alias("document")
    )
    doc_spans = by_document.agg(collect_list(span).alias("found"))
    word_counts = matches.filter("template is null").select("document", "n_words")
    sorted_spans = coalesce(sort_array("found"), array()).alias("licenses")
    return word_counts.join(doc_spans, "document", "left").select(
        "document.doc_id", "n_words", sorted_spans
    )


def _match_ngrams(
    docs: DataFrame, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    """Return one row per template n-gram match, plus one sentinel row with a null `template` per input row."""
    index = _build_template_ngrams(docs.sparkSession, templates, gram_words)
    counts_by_width = dict(index.groupBy("width").count().collect())
    if sum(counts_by_width.values()) <= get_broadcast_limit(docs.sparkSession):
        index = broadcast(index)

    ngram_hashes = array(
        *(
            xxhash64(*(f"hash{n}" for n in range(width)))
            for width in sorted(counts_by_width) or [gram_words]
        )
    )
    # Add a null sentinel hash at the start of each text. It matches nothing and carries the word count through the join.
    join_keys = when(col("place") > 0, ngram_hashes).otherwise(
        array_append(ngram_hashes, lit(None).cast("long"))
    )
    candidates = (
        _build_word_windows(docs, gram_words)
        .withColumn("hash", explode_outer(join_keys))
        .join(index, "hash", "left")
    )
    ngram_text = concat_ws(
        " ", *(when(col("width") > n, col(f"word{n}")) for n in range(gram_words))
    )
    is_match_or_sentinel = when(isnull("gram"), isnull("hash")).otherwise(
        _ascii_lower(ngram_text) == col("gram")
    )
    return candidates.filter(is_match_or_sentinel).select(
        *_ABOUT, "n_words", "place", "template_place", "distinctive"
    )


def _build_word_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return a sliding window at each word position (`place`), as `word0`, `word1`, ... and `hash0`, `hash1`, ...

    Values past the end of the text are null. A text with no words produces one row with a null `place`.
    """
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    tokenized = with_columns_no_inline(
        texts, word=find_matches(col("text"), WORD)
    ).drop("text")
    hashed = with_columns_no_inline(tokenized, hash=transform("word", _word_hash))
    word_count = size("word")
    shifted = (
        F.slice(name, n + 1, word_count).alias(f"{name}{n}")
        for name in ("word", "hash")
        for n in range(width)
    )
    windows = posexplode_outer(arrays_zip(*shifted)).alias("place", "window")
    return hashed.select(
        "document", word_count.cast("long").alias("n_words"), windows
    ).select("*", "window.*")


def _word_hash(word: Column) -> Column:
    """Hash a word case-insensitively. Full lowercasing is faster than ASCII-only and can only add candidates."""
    return xxhash64(lower(word))


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _merge_matches_into_spans(matches: DataFrame) -> DataFrame:
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    positions = collect_set(struct("place", "template_place")).alias("votes")
    by_diagonal = matches.filter("template is not null").groupBy(*_ABOUT, diagonal)
    diagonals = by_diagonal.agg(positions, bool_or("distinctive").alias("distinctive"))
    runs = _assign_run_ids(diagonals.filter("distinctive")).groupBy(*_ABOUT, "run")
    return _score_runs(runs.agg(flatten(collect_list("votes")).alias("votes")))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    """Build an index of all template n-grams. A template shorter than `gram_words` becomes a single, shorter n-gram.

    An n-gram repeated within a template also matches on spurious diagonals, so only each template's least frequent
    n-grams are marked `distinctive`.
    """
    columns = (
        lit([getattr(template, name) for template in templates]).alias(name)
        for name in LicenseTemplate._fields
    )
    templates_df = spark.range(1, numPartitions=1).select(
        posexplode(arrays_zip(*columns)).alias("template", "entry")
    )
    words = col("words")
    tokenized = with_columns_no_inline(
        templates_df.select("template", "entry.*"),
        words=find_matches(_ascii_lower(col("wording")), WORD),
    )
    width = least(size(words), lit(gram_words))
    ngrams = transform(
        index_range(size(words) - width + 1),
        lambda n: array_join(F.slice(words, n + 1, width), " "),
    )
    index = tokenized.filter(width > 0).select(
        *(
            "template",
            "label",
            "min_score",
            size(words).alias("length"),
            width.alias("width"),
        ),
        posexplode(ngrams).alias("template_place", "gram"),
    )
    with_counts = index.withColumn(
        "repeats", count("*").over(Window.partitionBy("template", "gram"))
    )
    is_least_frequent = col("repeats") == F.min("repeats").over(
        Window.partitionBy("template")
    )
    word_hashes = transform(split("gram", " "), _word_hash)
    ngram_hash = xxhash64(*(get(word_hashes, n) for n in range(gram_words)))
    return with_counts.withColumns(
        {"hash": ngram_hash, "distinctive": is_least_frequent}
    )


def _assign_run_ids(diagonals: DataFrame) -> DataFrame:
    """Assign the same `run` id to nearby diagonals. The maximum gap is the number of word edits the template allows."""
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    max_gap = floor(col("length") * (1 - col("min_score")))
    is_run_start = coalesce(
        col("diagonal") - lag("diagonal").over(window) > max_gap, lit(True)
    )
    return diagonals.withColumn("opens", is_run_start).withColumn(
        "run", count_if("opens").over(window)
    )


def _score_runs(runs: DataFrame) -> DataFrame:
    width = col("width")
    positions = col("votes.place")

    def count_covered_words(starts: Column) -> Column:
        return size(
            array_distinct(
                flatten(transform(starts, lambda n: sequence(n, n + width - 1)))
            )
        )

    first = array_min(positions).cast("long")
    last = (array_max(positions) + width - 1).cast("long")
    matched_words = least(
        count_covered_words(positions), count_covered_words(col("votes.template_place"))
    )
    score = matched_words / greatest("length", last - first + 1)
    return runs.filter((matched_words > 0) & (score >= col("min_score"))).select(
        "document.*",
        "template",
        "label",
        first.alias("first_word"),
        last.alias("last_word"),
        score.alias("score"),
    )
