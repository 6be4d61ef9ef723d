"""Small synthetic text corpora for tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forewarn.schemas import create_small_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row key count words lines start length offset group draw block epoch budget size label score kept quality
    class_id node root digest first cell load secrets best odds own host path document template _salt""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "1234 ...",
    "ünï çödé 😀 漢字 \u00a0 \ufeff İ",
    "a\r\n\r\nb\x00c",
]


def prose(seed: int, words: int = 120, letters: str = "aeioubdgklmnprst") -> str:
    """Generate sentences of random words, with twelve words per line."""
    rng = random.Random(seed)
    tokens = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)]
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices("wxyz", k=9))
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` rows, optionally followed by `lang` and `source`."""
    rows_with_defaults = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_small_df(spark, rows_with_defaults, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus one with a dot in its name."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the first partitioning key of each hash shuffle in the plan."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_physical_plan(df))


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the plan runs no Python code on the executors."""
    assert not any(
        name in get_physical_plan(df)
        for name in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
