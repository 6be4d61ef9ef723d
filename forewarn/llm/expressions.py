"""Column expressions for strings and arrays that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    call_function,
    ceil,
    coalesce,
    concat,
    element_at,
    exp,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sqrt,
    transform,
    try_multiply,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often the body references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of a regex, or the given capture group of each."""
    return regexp_extract_all(text, lit(pattern), group)


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(values: Column, dtype: str = "long") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return aggregate(values, lit(0).cast(dtype), lambda acc, x: acc + x)


def cumulative_sum(values: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending copies the array, so a single fold would be quadratic. Folding blocks of sqrt(n) values takes
    O(n * sqrt(n)).
    """

    def append_block(prefix_sums: Column, block: Column) -> Column:
        initial = F.array(element_at(prefix_sums, -1))
        block_sums = aggregate(
            block, initial, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
        )
        return concat(prefix_sums, F.slice(block_sums, 2, size(block)))

    def scan_blocks(array: Column) -> Column:
        block_size = ceil(sqrt(size(array))).cast("int")
        blocks = transform(
            index_range(block_size),
            lambda i: F.slice(array, i * block_size + 1, block_size),
        )
        return F.slice(
            aggregate(blocks, F.array(lit(0).cast("long")), append_block),
            2,
            size(array),
        )

    return let(values, scan_blocks)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def scaled_ratio(scale: int, numerator: Column, denominator: Column) -> Column:
    """Return `scale * numerator / denominator` rounded down, for counts. Exact even if the product overflows 64 bits."""
    long_result = call_function(
        "div", try_multiply(numerator.cast("long"), lit(scale)), denominator
    )
    return coalesce(
        long_result,
        call_function("div", numerator.cast("decimal(19, 0)") * scale, denominator),
    )
