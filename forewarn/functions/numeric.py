"""Numeric helpers that treat NaN as null and avoid division by zero."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    expr,
    from_json,
    get,
    lit,
    try_divide,
    when,
)


def present(col_name: str) -> Column:
    """Replace NaN with null in a numeric column, since Spark orders NaN above every other number."""
    return expr(f"if(isnan(`{col_name}`), null, `{col_name}`)")


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def f_beta(precision: Column, recall: Column, beta: float) -> Column:
    """Compute the F-beta score, the weighted harmonic mean of precision and recall. Beta < 1 favours precision."""
    beta_sq = beta * beta
    return (1 + beta_sq) * precision * recall / (beta_sq * precision + recall + 1e-12)


def classify_severity(
    metric: Column, warn_threshold: float, alert_threshold: float
) -> Column:
    """Classify a metric as 'ALERT', 'WARN' or 'ok'. Null is classified as 'ok'."""
    return (
        when(metric >= alert_threshold, "ALERT")
        .when(metric >= warn_threshold, "WARN")
        .otherwise("ok")
    )


def double_array(values: Sequence[float]) -> Column:
    """Build an `array<double>` column from a single literal, regardless of the number of values."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= `value` in an ascending array of known length, using binary search."""
    return _binary_search_count(sorted_array, length, lambda x: x <= value)


def count_below(
    sorted_array: Column, length: int, value: Column, inclusive: Column
) -> Column:
    """Like `count_at_most`, but count elements equal to `value` only where `inclusive` is true."""
    return _binary_search_count(
        sorted_array, length, lambda x: (x < value) | (inclusive & (x == value))
    )


def _binary_search_count(
    sorted_array: Column, length: int, predicate: Callable[[Column], Column]
) -> Column:
    steps = array(
        *[lit(1 << power) for power in reversed(range(max(length, 1).bit_length()))]
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            predicate(get(sorted_array, acc + step - 1)), acc + step
        ).otherwise(acc),
    )
