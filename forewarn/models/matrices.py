"""Array columns as NumPy matrices inside tasks, one Arrow batch at a time."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """One row per array; all must be equally long."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def map_to_scalars(
    arrays: Column, function: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a function that turns a matrix into one number per row."""

    @arrow_udf("double")
    def mapped(batch: pa.Array) -> pa.Array:
        return pa.array(function(to_matrix(batch)))

    return mapped(arrays)


def map_to_arrays(
    arrays: Column, function: Callable[[np.ndarray], np.ndarray], kind: str = "double"
) -> Column:
    """Apply a function that turns a matrix into another with as many rows."""

    @arrow_udf(f"array<{kind}>")
    def mapped(batch: pa.Array) -> pa.Array:
        result = function(to_matrix(batch))
        return pa.ListArray.from_arrays(
            np.arange(len(result) + 1, dtype=np.int32) * result.shape[1], result.ravel()
        )

    return mapped(arrays)


def sum_over_batches(
    rows: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """The sum, flattened, of an array of bounded size per batch. Each task adds up its own batches first."""

    def partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.ravel(sum(map(of_batch, batches), 0.0))
        cells = np.append(np.flatnonzero(total[:-1]), len(total) - 1)
        yield pa.record_batch({"cell": cells, "part": total[cells]})

    parts = rows.mapInArrow(partial_sums, "cell bigint, part double")
    cells, totals = parts.groupBy("cell").sum("part").toArrow().columns
    return np.bincount(cells.to_numpy(), totals.to_numpy())


def gram_matrix(
    arrays: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """The `weight`ed sum of the outer products of `rows_of(values)`."""

    def products(batch: pa.RecordBatch) -> np.ndarray:
        rows = rows_of(to_matrix(batch["values"]))
        return (rows.T * batch["weight"].to_numpy()) @ rows

    flat = sum_over_batches(arrays.select("values", "weight"), products)
    return flat.reshape(int(np.sqrt(len(flat))), -1)
