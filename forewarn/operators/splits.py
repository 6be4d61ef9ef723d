"""Time-based train/validation/test splits and their class balance."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, try_divide, when

from forewarn.functions.clock import (
    MICROS_PER_DAY,
    time_bucket_index,
    time_bucket_start,
)
from forewarn.schemas import LABEL
from forewarn.settings import SplitDays


@dataclass(frozen=True)
class SplitCalendar:
    """Indexes UTC days from 1 and assigns them to splits. `first_day` is the epoch day of day 1."""

    first_day: int
    days: SplitDays = SplitDays()

    @classmethod
    def of(cls, readings_df: DataFrame, days: SplitDays = SplitDays()) -> Self:
        """Create a calendar that starts on the earliest date in the readings.

        Any row gives an upper bound on that date, and filtering on the bound lets the scan skip nearly all row groups.
        """
        min_day_expr = time_bucket_index(F.min("ts"), MICROS_PER_DAY)
        sample_row = (
            readings_df.filter("ts is not null")
            .select(time_bucket_index("ts", MICROS_PER_DAY))
            .first()
        )
        upper_bound = sample_row[0] if sample_row else 0
        (earlier_day,) = (
            readings_df.filter(
                col("ts") < time_bucket_start(lit(upper_bound), MICROS_PER_DAY)
            )
            .agg(min_day_expr)
            .first()
        )
        return cls(upper_bound if earlier_day is None else earlier_day, days)

    def day_idx(self) -> Column:
        """Return the 1-based day index of `ts`."""
        return (time_bucket_index("ts", MICROS_PER_DAY) - self.first_day + 1).cast(
            "int"
        )

    def during(self, first_idx: int, last_idx: int) -> Column:
        """Return a predicate for `ts` in an inclusive range of days, in a form that supports Parquet pushdown."""
        start, end = (
            time_bucket_start(lit(self.first_day + day), MICROS_PER_DAY)
            for day in (first_idx - 1, last_idx)
        )
        return (col("ts") >= start) & (col("ts") < end)

    def split(self) -> Column:
        """Return the split that `ts` belongs to. Test takes precedence where it overlaps validation."""
        return (
            when(self.during(*self.days.test), "test")
            .when(self.during(*self.days.val), "val")
            .when(col("ts").isNotNull(), "train")
        )

    def stamp(self, readings_df: DataFrame) -> DataFrame:
        """Add the `day_idx` and `split` columns."""
        return readings_df.withColumns(
            {"day_idx": self.day_idx(), "split": self.split()}
        )

    def held_out(self, readings_df: DataFrame) -> DataFrame:
        """Filter to the validation and test days, and add `day_idx` and `split`."""
        return self.stamp(
            readings_df.filter(
                self.during(*self.days.val) | self.during(*self.days.test)
            )
        )


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.filter(col("split").isin(*splits))


def class_balance(df: DataFrame) -> DataFrame:
    """Compute each split's class counts and the weights that the two models use to correct class imbalance."""
    counts_df = df.groupBy("split").agg(
        count("*").alias("row_count"), count_if(LABEL).alias("positives")
    )
    total = col("row_count")
    positives = col("positives")
    negatives = total - positives
    return counts_df.withColumns(
        {
            "negatives": negatives,
            "prevalence": positives / total,
            "scale_pos_weight": negatives / greatest(positives, lit(1)),
            "positive_weight": try_divide(total, 2 * positives),
            "negative_weight": try_divide(total, 2 * negatives),
        }
    )
