"""Temperature-based source mixing, using only built-in Spark functions.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the natural mix, 0 weights all sources
equally. Its token budget is its weight times the total budget. Its documents are hashed into about sqrt(n) blocks.
Each epoch visits the blocks in a new random order, and the last epoch stops mid-block when the budget is exhausted.
As a result, no step sorts more than about sqrt(n) rows together, regardless of source size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from forewarn.llm.expressions import WORD_PATTERN, find_matches
from forewarn.llm.frames import nest_row, release, stored, text_or_empty
from forewarn.operators.joins import lookup_join

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixtureConfig:
    """Target distribution and token budget for the mixture.

    `evenness` interpolates the target entropy between that of the natural mix (0) and that of uniform weights (1).
    The mix stays less uniform if a source would otherwise be repeated more than `max_epochs` times. `budget_tokens`
    defaults to the corpus size and is capped at `max_epochs` times the corpus size.
    """

    evenness: float = 0.75
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    seed: int = 0

    def budget(self, corpus_tokens: int) -> float:
        requested_tokens = (
            corpus_tokens if self.budget_tokens is None else self.budget_tokens
        )
        return min(requested_tokens, self.max_epochs * corpus_tokens)


def choose_exponent(size_counts: dict[int, int], config: MixtureConfig) -> float:
    """Find, by bisection, the smallest exponent that exceeds neither the target entropy nor the epoch limit.

    `size_counts` maps each source size, in tokens, to the number of sources of that size.
    """
    if len(size_counts) < 2:
        return 1.0
    min_size = min(size_counts)
    budget = config.budget(_power_sum(size_counts, 1))

    def entropy(exponent: float) -> float:
        norm = _power_sum(size_counts, exponent)
        return (
            math.log(norm)
            - exponent
            * math.fsum(n * s**exponent * math.log(s) for s, n in size_counts.items())
            / norm
        )

    target_entropy = entropy(1) + config.evenness * (entropy(0) - entropy(1))
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        peak_epochs = budget * min_size ** (mid - 1) / _power_sum(size_counts, mid)
        too_uniform = entropy(mid) > target_entropy or peak_epochs > config.max_epochs
        low, high = (mid, high) if too_uniform else (low, mid)
    return high


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
    describe: bool = True,
    with_progress: bool = False,
) -> DataFrame:
    """Sample the mixture, emitting each row once per epoch of its `source` that reaches it (possibly zero times).

    A source's sampled tokens are within half a document of its budget, and the repeat counts of its documents differ
    by at most one. `describe` adds `n_tokens`, `epoch` (zero-based) and `source_weight`.

    Only rows in the block where a budget runs out are shuffled. `with_progress` ranks all blocks instead and adds
    `progress`, the fraction of the source's budget consumed (0 to 1). Sorting by it interleaves the sources in
    proportion to their weights.

    `tokens` defaults to the word count plus one end-of-document token; values that are null or below 1 count as 1. A
    null source is treated as a separate source, and duplicate rows as separate documents. The sample does not depend
    on partitioning. Sources of equal size get equal weights, all other columns are preserved, and empty input gives
    empty output.
    """
    tokens = (
        F.size(find_matches(text_or_empty(), WORD_PATTERN)) + 1
        if tokens is None
        else tokens
    )
    doc_hash = xxhash64("doc_id", "text", lit(config.seed))
    rows = nest_row(
        docs,
        source=struct("source"),
        block=pmod(doc_hash, lit(math.isqrt(docs.count()) + 1)),
        draw=doc_hash,
        n_tokens=greatest(tokens.cast("long"), lit(1)),
    )
    blocks = stored(
        rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("block_tokens")),
        "source-blocks",
    )

    schedule = _build_block_schedule(blocks, config)
    if with_progress:
        sampled = _replicate_within_budget(rows, schedule)
    else:
        last_entry = max_by(struct(*schedule.columns), "block_start").alias("last")
        last_blocks = stored(
            schedule.groupBy("source").agg(last_entry).select("last.*"),
            "budget-endings",
        )
        last_block_rows = lookup_join(
            rows, last_blocks, ["source", "block"], "draw", "left_semi"
        )
        sampled = _replicate_full_blocks(rows, last_blocks, config).unionByName(
            _replicate_within_budget(last_block_rows, last_blocks),
            allowMissingColumns=True,
        )
    extra_columns = ["n_tokens", "epoch", "source_weight"] * describe + [
        "progress"
    ] * with_progress
    return release(sampled, **{name: col(name) for name in extra_columns})


def _replicate_full_blocks(
    rows: DataFrame, last_blocks: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Emit each row once per schedule entry of its block before the source's last entry. No row sort is needed."""
    cutoffs = last_blocks.select(
        "source", "source_weight", _block_sort_key(config).alias("last")
    )
    replicated = lookup_join(rows, cutoffs, ["source"], "draw").withColumn(
        "epoch", expr("explode(sequence(0, last.epoch))")
    )
    return replicated.filter(_block_sort_key(config) < col("last"))


def _replicate_within_budget(rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Emit each row once per `schedule` entry of its block, provided its token midpoint falls within the budget."""
    block_window = Window.partitionBy("source", "block").orderBy("draw", "n_tokens")
    midpoint = _running_sum("n_tokens", block_window) - col("n_tokens") / 2
    replicated = rows.withColumn("middle", midpoint).join(schedule, ["source", "block"])
    position = col("block_start") + col("middle")
    return replicated.filter(position <= col("budget")).withColumn(
        "progress", position / col("budget")
    )


def _block_sort_key(config: MixtureConfig) -> Column:
    """Return the key that orders a source's schedule by epoch, then pseudo-randomly by block."""
    return struct(
        "epoch",
        xxhash64("source", "block", "epoch", lit(config.seed)).alias("lot"),
        "block",
    )


def _build_block_schedule(blocks: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per scheduled block and epoch, with the number of tokens sampled from its source before it.

    Only the distinct source sizes are collected to the driver; a corpus of T tokens has fewer than sqrt(2T) of them.
    """
    source_sizes = blocks.groupBy("source").agg(F.sum("block_tokens").alias("size"))
    size_counts = dict(source_sizes.groupBy("size").count().collect())
    exponent = choose_exponent(size_counts, config)

    size = col("size")
    weight = col("size") ** exponent / (_power_sum(size_counts, exponent) or 1.0)
    with_size = blocks.withColumn(
        "size", F.sum("block_tokens").over(Window.partitionBy("source"))
    )
    with_budget = with_size.withColumns(
        {
            "source_weight": weight,
            "budget": weight * config.budget(_power_sum(size_counts, 1)),
        }
    )
    schedule = with_budget.withColumn(
        "epoch", explode(sequence(lit(0), floor(col("budget") / size)))
    )
    cumulative_tokens = _running_sum(
        "block_tokens", Window.partitionBy("source").orderBy(_block_sort_key(config))
    )
    return schedule.withColumn(
        "block_start", cumulative_tokens - col("block_tokens")
    ).filter("block_start < budget")


def _power_sum(size_counts: dict[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in size_counts.items())


def _running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
