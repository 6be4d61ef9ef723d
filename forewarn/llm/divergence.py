"""Measure vocabulary divergence between the sources of a corpus and find each source's overrepresented terms.

Each task counts the terms in its own texts and writes the partial counts without a shuffle. After that, a term is
identified by a fixed-width hash digest. One aggregation tracks the min and max term string per digest: if they differ,
there is a hash collision, and the colliding terms get distinct `split` numbers. Results are therefore exact for any
digest width. Counts, rates and scores are shuffled without text, and term strings are joined back only for the few
terms that are reported.

A *group* is the set of documents with the same language and source. A term's *rate* in a group is its smoothed
relative frequency in parts per billion. The distance between rates `p` and `q` is the triangular discrimination,
`(p - q) ** 2 / (p + q)`. All arithmetic uses integers, so results do not depend on summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from forewarn.llm.expressions import scaled_ratio
from forewarn.llm.frames import top_n_per_group, stored, text_or_empty
from forewarn.llm.utf8 import (
    byte_lookup_table,
    bytes_and_offsets,
    find_byte_runs,
    shards,
)
from forewarn.operators.joins import lookup_join

# A term is a run of ASCII letters and non-ASCII characters.
_TERM_BYTES = byte_lookup_table([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])

_RATE_SCALE = 1_000_000_000
_GROUP_KEYS = ["lang", "source"]
_TERM_KEYS = ["digest", "split"]


@dataclass(frozen=True)
class AuditConfig:
    """Configuration for the source audit.

    A language's vocabulary consists of the terms that occur in at least `min_documents` documents. `smoothing` is the
    pseudocount added to each of them, and `top_terms` is the number of terms reported per group.

    The remaining settings only affect performance: the digest width, the amount of text a task counts at once, and
    the number of terms and sources per tile of the pairwise comparison.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10
    digest_bits: int = 64
    shard_bytes: int = 8 << 20
    tile_terms: int = 4096
    tile_sources: int = 64


@dataclass(frozen=True)
class TermRates:
    """The materialized tables that both reports are built from. Terms are keyed by `digest` and `split`.

    * `spellings`: each vocabulary term's string (`term`) and its `total` count in its language;
    * `groups`: each group's `lang`, `source`, `group` id, index within the language (`seat`) and rate for unseen terms
      (`absent_rate`), plus the language's number of sources (`seats`), `vocabulary` size and `lang_total`;
    * `counts`: each term's `count` in each `group` that contains it, with its `total`.
    """

    spellings: DataFrame
    groups: DataFrame
    counts: DataFrame
    audit: AuditConfig

    def rated(self) -> DataFrame:
        """Join the counts to their group's columns and add each term's smoothed `rate` in that group."""
        joined = lookup_join(self.counts, self.groups, ["group"], "digest")
        return joined.withColumn(
            "rate", _smoothed_rate(col("count"), "group_total", self.audit)
        )


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return two rankings per `lang` and `source`, in the columns `part`, `item`, `value` and `rank`.

    Part `pair` ranks all other sources of the language by divergence. Part `term` ranks the terms that are most
    overrepresented in the source relative to its whole language. Ties are broken by item in ascending UTF-8 order.

    A null text, language or source is treated as the empty string. Only A-Z are lowercased, long texts are not
    truncated, and duplicate rows are counted each time. A source with no vocabulary terms is still compared, and a
    language with an empty vocabulary has divergence 0. Other columns are ignored, and empty input gives empty output.
    """
    rates = count_terms(docs, config)
    reports = compute_source_divergences(rates), find_overrepresented_terms(rates)
    pairs, terms = (
        df.select(*_GROUP_KEYS, lit(name).alias("part"), "item", "value", "rank")
        for name, df in zip(("pair", "term"), reports, strict=True)
    )
    return pairs.union(terms)


def count_terms(docs: DataFrame, config: AuditConfig = AuditConfig()) -> TermRates:
    """Count the terms of all documents in a single pass over the texts."""
    shard_counts = stored(
        _count_terms_per_shard(docs, config.shard_bytes), "term-tallies"
    )
    ids = stored(
        shard_counts.select(*_GROUP_KEYS)
        .distinct()
        .withColumn("group", monotonically_increasing_id()),
        "sources",
    )
    digest = shiftrightunsigned(xxhash64("lang", "term"), 64 - config.digest_bits)
    keyed, vocab = _resolve_hash_collisions(
        shard_counts.filter("count > 0").withColumn("digest", digest), config
    )

    summed = (
        lookup_join(keyed, ids, _GROUP_KEYS, "digest")
        .groupBy("group", *_TERM_KEYS)
        .agg(F.sum("count").alias("count"))
    )
    counts = stored(
        summed.join(vocab.select(*_TERM_KEYS, "total"), _TERM_KEYS), "term-counts"
    )
    group_totals = counts.groupBy("group").agg(F.sum("count").alias("group_total"))
    lang_stats = vocab.groupBy("lang").agg(
        F.count("*").alias("vocabulary"), F.sum("total").alias("lang_total")
    )
    lang_window = Window.partitionBy("lang")
    group_cols = {
        "seat": row_number().over(lang_window.orderBy("group")) - 1,
        "seats": F.count("*").over(lang_window),
        "absent_rate": _smoothed_rate(lit(0), "group_total", config),
    }
    groups = (
        ids.join(group_totals, "group", "left")
        .join(lang_stats, "lang", "left")
        .fillna(0)
        .withColumns(group_cols)
    )
    return TermRates(vocab, stored(groups, "source-groups"), counts, config)


def find_overrepresented_terms(rates: TermRates) -> DataFrame:
    """Return each group's top terms among those whose rate exceeds the language-wide rate.

    Ties are broken by term string, so strings are looked up for every term that scores at or above the top-N cutoff.
    """
    rate = col("rate")
    baseline = col("usual_rate")
    top_n = rates.audit.top_terms
    with_baseline = rates.rated().withColumn(
        "usual_rate", _smoothed_rate(col("total"), "lang_total", rates.audit)
    )
    score = call_function("div", (rate - baseline) * (rate - baseline), rate + baseline)
    scored = with_baseline.filter(rate > baseline).select(
        "group", *_TERM_KEYS, score.alias("value")
    )

    top_scores = top_n_per_group(scored, ["group"], [desc("value")], top_n)
    cutoffs = stored(
        top_scores.groupBy("group").agg(F.min("value").alias("bar")), "term-bars"
    )
    candidates = stored(
        lookup_join(scored, cutoffs, ["group"], "digest").filter("value >= bar"),
        "top-terms",
    )
    with_terms = lookup_join(
        rates.spellings.select(*_TERM_KEYS, col("term").alias("item")),
        candidates,
        _TERM_KEYS,
        "item",
    )
    ranked = top_n_per_group(with_terms, ["group"], [desc("value"), "item"], top_n)
    return ranked.join(rates.groups, "group").select(
        *_GROUP_KEYS, "item", "value", "rank"
    )


def compute_source_divergences(rates: TermRates) -> DataFrame:
    """Compute the pairwise divergence between groups of the same language, summed over all vocabulary terms.

    Rates are compared in dense tiles, each covering a slice of the terms and two blocks of sources, which avoids
    materializing a row per term and source pair. A tile omits terms that occur in none of its sources; these all
    contribute the same amount and are added in bulk.
    """
    config = rates.audit
    num_slices = greatest(ceil(col("vocabulary") / config.tile_terms), lit(1))
    entries = rates.rated().withColumn("slice", pmod(xxhash64(*_TERM_KEYS), num_slices))
    group_slices = rates.groups.select(
        "*", explode(sequence(lit(0), num_slices - 1)).alias("slice")
    )
    all_rates = entries.unionByName(
        group_slices.withColumn("rate", col("absent_rate")), allowMissingColumns=True
    )

    block, last_block = (
        floor(index / config.tile_sources) for index in (col("seat"), col("seats") - 1)
    )
    paired = all_rates.filter("seats > 1").withColumn(
        "other", explode(sequence(lit(0), last_block))
    )
    block_cols = {
        "low_block": least(block, "other"),
        "high_block": greatest(block, "other"),
    }
    tile_keys = ["lang", "slice", *block_cols]
    tiled = paired.withColumns(block_cols).select(
        *tile_keys, "seat", *_TERM_KEYS, "rate"
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_divergences(tile, config.tile_sources)

    partial_sums = tiled.groupBy(*tile_keys).applyInArrow(
        compare_tile, "lang string, seat int, other_seat int, excess long"
    )
    sums = partial_sums.groupBy("lang", "seat", "other_seat").agg(
        F.sum("excess").alias("excess")
    )
    symmetric = sums.union(sums.select("lang", "other_seat", "seat", "excess"))
    other_groups = rates.groups.selectExpr(
        "lang", "seat as other_seat", "source as item", "absent_rate as other_rate"
    )
    pairs = symmetric.join(rates.groups, ["lang", "seat"]).join(
        other_groups, ["lang", "other_seat"]
    )
    rate_diff = col("absent_rate") - col("other_rate")
    absent_score = call_function(
        "div", rate_diff * rate_diff, col("absent_rate") + col("other_rate")
    )
    scored = pairs.select(
        *_GROUP_KEYS,
        "item",
        (col("vocabulary") * absent_score + col("excess")).alias("value"),
    )
    return scored.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
        ),
    )


def _smoothed_rate(count: Column, total_col: str, config: AuditConfig) -> Column:
    denominator = greatest(
        col(total_col) + config.smoothing * col("vocabulary"),
        lit(max(config.smoothing, 1)),
    )
    return 1 + scaled_ratio(_RATE_SCALE, count + config.smoothing, denominator)


def _count_terms_per_shard(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Return each term's frequency (`count`) and document frequency (`documents`) per shard and group.

    Each group also gets a placeholder row with a null term, so that groups without any terms are not lost.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_bytes):
            lang, source = (
                shard[name].dictionary_encode().indices.to_numpy().astype(np.int64)
                for name in _GROUP_KEYS
            )
            _, first_rows, group_ids = np.unique(
                lang * len(shard) + source, return_index=True, return_inverse=True
            )
            data, offsets = bytes_and_offsets(pc.ascii_lower(shard["text"]))
            terms, starts = find_byte_runs(data, offsets, _TERM_BYTES)

            # Sort occurrences by (group, term, document) so that both counts can be read from runs of equal keys.
            vocab_size = max(len(terms.dictionary), 1)
            doc_lengths = np.diff(np.searchsorted(starts, offsets))
            sort_keys = np.repeat(
                group_ids * vocab_size * len(shard) + np.arange(len(shard)), doc_lengths
            )
            sort_keys += terms.indices.to_numpy() * np.int64(len(shard))
            sort_keys.sort()
            run_starts = np.flatnonzero(np.diff(sort_keys // len(shard), prepend=-1))
            doc_counts = np.add.reduceat(
                np.diff(sort_keys, prepend=-1) > 0, run_starts, dtype=np.int64
            )
            group_idx, term_idx = np.divmod(
                sort_keys[run_starts] // len(shard), vocab_size
            )

            groups = shard.select(_GROUP_KEYS).take(first_rows)
            zeros = np.zeros(len(first_rows), np.int64)
            term_stats = [
                terms.dictionary.take(term_idx),
                np.diff(run_starts, append=len(sort_keys)),
                doc_counts,
            ]
            yield pa.record_batch(
                [*groups.take(group_idx).columns, *term_stats], columns
            )
            yield pa.record_batch(
                [*groups.columns, pa.nulls(len(groups), pa.string()), zeros, zeros],
                columns,
            )

    columns = [*_GROUP_KEYS, "term", "count", "documents"]
    texts = docs.select(
        *(text_or_empty(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    return texts.mapInArrow(
        count_partition,
        "lang string, source string, term string, count long, documents long",
    )


def _resolve_hash_collisions(
    counts: DataFrame, config: AuditConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the counts with a `split` column that disambiguates colliding terms, and the vocabulary table.

    A collision can only increase a digest's document count, so digests below `min_documents` need no splitting.
    """
    lang_term = struct("lang", "term")
    is_frequent = col("documents") >= config.min_documents
    sums = F.sum("count").alias("total"), F.sum("documents").alias("documents")
    digests = counts.groupBy("digest").agg(
        F.min(lang_term).alias("least"), F.max(lang_term).alias("greatest"), *sums
    )
    flagged = digests.filter(is_frequent).withColumn(
        "collides", col("least") != col("greatest")
    )
    digests = stored(
        flagged.select("digest", lit(0).alias("split"), "least.*", "total", "collides"),
        "term-digests",
    )
    unique = digests.filter("not collides").drop("collides")
    collisions = digests.filter("collides").select("digest")
    if collisions.isEmpty():
        return counts.withColumn("split", lit(0)), unique

    colliding_terms = lookup_join(
        counts, collisions, ["digest"], "source", "left_semi"
    ).groupBy("digest", "lang", "term")
    split = row_number().over(Window.partitionBy("digest").orderBy("lang", "term"))
    resolved = stored(
        colliding_terms.agg(*sums).withColumn("split", split), "split-terms"
    )
    keyed = lookup_join(
        counts,
        resolved.select("lang", "term", "split"),
        ["lang", "term"],
        "source",
        "left",
    )
    return keyed.fillna({"split": 0}), unique.union(
        resolved.filter(is_frequent).select(*unique.columns)
    )


def _compute_tile_divergences(tile: pa.Table, block_size: int) -> pa.Table:
    """For each source pair in a tile, compute the divergence in excess of the baseline where both lack every term.

    A row with a null digest holds a source's default rate for unseen terms.
    """
    defaults = tile.filter(pc.is_null(tile["digest"])).sort_by("seat")
    entries = tile.filter(pc.is_valid(tile["digest"])).sort_by(
        [(name, "ascending") for name in _TERM_KEYS]
    )
    source_ids = defaults["seat"].to_numpy()
    absent_rates = defaults["rate"].to_numpy()
    digests, splits = (entries[name].to_numpy() for name in _TERM_KEYS)
    term_ids = np.cumsum(
        (np.diff(digests, prepend=0) != 0) | (np.diff(splits, prepend=-1) != 0)
    )
    rates = np.repeat(absent_rates[:, None], term_ids.max(initial=0) + 1, axis=1)
    rates[np.searchsorted(source_ids, entries["seat"].to_numpy()), term_ids] = entries[
        "rate"
    ].to_numpy()

    blocks, results = source_ids // block_size, []
    for row in np.flatnonzero(blocks == blocks[0]):
        others = np.flatnonzero((blocks == blocks[-1]) & (source_ids > source_ids[row]))
        scores = (rates[others] - rates[row]) ** 2 // (rates[others] + rates[row])
        results.append(
            (
                np.full(len(others), source_ids[row]),
                source_ids[others],
                (scores - scores[:, :1]).sum(axis=1),
            )
        )
    left_ids, right_ids, excess = map(np.concatenate, zip(*results, strict=True))
    lang = pa.repeat(tile["lang"][0], len(left_ids))
    return pa.table(
        {"lang": lang, "seat": left_ids, "other_seat": right_ids, "excess": excess}
    )
