"""Collocation mining from exact n-gram counts stored in weighted acyclic automata.

1. Each task sorts the n-grams in a shard of its texts and builds a count automaton. A path is a language followed by
   words, so the first arc holds the language's total word count.
2. The automata are partitioned by prefix range and shuffled. Ranges are equally sized and may split the continuations
   of a common word or bigram, so no language or phrase causes skew.
3. Each range merges its automata, sums the weights and prunes infrequent paths. A subphrase is at least as frequent
   as the phrase containing it, so pruning keeps every count needed for scoring.
4. Each candidate is split in two at every word boundary. Both parts are routed to their ranges and composed with that
   range's automaton to look up their counts.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from forewarn.llm.count_automaton import (
    PACKED_SCHEMA,
    CountAutomaton,
    dictionary_encode_sorted,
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

UNDETERMINED_LANG = "und"

# Caps the number of range boundaries, which are collected to the driver and broadcast.
MAX_RANGES = 1 << 20

# Phrases never span these punctuation marks or line breaks.
_PHRASE_DELIMITER_BYTES = byte_lookup_table(b".,;:!?\n\v\f\r")
_WORD_BYTES = ~_PHRASE_DELIMITER_BYTES & ~byte_lookup_table(b" \t")

_SAMPLES_PER_RANGE = 32
_WORDS_READ_PER_SAMPLE = 1024
_RANGE_SCHEMA = f"prefix_range int, {PACKED_SCHEMA}"
_EMPTY_BOUNDARIES = pa.array([], pa.string())


@dataclass(frozen=True)
class CollocationConfig:
    """Candidate phrase criteria and the number of results per language.

    A candidate is dropped if a longer candidate containing it accounts for at least `subsumed_percent` of its
    occurrences. The last three settings only affect task size.
    """

    max_words: int = 4
    min_count: int = 30
    subsumed_percent: int = 80
    per_language: int = 2000
    shard_bytes: int = 4 << 20
    range_words: int = 1 << 18
    task_lookups: int = 1 << 17


@dataclass(frozen=True)
class PhraseCounts:
    """Materialized `automata` of frequent phrases, one row per prefix range, and the range boundaries (`cuts`)."""

    automata: DataFrame
    cuts: Broadcast

    def paths(self) -> DataFrame:
        """Return `path` (an array of labels) and `count` for each frequent phrase and each language total."""

        def list_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(len(batch)):
                    for columns in CountAutomaton.union_of(
                        batch.slice(row_idx, 1)
                    ).paths():
                        yield pa.record_batch(list(columns), ["path", "count"])

        path_counts = self.automata.mapInArrow(
            list_paths, "path string, count long"
        ).filter("count > 0")
        return path_counts.withColumn("path", split("path", " "))

    def look_up(self, requests: DataFrame, lookups_per_task: int) -> DataFrame:
        """Replace each request's `part` path with its `part_count`, which is 0 for infrequent phrases.

        Ranges with more than `lookups_per_task` requests are salted across tasks, with the automaton replicated.
        """
        boundaries_broadcast = self.cuts
        passthrough_schema = requests.drop("part").schema

        @arrow_udf("int")
        def find_range(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            boundaries = [
                boundary.split(" ")
                for boundary in boundaries_broadcast.value.to_pylist()
            ]
            for parts in batches:
                yield pa.array(
                    [bisect_right(boundaries, part) for part in parts.to_pylist()],
                    pa.int32(),
                )

        def lookup_counts(request_table: pa.Table, automaton: pa.Table) -> pa.Table:
            counts = np.zeros(len(request_table), np.int64)
            for packed in automaton.to_batches():
                counts += CountAutomaton.union_of(packed).compose(
                    request_table["part"].combine_chunks()
                )
            return request_table.select(passthrough_schema.names).append_column(
                "part_count", pa.array(counts)
            )

        routed = requests.withColumns(
            {"prefix_range": find_range("part"), "part": array_join("part", " ")}
        )
        routed = stored(routed, "phrase-parts")
        task_counts = routed.groupBy("prefix_range").agg(
            ceil(count("*") / lookups_per_task).alias("tasks")
        )
        task_counts = broadcast(stored(task_counts, "range-tasks"))
        row_salt = pmod(xxhash64(*routed.columns), "tasks")
        all_salts = expr("explode(sequence(0, tasks - 1))")
        request_groups, automaton_groups = (
            df.join(task_counts, "prefix_range")
            .select(*df.columns, salt.alias("task"))
            .groupBy("prefix_range", "task")
            for df, salt in ((routed, row_salt), (self.automata, all_salts))
        )
        return request_groups.cogroup(automaton_groups).applyInArrow(
            lookup_counts, f"{passthrough_schema.toDDL()}, part_count long"
        )


def count_phrases(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> PhraseCounts:
    """Count phrases of up to `max_words` words per `lang`, keeping those with at least `min_count` occurrences.

    ASCII letters are lowercased, words are split on spaces and tabs, and occurrences may overlap. The language is
    hex-encoded in paths so that it forms a single label regardless of its characters.
    """
    texts = docs.select(
        F.hex(coalesce("lang", lit(UNDETERMINED_LANG))).alias("lang"),
        text_or_empty().alias("text"),
    )
    boundaries = docs.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(texts, config)
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, config.shard_bytes):
            alphabet, columns = _build_ngram_windows(shard, config.max_words)
            order = _argsort_paths(columns, len(alphabet))
            yield CountAutomaton.from_sorted(
                alphabet, (labels[order] for labels in columns)
            ).pack(boundaries.value)

    def merge_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = None
        for batch in batches:
            parts = (
                [batch, merged.pack(_EMPTY_BOUNDARIES).cast(batch.schema)]
                if merged
                else [batch]
            )
            merged = CountAutomaton.union_of(pa.concat_batches(parts))
        frequent = merged.pruned(config.min_count).pack(_EMPTY_BOUNDARIES)
        yield frequent.set_column(
            0, "prefix_range", batch["prefix_range"][: len(frequent)]
        )

    automata = (
        texts.mapInArrow(count_ngrams, _RANGE_SCHEMA)
        .groupBy("prefix_range")
        .applyInArrow(merge_automata, _RANGE_SCHEMA)
    )
    return PhraseCounts(stored(automata, "phrase-automata"), boundaries)


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top collocations per language: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    `a` is the phrase count and `n` is the language's total word count. For a two-way split of the phrase, `l` and `r`
    are the counts of its parts and `score` is the Dice coefficient `2a / (l + r)` in integer millionths. The
    lowest-scoring split is used, with ties going to the first. Phrases rank by score, then `a`, then UTF-8 order.

    Null text is treated as empty and a null language as `und`. Texts are not truncated and rows are not deduplicated.
    Other columns are ignored, and empty input produces empty output.
    """
    counts = count_phrases(docs, config)
    paths = stored(counts.paths(), "frequent-phrases")
    path = col("path")
    candidates = paths.filter(size(path) > 2).withColumnRenamed("count", "a")
    lang_totals = paths.filter(size(path) == 1).select(
        path[0].alias("lang"), col("count").alias("n")
    )

    unsubsumed = _drop_subsumed_phrases(candidates, config.subsumed_percent)
    splits = unsubsumed.withColumn("k", explode(sequence(lit(1), size(path) - 2)))
    parts = array(_subpath(lit(0), col("k")), _subpath(col("k"), lit(config.max_words)))
    part_counts = counts.look_up(
        splits.select("*", posexplode(parts).alias("side", "part")), config.task_lookups
    )
    left, right = (
        F.max(when(col("side") == side, col("part_count"))) for side in (0, 1)
    )
    split_counts = (
        part_counts.repartition("path")
        .groupBy("path", "a", "k")
        .agg(left.alias("l"), right.alias("r"))
    )
    score = scaled_ratio(2_000_000, col("a"), col("l") + col("r")).alias("score")
    min_score_splits = split_counts.groupBy("path", "a").agg(
        F.min(struct(score, "k", "l", "r")).alias("cut")
    )

    phrase = array_join(F.slice(path, 2, config.max_words), " ").alias("phrase")
    scored = min_score_splits.select(path[0].alias("lang"), phrase, "a", "cut.*")
    top_phrases = top_n_per_group(
        scored, ["lang"], [desc("score"), desc("a"), "phrase"], config.per_language
    )
    lang = unhex("lang").cast("string").alias("lang")
    rank = col("rank").cast("long")
    ranked = lookup_join(top_phrases, lang_totals, ["lang"], "phrase")
    return ranked.select(lang, rank, "phrase", "a", "l", "r", "n", "score")


def _subpath(offset: Column, num_words: Column) -> Column:
    """Return the language label of `path` followed by `num_words` of its words, starting at `offset`."""
    return concat(F.slice("path", 1, 1), F.slice("path", offset + 2, num_words))


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    subphrases = (
        candidates.filter("size(path) > 3")
        .withColumn("words", expr("explode(sequence(2, size(path) - 2))"))
        .withColumn("skipped", expr("explode(sequence(0, size(path) - 1 - words))"))
    )
    superphrase_counts = subphrases.groupBy(
        _subpath(col("skipped"), col("words")).alias("path")
    ).agg(F.max("a").alias("longer"))
    joined = candidates.join(superphrase_counts, "path", "left")
    return joined.filter(
        scaled_ratio(100, coalesce("longer", lit(0)), col("a")) < percent
    ).drop("longer")


def _build_ngram_windows(
    shard: pa.RecordBatch, max_words: int
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the alphabet and the longest path starting at each word, as one label array per path position."""
    data, offsets = bytes_and_offsets(pc.ascii_lower(shard["text"]))
    words, starts = find_byte_runs(data, offsets, _WORD_BYTES)
    alphabet, codes = dictionary_encode_sorted(
        pa.concat_arrays([shard["lang"], words.dictionary]).dictionary_encode()
    )
    labels = np.pad(codes[len(shard) :][words.indices.to_numpy()], (0, max_words))
    is_segment_start = np.zeros(len(labels), bool)
    is_segment_start[
        np.searchsorted(
            starts, np.append(offsets, np.flatnonzero(_PHRASE_DELIMITER_BYTES[data]))
        )
    ] = True

    columns = [
        np.repeat(codes[: len(shard)], np.diff(np.searchsorted(starts, offsets))),
        labels[: len(words)],
    ]
    for shift in range(1, max_words):
        lookahead = slice(shift, shift + len(words))
        columns.append(
            np.where(
                (columns[-1] < 0) | is_segment_start[lookahead], -1, labels[lookahead]
            )
        )
    return alphabet, columns


def _argsort_paths(columns: list[np.ndarray], label_count: int) -> np.ndarray:
    """Argsort paths by a packed integer key. Keys are replaced by their dense ranks before they would overflow."""
    keys = np.zeros(len(columns[0]), np.int64)
    radix = label_count + 1
    for labels in columns:
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + labels + 1
    return np.argsort(keys)


def _sample_range_boundaries(texts: DataFrame, config: CollocationConfig) -> pa.Array:
    """Sample sorted boundaries that split the paths into even ranges. Sampling affects partitioning, not results."""
    sample_rate = min(1.0, _SAMPLES_PER_RANGE / config.range_words)
    doc_fraction = min(1.0, sample_rate * _WORDS_READ_PER_SAMPLE)

    def sample_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, config.shard_bytes):
            alphabet, columns = _build_ngram_windows(shard, config.max_words)
            is_sampled = (
                np.random.default_rng(len(alphabet)).random(len(columns[0]))
                < sample_rate / doc_fraction
            )
            labels = np.stack([labels[is_sampled] for labels in columns], axis=1)
            offsets = np.append(0, np.cumsum((labels >= 0).sum(axis=1))).astype(
                np.int32
            )
            yield pa.record_batch(
                [pa.ListArray.from_arrays(offsets, alphabet.take(labels[labels >= 0]))],
                ["path"],
            )

    sample = stored(
        texts.sample(doc_fraction, seed=0).mapInArrow(
            sample_paths, "path array<string>"
        ),
        "path-sample",
    )
    stride = max(
        round(sample_rate * config.range_words), sample.count() // MAX_RANGES + 1
    )
    indexed = sample.orderBy("path").withColumn(
        "place", monotonically_increasing_id() % (1 << 33)
    )
    boundaries = sorted(
        {
            tuple(path)
            for path, _ in indexed.filter(col("place") % stride == stride - 1).collect()
        }
    )
    return pa.array(map(" ".join, boundaries), pa.string())
