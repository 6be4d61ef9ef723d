"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary (OOV) word is
scored by the mean over its known 5-grams, backing off to 4-grams if it has none, and so on down to single letters. A
text is assigned the language with the highest total score.

The most frequent words and n-grams are broadcast. The rest are looked up with joins, so every feature is used
regardless of model size.
"""

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    log10,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    unhex,
    zip_with,
)

from forewarn.llm.expressions import find_matches
from forewarn.llm.frames import (
    broadcast_if_small,
    broadcast_model,
    nest_row,
    release,
    stored,
    text_or_empty,
)
from forewarn.llm.words import Words, concat_ranges, iter_chunk_slices, iter_word_chunks
from forewarn.operators.joins import salted_join

UNDETERMINED_LANG = "und"
WHOLE_WORD_WIDTH = 0
_FEATURE_KEYS = ["lang", "width", "feature"]
_UNSEEN_MARGIN = 1.0
_FREQUENCY_STEPS = 50
_BUFFER_ROWS = 1 << 19
_PREDICTION_SCHEMA = "struct<lang: string, score: double>"
_UNRESOLVED_WORDS_TYPE = pa.list_(
    pa.struct({"word": pa.int64(), "spelling": pa.string(), "count": pa.int64()})
)


class _FeatureTable:
    """Sparse lookup table of per-language gains for features of one width. A gain is log10 frequency above the floor."""

    def __init__(self, features: np.ndarray, languages: np.ndarray, gains: np.ndarray):
        order = np.lexsort((languages, features))
        unique_features, self._starts, self._counts = np.unique(
            features[order], return_index=True, return_counts=True
        )
        self._known = pd.Index(unique_features)
        self._languages = languages[order]
        self._gains = gains[order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each feature hash, or -1 if it is not in the table."""
        return self._known.get_indexer(hashes.view(np.int64))

    def add_gains(
        self,
        scores: np.ndarray,
        feature_idx: np.ndarray,
        text_idx: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add the weighted gains of the matched features to the text-by-language `scores` matrix, in place."""
        counts = self._counts[feature_idx]
        entry_idx = concat_ranges(self._starts[feature_idx], counts)
        flat_idx = (
            np.repeat(text_idx * scores.shape[1], counts) + self._languages[entry_idx]
        )
        gains = self._gains[entry_idx] * np.repeat(weights, counts)
        scores += np.bincount(flat_idx, gains, scores.size).reshape(scores.shape)


@dataclass(frozen=True)
class _Scorer:
    """In-memory scorer. Languages are sorted by descending training word count, and tables are in backoff order."""

    languages: tuple[str, ...]
    tables: dict[int, _FeatureTable]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return each text's language and confidence: its normalized likelihood at temperature sqrt(word count)."""
        if not self.languages:
            return [UNDETERMINED_LANG] * len(texts), np.zeros(len(texts))
        scores = np.zeros((len(texts), len(self.languages)))
        lengths = 0
        for words in iter_word_chunks(texts, _is_word_char):
            self._add_gains(scores, words)
            lengths += np.diff(words.bounds)
        return self.verdicts(scores, lengths, _has_letters(texts))

    def verdicts(
        self, scores: np.ndarray, lengths: np.ndarray, has_letters: np.ndarray
    ) -> tuple[list[str], np.ndarray]:
        """Compute the result of `predict` from each text's total gains, word count and whether it contains a letter."""
        logits = (scores - scores.max(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(lengths, 1)
        )[:, None]
        best = zip(scores.argmax(axis=1), has_letters, strict=True)
        labels = [
            self.languages[lang_idx] if has_letter else UNDETERMINED_LANG
            for lang_idx, has_letter in best
        ]
        return labels, has_letters / (10**logits).sum(axis=1)

    def subtotals(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's partial scores from words in the table, and counts of unresolved words in `open_words`."""
        scores = np.zeros((len(texts), len(self.languages)))
        lengths = 0
        table = self.tables[WHOLE_WORD_WIDTH]
        unresolved = [Counter() for _ in range(len(texts))]
        for words in iter_word_chunks(texts, _is_word_char):
            text_idx = words.owners()
            feature_idx = table.find(words.hashes)
            hits = np.flatnonzero(feature_idx >= 0)
            misses = np.flatnonzero(feature_idx < 0)
            table.add_gains(
                scores, feature_idx[hits], text_idx[hits], np.ones(len(hits))
            )
            lengths += np.diff(words.bounds)
            hashes = words.hashes[misses].view(np.int64).tolist()
            for row, word_hash, spelling in zip(
                text_idx[misses].tolist(), hashes, words.spellings(misses), strict=True
            ):
                unresolved[row][word_hash, spelling] += 1
        unresolved_words = pa.array(
            [
                [(*word, count) for word, count in counter.items()]
                for counter in unresolved
            ],
            _UNRESOLVED_WORDS_TYPE,
        )
        columns = [scores.tolist(), lengths, _has_letters(texts), unresolved_words]
        return pa.StructArray.from_arrays(
            columns, ["scores", "length", "lettered", "open_words"]
        )

    def back_off(self, words: Words) -> pa.RecordBatch:
        """Return the `width`, count and summed `gains` of each OOV word's longest n-grams found in the tables.

        Shorter n-grams cannot affect the score. Unresolved n-grams of that width or longer are listed in `open_grams`.
        """
        num_words = len(words.hashes)
        gain_sums, (widths, ngram_counts) = np.zeros(
            (num_words, len(self.languages))
        ), np.zeros((2, num_words), np.int32)
        pending, unresolved = np.arange(num_words), []
        for width, table in self.tables.items():
            if width != WHOLE_WORD_WIDTH:
                hashes, word_idx = _extract_features(words, pending, width)
                feature_idx = table.find(hashes)
                is_hit = feature_idx >= 0
                table.add_gains(
                    gain_sums,
                    feature_idx[is_hit],
                    word_idx[is_hit],
                    np.ones(is_hit.sum()),
                )
                np.add.at(ngram_counts, word_idx[is_hit], 1)
                widths[pending], pending = width, pending[ngram_counts[pending] == 0]
                unresolved.append(
                    (
                        word_idx[~is_hit],
                        np.full((~is_hit).sum(), width, np.int32),
                        hashes[~is_hit].view(np.int64),
                    )
                )
        parent_idx, *fields = map(np.concatenate, zip(*unresolved, strict=True))
        order = np.argsort(parent_idx, kind="stable")
        sorted_ngrams = pa.StructArray.from_arrays(
            [field[order] for field in fields], ["width", "feature"]
        )
        unresolved_ngrams = pa.ListArray.from_arrays(
            np.searchsorted(parent_idx[order], np.arange(num_words + 1)), sorted_ngrams
        )
        gains = pa.ListArray.from_arrays(
            np.arange(num_words + 1) * gain_sums.shape[1],
            gain_sums.ravel().astype(np.float32),
        )
        columns = [
            words.hashes.view(np.int64),
            widths,
            ngram_counts,
            gains,
            unresolved_ngrams,
        ]
        return pa.record_batch(
            columns, ["word", "width", "grams", "gains", "open_grams"]
        )

    def _add_gains(self, scores: np.ndarray, words: Words) -> None:
        text_idx = words.owners()
        pending = np.arange(len(words.hashes))
        for width, table in self.tables.items():
            hashes, word_idx = _extract_features(words, pending, width)
            feature_idx = table.find(hashes)
            feature_idx, word_idx = (
                feature_idx[feature_idx >= 0],
                word_idx[feature_idx >= 0],
            )
            hit_counts = np.bincount(word_idx, minlength=len(text_idx))
            table.add_gains(
                scores, feature_idx, text_idx[word_idx], 1 / hit_counts[word_idx]
            )
            pending = pending[hit_counts[pending] == 0]


@dataclass(frozen=True)
class LanguageModel:
    """An in-memory scorer for frequent features, and an optional DataFrame of rare ones with per-language `gains`."""

    frequent: _Scorer
    entries: DataFrame | None

    @property
    def languages(self) -> tuple[str, ...]:
        """The model's languages, sorted by descending training word count."""
        return self.frequent.languages

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return the same languages and scores as `identify_languages` for a small in-memory batch of texts."""
        if self.entries is None:
            return self.frequent.predict(texts)
        docs = self.entries.sparkSession.createDataFrame(
            pa.table({"place": np.arange(len(texts)), "text": texts})
        )
        predictions = sorted(identify_languages(docs, self).drop("text").collect())
        return [row.lang_pred for row in predictions], np.array(
            [row.score for row in predictions]
        )


def fit_language_model(
    docs: DataFrame, max_ngram_size: int = 5, max_entries: int = 1_000_000
) -> LanguageModel:
    """Fit a model on all rows with non-null `text` and `lang`. Duplicate rows are counted each time.

    The model keeps every word and n-gram. Up to `max_entries` of the most frequent are collected and broadcast, and the
    rest stay in shared storage. This limit affects only the query plan, never the result.
    """
    word = explode(find_matches(col("text"), r"[\p{L}\p{M}]+")).alias("word")
    vocabulary = (
        docs.where("lang is not null")
        .select("lang", word)
        .groupBy("lang", "word")
        .count()
    )
    widths = [WHOLE_WORD_WIDTH, *range(max_ngram_size, 0, -1)]
    counts = stored(_count_features(vocabulary, widths), "language-counts")
    per_language = counts.select(
        "width", explode("counts").alias("lang", "count")
    ).groupBy("width", "lang")
    stats = per_language.agg(F.sum("count"), F.min("count")).collect()
    totals = {(width, lang): total for width, lang, total, _ in stats}
    languages = tuple(
        sorted(
            {lang for _, lang in totals},
            key=lambda name: (-totals[WHOLE_WORD_WIDTH, name], name),
        )
    )
    if not languages:
        return LanguageModel(_Scorer((), {}), None)
    unseen_penalty = (
        max(math.log10(total / min_count) for *_, total, min_count in stats)
        + _UNSEEN_MARGIN
    )

    def compute_gain(lang: str) -> Column:
        total = lit([totals.get((width, lang), 0) for width in sorted(widths)])[
            col("width")
        ]
        return coalesce(
            unseen_penalty - log10(total / col("counts")[lit(lang)]), lit(0)
        ).cast("float")

    entries = counts.withColumn("gains", array(*map(compute_gain, languages)))
    freq_bin = floor(log10("uses") * _FREQUENCY_STEPS)
    histogram = sorted(
        counts.groupBy(freq_bin).agg(F.sum(F.size("counts"))).collect(), reverse=True
    )
    cumulative_sizes = accumulate(count for _, count in histogram)
    max_rare_bin = max(
        (
            bin_id
            for (bin_id, _), size in zip(histogram, cumulative_sizes)
            if size > max_entries
        ),
        default=-1,
    )
    frequent_entries = entries.where(freq_bin > max_rare_bin).select(
        "width", "feature", posexplode("gains").alias("language", "gain")
    )
    entry_widths, *columns = (
        column.to_numpy()
        for column in frequent_entries.where("gain > 0").toArrow().columns
    )

    scorer = _Scorer(
        languages,
        {
            width: _FeatureTable(*(column[entry_widths == width] for column in columns))
            for width in widths
        },
    )
    rare_entries = entries.where(freq_bin <= max_rare_bin).select(
        "width", "feature", "gains"
    )
    return LanguageModel(scorer, rare_entries if max_rare_bin >= 0 else None)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) columns, computed only from the full `text`.

    A text that is null or has no letters gets `und` and 0, as does every text if the model has no languages. Ties,
    such as a text in an unseen script, resolve to the language with the most training words. All rows, including
    duplicates, and all other columns are preserved.

    There is no shuffle if the whole model is broadcast. Otherwise the rare words are shuffled, and the predictions are
    joined back to the rows on a digest of the text.
    """
    broadcast_scorer = broadcast_model(docs.sparkSession, model.frequent)
    output_columns = {"lang_pred": col("best.lang"), "score": col("best.score")}
    if model.entries is not None:
        digest = unhex(sha2(text_or_empty(), 256))
        predictions = _predict_with_join(
            docs.select(digest.alias("digest"), "text"), model, broadcast_scorer
        )
        return release(
            nest_row(docs, digest=digest).join(
                broadcast_if_small(predictions), "digest", "left"
            ),
            **output_columns,
        )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        parts = (
            broadcast_scorer.value.predict(texts[chunk])
            for chunk in iter_chunk_slices(texts)
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(part, ["lang", "score"]) for part in parts]
        )

    return release(nest_row(docs, best=predict_language("text")), **output_columns)


def _predict_with_join(
    texts: DataFrame, model: LanguageModel, broadcast_scorer: Broadcast
) -> DataFrame:
    """Return the `best` language per `digest`, scoring frequent words map-side and unresolved words with a join.

    A word that is rare in the training data may still be a hot key here, so the join is salted.
    """
    unresolved_words_type = "array<struct<word: long, spelling: string, count: long>>"

    @arrow_udf(
        f"struct<scores: array<double>, length: long, lettered: boolean, open_words: {unresolved_words_type}>"
    )
    def score_frequent_words(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_scorer.value.subtotals(batch[chunk])
                for chunk in iter_chunk_slices(batch)
            ]
        )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_from_scores(
        scores: pa.Array, lengths: pa.Array, has_letters: pa.Array
    ) -> pa.Array:
        totals = np.asarray(scores.flatten()).reshape(len(scores), -1)
        best = broadcast_scorer.value.verdicts(
            totals, np.asarray(lengths), np.asarray(has_letters)
        )
        return pa.StructArray.from_arrays(best, ["lang", "score"])

    partial_scores = texts.select(
        "digest", score_frequent_words("text").alias("own")
    ).select("digest", "own.*")
    partial_scores = stored(
        partial_scores.withColumn("number", monotonically_increasing_id()),
        "language-subtotals",
    )
    unresolved_words = partial_scores.select("number", inline("open_words"))
    gains = stored(
        _compute_word_gains(
            unresolved_words.select("word", "spelling"), model, broadcast_scorer
        ),
        "word-gains",
    )
    scored_words = salted_join(
        unresolved_words.drop("spelling"), gains, ["word"], "number"
    )
    rare_scores = scored_words.groupBy("number").agg(
        array(*_weighted_gain_sums(model, col("count"))).alias("added")
    )
    scores = coalesce(zip_with("scores", "added", lambda x, y: x + y), "scores")
    predictions = partial_scores.join(rare_scores, "number", "left").select(
        "digest", predict_from_scores(scores, "length", "lettered").alias("best")
    )
    return stored(predictions.dropDuplicates(["digest"]), "language-verdicts")


def _compute_word_gains(
    words: DataFrame, model: LanguageModel, broadcast_scorer: Broadcast
) -> DataFrame:
    """Return `word` and `gains` for all rare words in the model, plus n-gram backoff gains for the OOV `words`."""

    def compute_backoff(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["spelling"]):
                yield broadcast_scorer.value.back_off(
                    Words(batch["spelling"][chunk], _is_word_char)
                )

    is_word = col("width") == WHOLE_WORD_WIDTH
    rare_words = model.entries.where(is_word).select(
        col("feature").alias("word"), "gains"
    )
    oov_words = (
        words.dropDuplicates(["word"])
        .join(rare_words, "word", "left_anti")
        .select("spelling")
    )
    schema = "word long, width int, grams int, gains array<float>, open_grams array<struct<width: int, feature: long>>"
    partial_gains = stored(oov_words.mapInArrow(compute_backoff, schema), "back-off")

    unresolved_ngrams = partial_gains.select("word", inline("open_grams"))
    matched_ngrams = salted_join(
        unresolved_ngrams, model.entries.where(~is_word), ["width", "feature"], "word"
    )
    ngram_gains = (
        partial_gains.drop("open_grams")
        .where("grams > 0")
        .union(matched_ngrams.select("word", "width", lit(1), "gains"))
    )
    mean_gains = array(
        *(total / F.sum("grams") for total in _weighted_gain_sums(model, lit(1)))
    ).cast("array<float>")
    gains_by_width = (
        ngram_gains.repartition("word")
        .groupBy("word", "width")
        .agg(mean_gains.alias("gains"))
    )
    return rare_words.union(
        gains_by_width.groupBy("word").agg(max_by("gains", "width"))
    )


def _weighted_gain_sums(model: LanguageModel, weight: Column) -> list[Column]:
    return [
        F.sum(col("gains")[lang_idx].cast("double") * weight)
        for lang_idx in range(len(model.languages))
    ]


def _has_letters(texts: pa.Array) -> np.ndarray:
    return np.array([any(map(str.isalpha, text or "")) for text in texts.to_pylist()])


def _is_word_char(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _extract_features(
    words: Words, word_idx: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected words' feature hashes and each one's word index. N-grams include the spaces around a word."""
    if width == WHOLE_WORD_WIDTH:
        return words.hashes[word_idx], word_idx
    padding = int(width > 1)
    padded_starts = words.starts[word_idx] - padding
    counts = np.maximum(words.ends[word_idx] + padding - padded_starts - width + 1, 0)
    starts = concat_ranges(padded_starts, counts)
    return words.characters.of(starts, starts + width), np.repeat(word_idx, counts)


def _count_features(vocabulary: DataFrame, widths: list[int]) -> DataFrame:
    """Count words and n-grams per language from the word counts, so each distinct word is split into n-grams only once.

    Returns one row per feature, with its per-language `counts` and their total in `uses`.
    """

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = (
            pa.concat_tables(tables)
            .group_by(_FEATURE_KEYS, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return grouped.rename_columns({"count_sum": "count"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            words = Words(batch["word"], _is_word_char)
            for width in widths:
                hashes, word_idx = _extract_features(
                    words, np.arange(len(words.hashes)), width
                )
                lang, occurrences = (
                    batch.select(["lang", "count"])
                    .take(words.owners()[word_idx])
                    .columns
                )
                columns = [
                    lang,
                    np.full(len(hashes), width, np.int32),
                    hashes.view(np.int64),
                    occurrences,
                ]
                buffer.append(
                    merge_counts([pa.table(columns, [*_FEATURE_KEYS, "count"])])
                )
            if sum(map(len, buffer)) > _BUFFER_ROWS:
                yield from merge_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = vocabulary.mapInArrow(
        count_partition, "lang string, width int, feature long, count long"
    )
    counts = (
        partial_counts.repartition("width", "feature")
        .groupBy(*_FEATURE_KEYS)
        .agg(F.sum("count").alias("count"))
    )
    by_language = map_from_entries(collect_list(struct("lang", "count")))
    return counts.groupBy("width", "feature").agg(
        F.sum("count").alias("uses"), by_language.alias("counts")
    )
