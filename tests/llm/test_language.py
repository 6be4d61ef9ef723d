import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, when

from forewarn.llm.language import fit_language_model, identify_languages
from forewarn.llm.queries import document_languages, table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

# Two synthetic languages. Both contain the word "gift", which is more frequent in the first.
TRAINING_ROWS = [
    (1, "gift gift gift walking talking the the the thing", "one"),
    (2, "gift zeitung wohnung und und über", "two"),
    (3, "ignored without a language", None),
    (4, None, "three"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(with_conflicting_columns(documents(spark, TRAINING_ROWS)))


@pytest.mark.parametrize(
    ("text", "language"),
    [
        ("GIFT", "one"),
        ("gift und", "two"),
        ("stalking", "one"),
        ("leitung", "two"),
        ("xüx", "two"),
        ("漢字", "one"),
        ("the " * 1000 + "und " * 100_000, "two"),
    ],
    ids=lambda value: value[:12],
)
def test_predict_uses_known_words_and_backs_off_for_unseen_words(model, text, language):
    assert model.predict(pa.array([text]))[0] == [language]


def test_single_word_score_is_normalized_frequency(model):
    assert model.predict(pa.array(["gift", "漢字"]))[1] == pytest.approx(
        [(3 / 9) / (3 / 9 + 1 / 6), 0.5]
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(1, None), (2, ""), (2, ""), (None, "12 ² \u0301 😀")])
    )
    result_df = identify_languages(docs, model)
    assert (
        result_df.select("lang_pred", "score", "best").collect()
        == [("und", 0.0, "mine")] * 4
    )


def test_bounded_model_distinguishes_alphabets(spark):
    alphabets = {"north": "aeikmnst", "south": "aoulprdv"}
    rows = [
        (n, prose(n, 200, letters), lang)
        for lang, letters in alphabets.items()
        for n in range(20)
    ]
    bounded_model = fit_language_model(documents(spark, rows), max_entries=200)
    assert bounded_model.predict(
        pa.array([prose(99, 5, letters) for letters in alphabets.values()])
    )[0] == list(alphabets)


def test_bounded_model_scores_rare_words_of_largest_language(spark):
    rows = [
        (1, "the " * 500 + "gift " * 4 + "undo", "large"),
        (2, "gift und und", "small"),
    ]
    bounded_model = fit_language_model(documents(spark, rows), max_entries=50)
    languages, scores = bounded_model.predict(pa.array(["undo", "gift"]))
    assert languages == ["large", "small"]
    assert scores[1] == pytest.approx((1 / 3) / (1 / 3 + 4 / 505))


@pytest.mark.usefixtures("no_broadcasts", "tiny_segments")
@pytest.mark.parametrize("max_entries", [0, 2000])
def test_predictions_are_independent_of_broadcast_size(spark, max_entries):
    alphabets = {"north": "aeikmnst", "south": "aeoulnst"}
    rows = [
        (n, prose(n, 100, letters), lang)
        for lang, letters in alphabets.items()
        for n in range(30)
    ]
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, "XKX qlq", prose(7, 60_000)], 100),
        rows[0],
        (None, rows[1][1]),
    ]
    training_df = documents(spark, rows[::2])
    docs = with_conflicting_columns(documents(spark, rows + edge_case_rows))

    def predict(model):
        return identify_languages(docs, model).orderBy("doc_id", "text").toPandas()

    expected = predict(fit_language_model(training_df))
    actual = predict(fit_language_model(training_df, max_entries=max_entries))
    assert actual.drop(columns="score").equals(expected.drop(columns="score"))
    assert list(actual["score"]) == pytest.approx(list(expected["score"]), abs=1e-5)


def _reference_language_id(training_rows, texts):
    def extract_features(word, width):
        padded = f" {word} " if width > 1 else word
        return (
            [padded[start : start + width] for start in range(len(padded) - width + 1)]
            if width
            else [word]
        )

    def tokenize(text):
        return re.findall("[a-z]+", text.lower())

    languages = sorted({lang for *_, lang in training_rows})
    widths = (0, 5, 4, 3, 2, 1)
    words_by_lang = [
        [
            word
            for _, text, label in training_rows
            if label == lang
            for word in tokenize(text)
        ]
        for lang in languages
    ]
    counts = {
        width: [
            Counter(f for word in words for f in extract_features(word, width))
            for words in words_by_lang
        ]
        for width in widths
    }
    unseen_cost = 1 + max(
        math.log10(counter.total() / min(counter.values()))
        for counters in counts.values()
        for counter in counters
    )

    def word_costs(word):
        for width, counters in counts.items():
            if known := [
                feature
                for feature in extract_features(word, width)
                if any(counter[feature] for counter in counters)
            ]:
                return [
                    np.mean(
                        [
                            math.log10(c.total() / c[f]) if c[f] else unseen_cost
                            for f in known
                        ]
                    )
                    for c in counters
                ]
        return [unseen_cost] * len(languages)

    for text in texts:
        total_costs = np.sum(list(map(word_costs, tokenize(text))), axis=0)
        likelihood = 10 ** (
            (total_costs.min() - total_costs) / math.sqrt(len(tokenize(text)))
        )
        yield languages[total_costs.argmin()], pytest.approx(
            1 / likelihood.sum(), abs=1e-5
        )


@pytest.mark.parametrize("max_entries", [1_000_000, 1500], ids=["broadcast", "joined"])
def test_predictions_match_reference_backoff_model(spark, max_entries):
    alphabets = {"north": "aeikmnst", "south": "aeoulnst", "west": "aeimnst"}
    training_rows = [
        (n, prose(n, 60, letters), lang)
        for lang, letters in alphabets.items()
        for n in range(8)
    ]
    texts = [
        prose(seed, 1 + seed % 5, "aeikmnstoulq") + " unseen"
        for seed in range(100, 400)
    ] + [training_rows[0][1]]
    model = fit_language_model(documents(spark, training_rows), max_entries=max_entries)
    result_df = (
        identify_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .select("lang_pred", "score")
    )
    assert result_df.collect() == list(_reference_language_id(training_rows, texts))


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = table(spark, medium_dir, "documents")
    masked_lang = when(expr("crc32(string(doc_id)) % 3 = 1"), "leaked").otherwise(
        col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = (
        document_languages(spark, str(tmp_path))
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, [(1, "text")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), untrained_model).isEmpty()
