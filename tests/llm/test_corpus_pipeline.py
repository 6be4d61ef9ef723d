from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from forewarn.llm.frames import stored
from forewarn.llm.packing import (
    PackingConfig,
    build_packing_plan,
    build_padded_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_stage_output(spark):
    clean_rows = [
        (n, prose(n, 8000 if n == 9 else 200), "en", "large" if n < 50 else "small")
        for n in range(60)
    ]
    # The password and the low-quality text are synthetic test data.
    secret_row = (60, f"{prose(60, 200)} password: Tr0ub4dor-and-3", None, None)
    low_quality_row = (61, prose(61).upper().replace(" ", "!!! "))
    duplicate_rows = [
        (62, clean_rows[0][1]),
        (63, replace_random_words(clean_rows[1][1], 1, 0)),
        clean_rows[2],
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *clean_rows,
                secret_row,
                low_quality_row,
                *duplicate_rows,
                *enumerate(EDGE_CASE_TEXTS, 70),
            ],
        )
    )

    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, ""), name)
        outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    assert id_counts["quality_rules"] == Counter([*range(61), 62, 63, 2])
    assert (
        id_counts["near_duplicates"] == id_counts["secret_scan"] == Counter(range(61))
    )
    (redacted_row,) = set(outputs["secret_scan"]) - set(outputs["near_duplicates"])
    assert redacted_row.text.endswith(
        "password: [REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    source_counts = Counter(row.source for row in outputs["source_mixing"])
    assert source_counts["large"] < 50 and source_counts["small"] > 10
    assert set(outputs["source_mixing"]) < set(outputs["secret_scan"])
    assert (
        Counter(chunk.doc_id for chunk in outputs["packing"] if chunk.start == 0)
        == id_counts["source_mixing"]
    )


def test_packing_stage_outputs_training_token_ids(spark):
    texts = [prose(seed, 100) for seed in range(10)]
    docs = documents(spark, enumerate(texts))
    packed_df = stored(corpus_pipeline.packing(spark, docs, ""), "packing")
    tokenizer = Tokenizer.from_str(PackingConfig().tokenizer_definition())
    actual = {}
    for row in build_padded_sequences(packed_df).collect():
        for doc_id, offset in zip(row.doc_ids, row.offsets, strict=True):
            actual[doc_id] = row.input_ids[
                offset : row.input_ids.index(PackingConfig().end_id, offset)
            ]
    assert actual == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in enumerate(texts)
    }
    assert sorted(packed_df.drop("ids").collect()) == sorted(
        build_packing_plan(docs).collect()
    )


def test_sample_corpus_packs_into_nearly_full_sequences(spark, small_dir):
    lengths = [
        length
        for _, length in corpus_pipeline.run(spark, small_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    ]
    assert max(lengths) == 1024 and sum(lengths) > 0.95 * 1024 * len(lengths)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
