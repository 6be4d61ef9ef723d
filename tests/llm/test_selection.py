from collections import Counter

import pytest

from forewarn.llm.selection import DocumentSelector, text_digest
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    prose,
    get_shuffle_keys,
    with_conflicting_columns,
)

ROWS = [
    (1, "one"),
    (1, "other"),
    (2, None),
    (3, "twice"),
    (3, "twice"),
    (4, prose(0, 30_000)),
    (None, "one"),
]


@pytest.mark.parametrize("route", ["spark", "no_broadcasts"])
def test_semi_and_anti_joins_split_rows_with_non_null_ids(spark, request, route):
    request.getfixturevalue(route)
    docs = with_conflicting_columns(documents(spark, ROWS))
    lookup_df = documents(
        spark,
        [(1, "one"), (1, "one"), (2, ""), (3, "twice"), (9, "absent"), (None, "one")],
    )
    id_keys = lookup_df.select("doc_id")
    digest_keys = lookup_df.select("doc_id", text_digest().alias("digest"))
    selector = DocumentSelector(docs)
    rows_with_id = Counter(docs.filter("doc_id is not null").collect())
    for keys_df, condition in (
        (id_keys, "doc_id < 4"),
        (digest_keys, "doc_id < 4 and not text <=> 'other'"),
    ):
        expected = Counter(docs.filter(condition).collect())
        assert selector.among(keys_df).columns == docs.columns
        assert Counter(selector.among(keys_df).collect()) == expected
        assert Counter(selector.besides(keys_df).collect()) == rows_with_id - expected


@pytest.mark.usefixtures("no_broadcasts")
def test_large_key_sets_reuse_one_bucketed_table(spark):
    docs = documents(spark, ROWS)
    initial_tables = spark.catalog.listTables()
    selector = DocumentSelector(docs)
    selected_dfs = selector.among(docs.select("doc_id")), selector.besides(
        docs.select("doc_id", text_digest().alias("digest"))
    )
    assert all(
        get_shuffle_keys(df) == ["listed_id"] and "Sort " not in get_physical_plan(df)
        for df in selected_dfs
    )
    assert (
        set(selected_dfs[0].inputFiles()) == set(selected_dfs[1].inputFiles()) != set()
    )
    assert spark.catalog.listTables() == initial_tables


def test_small_key_set_avoids_shuffle_and_bucketing(spark):
    docs = documents(spark, ROWS)
    selected_df = DocumentSelector(docs).among(docs.select("doc_id"))
    assert not get_shuffle_keys(selected_df) and not selected_df.inputFiles()


@pytest.mark.usefixtures("no_broadcasts")
def test_empty_input_returns_empty_selection(spark):
    assert (
        DocumentSelector(documents(spark, []))
        .besides(documents(spark, ROWS).select("doc_id"))
        .isEmpty()
    )
