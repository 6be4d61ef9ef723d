"""Test that the automaton encodes and decodes identically to the `tokenizers` library. All texts are synthetic."""

import json
import os
import random
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forewarn.llm import bpe, queries
from forewarn.llm.token_automaton import Merge, TokenAutomaton
from forewarn.llm.tokens import tokenizer_definition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"'std  \n\ta1!-é漢😀\x00\x1c\x85\xa0\u3000",
    "re",
    "ll",
    "aaaa",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def codec():
    return bpe.load_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(tokenizer_definition())


def _encode_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


def _generate_merges(seed, count=12):
    rng = random.Random(seed)
    labels = [b"a", b"b"]
    merges = []
    while len(merges) < count:
        left, right = rng.choices(
            range(len(labels)), [1 / len(label) ** 2 for label in labels], k=2
        )
        if labels[left] + labels[right] not in labels:
            merges.append(Merge(left, right, len(labels)))
            labels.append(labels[left] + labels[right])
    return labels, merges


def _reference_bpe_merge(word, merges):
    ids = [byte - ord("a") for byte in word]
    for left, right, merged in merges:
        while (left, right) in (pairs := list(pairwise(ids))):
            index = pairs.index((left, right))
            ids[index : index + 2] = [merged]
    return ids


@pytest.mark.parametrize("seed", range(15))
def test_automaton_matches_reference_bpe(seed):
    labels, merges = _generate_merges(seed)
    automaton = TokenAutomaton(labels, merges, [0, 1])
    rng = random.Random(seed)
    for ids in product(range(len(labels)), repeat=2):
        word = b"".join(labels[token] for token in ids)
        assert automaton.accepts(ids) == (
            list(ids) == _reference_bpe_merge(word, merges)
        )
    words = [
        bytes(rng.choices(b"ab", k=size)) for size in [*range(40), 64, 65, 300] * 3
    ] + [b"a" * 99]
    assert automaton.encode(pa.array(words)).to_pylist() == [
        _reference_bpe_merge(word, merges) for word in words
    ]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="before the merge that makes it"):
        TokenAutomaton(
            [b"a", b"b", b"ab", b"aba"], [Merge(2, 0, 3), Merge(0, 1, 2)], [0, 1]
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_matches_library_for_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == _encode_ids(library, texts)


def test_encode_matches_library_across_unicode_planes(codec, library):
    characters = [
        chr(code) for code in range(0, 0x110000, 53) if not 0xD800 <= code < 0xE000
    ]
    texts = [f"a{character}1 {character}{character}'s" for character in characters]
    assert codec.encode(pa.array(texts)).to_pylist() == _encode_ids(library, texts)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ignores_truncation_in_tokenizer_definition(library):
    definition = {**json.loads(tokenizer_definition()), "truncation": {"max_length": 3}}
    assert bpe.BytePairCodec(definition).encode(
        pa.array([prose(1)])
    ).to_pylist() == _encode_ids(library, [prose(1)])


def test_round_trips_edge_case_long_and_duplicate_rows(
    spark, codec, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_SHARD_BYTES", 100_000)
    texts = [*EDGE_CASE_TEXTS, "x" * 200_000, prose(1, 50_000), "same", "same"]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    encoded_df = bpe.encode_documents(
        with_conflicting_columns(documents(spark, rows)), codec
    )
    decoded_df = bpe.decode_documents(with_conflicting_columns(encoded_df), codec)
    expected = zip(
        rows, _encode_ids(library, (text or "" for _, text in rows)), strict=True
    )
    actual = [
        ((row["doc_id"], row["text"]), row["ids"])
        for row in decoded_df.toArrow().to_pylist()
    ]
    assert actual == [((doc_id, text or ""), ids) for (doc_id, text), ids in expected]
    assert (
        "Exchange" not in get_physical_plan(decoded_df) and "row" in decoded_df.columns
    )
    assert (
        bpe.decode_documents(
            bpe.encode_documents(documents(spark, []), codec), codec
        ).collect()
        == []
    )


def test_decode_matches_library_for_arbitrary_ids(spark, codec, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(94, 256), 30325, 50256, 60000], k=size % 9)
        for size in range(600)
    ]
    df = spark.createDataFrame(
        pa.table(
            {"ids": pa.array([*id_lists, None, [None, -1, 64]], pa.list_(pa.int32()))}
        )
    )
    expected = [*library.decode_batch(id_lists, skip_special_tokens=False), "", "a"]
    assert [row.text for row in bpe.decode_documents(df, codec).collect()] == expected


def test_round_trip_query_digests_match_library(spark, small_dir, library):
    texts = dict(
        queries.table(spark, small_dir, "documents")
        .selectExpr("doc_id", "coalesce(text, '')")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in zip(texts, _encode_ids(library, texts.values()), strict=True)
    ]
    assert sorted(queries.token_round_trip(spark, small_dir).collect()) == sorted(
        expected
    )
