import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forewarn.llm.packing import (
    PackingConfig,
    TournamentTree,
    tokenize_and_split,
    build_packing_plan,
    build_padded_sequences,
    assign_pieces_to_sequences,
)
from forewarn.llm.queries import packed_pieces, table
from forewarn.llm.tokens import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000'é漢😀<",
    "  ",
    "'s",
    "12",
    "ab",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(PackingConfig().tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(PackingConfig().tokenizer_definition())


def assert_packed(pieces, rows, tokenize, sequence_length=1024):
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenize(text), 0], "<u4")
        for start in range(0, len(ids), sequence_length):
            piece = ids[start : start + sequence_length]
            expected[doc_id, start, len(piece), zlib.crc32(piece), len(ids)] += 1
    assert Counter(piece[:5] for piece in pieces) == expected
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert sum(lengths) <= sequence_length
    return len(sequences)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_tokenizer(encoder, ids_of, texts):
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_encodes_very_long_words_and_whitespace_runs(encoder, ids_of):
    texts = ["x " + "ab" * 200_000, "x" + " " * 200_000 + "y"]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_other_tokenizer_types_encode_without_chunking():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (ids,) = Encoder(PackingConfig(tokenizer_path=path).tokenizer_definition()).encode(
        pa.array(["Two  Words"])
    )
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )


@given(st.lists(st.integers(1, 20), max_size=80))
def test_tournament_tree_selects_first_fit_bin(sizes):
    tree = TournamentTree(20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        first_fit = next(
            index for index, load in enumerate(bin_loads) if load + size <= 20
        )
        assert tree.put(size) == (first_fit, bin_loads[first_fit])
        bin_loads[first_fit] += size


def test_longest_pieces_are_assigned_first(spark):
    pieces_df = spark.sql(
        "select * from values (1, 0, 3), (2, 0, 7), (3, 0, 4), (4, 0, 6) as t(doc_id, start, length)"
    )
    assigned_df = assign_pieces_to_sequences(
        pieces_df, PackingConfig(sequence_length=10)
    ).select("length", "sequence_id", "offset")
    assert sorted(assigned_df.collect()) == [(3, 0, 7), (4, 1, 6), (6, 1, 0), (7, 0, 0)]


def test_sample_corpus_is_fully_packed_with_minimal_padding(spark, medium_dir, ids_of):
    pieces = packed_pieces(spark, medium_dir).collect()
    n_sequences = assert_packed(
        pieces,
        table(spark, medium_dir, "documents").select("doc_id", "text").collect(),
        ids_of,
    )
    assert sum(piece.length for piece in pieces) > 0.99 * 1024 * n_sequences


def test_packs_edge_case_rows_across_groups_regardless_of_partitioning(spark, ids_of):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(0, 60_000), *map(prose, range(40))]),
        (3, "one"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    config = PackingConfig(sequence_length=256, group_documents=8)
    pieces = build_packing_plan(docs, config).collect()
    assert_packed(pieces, rows, ids_of, 256)
    assert Counter(
        build_packing_plan(docs.repartition(3), config).collect()
    ) == Counter(pieces)


def test_sequences_contain_token_ids_and_are_padded_unless_length_is_power_of_two(
    spark, ids_of
):
    config = PackingConfig(sequence_length=9, pad_id=7)
    texts = ["a b c d e f g", "a b c d", "x"]
    assigned_df = assign_pieces_to_sequences(
        tokenize_and_split(documents(spark, enumerate(texts)), config), config
    )
    assert sorted(build_padded_sequences(assigned_df, config).collect()) == [
        (0, [*ids_of(texts[0]), 0], [0], [0]),
        (1, [*ids_of(texts[1]), 0, *ids_of("x"), 0, 7, 7], [1, 2], [0, 5]),
    ]


def test_empty_input_returns_empty_packing_plan(spark):
    assert build_packing_plan(documents(spark, [])).isEmpty()
