import math
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from forewarn.llm import linking
from forewarn.llm.fingerprints import (
    MinHash,
    minhash_signature,
    cluster_by_minhash,
    estimate_jaccard,
)
from forewarn.llm.frames import stored
from forewarn.llm.linking import SimilarityConfig, copy_classes, pairwise_similarities
from forewarn.llm.near_copies import (
    IDF_SMOOTHING,
    WeightedMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from forewarn.llm.queries import table
from forewarn.llm.words import iter_shingle_hashes
from forewarn.schemas import create_small_df
from forewarn.sources import files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    get_physical_plan,
    prose,
    get_shuffle_keys,
    with_conflicting_columns,
)

TINY_BLOCK_CONFIG = SimilarityConfig(block_documents=6)


def plain_shingles(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def as_set(text):
    return Counter(plain_shingles(text).keys())


def tf_idf(texts):
    shingle_counts = {
        text: plain_shingles(text) for text in {text or "" for text in texts}
    }
    doc_freq = Counter(
        shingle for shingles in shingle_counts.values() for shingle in shingles
    )
    idf = {
        shingle: math.log1p(1 / (count / len(shingle_counts) + IDF_SMOOTHING))
        for shingle, count in doc_freq.items()
    }
    return [
        Counter(
            {
                s: (1 + math.log(n)) * idf[s]
                for s, n in shingle_counts[text or ""].items()
            }
        )
        for text in texts
    ]


def jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def brute_force_classes(weights, threshold=0.8):
    cluster_ids = list(range(len(weights)))
    for a, b in combinations(range(len(weights)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and jaccard(weights[a], weights[b]) >= threshold
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


@pytest.fixture(scope="module")
def texts():
    """Return a corpus for the deduplication tests.

    It contains a large group of variants on both sides of the similarity threshold, exact duplicates,
    texts with a shared passage, unrelated texts and edge cases.
    """
    base_text = prose(1, 300)
    passage = prose(2, 60)
    long_text = prose(3, 30_000)
    variants = [
        replace_random_words(base_text, 1 + seed % 9, seed) for seed in range(70)
    ]
    outliers = [
        replace_random_words(text, 2, seed) for seed, text in enumerate(variants[8::9])
    ]
    overlapping = [f"{passage} {prose(seed, 25)}" for seed in range(100, 130)]
    others = [
        *map(prose, range(5, 25)),
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 99, 0),
    ]
    return [*variants, *outliers, *overlapping, *[prose(4)] * 40, *others]


@given(
    st.lists(
        st.none() | st.text("abAé😀 \n\u2003", max_size=30), min_size=1, max_size=8
    )
)
def test_hashes_match_only_for_equal_shingles(batch):
    doc_hashes = list(iter_shingle_hashes(pa.array(batch, pa.string()), 5))
    assert [len(hashes) for hashes in doc_hashes] == [
        plain_shingles(text).total() for text in batch
    ]
    expected = sum(map(plain_shingles, batch), Counter())
    assert sorted(Counter(np.concatenate(doc_hashes)).values()) == sorted(
        expected.values()
    )


def test_long_text_shingles_match_shingles_of_its_parts():
    parts = [prose(seed, 9000) for seed in range(12)]
    _, full_hashes, *part_hashes = iter_shingle_hashes(
        pa.array(["short", " ".join(parts), *parts]), 5
    )
    assert len(full_hashes) == 12 * 9000 - 4
    assert all(
        np.array_equal(full_hashes[9000 * i :][: len(hashes)], hashes)
        for i, hashes in enumerate(part_hashes)
    )


def test_minhash_estimates_jaccard_similarity(spark):
    text = prose(0, 3000)
    pairs = [
        (text, replace_random_words(text, edits, 0))
        for edits in (0, 30, 100, 300, 3000 - 250)
    ] + [(None, ""), ("a b", "A  b")]
    pairs_df = create_small_df(spark, pairs, {"left": "string", "right": "string"})
    signatures_df = pairs_df.select(
        minhash_signature("left").alias("left"),
        minhash_signature("right").alias("right"),
    )
    estimates = [
        value
        for (value,) in signatures_df.select(
            estimate_jaccard(col("left"), col("right"))
        ).collect()
    ]
    assert estimates == pytest.approx(
        [jaccard(as_set(a), as_set(b)) for a, b in pairs], abs=0.12
    )
    assert estimates[0] == estimates[-1] == estimates[-2] == 1


@pytest.mark.parametrize("size", [5, 200, 5000])
def test_weighted_minhash_estimates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    idf = rng.uniform(0.7, 4, 1 << 20)
    minhash = WeightedMinHash(idf, SimilarityConfig(bands=200))
    ids = rng.integers(1 << 64, size=size, dtype=np.uint64)
    counts = rng.choice([0, 1, 1, 1, 2, 30], (2, size))
    weights = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf[ids % (1 << 20)]
    exact = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    left, right = (np.repeat(ids, doc_counts) for doc_counts in counts)
    assert pairwise_similarities([minhash.features(left), minhash.features(right)])[
        0, 1
    ] == pytest.approx(exact, abs=1e-4)
    assert np.mean(
        minhash.signature(left) == minhash.signature(right)
    ) == pytest.approx(exact, abs=0.05)


@pytest.mark.parametrize("likeness", [SimilarityConfig(), TINY_BLOCK_CONFIG])
def test_minhash_clusters_match_brute_force(spark, texts, likeness):
    clusters_df = cluster_by_minhash(documents(spark, enumerate(texts)), likeness)
    assert sorted(clusters_df.collect()) == brute_force_classes(
        list(map(as_set, texts))
    )


@pytest.mark.parametrize("likeness", [SimilarityConfig(), TINY_BLOCK_CONFIG])
def test_weighted_clusters_match_brute_force(spark, texts, likeness):
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, enumerate(texts))), likeness
    )
    assert sorted(clusters_df.collect()) == brute_force_classes(tf_idf(texts))


@pytest.mark.usefixtures("no_broadcasts")
def test_deduplication_matches_brute_force_without_broadcasts(spark, texts):
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, enumerate(texts))), TINY_BLOCK_CONFIG
    )
    expected_ids = {cluster_id for _, cluster_id in brute_force_classes(tf_idf(texts))}
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(expected_ids)


@pytest.mark.usefixtures("no_broadcasts")
def test_fits_measure_on_distinct_texts_without_reshuffling_them(spark):
    seeds = [*range(23), 0, 0, *[1] * 5]
    fitted_ids = []
    docs = documents(spark, enumerate(map(prose, seeds)))

    def fit(df):
        assert "SortMergeJoin" not in get_physical_plan(df) and get_shuffle_keys(
            df
        ) == ["listed_id"]
        fitted_ids.extend(row.doc_id for row in df.collect())
        return MinHash(SimilarityConfig())

    assert sorted(copy_classes(docs, fit, SimilarityConfig()).collect()) == list(
        enumerate(seeds)
    )
    assert sorted(fitted_ids) == list(range(23))


def test_clusters_are_readable_after_temp_table_cleanup(spark, monkeypatch):
    temp_dirs, original_stored = set(), linking.stored
    monkeypatch.setattr(
        linking,
        "stored",
        lambda *args: temp_dirs.update(args[2:]) or original_stored(*args),
    )
    clusters_df = cluster_by_minhash(documents(spark, [(1, "same"), (2, "same")]))
    assert [files.exists(spark, temp_dir) for temp_dir in temp_dirs] == [False]
    assert sorted(clusters_df.collect()) == [(1, 1), (2, 1)]


def test_small_share_of_duplicates_does_not_affect_idf_weights(spark):
    passage = prose(0, 200)
    texts = [
        f"{passage} {prose(1, 17)}",
        f"{passage} {prose(2, 17)}",
        *map(prose, range(3, 40)),
    ]
    texts += [f"{passage} {prose(40, 200)}"] * 20
    duplicate_rows = [(39, texts[39])] * 20
    expected = brute_force_classes(tf_idf(texts))
    assert expected[1] == (1, 0)
    assert (
        sorted(
            set(
                cluster_near_duplicates(
                    documents(spark, [*enumerate(texts), *duplicate_rows])
                ).collect()
            )
        )
        == expected
    )


def test_weighted_clusters_match_brute_force_on_sample_corpus(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    ordered_texts = [
        text for _, text in sorted(docs.select("doc_id", "text").collect())
    ]
    assert sorted(cluster_near_duplicates(docs).collect()) == brute_force_classes(
        tf_idf(ordered_texts)
    )


def test_finds_all_pairs_when_documents_share_one_bucket(spark):
    class SingleBucketMeasure:
        def signature(self, hashes):
            return np.zeros(5, np.uint64)

        def features(self, hashes):
            return np.unique(hashes), np.ones(len(np.unique(hashes)))

    paired_texts = [
        replace_random_words(prose(seed % 30), 1, seed) for seed in range(60)
    ]
    clusters_df = copy_classes(
        documents(spark, enumerate(paired_texts)),
        lambda _: SingleBucketMeasure(),
        replace(TINY_BLOCK_CONFIG, bands=1),
    )
    assert sorted(clusters_df.collect()) == [
        (doc_id, doc_id % 30) for doc_id in range(60)
    ]


def test_skips_block_comparison_for_near_duplicates_and_shared_templates(
    spark, monkeypatch
):
    captured_dfs = []
    original_block_pairs = linking._block_pairs

    def spy_block_pairs(cells_df):
        captured_dfs.append(stored(original_block_pairs(cells_df), "seats"))
        return captured_dfs[-1]

    monkeypatch.setattr(linking, "_block_pairs", spy_block_pairs)
    near_duplicates = [
        replace_random_words(prose(0, 400), 1, seed) for seed in range(200)
    ]
    templated = [f"{prose(1, 100)} {prose(seed, 20)}" for seed in range(200, 400)]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(near_duplicates + templated)),
        SimilarityConfig(block_documents=20),
    )
    assert sorted(clusters_df.collect()) == [
        (doc_id, doc_id * (doc_id >= 200)) for doc_id in range(400)
    ]
    assert captured_dfs[0].isEmpty()


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text, other_text = prose(0, 200), prose(1)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 0)),
        (9, text),
        (7, other_text),
        (7, other_text),
        (None, text),
        (1, None),
        (2, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(deduped_df.collect()) == Counter(
        set(docs.filter("doc_id in (1, 3, 7) or doc_id is null").collect())
    )


def test_empty_input_returns_no_clusters(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    assert cluster_by_minhash(documents(spark, [])).isEmpty()


def test_similarity_threshold_is_inclusive(spark):
    # Texts of 12 and 14 words have 8 and 10 shingles; texts of 11 and 13 words have 7 and 9.
    sizes = [("a", 12), ("a", 14), ("b", 11), ("b", 13)]
    texts = [" ".join(f"{letter}{i}" for i in range(size)) for letter, size in sizes]
    clusters_df = cluster_by_minhash(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    )
    assert sorted(clusters_df.collect()) == [(0, 0), (1, 0), (2, 2), (3, 3)]
