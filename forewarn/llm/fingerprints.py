"""MinHash signatures of texts, and near-duplicate clustering of documents by shingle set similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, length, size, substring

from forewarn.llm.expressions import index_range
from forewarn.llm.linking import SimilarityConfig, copy_classes
from forewarn.llm.words import iter_shingle_hashes

_SAMPLE_BYTES = 4
_CHUNK_SHINGLES = 1024


class MinHash:
    """Jaccard similarity of shingle sets. Each sample is the minimum shingle hash under one permutation `a * x + b`.

    For odd `a` this permutes the 32-bit integers, and its high bits, which determine the order, are a universal hash.
    """

    def __init__(self, config: SimilarityConfig):
        shape = (2, config.bands * config.band_size, 1)
        factors, self._shifts = np.random.default_rng(config.seed).integers(
            1 << 32, size=shape, dtype=np.uint32
        )
        self._factors = factors | 1

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        values = hashes.astype(np.uint32)
        min_hashes = np.full(len(self._factors), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _CHUNK_SHINGLES):
            permuted = self._factors * values[start : start + _CHUNK_SHINGLES]
            permuted += self._shifts
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes

    def features(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = np.unique(hashes, return_counts=True)
        return ids, np.ones(len(ids), np.float32)


def minhash_signature(
    text: Column | str, config: SimilarityConfig = SimilarityConfig()
) -> Column:
    """Compute the binary MinHash signature of a full text, four bytes per permutation.

    The signature depends only on the lowercased words and on `config`, so it is comparable across runs. Null, empty
    and blank texts have the same signature. A text shorter than the shingle size is treated as a single shingle.
    """
    hasher = MinHash(config)

    @arrow_udf("binary")
    def min_hash(texts: pa.Array) -> pa.Array:
        signatures = map(
            hasher.signature, iter_shingle_hashes(texts, config.shingle_words)
        )
        return pa.array(
            [signature.astype(">u4").tobytes() for signature in signatures], pa.binary()
        )

    return min_hash(text)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts as the fraction of matching samples in their signatures."""

    def samples_match(index: Column) -> Column:
        start = index * _SAMPLE_BYTES + 1
        return substring(left, start, _SAMPLE_BYTES) == substring(
            right, start, _SAMPLE_BYTES
        )

    num_samples = (length(left) / _SAMPLE_BYTES).cast("int")
    return size(F.filter(index_range(num_samples), samples_match)) / num_samples


def cluster_by_minhash(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id` and `class_id` per row, joining on LSH bands and verifying candidates by exact Jaccard similarity.

    See `copy_classes` for how large groups, nulls and duplicate rows are handled.
    """
    return copy_classes(docs, lambda _: MinHash(config), config)
