"""Exact Shapley values for a tree ensemble, using path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018).

When a feature is left out of a coalition, a row follows both branches of its splits, weighted by training cover. Each
leaf then defines a product game with one factor per feature on its path: 0 or 1 for a feature in the coalition,
depending on whether the row meets its conditions, and the cover fraction otherwise. The Shapley value of a product
game is the integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature computes exactly with a few points.
"""

from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from forewarn.models.boosted import BoostedModel

# Lower bound, upper bound and cover fraction for a feature that a path does not split on.
_PADDING_CONDITION = (-np.inf, np.inf, 1.0)

# Number of (row, leaf) pairs processed per block.
_BLOCK_CELLS = 1 << 16


class LeafPaths:
    """Split conditions of every root-to-leaf path, precomputed per model as arrays indexed by (path position, leaf)."""

    def __init__(self, model: "BoostedModel"):
        leaves, paths = zip(*_iter_leaf_paths(model), strict=True)
        feature, self._low, self._high, self._proportion = np.array(paths).transpose(
            2, 1, 0
        )[..., None]
        self._feature = feature[..., 0].astype(int)
        self._values = model.value[list(leaves), None]
        points, weights = np.polynomial.legendre.leggauss(model.depth // 2 + 1)
        self._quadrature = list(zip((points + 1) / 2, weights / 2, strict=True))

    def contributions(self, matrix: np.ndarray) -> np.ndarray:
        """Return Shapley values per row and feature. A row's values sum to its log odds minus the training mean."""
        by_feature = np.ascontiguousarray(matrix.T)
        result = np.zeros(by_feature.shape)
        block_size = max(1, _BLOCK_CELLS // len(matrix))
        for start in range(0, len(self._values), block_size):
            block = np.s_[:, start : start + block_size]
            feature_values = by_feature[self._feature[block]]
            cover_fraction = self._proportion[block]
            delta = (
                (feature_values > self._low[block])
                & (feature_values <= self._high[block])
            ) - cover_fraction
            integral = 0.0
            for point, weight in self._quadrature:
                factors = cover_fraction + point * delta
                integral += weight * factors.prod(axis=0) / factors
            flat_indices = self._feature[block][..., None] * len(matrix) + np.arange(
                len(matrix)
            )
            leaf_contributions = (
                self._values[start : start + block_size] * delta * integral
            )
            result += np.bincount(
                flat_indices.ravel(), leaf_contributions.ravel(), result.size
            ).reshape(result.shape)
        return result.T


def _iter_leaf_paths(model: "BoostedModel") -> Iterator[tuple[int, list[tuple]]]:
    """Yield each leaf with `(feature, low, high, cover fraction)` per feature on its path, padded to `model.depth`."""
    stack = [(root, {}) for root in model.roots]
    while stack:
        node, conditions = stack.pop()
        left = model.left[node]
        right = model.right[node]
        feature = model.feature[node]
        threshold = model.cut[node]
        if left == node:
            path = [
                (split_feature, *condition)
                for split_feature, condition in conditions.items()
            ]
            yield node, path + [(0, *_PADDING_CONDITION)] * (model.depth - len(path))
            continue
        low, high, cover_fraction = conditions.get(feature, _PADDING_CONDITION)
        left_fraction = model.cover[left] / (model.cover[left] + model.cover[right])
        stack.append(
            (
                left,
                {
                    **conditions,
                    feature: (
                        low,
                        min(high, threshold),
                        cover_fraction * left_fraction,
                    ),
                },
            )
        )
        stack.append(
            (
                right,
                {
                    **conditions,
                    feature: (
                        max(low, threshold),
                        high,
                        cover_fraction * (1 - left_fraction),
                    ),
                },
            )
        )
