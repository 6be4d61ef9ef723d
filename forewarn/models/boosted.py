"""Primary model: an ensemble of regression trees whose outputs sum to the log odds of an incident."""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, islice
from typing import Self

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp

from forewarn.models import shapley
from forewarn.models.deployment import DeploymentMetadata
from forewarn.models.matrices import map_to_arrays, map_to_scalars
from forewarn.models.training_data import input_values
from forewarn.schemas import require_columns

_NODE_ARRAYS = ("feature", "cut", "left", "right", "value", "cover")
_NODE_INDEX_FIELDS = ("roots", "left", "right")
_DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True, eq=False)
class BoostedModel(DeploymentMetadata):
    """Tree ensemble stored as flat node arrays, with `roots` holding the index of each tree's first node.

    A row goes `left` if its value at index `feature` is at most the split threshold `cut`. A leaf points to itself
    and adds its `value` to the log odds. `cover` is the number of training rows that reach a node.
    """

    inputs: Sequence[str]
    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    depth: int

    @classmethod
    def from_spark(
        cls,
        model: GBTClassificationModel | RandomForestRegressionModel,
        inputs: Sequence[str],
    ) -> Self:
        """Convert a Spark ML ensemble, applying its tree weights and leaving `cover` at zero.

        Parses `toDebugString`, since that is the public API that exposes the nodes.
        """
        matches = _DEBUG_NODE_PATTERN.findall(model.toDebugString)
        if len(matches) != model.totalNumNodes:
            raise ValueError("Spark describes its trees in an unknown form")
        feature, cut, value = (
            np.array([float(text or 0) for text in group])
            for group in zip(*matches, strict=True)
        )
        left = np.arange(len(value))
        right = np.arange(len(value))
        roots = [0]
        parent_stack = []
        for node, (split_feature, *_) in enumerate(matches):
            if split_feature:
                left[node] = node + 1
                parent_stack.append(node)
            elif parent_stack:
                right[parent_stack.pop()] = node + 1
            else:
                roots.append(node + 1)
        weights = np.repeat(model.treeWeights, np.diff(roots))
        node_arrays = (
            feature.astype(int),
            cut,
            left,
            right,
            weights * value,
            np.zeros(len(value)),
        )
        return cls(
            list(inputs), np.array(roots[:-1]), *node_arrays, model.getMaxDepth()
        )

    @classmethod
    def joined(cls, models: Sequence[Self]) -> Self:
        """Concatenate the trees of several models, in order, into a single model."""
        starts = list(
            accumulate((len(model.value) for model in models[:-1]), initial=0)
        )

        def concat_field(name: str) -> np.ndarray:
            shifts = starts if name in _NODE_INDEX_FIELDS else [0] * len(models)
            return np.concatenate(
                [
                    getattr(model, name) + shift
                    for model, shift in zip(models, shifts, strict=True)
                ]
            )

        return replace(
            models[0], **{name: concat_field(name) for name in ("roots", *_NODE_ARRAYS)}
        )

    def first_trees(self, num_trees: int) -> Self:
        """Return the model truncated to its first `num_trees` trees."""
        end = self.roots[num_trees] if num_trees < len(self.roots) else None
        return replace(
            self,
            roots=self.roots[:num_trees],
            **{name: getattr(self, name)[:end] for name in _NODE_ARRAYS},
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column with the predicted incident probability."""
        require_columns(df, self.inputs, "the table to score")
        log_odds = map_to_scalars(
            input_values(self.inputs), lambda matrix: sum(self.tree_values(matrix))
        )
        return df.withColumn("score", 1 / (1 + exp(-log_odds)))

    def log_odds_sql(self, features: str) -> str:
        """Build a SQL expression that computes the log odds from a feature array.

        Nodes are embedded as array data, so the generated code does not grow with the model.
        """
        dtypes = {
            "roots": "int",
            "feature": "int",
            "cut": "double",
            "left": "int",
            "right": "int",
            "value": "double",
        }
        roots, feature, cut, left, right, value = (
            f"from_json('{json.dumps(getattr(self, name).tolist())}', 'array<{dtype}>')"
            for name, dtype in dtypes.items()
        )
        step = f"(node, level) -> if({features}[{feature}[node]] > {cut}[node], {right}[node], {left}[node])"
        leaf = f"aggregate(array_repeat(0, {self.depth}), root, {step})"
        return f"aggregate({roots}, 0D, (total, root) -> total + {value}[{leaf}])"

    def staged_scores(self, features: Column, skip_stages: int = 0) -> Column:
        """Return the score after each tree, omitting the first `skip_stages`, for an `input_values` column."""
        return map_to_arrays(features, lambda matrix: self.staged(matrix, skip_stages))

    def staged(self, matrix: np.ndarray, skip_stages: int = 0) -> np.ndarray:
        """Compute `staged_scores` for a feature matrix."""
        log_odds = np.stack(
            list(islice(accumulate(self.tree_values(matrix)), skip_stages, None)),
            axis=1,
        )
        return 1 / (1 + np.exp(-log_odds))

    def contributions(self, features: Column) -> Column:
        """Return each feature's Shapley contribution to the log odds, for an `input_values` column."""
        return map_to_arrays(features, shapley.LeafPaths(self).contributions)

    def tree_values(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's contribution to the log odds for a feature matrix."""
        return (self.value[leaves] for leaves in self.leaves(matrix))

    def with_leaves(self, leaf_values: np.ndarray, row_counts: np.ndarray) -> Self:
        """Return a copy with the given leaf values and training row counts, both in node order."""
        (value, cover), is_split = (
            np.zeros((2, len(self.value))),
            self.left != self.right,
        )
        value[~is_split], cover[~is_split] = leaf_values, row_counts
        for _ in range(self.depth):
            cover[is_split] = cover[self.left[is_split]] + cover[self.right[is_split]]
        return replace(self, value=value, cover=cover)

    def leaves(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the index of the leaf node that each row reaches."""
        flat = matrix.ravel()
        row_starts = np.arange(len(matrix)) * matrix.shape[1]
        children = np.stack([self.left, self.right], axis=1).ravel()
        for root in self.roots:
            nodes = np.full(len(matrix), root)
            for _ in range(self.depth):
                nodes = children[
                    2 * nodes
                    + (flat[row_starts + self.feature[nodes]] > self.cut[nodes])
                ]
            yield nodes
