"""Gradient-boosted decision trees, trained with DataFrame aggregations and evaluated as a single SQL expression.

Trees grow level by level from gradient and Hessian histograms of the logistic loss (Chen and Guestrin, 2016). Only the
histograms are collected to the driver; their size is nodes * features * bins, regardless of the number of rows.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.session import cached


@dataclass
class Node:
    """A leaf with a ``value``, or a split that sends rows with ``feature <= threshold`` to the left."""

    value: float = 0.0
    feature: str | None = None
    threshold: float = 0.0
    left: "Node | None" = None
    right: "Node | None" = None

    def leaves(self) -> list["Node"]:
        """Return the leaves of this subtree, from left to right."""
        return (
            [self] if self.feature is None else self.left.leaves() + self.right.leaves()
        )

    def sql(self, leaf_exprs: Sequence[str]) -> str:
        """Build a SQL expression that evaluates to the entry of ``leaf_exprs`` for the leaf a row reaches."""
        if self.feature is None:
            return leaf_exprs[0]
        num_left_leaves = len(self.left.leaves())
        left = self.left.sql(leaf_exprs[:num_left_leaves])
        right = self.right.sql(leaf_exprs[num_left_leaves:])
        return f"if(`{self.feature}` <= {self.threshold!r}D, {left}, {right})"


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble that predicts log-odds as a base value plus one leaf value from each tree."""

    base: float
    trees: tuple[Node, ...] = ()

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        tree_exprs = [
            tree.sql([f"{leaf.value!r}D" for leaf in tree.leaves()])
            for tree in self.trees
        ]
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.base!r}D", *tree_exprs]))))


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting trainer and its hyperparameters."""

    rounds: int = 8
    depth: int = 3
    learning_rate: float = 0.6
    l2: float = 1.0
    min_gain: float = 1.0
    bins: int = 32

    def fit(
        self, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> Ensemble:
        """Train on all rows. Features and the boolean label must be non-null. Empty input gives probability 0.5."""
        # Every level of every tree scans the binned data, so coalesce it to at most one partition per core.
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        with cached(self._binned(df, feature_cols, label_col).coalesce(num_cores)) as (
            binned_df,
            _,
        ):
            total, positives = (
                count or 0
                for count in binned_df.agg(F.sum("_rows"), F.sum("_positive")).first()
            )
            ensemble = Ensemble(math.log((positives + 1) / (total - positives + 1)))
            for _ in range(self.rounds if 0 < positives < total else 0):
                tree = self._grow(binned_df, feature_cols, ensemble)
                if tree.feature is None:
                    break
                ensemble = Ensemble(ensemble.base, (*ensemble.trees, tree))
        return ensemble

    def _binned(
        self, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> DataFrame:
        """Round each feature up to a bin edge, then count rows and positive labels per combination of bins.

        There are ``bins`` bins between consecutive powers of two. Unlike quantile binning, this needs no extra pass
        over the data and does not depend on how the rows are partitioned.
        """

        def bin_feature(name: str) -> Column:
            value = F.col(name).cast("double")
            bin_width = (
                F.pow(2.0, F.floor(F.log2(F.greatest(F.abs(value), F.lit(0.5)))))
                / self.bins
            )
            return (F.ceil(value / bin_width) * bin_width).alias(name)

        grouped = df.groupBy(*map(bin_feature, feature_cols))
        return grouped.agg(
            F.count("*").alias("_rows"), F.count_if(label_col).alias("_positive")
        )

    def _grow(
        self, binned_df: DataFrame, feature_cols: Sequence[str], ensemble: Ensemble
    ) -> Node:
        probability, root = F.col("_probability"), Node()
        scored_df = binned_df.withColumn("_probability", ensemble.probability())
        grad = (F.col("_rows") * probability - F.col("_positive")).alias("gradient")
        hess = (F.col("_rows") * probability * (1 - probability)).alias("hessian")
        for _ in range(self.depth):
            leaves = root.leaves()
            leaf = F.expr(
                root.sql([str(leaf_index) for leaf_index in range(len(leaves))])
            ).alias("leaf")
            stats_df = scored_df.select(
                leaf,
                grad,
                hess,
                F.posexplode(F.array(*feature_cols)).alias("feature", "bin"),
            )
            histograms = defaultdict(lambda: defaultdict(list))
            for row in sorted(
                stats_df.groupBy("leaf", "feature", "bin")
                .sum("gradient", "hessian")
                .collect()
            ):
                histograms[row.leaf][feature_cols[row.feature]].append(row[2:])
            for leaf_index, leaf_histograms in histograms.items():
                self._split(leaves[leaf_index], leaf_histograms)
            if len(root.leaves()) == len(leaves):
                break
        return root

    def _split(
        self, leaf: Node, histograms: dict[str, list[tuple[float, float, float]]]
    ) -> None:
        """Apply a leaf's best split if its gain exceeds ``min_gain``. Gains are rounded so ties go to the first."""
        best_gain = self.min_gain
        for feature, bins in histograms.items():
            gradient = sum(entry[1] for entry in bins)
            hessian = sum(entry[2] for entry in bins)
            left_gradient = left_hessian = 0.0
            for threshold, bin_gradient, bin_hessian in bins[:-1]:
                left_gradient = left_gradient + bin_gradient
                left_hessian = left_hessian + bin_hessian
                sides = (left_gradient, left_hessian), (
                    gradient - left_gradient,
                    hessian - left_hessian,
                )
                gain = round(
                    sum(g * g / (h + self.l2) for g, h in sides)
                    - gradient**2 / (hessian + self.l2),
                    4,
                )
                if gain > best_gain:
                    best_gain, leaf.feature, leaf.threshold = gain, feature, threshold
                    leaf.left, leaf.right = (
                        Node(round(-self.learning_rate * g / (h + self.l2), 6))
                        for g, h in sides
                    )
