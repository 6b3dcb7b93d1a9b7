"""Linear models trained with MLlib and evaluated as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums across partitions vary slightly between runs, so round the weights for reproducibility.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column and an intercept."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, estimator: Estimator, examples: DataFrame, feature_cols: Sequence[str]
    ) -> "LinearModel":
        """Fit an MLlib linear or logistic regression to the feature columns."""
        model = estimator.fit(
            VectorAssembler(
                inputCols=list(feature_cols), outputCol="features"
            ).transform(examples)
        )
        weights = {
            name: round(float(weight), _DECIMALS)
            for name, weight in zip(feature_cols, model.coefficients)
        }
        return cls(weights, round(model.intercept, _DECIMALS))

    def value(self) -> Column:
        """Return the weighted sum of the features plus the intercept."""
        return sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
