"""Forecast the notional volume of a symbol's next candle."""

from collections.abc import Mapping

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickframe.functions.values import is_finite, is_positive
from tickframe.models.linear import LinearModel
from tickframe.operators.series import Series

# Lookback, in candles, for each lagged moving average feature.
FEATURES = {"baseline": 1, "mean_3": 3, "mean_10": 10, "mean_60": 60}


def build_volume_examples(candles: DataFrame) -> DataFrame:
    """Build the ``actual`` label (log1p of notional) and its lagged means per candle, excluding each symbol's first."""

    def compute_lagged_means(window: WindowSpec) -> Mapping[str, Column]:
        return {
            name: F.avg("actual").over(window.rowsBetween(-lookback, -1))
            for name, lookback in FEATURES.items()
        }

    notional = F.col("volume") * F.col("close")
    labelled = candles.filter(
        is_positive("close") & is_finite(notional) & (F.col("volume") >= 0)
    ).select("symbol", "time", F.log1p(notional).alias("actual"))
    return (
        Series.of_bars()
        .trailing(labelled, max(FEATURES.values()), compute_lagged_means)
        .dropna(subset=["baseline"])
    )


def fit_volume_model(examples: DataFrame) -> LinearModel:
    """Fit one autoregressive model across all symbols. Empty input falls back to a ten-candle moving average."""
    if examples.isEmpty():
        return LinearModel({"mean_10": 1.0})
    return LinearModel.fit(
        LinearRegression(labelCol="actual", regParam=0.01, solver="normal"),
        examples,
        [*FEATURES],
    )


def forecast_volume(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return the forecast along with the actual value and the naive ``baseline`` (the previous candle's value)."""
    predicted = F.greatest(model.value(), F.lit(0.0))
    return examples.select(
        "symbol", "time", "actual", "baseline", predicted.alias("predicted")
    )
