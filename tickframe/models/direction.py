"""Predict whether buy trades will outnumber sell trades in a symbol's next trading minute."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickframe.functions.times import floor_time
from tickframe.functions.values import BUY, SELL
from tickframe.models.linear import LinearModel
from tickframe.operators.series import Series

# Lookback, in trading minutes, for each trade imbalance feature.
FEATURES = {"lead_1": 1, "lead_3": 3, "lead_10": 10}

# Additive smoothing: a pseudo-count of evenly split trades that limits the influence of a single trade.
_PRIOR_TRADES = 4


def aggregate_minute_order_flow(trades: DataFrame) -> DataFrame:
    """Count ``trades`` with a known side, and buys minus sells (``lead``), per symbol and minute."""
    return (
        trades.filter(F.col("side").isin(BUY, SELL))
        .groupBy("symbol", floor_time("event_time").alias("time"))
        .agg(
            F.count("*").alias("trades"),
            F.sum(F.when(F.col("side") == BUY, 1).otherwise(-1)).alias("lead"),
        )
    )


def build_direction_examples(order_flow: DataFrame) -> DataFrame:
    """Build the ``buyers_lead`` label and lagged imbalances per trading minute, excluding each symbol's first."""

    def compute_lagged_imbalances(window: WindowSpec) -> Mapping[str, Column]:
        frames = {
            name: window.rowsBetween(-lookback, -1)
            for name, lookback in FEATURES.items()
        }
        return {
            name: F.sum("lead").over(frame)
            / (F.sum("trades").over(frame) + _PRIOR_TRADES)
            for name, frame in frames.items()
        }

    examples = (
        Series.of_bars()
        .trailing(order_flow, max(FEATURES.values()), compute_lagged_imbalances)
        .dropna(subset=["lead_1"])
    )
    return examples.select(
        "symbol", "time", (F.col("lead") > 0).alias("buyers_lead"), *FEATURES
    )


def fit_direction_model(examples: DataFrame) -> LinearModel:
    """Fit one logistic regression across all symbols. Empty input yields a model that predicts 0.5."""
    if examples.isEmpty():
        return LinearModel({})
    labelled = examples.withColumn("label", F.col("buyers_lead").cast("double"))
    return LinearModel.fit(
        LogisticRegression(regParam=0.001, tol=1e-5), labelled, [*FEATURES]
    )


def predict_direction(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return the predicted ``probability`` that buys outnumber sells, along with the actual label."""
    return examples.select(
        "symbol",
        "time",
        "buyers_lead",
        (1 / (1 + F.exp(-model.value()))).alias("probability"),
    )
