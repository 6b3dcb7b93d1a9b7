"""Estimate the price impact of order flow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.values import BASIS_POINTS, BUY, SELL, imbalance, is_positive
from tickframe.operators.bars import aggregate_trade_sums


def fit_price_impact(
    trades: DataFrame, candles: DataFrame, min_minutes: int = 10
) -> DataFrame:
    """Fit a least-squares regression of one-minute returns (in basis points) on buy/sell imbalance per symbol.

    The fit only aggregates moments, so a single pass covers all symbols regardless of data skew.
    """
    order_flow = aggregate_trade_sums(
        trades.filter(is_positive("quantity") & F.col("side").isin(BUY, SELL))
    ).select("symbol", "time", imbalance("buy_volume", "sell_volume").alias("x"))
    returns = candles.filter(is_positive("open") & is_positive("close")).select(
        "symbol",
        "time",
        (BASIS_POINTS * F.log(F.col("close") / F.col("open"))).alias("y"),
    )
    x_varies, y_varies = (F.min(name) < F.max(name) for name in ("x", "y"))
    return (
        order_flow.join(returns, ["symbol", "time"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("minutes"),
            F.when(x_varies, F.regr_slope("y", "x")).alias("slope"),
            F.when(x_varies, F.regr_intercept("y", "x")).alias("intercept"),
            F.when(x_varies & y_varies, F.regr_r2("y", "x")).alias("r2"),
        )
        .filter(F.col("minutes") >= min_minutes)
    )
