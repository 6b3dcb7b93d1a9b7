"""Liquidity and trading cost metrics derived from best bid/ask quotes and trades."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    shift_time,
    utc_day,
)
from tickframe.functions.values import (
    BASIS_POINTS,
    BUY,
    SELL,
    has_symbol,
    is_finite,
    is_valid_quote,
    mid_price,
    notional,
    spread,
    spread_bps,
)
from tickframe.operators.asof import asof_join, deduplicate_states
from tickframe.operators.medians import compute_exact_median
from tickframe.operators.series import (
    TICK_SLICE,
    Series,
    latest,
    with_overlapping_slices,
    running_sum,
)

MAX_QUOTE_AGE = 60 * SECOND


def _select_valid_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.filter(is_valid_quote()).select(
        "symbol",
        "update_id",
        F.col("event_time").alias("quote_time"),
        "bid_price",
        "ask_price",
    )


def _weighted_mean(value: Column, weight_col: str) -> Column:
    return F.try_divide(
        F.sum(value * F.col(weight_col)),
        F.sum(F.when(value.isNotNull(), F.col(weight_col))),
    )


def with_prevailing_quote(
    trades: DataFrame,
    quotes: DataFrame,
    max_age: timedelta = MAX_QUOTE_AGE,
    **horizons: timedelta
) -> DataFrame:
    """As-of join each trade to the latest valid quote that is at most ``max_age`` old.

    Each keyword in ``horizons`` also adds the quote prevailing that long after the trade, prefixed with the keyword.
    """
    return asof_join(
        trades,
        _select_valid_quotes(quotes),
        "event_time",
        "quote_time",
        max_age,
        ["update_id"],
        also_after=horizons,
    )


def compute_trading_costs(
    trades: DataFrame, quotes: DataFrame, horizon: timedelta = 30 * SECOND
) -> DataFrame:
    """Compute quantity-weighted trading costs in basis points per symbol and hour.

    The metrics are the quoted spread, the effective spread paid by takers, and the price impact (the mid price
    move in the taker's direction over ``horizon``).
    """

    def signed_spread_bps(price: Column) -> Column:
        sign = F.when(F.col("side") == BUY, 1).otherwise(-1)
        return 2 * BASIS_POINTS * sign * (price - mid_price()) / mid_price()

    return (
        with_prevailing_quote(
            trades.filter(F.col("side").isin(BUY, SELL)), quotes, later_=horizon
        )
        .filter(F.col("quote_time").isNotNull())
        .groupBy("symbol", floor_time("event_time", HOUR).alias("time"))
        .agg(
            F.count("*").alias("trades"),
            _weighted_mean(spread_bps(), "quantity").alias("quoted_bps"),
            _weighted_mean(signed_spread_bps(F.col("price")), "quantity").alias(
                "effective_bps"
            ),
            _weighted_mean(signed_spread_bps(mid_price("later_")), "quantity").alias(
                "impact_bps"
            ),
        )
    )


def compute_time_weighted_spreads(
    quotes: DataFrame, max_age: timedelta = MAX_QUOTE_AGE
) -> DataFrame:
    """Compute per-minute spreads, weighting each quote by the time until the next one, capped at ``max_age``."""
    quote_window = Window.partitionBy("_slice", "symbol").orderBy(
        "quote_time", "update_id"
    )
    quote_intervals = (
        with_overlapping_slices(
            deduplicate_states(
                _select_valid_quotes(quotes), "quote_time", ["update_id"]
            ),
            "quote_time",
            TICK_SLICE,
            ahead=max_age,
        )
        .withColumn(
            "until",
            F.least(
                F.lead("quote_time").over(quote_window),
                shift_time("quote_time", max_age),
            ),
        )
        .filter(~F.col("_borrowed") & (F.col("until") > F.col("quote_time")))
    )
    first_minute, last_minute = (
        F.unix_micros(floor_time(time))
        for time in (F.col("quote_time"), shift_time("until", -MICROSECOND))
    )
    minute = F.col("minute")
    overlap_micros = F.least(
        F.unix_micros("until"), minute + to_micros(MINUTE)
    ) - F.greatest(F.unix_micros("quote_time"), minute)
    return (
        quote_intervals.withColumn(
            "minute",
            F.explode(F.sequence(first_minute, last_minute, F.lit(to_micros(MINUTE)))),
        )
        .withColumn("stood", overlap_micros)
        .groupBy("symbol", F.timestamp_micros(minute).alias("time"))
        .agg(
            (F.sum("stood") / to_micros(SECOND)).alias("covered_seconds"),
            _weighted_mean(spread(), "stood").alias("avg_spread"),
            _weighted_mean(spread_bps(), "stood").alias("avg_spread_bps"),
        )
    )


def find_crossed_episodes(quotes: DataFrame) -> DataFrame:
    """Find runs of consecutive crossed or locked quotes (ask <= bid), each ending at the next uncrossed quote."""
    is_crossed = F.col("ask_price") <= F.col("bid_price")
    priced_quotes = quotes.filter(
        is_finite("bid_price") & is_finite("ask_price")
    ).select("symbol", "event_time", "update_id", "bid_price", "ask_price")
    # The count of preceding uncrossed quotes is the run ID: it is shared by a run and the quote that ends it.
    quotes_with_run_id = Series.of_ticks("update_id").before(
        priced_quotes,
        run=running_sum((~is_crossed).cast("bigint")),
        follows_crossed=latest(is_crossed),
    )
    return (
        quotes_with_run_id.filter(is_crossed | F.col("follows_crossed"))
        .groupBy("symbol", F.coalesce("run", F.lit(0)).alias("run"))
        .agg(
            F.min_by("update_id", F.struct("event_time", "update_id")).alias(
                "first_update_id"
            ),
            F.min("event_time").alias("start_time"),
            F.max(F.when(~is_crossed, F.col("event_time"))).alias("end_time"),
            F.count_if(is_crossed).alias("quotes"),
            F.min(spread()).alias("min_spread"),
        )
        .drop("run")
    )


def rank_by_spread(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Rank symbols per day by median relative spread, and report their turnover and mean quoted depth."""
    keys = ["day", "symbol"]
    day = utc_day("event_time").alias("day")
    quantity_checks = [
        is_finite(name) & (F.col(name) >= 0) for name in ("bid_qty", "ask_qty")
    ]
    valid_quotes = quotes.filter(
        has_symbol() & is_valid_quote() & quantity_checks[0] & quantity_checks[1]
    ).select(
        day,
        "symbol",
        spread_bps().alias("spread_bps"),
        (
            F.col("bid_price") * F.col("bid_qty")
            + F.col("ask_price") * F.col("ask_qty")
        ).alias("depth"),
    )
    rank_window = Window.partitionBy("day").orderBy(
        F.round("median_spread_bps", 6), "symbol"
    )
    return (
        trades.groupBy(day, "symbol")
        .agg(F.sum(notional()).alias("turnover"))
        .join(
            compute_exact_median(
                valid_quotes, keys, "spread_bps", "median_spread_bps"
            ).drop("count"),
            keys,
        )
        .join(valid_quotes.groupBy(*keys).agg(F.avg("depth").alias("avg_depth")), keys)
        .withColumn("spread_rank", F.row_number().over(rank_window))
    )
