"""Queries on spreads and trading costs."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import liquidity
from tickframe.operators.bars import spread_bars
from tickframe.operators.cleaning import (
    deduplicate_quotes,
    distinct_trades,
    get_priced_trades,
)
from tickframe.schemas import QUOTES, TRADES
from tickframe.sources.archive import Archive


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left as-of join each trade to the prevailing best bid and ask, with a one-minute tolerance."""
    archive = Archive(spark, data_dir)
    return liquidity.with_prevailing_quote(
        distinct_trades(archive.raw(TRADES)), deduplicate_quotes(archive.raw(QUOTES))
    )


def effective_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly quoted spread, effective spread and 30-second price impact."""
    archive = Archive(spark, data_dir)
    return liquidity.compute_trading_costs(
        get_priced_trades(archive.raw(TRADES)), deduplicate_quotes(archive.raw(QUOTES))
    )


def distinct_quote_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average spreads per minute from deduplicated quotes, keeping each update's earliest arrival."""
    return spread_bars(deduplicate_quotes(Archive(spark, data_dir).raw(QUOTES)))


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average spreads per minute, weighted by quote duration so that update bursts do not bias them."""
    return liquidity.compute_time_weighted_spreads(
        deduplicate_quotes(Archive(spark, data_dir).raw(QUOTES))
    )


def crossed_quote_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals when the market was locked or crossed (ask at or below bid)."""
    return liquidity.find_crossed_episodes(
        deduplicate_quotes(Archive(spark, data_dir).raw(QUOTES))
    )


def liquidity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols per day by ascending median spread, and report their turnover and depth."""
    archive = Archive(spark, data_dir)
    return liquidity.rank_by_spread(
        get_priced_trades(archive.raw(TRADES), ["price", "quantity"]),
        archive.raw(QUOTES),
    )
