"""Queries for dashboard panels and common lookups."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.console import run_sql
from tickframe.dashboard import Dashboard
from tickframe.functions.times import HOUR, MINUTE
from tickframe.jobs.backfill import Backfill
from tickframe.operators.bars import get_distinct_minutes
from tickframe.operators.cleaning import parse_trades
from tickframe.operators.selection import (
    ALL_TIME,
    Period,
    Symbols,
    get_latest_rows_period,
)
from tickframe.plans import statements
from tickframe.plans.defaults import (
    CONSOLE_NOW,
    LAST_PROCESSED,
    MAIN_SYMBOL,
    NOW,
    PANEL_PERIOD,
    REPORT_DAY,
    SECOND_SYMBOL,
)
from tickframe.schemas import TRADES
from tickframe.sources.archive import Archive
from tickframe.sources.serving import ArchiveViews
from tickframe.sources.tables import Store
from tickframe.sources.workspace import Workspace


def _build_dashboard(
    spark: SparkSession,
    data_dir: str,
    symbols: Symbols = None,
    period: Period = ALL_TIME,
) -> Dashboard:
    return Dashboard(ArchiveViews(Archive(spark, data_dir)), symbols, period)


def _build_watchlist_dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    return _build_dashboard(
        spark, data_dir, Archive(spark, data_dir).watched_symbols(), PANEL_PERIOD
    )


def _build_backfilled_store(archive: Archive, since: str | datetime) -> Store:
    store = Store(archive.spark, Workspace(archive.spark).folder("store"))
    Backfill(archive, store).run(since)
    return store


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all seven panels for the watchlist, returning one row per cell."""
    return _build_watchlist_dashboard(spark, data_dir).refresh()


def stored_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a store from the lake, then refresh all seven panels from its tables, as a polling dashboard does."""
    archive = Archive(spark, data_dir)
    return Dashboard(
        _build_backfilled_store(archive, datetime.min),
        archive.watched_symbols(),
        PANEL_PERIOD,
    ).refresh()


def dashboard_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a store, loading trades since the last processed time, then refresh all panels from its tables."""
    archive = Archive(spark, data_dir)
    return Dashboard(
        _build_backfilled_store(archive, LAST_PROCESSED),
        archive.watched_symbols(),
        PANEL_PERIOD,
    ).refresh()


def sql_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a store and run the panel and lookup SQL statements against it, as of the last second of a day.

    Returns each result row as a JSON object in ``result``, with the name of its query in ``statement``.
    """
    archive = Archive(spark, data_dir)
    store = _build_backfilled_store(archive, LAST_PROCESSED)
    watched_symbols = archive.watched_symbols()
    result_json = F.to_json(
        F.struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"}
    ).alias("result")
    query_groups = (
        (statements.PERIOD_PANELS, PANEL_PERIOD, watched_symbols),
        (statements.LATEST_PANELS, ALL_TIME, watched_symbols),
        (statements.LOOKUPS, ALL_TIME, None),
    )
    results = (
        run_sql(spark, store, query, period, symbols, CONSOLE_NOW).select(
            F.lit(name).alias("statement"), result_json
        )
        for queries, period, symbols in query_groups
        for name, query in queries.items()
    )
    return reduce(DataFrame.union, results)


def candle_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candlestick series for watchlist symbols."""
    return _build_watchlist_dashboard(spark, data_dir).candle_series()


def vwap_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute VWAP, buy volume and sell volume for watchlist symbols."""
    return _build_watchlist_dashboard(spark, data_dir).vwap_series()


def side_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute volume by taker side for all symbols."""
    return _build_dashboard(spark, data_dir, period=PANEL_PERIOD).side_volume_series()


def spread_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute average spreads for watchlist symbols."""
    return _build_watchlist_dashboard(spark, data_dir).spread_series()


def total_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total candle volume for the watchlist."""
    return _build_watchlist_dashboard(spark, data_dir).total_volume()


def total_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored trades for the watchlist, deduplicating retried inserts."""
    return _build_watchlist_dashboard(spark, data_dir).total_trades()


def last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close price for each symbol."""
    return _build_dashboard(spark, data_dir).last_price()


def symbol_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols available in the dashboard's symbol selector."""
    return _build_dashboard(spark, data_dir).symbol_list()


def last_value_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last non-null close in the period and its percentage change from the first."""
    return _build_dashboard(spark, data_dir, period=PANEL_PERIOD).value_change()


def recent_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one symbol's per-minute VWAP, volume and trade count for the last ten minutes, newest first."""
    bars = _build_dashboard(
        spark, data_dir, [MAIN_SYMBOL], Period.trailing(10 * MINUTE, NOW)
    ).bars_newest_first()
    return bars.select("symbol", "time", "vwap", "volume", "trade_count")


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two symbols' per-minute order flow imbalance for the last hour, newest first."""
    return _build_dashboard(
        spark, data_dir, [MAIN_SYMBOL, SECOND_SYMBOL], Period.trailing(HOUR, NOW)
    ).order_flow()


def newest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one symbol's ten latest one-minute bars, deduplicating only the trades in those minutes."""
    symbols = [SECOND_SYMBOL]
    minutes = get_distinct_minutes(
        parse_trades(Archive(spark, data_dir).raw(TRADES, symbols=symbols))
    )
    return (
        _build_dashboard(
            spark, data_dir, symbols, get_latest_rows_period(minutes, "time", 10)
        )
        .bars_newest_first()
        .limit(10)
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trade count, price range, average price and quantity per symbol and day."""
    return _build_dashboard(spark, data_dir).daily_summary()


def symbol_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade count and average price for one symbol on the report day."""
    summary = _build_dashboard(
        spark, data_dir, [MAIN_SYMBOL], Period.of_day(REPORT_DAY)
    ).daily_summary()
    return summary.select("symbol", "trade_count", "avg_price")


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between each symbol's latest stored trade and ``NOW``."""
    return _build_dashboard(spark, data_dir).freshness(NOW)
