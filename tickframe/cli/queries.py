"""Subcommands that query the serving tables or an archive."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tickframe.cli import options
from tickframe.cli.options import (
    Command,
    output_result,
    get_existing_store,
    option,
    get_period,
)
from tickframe.console import run_sql
from tickframe.dashboard import Dashboard
from tickframe.plans.catalog import PLANS

PANELS = (
    "refresh",
    "candle_series",
    "vwap_series",
    "side_volume_series",
    "spread_series",
    "total_volume",
    "total_trades",
    "last_price",
    "symbol_list",
    "value_change",
    "bars_newest_first",
    "order_flow",
    "daily_summary",
    "minute_overview",
)
_SELECTION_OPTIONS = (
    options.STORE,
    options.SYMBOLS,
    options.SINCE,
    options.UNTIL,
    options.NOW,
)


def _build_dashboard(spark: SparkSession, given: Namespace) -> Dashboard:
    return Dashboard(get_existing_store(spark, given), given.symbols, get_period(given))


def panel(spark: SparkSession, given: Namespace) -> None:
    """Query the serving tables for one dashboard panel, or all seven with 'refresh'."""
    output_result(getattr(_build_dashboard(spark, given), given.panel)(), given)


def freshness(spark: SparkSession, given: Namespace) -> None:
    """Show the lag of each symbol's latest stored trade, stalest first."""
    lags = _build_dashboard(spark, given).freshness(options.get_now(given))
    output_result(lags.orderBy("latest", "symbol"), given)


def sql(spark: SparkSession, given: Namespace) -> None:
    """Run a SQL statement over the four serving tables."""
    store = get_existing_store(spark, given)
    output_result(
        run_sql(
            spark, store, given.statement, get_period(given), given.symbols, given.now
        ),
        given,
    )


def query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query over an archive."""
    output_result(PLANS[given.name](spark, given.archive), given)


COMMANDS = (
    Command(
        "panel",
        panel,
        [
            option("panel", "the panel", choices=PANELS),
            *_SELECTION_OPTIONS,
            *options.RESULT,
        ],
    ),
    Command("freshness", freshness, [*_SELECTION_OPTIONS, *options.RESULT]),
    Command(
        "sql",
        sql,
        [option("statement", "the statement"), *_SELECTION_OPTIONS, *options.RESULT],
    ),
    Command(
        "query",
        query,
        [
            option(
                "name", "one of: %(choices)s", choices=sorted(PLANS), metavar="NAME"
            ),
            option("--archive", "folder of an archive", required=True),
            *options.RESULT,
        ],
    ),
)
