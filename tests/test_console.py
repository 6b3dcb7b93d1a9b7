"""Tests for SQL that uses dashboard macros and OLAP dialect functions."""

import pytest

from tests.building import utc_time, create_dataframe
from tests.comparing import collect_rows
from tickframe.console import run_sql, to_spark_sql
from tickframe.operators.selection import Period
from tickframe.plans.statements import LATEST_PANELS, LOOKUPS, PERIOD_PANELS
from tickframe.schemas import CANDLES, FACT_TRADES
from tickframe.sources.tables import Store


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("console")))
    trades = [
        ("AAA", utc_time("00:00")),
        ("AAA", utc_time("00:01")),
        ("AAA", utc_time("23:59", day=2)),
        ("B'B", utc_time("00:01")),
    ]
    fact_rows = [(symbol, time, 1, 2.0, 3.0, "BUY") for symbol, time in trades]
    store.table(FACT_TRADES).upsert(
        create_dataframe(spark, FACT_TRADES.columns, fact_rows)
    )
    for closes in ({"00:02": 5.0, "00:03": None}, {"00:01": 9.0}):
        candles = [
            {"symbol": "AAA", "time": utc_time(time_str), "close": close}
            for time_str, close in closes.items()
        ]
        store.table(CANDLES).upsert(create_dataframe(spark, CANDLES.columns, candles))
    return store


@pytest.mark.parametrize(
    ("symbols", "trades"), [(["AAA"], 2), (["B'B"], 1), ([], 0), (None, 3)]
)
def test_placeholders_expand_to_selected_period_and_symbols(
    spark, filled, symbols, trades
):
    period = Period(utc_time("00:00"), utc_time("00:01"))
    assert collect_rows(
        run_sql(spark, filled, PERIOD_PANELS["total_trades"], period, symbols)
    ) == [(trades,)]


def test_any_last_returns_latest_non_null_value(spark, filled):
    assert collect_rows(
        run_sql(spark, filled, LATEST_PANELS["last_price"], symbols=["AAA"])
    ) == [(5.0,)]


def test_today_returns_utc_date_of_now_argument(spark, filled):
    summary_df = run_sql(
        spark, filled, LOOKUPS["daily_summary"], now="2026-01-02 23:59:59"
    )
    assert collect_rows(summary_df) == [
        ("AAA", utc_time("00:00", day=2).date(), 1, 2.0, 2.0, 2.0, 3.0)
    ]


def test_translation_preserves_quoted_text_and_comments():
    statement = "SELECT 'count() now() db.fact_trades', `anyLast(x)` /* today() */ -- it's $__toTime"
    assert to_spark_sql(statement) == statement
