"""Tests for dashboard panels: results with duplicate and corrected candles, and shuffle and scan counts."""

import pytest
from pyspark.sql import DataFrame

from tests.building import utc_time, candle, trade, write_archive
from tests.comparing import get_query_plan
from tickframe.dashboard import Dashboard
from tickframe.operators.selection import Period
from tickframe.plans.catalog import PLANS
from tickframe.schemas import KLINES
from tickframe.sources.archive import Archive
from tickframe.sources.serving import ArchiveViews, LakeViews
from tickframe.streaming.market import MarketJob


def _get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_query_plan(df).partition("== Initial Plan ==")[0]


def test_duplicate_candles_do_not_affect_metrics(spark, tmp_path):
    candles = [
        candle(utc_time("00:00"), 10.0),
        candle(utc_time("00:01"), 12.0),
        candle(utc_time("00:02"), 15.0),
    ]
    archive = Archive(spark, write_archive(tmp_path, lake_klines=candles * 3))
    dashboard = Dashboard(
        ArchiveViews(archive), period=Period(utc_time("00:00"), utc_time("00:01"))
    )

    assert [tuple(row) for row in dashboard.symbol_list().collect()] == [("AAA", 1)]
    assert [row.change_pct for row in dashboard.value_change().collect()] == [20.0]
    metrics_df = (
        dashboard.refresh().filter("panel != 'candle_series'").select("panel", "value")
    )
    assert sorted(map(tuple, metrics_df.collect())) == [
        ("last_price", 15.0),
        ("total_trades", 0.0),
        ("total_volume", 2.0),
    ]


def test_last_price_uses_corrected_candle(spark, topics, lake, store, once):
    topics.send(
        KLINES,
        candle(utc_time("00:00"), 10.0),
        *(candle(utc_time("00:01"), close) for close in (30.0, 5.0, 20.0)),
    )
    MarketJob(topics, lake, store, once).run()

    for source in (LakeViews(lake), store):
        assert [row.price for row in Dashboard(source).last_price().collect()] == [20.0]
        assert [
            row.change_pct for row in Dashboard(source).value_change().collect()
        ] == [100.0]


def test_chart_downsample_deduplicates_trades(spark, tmp_path):
    trades = [
        trade(i, utc_time(f"00:0{i}"), price)
        for i, price in enumerate([5.0, 9.0, 6.0, 9.0, 4.0])
    ]
    points_df = PLANS["chart_downsample"](
        spark, write_archive(tmp_path, lake_trades=trades * 2)
    )
    assert sorted(
        map(
            tuple,
            points_df.select(
                "trade_id", "is_first", "is_last", "is_low", "is_high"
            ).collect(),
        )
    ) == [
        (0, True, False, False, False),
        (1, False, False, False, True),
        (4, False, True, True, False),
    ]


@pytest.mark.parametrize(
    "name", ["last_price", "last_value_change", "chart_downsample"]
)
def test_duplicate_insensitive_queries_shuffle_once(spark, odd_archive, name):
    assert _get_final_plan(PLANS[name](spark, odd_archive)).count("Exchange") == 1


def test_refresh_scans_each_table_once_and_rescans_candles_for_last_price(
    spark, odd_archive
):
    assert (
        _get_final_plan(PLANS["dashboard_refresh"](spark, odd_archive)).count(
            "Scan parquet"
        )
        == 4 + 1
    )
