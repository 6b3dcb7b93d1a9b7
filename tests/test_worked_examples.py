"""Test built-in queries on small inputs against hand-calculated results. Malformed messages are synthetic."""

import json
import math
from datetime import date

import pytest

from tests.building import utc_time, candle, trade, write_archive
from tests.comparing import assert_rows_equal
from tickframe.functions.times import MINUTE
from tickframe.plans.catalog import PLANS


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: PLANS[name](
        spark, write_archive(tmp_path / name, **tables)
    )


def make_kafka_message(
    record, offset, arrival_time=utc_time("00:00"), partition=0, key=None
):
    value = record if isinstance(record, str) else json.dumps(record)
    return (key, value.encode(), "trades", partition, offset, arrival_time)


def test_candle_reconciliation(run):
    stats_by_minute = {
        0: (1, 1.0),
        1: (2, 1.0),
        2: (0, 1.0),
        3: (1, 1.01),
        4: (None, 1.0),
        6: (0, 0.0),
    }
    candles = [
        {**candle(utc_time(f"00:0{minute}")), "trade_count": count, "volume": volume}
        for minute, (count, volume) in stats_by_minute.items()
    ]
    trades = [trade(minute, utc_time(f"00:0{minute}:30")) for minute in range(6)] * 2
    result_df = run("candle_reconciliation", lake_trades=trades, lake_klines=candles)
    statuses = [
        "match",
        "short",
        "surplus",
        "volume_differs",
        "unknown",
        "no_candle",
        "match",
    ]
    expected = [
        (utc_time(f"00:0{minute}"), int(minute < 6), status)
        for minute, status in enumerate(statuses)
    ]
    assert_rows_equal(result_df.select("time", "captured_count", "status"), expected)


def test_arrival_lateness(run):
    event_times = ["00:05:00", "00:04:50", "00:04:49", "00:02:59"]
    messages = [
        make_kafka_message(trade(offset, utc_time(time_str)), offset, utc_time("00:05"))
        for offset, time_str in enumerate(event_times)
    ]
    messages.append(
        make_kafka_message(
            trade(9, utc_time("00:00:02")), 9, utc_time("00:00"), partition=1
        )
    )
    # Arrival lags are 0, 10, 11, 121 and -2 seconds; the first four also equal the lateness within their partition.
    assert_rows_equal(
        run("arrival_lateness", topic_trades=messages),
        [("AAA", 5, 28_000, 121_000, 3, 2, 1)],
    )


def test_offset_audit(run):
    key_by_offset = {3: b"A", 4: b"A", 6: b"B", 10: None, 11: None, 12: None}
    result_df = run(
        "offset_audit",
        topic_trades=[
            make_kafka_message("", offset, key=key)
            for offset, key in key_by_offset.items()
        ],
    )
    assert_rows_equal(result_df, [("trades", 0, 6, 3, 12, 4, 2, 3, 2)])


def test_price_spikes(run):
    trades = [
        trade(i, utc_time("00:04:59"), price)
        for i, price in enumerate([80, 99, 99, 101, 105, 106])
    ]
    sparse_window_trades = [
        trade(10 + i, utc_time("00:05"), price)
        for i, price in enumerate([1, 1, 1, 900])
    ]
    result_df = run("price_spikes", lake_trades=trades + sparse_window_trades * 2)
    assert_rows_equal(
        result_df.select("trade_id", "median_price", "deviation"),
        [(0, 100, -0.2), (5, 100, 0.06)],
    )


def test_top_movers(run):
    closes = {"A": 11, "B": 12, "C": 12, "D": 13, "E": 14, "F": 15, "G": 10, "H": 5}
    candles = [candle(utc_time("00:00"), 10, symbol=symbol) for symbol in closes]
    candles += [
        candle(utc_time("00:59"), close, symbol=symbol)
        for symbol, close in closes.items()
    ]
    gainers = [
        ("up", rank, symbol, 10.0 * (closes[symbol] - 10))
        for rank, symbol in enumerate("FEDBC", 1)
    ]
    result_df = run("top_movers", lake_klines=candles).select(
        "direction", "position", "symbol", "change_pct"
    )
    assert_rows_equal(result_df, [*gainers, ("down", 1, "H", -50.0)])


def test_daily_risk(run):
    closes = {
        utc_time("23:59"): 16,
        utc_time("00:00", 2): 8,
        utc_time("00:01", 2): 2,
        utc_time("00:03", 2): 4,
    }
    result_df = run(
        "daily_risk",
        lake_klines=[candle(time, close) for time, close in closes.items()],
    )
    second_day = ("AAA", date(2026, 1, 2), 3, 2, math.sqrt(5) * math.log(2), 0.75)
    assert_rows_equal(
        result_df, [("AAA", date(2026, 1, 1), 1, 0, None, 0.0), second_day]
    )


def test_price_impact_fit(run):
    # Returns are 6 or 8 bps in buy minutes and -2 or 0 bps in sell minutes, giving slope 4 and residuals of +/-1.
    observations = [("BUY", 6), ("BUY", 8), ("SELL", -2), ("SELL", 0)] * 3
    times = [utc_time("00:00") + i * MINUTE for i in range(12)]
    trades = [
        trade(time.minute, time, side=side)
        for time, (side, _) in zip(times, observations)
    ]
    candles = [
        {**candle(time, 1.0), "close_price": math.exp(return_bps / 1e4)}
        for time, (_, return_bps) in zip(times, observations)
    ]
    assert_rows_equal(
        run("price_impact_fit", lake_trades=trades, lake_klines=candles),
        [("AAA", 12, 4.0, 3.0, 16 / 17)],
    )


def test_stream_sliding_vwap(run):
    trades = [
        trade(1, utc_time("00:10"), 10, 1),
        trade(2, utc_time("00:19:59"), 20, 3),
        trade(3, utc_time("00:15"), 0, 1),
    ]
    result_df = run(
        "stream_sliding_vwap",
        topic_trades=[make_kafka_message(*pair) for pair in zip(trades * 2, range(6))],
    )
    window_stats = [(1, 1.0, 10.0)] * 9 + [(2, 4.0, 17.5)] + [(1, 3.0, 20.0)] * 9
    expected = [
        ("AAA", utc_time(f"00:{start:02}"), utc_time(f"00:{start + 10}"), *stats)
        for start, stats in enumerate(window_stats, 1)
    ]
    assert_rows_equal(result_df, expected)


def test_rejects_malformed_json_that_parses_only_when_wrapped(run):
    malformed_json = '],"items":[' + json.dumps(
        {**trade(1, utc_time("00:00")), "data": {"e": "trade", "s": "AAA"}}
    )
    assert_rows_equal(
        run(
            "quarantine_messages", topic_trades=[make_kafka_message(malformed_json, 1)]
        ).select("reason"),
        [("not_json",)],
    )
    assert_rows_equal(
        run("route_feed", feed_frames=[(1, utc_time("00:00"), malformed_json)]).select(
            "kind"
        ),
        [("unreadable",)],
    )
