"""Tests for bars, candles and deduplication on inputs small enough to verify by hand."""

from tests.building import utc_time, candle, create_dataframe, quote, trade
from tests.comparing import assert_rows_equal
from tickframe.operators.bars import (
    build_tick_bars,
    roll_up_trades,
    spread_bars,
    build_trade_bars,
)
from tickframe.operators.candles import fill_gaps, find_gaps
from tickframe.operators.cleaning import (
    deduplicate_quotes,
    distinct_trades,
    fact_rows,
    get_minute_candles,
)
from tickframe.operators.dedup import get_latest_per_key
from tickframe.operators.liquidity import (
    find_crossed_episodes,
    compute_time_weighted_spreads,
    compute_trading_costs,
)
from tickframe.schemas import KLINES, OHLCV, QUOTES, RAW_SCHEMAS, TRADES


def trades(spark, *rows):
    return distinct_trades(create_dataframe(spark, RAW_SCHEMAS[TRADES], rows))


def candles(spark, *rows):
    return get_minute_candles(
        create_dataframe(spark, RAW_SCHEMAS[KLINES], rows), [*OHLCV]
    )


def quotes(spark, *rows):
    return deduplicate_quotes(create_dataframe(spark, RAW_SCHEMAS[QUOTES], rows))


def test_fact_rows_are_deduplicated_per_symbol_and_truncated_to_milliseconds(spark):
    base_trade = trade(1, utc_time("00:00:00.123999"))
    rows = [
        base_trade,
        base_trade,
        {**base_trade, "symbol": "aaa"},
        {**base_trade, "symbol": ""},
        trade("01", utc_time("00:00")),
        {},
    ]
    expected = [
        (symbol, utc_time("00:00:00.123"), 1, 10, 1, "BUY") for symbol in ("AAA", "aaa")
    ]
    assert_rows_equal(
        fact_rows(create_dataframe(spark, RAW_SCHEMAS[TRADES], rows)), expected
    )


def test_trade_bars_handle_minute_boundaries_unknown_sides_and_nulls(spark):
    trades_df = trades(
        spark,
        trade(1, utc_time("00:00"), price=10, quantity=1),
        trade(2, utc_time("00:00:30"), price=None, quantity=1, side="buy"),
        trade(3, utc_time("00:00:59.999999"), price=20, quantity=3, side="SELL"),
        trade(4, utc_time("00:01"), quantity=0, side=None),
        trade(5, utc_time("00:02"), quantity=None),
    )
    expected = [
        ("AAA", utc_time("00:00"), 5, 14, 3, 1, 3),
        ("AAA", utc_time("00:01"), 0, None, 1, 0, 0),
        ("AAA", utc_time("00:02"), None, None, 1, None, 0),
    ]
    assert_rows_equal(build_trade_bars(trades_df), expected)


def test_rollup_vwap_is_weighted_by_trade_volume(spark):
    trades_df = trades(
        spark,
        trade(1, utc_time("00:00"), price=10, quantity=9),
        trade(2, utc_time("00:04"), price=20),
    )
    assert_rows_equal(
        roll_up_trades(trades_df, [5]),
        [(5, "AAA", utc_time("00:00"), 10, 11, 2, 10, 0)],
    )


def test_tick_bars_span_days_and_break_ties_by_trade_id(spark):
    trades_df = trades(
        spark,
        trade(10, utc_time("23:59"), 2),
        trade(9, utc_time("23:59"), 1),
        trade(1, utc_time("08:00", day=3), 3),
    )
    bars = build_tick_bars(trades_df, 2).select(
        "bar_no", "open", "close", "trade_count"
    )
    assert_rows_equal(bars, [(1, 1, 2, 2), (2, 3, 3, 1)])


def test_spread_bars_include_resent_quotes_unless_deduplicated(spark):
    rows = [
        quote(1, utc_time("00:00"), 10, 14),
        quote(1, utc_time("00:00:01"), 10, 14),
        quote(2, utc_time("00:00:02"), 12, 10),
    ]
    rows.append(quote(3, utc_time("00:01"), None))
    one_sided_bar = ("AAA", utc_time("00:01"), None)
    assert_rows_equal(
        spread_bars(create_dataframe(spark, RAW_SCHEMAS[QUOTES], rows)),
        [("AAA", utc_time("00:00"), 2), one_sided_bar],
    )
    assert_rows_equal(
        spread_bars(quotes(spark, *rows)),
        [("AAA", utc_time("00:00"), 1), one_sided_bar],
    )


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    schema = {"key": "string", "version": "int", "value": "double"}
    df = create_dataframe(spark, schema, [("a", 1, 5), ("a", 2, None), (None, 1, 7)])
    assert_rows_equal(
        get_latest_per_key(df, ["key"], "version"), [("a", 2, None), (None, 1, 7)]
    )


def test_keeps_only_closed_one_minute_candles(spark):
    rows = [
        candle(utc_time("00:00"), 1),
        candle(utc_time("00:00"), 2, interval="5m"),
        candle(utc_time("00:01"), is_closed=False),
    ]
    assert_rows_equal(
        candles(spark, rows[0], *rows).select("time", "close"), [(utc_time("00:00"), 1)]
    )


def test_short_gaps_are_forward_filled_from_last_non_null_close_across_midnight(spark):
    candles_df = candles(
        spark,
        candle(utc_time("20:00"), 5),
        candle(utc_time("23:58"), None),
        candle(utc_time("00:01", day=2), 7),
    )
    expected = [
        (utc_time("20:00"), 5, False),
        (utc_time("23:58"), None, False),
        (utc_time("23:59"), 5, True),
        (utc_time("00:00", day=2), 5, True),
        (utc_time("00:01", day=2), 7, False),
    ]
    assert_rows_equal(
        fill_gaps(candles_df, max_minutes=2).select("time", "close", "filled"), expected
    )


def test_find_gaps_distinguishes_feed_outages_from_single_symbol_gaps(spark):
    candles_df = candles(
        spark,
        candle(utc_time("00:00")),
        candle(utc_time("00:02"), symbol="BBB"),
        candle(utc_time("00:04")),
    )
    assert_rows_equal(
        find_gaps(candles_df), [("AAA", utc_time("00:01"), utc_time("00:03"), 3, 2)]
    )


def test_quote_duration_is_split_at_minute_boundaries_and_capped(spark):
    quotes_df = quotes(
        spark,
        quote(1, utc_time("00:09:30"), 10, 11),
        quote(2, utc_time("00:10:15"), 10, 15),
    )
    spreads = compute_time_weighted_spreads(quotes_df).select(
        "time", "covered_seconds", "avg_spread"
    )
    assert_rows_equal(
        spreads,
        [
            (utc_time("00:09"), 30, 1),
            (utc_time("00:10"), 60, 4),
            (utc_time("00:11"), 15, 5),
        ],
    )


def test_crossed_episode_ends_at_next_uncrossed_quote(spark):
    quotes_df = quotes(
        spark,
        quote(1, utc_time("00:00"), 10, 10),
        quote(2, utc_time("05:00"), 10, 8),
        quote(3, utc_time("09:00"), 10, 11),
        quote(4, utc_time("09:00"), 10, 9),
    )
    expected = [
        ("AAA", 1, utc_time("00:00"), utc_time("09:00"), 2, -2),
        ("AAA", 4, utc_time("09:00"), None, 1, -1),
    ]
    assert_rows_equal(find_crossed_episodes(quotes_df), expected)


def test_trading_costs_use_pre_and_post_trade_quotes(spark):
    quotes_df = quotes(
        spark,
        quote(1, utc_time("00:04:40"), 99, 101),
        quote(2, utc_time("00:05:20"), 102, 104),
    )
    costs = compute_trading_costs(
        trades(
            spark,
            trade(1, utc_time("00:04:50"), price=102),
            trade(2, utc_time("00:04")),
        ),
        quotes_df,
    )
    assert_rows_equal(costs, [("AAA", utc_time("00:00"), 1, 200, 400, 600)])
