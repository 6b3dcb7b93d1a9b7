"""Tests for converting frames to messages and records. All frames, including malformed ones, are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tests.building import utc_time, create_dataframe, trade
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tickframe.operators import feed, selection
from tickframe.operators.messages import (
    get_valid_messages,
    decode,
    get_malformed_messages,
    validate_messages,
)
from tickframe.plans import feed_sql
from tickframe.plans.streams import feed_to_topics
from tickframe.schemas import FRAME_SCHEMA, MESSAGE_SCHEMA, QUOTES, TRADES
from tickframe.session import session_settings
from tickframe.sources.replay import PARTS_SETTING

EVENT_TIME_MS = 1_767_225_600_123
TRADE = {
    "e": "trade",
    "E": EVENT_TIME_MS,
    "s": "AAA",
    "t": 7,
    "T": 1,
    "p": "1.50",
    "q": 2,
    "m": True,
    "M": False,
}
CANDLE = {
    "t": EVENT_TIME_MS,
    "T": EVENT_TIME_MS + 59_000,
    "i": "1m",
    "o": "1",
    "h": "4",
    "l": "0.5",
    "c": "2",
    "v": "9",
    "n": 3,
}
KLINE = {"e": "kline", "E": EVENT_TIME_MS, "s": "AAA", "k": {**CANDLE, "x": False}}
QUOTE = {
    "stream": "aaa@bookTicker",
    "data": {"u": 5, "s": "AAA", "b": "1", "B": "2", "a": "3", "A": "4"},
}


def frames(spark, *payloads):
    texts = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    return create_dataframe(
        spark,
        FRAME_SCHEMA,
        [(frame_id, utc_time("00:00:05"), text) for frame_id, text in enumerate(texts)],
    )


def messages(spark, *values):
    encoded = (
        json.dumps(value).encode() if isinstance(value, dict) else value
        for value in values
    )
    rows = [
        (b"k", value, "t", 0, offset, utc_time("00:09"))
        for offset, value in enumerate(encoded)
    ]
    return create_dataframe(spark, MESSAGE_SCHEMA, rows)


def test_routing(spark):
    cases = [
        ({"stream": "aaa@trade", "data": TRADE}, ("trade", "aaa@trade", "AAA")),
        (KLINE, ("kline", None, "AAA")),
        (
            {"stream": "aaa@bookTicker", "data": TRADE},
            ("quote", "aaa@bookTicker", "AAA"),
        ),
        (QUOTE["data"], ("ignored", None, "AAA")),
        ({"stream": 5, "data": {"E": "trade", "s": 1}}, ("ignored", None, None)),
        ({**TRADE, "stream": "aaa@trade", "data": None}, ("unreadable", None, None)),
        ({"data": [TRADE]}, ("unreadable", None, None)),
        (json.dumps(TRADE)[:-1], ("unreadable", None, None)),
        (None, ("unreadable", None, None)),
    ]
    routed_df = feed.route_frames(frames(spark, *(payload for payload, _ in cases)))
    assert_rows_equal(
        routed_df,
        [(frame_id, *expected) for frame_id, (_, expected) in enumerate(cases)],
    )


def test_trades_use_taker_side_and_require_valid_fields(spark):
    malformed = [
        {**TRADE, **override}
        for override in (
            {"m": "true"},
            {"t": "7"},
            {"t": 2**63},
            {"p": "NaN"},
            {"s": ""},
        )
    ]
    trades_df = feed.normalize_trades(
        frames(spark, TRADE, {"data": {**TRADE, "m": False}}, KLINE, *malformed)
    )
    common_values = (utc_time("00:00:00.123"), "AAA", 7, 1.5, 2.0)
    assert_rows_equal(
        trades_df, [(0, *common_values, "SELL"), (1, *common_values, "BUY")]
    )


def test_event_type_may_contain_unicode_escapes(spark):
    assert (
        feed.normalize_trades(
            frames(spark, json.dumps(TRADE).replace("trade", "tr\\u0061de"))
        ).count()
        == 1
    )


def test_candle_bounds_are_truncated_to_seconds(spark):
    candles_df = feed.normalize_klines(
        frames(spark, KLINE, {**KLINE, "k": CANDLE}, {**KLINE, "k": "1m"})
    )
    assert_rows_equal(
        candles_df,
        [
            (
                0,
                utc_time("00:00:00.123"),
                "AAA",
                "1m",
                utc_time("00:00"),
                utc_time("00:00:59"),
                1,
                4,
                0.5,
                2,
                9,
                3,
                False,
            )
        ],
    )


def test_quotes_distinguish_prices_from_sizes_and_use_arrival_time(spark):
    assert_rows_equal(
        feed.normalize_quotes(frames(spark, QUOTE, TRADE)),
        [(0, utc_time("00:00:05"), "AAA", 5, 1, 2, 3, 4)],
    )


@pytest.mark.parametrize(
    "most_listed", [selection.MAX_LISTED_SYMBOLS, 0], ids=["listed", "joined"]
)
def test_universe_filter_ignores_case_but_not_whitespace_or_interval(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(selection, "MAX_LISTED_SYMBOLS", most_listed)
    kline_5m = {**KLINE, "k": {**KLINE["k"], "i": "5m"}}
    frames_df = frames(
        spark,
        {**TRADE, "s": "aAa"},
        KLINE,
        kline_5m,
        {**TRADE, "s": "AAA "},
        {**TRADE, "s": "BBB"},
    )
    watchlist_df = create_dataframe(spark, {"symbol": "string"}, [("aaa",), ("AAA",)])
    assert_rows_equal(
        feed.restrict_universe(frames_df, watchlist_df),
        [(0, "trade", "AAA"), (1, "kline", "AAA")],
    )
    assert_rows_equal(
        feed.to_messages(frames_df, watchlist_df).select("msg_offset", "msg_key"),
        [(0, b"aAa"), (1, b"AAA")],
    )


def test_published_messages_match_source_frames(spark, odd_archive):
    expected = {}
    for topic, statement in [
        ("trades", feed_sql.NORMALIZE_TRADES),
        ("klines", feed_sql.NORMALIZE_KLINES),
        (
            "bookticker",
            f"SELECT * EXCLUDE (event_time) FROM ({feed_sql.NORMALIZE_QUOTES})",
        ),
    ]:
        for record in run_sql(odd_archive, statement).to_pylist():
            time_formats = {
                "event_time": "%F %T.%f",
                "open_time": "%F %T",
                "close_time": "%F %T",
            }
            fields = {
                name.removeprefix("kline_"): (
                    value.strftime(time_formats[name])
                    if name in time_formats
                    else value
                )
                for name, value in record.items()
            }
            expected[fields.pop("frame_id")] = (topic, record["symbol"], fields)

    with session_settings(spark, {PARTS_SETTING: "3"}):
        published = collect_rows(feed_to_topics(spark, odd_archive))
    assert len(published) == len(expected) > 500
    assert {
        frame_id: (topic, key, json.loads(value))
        for frame_id, topic, key, value in published
    } == expected


def test_decode_does_not_validate_messages(spark):
    messages_df = messages(
        spark,
        {"symbol": 5, "trade_id": 12, "price": "1.5", "quantity": 2, "side": True},
        b"\xff",
    )
    decoded_df = decode(messages_df, TRADES).select(
        "readable", "symbol", "trade_id", "price", "quantity", "side"
    )
    assert collect_rows(decoded_df) == [
        (True, "5", "12", None, 2.0, "true"),
        (False, None, None, None, None, None),
    ]


def test_quotes_use_broker_timestamp_as_event_time(spark):
    messages_df = messages(
        spark, {"symbol": "AAA", "event_time": "2020-01-01 00:00:00.000000"}
    )
    assert collect_rows(
        get_valid_messages(validate_messages(messages_df, QUOTES)).select("event_time")
    ) == [(utc_time("00:09"),)]


def test_messages_are_accepted_or_quarantined_with_first_validation_error(spark):
    valid_trade = trade(1, utc_time("00:00"), price=None)
    malformed_cases = [
        (None, "empty"),
        (b"", "empty"),
        (b"\xff\xfe", "not_json"),
        (
            json.dumps({**valid_trade, "symbol": 5, "event_time": None}).encode(),
            "no_symbol",
        ),
        (
            json.dumps(
                {**valid_trade, "event_time": "2026-01-01", "trade_id": None}
            ).encode(),
            "bad_time",
        ),
        (json.dumps({**valid_trade, "trade_id": 1.0}).encode(), "bad_id"),
    ]
    validated_df = validate_messages(
        messages(spark, valid_trade, *(value for value, _ in malformed_cases)), TRADES
    )
    assert (
        collect_rows(get_malformed_messages(validated_df).select("msg_value", "reason"))
        == malformed_cases
    )
    assert collect_rows(
        get_valid_messages(validated_df).select("msg_offset", F.col("trade_id"))
    ) == [(0, "1")]
