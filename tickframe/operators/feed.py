"""Parse the exchange's raw WebSocket frames into flat, typed records and topic messages.

All transformations are row-wise, require no shuffle, and support both batch and streaming input.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.json_objects import (
    TEXT,
    JsonField,
    string_or_null,
    with_json_object,
)
from tickframe.functions.times import (
    CANDLE_TIME_FORMAT,
    EVENT_TIME_FORMAT,
    SECOND,
    floor_time,
    format_utc,
    from_epoch_millis,
)
from tickframe.functions.values import (
    BUY,
    SELL,
    ascii_upper,
    has_symbol,
    parse_decimal,
    upper_case,
    with_columns_evaluated_once,
)
from tickframe.operators.selection import filter_by_symbols, collect_symbols_if_small
from tickframe.schemas import KLINES, QUOTES, TRADES

# The exchange's wire format: the quote stream marker and the JSON fields of each message type.
QUOTE_STREAM_MARKER = "@bookTicker"
_HEADER_MEMBERS = {"event": JsonField("e", "string"), "symbol": JsonField("s", TEXT)}
_TRADE_MEMBERS = {
    "event_millis": JsonField("E", "bigint"),
    "trade_id": JsonField("t", "bigint"),
    "price": JsonField("p", "string"),
    "quantity": JsonField("q", "string"),
    "buyer_is_maker": JsonField("m", "boolean"),
}
_CANDLE_MEMBERS = {
    "interval": JsonField("i", TEXT),
    "open_millis": JsonField("t", "bigint"),
    "close_millis": JsonField("T", "bigint"),
    "open": JsonField("o", "string"),
    "high": JsonField("h", "string"),
    "low": JsonField("l", "string"),
    "close": JsonField("c", "string"),
    "volume": JsonField("v", "string"),
    "trade_count": JsonField("n", "int"),
    "is_closed": JsonField("x", "boolean"),
}
_KLINE_MEMBERS = {
    "event_millis": JsonField("E", "bigint"),
    "candle": JsonField("k", _CANDLE_MEMBERS),
}
_QUOTE_MEMBERS = {
    "update_id": JsonField("u", "bigint"),
    "bid_price": JsonField("b", "string"),
    "bid_qty": JsonField("B", "string"),
    "ask_price": JsonField("a", "string"),
    "ask_qty": JsonField("A", "string"),
}


def _parse_frames(frames: DataFrame, json_fields: Mapping[str, JsonField]) -> DataFrame:
    """Parse each payload, adding ``kind``, ``stream_name``, ``symbol`` and a ``body`` struct with the given fields."""
    body_fields = {**_HEADER_MEMBERS, **json_fields}
    envelope_fields = {
        "stream": JsonField("stream", TEXT),
        "data": JsonField("data", body_fields),
        **body_fields,
    }
    parsed = with_json_object(frames, "envelope", F.col("payload"), envelope_fields)

    data = F.col("envelope.data")
    has_top_level_body = F.col("envelope").isNotNull() & ~F.array_contains(
        F.json_object_keys("payload"), "data"
    )
    top_level_body = F.struct(
        *(F.col("envelope")[name].alias(name) for name in body_fields)
    )
    unwrapped = with_columns_evaluated_once(
        parsed,
        body=F.when(data.isNotNull(), data).when(has_top_level_body, top_level_body),
        stream_name=string_or_null(F.col("envelope.stream")),
    )

    is_readable = F.col("body").isNotNull()
    kind = (
        F.when(~is_readable, "unreadable")
        .when(F.col("stream_name").contains(QUOTE_STREAM_MARKER), "quote")
        .when(F.col("body.event").isin("trade", "kline"), F.col("body.event"))
        .otherwise("ignored")
    )
    return with_columns_evaluated_once(
        unwrapped,
        kind=kind,
        stream_name=F.when(is_readable, F.col("stream_name")),
        symbol=string_or_null(F.col("body.symbol")),
    )


def route_frames(frames: DataFrame) -> DataFrame:
    """Classify every frame as 'trade', 'kline', 'quote', 'ignored' or 'unreadable'."""
    return _parse_frames(frames, {}).select("frame_id", "kind", "stream_name", "symbol")


def _trade_fields() -> dict[str, Column]:
    body = F.col("body")
    return {
        "event_time": from_epoch_millis(body["event_millis"]),
        "symbol": F.col("symbol"),
        "trade_id": body["trade_id"],
        "price": parse_decimal(body["price"]),
        "quantity": parse_decimal(body["quantity"]),
        "side": F.when(body["buyer_is_maker"], SELL).when(~body["buyer_is_maker"], BUY),
    }


def _kline_fields() -> dict[str, Column]:
    candle = F.col("body.candle")
    return {
        "event_time": from_epoch_millis(F.col("body.event_millis")),
        "symbol": F.col("symbol"),
        "interval": string_or_null(candle["interval"]),
        "open_time": floor_time(from_epoch_millis(candle["open_millis"]), SECOND),
        "close_time": floor_time(from_epoch_millis(candle["close_millis"]), SECOND),
        **{
            name: parse_decimal(candle[name])
            for name in ("open", "high", "low", "close", "volume")
        },
        "trade_count": candle["trade_count"],
        "is_closed": candle["is_closed"],
    }


def _quote_fields() -> dict[str, Column]:
    body = F.col("body")
    return {
        "symbol": F.col("symbol"),
        "update_id": body["update_id"],
        **{
            name: parse_decimal(body[name])
            for name in ("bid_price", "bid_qty", "ask_price", "ask_qty")
        },
    }


def _flatten_frames(
    frames: DataFrame,
    kind: str,
    json_fields: Mapping[str, JsonField],
    output_columns: dict[str, Column],
) -> DataFrame:
    # Prefilter to avoid unnecessary parsing: a matching frame must contain the marker or a Unicode escape.
    marker = QUOTE_STREAM_MARKER if kind == "quote" else f'"{kind}"'
    payload = F.col("payload")
    candidates = frames.filter(payload.contains(marker) | payload.contains("\\u"))
    matched = _parse_frames(candidates, json_fields).filter(
        (F.col("kind") == kind) & has_symbol()
    )
    return (
        with_columns_evaluated_once(matched, **output_columns)
        .select("frame_id", *output_columns)
        .dropna()
    )


def normalize_trades(frames: DataFrame) -> DataFrame:
    """Return one typed row per complete trade frame. ``side`` is the taker side: SELL if the buyer was the maker."""
    return _flatten_frames(frames, "trade", _TRADE_MEMBERS, _trade_fields())


def normalize_klines(frames: DataFrame) -> DataFrame:
    """Return one typed row per complete candle frame, whether or not the candle is closed."""
    return _flatten_frames(
        frames, "kline", _KLINE_MEMBERS, _kline_fields()
    ).withColumnRenamed("interval", "kline_interval")


def normalize_quotes(frames: DataFrame) -> DataFrame:
    """Return one typed row per complete quote frame. Quotes have no timestamp, so ``received_at`` is the event time."""
    return _flatten_frames(
        frames,
        "quote",
        _QUOTE_MEMBERS,
        {"event_time": F.col("received_at"), **_quote_fields()},
    )


def _filter_to_universe(
    parsed: DataFrame, watchlist: DataFrame, interval: str
) -> DataFrame:
    normalized_symbol = ascii_upper("symbol")
    is_matching_candle = (F.col("kind") == "kline") & (
        string_or_null(F.col("body.candle.interval")) == interval
    )
    candidates = parsed.filter(
        F.col("kind").isin("trade", "quote") | is_matching_candle
    )
    watchlist_symbols = collect_symbols_if_small(
        watchlist.select(normalized_symbol.alias("symbol"))
    )
    filtered = filter_by_symbols(
        candidates.withColumns(
            {"sent_symbol": F.col("symbol"), "symbol": normalized_symbol}
        ),
        watchlist_symbols,
    )
    return filtered.drop("symbol").withColumnRenamed("sent_symbol", "symbol")


def restrict_universe(
    frames: DataFrame, watchlist: DataFrame, interval: str = "1m"
) -> DataFrame:
    """Filter frames to watchlist symbols (ASCII case-insensitive), and candle frames to ``interval``."""
    parsed = _parse_frames(
        frames, {"candle": JsonField("k", {"interval": _CANDLE_MEMBERS["interval"]})}
    )
    filtered = _filter_to_universe(parsed, watchlist, interval)
    return filtered.select("frame_id", "kind", upper_case("symbol").alias("symbol"))


def _serialize_record(struct_column: str, fields: Mapping[str, Column]) -> Column:
    """Serialize a struct column to flat JSON with formatted timestamps; return null if any field is null."""
    formats = {
        "event_time": EVENT_TIME_FORMAT,
        "open_time": CANDLE_TIME_FORMAT,
        "close_time": CANDLE_TIME_FORMAT,
    }
    values = {name: F.col(struct_column)[name] for name in fields}
    is_complete = reduce(
        lambda left, right: left & right,
        (value.isNotNull() for value in values.values()),
    )
    formatted_fields = [
        (format_utc(value, formats[name]) if name in formats else value).alias(name)
        for name, value in values.items()
    ]
    return F.when(is_complete, F.to_json(F.struct(*formatted_fields)))


def to_messages(
    frames: DataFrame,
    watchlist: DataFrame | None = None,
    interval: str = "1m",
    source: str | None = None,
) -> DataFrame:
    """Convert complete frames to messages keyed by symbol, parsing each frame once for all three record types.

    The ``source`` column holds the record type and determines the topic. Passing ``source`` selects one type and skips
    parsing frames that cannot match. Passing ``watchlist`` keeps only its symbols and limits candles to ``interval``.
    """
    if source:
        # A matching payload must contain its routing marker or a Unicode escape.
        marker = {TRADES: "trade", KLINES: "kline", QUOTES: "bookTicker"}[source]
        candidates = frames.filter(
            F.col("payload").contains(marker) | F.col("payload").contains("\\u")
        )
        return to_messages(candidates, watchlist, interval).filter(
            F.col("source") == source
        )

    parsed = _parse_frames(
        frames, {**_TRADE_MEMBERS, **_KLINE_MEMBERS, **_QUOTE_MEMBERS}
    ).filter(has_symbol())
    if watchlist is not None:
        parsed = _filter_to_universe(parsed, watchlist, interval)

    kind = F.col("kind")
    fields_by_type = {
        "trade": _trade_fields(),
        "kline": _kline_fields(),
        "quote": _quote_fields(),
    }
    typed = with_columns_evaluated_once(
        parsed,
        **{
            record_type: F.when(
                kind == record_type,
                F.struct(*(value.alias(name) for name, value in fields.items())),
            )
            for record_type, fields in fields_by_type.items()
        },
    )
    message_json = F.coalesce(
        *(
            _serialize_record(record_type, fields)
            for record_type, fields in fields_by_type.items()
        )
    )
    return (
        with_columns_evaluated_once(typed, text=message_json)
        .filter(F.col("text").isNotNull())
        .select(
            F.when(kind == "trade", TRADES)
            .when(kind == "kline", KLINES)
            .otherwise(QUOTES)
            .alias("source"),
            F.col("symbol").cast("binary").alias("msg_key"),
            F.col("text").cast("binary").alias("msg_value"),
            F.col("frame_id").alias("msg_offset"),
            F.col("received_at").alias("msg_time"),
        )
    )
