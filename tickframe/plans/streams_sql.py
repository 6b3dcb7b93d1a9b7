"""DuckDB SQL for the expected output of the streaming jobs after all input is consumed."""

from tickframe.plans.common_sql import (
    FACTS,
    NOT_PROCESSED,
    OHLCV,
    QUOTE_ROWS,
    TOPIC_TRADES,
    TRADE_MESSAGES,
    boolean_member,
    parse_candle_time,
    event_time,
    parse_id,
    member,
    messages,
    minute_overview,
    number_member,
    spread_bars,
    text_member,
    trade_bars,
)
from tickframe.plans.feed_sql import (
    NORMALIZE_KLINES,
    NORMALIZE_QUOTES,
    NORMALIZE_TRADES,
)


def _select_number_members(*names: str) -> str:
    return ", ".join(f"{number_member(name)} AS {name}" for name in names)


_LATEST_ARRIVAL_FIRST = "msg_time DESC, msg_partition DESC, msg_offset DESC"

_CANDLE_MESSAGES = f"""(
    SELECT {text_member("symbol")} AS symbol, {text_member("interval")} AS kline_interval,
           {parse_candle_time(member("open_time"))} AS time, {event_time(member("event_time"))} AS event_time,
           {_select_number_members("open", "high", "low", "close", "volume")},
           coalesce({boolean_member("is_closed")}, false) AS is_closed, msg_partition, msg_offset, msg_time
    FROM {messages("topic_klines")} WHERE symbol <> '' AND kline_interval <> '' AND time IS NOT NULL)"""

_QUOTE_MESSAGES = f"""(
    SELECT {text_member("symbol")} AS symbol, {parse_id(member("update_id"))} AS update_id, msg_time AS event_time,
           {_select_number_members("bid_price", "bid_qty", "ask_price", "ask_qty")}, msg_partition, msg_offset, msg_time
    FROM {messages("topic_quotes")} WHERE symbol <> '')"""

_TWO_SIDED_QUOTES = f"(SELECT * FROM {_QUOTE_MESSAGES} WHERE update_id IS NOT NULL AND bid_price + ask_price IS NOT NULL)"

STREAM_TRADE_FACTS = f"SELECT * REPLACE (date_trunc('millisecond', event_time) AS event_time) FROM {TOPIC_TRADES}"

STREAM_TRADE_BARS = f"SELECT * FROM {trade_bars(TOPIC_TRADES)}"

STREAM_CANDLES = f"""
SELECT symbol, time, open, high, low, close, volume FROM {_CANDLE_MESSAGES} WHERE is_closed AND kline_interval = '1m'
QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY {_LATEST_ARRIVAL_FIRST}) = 1"""

STREAM_SPREAD_BARS = f"SELECT * FROM {spread_bars(_QUOTE_MESSAGES)}"

STREAM_MARKET_JOB = minute_overview(
    f"({STREAM_TRADE_BARS})", f"({STREAM_CANDLES})", f"({STREAM_SPREAD_BARS})"
)

STREAM_TO_DATABASE = STREAM_MARKET_JOB

_RECOVERED_TRADES = f"""(
    SELECT * FROM ({STREAM_TRADE_FACTS})
    UNION ALL SELECT * FROM {FACTS} ANTI JOIN ({STREAM_TRADE_FACTS}) USING (symbol, event_time, trade_id)
    WHERE event_time {NOT_PROCESSED})"""
_RECOVERED_CANDLES = f"""(
    SELECT * FROM ({STREAM_CANDLES})
    UNION ALL SELECT * FROM {OHLCV} ANTI JOIN ({STREAM_CANDLES}) USING (symbol, time))"""
_RECOVERED_QUOTES = f"""(
    SELECT symbol, event_time, bid_price, ask_price FROM {QUOTE_ROWS}
    UNION ALL SELECT symbol, event_time, bid_price, ask_price FROM {_QUOTE_MESSAGES})"""
OUTAGE_RECOVERY = minute_overview(
    trade_bars(_RECOVERED_TRADES), _RECOVERED_CANDLES, spread_bars(_RECOVERED_QUOTES)
)

STREAM_BACKFILL_PARITY = f"""
SELECT table_name, symbol, time::DATE AS day, count(*) AS matching, 0 AS differing, 0 AS lake_only, 0 AS store_only,
       false AS needs_backfill
FROM (SELECT 'fact_trades' AS table_name, symbol, event_time AS time FROM ({STREAM_TRADE_FACTS})
      UNION ALL SELECT 'agg_trade_1m', symbol, time FROM ({STREAM_TRADE_BARS})
      UNION ALL SELECT 'agg_ohlcv_1m', symbol, time FROM ({STREAM_CANDLES})
      UNION ALL SELECT 'agg_spread_1m', symbol, time FROM ({STREAM_SPREAD_BARS}))
GROUP BY table_name, symbol, day"""

STREAM_RESTART_RECOVERY = f"""
SELECT symbol, event_time::DATE AS day, count(*) AS lake_rows, count(DISTINCT trade_id) AS fact_rows,
       count(DISTINCT date_trunc('minute', event_time)) AS bar_rows, count(DISTINCT trade_id) AS bar_trades
FROM {TRADE_MESSAGES} GROUP BY ALL"""

_FEED_TRADES = f"""(
    SELECT * FROM ({NORMALIZE_TRADES})
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY frame_id) = 1)"""
_FEED_CANDLES = f"""(
    SELECT symbol, open_time AS time, open, high, low, close, volume FROM ({NORMALIZE_KLINES})
    WHERE is_closed AND kline_interval = '1m'
    QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY frame_id DESC) = 1)"""
FEED_TO_SERVING = f"""
SELECT symbol, time, trade_count, volume, vwap, close, candle_volume, avg_spread
FROM ({minute_overview(trade_bars(_FEED_TRADES), _FEED_CANDLES, spread_bars(f"({NORMALIZE_QUOTES})"))})"""

STREAM_SLIDING_VWAP = f"""
SELECT symbol, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS trade_count,
       sum(quantity) AS volume, sum(price * quantity) / sum(quantity) AS vwap
FROM (SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(10))) AS window_start FROM {TOPIC_TRADES})
WHERE price > 0 AND quantity > 0 GROUP BY ALL"""

STREAM_LIVE_CANDLES = f"""
SELECT symbol, kline_interval, time, open, high, low, close, volume, is_closed FROM {_CANDLE_MESSAGES}
QUALIFY row_number() OVER (
    PARTITION BY symbol, kline_interval, time
    ORDER BY is_closed DESC, event_time DESC NULLS LAST, {_LATEST_ARRIVAL_FIRST}) = 1"""

STREAM_TOP_OF_BOOK = f"""
SELECT symbol, update_id, msg_time AS quote_time, bid_price, bid_qty, ask_price, ask_qty,
       ask_price - bid_price AS spread
FROM {_TWO_SIDED_QUOTES}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY update_id DESC, msg_time, msg_partition, msg_offset) = 1"""

STREAM_TRADE_QUOTE_JOIN = f"""
SELECT t.symbol, trade_id, t.event_time, price, msg_time AS quote_time, bid_price, ask_price
FROM {TOPIC_TRADES} AS t LEFT JOIN {_TWO_SIDED_QUOTES} AS q
  ON t.symbol = q.symbol AND msg_time BETWEEN t.event_time - INTERVAL 5 SECOND AND t.event_time
QUALIFY row_number() OVER (
    PARTITION BY t.symbol, trade_id ORDER BY msg_time DESC, update_id DESC, msg_partition DESC, msg_offset DESC) = 1"""

STREAM_SILENCE_ALERTS = f"""
SELECT * FROM (
    SELECT symbol, event_time AS silent_from,
           lead(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS silent_until,
           (epoch_us(coalesce(silent_until, max(event_time) OVER ())) - epoch_us(event_time)) / 1e6 AS silent_seconds
    FROM (SELECT DISTINCT symbol, event_time FROM {TOPIC_TRADES}))
WHERE silent_seconds > 60"""

STREAM_IMBALANCE_ALERTS = f"""
WITH sided AS (SELECT * FROM {TOPIC_TRADES} WHERE side IN ('BUY', 'SELL') AND quantity > 0),
minutes AS (SELECT *, round((buy_volume - sell_volume) / volume, 6) AS ratio FROM {trade_bars("sided")})
SELECT symbol, time, CASE WHEN ratio > 0 THEN 'BUY' ELSE 'SELL' END AS direction,
       sum(buy_volume - sell_volume) OVER run / sum(volume) OVER run AS imbalance_ratio
FROM minutes
WINDOW run AS (PARTITION BY symbol ORDER BY time RANGE INTERVAL 2 MINUTE PRECEDING)
QUALIFY count(*) OVER run = 3 AND (min(ratio) OVER run >= 0.5 OR max(ratio) OVER run <= -0.5)"""
