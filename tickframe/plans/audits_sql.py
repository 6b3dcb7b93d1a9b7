"""DuckDB reference queries for the audit plans."""

from tickframe.plans.common_sql import (
    ALIGNED_CANDLES,
    FACTS,
    INSERTS,
    PRICED_TRADES,
    STORED_FACTS,
    TRADE_BARS,
    TRADE_MESSAGES,
    TRADES,
    parse_candle_time,
    event_time,
    parse_id,
)

CANDLE_RECONCILIATION = f"""
SELECT symbol, time, c.trade_count AS candle_count, c.volume AS candle_volume,
       coalesce(b.trade_count, 0) AS captured_count, coalesce(b.volume, 0) AS captured_volume,
       CASE WHEN c.symbol IS NULL THEN 'no_candle'
            WHEN candle_count IS NULL OR candle_volume IS NULL THEN 'unknown'
            WHEN captured_count < candle_count THEN 'short'
            WHEN captured_count > candle_count THEN 'surplus'
            WHEN abs(captured_volume - candle_volume) > 1e-6 * abs(candle_volume) THEN 'volume_differs'
            ELSE 'match' END AS status
FROM {ALIGNED_CANDLES} AS c FULL JOIN {TRADE_BARS} AS b USING (symbol, time)"""

STORE_LAKE_RECONCILIATION = f"""
SELECT symbol, day, count(*) FILTER (equal) AS matching,
       count(*) FILTER (in_lake AND in_store AND equal IS NOT true) AS differing,
       count(*) FILTER (NOT in_store) AS lake_only, count(*) FILTER (NOT in_lake) AS store_only
FROM (SELECT symbol, event_time::DATE AS day, l.symbol IS NOT NULL AS in_lake, s.symbol IS NOT NULL AS in_store,
             l.price = s.price AND l.quantity = s.quantity AND l.side = s.side AS equal
      FROM {FACTS} AS l FULL JOIN {STORED_FACTS} AS s USING (symbol, event_time, trade_id))
GROUP BY ALL"""

STORE_ID_CONFLICTS = f"""
SELECT symbol, trade_id, count(DISTINCT event_time) AS times, count(*) AS inserts, min(event_time) AS first_time,
       max(event_time) AS last_time, arg_max(event_time, insert_id) AS newest_insert_time
FROM {INSERTS} GROUP BY ALL HAVING times > 1"""

TRADE_ID_GAPS = f"""
SELECT symbol, lag(trade_id) OVER by_id + 1 AS first_missing, trade_id - 1 AS last_missing,
       trade_id - first_missing AS missing, lag(event_time) OVER by_id AS time_before, event_time AS time_after
FROM {TRADES} WINDOW by_id AS (PARTITION BY symbol ORDER BY trade_id) QUALIFY missing > 0"""

CANDLE_GAPS = f"""
WITH candles AS {ALIGNED_CANDLES},
gaps AS (
    SELECT symbol, lag(time) OVER (PARTITION BY symbol ORDER BY time) + INTERVAL 1 MINUTE AS gap_start,
           time - INTERVAL 1 MINUTE AS gap_end, date_diff('minute', gap_start, time) AS missing_minutes
    FROM candles QUALIFY missing_minutes > 0)
SELECT *, missing_minutes - (SELECT count(DISTINCT time) FROM candles WHERE time BETWEEN gap_start AND gap_end)
          AS outage_minutes
FROM gaps"""

OFFSET_AUDIT = """
SELECT source, msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - messages AS missing, count(*) FILTER (gap > 0) AS gaps,
       coalesce(max(gap), 0) AS largest_gap, max(same_key) AS top_key_messages
FROM (SELECT *, msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY source, msg_partition ORDER BY msg_offset) AS gap,
             count(msg_key) OVER (PARTITION BY source, msg_partition, msg_key) AS same_key
      FROM (SELECT 'trades' AS source, * FROM topic_trades
            UNION ALL SELECT 'klines', * FROM topic_klines
            UNION ALL SELECT 'quotes', * FROM topic_quotes))
GROUP BY source, msg_partition"""


def _build_quality_query(
    source: str,
    bad_time_expr: str,
    bad_id_expr: str,
    numeric_sum_expr: str,
    implausible_expr: str,
) -> str:
    return f"""
SELECT '{source}' AS source, coalesce(symbol, '') AS symbol, count(*) AS row_count,
       count(*) - count(DISTINCT record) AS repeats, count(*) FILTER ({bad_time_expr}) AS bad_time,
       count(*) FILTER ({bad_id_expr}) AS bad_id, count(*) FILTER ({numeric_sum_expr} IS NULL) AS missing_number,
       count(*) FILTER ({implausible_expr}) AS implausible
FROM lake_{source} AS record GROUP BY 1, 2"""


LAKE_QUALITY_REPORT = " UNION ALL ".join(
    [
        _build_quality_query(
            "trades",
            f"{event_time('event_time')} IS NULL",
            f"{parse_id('trade_id')} IS NULL",
            "price + quantity",
            "price <= 0 OR quantity <= 0 OR coalesce(side, '') NOT IN ('BUY', 'SELL')",
        ),
        _build_quality_query(
            "klines",
            f"{parse_candle_time('open_time')} IS NULL",
            "false",
            "open_price + high_price + low_price + close_price + volume",
            "high_price < low_price",
        ),
        _build_quality_query(
            "quotes",
            "false",
            f"{parse_id('update_id')} IS NULL",
            "bid_price + bid_qty + ask_price + ask_qty",
            "ask_price <= bid_price",
        ),
    ]
)

ARRIVAL_LATENESS = f"""
SELECT symbol, count(*) AS messages, avg(lag_ms) AS avg_lag_ms, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (newest > event_time) AS out_of_order,
       count(*) FILTER (newest > event_time + INTERVAL 10 SECOND) AS over_10s,
       count(*) FILTER (newest > event_time + INTERVAL 2 MINUTE) AS over_2m
FROM (SELECT *, (epoch_us(msg_time) - epoch_us(event_time)) / 1e3 AS lag_ms,
             max(event_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS newest
      FROM {TRADE_MESSAGES})
GROUP BY symbol"""

PRICE_SPIKES = f"""
SELECT symbol, trade_id, event_time, price, median(price) OVER bucket AS median_price,
       price / median_price - 1 AS deviation
FROM {PRICED_TRADES} WINDOW bucket AS (PARTITION BY symbol, time_bucket(INTERVAL 5 MINUTE, event_time))
QUALIFY count(*) OVER bucket >= 5 AND round(abs(deviation), 6) > 0.05"""
