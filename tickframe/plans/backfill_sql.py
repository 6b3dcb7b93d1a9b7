"""DuckDB reference queries for the expected store contents after each backfill."""

from tickframe.plans.common_sql import (
    FACTS,
    NOT_PROCESSED,
    OHLCV,
    SPREAD_BARS,
    STORED_FACTS,
    TRADE_BARS,
    minute_overview,
)

BACKFILL_TRADE_BARS = f"SELECT * FROM {TRADE_BARS} WHERE time {NOT_PROCESSED}"

BACKFILL_CANDLES = f"SELECT * FROM {OHLCV}"

BACKFILL_SPREAD_BARS = f"SELECT * FROM {SPREAD_BARS}"

BACKFILL_JOB = minute_overview(f"({BACKFILL_TRADE_BARS})", OHLCV, SPREAD_BARS)

BACKFILL_FACT_UPSERT = f"""
WITH fresh AS (SELECT * FROM {FACTS} WHERE event_time {NOT_PROCESSED}), stored AS {STORED_FACTS}
SELECT fresh.*, CASE WHEN insert_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM fresh LEFT JOIN stored USING (symbol, event_time, trade_id)
UNION ALL
SELECT symbol, event_time, trade_id, price, quantity, side, 'kept'
FROM stored ANTI JOIN fresh USING (symbol, event_time, trade_id)"""

BACKFILL_DAILY_RESUME = f"""
SELECT day, symbol, dense_rank() OVER (ORDER BY day) AS round_no, count(*) AS fact_rows,
       count(DISTINCT date_trunc('minute', event_time)) AS bar_rows, max(event_time) AS last_event_time
FROM (SELECT *, event_time::DATE AS day FROM {FACTS} WHERE event_time {NOT_PROCESSED}) GROUP BY day, symbol"""
