"""DuckDB SQL for the store queries."""

from tickframe.plans.common_sql import (
    FACTS,
    INSERTS,
    NOT_PROCESSED,
    OHLCV,
    RECORDS,
    SPREAD_BARS,
    STORED_FACTS,
    TRADE_BARS,
)

STORE_LATEST_PER_KEY = f"""
SELECT symbol, event_time, trade_id, price, quantity, side, insert_id, versions, changed
FROM {STORED_FACTS} JOIN (
    SELECT symbol, event_time, trade_id, count(*) AS versions, count(DISTINCT (price, quantity, side)) > 1 AS changed
    FROM {INSERTS} GROUP BY ALL) USING (symbol, event_time, trade_id)"""

STORE_COMPACTION = f"""
SELECT symbol, event_time::DATE AS day, sum(versions)::BIGINT AS rows_before, count(*) AS rows_after,
       sum(quantity) AS quantity, sum(price * quantity) AS turnover, count(*) FILTER (side = 'BUY') AS buys,
       max(insert_id) AS max_insert_id
FROM ({STORE_LATEST_PER_KEY}) GROUP BY ALL"""

STORE_RETENTION = f"""
SELECT symbol, event_time, trade_id, price, quantity, side FROM {STORED_FACTS}
WHERE event_time >= TIMESTAMP '2025-12-05 12:00:00'"""

STANDING_RETENTION = f"""
WITH stored AS (SELECT symbol, event_time, trade_id, quantity FROM {STORED_FACTS}),
fresh AS (SELECT symbol, event_time, trade_id, quantity FROM {FACTS}),
upserted AS (FROM fresh UNION ALL FROM stored ANTI JOIN fresh USING (symbol, event_time, trade_id))
SELECT stage, symbol, event_time::DATE AS day, count(*) AS trades, sum(quantity) AS quantity,
       min(event_time) AS first_time
FROM (SELECT 1 AS stage, * FROM stored WHERE event_time >= TIMESTAMP '2025-12-05 00:00:00'
      UNION ALL SELECT 2, * FROM upserted WHERE event_time >= TIMESTAMP '2025-12-05 00:00:00'
      UNION ALL SELECT 3, * FROM upserted WHERE event_time >= TIMESTAMP '2025-12-05 12:00:00')
GROUP BY ALL"""

_SERVED_ROWS = f"""(
    SELECT 'fact_trades' AS table_name, symbol, event_time AS time, quantity AS figure
    FROM {FACTS} WHERE event_time {NOT_PROCESSED}
    UNION ALL SELECT 'agg_trade_1m', symbol, time, volume FROM {TRADE_BARS} WHERE time {NOT_PROCESSED}
    UNION ALL SELECT 'agg_ohlcv_1m', symbol, time, volume FROM {OHLCV}
    UNION ALL SELECT 'agg_spread_1m', symbol, time, avg_spread FROM {SPREAD_BARS})"""

JDBC_LOAD_SERVING = f"""
SELECT table_name, symbol, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time, sum(figure) AS total
FROM {_SERVED_ROWS} GROUP BY ALL"""

# The columns of storage_usage that do not depend on the writer.
STORED_ROW_COUNTS = f"""
SELECT table_name, time::DATE AS day, count(*) AS row_count
FROM (SELECT table_name, time FROM {_SERVED_ROWS} UNION ALL SELECT 'lake_' || source, time FROM {RECORDS})
GROUP BY ALL"""
