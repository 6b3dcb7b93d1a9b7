"""The lake queries, in DuckDB SQL."""

from tickframe.plans.common_sql import (
    BAR_AGGREGATES,
    FACTS,
    IN_PANEL_PERIOD,
    QUOTES,
    RECORDS,
    TOPIC_TRADES,
    TRADES,
)

CLEAN_TRADES = f"SELECT * FROM {FACTS}"

DEDUP_QUOTES = f"""
SELECT symbol, update_id, event_time, bid_price, bid_qty, ask_price, ask_qty, ask_price - bid_price AS spread, copies
FROM {QUOTES}"""

LAKE_PARTITIONING = f"""
SELECT source, time::DATE AS day, nullif(symbol, '') AS symbol, count(*) AS row_count,
       min(time) AS first_time, max(time) AS last_time
FROM {RECORDS} GROUP BY ALL"""

LAKE_RETENTION = f"""
SELECT source, day, dropped, count(*) AS rows_before, count(*) FILTER (NOT dropped) AS rows_after
FROM (SELECT source, time::DATE AS day, coalesce(day < DATE '2025-12-05', false) AS dropped FROM {RECORDS})
GROUP BY ALL"""

# The columns of lake_compaction that do not depend on the writer.
COMPACTED_PARTITIONS = f"""
SELECT source, time::DATE AS day, nullif(symbol, '') AS symbol, coalesce(time < DATE '2026-01-04', false) AS closed,
       count(*) AS rows_before, count(*) AS rows_after, sum(figure) AS total
FROM {RECORDS} GROUP BY ALL"""

TRADE_DRILLDOWN = f"""
SELECT * FROM {TRADES} WHERE symbol = 'KORVAQSD' AND event_time {IN_PANEL_PERIOD} ORDER BY event_time, trade_id"""

LAKE_TOPIC_CATCHUP = f"""
SELECT symbol, date_trunc('minute', event_time) AS time, {BAR_AGGREGATES}, count(*) FILTER (NOT in_lake) AS topic_only
FROM (SELECT *, true AS in_lake FROM {TRADES}
      UNION ALL SELECT *, false FROM {TOPIC_TRADES} ANTI JOIN {TRADES} USING (symbol, trade_id))
GROUP BY ALL"""
