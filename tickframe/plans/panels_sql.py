"""DuckDB SQL for the dashboard panels and lookup queries."""

from tickframe.plans.common_sql import (
    FACTS,
    IN_PANEL_PERIOD,
    OHLCV,
    SPREAD_BARS,
    STORED_FACTS,
    TRADE_BARS,
    IN_WATCHLIST,
)

_NOW = "TIMESTAMP '2026-01-04 00:00:00'"

CANDLE_SERIES = f"SELECT * FROM {OHLCV} WHERE {IN_WATCHLIST} AND time {IN_PANEL_PERIOD} ORDER BY time"

VWAP_SERIES = f"""
SELECT symbol, time, vwap, buy_volume, sell_volume FROM {TRADE_BARS}
WHERE {IN_WATCHLIST} AND time {IN_PANEL_PERIOD} ORDER BY time"""

SIDE_VOLUME_SERIES = f"""
SELECT symbol, time, buy_volume, sell_volume FROM {TRADE_BARS} WHERE time {IN_PANEL_PERIOD} ORDER BY time"""

SPREAD_SERIES = f"SELECT * FROM {SPREAD_BARS} WHERE {IN_WATCHLIST} AND time {IN_PANEL_PERIOD} ORDER BY time"

TOTAL_VOLUME = f"SELECT coalesce(sum(volume), 0) AS total_volume FROM ({CANDLE_SERIES})"

TOTAL_TRADES = f"SELECT count(*) AS trades FROM {STORED_FACTS} WHERE {IN_WATCHLIST} AND event_time {IN_PANEL_PERIOD}"

LAST_PRICE = f"SELECT symbol, time, close AS price FROM {OHLCV} QUALIFY time = max(time) OVER (PARTITION BY symbol)"


def _unpivot_panel(panel: str, query: str, *fields: str, total: bool = False) -> str:
    key_columns, predicate = (
        ("NULL AS symbol, NULL AS time", "true")
        if total
        else ("symbol, time", IN_WATCHLIST)
    )
    return f"""
SELECT '{panel}' AS panel, {key_columns}, unnest({list(fields)}) AS field, unnest([{", ".join(fields)}])::DOUBLE AS value
FROM ({query}) WHERE {predicate}"""


def _build_refresh_query(total_trades_query: str) -> str:
    return " UNION ALL ".join(
        [
            _unpivot_panel(
                "candle_series", CANDLE_SERIES, "open", "high", "low", "close", "volume"
            ),
            _unpivot_panel(
                "vwap_series", VWAP_SERIES, "vwap", "buy_volume", "sell_volume"
            ),
            _unpivot_panel(
                "side_volume_series", SIDE_VOLUME_SERIES, "buy_volume", "sell_volume"
            ),
            _unpivot_panel("spread_series", SPREAD_SERIES, "avg_spread"),
            _unpivot_panel("total_volume", TOTAL_VOLUME, "total_volume", total=True),
            _unpivot_panel("total_trades", total_trades_query, "trades", total=True),
            _unpivot_panel("last_price", LAST_PRICE, "price"),
        ]
    )


DASHBOARD_REFRESH = _build_refresh_query(TOTAL_TRADES)

STORED_DASHBOARD_REFRESH = _build_refresh_query(
    f"SELECT count(*) AS trades FROM {FACTS} WHERE {IN_WATCHLIST} AND event_time {IN_PANEL_PERIOD}"
)

# The panel period starts after the last processed time, so the backfill cutoff does not affect the result.
DASHBOARD_FROM_STORE = STORED_DASHBOARD_REFRESH

SYMBOL_LIST = f"SELECT symbol, row_number() OVER (ORDER BY symbol) AS position FROM {OHLCV} GROUP BY symbol"

LAST_VALUE_CHANGE = f"""
SELECT symbol, min(time) FILTER (close IS NOT NULL) AS first_time,
       first(close ORDER BY time) FILTER (close IS NOT NULL) AS first_close,
       max(time) FILTER (close IS NOT NULL) AS last_time,
       last(close ORDER BY time) FILTER (close IS NOT NULL) AS last_close,
       100 * (last_close - first_close) / nullif(abs(first_close), 0) AS change_pct
FROM {OHLCV} WHERE time {IN_PANEL_PERIOD} GROUP BY symbol"""

RECENT_VWAP = f"""
SELECT symbol, time, vwap, volume, trade_count FROM {TRADE_BARS}
WHERE symbol = 'KORVAQSD' AND time >= {_NOW} - INTERVAL 10 MINUTE ORDER BY time DESC"""

ORDER_FLOW_IMBALANCE = f"""
SELECT symbol, time, buy_volume, sell_volume,
       (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance_ratio
FROM {TRADE_BARS} WHERE symbol IN ('KORVAQSD', 'ELMIXQSD') AND time >= {_NOW} - INTERVAL 1 HOUR ORDER BY time DESC"""

NEWEST_BARS = (
    f"SELECT * FROM {TRADE_BARS} WHERE symbol = 'ELMIXQSD' ORDER BY time DESC LIMIT 10"
)

DAILY_SUMMARY = f"""
SELECT symbol, event_time::DATE AS day, count(*) AS trade_count, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, sum(quantity) AS total_quantity
FROM {STORED_FACTS} GROUP BY ALL ORDER BY symbol"""

SYMBOL_DAY_STATS = f"""
SELECT symbol, trade_count, avg_price FROM ({DAILY_SUMMARY}) WHERE symbol = 'KORVAQSD' AND day = DATE '2026-01-01'"""

FRESHNESS = f"""
SELECT symbol, max(event_time) AS latest, (epoch_us({_NOW}) - epoch_us(latest)) / 1e6 AS lag_seconds
FROM {STORED_FACTS} GROUP BY symbol"""
