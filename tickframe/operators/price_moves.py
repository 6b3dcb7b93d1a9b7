"""Exact historical replay of price alerts, where each alert resets the anchor price.

Each alert depends on the previous one, but a high-volume symbol must not be processed by a single task. The
history is therefore split into blocks of bounded size. For any starting anchor, a block's first alert must be one
of its running highs or lows (the candidates), and all later alerts depend only on the block. This allows three passes:

1. In parallel, summarize each block as its candidates and the outcome of each.
2. Scan those small summaries sequentially to resolve each block's actual starting anchor.
3. In parallel, emit the alerts of each block that has any.
"""

import sys
from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators import Materializer
from tickframe.operators.series import TICK_SLICE, Series
from tickframe.schemas import to_ddl

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_KEY = {
    "symbol": "string",
    "slice": "bigint",
    "part": "bigint",
    "block": "bigint",
}
_ROUNDING_MARGIN = 1 + 1e-9


def _find_next_alert_indices(prices: np.ndarray, threshold: float) -> np.ndarray:
    """For each trade as the anchor, return the index of the next alert, or ``len(prices)`` if there is none."""
    size = len(prices)
    highs = [np.append(prices, np.inf)]
    lows = [np.append(prices, -np.inf)]
    for level in range(size.bit_length() - 1):
        jump_indices = np.minimum(np.arange(size + 1) + (1 << level), size)
        highs.append(np.maximum(highs[-1], highs[-1][jump_indices]))
        lows.append(np.minimum(lows[-1], lows[-1][jump_indices]))

    upper = prices * (1 + threshold)
    lower = prices * (1 - threshold)
    index = np.arange(1, size + 1)
    for level in reversed(range(len(highs))):
        within_bounds = (highs[level][index] < upper) & (lows[level][index] > lower)
        index += within_bounds * (1 << level)
    return index


def _compute_block_outcomes(
    prices: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the index and price of each candidate first alert, with the resulting final anchor and alert count."""
    next_alert = _find_next_alert_indices(prices, threshold)
    has_next = next_alert < len(prices)
    last_alert = np.where(has_next, next_alert, np.arange(len(prices)))
    remaining_alerts = has_next.astype(np.int64)
    while has_next[last_alert].any():
        last_alert, remaining_alerts = (
            last_alert[last_alert],
            remaining_alerts + remaining_alerts[last_alert],
        )

    running_high = np.maximum.accumulate(prices)
    running_low = np.minimum.accumulate(prices)
    is_new_extreme = (np.diff(running_high) > 0) | (np.diff(running_low) < 0)
    # Once the price range exceeds every possible anchor's band, an alert has fired, so no later extreme can be first.
    range_fits_band = (
        running_high * (1 - threshold)
        <= running_low * (1 + threshold) * _ROUNDING_MARGIN
    )[:-1]
    candidates = np.flatnonzero(
        np.concatenate(([True], is_new_extreme & range_fits_band))
    )
    return (
        candidates,
        prices[candidates],
        prices[last_alert[candidates]],
        remaining_alerts[candidates] + 1,
    )


def _trace_alerts_from(
    prices: np.ndarray, first_index: int, threshold: float
) -> list[int]:
    next_alert = _find_next_alert_indices(prices, threshold)
    alert_indices = [first_index]
    while next_alert[alert_indices[-1]] < len(prices):
        alert_indices.append(next_alert[alert_indices[-1]])
    return alert_indices


def _build_trade_blocks(
    trades: DataFrame, slice_width: timedelta, block_rows: int
) -> DataFrame:
    """Group each symbol's trades into sorted arrays of at most ``block_rows`` elements."""
    partition_window = Window.partitionBy("slice", "symbol", "part").orderBy(
        "event_time", "trade_id"
    )
    return (
        Series.of_ticks("trade_id", slice_width)
        .sliced(trades)
        .withColumns({"slice": F.unix_micros("_slice"), "part": F.col("_part")})
        .withColumn(
            "block", F.floor((F.row_number().over(partition_window) - 1) / block_rows)
        )
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("event_time", "trade_id", "price"))
            ).alias("trades")
        )
    )


def _resolve_block_start_states(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return the starting ``anchor``, ``first`` alert index and ``earlier`` alert count of each block with alerts."""

    @F.pandas_udf(
        "index array<int>, price array<double>, last_anchor array<double>, alerts array<bigint>"
    )
    def compute_outcomes(prices: pd.Series) -> pd.DataFrame:
        rows = [_compute_block_outcomes(block, threshold) for block in prices]
        return pd.DataFrame(rows, columns=["index", "price", "last_anchor", "alerts"])

    def scan_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol, anchor, alert_count = None, 0.0, 0
        for batch in batches:
            start_states = []
            for block, candidates in zip(
                batch.drop_columns("records").to_pylist(), batch["records"]
            ):
                prices = candidates["price"].values.to_numpy()
                if block["symbol"] != symbol:
                    symbol = block["symbol"]
                    anchor = prices[0]
                    alert_count = 0
                breach_indices = np.flatnonzero(
                    (prices >= anchor * (1 + threshold))
                    | (prices <= anchor * (1 - threshold))
                )
                if len(breach_indices):
                    first_alert = {
                        name: values[breach_indices[0]].as_py()
                        for name, values in candidates.items()
                    }
                    start_states.append(
                        {
                            **block,
                            "anchor": anchor,
                            "first": first_alert["index"],
                            "earlier": alert_count,
                        }
                    )
                    anchor = first_alert["last_anchor"]
                    alert_count = alert_count + first_alert["alerts"]
            if start_states:
                yield pa.RecordBatch.from_pylist(start_states)

    return (
        blocks.select(*_BLOCK_KEY, compute_outcomes("trades.price").alias("records"))
        .repartition("symbol")
        .sortWithinPartitions(*_BLOCK_KEY)
        .mapInArrow(
            scan_summaries,
            to_ddl(
                {
                    **_BLOCK_KEY,
                    "anchor": "double",
                    "first": "bigint",
                    "earlier": "bigint",
                }
            ),
        )
    )


def detect_price_moves(
    trades: DataFrame,
    threshold: float,
    materialize: Materializer,
    slice_width: timedelta = TICK_SLICE,
    block_rows: int = 8_192,
) -> DataFrame:
    """Emit an alert whenever the price moves by at least the fraction ``threshold`` from the anchor price.

    The anchor starts at a symbol's first trade price and resets to each alert's price. Trades must be
    deduplicated and have finite, positive prices.
    """

    @F.pandas_udf("array<int>")
    def trace_alerts(prices: pd.Series, first_indices: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _trace_alerts_from(block, first_index, threshold)
                for block, first_index in zip(prices, first_indices)
            ],
            dtype=object,
        )

    blocks = materialize(_build_trade_blocks(trades, slice_width, block_rows))
    trades_in_block = F.col("trades")
    alert_indices = F.col("indexes")
    alerts = F.transform(
        alert_indices,
        lambda trade_index, position: F.struct(
            (F.col("earlier") + position + 1).alias("event_no"),
            trades_in_block[trade_index].alias("trade"),
            F.coalesce(
                trades_in_block[F.get(alert_indices, position - 1)]["price"], "anchor"
            ).alias("anchor_price"),
        ),
    )
    return (
        blocks.join(_resolve_block_start_states(blocks, threshold), list(_BLOCK_KEY))
        .withColumn("indexes", trace_alerts("trades.price", "first"))
        .select("symbol", F.inline(alerts))
        .select(
            "symbol",
            "event_no",
            "trade.trade_id",
            "trade.event_time",
            F.when(F.col("trade.price") > F.col("anchor_price"), "up")
            .otherwise("down")
            .alias("direction"),
            "anchor_price",
            "trade.price",
        )
    )
