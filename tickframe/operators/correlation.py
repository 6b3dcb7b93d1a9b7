"""Exact pairwise correlations of all symbols' minute returns, without materializing a row per pair.

Symbols are indexed and split into blocks. For each pair of blocks (a tile) and each day, one task pivots the returns
into two matrices and computes the sufficient statistics for Pearson correlation with a few matrix products. The daily
statistics are then summed per tile and immediately reduced to the top peers or a group label for each symbol. No task
holds more than one day of one tile, and every pair of symbols is evaluated.
"""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators import Materializer
from tickframe.operators.candles import with_log_returns
from tickframe.operators.components import connected_components
from tickframe.operators.selection import index_symbols

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SYMBOLS = 256

# Variance this small relative to the mean square is floating-point noise, so the series is treated as constant.
_VARIANCE_EPSILON = 1e-12


class _Tile(NamedTuple):
    """Symbol indices, overlapping minute counts and correlations (NaN where undefined) for a pair of blocks."""

    rows: np.ndarray
    columns: np.ndarray
    minutes: np.ndarray
    correlation: np.ndarray

    def views(self) -> list["_Tile"]:
        """Return the tile and, if it is off-diagonal, its transpose."""
        if self.rows[0] == self.columns[0]:
            return [self]
        return [
            self,
            self._make((self.columns, self.rows, self.minutes.T, self.correlation.T)),
        ]


def _compute_pairwise_sums(
    returns: pa.Table, row_ids: np.ndarray, column_ids: np.ndarray
) -> np.ndarray:
    """Compute n and the sums of x, y, x^2, y^2 and xy over the overlapping minutes of each row/column symbol pair."""
    symbol_ids = returns["number"].to_numpy()
    log_returns = returns["log_return"].to_numpy()
    minutes, minute_indices = np.unique(returns["time"].to_numpy(), return_inverse=True)

    def build_values_and_mask(block: np.ndarray) -> np.ndarray:
        in_block = (symbol_ids >= block[0]) & (symbol_ids <= block[-1])
        dense = np.zeros((2, len(block), len(minutes)))
        dense[0, symbol_ids[in_block] - block[0], minute_indices[in_block]] = (
            log_returns[in_block]
        )
        dense[1, symbol_ids[in_block] - block[0], minute_indices[in_block]] = 1
        return dense

    (x, has_x), (y, has_y) = build_values_and_mask(row_ids), build_values_and_mask(
        column_ids
    )
    factors = (
        (has_x, has_y),
        (x, has_y),
        (has_x, y),
        (x * x, has_y),
        (has_x, y * y),
        (x, y),
    )
    return np.stack([left @ right.T for left, right in factors])


def _pearson(sums: np.ndarray, min_minutes: int) -> np.ndarray:
    n, x, y, xx, yy, xy = sums
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    is_defined = (
        (n >= min_minutes)
        & (scaled_var_x > _VARIANCE_EPSILON * n * xx)
        & (scaled_var_y > _VARIANCE_EPSILON * n * yy)
    )
    return np.clip(
        (n * xy - x * y)
        / np.sqrt(np.where(is_defined, scaled_var_x * scaled_var_y, np.nan)),
        -1,
        1,
    )


def _reduce_tiles(
    candles: DataFrame,
    symbols: DataFrame,
    min_minutes: int,
    block_symbols: int,
    reduce_tile: Callable[[_Tile], Iterator[dict[str, np.ndarray]]],
    schema: str,
) -> DataFrame:
    symbol_count = symbols.count()

    def get_symbol_ids(key: tuple[pa.Scalar, ...]) -> list[np.ndarray]:
        starts = (block.as_py() * block_symbols for block in key[:2])
        return [
            np.arange(start, min(start + block_symbols, symbol_count))
            for start in starts
        ]

    def compute_daily_sums(key: tuple[pa.Scalar, ...], returns: pa.Table) -> pa.Table:
        sums = _compute_pairwise_sums(returns, *get_symbol_ids(key))
        return pa.table({"left": [key[0]], "right": [key[1]], "sums": [sums.ravel()]})

    def finalize_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        row_ids, column_ids = get_symbol_ids(key)
        sums = sum(
            batch["sums"]
            .flatten()
            .to_numpy()
            .reshape(-1, 6, len(row_ids), len(column_ids))
            .sum(0)
            for batch in batches
        )
        correlation = np.where(
            row_ids[:, None] == column_ids, np.nan, _pearson(sums, min_minutes)
        )
        yield from map(
            pa.record_batch,
            reduce_tile(
                _Tile(row_ids, column_ids, sums[0].astype(np.int64), correlation)
            ),
        )

    block = F.floor(F.col("number") / block_symbols)
    last_block = max(symbol_count - 1, 0) // block_symbols
    return (
        with_log_returns(candles)
        .filter(F.col("log_return").isNotNull())
        .join(symbols, "symbol")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(last_block))))
        .select(
            F.least(block, "other").alias("left"),
            F.greatest(block, "other").alias("right"),
            "day_start",
            "number",
            F.unix_micros("time").alias("time"),
            "log_return",
        )
        .groupBy("left", "right", "day_start")
        .applyInArrow(
            compute_daily_sums, "left bigint, right bigint, sums array<double>"
        )
        .groupBy("left", "right")
        .applyInArrow(finalize_tile, schema)
    )


def find_most_correlated_peers(
    candles: DataFrame,
    top_n: int,
    min_minutes: int,
    materialize: Materializer,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Find each symbol's ``top_n`` peers by return correlation, requiring at least ``min_minutes`` of overlap."""

    def select_top_peers(tile: _Tile) -> Iterator[dict[str, np.ndarray]]:
        for view in tile.views():
            rounded = view.correlation.round(9)
            top_indices = np.argsort(-rounded, axis=1, kind="stable")[:, :top_n]
            row_indices, ranks = np.nonzero(
                ~np.isnan(np.take_along_axis(rounded, top_indices, axis=1))
            )
            pair_indices = (row_indices, top_indices[row_indices, ranks])
            yield {
                "number": view.rows[pair_indices[0]],
                "peer_number": view.columns[pair_indices[1]],
                "minutes": view.minutes[pair_indices],
                "correlation": view.correlation[pair_indices],
                "rounded": rounded[pair_indices],
            }

    symbols = materialize(index_symbols(candles))
    schema = "number bigint, peer_number bigint, minutes bigint, correlation double, rounded double"
    peer_rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("rounded"), "peer_number")
    )
    return (
        _reduce_tiles(
            candles, symbols, min_minutes, block_symbols, select_top_peers, schema
        )
        .withColumn("position", peer_rank)
        .filter(F.col("position") <= top_n)
        .join(symbols, "number")
        .join(symbols.toDF("peer", "peer_number"), "peer_number")
        .select("symbol", "position", "peer", "minutes", "correlation")
    )


def _label_tile_components(
    adjacency: np.ndarray, row_labels: np.ndarray, column_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column symbol with the smallest symbol index reachable within the tile."""
    sentinel = np.iinfo(np.int64).max
    while True:
        column_labels = np.minimum(
            column_labels,
            np.where(adjacency, row_labels[:, None], sentinel).min(axis=0),
        )
        new_row_labels = np.minimum(
            row_labels, np.where(adjacency, column_labels, sentinel).min(axis=1)
        )
        if (new_row_labels == row_labels).all():
            return row_labels, column_labels
        row_labels = new_row_labels


def find_correlated_groups(
    candles: DataFrame,
    threshold: float,
    min_minutes: int,
    materialize: Materializer,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Find connected components of symbols correlated at or above ``threshold``; ``links`` is each symbol's degree."""

    def label_tile(tile: _Tile) -> Iterator[dict[str, np.ndarray]]:
        adjacency = tile.correlation.round(6) >= threshold
        labels = _label_tile_components(
            adjacency | (tile.rows[:, None] == tile.columns), tile.rows, tile.columns
        )
        for view, view_labels, degrees in zip(
            tile.views(), labels, (adjacency.sum(axis=1), adjacency.sum(axis=0))
        ):
            yield {"number": view.rows, "label": view_labels, "links": degrees}

    symbols = materialize(index_symbols(candles))
    schema = "number bigint, label bigint, links bigint"
    singleton_labels = symbols.select(
        "number", F.col("number").alias("label"), F.lit(0).alias("links")
    )
    labels = materialize(
        _reduce_tiles(
            candles, symbols, min_minutes, block_symbols, label_tile, schema
        ).union(singleton_labels)
    )

    groups = connected_components(labels.select("number", "label"), materialize).toDF(
        "number", "group"
    )
    return (
        symbols.join(groups, "number")
        .join(labels.groupBy("number").agg(F.sum("links").alias("links")), "number")
        .join(groups.groupBy("group").agg(F.count("*").alias("group_size")), "group")
        .join(symbols.toDF("group_symbol", "group"), "group")
        .select("symbol", "group_symbol", "group_size", "links")
    )
