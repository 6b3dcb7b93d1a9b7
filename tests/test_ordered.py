"""Tests that compare partitioned time series operators with sequential Python reference implementations."""

import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise, permutations

import pytest
from pyspark.sql import functions as F

from tests.building import utc_time, create_dataframe
from tests.comparing import assert_rows_equal, collect_rows
from tickframe.functions.times import MINUTE, SECOND
from tickframe.operators.asof import asof_join
from tickframe.operators.bursts import PART_ROWS, PART_ROWS_SETTING
from tickframe.operators.components import connected_components
from tickframe.operators.correlation import (
    find_most_correlated_peers,
    find_correlated_groups,
)
from tickframe.operators.indicators import macd
from tickframe.operators.medians import compute_exact_median
from tickframe.operators.price_moves import detect_price_moves
from tickframe.operators.series import Series, running_max, latest, running_sum
from tickframe.session import session_settings
from tickframe.sources.workspace import Workspace

TICK_SCHEMA = {
    "symbol": "string",
    "event_time": "timestamp",
    "trade_id": "bigint",
    "price": "double",
}
CLOSE_SCHEMA = {"symbol": "string", "time": "timestamp", "close": "double"}


def generate_ticks(seed: int, count: int = 600) -> list[tuple]:
    """Generate sorted ticks skewed toward one symbol, with a burst at a single timestamp and multi-day gaps."""
    rng = random.Random(seed)
    seconds = [
        rng.choice([300, rng.randrange(1_800), rng.randrange(400_000)])
        for _ in range(count)
    ]
    symbols = rng.choices(["AAA", "BBB", "é "], [20, 4, 1], k=count)
    keys = sorted(
        zip(
            symbols,
            (utc_time("00:00") + second * SECOND for second in seconds),
            range(count),
        )
    )
    price, ticks = 100.0, []
    for key in keys:
        price = round(price * math.exp(rng.choice([0, rng.gauss(0, 0.004)])), 2)
        ticks.append((*key, price))
    return ticks


def by_symbol(rows: list[tuple]) -> list[list[tuple]]:
    rows_by_symbol = defaultdict(list)
    for row in rows:
        rows_by_symbol[row[0]].append(row)
    return list(rows_by_symbol.values())


def create_shuffled_dataframe(spark, schema, rows):
    return create_dataframe(spark, schema, random.Random(0).sample(rows, len(rows)))


@pytest.fixture(params=[PART_ROWS, 32], ids=["whole slices", "bursts cut"])
def any_part_size(request, spark):
    with session_settings(spark, {PART_ROWS_SETTING: str(request.param)}):
        yield


def test_single_timestamp_burst_is_split_into_balanced_partitions(spark):
    ticks_df = spark.range(60_000).selectExpr(
        "'AAA' AS symbol",
        "timestamp_seconds(if(id % 3 = 0, 7, id)) AS event_time",
        "id AS trade_id",
    )
    with session_settings(spark, {PART_ROWS_SETTING: "1024"}):
        sliced_df = Series.of_ticks("trade_id").sliced(ticks_df)
    partition_sizes = [
        size for *_, size in collect_rows(sliced_df.groupBy("_slice", "_part").count())
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 2 * 1_024


def test_running_aggregates_span_slice_boundaries(spark, any_part_size):
    ticks = [
        (*tick[:3], None if tick[2] % 3 else tick[3]) for tick in generate_ticks(1)
    ]
    expected = []
    for history in by_symbol(ticks):
        for index, tick in enumerate(history):
            prior_prices = [row[3] for row in history[:index] if row[3] is not None]
            expected.append(
                (
                    *tick,
                    *(
                        (sum(prior_prices), max(prior_prices), prior_prices[-1])
                        if prior_prices
                        else (None, None, None)
                    ),
                )
            )
    price = F.col("price")
    aggregates = {
        "sum": running_sum(price),
        "max": running_max(price),
        "last": latest(price),
    }
    assert_rows_equal(
        Series.of_ticks("trade_id").before(
            create_shuffled_dataframe(spark, TICK_SCHEMA, ticks), **aggregates
        ),
        expected,
    )


def test_trailing_windows_span_block_boundaries(spark):
    ticks = generate_ticks(2)
    expected = [
        (*tick, sum(row[3] for row in history[max(0, index - 4) : index + 1]))
        for history in by_symbol(ticks)
        for index, tick in enumerate(history)
    ]

    def build_rolling_sum(window):
        return {"sum": F.sum("price").over(window.rowsBetween(-4, 0))}

    rolling_sum_df = Series.of_ticks("trade_id").trailing(
        create_shuffled_dataframe(spark, TICK_SCHEMA, ticks),
        4,
        build_rolling_sum,
        block_rows=7,
    )
    assert_rows_equal(rolling_sum_df, expected)


@pytest.mark.parametrize("tolerance", [5 * SECOND, MINUTE])
def test_asof_join_matches_latest_state_within_tolerance(
    spark, any_part_size, tolerance
):
    events = generate_ticks(3)
    states = generate_ticks(4)

    def get_state_at(symbol, time):
        candidates = [
            state[1:]
            for state in states
            if state[0] == symbol and time - tolerance <= state[1] <= time
        ]
        return max(candidates, default=(None, None, None))

    delay = 30 * SECOND
    expected = [
        (*event, *get_state_at(*event[:2]), *get_state_at(event[0], event[1] + delay))
        for event in events
    ]
    join_inputs = create_shuffled_dataframe(
        spark, TICK_SCHEMA, events
    ), create_shuffled_dataframe(spark, TICK_SCHEMA, states).toDF(
        "symbol", "since", "number", "level"
    )
    assert_rows_equal(
        asof_join(
            *join_inputs,
            "event_time",
            "since",
            tolerance,
            ["number"],
            also_after={"later_": delay},
        ),
        expected,
    )


def test_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {
        f"size {size}": [rng.lognormvariate(0, 0.002) for _ in range(size)]
        for size in (1, 2, 3, 50, 501)
    }
    groups |= {
        "zeros": [0.0, 0.0, 0.0, 9.0],
        "apart": [0.0, 1e-300, 1e300, 1e308],
        "equal": [2.5] * 6,
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    medians_df = compute_exact_median(
        create_shuffled_dataframe(spark, {"name": "string", "value": "double"}, rows),
        ["name"],
        "value",
        "median",
    )
    assert_rows_equal(
        medians_df,
        [
            (name, statistics.median(values), len(values))
            for name, values in groups.items()
        ],
    )


def test_macd_matches_sequential_recurrence(spark):
    closes = [
        (*key, price)
        for key, price in {tick[:2]: tick[3] for tick in generate_ticks(6)}.items()
    ]
    expected = []
    for history in by_symbol(closes):
        fast_ema = history[0][2]
        slow_ema = history[0][2]
        signal = 0.0
        for symbol, time, close in history:
            fast_ema = fast_ema + (close - fast_ema) * 2 / 13
            slow_ema = slow_ema + (close - slow_ema) * 2 / 27
            signal += (fast_ema - slow_ema - signal) * 2 / 10
            expected.append(
                (symbol, time, fast_ema, slow_ema, fast_ema - slow_ema, signal)
            )
    assert_rows_equal(
        macd(create_shuffled_dataframe(spark, CLOSE_SCHEMA, closes)), expected
    )


@pytest.mark.parametrize("block_rows", [1, 16, 8_192])
def test_price_alerts_are_independent_of_partitioning(spark, any_part_size, block_rows):
    rising_ticks = [
        ("UP", utc_time("00:00") + i * SECOND, i, 100 + i / 10) for i in range(100)
    ]
    ticks = generate_ticks(7) + rising_ticks
    expected = []
    for history in by_symbol(ticks):
        anchor_price, alert_number = history[0][3], 0
        for symbol, time, trade_id, price in history:
            if price >= anchor_price * 1.005 or price <= anchor_price * 0.995:
                alert_number += 1
                expected.append(
                    (
                        symbol,
                        alert_number,
                        trade_id,
                        time,
                        "up" if price > anchor_price else "down",
                        anchor_price,
                        price,
                    )
                )
                anchor_price = price
    assert len(expected) > 50
    alerts_df = detect_price_moves(
        create_shuffled_dataframe(spark, TICK_SCHEMA, ticks),
        0.005,
        Workspace(spark).pin,
        block_rows=block_rows,
    )
    assert_rows_equal(alerts_df, expected)


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for _ in labels:
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(8).sample(range(60), 60)
    edges = [pair for index, pair in enumerate(pairwise(nodes)) if index != 45] + [
        (99, 99)
    ]
    components_df = connected_components(
        create_dataframe(spark, {"a": "int", "b": "int"}, edges), Workspace(spark).pin
    )
    assert_rows_equal(
        components_df, find_connected_components([*nodes, 99], edges).items()
    )


@pytest.fixture(scope="module")
def related_closes() -> tuple[list[tuple], dict[tuple[str, str], tuple[int, float]]]:
    """Return closes around midnight for three correlated groups, plus pairwise overlap counts and correlations."""
    rng = random.Random(9)
    minutes = [utc_time("23:30") + timedelta(minutes=minute) for minute in range(60)]
    trends = [[rng.gauss(0, 0.01) for _ in minutes] for _ in range(3)]
    closes = {
        "FLAT": dict.fromkeys(minutes, 3.0),
        "BRIEF": {minute: rng.random() for minute in minutes[:9]},
    }
    for i in range(11):
        prices = (math.exp(trend + rng.gauss(0, 0.007)) for trend in trends[i % 3])
        closes[f"S{i}"] = {
            minute: price
            for minute, price in zip(minutes, prices)
            if rng.random() < 0.9
        }

    log_returns = {
        symbol: {
            time: math.log(series[time] / series[time - MINUTE])
            for time in series
            if time - MINUTE in series
        }
        for symbol, series in closes.items()
    }
    pair_stats = {}
    for left, right in permutations(log_returns.keys() - {"FLAT"}, 2):
        common_minutes = sorted(log_returns[left].keys() & log_returns[right].keys())
        if len(common_minutes) >= 15:
            series = (
                [log_returns[symbol][time] for time in common_minutes]
                for symbol in (left, right)
            )
            pair_stats[left, right] = (
                len(common_minutes),
                statistics.correlation(*series),
            )
    return [
        (symbol, *point)
        for symbol, series in closes.items()
        for point in series.items()
    ], pair_stats


def test_correlated_peers_are_found_across_blocks(spark, related_closes):
    closes, pair_stats = related_closes
    ranked_pairs = sorted(
        ((*pair, *stats) for pair, stats in pair_stats.items()), key=lambda row: -row[3]
    )
    expected = [
        (row[0], rank, *row[1:])
        for peers in by_symbol(ranked_pairs)
        for rank, row in enumerate(peers[:3], 1)
    ]
    assert_rows_equal(
        find_most_correlated_peers(
            create_shuffled_dataframe(spark, CLOSE_SCHEMA, closes),
            3,
            15,
            Workspace(spark).pin,
            block_symbols=4,
        ),
        expected,
    )


def test_correlated_groups_are_merged_across_blocks(spark, related_closes):
    closes, pair_stats = related_closes
    edges = [
        pair for pair, (_, correlation) in pair_stats.items() if correlation >= 0.55
    ]
    groups = find_connected_components({row[0] for row in closes}, edges)
    expected = [
        (
            symbol,
            group,
            list(groups.values()).count(group),
            sum(left == symbol for left, _ in edges),
        )
        for symbol, group in groups.items()
    ]
    assert 2 < len(set(groups.values())) < len(groups)
    groups_df = find_correlated_groups(
        create_shuffled_dataframe(spark, CLOSE_SCHEMA, closes),
        0.55,
        15,
        Workspace(spark).pin,
        block_symbols=4,
    )
    assert_rows_equal(groups_df, expected)
