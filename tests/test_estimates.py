"""Tests that check approximate aggregates against exact results and evaluate models on held-out data."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.building import (
    utc_time,
    candle,
    create_dataframe,
    quote,
    trade,
    write_archive,
)
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tickframe.functions.times import MINUTE
from tickframe.models import anomalies
from tickframe.models.direction import (
    build_direction_examples,
    aggregate_minute_order_flow,
)
from tickframe.models.volume import build_volume_examples
from tickframe.plans import bars, common_sql, models
from tickframe.schemas import BAR_KEY
from tickframe.session import TASK_ROWS_SETTING, session_settings


@pytest.fixture(params=["odd", "sf0.1"])
def archive(request, odd_archive, data_sets) -> str:
    return odd_archive if request.param == "odd" else str(data_sets / request.param)


def test_quantiles_are_within_rank_error(spark, archive):
    notionals = defaultdict(list)
    for symbol, notional in collect_rows(
        run_sql(
            archive, f"SELECT symbol, price * quantity FROM {common_sql.PRICED_TRADES}"
        )
    ):
        notionals[symbol].append(notional)
        notionals[None].append(notional)

    estimates = collect_rows(bars.approx_trade_size_quantiles(spark, archive))
    assert len(estimates) == len(notionals)
    for symbol, count, *quantiles in estimates:
        exact = np.array(notionals[symbol])
        assert count == len(exact)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in exact
            assert (exact < estimate).mean() <= probability + 0.002 and (
                exact <= estimate
            ).mean() >= probability - 0.002


def test_distinct_counts_are_within_three_percent(spark, archive):
    statement = f"""
        SELECT event_time::DATE AS day, symbol, count(*), count(DISTINCT (symbol, trade_id))
        FROM {common_sql.TRADE_ROWS} GROUP BY ROLLUP (day, symbol)"""
    exact = {row[:2]: row[2:] for row in collect_rows(run_sql(archive, statement))}
    estimates = collect_rows(bars.approx_distinct_trades(spark, archive))
    assert len(estimates) == len(exact)
    for day, symbol, row_count, distinct_count in estimates:
        assert row_count == exact[day, symbol][0]
        assert distinct_count == pytest.approx(exact[day, symbol][1], rel=0.03, abs=2)


def test_volume_forecast_beats_naive_baseline(spark, data_sets):
    forecasts_df = models.volume_forecast(spark, str(data_sets / "sf0.01")).select(
        "actual", "baseline", "predicted"
    )
    actual, baseline, predicted = np.array(collect_rows(forecasts_df)).T
    assert len(actual) >= 1_000
    assert np.mean((predicted - actual) ** 2) <= 0.8 * np.mean((baseline - actual) ** 2)


def test_direction_model_beats_constant_baseline_and_is_deterministic(spark, data_sets):
    first_df, second_df = (
        models.flow_direction_model(spark, str(data_sets / "sf0.01")) for _ in range(2)
    )
    labels, probabilities = np.array(
        collect_rows(first_df.select("buyers_lead", "probability")), dtype=float
    ).T
    assert len(labels) >= 1_000
    assert np.mean((probabilities - labels) ** 2) <= 0.97 * labels.var()
    assert sorted(collect_rows(first_df)) == sorted(collect_rows(second_df))


def test_features_have_no_lookahead_bias(spark):
    minutes = [utc_time("23:58") + i * MINUTE for i in range(3)]
    candles = [
        ("AAA", time, 1.0, volume)
        for time, volume in zip(minutes, np.expm1([1, 3, 50]))
    ]
    examples_df = build_volume_examples(
        create_dataframe(
            spark, {**BAR_KEY, "close": "double", "volume": "double"}, candles
        )
    )
    assert_rows_equal(
        examples_df.drop("symbol"),
        [(minutes[1], 3, 1, 1, 1, 1), (minutes[2], 50, 3, 2, 2, 2)],
    )

    trades = [
        ("AAA", time, side) for time, side in zip(minutes, ("BUY", "SELL", "BUY"))
    ]
    schema = {"symbol": "string", "event_time": "timestamp", "side": "string"}
    examples_df = build_direction_examples(
        aggregate_minute_order_flow(create_dataframe(spark, schema, trades))
    )
    assert_rows_equal(
        examples_df.drop("symbol"),
        [(minutes[1], False, 0.2, 0.2, 0.2), (minutes[2], True, -0.2, 0, 0)],
    )


def test_regimes_are_compact_clusters_ordered_by_activity(spark, data_sets):
    rows = np.array(
        collect_rows(
            models.market_regimes(spark, str(data_sets / "sf0.1")).drop(
                "symbol", "start_time"
            )
        )
    )
    points = (rows[:, :3] - rows[:, :3].mean(axis=0)) / rows[:, :3].std(axis=0)
    regimes = rows[:, 3].astype(int)
    centroids = np.array(
        [points[regimes == regime].mean(axis=0) for regime in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == regimes).mean() >= 0.98
    assert squared_distances[np.arange(len(points)), regimes].mean() <= 1.35
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize(
    ("model", "output"),
    [
        (models.volume_forecast, "predicted"),
        (models.flow_direction_model, "probability"),
        (models.market_regimes, "regime"),
        (models.market_anomaly_scores, "coalesce(score, 0)"),
    ],
)
def test_model_outputs_are_finite_on_edge_case_data(spark, odd_archive, model, output):
    values = np.array(
        collect_rows(model(spark, odd_archive).selectExpr(output)), dtype=float
    )
    assert len(values) > 20 and np.isfinite(values).all()


def test_correlation_break_scores_higher_than_large_correlated_move(spark):
    rng = random.Random(1)
    inliers = [
        (level, rng.gauss(0, 1), level + rng.gauss(0, 0.2), rng.gauss(0, 1))
        for level in (rng.gauss(0, 1) for _ in range(500))
    ]
    features = [*inliers, (2.5, 0, 2.5, 0), (-2, 0, 2, 0), (None, 0, None, 9)]
    schema = {
        **BAR_KEY,
        **dict.fromkeys(anomalies.FEATURES, "double"),
        "feed_fault": "string",
    }
    features_df = create_dataframe(
        spark,
        schema,
        [
            ("AAA", utc_time("00:00") + i * MINUTE, *row)
            for i, row in enumerate(features)
        ],
    )
    scored_df = anomalies.score_minutes(
        features_df, anomalies.fit_profiles(features_df)
    ).orderBy("time")
    *inlier_results, large_move, correlation_break, wide_spread = collect_rows(
        scored_df.select("is_alert", "main_factor")
    )
    assert sum(is_alert for is_alert, _ in inlier_results) <= 2
    assert (large_move[0], correlation_break[0], wide_spread) == (
        False,
        True,
        (True, "spread"),
    )


def test_feed_faults_raise_alerts_without_a_profile(spark, tmp_path):
    archive_path = write_archive(
        tmp_path,
        lake_trades=[
            trade(1, utc_time("00:00")),
            trade(2, utc_time("00:02")),
            trade(3, utc_time("00:03")),
        ],
        lake_klines=[
            candle(utc_time("00:00")),
            candle(utc_time("00:01")),
            candle(utc_time("00:03")),
        ],
        lake_quotes=[quote(1, utc_time("00:03"), bid=11, ask=10)],
    )
    scored_df = (
        models.market_anomaly_scores(spark, archive_path)
        .orderBy("time")
        .select("feed_fault", "is_alert")
    )
    expected_faults = [None, "trades_missing", "candle_missing", "ask_below_bid"]
    assert collect_rows(scored_df) == [
        (fault, fault is not None) for fault in expected_faults
    ]


def test_anomaly_scoring_scales_to_more_tasks_with_same_result(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    indices = range(40 * parallelism)
    trades = [
        trade(700 * i, utc_time("00:00") + i // 2 * MINUTE, 10, 1 + i % 7)
        for i in indices
    ]
    archive_path = write_archive(tmp_path, lake_trades=trades + trades[::3])
    expected = collect_rows(models.market_anomaly_scores(spark, archive_path))
    with session_settings(spark, {TASK_ROWS_SETTING: "16"}):
        scored_df = models.market_anomaly_scores(spark, archive_path)
    assert len(scored_df.inputFiles()) > 2 * parallelism
    assert len(expected) == 20 * parallelism
    assert_rows_equal(scored_df, expected)
