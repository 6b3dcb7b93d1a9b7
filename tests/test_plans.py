"""Test each built-in query against its reference DuckDB SQL statement."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.building import write_archive
from tests.comparing import assert_matches_sql, get_query_plan
from tickframe.operators.bursts import PART_ROWS_SETTING
from tickframe.plans.catalog import PLANS
from tickframe.plans.streams import CATCH_UP_SETTING
from tickframe.session import session_settings
from tickframe.sources.replay import PARTS_SETTING

_STATEMENTS = {
    name: getattr(import_module(f"{plan.__module__}_sql"), name.upper(), None)
    for name, plan in PLANS.items()
}
SQL = {name: statement for name, statement in _STATEMENTS.items() if statement}

# Physical operators that compare all pairs of rows or evaluate row-at-a-time Python UDFs.
_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Global aggregations return a row even when the input is empty.
_EMPTY_INPUT_ROW_COUNTS = {
    "total_volume": 1,
    "total_trades": 1,
    "dashboard_refresh": 2,
    "stored_dashboard_refresh": 2,
    "dashboard_from_store": 2,
    "sql_console": 3,
}


def _run_queries_concurrently(
    request, test_func: Callable, data_dir: str, parts: int
) -> Iterator[dict[str, Future]]:
    """Run a test's selected queries concurrently, since a single query on these small tables leaves most cores idle."""
    spark = request.getfixturevalue("spark")

    def run_query(name: str) -> tuple:
        session = spark.newSession()
        session.conf.set(PARTS_SETTING, parts)
        result_df = PLANS[name](session, data_dir)
        return result_df, result_df.toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_odd_rows(request, odd_archive):
    yield from _run_queries_concurrently(
        request, test_matches_sql_on_odd_rows, odd_archive, parts=2
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, tmp_path_factory):
    data_dir = write_archive(tmp_path_factory.mktemp("empty"))
    yield from _run_queries_concurrently(
        request, test_empty_tables_are_no_error, data_dir, parts=1
    )


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_odd_rows(on_odd_rows, odd_archive, name):
    result_df, arrow_table = on_odd_rows[name].result()
    assert_matches_sql(arrow_table, odd_archive, SQL[name])
    plan = get_query_plan(result_df)
    assert not [operator for operator in _UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", PLANS)
def test_empty_tables_are_no_error(on_empty_tables, name):
    _, arrow_table = on_empty_tables[name].result()
    assert len(arrow_table) == _EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name", ["feed_to_serving", "stream_market_job", "dashboard_refresh"]
)
def test_end_to_end_jobs_match_sql_on_sample_data(spark, data_sets, name):
    data_dir = str(data_sets / "sf0.01")
    assert_matches_sql(PLANS[name](spark, data_dir), data_dir, SQL[name])


def test_feed_to_serving_matches_sql_with_batch_size_limit(spark, data_sets):
    data_dir = str(data_sets / "sf0.001")
    with session_settings(spark, {CATCH_UP_SETTING: "150"}):
        assert_matches_sql(
            PLANS["feed_to_serving"](spark, data_dir), data_dir, SQL["feed_to_serving"]
        )


@pytest.mark.parametrize(
    "name",
    [
        "tick_bars",
        "trade_id_gaps",
        "largest_trades",
        "crossed_quote_episodes",
        "rolling_bands",
        "ema_macd",
    ],
)
def test_reused_input_is_scanned_once(spark, odd_archive, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = PLANS[name](spark, odd_archive)
        result_df.collect()
    assert (
        get_query_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    ["tick_bars", "effective_spread", "time_weighted_spread", "crossed_quote_episodes"],
)
def test_splitting_bursts_preserves_results(spark, odd_archive, name):
    with session_settings(spark, {PART_ROWS_SETTING: "32"}):
        assert_matches_sql(PLANS[name](spark, odd_archive), odd_archive, SQL[name])
