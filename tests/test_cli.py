"""End-to-end CLI tests, from raw frames to query results, using synthetic frames."""

import json

import pytest

from tests.building import utc_time, list_parquet_files, write_archive
from tickframe.cli import build_parser, main
from tickframe.cli.options import get_subscription
from tickframe.schemas import TRADES
from tickframe.session import session_settings

EVENT_TIME_MS = 1_767_225_600_000
CANDLE = {
    "t": EVENT_TIME_MS,
    "T": EVENT_TIME_MS + 59_999,
    "i": "1m",
    **dict.fromkeys("ohlcv", "4"),
    "n": 2,
    "x": True,
}
PAYLOADS = [
    {
        "e": "trade",
        "E": EVENT_TIME_MS,
        "s": "AAA",
        "t": 1,
        "p": "2",
        "q": "1",
        "m": False,
    },
    {
        "e": "trade",
        "E": EVENT_TIME_MS + 500,
        "s": "AAA",
        "t": 2,
        "p": "4",
        "q": "3",
        "m": True,
    },
    {
        "e": "trade",
        "E": EVENT_TIME_MS,
        "s": "UNWATCHED",
        "t": 1,
        "p": "2",
        "q": "1",
        "m": False,
    },
    {"e": "kline", "E": EVENT_TIME_MS + 60_000, "s": "AAA", "k": CANDLE},
    {
        "stream": "aaa@bookTicker",
        "data": {"u": 1, "s": "AAA", "b": "3", "B": "1", "a": "3.5", "A": "1"},
    },
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Ingest the frames, stream them into a lake and a store, and return the root directory."""
    root = tmp_path_factory.mktemp("system")
    frames = [
        (frame_id, utc_time("00:00:30"), json.dumps(payload))
        for frame_id, payload in enumerate(PAYLOADS)
    ]
    write_archive(root / "archive", feed_frames=frames)
    stream_args = f"--topics {root}/topics --checkpoints {root}/checkpoints --once"
    main(
        f"ingest --frames {root}/archive/feed_frames.parquet --symbols aaa,bbb {stream_args}".split()
    )
    main(
        f"stream --lake {root}/lake --store {root}/store --starting-offsets earliest {stream_args}".split()
    )
    return root


@pytest.fixture
def answer(tmp_path):
    def run(command: str, *extra_args: str) -> list[dict]:
        output_dir = tmp_path / f"answer{len(list(tmp_path.iterdir()))}"
        main(
            [
                *command.split(),
                *extra_args,
                "--output",
                str(output_dir),
                "--format",
                "json",
            ]
        )
        return [
            json.loads(line)
            for path in sorted(output_dir.glob("*.json"))
            for line in path.read_text().splitlines()
        ]

    return run


def test_panels_read_streamed_data(folder, answer, capsys):
    rows = answer(f"panel refresh --store {folder}/store --since 2026-01-01")
    metrics = {row["field"]: row["value"] for row in rows}
    assert [metrics[field] for field in ("vwap", "avg_spread", "trades", "price")] == [
        3.5,
        0.5,
        2,
        4,
    ]

    main(f"freshness --store {folder}/store --now 2026-01-01T00:01:00".split())
    assert "59.5" in capsys.readouterr().out


def test_sql_supports_olap_functions_and_division_by_zero(folder, answer):
    statement = """
        SELECT symbol, toDate(event_time) AS day, count(*) AS trades, avg(price) AS mean,
               isnull(1 / sum(price - price)) AS undefined, anyLast(symbol) || 'anyLast(' AS last,
               count(DISTINCT toDateTime(event_time)) AS seconds
        FROM fact_trades
        WHERE toDate(event_time) < today() AND event_time < now() - INTERVAL 1 HOUR
        GROUP BY symbol, day"""
    assert answer(f"sql --store {folder}/store", statement) == [
        {
            "symbol": "AAA",
            "day": "2026-01-01",
            "trades": 2,
            "mean": 3.0,
            "undefined": True,
        }
        | {"last": "AAAanyLast(", "seconds": 1}
    ]


def test_store_is_rebuilt_from_lake_copy(folder, answer, tmp_path, capsys):
    main(f"partition-lake --lake {folder}/lake --target {tmp_path}/lake".split())
    path_args = f"--lake {tmp_path}/lake --store {tmp_path}/store"
    main(f"catch-up {path_args} --since 2025-12-01".split())
    assert capsys.readouterr().out == "2026-01-01\n"
    assert [row["table_name"] for row in answer(f"verify {path_args}")] == [
        "agg_ohlcv_1m",
        "agg_spread_1m",
    ]
    main(f"backfill {path_args} --since 2026-01-02".split())
    rebuilt, streamed = (
        answer(f"panel minute_overview --store {root}/store")
        for root in (tmp_path, folder)
    )
    assert rebuilt == streamed != []


def test_maintenance_lists_expired_partitions_without_deleting_files(
    folder, answer, capsys
):
    files_before = list_parquet_files(folder)
    main(f"compact --store {folder}/store --tables fact_trades".split())
    main(
        f"expire-store --store {folder}/store --tables fact_trades --now 2026-03-01".split()
    )
    main(f"obsolete --store {folder}/store".split())
    main(f"compact-lake --lake {folder}/lake".split())
    main(f"expire-lake --lake {folder}/lake --now 2026-01-20".split())
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines == [f"{folder}/store/fact_trades/date=2026-01-01"] * 2
    assert list_parquet_files(folder) == files_before
    assert [row["table_name"] for row in answer(f"usage {folder}/lake")] == [
        "klines",
        "quotes",
        "trades",
    ]


def test_live_views_and_final_bars_consume_same_topics(folder, answer, tmp_path):
    stream_args = f"--topics {folder}/topics --starting-offsets earliest --checkpoints {tmp_path}/checkpoints --once"
    main(f"follow top_of_book --store {tmp_path}/store {stream_args}".split())
    assert [
        row["spread"] for row in answer(f"view top_of_book --store {tmp_path}/store")
    ] == [0.5]
    main(f"final-bars --bars {tmp_path}/bars --lateness 30 {stream_args}".split())
    assert (tmp_path / "checkpoints" / "final_bars" / "commits" / "0").exists()


def test_sizes_cover_lake_and_store(folder, answer):
    report = {
        row["table_name"]: row
        for row in answer(f"sizes --lake {folder}/lake --store {folder}/store")
    }
    assert len(report) == 7 and report["lake_trades"]["row_count"] == 2


def test_stream_backfills_on_startup_and_retention_applies_to_later_reads(
    folder, answer, tmp_path
):
    store_arg = f"--store {tmp_path}/store"
    stream_args = f"--topics {folder}/topics --checkpoints {folder}/checkpoints"
    recovery_args = "--starting-offsets earliest --backfill-since 2026-01-01 --once"
    main(
        f"stream --lake {folder}/lake {store_arg} {stream_args} {recovery_args}".split()
    )
    main(f"retain {store_arg} --days 3".split())
    assert answer(f"panel total_trades {store_arg} --now 2026-01-04") == [{"trades": 2}]
    assert answer(f"panel total_trades {store_arg} --now 2026-01-05") == [{"trades": 0}]


def test_predefined_queries_run_by_name(folder, answer):
    kinds = [
        row["kind"] for row in answer(f"query route_feed --archive {folder}/archive")
    ]
    assert kinds == ["trade", "trade", "trade", "kline", "quote"]


def test_broker_options_and_session_settings_are_passed_to_kafka_reader(spark):
    # The broker address is a placeholder; no connection is made.
    command = "stream --brokers broker.example:9092 --trades-topic ticks --records-per-batch 7 --lake l --store s"
    args = build_parser().parse_args([*command.split(), "--checkpoints", "c"])
    with session_settings(spark, {"spark.tickframe.kafka.security.protocol": "SSL"}):
        reader_options = get_subscription(spark, args).reader_options(TRADES)
    expected = {
        "subscribe": "ticks",
        "maxOffsetsPerTrigger": "7",
        "kafka.security.protocol": "SSL",
    }
    assert expected.items() <= reader_options.items()


@pytest.mark.parametrize(
    "command",
    ["compact --store {0}/typo", "partition-lake --lake {0}/lake --target {0}//lake"],
)
def test_invalid_paths_are_rejected(folder, command):
    with pytest.raises(SystemExit, match="no store|into itself"):
        main(command.format(folder).split())


@pytest.mark.parametrize("bound", ["", "--since soon", "--since 2026-01-01"])
def test_backfill_requires_valid_start_time_and_existing_lake(spark, tmp_path, bound):
    with pytest.raises(SystemExit):
        main(
            f"backfill --lake {tmp_path}/missing --store {tmp_path}/store {bound}".split()
        )
    assert not (tmp_path / "store").exists()
