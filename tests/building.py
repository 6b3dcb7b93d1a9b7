"""Helpers for building small test tables. All market data in the tests is synthetic."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickframe.schemas import KINDS, MESSAGE_SCHEMA, Columns
from tickframe.sources.archive import TABLE_SCHEMAS
from tickframe.sources.files import stream_files

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

Row = Mapping | Sequence


def utc_time(time_of_day: str, day: int = 1) -> datetime:
    """Return a naive UTC datetime for the given time and day in January 2026."""
    return datetime.fromisoformat(f"2026-01-{day:02} {time_of_day}")


def arrow_table(columns: Columns, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table from rows given as mappings or as sequences in column order."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES.get(dtype) or pa.type_for_alias(dtype)
            for column, dtype in columns.items()
        }
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def create_dataframe(
    spark: SparkSession, columns: Columns, rows: Iterable[Row]
) -> DataFrame:
    """Build a DataFrame from rows given as mappings or as sequences in column order."""
    return spark.createDataFrame(arrow_table(columns, rows))


def write_archive(folder: Path, **tables: list[Row]) -> str:
    """Write the given tables to a Parquet archive and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
    return str(folder)


def list_parquet_files(folder: Path) -> set[str]:
    """Return the relative paths of all Parquet files under a folder."""
    return {str(path.relative_to(folder)) for path in folder.rglob("*.parquet")}


def trade(
    trade_id: object, time: datetime, price=10.0, quantity=1.0, side="BUY", symbol="AAA"
) -> dict:
    """Build a trade record in the format shared by the lake and the topic."""
    values = {"symbol": symbol, "side": side, "price": price, "quantity": quantity}
    return {"event_time": f"{time:%F %T.%f}", "trade_id": str(trade_id), **values}


def candle(
    time: datetime, close=10.0, is_closed=True, interval="1m", symbol="AAA"
) -> dict:
    """Build a candle record with equal OHLC prices, using the field names of both the lake and the topic."""
    prices = {
        f"{name}{suffix}": close
        for name in ("open", "high", "low", "close")
        for suffix in ("", "_price")
    }
    return {
        "event_time": f"{time:%F %T.%f}",
        "symbol": symbol,
        "interval": interval,
        "kline_interval": interval,
        "open_time": f"{time:%F %T}",
        "volume": 1.0,
        "trade_count": 1,
        "is_closed": is_closed,
        **prices,
    }


def quote(update_id: object, time: datetime, bid=10.0, ask=11.0, symbol="AAA") -> dict:
    """Build a quote record in the format shared by the lake and the topic."""
    values = {"bid_price": bid, "bid_qty": 1.0, "ask_price": ask, "ask_qty": 1.0}
    return {"symbol": symbol, "update_id": str(update_id), "event_time": time, **values}


class FakeTopics:
    """File-backed fake topics for tests. Messages sent between two runs of a job form one batch."""

    def __init__(self, folder: Path):
        self._folder = folder
        self._sent: Counter[str] = Counter()
        for kind in KINDS:
            (folder / kind).mkdir(parents=True)

    def send(
        self,
        kind: str,
        *records: dict | bytes | None,
        arrival: datetime | None = None,
        first_offset: int = 0,
    ) -> None:
        """Publish records or raw message values. ``arrival`` defaults to each record's event time."""
        rows = []
        for offset, record in enumerate(
            records, start=first_offset or self._sent[kind] + 1
        ):
            is_dict = isinstance(record, dict)
            value = json.dumps(record, default=str).encode() if is_dict else record
            time = arrival or (
                datetime.fromisoformat(str(record["event_time"]))
                if is_dict
                else utc_time("00:00")
            )
            rows.append((None, value, kind, 0, offset, time))
        self._sent[kind] += len(records)
        file_index = len(list_parquet_files(self._folder / kind))
        pq.write_table(
            arrow_table(MESSAGE_SCHEMA, rows),
            self._folder / kind / f"{file_index}.parquet",
        )

    def subscribe(self, spark: SparkSession, kind: str) -> DataFrame:
        """Return a streaming DataFrame of messages of the given kind."""
        return stream_files(spark, str(self._folder / kind), MESSAGE_SCHEMA)
