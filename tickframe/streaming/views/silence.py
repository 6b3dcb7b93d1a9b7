"""Alerts on symbols that have stopped trading."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import (
    DAY,
    SECOND,
    elapsed,
    floor_time,
    timestamp_literal,
    to_micros,
    micros_between,
)
from tickframe.operators.cleaning import parse_trades
from tickframe.operators.dedup import upsert
from tickframe.schemas import BAR_KEY, TRADES, TableSpec
from tickframe.session import cached, write_concurrently
from tickframe.streaming.runner import Batch
from tickframe.streaming.views.base import DATE_PARTITION_COLUMNS, LiveView

# Sentinel ``time`` for cross-day and ongoing gaps. It cannot collide with a daily key (midnight) and never expires.
_CROSS_DAY_SENTINEL = datetime(9999, 12, 31, 0, 1)

_HEARTBEAT_COLUMNS = {**BAR_KEY, "beat": "timestamp"}
_DAY_SPAN_COLUMNS = {**BAR_KEY, "first_beat": "timestamp", "last_beat": "timestamp"}


@dataclass(frozen=True)
class SilenceAlerts(LiveView):
    """One alert for each gap in a symbol's trades that exceeds ``longer_than``.

    An ongoing gap has a null ``silent_until`` and is measured up to the latest trade time across all symbols.

    Heartbeats (times at which a symbol traded) and intraday gaps are stored with ``time`` set to the start of their
    day. A batch reads and updates these rows for the symbols and days it contains, regardless of their age. Cross-day
    and ongoing gaps are derived from one row per symbol and day, which holds the first and last heartbeat.
    """

    longer_than: timedelta = 60 * SECOND

    kinds = (TRADES,)
    table = TableSpec(
        "silence_alerts",
        {
            **BAR_KEY,
            "silent_from": "timestamp",
            "silent_until": "timestamp",
            "silent_seconds": "double",
        },
        key=(*BAR_KEY, "silent_from"),
        partition_by=DATE_PARTITION_COLUMNS,
    )
    working_tables = (
        TableSpec(
            "silence_heartbeats",
            _HEARTBEAT_COLUMNS,
            key=tuple(_HEARTBEAT_COLUMNS),
            partition_by=DATE_PARTITION_COLUMNS,
        ),
        TableSpec(
            "silence_day_spans",
            _DAY_SPAN_COLUMNS,
            time=None,
            partition_by=DATE_PARTITION_COLUMNS,
        ),
    )

    def records(self, messages: DataFrame, kind: str) -> DataFrame:
        """Return the symbol and event time of each trade."""
        return parse_trades(super().records(messages, kind)).select(
            "symbol", "event_time"
        )

    def read(self) -> DataFrame:
        """Return the current alerts without the internal ``time`` column."""
        return super().read().drop("time")

    def update(self, batch: Batch) -> None:
        """Store the batch's heartbeats and insert, update or delete the affected alerts."""
        alerts_table, heartbeats_table, day_spans_table = map(
            self.store.table, (self.table, *self.working_tables)
        )
        new_heartbeats = self._heartbeats(batch.rows)
        affected_days = new_heartbeats.select(*BAR_KEY).distinct()
        with cached(
            new_heartbeats.union(
                heartbeats_table.read_minutes(affected_days)
            ).distinct()
        ) as (heartbeats, _):
            updated_spans = heartbeats.groupBy(*BAR_KEY).agg(
                F.min("beat").alias("first_beat"), F.max("beat").alias("last_beat")
            )
            all_spans = upsert(day_spans_table.read(), updated_spans, BAR_KEY)
            max_event_micros = all_spans.agg(F.max(F.unix_micros("last_beat"))).first()[
                0
            ]

            next_heartbeat = F.lead("beat").over(
                Window.partitionBy(*BAR_KEY).orderBy("beat")
            )
            intraday_gaps = heartbeats.withColumn("next_beat", next_heartbeat).dropna(
                subset="next_beat"
            )
            next_span_start = F.lead("first_beat").over(
                Window.partitionBy("symbol").orderBy("first_beat")
            )
            cross_day_gaps = all_spans.select(
                "symbol",
                timestamp_literal(_CROSS_DAY_SENTINEL).alias("time"),
                "last_beat",
                next_span_start,
            )
            alerts = self._long(
                intraday_gaps.union(cross_day_gaps),
                F.timestamp_micros(F.lit(max_event_micros)),
            )
            stored_alerts = alerts_table.read_minutes(
                affected_days.union(cross_day_gaps.select(*BAR_KEY))
            )
            writes = [
                partial(heartbeats_table.upsert, new_heartbeats),
                partial(day_spans_table.upsert, updated_spans),
                partial(
                    alerts_table.upsert,
                    alerts.subtract(stored_alerts),
                    replacing=stored_alerts.subtract(alerts),
                ),
            ]
            write_concurrently(self.store.spark, writes)

    def _heartbeats(self, trades: DataFrame) -> DataFrame:
        """Return the first and last trade time per symbol, day and ``longer_than`` bucket.

        A gap inside a bucket cannot exceed the threshold, so the trades in between can be dropped.
        """
        day_start = floor_time("event_time", DAY).alias("time")
        return (
            trades.groupBy(
                "symbol", day_start, floor_time("event_time", self.longer_than)
            )
            .agg(
                F.array_distinct(
                    F.array(F.min("event_time"), F.max("event_time"))
                ).alias("ends")
            )
            .select(*BAR_KEY, F.explode("ends").alias("beat"))
        )

    def _long(self, gaps: DataFrame, max_event_time: Column) -> DataFrame:
        """Return the gaps that exceed ``longer_than``, measuring ongoing gaps up to ``max_event_time``."""
        gap_end = F.coalesce("silent_until", max_event_time)
        return (
            gaps.toDF(*BAR_KEY, "silent_from", "silent_until")
            .filter(
                micros_between("silent_from", gap_end) > to_micros(self.longer_than)
            )
            .withColumn("silent_seconds", elapsed("silent_from", gap_end))
        )
