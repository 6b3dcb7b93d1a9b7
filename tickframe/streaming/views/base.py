"""Base class and shared helpers for live views."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.cleaning import parse_quotes
from tickframe.operators.messages import get_valid_messages, validate_messages
from tickframe.schemas import TableSpec
from tickframe.sources.tables import Store
from tickframe.sources.topics import TopicSource
from tickframe.streaming.runner import Batch, StreamSettings, fan_out, run_streams

# Views are read across all symbols, so partition by date only to avoid writing one file per symbol in each batch.
DATE_PARTITION_COLUMNS = ("date",)


@dataclass(frozen=True)
class LiveView(ABC):
    """A view materialized in ``table`` by one streaming query, with intermediate state in ``working_tables``."""

    store: Store

    kinds: ClassVar[tuple[str, ...]]
    table: ClassVar[TableSpec]
    working_tables: ClassVar[tuple[TableSpec, ...]] = ()

    @abstractmethod
    def update(self, batch: Batch) -> None:
        """Apply a micro-batch to the table. Implementations must be idempotent."""

    def records(self, messages_df: DataFrame, kind: str) -> DataFrame:
        """Return the view's input rows: by default, the valid messages as lake records."""
        return get_valid_messages(validate_messages(messages_df, kind))

    def run(self, topics: TopicSource, settings: StreamSettings) -> None:
        """Run the view's streaming query over the union of its topics, with each row's kind in ``source``."""
        spark = self.store.spark
        streams = (
            self.records(topics.subscribe(spark, kind), kind).withColumn(
                "source", F.lit(kind)
            )
            for kind in self.kinds
        )
        stream_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            streams,
        )
        tables = [self.store.table(spec) for spec in (self.table, *self.working_tables)]
        run_streams(
            spark,
            {self.table.name: fan_out(stream_df, [self.update], settings, tables)},
            settings,
        )

    def read(self) -> DataFrame:
        """Read the current contents of the view."""
        return self.store.read(self.table)


def filter_two_sided_quotes(records_df: DataFrame) -> DataFrame:
    """Return parsed quotes that have both bid and ask prices, using the broker timestamp as ``quote_time``."""
    quotes_df = parse_quotes(records_df).dropna(subset=["bid_price", "ask_price"])
    return quotes_df.withColumn("quote_time", F.col("msg_time"))
