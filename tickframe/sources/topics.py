"""Kafka and file-based backends for the three topics between ingestion and the streaming job."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickframe.schemas import (
    KINDS,
    KLINES,
    MESSAGE_SCHEMA,
    QUOTES,
    TRADES,
    conform_to_schema,
    to_ddl,
    create_empty_df,
)
from tickframe.sources.files import (
    NO_CHECKSUM_OPTIONS,
    Location,
    create_file_stream_reader,
)

TOPIC_NAMES = {TRADES: "trades", KLINES: "klines", QUOTES: "bookticker"}
RECORDS_PER_BATCH = 15_000

_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_time",
}

# Returns the message stream for one kind, or for all kinds if None. The ``source`` column holds each message's kind.
MessageStreamFactory = Callable[[str | None], DataFrame]


class TopicSource(Protocol):
    """A message source that streaming jobs can subscribe to."""

    def subscribe(self, spark: SparkSession, kind: str) -> DataFrame:
        """Return the message stream for ``kind``."""


def _map_source_to_topic(topic_names: Mapping[str, str]) -> Column:
    return F.create_map(
        *(F.lit(text) for pair in topic_names.items() for text in pair)
    )[F.col("source")]


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return conform_to_schema(
        kafka_df.withColumnsRenamed(_KAFKA_COLUMNS), MESSAGE_SCHEMA
    )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires Spark's ``spark-sql-kafka-0-10`` package.

    By default, the first run starts at the ``latest`` offset, and offsets the broker no longer retains are skipped.
    ``client_options``, such as ``kafka.security.protocol``, are passed through to the connector.
    """

    servers: str
    names: Mapping[str, str] = field(default_factory=TOPIC_NAMES.copy)
    records_per_batch: int | None = RECORDS_PER_BATCH
    starting_offsets: str = "latest"
    fail_on_lost_offsets: bool = False
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, kind: str) -> dict[str, str]:
        """Return the Kafka source options for one topic."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.records_per_batch)}
            if self.records_per_batch
            else {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.names[kind],
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_lost_offsets).lower(),
            **rate_limit,
            **self.client_options,
        }

    def subscribe(self, spark: SparkSession, kind: str) -> DataFrame:
        """Return the message stream for ``kind``. A partition skewed by a hot symbol is split across tasks."""
        options = {
            "minPartitions": spark.sparkContext.defaultParallelism,
            **self.reader_options(kind),
        }
        return from_kafka_rows(spark.readStream.load(format="kafka", **options))

    def to_kafka_rows(self, messages_df: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema. Partitioning by key keeps each symbol in one partition."""
        return messages_df.select(
            _map_source_to_topic(self.names).alias("topic"),
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
        )

    def publishers(
        self, stream_factory: MessageStreamFactory
    ) -> dict[str, DataStreamWriter]:
        """Return a single writer for all topics. Spark's Kafka sink provides at-least-once delivery."""
        options = {"kafka.bootstrap.servers": self.servers, **self.client_options}
        return {
            "publish": self.to_kafka_rows(stream_factory(None))
            .writeStream.format("kafka")
            .options(**options)
        }


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet directories (``<name>/msg_partition=<n>``), for use without a broker.

    The commit log of Spark's file sink gives subscribers exactly-once delivery. Batch size is limited by file count,
    so the publisher and subscriber must use the same ``records_per_file``. Subscribing to a topic with a missing
    file fails unless ``skip_lost_files`` is set.
    """

    path: str
    names: Mapping[str, str] = field(default_factory=TOPIC_NAMES.copy)
    records_per_batch: int | None = RECORDS_PER_BATCH
    records_per_file: int = 1_000
    partitions: int = 3
    skip_lost_files: bool = False
    skip_through: Mapping[tuple[str, int], int] = field(default_factory=dict)

    def _folder(self, kind: str) -> str:
        return f"{self.path}/{self.names[kind]}"

    def publishers(
        self, stream_factory: MessageStreamFactory
    ) -> dict[str, DataStreamWriter]:
        """Return one writer per topic. Messages without a ``msg_partition`` column are hash-partitioned by key."""

        def build_writer(kind: str) -> DataStreamWriter:
            df = stream_factory(kind).withColumn("topic", F.lit(self.names[kind]))
            if "msg_partition" not in df.columns:
                df = df.withColumn(
                    "msg_partition", F.pmod(F.hash("msg_key"), F.lit(self.partitions))
                )
            options = {
                "path": self._folder(kind),
                "maxRecordsPerFile": self.records_per_file,
                **NO_CHECKSUM_OPTIONS,
            }
            return (
                conform_to_schema(df, MESSAGE_SCHEMA)
                .writeStream.format("parquet")
                .partitionBy("msg_partition")
                .options(**options)
            )

        return {f"publish_{kind}": build_writer(kind) for kind in KINDS}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return reduce(
            DataFrame.unionByName, (self._published(spark, kind) for kind in KINDS)
        )

    def _published(self, spark: SparkSession, kind: str) -> DataFrame:
        if not Location(spark, topic_dir := self._folder(kind)).exists():
            return create_empty_df(spark, MESSAGE_SCHEMA)
        return (
            spark.read.schema(to_ddl(MESSAGE_SCHEMA))
            .option("ignoreMissingFiles", self.skip_lost_files)
            .parquet(topic_dir)
        )

    def from_latest(self, spark: SparkSession, checkpoint_dir: str) -> "FolderTopics":
        """Return a copy that skips messages published before the first call. Offsets persist in ``checkpoint_dir``."""
        offsets_dir = Location(spark, checkpoint_dir) / "starting_offsets"
        if not (offsets_dir / "_SAVED").exists():
            end_offsets = (
                self.read(spark)
                .groupBy("topic", "msg_partition")
                .agg(F.max("msg_offset").alias("end"))
            )
            end_offsets.write.mode("append").parquet(offsets_dir.path)
            (offsets_dir / "_SAVED").touch()
        end_offsets = spark.read.parquet(offsets_dir.path).collect()
        return replace(
            self,
            skip_through={
                (row.topic, row.msg_partition): row.end for row in sorted(end_offsets)
            },
        )

    def subscribe(self, spark: SparkSession, kind: str) -> DataFrame:
        """Return the message stream for ``kind``."""
        if not self.skip_lost_files:
            # Streaming reads silently skip missing committed files, so fail fast with a footer-only batch read.
            self._published(spark, kind).select().write.save(
                format="noop", mode="append"
            )
        (Location(spark, self._folder(kind)) / "_TOPIC").touch()
        reader = create_file_stream_reader(spark, MESSAGE_SCHEMA).option(
            "ignoreMissingFiles", self.skip_lost_files
        )
        if self.records_per_batch:
            reader = reader.option(
                "maxFilesPerTrigger",
                max(1, self.records_per_batch // self.records_per_file),
            )
        messages_df = reader.parquet(self._folder(kind))
        for (topic, partition), offset in self.skip_through.items():
            if topic == self.names[kind]:
                messages_df = messages_df.filter(
                    (F.col("msg_partition") != partition)
                    | (F.col("msg_offset") > offset)
                )
        return messages_df
