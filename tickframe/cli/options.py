"""Shared CLI options and helpers that build objects from the parsed arguments."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.times import utc
from tickframe.operators.selection import Period
from tickframe.schemas import KINDS
from tickframe.sources.archive import Archive
from tickframe.sources.flat_lake import FlatLake
from tickframe.sources.jdbc import SETTINGS_PREFIX, Database
from tickframe.sources.lake import Lake, RawSource
from tickframe.sources.tables import Store
from tickframe.sources.topics import (
    RECORDS_PER_BATCH,
    TOPIC_NAMES,
    FolderTopics,
    KafkaTopics,
    TopicSource,
)
from tickframe.streaming.runner import StreamSettings

Option = Callable[[ArgumentParser], object]


class Command(NamedTuple):
    """A CLI subcommand. The docstring of ``run`` is used as its help text."""

    name: str
    run: Callable[[SparkSession, Namespace], None]
    options: Sequence[Option]


def option(flag: str, help_text: str, **kwargs: object) -> Option:
    """Define a CLI argument, forwarding ``kwargs`` to ``ArgumentParser.add_argument``."""
    full_help = (
        f"{help_text} (default: %(default)s)" if kwargs.get("default") else help_text
    )
    return lambda parser: parser.add_argument(flag, help=full_help, **kwargs)


def one_of(*options: Option) -> Option:
    """Define a required group of mutually exclusive options."""

    def add_group(parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=True)
        for add_option in options:
            add_option(group)

    return add_group


def positive(text: str) -> int:
    """Parse a positive integer argument."""
    if int(text) < 1:
        raise ArgumentTypeError(f"{text} is not above zero")
    return int(text)


STORE = option("--store", "folder of the serving tables", required=True)
LAKE = option("--lake", "folder of the raw lake", required=True)
RAW_SOURCE = one_of(
    option("--lake", "folder of a partitioned raw lake"),
    option(
        "--flat-lake",
        f"folder of an unpartitioned one, holding {', '.join(TOPIC_NAMES.values())}",
    ),
    option("--archive", "folder of an archive"),
)
SINCE = option(
    "--since", "first time that counts; UTC unless it names a zone", type=utc
)
UNTIL = option("--until", "last time that counts", type=utc)
NOW = option(
    "--now", "the time to take for the present, instead of the clock's", type=utc
)
SYMBOLS = option(
    "--symbols",
    "comma-separated symbols; all if left out",
    type=lambda text: text.split(","),
)
TO_DATABASE = option(
    "--database",
    f"also write to the database named by {SETTINGS_PREFIX}*",
    action="store_true",
)

TOPICS = (
    one_of(
        option("--brokers", "Kafka bootstrap servers"),
        option("--topics", "folder that stands in for a broker"),
    ),
    *(
        option(
            f"--{kind}-topic", f"name of the topic of {kind}", default=TOPIC_NAMES[kind]
        )
        for kind in KINDS
    ),
)
SUBSCRIPTION = (
    *TOPICS,
    option(
        "--starting-offsets",
        "where a first run starts",
        choices=("latest", "earliest"),
        default="latest",
    ),
    option(
        "--records-per-batch",
        "most records per batch and topic",
        type=positive,
        default=RECORDS_PER_BATCH,
    ),
    option(
        "--fail-on-loss",
        "stop if messages were discarded before they were read",
        action="store_true",
    ),
)
STREAMING = (
    option("--checkpoints", "folder of the streams' checkpoints", required=True),
    option("--trigger", "time between batches", default=StreamSettings.trigger),
    option(
        "--compact-every",
        "batches between compactions",
        type=positive,
        default=StreamSettings.compact_every,
    ),
    option(
        "--once", "work off the input that is there, then stop", action="store_true"
    ),
)
RESULT = (
    option(
        "--output",
        "new folder to write the whole result to, instead of printing its first rows",
    ),
    option(
        "--format",
        "file format of --output",
        choices=("parquet", "csv", "json"),
        default="parquet",
    ),
    option("--rows", "number of rows to print", type=positive, default=40),
)


def get_period(args: Namespace) -> Period:
    """Return the period bounded by the ``SINCE`` and ``UNTIL`` options."""
    return Period(args.since, args.until)


def get_now(args: Namespace) -> datetime:
    """Return the value of the ``NOW`` option, defaulting to the current UTC time."""
    return args.now or datetime.now(UTC)


def get_raw_source(spark: SparkSession, args: Namespace) -> RawSource:
    """Return the ``RAW_SOURCE`` lake or archive. A mistyped path is rejected rather than read as an empty lake."""
    if args.archive:
        return Archive(spark, args.archive)
    if args.flat_lake:
        return FlatLake(
            spark,
            {kind: f"{args.flat_lake}/{name}" for kind, name in TOPIC_NAMES.items()},
        )
    return get_existing_lake(spark, args)


def get_existing_lake(spark: SparkSession, args: Namespace) -> Lake:
    """Return the lake at ``LAKE``. Exit if it is missing, so a mistyped path is not read as an empty lake."""
    lake = Lake(spark, args.lake)
    if not lake.root.exists():
        raise SystemExit(f"there is no lake at {args.lake}")
    return lake


def get_existing_store(spark: SparkSession, args: Namespace) -> Store:
    """Return the store at ``STORE``. Exit if it is missing, so a mistyped path is not read as an empty store."""
    store = Store(spark, args.store, getattr(args, "now", None))
    if not store.root.exists():
        raise SystemExit(f"there is no store at {args.store}")
    return store


def get_database(spark: SparkSession) -> Database:
    """Return the database from the session config, which keeps the password off the command line."""
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit(f"set {SETTINGS_PREFIX}url to name the database")
    return database


def get_topics(spark: SparkSession, args: Namespace) -> KafkaTopics | FolderTopics:
    """Return the topics set by ``TOPICS``, forwarding ``spark.tickframe.kafka.*`` settings to the Kafka client."""
    topic_names = {kind: getattr(args, f"{kind}_topic") for kind in KINDS}
    if args.topics:
        return FolderTopics(args.topics, topic_names)
    client_options = {
        key.removeprefix("spark.tickframe."): value
        for key, value in spark.conf.getAll.items()
        if key.startswith("spark.tickframe.kafka.")
    }
    return KafkaTopics(args.brokers, topic_names, client_options=client_options)


def get_subscription(spark: SparkSession, args: Namespace) -> TopicSource:
    """Return the topic source set by ``SUBSCRIPTION``, with the starting offsets for a first run."""
    topics = replace(get_topics(spark, args), records_per_batch=args.records_per_batch)
    if args.brokers:
        return replace(
            topics,
            starting_offsets=args.starting_offsets,
            fail_on_lost_offsets=args.fail_on_loss,
        )
    topics = replace(topics, skip_lost_files=not args.fail_on_loss)
    return (
        topics.from_latest(spark, args.checkpoints)
        if args.starting_offsets == "latest"
        else topics
    )


def get_stream_settings(args: Namespace) -> StreamSettings:
    """Build stream settings from the ``STREAMING`` options."""
    return StreamSettings(
        args.checkpoints, None if args.once else args.trigger, args.compact_every
    )


def output_result(df: DataFrame, args: Namespace) -> None:
    """Write or print a DataFrame according to the ``RESULT`` options. An existing folder is never overwritten."""
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        df.show(args.rows, truncate=False)
