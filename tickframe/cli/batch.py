"""Subcommands that rebuild, export and maintain the lake and the store."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tickframe.cli import options
from tickframe.cli.options import (
    Command,
    get_existing_store,
    option,
    get_period,
    positive,
    get_raw_source,
)
from tickframe.functions.times import utc
from tickframe.jobs import maintenance
from tickframe.jobs.backfill import Backfill, DailyCatchUp
from tickframe.jobs.export import export_tables
from tickframe.schemas import SERVING_TABLES, SPREAD_PARTS
from tickframe.sources.lake import TARGET_FILE_BYTES, Lake
from tickframe.sources.tables import KeyedTable, Store
from tickframe.streaming.recorded import TRADE_INDEX
from tickframe.streaming.views import VIEWS

_VIEW_TABLES = [
    spec for view in VIEWS.values() for spec in (view.table, *view.working_tables)
]
_TABLES = {
    spec.name: spec
    for spec in (*SERVING_TABLES, SPREAD_PARTS, TRADE_INDEX, *_VIEW_TABLES)
}
_SERVING_TABLE_NAMES = [spec.name for spec in SERVING_TABLES]
_TABLES_OPTION = option(
    "--tables",
    "all in the store if left out",
    nargs="+",
    choices=_TABLES,
    metavar="TABLE",
)
_DAYS_OPTION = option(
    "--days", "days to keep", type=positive, default=maintenance.RETENTION_DAYS
)
_RETENTION_OPTIONS = (options.NOW, _DAYS_OPTION)
_FILE_BYTES_OPTION = option(
    "--file-bytes",
    "size to aim at for a merged file",
    type=positive,
    default=TARGET_FILE_BYTES,
)


def _get_selected_tables(spark: SparkSession, given: Namespace) -> list[KeyedTable]:
    store = get_existing_store(spark, given)
    return [
        store.table(_TABLES[name])
        for name in given.tables or store.root.children()
        if name in _TABLES
    ]


def backfill(spark: SparkSession, given: Namespace) -> None:
    """Rebuild the four serving tables from the raw lake."""
    database = options.get_database(spark) if given.database else None
    job = Backfill(get_raw_source(spark, given), Store(spark, given.store), database)
    job.run(given.since, given.until, given.bound_all)


def catch_up(spark: SparkSession, given: Namespace) -> None:
    """Backfill trades one day at a time, resuming from the last run, and print the completed days."""
    job = DailyCatchUp(
        Backfill(get_raw_source(spark, given), Store(spark, given.store))
    )
    if given.since:
        job.begin(given.since)
    for day in job.run(given.max_days):
        print(day)


def export(spark: SparkSession, given: Namespace) -> None:
    """Append serving tables to the database that the spark.tickframe.jdbc.* settings name."""
    periods = dict.fromkeys(given.tables, get_period(given))
    export_tables(
        get_existing_store(spark, given), options.get_database(spark), periods
    )


def verify(spark: SparkSession, given: Namespace) -> None:
    """Reconcile the store against the lake and list the tables, symbols and days with missing or mismatched data."""
    report = maintenance.verify_store(
        Store(spark, given.store), get_raw_source(spark, given), get_period(given)
    )
    options.output_result(
        report.filter("needs_backfill").orderBy("day", "table_name", "symbol"), given
    )


def partition_lake(spark: SparkSession, given: Namespace) -> None:
    """Copy a raw lake into a new one with few files per date and symbol."""
    source = get_raw_source(spark, given)
    target = Lake(spark, given.target)
    if isinstance(source, Lake) and source.root.qualified() == target.root.qualified():
        raise SystemExit("a lake copied into itself would hold every record twice")
    maintenance.partition_lake(source, target, get_period(given))


def compact(spark: SparkSession, given: Namespace) -> None:
    """Compact a store's tables to drop superseded rows, and print the obsolete folders for deletion."""
    for table in _get_selected_tables(spark, given):
        table.compact(get_period(given))
        for folder in table.obsolete():
            print(folder)


def compact_lake(spark: SparkSession, given: Namespace) -> None:
    """Compact the lake's micro-batch files for days before today, and print the obsolete folders for deletion."""
    for folder in maintenance.compact_lake(
        Lake(spark, given.lake), options.get_now(given), given.file_bytes
    ):
        print(folder)


def obsolete(spark: SparkSession, given: Namespace) -> None:
    """Print a store's obsolete folders for deletion. Read-only, so it is safe while streams are running."""
    for table in _get_selected_tables(spark, given):
        for folder in table.obsolete():
            print(folder)


def retain(spark: SparkSession, given: Namespace) -> None:
    """Set a rolling retention policy on a store's tables, applied to every subsequent read."""
    for table in _get_selected_tables(spark, given):
        if given.tables or table.spec.can_expire:
            table.retain(given.days)


def expire_store(spark: SparkSession, given: Namespace) -> None:
    """Remove expired rows from a store's tables, and print the obsolete folders for deletion."""
    for table in _get_selected_tables(spark, given):
        for folder in maintenance.expire_table(
            table, options.get_now(given), given.days
        ):
            print(folder)


def expire_lake(spark: SparkSession, given: Namespace) -> None:
    """Print the lake's expired date partition folders for deletion."""
    for folder in maintenance.expire_lake(
        Lake(spark, given.lake), options.get_now(given), given.days
    ):
        print(folder)


def usage(spark: SparkSession, given: Namespace) -> None:
    """Report file and byte counts per table and day for a lake or a store."""
    options.output_result(
        maintenance.storage_usage(spark, given.folder).orderBy("table_name", "day"),
        given,
    )


def sizes(spark: SparkSession, given: Namespace) -> None:
    """Report row, file and byte counts per day for the lake and serving tables."""
    report = maintenance.size_report(
        options.get_existing_lake(spark, given), get_existing_store(spark, given)
    )
    options.output_result(report.orderBy("table_name", "day"), given)


COMMANDS = (
    Command(
        "backfill",
        backfill,
        [
            options.RAW_SOURCE,
            options.STORE,
            option(
                "--since", "time from which trades are rebuilt", type=utc, required=True
            ),
            options.UNTIL,
            option(
                "--bound-all",
                "apply the bounds to candles and quotes too",
                action="store_true",
            ),
            options.TO_DATABASE,
        ],
    ),
    Command(
        "catch-up",
        catch_up,
        [
            options.RAW_SOURCE,
            options.STORE,
            option(
                "--since", "where the first run starts; later runs ignore it", type=utc
            ),
            option("--max-days", "stop after this many days", type=positive),
        ],
    ),
    Command(
        "export",
        export,
        [
            options.STORE,
            option(
                "--tables",
                "the tables to export",
                nargs="+",
                choices=_SERVING_TABLE_NAMES,
                default=_SERVING_TABLE_NAMES,
                metavar="TABLE",
            ),
            options.SINCE,
            options.UNTIL,
        ],
    ),
    Command(
        "verify",
        verify,
        [
            options.RAW_SOURCE,
            options.STORE,
            options.SINCE,
            options.UNTIL,
            *options.RESULT,
        ],
    ),
    Command(
        "partition-lake",
        partition_lake,
        [
            options.RAW_SOURCE,
            option("--target", "the new lake", required=True),
            options.SINCE,
            options.UNTIL,
        ],
    ),
    Command(
        "compact",
        compact,
        [options.STORE, _TABLES_OPTION, options.SINCE, options.UNTIL],
    ),
    Command(
        "compact-lake", compact_lake, [options.LAKE, options.NOW, _FILE_BYTES_OPTION]
    ),
    Command("obsolete", obsolete, [options.STORE, _TABLES_OPTION]),
    Command("retain", retain, [options.STORE, _TABLES_OPTION, _DAYS_OPTION]),
    Command(
        "expire-store",
        expire_store,
        [options.STORE, _TABLES_OPTION, *_RETENTION_OPTIONS],
    ),
    Command("expire-lake", expire_lake, [options.LAKE, *_RETENTION_OPTIONS]),
    Command("sizes", sizes, [options.LAKE, options.STORE, *options.RESULT]),
    Command("usage", usage, [option("folder", "a lake or a store"), *options.RESULT]),
)
