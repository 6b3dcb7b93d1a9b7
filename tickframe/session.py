"""Spark session, configuration and caching utilities."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CLEAN_CHECKPOINTS = "spark.cleaner.referenceTracking.cleanCheckpoints"

TASK_ROWS_SETTING = "spark.tickframe.task_rows"
TASK_ROWS = 1_000_000

SESSION_DEFAULTS = {
    CLEAN_CHECKPOINTS: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression would consume much of a ten-second trigger interval.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Three streams generate more classes than the default codegen cache holds, forcing recompilation in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# For tests and experiments on a single machine with many small files.
LOCAL_MODE_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    # Opening a local file is cheap, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}

WRITER_SETTINGS = {
    # Spark's default timestamp encoding (INT96) has no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Per-file overhead dominates when writing many small partitions, so spread even small writes across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}

# Let AQE coalesce cached shuffle output; otherwise Spark keeps every shuffle partition, however small.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the master and resources from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


# Per session and config key: the original value (keyed by None), followed by the override of each active context.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_conf_overrides_lock = Lock()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings.

    Contexts may overlap across threads: the original value is restored only when the last one exits.
    """
    token = object()
    try:
        with _conf_overrides_lock:
            for key, value in settings.items():
                _conf_overrides.setdefault(
                    (spark, key), {None: spark.conf.get(key, None)}
                )[token] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _conf_overrides_lock:
            for key in (
                key
                for key in settings
                if token in _conf_overrides.get((spark, key), ())
            ):
                del _conf_overrides[spark, key][token]
                active_token, value = next(
                    reversed(_conf_overrides[spark, key].items())
                )
                if active_token is None:
                    del _conf_overrides[spark, key]
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def estimate_task_count(*dfs: DataFrame) -> int:
    """Return the task count needed to keep these DataFrames within the per-task row limit, at least one per core."""
    spark = dfs[0].sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    return max(
        spark.sparkContext.defaultParallelism,
        sum(df.count() for df in dfs) // rows_per_task + 1,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Persist a DataFrame for the duration of the context and yield it with its row count.

    The count materializes the cache before concurrent readers can race to populate it. Lineage is preserved, so
    partitions on a lost executor can be recomputed.
    """
    rows.persist()
    try:
        yield rows, rows.count()
    finally:
        rows.unpersist()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist a DataFrame for sequential readers. Unlike ``cached``, skip the count that materializes it."""
    with session_settings(rows.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_concurrently(
    spark: SparkSession, writes: Sequence[Callable[[], object]]
) -> list:
    """Run independent writes concurrently; wait for all, then return their results or raise the first failure."""
    with session_settings(spark, WRITER_SETTINGS), ThreadPoolExecutor(
        len(writes)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]
