"""Utilities for directories, marker files and file streams on any file system configured in Spark."""

import re
from collections.abc import Iterable
from contextlib import AbstractContextManager, closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tickframe.schemas import Columns, to_ddl
from tickframe.session import session_settings

# Parquet pages have their own checksums. These write options stop Hadoop from creating a .crc sidecar for each
# local file; other file systems ignore them.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

BATCH_BYTES_SETTING = "spark.tickframe.stream.batch_bytes"
BATCH_BYTES = 2**30

# By default, Spark silently skips files over a week older than the newest, such as those from a restored recording.
_MAX_FILE_AGE = "1000000d"

# Spark launches a job to list more than 32 directories. That hides remote storage latency but is unnecessary locally.
_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"
}


def build_glob_pattern(names: Iterable[str]) -> str:
    """Build a glob pattern for one path segment that matches exactly the given names."""
    return (
        "{"
        + ",".join(
            re.sub(r"([\\{}\[\]*?,])", r"\\\1", name) for name in sorted(set(names))
        )
        + "}"
    )


class Location:
    """A path on HDFS, an object store or the local file system. Data files are accessed only through Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def hadoop(self) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )

    def qualified(self) -> str:
        """Return the normalized, fully qualified path, including its scheme."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def is_on_disk(self) -> bool:
        """Return whether this path is on a local or mounted file system rather than remote storage."""
        return self.qualified().startswith("file:")

    def quick_listing(self) -> AbstractContextManager:
        """Return a context manager that keeps partition discovery on the driver if this location is local."""
        return session_settings(
            self.spark, _DRIVER_LISTING_CONF if self.is_on_disk() else {}
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self.hadoop()
        return fs.exists(path)

    def matches_any(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches any file or directory."""
        fs, path = self.hadoop()
        return bool(fs.globStatus(path))

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        fs, path = self.hadoop()
        return fs.isFile(path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        # Fetch the listing from the JVM as a single string to avoid three Py4J calls per entry.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            entry.rpartition("/")[2] for entry in listing.split("\0") if entry
        )

    def touch(self) -> None:
        """Create an empty file if it does not exist. An empty marker file cannot be partially written."""
        fs, path = self.hadoop()
        fs.createNewFile(path)

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        fs, path = self._unchecked()
        if not fs.exists(path):
            return ""
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        fs, path = self._unchecked()
        with closing(fs.create(path)) as stream:
            stream.write(text.encode())

    def _unchecked(self) -> tuple:
        """Like ``hadoop``, but bypass local checksum files, which an interrupted write could leave out of sync."""
        fs, path = self.hadoop()
        return fs.getRawFileSystem() if self.is_on_disk() else fs, path


def create_file_stream_reader(spark: SparkSession, schema: Columns) -> DataStreamReader:
    """Create a stream reader that picks up every file added to a directory, regardless of modification time."""
    return spark.readStream.schema(to_ddl(schema)).option("maxFileAge", _MAX_FILE_AGE)


def stream_files(
    spark: SparkSession, path: str, schema: Columns, capped: bool = True
) -> DataFrame:
    """Return a streaming DataFrame over a single Parquet file or a directory that receives new files.

    If ``capped``, a backlog of any size is processed in micro-batches limited by ``spark.tickframe.stream.batch_bytes``.
    """
    reader = create_file_stream_reader(spark, schema)
    if capped:
        reader = reader.option(
            "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES))
        )
    if Location(spark, path).is_file():
        # Spark treats a plain path as a directory, so use a glob pattern that matches only this file.
        parent, slash, name = path.rpartition("/")
        path = parent + slash + "{" + name + "}"
    return reader.parquet(path)
