"""Scratch space on storage shared by all executors."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickframe.session import CLEAN_CHECKPOINTS, session_settings
from tickframe.sources.files import NO_CHECKSUM_OPTIONS, Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@cache
def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tickframe-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{Path(temp_dir).as_posix()}"


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return _get_process_temp_dir()


class Workspace:
    """A new, uniquely named folder, by default under ``spark.checkpoint.dir``.

    Only in local mode may that setting be missing; a temporary folder then stands in. Everything in a workspace
    was written by this run, which makes it the only place where the library deletes. Like Spark's own
    checkpoints, workspaces outlive the application unless it has asked for checkpoints to be cleaned.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.root = (
            Location(spark, parent or _get_shared_dir(spark))
            / f"tickframe-{uuid.uuid4().hex}"
        )
        if parent is None and spark.conf.get(CLEAN_CHECKPOINTS, "false") == "true":
            fs, root = self.root.hadoop()
            fs.mkdirs(root)
            fs.deleteOnExit(root)

    def folder(self, name: str) -> str:
        """Return the path of a workspace subdirectory."""
        return (self.root / name).path

    def pin(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and read it back, so it is computed once and survives executor loss."""
        path = self.folder(f"pinned-{uuid.uuid4().hex}")
        df.write.options(**NO_CHECKSUM_OPTIONS).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def settle(self, df: DataFrame) -> DataFrame:
        """Like ``pin``, but clean up shuffle files immediately instead of waiting for garbage collection."""
        with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return self.pin(df)

    def remove(self, paths: Iterable[str]) -> None:
        """Delete directories inside this workspace. Raise ``ValueError`` for any other path."""
        for path in paths:
            relative_path = path.removeprefix(f"{self.root.path}/")
            if relative_path == path or ".." in relative_path.split("/"):
                raise ValueError(f"{path} was not made by this run")
            fs, target = (self.root / relative_path).hadoop()
            fs.delete(target, True)

    def discard(self) -> None:
        """Delete the workspace. Call only after all reads from it have finished."""
        fs, root = self.root.hadoop()
        fs.delete(root, True)
