"""Reader for an archive: a directory of unpartitioned Parquet tables recorded at each pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.values import upper_case
from tickframe.operators.selection import (
    ALL_TIME,
    Period,
    Symbols,
    filter_by_symbols,
    collect_symbols_if_small,
)
from tickframe.schemas import (
    FACT_INSERT_SCHEMA,
    FRAME_SCHEMA,
    KINDS,
    MESSAGE_SCHEMA,
    RAW_SCHEMAS,
    conform_to_schema,
)
from tickframe.sources.files import stream_files
from tickframe.sources.flat_lake import FlatLake

FEED_TABLE = "feed_frames"
TOPIC_TABLE_BY_KIND = {kind: f"topic_{kind}" for kind in KINDS}
TABLE_SCHEMAS = {
    FEED_TABLE: FRAME_SCHEMA,
    **dict.fromkeys(TOPIC_TABLE_BY_KIND.values(), MESSAGE_SCHEMA),
    **{f"lake_{kind}": RAW_SCHEMAS[kind] for kind in KINDS},
    "stored_trades": FACT_INSERT_SCHEMA,
    "watchlist": {"symbol": "string"},
}


class Archive(FlatLake):
    """Reads ``<name>.parquet`` tables from a directory, raising an error if a table or required column is missing."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        super().__init__(spark, {kind: self.path_of(f"lake_{kind}") for kind in KINDS})

    def path_of(self, name: str) -> str:
        """Return the path of a table, which may be a single file or a directory."""
        return f"{self.path}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a full table and conform it to its schema in ``TABLE_SCHEMAS``."""
        return conform_to_schema(
            self.spark.read.parquet(self.path_of(name)), TABLE_SCHEMAS[name]
        )

    def frames(self) -> DataFrame:
        """Read the raw socket frames as received."""
        return self.table(FEED_TABLE)

    def messages(self, kind: str) -> DataFrame:
        """Read a topic's messages as stored by the broker."""
        return self.table(TOPIC_TABLE_BY_KIND[kind])

    def subscribe(self, spark: SparkSession, kind: str) -> DataFrame:
        """Stream a topic's messages directly from the archive, with no ordering guarantee."""
        validated_schema = dict(self.messages(kind).dtypes)
        return stream_files(
            spark, self.path_of(TOPIC_TABLE_BY_KIND[kind]), validated_schema
        )

    def fact_inserts(
        self, period: Period = ALL_TIME, symbols: Symbols = None
    ) -> DataFrame:
        """Read the unmerged fact table inserts for the given period and symbols."""
        return filter_by_symbols(self.table("stored_trades"), symbols).filter(
            period.covers("event_time")
        )

    def watchlist(self) -> DataFrame:
        """Read the configured symbols without normalizing them."""
        return self.table("watchlist")

    def watched_symbols(self) -> Symbols:
        """Return the configured symbols, uppercased to match the exchange's format."""
        return collect_symbols_if_small(
            self.watchlist().select(upper_case("symbol").alias("symbol"))
        )
