"""Market-tick ingestion, storage and analytics on Apache Spark."""

from tickframe.dashboard import Dashboard
from tickframe.operators.selection import Period
from tickframe.sources.archive import Archive
from tickframe.sources.flat_lake import FlatLake
from tickframe.sources.jdbc import Database
from tickframe.sources.lake import Lake
from tickframe.sources.serving import LakeViews
from tickframe.sources.tables import Store
from tickframe.sources.topics import FolderTopics, KafkaTopics
from tickframe.streaming.ingest import run_ingestion
from tickframe.streaming.market import MarketJob
from tickframe.streaming.runner import StreamSettings

__version__ = "0.2.0"

__all__ = [
    "Archive",
    "Dashboard",
    "Database",
    "FlatLake",
    "FolderTopics",
    "KafkaTopics",
    "Lake",
    "LakeViews",
    "MarketJob",
    "Period",
    "Store",
    "StreamSettings",
    "run_ingestion",
]
