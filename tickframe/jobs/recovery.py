"""Outage recovery: backfill a stopped stream's tables, then resume the stream."""

from dataclasses import replace
from datetime import datetime

from tickframe.jobs.backfill import Backfill
from tickframe.jobs.maintenance import partition_lake
from tickframe.sources.archive import TOPIC_TABLE_BY_KIND, Archive
from tickframe.sources.lake import Lake
from tickframe.sources.replay import replay_with_cutoff
from tickframe.sources.tables import Store
from tickframe.streaming.market import MarketJob
from tickframe.streaming.runner import StreamSettings


def recover(job: MarketJob, since: str | datetime) -> None:
    """Rebuild a stopped job's tables from its full lake (trades from ``since`` on), then resume from its checkpoints.

    Streamed messages take precedence over imported history whether they arrive before or after the backfill, so
    the result does not depend on where the job stopped.
    """
    Backfill(job.lake, job.store, job.database).run(since)
    job.run()


def simulate_outage(
    archive: Archive,
    lake: Lake,
    store: Store,
    settings: StreamSettings,
    cutoff: str | datetime,
    since: str | datetime,
) -> None:
    """Import an archive's history, stream the messages that arrived before ``cutoff``, then recover with the rest."""
    partition_lake(archive, lake)
    replay_phases = replay_with_cutoff(
        archive, list(TOPIC_TABLE_BY_KIND.values()), cutoff
    )
    job = MarketJob(next(replay_phases), lake, store, settings)
    job.run()
    recover(replace(job, topics=next(replay_phases)), since)
