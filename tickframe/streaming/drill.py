"""Fault injection on real input, to verify that a crash between a batch's writes causes no data loss or duplicates."""

from dataclasses import dataclass, field
from functools import partial

from pyspark.errors import StreamingQueryException

from tickframe.schemas import TRADES
from tickframe.streaming.market import MarketJob
from tickframe.streaming.runner import Batch, Step, parallelize_steps


class PlannedCrash(RuntimeError):
    """Raised by a recovery drill to simulate a crash."""


@dataclass(frozen=True)
class RecoveryDrill(MarketJob):
    """A trade streaming job that fails once, between a batch's lake write and its remaining writes.

    ``attempts`` records the batch name of every attempt.
    """

    crash_at_attempt: int = 2
    attempts: list[str] = field(default_factory=list)

    def steps(self, kind: str) -> list[Step]:
        """Return the trade stream's steps: the lake write, the injected failure, then the remaining writes."""
        remaining_writes = parallelize_steps(
            self.serve_trades, partial(self.write_quarantine, kind)
        )
        return [partial(self.write_lake, kind), self._crash_once, remaining_writes]

    def _crash_once(self, batch: Batch) -> None:
        self.attempts.append(batch.name)
        if len(self.attempts) == self.crash_at_attempt:
            raise PlannedCrash(f"in batch {batch.name}")

    def run_and_recover(self) -> None:
        """Run the trade stream, restarting from its checkpoint if the injected failure occurs."""
        try:
            self.run([TRADES])
        except StreamingQueryException as exc:
            if PlannedCrash.__name__ not in str(exc):
                raise
            self.run([TRADES])
