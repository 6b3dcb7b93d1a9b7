"""Crash-safe job state, stored alongside the data in formats that an interrupted write cannot corrupt."""

from datetime import datetime

from tickframe.functions.times import utc
from tickframe.sources.files import Location


class TimestampMarkers:
    """A set of timestamps, each stored as the name of an empty marker file."""

    def __init__(self, folder: Location):
        self._folder = folder

    def saved(self) -> list[datetime]:
        """Return all saved timestamps in ascending order."""
        return [utc(name) for name in self._folder.children()]

    def add(self, timestamp: datetime) -> None:
        """Save a timestamp. This operation is idempotent."""
        (
            self._folder
            / utc(timestamp)
            .replace(tzinfo=None)
            .isoformat(timespec="microseconds")
            .replace(":", "")
        ).touch()


class MonotonicCounter:
    """A strictly increasing counter. Writes alternate between two files, so the latest value is never overwritten."""

    def __init__(self, folder: Location):
        self._files = (folder / "a", folder / "b")

    def advance(self, at_least: int) -> int:
        """Save and return a value greater than all previous values and no less than ``at_least``."""
        saved_values = [int(file.read_text() or 0) for file in self._files]
        next_value = max(at_least, max(saved_values) + 1)
        self._files[saved_values.index(min(saved_values))].write_text(str(next_value))
        return next_value


class VersionedSetting:
    """A setting that stores each new value as an empty file named ``<version>-<value>``."""

    def __init__(self, folder: Location):
        self._folder = folder

    def get(self) -> int | None:
        """Return the latest value, or None if none has been saved."""
        names = self._folder.children()
        return int(names[-1].partition("-")[2]) if names else None

    def set(self, value: int) -> None:
        """Save ``value`` as a new version if it differs from the current value."""
        if value != self.get():
            (self._folder / f"{len(self._folder.children()):09}-{value}").touch()
