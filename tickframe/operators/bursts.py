"""Skew handling that splits bursts of rows into range partitions small enough for one task.

Time slicing distributes a hot symbol across tasks, but a burst can concentrate much of the input in one slice or even
one timestamp. Each input is therefore sampled once, and every 32nd sample in a slice becomes a partition boundary.
Boundaries only affect where rows are processed, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_ROWS_SETTING = "spark.tickframe.bursts.part_rows"
PART_ROWS = 2**22

_SAMPLES_PER_PART = 32
_MAX_BOUNDARIES = 8_192

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def _get_part_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(PART_ROWS_SETTING, str(PART_ROWS)))


@dataclass(frozen=True)
class Fences:
    """Range partition boundaries: a sorted array of ``count`` structs of ``columns``, far smaller than the input."""

    columns: Sequence[str]
    count: int = 0
    positions: Column | None = None

    @classmethod
    def find(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> "Fences":
        """Sample ``order_by`` boundaries for groups above the target partition size. Most inputs need none."""
        columns = [*group_by, *order_by]
        key_hash = F.xxhash64(*columns)
        sampled = df.select(*columns).filter(
            key_hash % max(1, _get_part_rows(df) // _SAMPLES_PER_PART) == 0
        )
        sorted_samples = F.sort_array(F.collect_list(F.struct(*columns)))
        boundaries = (
            sampled.orderBy(key_hash)
            .limit(_MAX_BOUNDARIES * _SAMPLES_PER_PART)
            .groupBy(*group_by)
            .agg(
                F.filter(
                    sorted_samples,
                    lambda _, index: (index + 1) % _SAMPLES_PER_PART == 0,
                ).alias("fences")
            )
            .agg(F.flatten(F.collect_list("fences")).alias("fences"))
        )
        count, boundaries_json = boundaries.select(
            F.array_size("fences"), F.to_json("fences", _MICROSECOND_TIMESTAMP_OPTIONS)
        ).first()
        return cls(
            columns,
            count,
            F.sort_array(
                F.from_json(
                    F.lit(boundaries_json),
                    boundaries.schema[0].dataType,
                    _MICROSECOND_TIMESTAMP_OPTIONS,
                )
            ),
        )

    def part(self, **overrides: Column) -> Column:
        """Return the partition index: the number of boundaries at or before the row's key, with ``overrides`` applied."""
        if not self.count:
            return F.lit(0)
        sort_key = F.struct(
            *(overrides.get(name, F.col(name)).alias(name) for name in self.columns)
        )

        def binary_search_step(index: Column, step: Column) -> Column:
            return F.when(
                F.get(self.positions, index + step - 1) <= sort_key, index + step
            ).otherwise(index)

        step_sizes = [2**power for power in reversed(range(self.count.bit_length()))]
        return F.aggregate(F.lit(step_sizes), F.lit(0), binary_search_step)
