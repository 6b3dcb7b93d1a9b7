"""As-of join that matches each event to the latest state at or before its timestamp."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import floor_time, to_micros, micros_between, shift_time
from tickframe.operators.bursts import Fences
from tickframe.operators.dedup import get_latest_per_key
from tickframe.operators.series import with_overlapping_slices

SLICES_PER_TOLERANCE = 5


def deduplicate_states(
    states: DataFrame,
    time_col: str,
    tiebreak: Sequence[str],
    on: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Keep the latest state per join key and timestamp, ordered by ``tiebreak``.

    This limits a time slice to one state per key and clock tick, regardless of how many updates a burst contains.
    """
    return get_latest_per_key(states, [*on, time_col], F.struct(time_col, *tiebreak))


def _build_salted_timeline(
    events: DataFrame, states: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Union events and states, salting skewed slices of events across ``_part`` values and replicating states to each."""
    salted = events.withColumn("_salt", F.hash(*events.columns))
    boundaries = Fences.find(salted, [*on, "_slice"], ["_salt"])
    all_partitions = F.sequence(
        boundaries.part(_salt=F.lit(None).cast("int")),
        boundaries.part(_salt=F.lit(2**31 - 1)),
    )
    partitioned_events = salted.withColumn("_part", boundaries.part()).drop("_salt")
    return partitioned_events.unionByName(
        states.withColumn("_part", F.explode(all_partitions)), allowMissingColumns=True
    )


def asof_join(
    events: DataFrame,
    states: DataFrame,
    event_time: str,
    state_time: str,
    tolerance: timedelta,
    tiebreak: Sequence[str] = (),
    on: Sequence[str] = ("symbol",),
    also_after: Mapping[str, timedelta] | None = None,
) -> DataFrame:
    """Join each event to the latest state at or before its timestamp, within ``tolerance``.

    Unmatched events are kept with null state columns. Timestamp ties resolve to the state with the greatest
    ``tiebreak``. ``also_after`` maps column prefixes to delays for additional state lookups after the event.

    Avoids a range join: both sides are shuffled once into short time slices, which spreads a hot key across many
    tasks, and the latest state is forward-filled within each slice.
    """
    delays = {"": timedelta(0), **(also_after or {})}
    slice_width = SLICES_PER_TOLERANCE * max(tolerance, *delays.values())
    state_cols = [name for name in states.columns if name not in on]
    deduplicated_states = deduplicate_states(states, state_time, tiebreak, on)
    sliced_states = with_overlapping_slices(
        deduplicated_states,
        state_time,
        slice_width,
        back=tolerance,
        ahead=max(delays.values()),
    )
    timeline = _build_salted_timeline(
        events.withColumn("_slice", floor_time(event_time, slice_width)),
        sliced_states.select(*on, "_slice", F.struct(*state_cols).alias("_state")),
        on,
    )

    state = F.col("_state")
    is_event = state.isNull()
    matched_cols = []
    for prefix, delay in delays.items():
        sort_time = F.when(is_event, shift_time(event_time, delay)).otherwise(
            state[state_time]
        )
        fill_window = (
            Window.partitionBy("_slice", *on, "_part")
            .orderBy(sort_time, is_event, *(state[name] for name in tiebreak))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        timeline = timeline.withColumn(
            f"_{prefix}match", F.last(state, ignorenulls=True).over(fill_window)
        )
        match = F.col(f"_{prefix}match")
        within_tolerance = micros_between(match[state_time], event_time) <= to_micros(
            tolerance - delay
        )
        matched_cols += [
            F.when(within_tolerance, match[name]).alias(prefix + name)
            for name in state_cols
        ]
    return timeline.filter(is_event).select(*events.columns, *matched_cols)
