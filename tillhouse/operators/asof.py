"""As-of joins: enrich each event with the state of its key at the event's date or timestamp.

Windows run over distinct event times rather than the events themselves, so a window holds at
most one row per calendar day, or per second of one day, however many events a key has. The
states are then joined back to the events with a regular equi-join, which Spark splits if skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import ceil_to_second
from tillhouse.operators.latest import get_latest_per_key


def _get_states_as_of(
    moments: DataFrame, states: DataFrame, keys: Sequence[str], at: str
) -> DataFrame:
    """Return the latest state, if any, at or before each distinct key and time in `moments`."""
    state_cols = [name for name in states.columns if name not in (*keys, at)]
    timeline = states.select(
        *keys, at, F.struct(*state_cols).alias("_state")
    ).unionByName(moments.select(*keys, at).distinct(), allowMissingColumns=True)
    forward_fill_window = (
        Window.partitionBy(*keys)
        .orderBy(at, "_is_moment")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("_is_moment", F.col("_state").isNull())
        .withColumn(
            "_state", F.last("_state", ignorenulls=True).over(forward_fill_window)
        )
        .where(F.col("_is_moment") & F.col("_state").isNotNull())
        .select(*keys, at, "_state.*")
    )


def join_as_of_day(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_date_col: str,
    state_date_col: str,
) -> DataFrame:
    """Left join each event to the latest state on or before its date.

    `states` must have at most one row per key and day.
    """
    matched_states = _get_states_as_of(
        events,
        states.withColumn(event_date_col, F.col(state_date_col)),
        keys,
        event_date_col,
    )
    return events.join(matched_states, [*keys, event_date_col], "left")


def _get_states_as_of_by_day(
    moments: DataFrame, states: DataFrame, keys: Sequence[str], at: str
) -> DataFrame:
    """Like `_get_states_as_of`, but with one window per day, seeded with its opening state."""
    day = F.col(at).cast("date")
    moments = moments.select(*keys, at).distinct().withColumn("_day", day)
    closing_states = get_latest_per_key(
        states.withColumn("_day", F.date_add(day, 1)), [*keys, "_day"], [at]
    )
    # The opening state has a null timestamp, so it sorts before that day's changes.
    opening_states = _get_states_as_of(moments, closing_states.drop(at), keys, "_day")
    states = states.withColumn("_day", day).unionByName(
        opening_states, allowMissingColumns=True
    )
    return _get_states_as_of(moments, states, [*keys, "_day"], at).drop("_day")


def join_as_of_second(
    events: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    order_by: Sequence[str],
    keyed_by_day: bool = False,
) -> DataFrame:
    """Left join each event to the latest change at or before its timestamp.

    Event timestamps must be whole seconds. `order_by` lists the change timestamp, which may have
    fractional seconds, followed by the tie-breaker columns. Set `keyed_by_day` if the keys already
    include the day, to skip partitioning windows by day and carrying state between days.
    """
    aligned_changes = changes.withColumn(
        event_time_col, ceil_to_second(F.col(order_by[0]))
    )
    latest_per_second = get_latest_per_key(
        aligned_changes, [*keys, event_time_col], order_by
    )
    get_states = _get_states_as_of if keyed_by_day else _get_states_as_of_by_day
    return events.join(
        get_states(events, latest_per_second, keys, event_time_col),
        [*keys, event_time_col],
        "left",
    )


def join_as_of_time(
    events: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Like `join_as_of_second`, for events with few distinct, possibly sub-second timestamps."""
    aligned_changes = changes.withColumn(event_time_col, F.col(order_by[0]))
    states = get_latest_per_key(aligned_changes, [*keys, event_time_col], order_by)
    matched_states = _get_states_as_of_by_day(events, states, keys, event_time_col)
    return events.join(matched_states, [*keys, event_time_col], "left")
