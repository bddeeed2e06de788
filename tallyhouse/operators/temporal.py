"""Temporal operators: SCD Type 2 histories, as-of joins and sessionization."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    floor,
    isnull,
    lag,
    struct,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import epoch_minutes, seconds_elapsed, timestamp_literal
from tallyhouse.operators.incremental import get_max_row_per_key
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import (
    SlicedWindow,
    lead_value,
    last_non_null,
    lag_value,
    row_number,
)


def state_changes(
    df: DataFrame, keys: Sequence[str], time_col: str, attributes: Sequence[str]
) -> SlicedWindow:
    """Return each key's first row and every row where its attributes change, in time order.

    Rows with a null key or timestamp are ignored. Timestamp ties resolve to the greatest row.
    """
    valid_df = df.where(all_not_null(*keys, time_col)).select(
        *keys, time_col, *attributes
    )
    state = struct(*attributes)
    window = SlicedWindow.of(
        get_max_row_per_key(valid_df, [*keys, time_col]), keys, [time_col]
    )
    return window.scan(state_before=lag_value(state)).where(
        ~equal_null(state, "state_before")
    )


def validity_intervals(
    df: DataFrame, keys: Sequence[str], time_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of numbered versions per key, without gaps or overlaps."""
    changes = state_changes(df, keys, time_col, attributes)
    return changes.scan(
        version_nr=row_number(), valid_to=lead_value(time_col)
    ).rows.select(
        *keys,
        "version_nr",
        *attributes,
        col(time_col).alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to its key's latest event at or before the row's timestamp.

    With ``forward``, use the earliest event at or after it instead. Timestamp ties resolve to the
    event that is greatest by its other columns. Event columns are null if there is no match, and
    null keys and timestamps never match. Rows and events are unioned and sorted rather than joined
    pairwise, so the work stays linear when a key is hot on both sides.
    """
    event_columns = [name for name in events.columns if name not in keys]
    events = get_max_row_per_key(
        events.where(all_not_null(*keys, event_time_col)), [*keys, event_time_col]
    )
    epoch = timestamp_literal(datetime(1970, 1, 1))

    def to_timeline(
        source_df: DataFrame, time_col: str, alias: str, columns: Sequence[str]
    ) -> DataFrame:
        sort_key = epoch - col(time_col) if forward else col(time_col)
        return source_df.select(
            *keys, sort_key.alias("moment"), struct(*columns).alias(alias)
        )

    timeline = union_all(
        [
            to_timeline(events, event_time_col, "event", event_columns),
            to_timeline(df, row_time_col, "row", df.columns),
        ]
    )
    # An event's ``row`` is null, so it sorts before rows with the same timestamp.
    matched = SlicedWindow.of(timeline, keys, ["moment", "row"]).scan(
        match=last_non_null("event")
    )
    return matched.rows.where(all_not_null("row")).select("row.*", "match.*")


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_minutes: int
) -> DataFrame:
    """Group each key's events into sessions, splitting at gaps longer than ``gap_minutes``.

    Returns ``first_ts``, ``last_ts`` and ``event_cnt`` per session. Events in the same time bucket
    of ``gap_minutes`` always share a session. They are pre-aggregated, so the window sees at most
    one row per bucket, however many events a key has.
    """
    time_buckets = (
        events.where(all_not_null(time_col))
        .groupBy(*keys, floor(epoch_minutes(time_col) / gap_minutes).alias("slot"))
        .agg(
            F.min(time_col).alias("first_ts"),
            F.max(time_col).alias("last_ts"),
            count("*").alias("event_cnt"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    idle_seconds = seconds_elapsed(lag("last_ts").over(window), "first_ts")
    sessionized = time_buckets.withColumn(
        "opens", idle_seconds > gap_minutes * 60
    ).withColumn("session", count_if("opens").over(window))
    return (
        sessionized.groupBy(*keys, "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("event_cnt").alias("event_cnt"),
        )
        .drop("session")
    )
