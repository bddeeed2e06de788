"""Data profiling: column statistics, daily volume and distribution drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    weekday,
    when,
)
from pyspark.sql.types import DataType

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.text import value_text
from tallyhouse.functions.totals import widen_to_decimal
from tallyhouse.operators.joins import lookup_join, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null and exact distinct counts, top value frequency, min and max.

    Columns of the same type are unpivoted and aggregated together, so each column is read once,
    the shuffled rows are narrow, and the number of stages doesn't grow with the number of columns.
    """
    by_type: dict[DataType, dict[str, list[str]]] = {}
    for table, df in tables.items():
        for field in df.schema:
            by_type.setdefault(field.dataType, {}).setdefault(table, []).append(
                field.name
            )
    return union_all(
        _profile_same_type_columns(tables, columns, dtype)
        for dtype, columns in by_type.items()
    )


def _profile_same_type_columns(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, list[str]],
    data_type: DataType,
) -> DataFrame:
    labels, unpivoted = [], []
    for table, names in columns.items():
        values = tables[table].select(posexplode(array(names)).alias("id", "value"))
        unpivoted.append(
            values.withColumns({"id": col("id") + len(labels), "seen": lit(True)})
        )
        labels += [[table, name] for name in names]
    # Add an uncounted placeholder row per column so that empty tables still appear in the result.
    unpivoted.append(unpivoted[0].sparkSession.range(len(labels), numPartitions=1))
    counts = (
        union_all(unpivoted).groupBy("id", "value").agg(count("seen").alias("rows"))
    )

    profiles = counts.groupBy("id").agg(
        F.sum("rows").alias("row_cnt"),
        F.sum(when(isnull("value"), col("rows"))).alias("null_cnt"),
        count("value").alias("distinct_cnt"),
        F.max(when(all_not_null("value"), col("rows")).otherwise(0)).alias("top_cnt"),
        value_text(F.min("value"), data_type).alias("min_txt"),
        value_text(F.max("value"), data_type).alias("max_txt"),
    )
    label = lit(labels)[col("id")]
    return profiles.select(
        label[0].alias("table_nm"), label[1].alias("column_nm"), "*"
    ).drop("id")


def daily_volume(df: DataFrame, time_col: str) -> DataFrame:
    """Return ``row_cnt`` per ``volume_dt`` from the first day to the last, zero-filling gaps."""
    counts = (
        df.where(all_not_null(time_col))
        .groupBy(to_calendar_date(time_col).alias("volume_dt"))
        .count()
    )
    date_range = counts.agg(
        sequence(F.min("volume_dt"), F.max("volume_dt")).alias("days")
    )
    date_spine = date_range.select(explode("days").alias("volume_dt"))
    row_cnt = coalesce("count", lit(0)).alias("row_cnt")
    return date_spine.join(counts, "volume_dt", "left").select("volume_dt", row_cnt)


def with_weekday_baseline(volume: DataFrame) -> DataFrame:
    """Add the median of the same weekday's previous four counts, or null if there are fewer."""
    weekday_window = Window.partitionBy(weekday("volume_dt")).orderBy("volume_dt")
    prev_counts = array(
        *(lag("row_cnt", weeks).over(weekday_window) for weeks in range(1, 5))
    )
    ranked = array_sort(prev_counts)
    return volume.withColumn(
        "baseline", when(all_not_null(ranked[3]), (ranked[1] + ranked[2]) / 2)
    )


def distribution_distance(baseline: DataFrame, batches: DataFrame) -> DataFrame:
    """Measure distribution drift from the baseline for each ``column_nm`` and ``etl_nr``.

    Both inputs hold one ``column_nm`` and ``value`` per observation. ``distance`` is the total
    variation distance, computed as one minus the overlap of the two distributions. A value missing
    from a batch adds nothing to the overlap, so baseline values are never replicated per batch.
    """
    base_counts = baseline.groupBy("column_nm", "value").agg(
        count("*").alias("base_rows")
    )
    base_totals = base_counts.groupBy("column_nm").agg(
        F.sum("base_rows").alias("base_cnt")
    )
    batch_keys = ["column_nm", "etl_nr"]
    batch_counts = batches.groupBy(*batch_keys, "value").agg(count("*").alias("rows"))
    batch_totals = batch_counts.groupBy(batch_keys).agg(F.sum("rows").alias("row_cnt"))

    joined = lookup_join(
        batch_counts, base_counts, ["column_nm", "value"], "left", nulls_match=True
    )
    with_totals = lookup_join(
        joined, batch_totals.join(base_totals, "column_nm", "left"), batch_keys
    )
    # Scale the proportions to a common denominator so that the sum is exact in any order.
    overlap = least(
        widen_to_decimal("rows") * col("base_cnt"),
        widen_to_decimal(coalesce("base_rows", lit(0))) * col("row_cnt"),
    )
    denominator = widen_to_decimal(F.max("row_cnt")) * F.max("base_cnt")
    return with_totals.groupBy(batch_keys).agg(
        F.max("row_cnt").alias("row_cnt"),
        count_if(isnull("base_rows")).alias("new_value_cnt"),
        (
            (denominator - F.sum(overlap)).cast("double") / denominator.cast("double")
        ).alias("distance"),
    )
