"""Backfill that corrects the rows failing the gross audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import gross_amount, is_gross_mismatch, tax_amount
from tallyhouse.functions.totals import sum_money
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.inputs import read_stored_fact
from tallyhouse.sources.schemas import DATE, FACT, schema_of
from tallyhouse.sources.tables import PartitionedTable, Warehouse

MONTH = "order_month"


def monthly_fact_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the copy of the fact table that is partitioned by order month."""
    schema = schema_of(*FACT, order_month=DATE)
    return warehouse.partitioned_table("fct_order_by_month", schema, MONTH)


def repair_gross(fact: DataFrame) -> DataFrame:
    """Recompute tax and gross from the line amount, only for rows that fail the gross audit."""
    corrected = {
        "tax_amount": tax_amount("line_item_amount"),
        "gross_amount": gross_amount("line_item_amount"),
    }
    is_mismatch = is_gross_mismatch()
    return fact.withColumns(
        {
            name: when(is_mismatch, value).otherwise(col(name))
            for name, value in corrected.items()
        }
    )


def repair_months(table: PartitionedTable) -> None:
    """Overwrite the month partitions that contain failing rows, leaving the others untouched."""
    fact = table.read()
    month_key = coalesce(col(MONTH).cast("string"), lit("undated"))
    failing_months = fact.where(is_gross_mismatch()).select(month_key).distinct()
    months = [row[0] for row in failing_months.collect()]
    if months:
        table.replace_partitions(repair_gross(fact.where(month_key.isin(months))))


def gross_repair_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair incorrect tax and gross by month, and return the monthly totals before and after."""
    table = monthly_fact_table(Warehouse(spark, warehouse_dir))
    if not table.exists():
        table.replace(
            read_stored_fact(spark, data_dir).withColumn(
                MONTH, month_start("order_date")
            )
        )
    original = table.read()
    repair_months(table)
    repaired = table.read()

    totals_before = original.groupBy(MONTH).agg(
        count("*").alias("row_cnt"),
        count_if(is_gross_mismatch()).alias("repaired_cnt"),
        sum_money("gross_amount", 24).alias("gross_before"),
        sum_money("tax_amount", 22).alias("tax_before"),
    )
    totals_after = repaired.groupBy(MONTH).agg(
        sum_money("gross_amount", 24).alias("gross_after"),
        sum_money("tax_amount", 22).alias("tax_after"),
    )
    return lookup_join(totals_before, totals_after, [MONTH], nulls_match=True).select(
        MONTH,
        "row_cnt",
        "repaired_cnt",
        "gross_before",
        "gross_after",
        "tax_before",
        "tax_after",
    )
