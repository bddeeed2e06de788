"""Revenue roll-forward: how each batch restated monthly realized, pending and lost revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import DecimalType

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import US_FAULT, GrossRule
from tallyhouse.functions.totals import sum_money
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.loads.fact_upsert import fact_target, upsert_fact
from tallyhouse.plans.loads.staging import iter_loads, stage_all
from tallyhouse.sources.schemas import BIGINT, DATE, TEXT, schema_of
from tallyhouse.sources.scratch import reused
from tallyhouse.sources.tables import Warehouse

_GROUP_KEYS = ["order_month", "revenue_impact_status"]
_POSITION_SCHEMA = schema_of(
    order_id=BIGINT,
    order_month=DATE,
    revenue_impact_status=TEXT,
    amount=DecimalType(22, 2),
)


def revenue_positions(fact_df: DataFrame) -> DataFrame:
    """Sum line item amounts into ``amount`` by order, month and revenue status."""
    grouped = fact_df.withColumn("order_month", month_start("order_date")).groupBy(
        "order_id", *_GROUP_KEYS
    )
    return grouped.agg(sum_money("line_item_amount", 22).alias("amount"))


def revenue_movements(opening_df: DataFrame, closing_df: DataFrame) -> DataFrame:
    """Split the change between two ``revenue_positions`` by month, status and movement type."""
    before, after = col("before"), col("after")
    snapshots = {"before": opening_df, "after": closing_df}
    combined_df = union_all(
        df.withColumnRenamed("amount", name) for name, df in snapshots.items()
    )
    grouped = combined_df.repartition("order_id").groupBy("order_id", *_GROUP_KEYS)
    # Each snapshot has one row per order, month and status, so the date range bounds this window.
    orders_df = grouped.agg(
        *(F.max(name).alias(name) for name in snapshots)
    ).withColumn("is_new", count(before).over(Window.partitionBy("order_id")) == 0)
    amounts: dict[str, Column] = {
        "opening_amount": before,
        "new_amount": when(col("is_new"), after),
        "moved_in_amount": when(~col("is_new") & before.isNull(), after),
        "moved_out_amount": when(after.isNull(), before),
        "adjusted_amount": after - before,
        "closing_amount": after,
    }
    return orders_df.groupBy(_GROUP_KEYS).agg(
        *(sum_money(a, 32).alias(n) for n, a in amounts.items())
    )


class RollForward:
    """Tracks revenue movements per batch and the latest recorded batch's closing positions."""

    def __init__(self, warehouse: Warehouse):
        self.fact = fact_target(warehouse)
        self.movements = warehouse.table("revenue_movements")
        self.positions = warehouse.table("revenue_positions", _POSITION_SCHEMA)

    def record(self, etl_nr: int) -> None:
        """Write a batch's movements unless already recorded. Raise if a later batch is loaded."""
        if self.positions.has_load(etl_nr):
            return
        self.fact.required().require_in_order(etl_nr)
        with reused(revenue_positions(self.fact.read())) as closing_df:
            movements_df = revenue_movements(self.positions.read(), closing_df)
            etl_nr_col = lit(etl_nr).cast("long").alias("etl_nr")
            self.movements.append(movements_df.select(etl_nr_col, "*"), etl_nr)
            self.positions.replace(closing_df, etl_nr)


def revenue_roll_forward(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rule: GrossRule = US_FAULT,
) -> DataFrame:
    """Load each batch and return its monthly revenue movements from opening to closing balance."""
    warehouse = Warehouse(spark, warehouse_dir)
    roll_forward = RollForward(warehouse)
    for etl_nr, sources in iter_loads(spark, data_dir):
        stage_all(warehouse, sources, etl_nr)
        upsert_fact(warehouse, rule, etl_nr)
        roll_forward.record(etl_nr)
    return roll_forward.movements.read()
