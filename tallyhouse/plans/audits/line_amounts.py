"""The line amount audit: an item's amount must equal its quantity times its unit price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.batch import INITIAL_LOAD_BATCH, Batch
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.keys import record_id
from tallyhouse.operators.audit import AuditLog, Check, failure_counts
from tallyhouse.sources.inputs import ITEMS
from tallyhouse.sources.tables import Warehouse

LINE_AMOUNT_CHECK = Check(
    name="LINE_AMOUNT_INTEGRITY_CHECK",
    log_name="dq_line_amount",
    source_table="STG_ORDER_ITEM",
    target_table="STG_ORDER_ITEM",
    source_code="AMOUNT",
    target_code="EXPECTED_AMOUNT",
    key={"ORDER_ID": "order_id", "PROD": "product_code"},
)


def assess_line_amounts(items: DataFrame) -> DataFrame:
    """Return each item with its expected amount, and a ``finding`` if mismatched or uncheckable."""
    expected = (col("quantity") * col("unit_price")).cast("decimal(32,2)")
    difference = col("amount") - expected
    finding = when(difference.isNull(), "UNCHECKABLE").when(difference != 0, "MISMATCH")
    return items.select(
        "order_id",
        "item_id",
        "product_code",
        "amount",
        expected.alias("expected_amount"),
        difference.alias("difference"),
        finding.alias("finding"),
    )


def line_amount_check(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch: Batch = INITIAL_LOAD_BATCH,
) -> DataFrame:
    """Audit line amounts, log the header and details, and return mismatched or uncheckable items."""
    assessed = assess_line_amounts(ITEMS.read(spark, data_dir))
    failures = assessed.where(all_not_null("finding"))
    details = failures.withColumns(
        {
            "record_id": record_id("item_id"),
            "src_value": col("amount"),
            "tgt_value": col("expected_amount"),
        }
    )
    audit_log = AuditLog(Warehouse(spark, warehouse_dir), LINE_AMOUNT_CHECK)
    audit_log.write_header(failure_counts(assessed, all_not_null("finding")), batch)
    audit_log.write_details(details, batch)
    return failures
