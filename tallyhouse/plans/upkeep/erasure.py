"""Erase customer PII (names and email addresses) from the staging and mart tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, coalesce, col, count, lit

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import US_FAULT, GrossRule
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.key_filter import semi_join_with_key_filter
from tallyhouse.plans.loads.changes import has_bookmarks, log_changed_keys
from tallyhouse.plans.loads.fact_upsert import fact_target
from tallyhouse.plans.loads.staging import staged_table
from tallyhouse.plans.loads.targets import sales_copies
from tallyhouse.plans.runs.batches import load_marts
from tallyhouse.plans.runs.catalog import refresh_names
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import CUSTOMERS
from tallyhouse.sources.scratch import working_copies
from tallyhouse.sources.tables import Table, Warehouse

logger = logging.getLogger(__name__)

PII_COLUMNS = ("customer_name", "email_id")


def inactive_accounts(warehouse: Warehouse) -> DataFrame:
    """Return the ``customer_id`` of each account whose staged rows are all inactive."""
    accounts = (
        staged_table(warehouse, CUSTOMERS)
        .required()
        .read()
        .where(all_not_null("customer_id"))
    )
    all_inactive = bool_and(col("customer_status").eqNullSafe("INACTIVE")).alias(
        "inactive"
    )
    return (
        accounts.groupBy("customer_id")
        .agg(all_inactive)
        .where("inactive")
        .drop("inactive")
    )


def erase_customers(warehouse: Warehouse, accounts: DataFrame) -> list[str]:
    """Set the PII columns to null in every row whose ``customer_id`` is in ``accounts``.

    Older versions of the three tables also contain the PII. Versions written by this run through
    ``warehouse`` are deleted. The library never deletes another run's output, so those paths are
    returned instead: **the erasure is complete only once the caller has deleted them.**
    """
    tables = _pii_tables(warehouse)
    with working_copies(warehouse.spark, "erasure") as materialize:
        accounts = materialize(accounts.select("customer_id"))
        if has_bookmarks(warehouse):
            log_changed_keys(warehouse, CUSTOMERS, accounts)
        run_concurrently(
            warehouse.spark, [partial(_erase_from, table, accounts) for table in tables]
        )
    refresh_names(warehouse)
    return [path for table in tables for path in table.expire_own()]


def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rule: GrossRule = US_FAULT,
) -> DataFrame:
    """Erase PII for inactive accounts and report the names and emails remaining in each table."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_marts(warehouse, data_dir, rule)
    for path in erase_customers(warehouse, inactive_accounts(warehouse)):
        logger.warning("%s may still hold erased values, and must be deleted", path)

    combined_df = union_all(
        table.read().withColumn("table_nm", lit(table.name))
        for table in _pii_tables(warehouse)
    )
    grouped = combined_df.groupBy("table_nm", "customer_id", *PII_COLUMNS)
    erased_df = inactive_accounts(warehouse).withColumn("erased", lit(True))
    report_df = lookup_join(
        grouped.agg(count("*").alias("row_cnt")), erased_df, ["customer_id"], "left"
    )
    return report_df.fillna({"erased": False})


def _pii_tables(warehouse: Warehouse) -> list[Table]:
    """Return the three PII tables, keyed so that a merge replaces all of a customer's rows."""
    tables = (
        staged_table(warehouse, CUSTOMERS),
        fact_target(warehouse),
        sales_copies(warehouse),
    )
    return [
        warehouse.table(t.required().name, t.schema, ["customer_id"]) for t in tables
    ]


def _erase_from(table: Table, accounts: DataFrame) -> None:
    null_string = lit(None).cast("string")
    null_columns = {
        name: null_string for name in PII_COLUMNS if name in table.schema.names
    }
    matched_df = semi_join_with_key_filter(table.read(), accounts, table.keys)
    flagged_df = matched_df.withColumn(
        "_was_named", all_not_null(coalesce(*null_columns))
    )
    with working_copies(table.spark, "erased-rows") as materialize:
        # Null the PII before materializing, so an interrupted run leaves no extra copy of it.
        erased_df = materialize(flagged_df.withColumns(null_columns))
        if not erased_df.where("_was_named").isEmpty():
            table.merge(erased_df)
