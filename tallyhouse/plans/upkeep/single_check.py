"""Run a single audit check against a warehouse's current tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.batch import INITIAL_LOAD_BATCH, Batch
from tallyhouse.functions.money import US_FAULT, GrossRule
from tallyhouse.operators.audit import AuditLog, Check
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.salting import find_hot_keys, salted_join
from tallyhouse.plans.audits.gross import GROSS_CHECK
from tallyhouse.plans.audits.sums import SUM_CHECK
from tallyhouse.plans.loads.fact_upsert import fact_target
from tallyhouse.plans.runs.batches import AUDIT_ONLY, Step, load_marts, process_batch
from tallyhouse.plans.runs.catalog import CHECKS
from tallyhouse.sources.inputs import read_feeds
from tallyhouse.sources.tables import Warehouse

_HEADER_COLUMNS = ["dq_type_dc", "etl_nr", "status_cd", "failed_cnt", "total_cnt"]
_DETAIL_COLUMNS = [
    "record_id",
    "key_cde_txt",
    "src_failed_value_txt",
    "tgt_failed_value_txt",
]


def run_check(
    warehouse: Warehouse,
    check: Check,
    batch: Batch | None = None,
    steps: Collection[Step] = AUDIT_ONLY,
) -> None:
    """Run one check on the stored tables and log its header, details or both. No data is loaded."""
    if not set(steps) <= set(AUDIT_ONLY):
        raise ValueError("a check has only the steps headers and details")
    process_batch(None, warehouse, batch, steps=steps, checks=[check])


def audit_trail(warehouse: Warehouse) -> DataFrame:
    """Return the stored audit headers of both checks, left-joined to their details."""
    logs = [AuditLog(warehouse, check) for check in CHECKS]
    join_inputs = [
        union_all(log.headers.read() for log in logs).select(
            "dq_header_sk", *_HEADER_COLUMNS
        ),
        union_all(log.details.read() for log in logs).select(
            "dq_header_sk", *_DETAIL_COLUMNS
        ),
    ]
    hot_keys = find_hot_keys(join_inputs, "dq_header_sk")
    return salted_join(join_inputs, "dq_header_sk", hot_keys, last_optional=True).drop(
        "dq_header_sk"
    )


def run_single_check(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rule: GrossRule = US_FAULT,
) -> DataFrame:
    """Load and audit the first batch, load the rest unaudited, then run each check separately."""
    warehouse = Warehouse(spark, warehouse_dir)
    process_batch(read_feeds(spark, data_dir), warehouse, INITIAL_LOAD_BATCH, rule)
    load_marts(warehouse, data_dir, rule)
    run_check(warehouse, SUM_CHECK)
    run_check(warehouse, GROSS_CHECK, Batch(max(fact_target(warehouse).loads())))
    return audit_trail(warehouse)
