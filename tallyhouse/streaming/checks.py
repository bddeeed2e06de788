"""Streaming audit and reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.labels import check_status
from tallyhouse.functions.money import gross_error, is_gross_mismatch
from tallyhouse.functions.totals import sum_money
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reconcile import CHANGED, MATCH, SOURCE_ONLY
from tallyhouse.plans.consistency.extracts import FACT_RECORDS
from tallyhouse.sources.delimited import LINE_COLUMN, REJECT_REASON
from tallyhouse.sources.inputs import read_stored_fact
from tallyhouse.sources.schemas import (
    BIGINT,
    DATE,
    EXTRACT_LINE,
    FACT,
    FACT_LAYOUT,
    TEXT,
    schema_of,
)
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.runner import (
    run_available_now,
    create_batch_writer,
    stream_table,
)
from tallyhouse.streaming.state import BucketedStore


class StreamingGrossAudit:
    """Audit gross amounts by order date and record every failing row.

    Counts are kept in Spark's state store. There is only one state row per calendar day, so no
    watermark is needed and late rows are never dropped.
    """

    _DAYS = schema_of(
        audit_dt=DATE,
        total_cnt=BIGINT,
        failed_cnt=BIGINT,
        status_cd=TEXT,
        gross_error=DecimalType(26, 2),
    )

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.days = warehouse.table(
            "gross_audit_days", self._DAYS, ["audit_dt"], nulls_match=True
        )
        self.failures = warehouse.table("gross_audit_failures", FACT)

    def writers(self, fact: DataFrame) -> list[DataStreamWriter]:
        """Return writers that upsert daily audit results and append failing rows."""
        failed_cnt = count_if(is_gross_mismatch())
        daily_audit_df = fact.groupBy(
            to_calendar_date("order_created_ts").alias("audit_dt")
        ).agg(
            count("*").alias("total_cnt"),
            failed_cnt.alias("failed_cnt"),
            check_status(failed_cnt).alias("status_cd"),
            sum_money(gross_error(), 26).alias("gross_error"),
        )
        daily_writer = create_batch_writer(
            daily_audit_df, self.warehouse, "gross_audit_days", self.days.merge
        )
        failed_df = fact.where(is_gross_mismatch())
        failure_writer = create_batch_writer(
            failed_df, self.warehouse, "gross_failures", self.failures.append
        )
        return [daily_writer.outputMode("update"), failure_writer]


def stream_gross_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Audit streaming fact rows, maintaining a result per order date and recording failures."""
    job = StreamingGrossAudit(Warehouse(spark, warehouse_dir))
    run_available_now(
        job.writers(stream_table(job.warehouse, data_dir, "stored_fact", FACT))
    )
    return job.days.read()


class ExtractReconciler:
    """Reconcile each extract line independently against a static fact table.

    The fact table's distinct records and row counts per key are materialized once and rebuilt only
    if its files change. A line matches at most one row in each lookup, so hot keys on both sides
    cause no join fan-out.
    """

    _VERDICTS = schema_of(
        *schema_of(line_id=BIGINT), *FACT_LAYOUT.key, tgt_cnt=BIGINT, verdict=TEXT
    )

    def __init__(self, warehouse: Warehouse, fact: DataFrame):
        self.warehouse = warehouse
        self.verdicts = warehouse.table("extract_verdicts", self._VERDICTS)
        self.key_counts = BucketedStore(warehouse, "fact_key_counts", "order_id")
        self.records = BucketedStore(warehouse, "fact_records", "order_id")
        self.key_counts.derive(
            lambda df: df.groupBy(FACT_LAYOUT.key.names).count(), fact
        )
        self.records.derive(
            lambda df: df.select(FACT_LAYOUT.schema.names).distinct(), fact
        )

    def writers(self, lines: DataFrame) -> list[DataStreamWriter]:
        """Return writers that append reconciliation results for each micro-batch of lines."""
        parsed_df = FACT_RECORDS.parse(lines).drop(LINE_COLUMN)
        return [
            create_batch_writer(
                parsed_df, self.warehouse, "extract_verdicts", self._load
            )
        ]

    @staticmethod
    def _record() -> Column:
        return struct(FACT_LAYOUT.schema.names).alias("record")

    def _load(self, lines: DataFrame, load_nr: int) -> None:
        join_keys = FACT_LAYOUT.key.names
        is_rejected = all_not_null(REJECT_REASON)
        target_df = self.records.matching(lines).select(
            self._record(), lit(True).alias("is_equal")
        )
        with_counts_df = lookup_join(
            lines, self.key_counts.matching(lines), join_keys, "left", nulls_match=True
        )
        compared_df = lookup_join(
            with_counts_df.select("*", self._record()), target_df, ["record"], "left"
        )
        match_status = (
            when(is_rejected, "REJECTED")
            .when(isnull("count"), SOURCE_ONLY)
            .when(col("is_equal"), MATCH)
            .otherwise(CHANGED)
        )
        tgt_cnt = when(~is_rejected, coalesce("count", lit(0)))
        results_df = compared_df.withColumns(
            {"verdict": match_status, "tgt_cnt": tgt_cnt}
        )
        self.verdicts.append(results_df, load_nr)


def stream_extract_reconcile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile extract records against the stored fact table as their files arrive."""
    job = ExtractReconciler(
        Warehouse(spark, warehouse_dir), read_stored_fact(spark, data_dir)
    )
    run_available_now(
        job.writers(
            stream_table(job.warehouse, data_dir, "extract_lines", EXTRACT_LINE)
        )
    )
    return job.verdicts.read()
