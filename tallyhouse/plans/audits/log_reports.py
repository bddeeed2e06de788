"""Audit log reports: latest failures, failure history and log integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    lag,
    lead,
    max_by,
    regexp_extract,
    row_number,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import days_between
from tallyhouse.functions.labels import CHECK_FAILED, CHECK_PASSED
from tallyhouse.functions.text import parse_strictly
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.salting import skew_aware_join
from tallyhouse.sources.inputs import read_audit_details, read_audit_headers

_KEY_PATTERN = r"(?s)\AORDER_ID=(-?[0-9]+)(\|PROD=(.*))?\z"
_AMOUNT_PATTERN = r"-?[0-9]{1,20}\.[0-9]{2}"

_AUDIT_KEY = ["dq_type_dc", "audit_nr"]
_RECORD_KEY = ["dq_type_dc", "key_cde_txt"]


def audit_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failing records of each check's latest failed batch, with typed keys and amounts."""
    latest = (
        read_audit_headers(spark, data_dir)
        .where(col("status_cd") == CHECK_FAILED)
        .groupBy("dq_type_dc")
        .agg(
            F.max("etl_nr").alias("etl_nr"),
            max_by("dq_header_sk", "etl_nr").alias("dq_header_sk"),
        )
    )
    details = lookup_join(
        read_audit_details(spark, data_dir).drop("etl_nr"), latest, ["dq_header_sk"]
    )
    order_id_txt, product_part, product_code = (
        regexp_extract("key_cde_txt", _KEY_PATTERN, n) for n in (1, 2, 3)
    )
    order_id = order_id_txt.try_cast("long")
    src_value = parse_strictly("src_failed_value_txt", _AMOUNT_PATTERN, "decimal(22,2)")
    tgt_value = parse_strictly("tgt_failed_value_txt", _AMOUNT_PATTERN, "decimal(22,2)")
    return details.select(
        "dq_type_dc",
        "etl_nr",
        "record_id",
        order_id.alias("order_id"),
        when(all_not_null(order_id) & (product_part != ""), product_code).alias(
            "product_code"
        ),
        src_value.alias("src_value"),
        tgt_value.alias("tgt_value"),
        (src_value - tgt_value).alias("difference"),
    )


def _with_audit_number(headers: DataFrame) -> DataFrame:
    """Number each check's audits. The window holds one row per run, regardless of data volume."""
    run_window = Window.partitionBy("dq_type_dc").orderBy("etl_nr")
    return headers.withColumns(
        {
            "audit_nr": row_number().over(run_window),
            "next_etl_nr": lead("etl_nr").over(run_window),
            "next_dt": lead("controlm_o_dt").over(run_window),
        }
    )


def _failures_by_audit(audits: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per record and failed audit; ``is_new`` unless it failed the previous audit.

    Rows are deduplicated first, so a record's window holds at most one row per audit.
    """
    detail_keys = details.select("dq_header_sk", "key_cde_txt").where(
        all_not_null("key_cde_txt")
    )
    joined = skew_aware_join(
        [detail_keys, audits.select("dq_header_sk", *_AUDIT_KEY)], "dq_header_sk"
    )
    failures = joined.select(*_RECORD_KEY, "audit_nr").distinct()
    prev_failed_nr = lag("audit_nr").over(
        Window.partitionBy(_RECORD_KEY).orderBy("audit_nr")
    )
    return failures.withColumn("is_new", ~equal_null(prev_failed_nr + 1, "audit_nr"))


def audit_failure_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, persisting and resolved failures in each audit."""
    audits = _with_audit_number(read_audit_headers(spark, data_dir))
    counts = (
        _failures_by_audit(audits, read_audit_details(spark, data_dir))
        .groupBy(_AUDIT_KEY)
        .agg(count("*").alias("failing_cnt"), count_if("is_new").alias("new_cnt"))
    )
    audit_counts = audits.join(counts, _AUDIT_KEY, "left").fillna(
        0, ["failing_cnt", "new_cnt"]
    )
    run_window = Window.partitionBy("dq_type_dc").orderBy("audit_nr")
    persisting_cnt = col("failing_cnt") - col("new_cnt")
    return audit_counts.select(
        "dq_type_dc",
        "etl_nr",
        "status_cd",
        "new_cnt",
        persisting_cnt.alias("persisting_cnt"),
        (lag("failing_cnt", default=0).over(run_window) - persisting_cnt).alias(
            "resolved_cnt"
        ),
    )


def audit_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each record's streaks of failed audits, with resolving batch and days to resolve."""
    audits = _with_audit_number(read_audit_headers(spark, data_dir))
    record_window = Window.partitionBy(_RECORD_KEY).orderBy("audit_nr")
    episodes = (
        _failures_by_audit(audits, read_audit_details(spark, data_dir))
        .withColumn("episode_nr", count_if("is_new").over(record_window))
        .groupBy(*_RECORD_KEY, "episode_nr")
        .agg(
            F.min("audit_nr").alias("first_nr"),
            F.max("audit_nr").alias("last_nr"),
            count("*").alias("audit_cnt"),
        )
    )
    starts = audits.select(*_AUDIT_KEY, "etl_nr", "controlm_o_dt").toDF(
        "dq_type_dc", "first_nr", "first_etl_nr", "first_dt"
    )
    ends = audits.select(*_AUDIT_KEY, "etl_nr", "next_etl_nr", "next_dt").toDF(
        "dq_type_dc", "last_nr", "last_etl_nr", "resolved_etl_nr", "resolved_dt"
    )
    with_dates = episodes.join(starts, ["dq_type_dc", "first_nr"]).join(
        ends, ["dq_type_dc", "last_nr"]
    )
    return with_dates.select(
        *_RECORD_KEY,
        "episode_nr",
        "first_etl_nr",
        "last_etl_nr",
        "audit_cnt",
        "resolved_etl_nr",
        days_between("first_dt", "resolved_dt").alias("open_days"),
    )


def audit_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the audit log for missing details, missing headers and count mismatches."""
    counts = (
        read_audit_details(spark, data_dir)
        .groupBy("dq_header_sk")
        .agg(
            count("*").alias("detail_cnt"),
            (count("*") - count_distinct("dq_detail_sk")).alias("repeated_cnt"),
        )
    )
    joined = read_audit_headers(spark, data_dir).join(counts, "dq_header_sk", "full")
    status = col("status_cd")
    detail_cnt = col("detail_cnt")
    finding = (
        when(status.isNull(), "NO_HEADER")
        .when((status == CHECK_PASSED) & (detail_cnt > 0), "DETAILS_ON_PASS")
        .when((status == CHECK_FAILED) & (detail_cnt == 0), "DETAILS_MISSING")
        .when(col("failed_cnt") != detail_cnt, "COUNT_DIFFERS")
        .otherwise("OK")
    )
    return joined.fillna(0, ["detail_cnt", "repeated_cnt"]).select(
        "dq_header_sk",
        "dq_type_dc",
        "etl_nr",
        "failed_cnt",
        "detail_cnt",
        "repeated_cnt",
        finding.alias("finding"),
    )
