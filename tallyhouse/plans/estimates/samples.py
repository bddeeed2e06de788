"""Audits on a stratified sample that is persisted for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, count_if, greatest, least, lit

from tallyhouse.functions.money import is_gross_mismatch
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.sources.inputs import read_stored_fact
from tallyhouse.sources.tables import Warehouse

SAMPLE_SIZE_DIVISOR = 10
MIN_SAMPLE_SIZE = 100


def _sample_size(row_cnt: Column) -> Column:
    return least(
        row_cnt, greatest(ceil(row_cnt / SAMPLE_SIZE_DIVISOR), lit(MIN_SAMPLE_SIZE))
    )


def sampled_gross_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Store a deterministic sample and estimate the gross audit failure rate per country."""
    fact = read_stored_fact(spark, data_dir)
    sample = stratified_sample(fact, ["country_code"], _sample_size, seed)
    stored_sample = (
        Warehouse(spark, warehouse_dir).table("fct_order_audit_sample").store(sample)
    )
    failed_cnt = count_if(is_gross_mismatch())
    return stored_sample.groupBy("country_code").agg(
        F.max("group_cnt").alias("total_cnt"),
        count("*").alias("sample_cnt"),
        failed_cnt.alias("sample_failed_cnt"),
        (failed_cnt / count("*")).alias("failure_rate"),
    )
