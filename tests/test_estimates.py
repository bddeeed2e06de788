"""Tests for approximate aggregates and sampling against exact DuckDB results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from math import ceil, sqrt

import pytest

from tallyhouse.plans.estimates import samples, sql, summaries
from tallyhouse.sources.inputs import read_stored_fact
from tests.support import to_multiset, connect_duckdb, write_inputs


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, test_data, awkward_dir, empty_dir):
    data_dirs = {
        "sample": str(test_data / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def query_duckdb(data_dir, statement):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def test_distinct_buyer_and_order_counts_are_within_tolerance(spark, data_dir):
    exact_rows = query_duckdb(data_dir, sql.PRODUCT_BUYERS)
    estimates = summaries.approx_product_buyers(spark, data_dir).collect()
    for estimate, exact in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_latency_percentile_ranks_are_within_tolerance(spark, data_dir):
    exact_rows = query_duckdb(data_dir, sql.SORTED_LATENCIES)
    groups = {(month, mode): latencies for month, mode, latencies in exact_rows}
    rows = summaries.approx_latency_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(groups)
    for month, mode, percentile, count, minutes in rows:
        latencies = groups[month, mode]
        min_rank = bisect_left(latencies, minutes) + 1
        max_rank = bisect_right(latencies, minutes)
        tolerance = count / 200 + 1
        assert count == len(latencies) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_heavy_hitters_are_detected_with_counts_within_tolerance(spark, data_dir):
    rows = summaries.approx_heavy_keys(spark, data_dir).collect()
    exact_rows = query_duckdb(data_dir, sql.ROWS_PER_KEY)
    for column in ("product_code", "customer_id"):
        exact_counts = {
            value: count for name, value, count in exact_rows if name == column
        }
        total = sum(exact_counts.values())
        estimates = {row.value_txt: row for row in rows if row.column_nm == column}
        assert {
            value for value, count in exact_counts.items() if count >= total * 0.005
        } <= estimates.keys()
        for value, row in estimates.items():
            assert row.total_cnt == total and exact_counts[value] >= total * 0.003
            assert abs(row.row_estimate - exact_counts[value]) <= total / 1000


def test_stratified_sample_has_expected_size_and_failure_rate(
    spark, data_dir, warehouse
):
    exact_rows = query_duckdb(data_dir, sql.FAILURE_RATES)
    audit = samples.sampled_gross_audit(spark, data_dir, warehouse.root).collect()
    audit_by_country = {row.country_code: row for row in audit}
    assert len(audit_by_country) == len(exact_rows)
    for country, total, rate in exact_rows:
        row, size = audit_by_country[country], min(total, max(100, ceil(total / 10)))
        assert (row.total_cnt, row.sample_cnt) == (total, size)
        assert abs(row.failure_rate - rate) <= (
            1e-12 if size == total else 2.5 / sqrt(size)
        )
    sample = warehouse.table("fct_order_audit_sample").read()
    assert (
        sample.drop("group_cnt").exceptAll(read_stored_fact(spark, data_dir)).isEmpty()
    )


def test_sampling_treats_duplicates_independently_and_is_deterministic_per_seed(
    spark, warehouse, tmp_path
):
    amount = Decimal(1)
    invalid_row = {
        "line_item_amount": amount,
        "tax_amount": amount,
        "gross_amount": amount,
    }
    rows = [invalid_row] * 3000 + [{"order_id": order_id} for order_id in range(6000)]

    def draw_sample(dir_name, fact_rows, seed):
        data_dir = write_inputs(tmp_path / dir_name, stored_fact=fact_rows)
        (result,) = samples.sampled_gross_audit(
            spark, data_dir, warehouse.root, seed
        ).collect()
        assert result.failure_rate == pytest.approx(1 / 3, abs=0.06)
        return to_multiset(warehouse.table("fct_order_audit_sample").read())

    assert (
        draw_sample("a", rows, 1)
        == draw_sample("b", rows[::-1], 1)
        != draw_sample("c", rows, 2)
    )
