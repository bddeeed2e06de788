"""Tests for monitors and reports on small synthetic datasets with hand-computed results."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans.audits import log_reports
from tallyhouse.plans.monitors import coverage
from tallyhouse.plans.reports import customers, fulfilment, payments, revenue
from tallyhouse.streaming.payment_events import stream_payment_bursts
from tests.support import to_multiset, write_inputs
from tests.test_batches import SHOP_TABLES

NOON = datetime(2025, 9, 1, 12)
SEPTEMBER = date(2025, 9, 1)


def after(minutes):
    return NOON + timedelta(minutes=minutes)


def make_payment_attempt(payment_id, order_id, status, minute, amount=10):
    return payment_id, order_id, "CARD", status, Decimal(amount), after(minute), None


def header(header_key, etl_nr, status, failed_cnt):
    return (
        header_key,
        "T",
        "CHECK",
        date(2025, 9, etl_nr),
        status,
        failed_cnt,
        9,
        etl_nr,
        NOON,
        "S",
    )


def detail(header_key, order_id):
    failed_values = {"src_failed_value_txt": "3.00", "tgt_failed_value_txt": "2.50"}
    return {
        "dq_header_sk": header_key,
        "key_cde_txt": f"ORDER_ID={order_id}",
        **failed_values,
    }


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(
        spark, write_inputs(tmp_path / job.__name__, **tables)
    )


def test_unseen_batches_reports_only_batches_without_audit_header(run):
    unseen = run(
        coverage.unseen_batches,
        order_delta=[{"etl_nr": 5}, {"etl_nr": 6}, {"etl_nr": 6}],
        payment_delta=[{"etl_nr": 5}],
        audit_headers=[header(1, 5, "P", 0)],
    )
    assert to_multiset(unseen) == Counter([(6, "order", 2)])


def test_double_charge_requires_same_amount_within_one_hour(run):
    rows = [
        make_payment_attempt(n, 1, "COMPLETED", minute)
        for n, minute in ((1, 0), (1, 0), (2, 60), (3, 121))
    ]
    rows += [
        make_payment_attempt(4, 1, "COMPLETED", 5, amount=11),
        make_payment_attempt(5, 1, "FAILED", 6),
    ]
    double_charges = run(coverage.double_charge_check, payment_feed=rows)
    assert to_multiset(double_charges, "payment_id", "earlier_id") == Counter([(2, 1)])


def test_payment_burst_requires_three_distinct_attempts_in_one_session(run):
    rows = [
        make_payment_attempt(n, 1, "FAILED", minute)
        for n, minute in enumerate([0, 30, 60, 90, 121, 122])
    ]
    rows += [make_payment_attempt(9, 2, "FAILED", 0)] * 3 + [
        make_payment_attempt(8, 1, "COMPLETED", 100)
    ]
    assert to_multiset(run(stream_payment_bursts, payment_feed=rows)) == Counter(
        [(1, NOON, after(90), 4)]
    )


def test_failed_payment_is_recovered_only_by_later_completed_payment(run):
    statuses = ["FAILED", "FAILED", "COMPLETED", "FAILED"]
    rows = [
        make_payment_attempt(n, 1, status, 5 * n) for n, status in enumerate(statuses)
    ]
    rows += [
        make_payment_attempt(7, 2, "COMPLETED", 0),
        make_payment_attempt(8, 2, "FAILED", 0),
    ]
    assert to_multiset(
        run(payments.payment_retry_recovery, payment_feed=rows)
    ) == Counter([(1, NOON, after(10), 2, 10, "CARD"), (2, NOON, None, 1, None, None)])


def test_revenue_reports_on_shop_tables(run):
    total = run(revenue.revenue_rollup, **SHOP_TABLES).where("depth = 0")
    assert to_multiset(total) == Counter(
        [(0, None, None, None, 6, Decimal("200.05"), 50, 250)]
    )
    aging = run(revenue.pending_revenue_aging, **SHOP_TABLES)
    assert to_multiset(aging) == Counter([("GB", "UP_TO_30", 1, 1, 50, 50)])
    ranking = run(customers.customer_value, **SHOP_TABLES)
    assert to_multiset(
        ranking, "customer_id", "order_cnt", "realized_amount", "value_rank"
    ) == Counter(
        [(1, 1, Decimal("200.05"), 1), (2, 3, 0, 2), (3, 1, 0, 3), (99, 1, 0, 4)]
    )
    processing_days = run(fulfilment.processing_days_distribution, **SHOP_TABLES)
    assert to_multiset(processing_days) == Counter([("US", "WEB", 1, 1, 1.0)])


def test_reports_on_stored_fact_table(run):
    line_items = [
        (1, 8, "A", 5, -2),
        (1, 8, "B", 5, -2),
        (2, 9, "B", 7, 4),
        (3, 9, "A", 6, 10),
    ]
    fact = [
        {
            "order_id": order_id,
            "order_date": date(2025, month, 9),
            "product_code": product,
            "line_item_amount": Decimal(amount),
            "pay_latency_minutes": minutes,
            "revenue_impact_status": "REVENUE_REALIZED",
        }
        for order_id, month, product, amount, minutes in line_items
    ]
    top_products = run(revenue.top_products, stored_fact=fact).where("product_rank = 1")
    assert to_multiset(top_products, "product_code", "realized_amount") == Counter(
        [("A", 5), ("B", 7)]
    )
    segment_mix = run(revenue.value_segment_mix, stored_fact=fact)
    assert to_multiset(segment_mix, "line_amount", "amount_change") == Counter(
        [(10, None), (13, 3)]
    )
    latency = run(payments.payment_latency, stored_fact=fact)
    assert to_multiset(latency) == Counter([(None, None, 3, 1, 4.0, 4, 10, 10, 10)])


def test_cohort_retention_and_order_status_transitions(run):
    accounts = [{"customer_id": n, "created_ts": NOON} for n in (1, 2)]
    base_order = {"order_id": 1, "customer_id": 1, "created_ts": datetime(2025, 11, 30)}
    versions = [
        base_order | {"order_status": status, "updated_ts": after(minute)}
        for status, minute in (("PLACED", 0), ("PLACED", 30), ("SHIPPED", 90))
    ]
    cohorts = run(
        customers.cohort_retention, customer_feed=accounts, order_feed=versions
    )
    assert to_multiset(cohorts) == Counter([(SEPTEMBER, 2, 2, 1, 0.5)])
    transitions = run(fulfilment.order_status_transitions, order_feed=versions)
    assert to_multiset(transitions) == Counter([("PLACED", "SHIPPED", 1, 1, 1.5, 1.5)])


def test_audit_log_reports(run):
    # Order 7 fails, is fixed in the third audit and fails again. Order 8 fails only in the first.
    audits = [(10, 1, "F", 2), (20, 2, "F", 1), (40, 4, "P", 0), (80, 8, "F", 5)]
    audit_log = {
        "audit_headers": [header(*audit) for audit in audits],
        "audit_details": [
            detail(*pair) for pair in ((10, 7), (10, 8), (20, 7), (80, 7), (99, 7))
        ],
    }
    turnover = run(log_reports.audit_failure_turnover, **audit_log)
    assert to_multiset(
        turnover, "etl_nr", "new_cnt", "persisting_cnt", "resolved_cnt"
    ) == Counter([(1, 2, 0, 0), (2, 0, 1, 1), (4, 0, 0, 1), (8, 1, 0, 0)])
    assert to_multiset(
        run(log_reports.audit_failure_episodes, **audit_log).drop("dq_type_dc")
    ) == Counter(
        [
            ("ORDER_ID=7", 1, 1, 2, 2, 4, 3),
            ("ORDER_ID=7", 2, 8, 8, 1, None, None),
            ("ORDER_ID=8", 1, 1, 1, 1, 2, 1),
        ]
    )
    batch_report = run(log_reports.audit_batch_report, **audit_log)
    assert to_multiset(batch_report, "etl_nr", "order_id", "difference") == Counter(
        [(8, 7, Decimal("0.50"))]
    )
    findings = run(log_reports.audit_integrity, **audit_log).where("finding != 'OK'")
    expected = [(80, "COUNT_DIFFERS"), (99, "NO_HEADER")]
    assert to_multiset(findings, "dq_header_sk", "finding") == Counter(expected)
