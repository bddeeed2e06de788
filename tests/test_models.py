"""Tests for model accuracy on holdout data and robustness to edge cases and missing data."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import numpy as np
import pytest

from tallyhouse.plans.models import (
    anomalies,
    forecast,
    latency,
    revenue_loss,
    segments,
    sql,
)
from tallyhouse.sources.inputs import read_feeds, read_stored_fact
from tallyhouse.sources.schemas import FACT
from tests.awkward_tables import DST_TRANSITION
from tests.support import assert_matches_sql, to_multiset, create_df, write_inputs


@pytest.fixture
def data_dir(test_data):
    return str(test_data / "sf0.01")


def test_loss_model_meets_holdout_auc_and_can_be_reloaded(spark, data_dir, warehouse):
    scored = revenue_loss.revenue_loss_model(spark, data_dir, warehouse.root)
    orders = scored.toPandas()
    num_pos = orders.lost.sum()
    num_neg = (~orders.lost).sum()
    rank_sum = orders.loss_probability.rank()[orders.lost].sum()
    assert (rank_sum - num_pos * (num_pos + 1) / 2) / (num_pos * num_neg) >= 0.68
    assert orders.loss_probability.mean() == pytest.approx(orders.lost.mean(), abs=0.03)

    examples = revenue_loss.order_examples(read_feeds(spark, data_dir))
    rescored = revenue_loss.score_orders(
        revenue_loss.load_loss_model(warehouse), examples
    )
    assert to_multiset(scored) <= to_multiset(rescored, *scored.columns)


@pytest.mark.parametrize("past_statuses", [[], ["PLACED"], ["CANCELLED", "CANCELLED"]])
def test_loss_model_handles_minimal_training_data(spark, tmp_path, past_statuses):
    orders = [
        {
            "order_id": order_id,
            "order_status": status,
            "created_ts": datetime(2025, 1, 1),
        }
        for order_id, status in enumerate(past_statuses)
    ]
    orders.append({"order_id": 9, "channel": "NEW", "created_ts": datetime(2025, 7, 1)})
    data_dir = write_inputs(tmp_path, order_feed=orders)
    (scored,) = revenue_loss.revenue_loss_model(spark, data_dir).collect()
    assert 0 <= scored.loss_probability <= 1


def test_latency_model_halves_median_baseline_error(spark, data_dir, warehouse):
    payments = latency.payment_latency_model(spark, data_dir, warehouse.root).toPandas()
    median = (
        warehouse.table("payment_latency_model")
        .read()
        .where("depth = 0")
        .first()
        .minutes[0]
    )
    actual = np.log1p(payments.pay_latency_minutes)
    error = (np.log1p(payments.predicted_minutes) - actual).abs().mean()
    assert error <= 0.5 * (np.log1p(median) - actual).abs().mean()


def test_latency_model_falls_back_to_coarser_medians_for_unseen_combinations(spark):
    schema = "payment_mode string, channel string, pay_latency_minutes bigint"
    train = (
        [("CARD", "WEB", 1)] * 10
        + [("CARD", None, 5)] * 20
        + [("INVOICE", "WEB", 900)] * 40
    )
    model = latency.fit_latency_model(create_df(spark, schema, train))
    holdout = [
        ("CARD", "WEB", 1),
        ("CARD", None, 5),
        ("CARD", "NEW", 5),
        (None, "WEB", 900),
    ]
    predicted = latency.predict_latency(
        model, create_df(spark, schema, holdout)
    ).collect()
    assert [row.predicted_minutes - row.pay_latency_minutes for row in predicted] == [
        0
    ] * 4


def test_forecast_outperforms_historical_mean_baseline(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    days = forecast.order_volume_forecast(spark, data_dir).toPandas()
    orders = read_feeds(spark, data_dir).orders
    history = forecast.daily_orders(
        orders, date(2025, 1, 1), date(2025, 8, 3)
    ).toPandas()
    means = history.groupby("channel").actual_cnt.mean()
    assert days.channel.value_counts().to_dict() == dict.fromkeys(means.index, 28)
    baseline_error = (days.channel.map(means) - days.actual_cnt).abs().sum()
    assert (days.forecast_cnt - days.actual_cnt).abs().sum() <= 0.6 * baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    dates = [date(2025, 1, 6) + timedelta(days=n) for n in range(63)]
    counts = {day: 200 if day.weekday() == 5 else 100 for day in dates}
    counts |= {dates[10]: 0, dates[50]: 900} | dict.fromkeys(dates[56:], 7)
    schema = "channel string, day date, actual_cnt bigint"
    daily_df = create_df(
        spark, schema, [("WEB", day, count) for day, count in counts.items()]
    )
    predictions = forecast.forecast_days(daily_df, dates[55]).orderBy("day").collect()
    assert [row.forecast_cnt for row in predictions] == pytest.approx(
        [100] * 5 + [200, 100]
    )


def test_segments_explain_most_of_the_variance(spark, data_dir):
    customers = segments.customer_segments(spark, data_dir).toPandas()
    features = customers[["recency_days"]].assign(
        orders=np.log1p(customers.order_cnt),
        spend=np.log1p(customers.total_amount.astype(float).clip(lower=0)),
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(customers.segment).transform("mean")
    assert set(customers.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.35 * (scaled**2).sum().sum()


def test_identical_customers_share_a_segment(spark, tmp_path):
    orders = [
        {"order_id": n, "customer_id": n, "created_ts": datetime(2025, 9, 1)}
        for n in (1, 2)
    ]
    result = segments.customer_segments(
        spark, write_inputs(tmp_path, order_feed=orders)
    )
    assert set(to_multiset(result)) == {(1, 15, 1, 0, 0), (2, 15, 1, 0, 0)}


def test_injected_anomalies_get_the_highest_scores(spark):
    def make_line_item(order_id, price=20, quantity=1, **overrides):
        return {
            "order_id": order_id,
            "product_code": "cheap",
            "quantity": quantity,
            "unit_price": Decimal(price),
            "line_item_amount": Decimal(price * quantity),
            "payment_mode": "CARD",
            "pay_latency_minutes": 5,
            "payment_status": "COMPLETED",
            "revenue_impact_status": "REVENUE_REALIZED",
        } | overrides

    invoice_fields = {
        "product_code": "dear",
        "payment_mode": "INVOICE",
        "pay_latency_minutes": 9000,
    }
    normal_rows = [make_line_item(n, quantity=1 + n % 3) for n in range(150)]
    normal_rows += [make_line_item(n, price=2000, **invoice_fields) for n in range(50)]
    injected = {
        "PRICE": make_line_item(-1, price=2000),
        "QUANTITY": make_line_item(-2, quantity=9999),
        "AMOUNT": make_line_item(-3, line_item_amount=Decimal(200)),
        "LATENCY": make_line_item(-4, pay_latency_minutes=9000),
        "STATUS": make_line_item(-5, payment_status="FAILED"),
    }
    scored = anomalies.score_anomalies(
        create_df(spark, FACT, normal_rows + list(injected.values()))
    )
    top_rows = sorted(scored.collect(), key=lambda row: -row.anomaly_score)[
        : len(injected)
    ]
    assert {row.main_signal: row.order_id for row in top_rows} == {
        signal: row["order_id"] for signal, row in injected.items()
    }


@pytest.mark.parametrize(
    "job",
    [
        revenue_loss.revenue_loss_model,
        partial(latency.payment_latency_model, cutoff=DST_TRANSITION),
        forecast.order_volume_forecast,
        segments.customer_segments,
        anomalies.fact_anomaly_scores,
    ],
)
def test_predictions_are_finite_on_edge_case_data(
    cluster_like_spark, awkward_dir, empty_dir, job
):
    rows = job(cluster_like_spark, awkward_dir).drop("main_signal").collect()
    predictions = np.array([row[-1] for row in rows], float)
    assert (
        predictions.size and np.isfinite(predictions).all() and (predictions >= 0).all()
    )
    assert job(cluster_like_spark, empty_dir).isEmpty()


def test_every_fact_row_gets_one_anomaly_score(spark, awkward_dir):
    scored = anomalies.fact_anomaly_scores(spark, awkward_dir)
    assert scored.count() == read_stored_fact(spark, awkward_dir).count()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (revenue_loss.revenue_loss_model, sql.HELD_OUT_ORDERS),
        (latency.payment_latency_model, sql.HELD_OUT_PAYMENTS),
        (forecast.order_volume_forecast, sql.HELD_OUT_DAYS),
        (segments.customer_segments, sql.CUSTOMER_PURCHASE_FEATURES),
    ],
    ids=["loss", "latency", "forecast", "segments"],
)
def test_scored_rows_match_reference_sql(spark, test_data, awkward_dir, job, statement):
    for input_dir in (str(test_data / "sf0.001"), awkward_dir):
        result = job(spark, input_dir)
        assert_matches_sql(result.drop(result.columns[-1]), statement, input_dir)
