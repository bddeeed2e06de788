"""Payment stream jobs: deduplication, order matching and failure burst detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, inline, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import minutes_between
from tallyhouse.functions.labels import PAYMENT_COMPLETED, PAYMENT_FAILED
from tallyhouse.operators.joins import find_unmatched_keys, union_all
from tallyhouse.operators.temporal import as_of_join, sessionize
from tallyhouse.sources.inputs import ORDERS, PAYMENTS
from tallyhouse.sources.schemas import (
    BIGINT,
    PAYMENT,
    TEXT,
    TIMESTAMP,
    conform_to_schema,
    schema_of,
)
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.runner import (
    run_available_now,
    create_batch_writer,
    stream_deliveries,
    stream_feed,
)
from tallyhouse.streaming.state import BucketedStore, UpsertStore


def _extend_history(
    history: BucketedStore, events: DataFrame, load_nr: int
) -> DataFrame:
    """Append new events and return the full deduplicated history of the affected orders."""
    history.append(events, load_nr)
    return history.matching(events).distinct()


class PaymentVersionDeduplicator:
    """Deduplicate payment versions, excluding those known before the stream started."""

    def __init__(self, warehouse: Warehouse, known: DataFrame):
        self.warehouse = warehouse
        self.known = BucketedStore(
            warehouse, "payment_versions_known", PAYMENTS.key, PAYMENT
        )
        self.known.derive(lambda df: conform_to_schema(df, PAYMENT), known)
        self.emitted = warehouse.table("payment_versions", PAYMENT)

    def writers(self, payments: DataFrame) -> list[DataStreamWriter]:
        """Return writers that append the previously unseen versions in each micro-batch."""
        versions = conform_to_schema(payments, PAYMENT).dropDuplicates()
        return [
            create_batch_writer(
                versions, self.warehouse, "payment_versions", self._load
            )
        ]

    def _load(self, versions: DataFrame, load_nr: int) -> None:
        known = self.known.matching(versions)
        self.emitted.append(
            find_unmatched_keys(versions, known, PAYMENT.names), load_nr
        )


def stream_payment_dedup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Emit each new payment version exactly once from an at-least-once stream."""
    job = PaymentVersionDeduplicator(
        Warehouse(spark, warehouse_dir), PAYMENTS.read(spark, data_dir)
    )
    run_available_now(job.writers(stream_deliveries(job.warehouse, data_dir, PAYMENTS)))
    return job.emitted.read()


class PaymentMatcher:
    """Track whether each order was paid within the deadline.

    An order is ``TIMED_OUT`` until a payment made within the deadline arrives, however late.
    """

    _EVENTS = schema_of(order_id=BIGINT, created_ts=TIMESTAMP, paid_ts=TIMESTAMP)
    _OUTCOMES = schema_of(
        order_id=BIGINT,
        created_ts=TIMESTAMP,
        outcome=TEXT,
        paid_ts=TIMESTAMP,
        pay_latency_minutes=BIGINT,
    )

    def __init__(self, warehouse: Warehouse, deadline: timedelta = timedelta(hours=24)):
        self.warehouse = warehouse
        self.deadline = deadline
        self.events = BucketedStore(
            warehouse, "order_payment_events", "order_id", self._EVENTS
        )
        order_keys = ["order_id", "created_ts"]
        self.outcomes = UpsertStore(
            warehouse, "order_payment_outcomes", self._OUTCOMES, order_keys
        )

    def writers(self, orders: DataFrame, payments: DataFrame) -> list[DataStreamWriter]:
        """Return writers that recompute outcomes for orders with new events in either stream."""
        completed_payments = payments.where(col("payment_status") == PAYMENT_COMPLETED)
        events = union_all(
            [
                orders.select("order_id", "created_ts"),
                completed_payments.select(
                    "order_id", col("payment_ts").alias("paid_ts")
                ),
            ]
        ).where(all_not_null("order_id", coalesce("created_ts", "paid_ts")))
        return [
            create_batch_writer(events, self.warehouse, "payment_matcher", self._load)
        ]

    def _load(self, events: DataFrame, load_nr: int) -> None:
        with cached(_extend_history(self.events, events, load_nr)) as history:
            self.outcomes.update(self._decide(history), load_nr)

    def _decide(self, history: DataFrame) -> DataFrame:
        orders, payments = (
            history.where(all_not_null(ts_col)).select("order_id", ts_col)
            for ts_col in ("created_ts", "paid_ts")
        )
        matched_df = as_of_join(
            orders, payments, ["order_id"], "created_ts", "paid_ts", forward=True
        )
        is_on_time = col("paid_ts") - col("created_ts") <= self.deadline
        return matched_df.withColumns(
            {
                "outcome": when(is_on_time, "PAID").otherwise("TIMED_OUT"),
                "paid_ts": when(is_on_time, col("paid_ts")),
                "pay_latency_minutes": when(
                    is_on_time, minutes_between("created_ts", "paid_ts")
                ),
            }
        )


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match the order stream with the payment stream, and flag orders not paid within 24 hours."""
    job = PaymentMatcher(Warehouse(spark, warehouse_dir))
    run_available_now(
        job.writers(
            *(stream_feed(job.warehouse, data_dir, feed) for feed in (ORDERS, PAYMENTS))
        )
    )
    return job.outcomes.read()


class FailureBurstDetector:
    """Sessionize failed payment attempts per order. A late attempt can merge two sessions."""

    _ATTEMPTS = schema_of(order_id=BIGINT, payment_id=BIGINT, payment_ts=TIMESTAMP)
    _BURST = schema_of(first_ts=TIMESTAMP, last_ts=TIMESTAMP, attempt_cnt=BIGINT)
    # Bursts are separated by the session gap, so the time range bounds each order's array size.
    _BURSTS = schema_of(order_id=BIGINT, bursts=ArrayType(_BURST))

    def __init__(
        self, warehouse: Warehouse, gap_minutes: int = 30, min_attempts: int = 3
    ):
        self.warehouse = warehouse
        self.gap_minutes = gap_minutes
        self.min_attempts = min_attempts
        self.attempts = BucketedStore(
            warehouse, "failed_attempts", "order_id", self._ATTEMPTS
        )
        self.bursts = UpsertStore(
            warehouse, "payment_bursts", self._BURSTS, ["order_id"]
        )

    def writers(self, payments: DataFrame) -> list[DataStreamWriter]:
        """Return writers that recompute bursts for orders with failures in each micro-batch."""
        failed_payments = payments.where(col("payment_status") == PAYMENT_FAILED)
        attempts = conform_to_schema(failed_payments, self._ATTEMPTS).where(
            all_not_null(*self._ATTEMPTS.names)
        )
        return [
            create_batch_writer(attempts, self.warehouse, "failure_bursts", self._load)
        ]

    def read(self) -> DataFrame:
        """Return one row per burst, including those that a later attempt may still extend."""
        return self.bursts.read().select("order_id", inline("bursts"))

    def _load(self, attempts: DataFrame, load_nr: int) -> None:
        history = _extend_history(self.attempts, attempts, load_nr)
        sessions = sessionize(history, ["order_id"], "payment_ts", self.gap_minutes)
        bursts_by_order = sessions.where(col("event_cnt") >= self.min_attempts).groupBy(
            "order_id"
        )
        burst_array = collect_list(struct("first_ts", "last_ts", "event_cnt")).alias(
            "bursts"
        )
        # Sessions only grow, so an order that had a burst still has one and no deletes are needed.
        self.bursts.update(bursts_by_order.agg(burst_array), load_nr)


def stream_payment_bursts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect bursts of failed payment attempts per order in the payment stream."""
    job = FailureBurstDetector(Warehouse(spark, warehouse_dir))
    run_available_now(job.writers(stream_feed(job.warehouse, data_dir, PAYMENTS)))
    return job.read()
