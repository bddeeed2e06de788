"""Business classifications for order lines and audit checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from tallyhouse.functions.columns import ColumnOrName, as_column

# Source system statuses. Comparisons are case- and whitespace-sensitive.
ORDER_CANCELLED = "CANCELLED"
ORDER_DELIVERED = "DELIVERED"
PAYMENT_COMPLETED = "COMPLETED"
PAYMENT_FAILED = "FAILED"

# Values of the fact table's revenue_impact_status column.
REVENUE_REALIZED = "REVENUE_REALIZED"
REVENUE_PENDING = "REVENUE_PENDING"
REVENUE_LOST = "REVENUE_LOST"

# Values of the audit status_cd column.
CHECK_PASSED = "P"
CHECK_FAILED = "F"


def value_segment(amount: ColumnOrName, low: int = 50, high: int = 200) -> Column:
    """Segment a line amount by value. MID_VALUE includes both bounds; null maps to LOW_VALUE."""
    amount = as_column(amount)
    return (
        when(amount > high, "HIGH_VALUE")
        .when(amount >= low, "MID_VALUE")
        .otherwise("LOW_VALUE")
    )


def revenue_status(order_status: ColumnOrName, payment_status: ColumnOrName) -> Column:
    """Classify line revenue as lost, realized or pending. Cancellation overrides payment status."""
    payment_status = as_column(payment_status)
    is_lost = (as_column(order_status) == ORDER_CANCELLED) | (
        payment_status == PAYMENT_FAILED
    )
    return (
        when(is_lost, REVENUE_LOST)
        .when(payment_status == PAYMENT_COMPLETED, REVENUE_REALIZED)
        .otherwise(REVENUE_PENDING)
    )


def check_status(failed_cnt: ColumnOrName = "failed_cnt") -> Column:
    """Return ``CHECK_PASSED`` if the failure count is zero, otherwise ``CHECK_FAILED``."""
    return when(as_column(failed_cnt) == 0, CHECK_PASSED).otherwise(CHECK_FAILED)
