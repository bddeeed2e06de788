"""DuckDB reference queries used to test the model jobs, excluding prediction columns."""

from __future__ import annotations

from tallyhouse.plans.loads.sql import minute_boundaries

_UNIQUE_ORDERS = (
    "FROM order_feed QUALIFY count(order_id) OVER (PARTITION BY order_id) = 1"
)
_UNIQUE_PAYMENTS = (
    "FROM payment_feed QUALIFY count(payment_id) OVER (PARTITION BY payment_id) = 1"
)

HELD_OUT_ORDERS = f"""
SELECT order_id,
       (order_status = 'CANCELLED'
        OR order_id IN (SELECT order_id FROM payment_feed WHERE payment_status = 'FAILED')) IS TRUE
           AS lost
FROM ({_UNIQUE_ORDERS}) WHERE created_ts >= TIMESTAMP '2025-07-01'
"""

HELD_OUT_PAYMENTS = f"""
SELECT payment_id, {minute_boundaries("created_ts", "payment_ts")} AS pay_latency_minutes
FROM ({_UNIQUE_PAYMENTS}) JOIN ({_UNIQUE_ORDERS}) USING (order_id)
WHERE pay_latency_minutes >= 0 AND created_ts >= TIMESTAMP '2025-07-01'
"""

HELD_OUT_DAYS = """
WITH placed AS (
    SELECT channel, created_ts::DATE AS forecast_dt, order_id FROM order_feed
    WHERE order_id IS NOT NULL AND channel IS NOT NULL
),
channels AS (
    SELECT DISTINCT channel FROM placed WHERE forecast_dt BETWEEN '2025-01-01' AND '2025-08-03'
)
SELECT channel, forecast_dt, count(DISTINCT order_id) AS actual_cnt
FROM (SELECT channel, DATE '2025-08-04' + unnest(range(28))::INT AS forecast_dt FROM channels)
LEFT JOIN placed USING (channel, forecast_dt) GROUP BY ALL
"""

CUSTOMER_PURCHASE_FEATURES = """
WITH placed AS (
    SELECT customer_id, order_id, max(created_ts)::DATE AS latest FROM order_feed
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND created_ts IS NOT NULL GROUP BY ALL
)
SELECT customer_id, DATE '2025-09-16' - max(latest) AS recency_days,
       count(DISTINCT order_id) AS order_cnt, ifnull(sum(amount), 0)::DECIMAL(32, 2) AS total_amount
FROM placed LEFT JOIN order_item_feed USING (order_id) GROUP BY customer_id
"""
