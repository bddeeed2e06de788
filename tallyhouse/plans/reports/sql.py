"""DuckDB reference queries over the input tables, used to test the report jobs."""

from __future__ import annotations

from tallyhouse.plans.audits.sql import ORDER_MONTH
from tallyhouse.plans.loads.sql import ORDER_FACT, minute_boundaries, versions
from tallyhouse.sources.inputs import ORDERS


def _sum_line_amount_sql(condition: str = "true") -> str:
    return f"ifnull(sum(line_item_amount) FILTER ({condition}), 0)::DECIMAL(22, 2)"


REVENUE_ROLLUP = f"""
SELECT (3 - grouping(order_month) - grouping(country_code) - grouping(channel))::INT AS depth,
       order_month, country_code, channel, count(*) AS row_cnt,
       {_sum_line_amount_sql("revenue_impact_status = 'REVENUE_REALIZED'")} AS realized_amount,
       {_sum_line_amount_sql("revenue_impact_status = 'REVENUE_PENDING'")} AS pending_amount,
       {_sum_line_amount_sql("revenue_impact_status = 'REVENUE_LOST'")} AS lost_amount
FROM (SELECT *, {ORDER_MONTH} AS order_month FROM ({ORDER_FACT}))
GROUP BY ROLLUP (order_month, country_code, channel) HAVING row_cnt > 0
"""

PENDING_REVENUE_BY_AGE = f"""
SELECT country_code,
       CASE WHEN days > 90 THEN 'OVER_90' WHEN days > 30 THEN 'UP_TO_90'
            WHEN days > 7 THEN 'UP_TO_30' WHEN days <= 7 THEN 'UP_TO_7'
            ELSE 'UNKNOWN' END AS age_band,
       count(DISTINCT order_id) AS order_cnt, count(DISTINCT customer_id) AS customer_cnt,
       {_sum_line_amount_sql()} AS pending_amount,
       {_sum_line_amount_sql("payment_status IS NULL")} AS no_payment_amount
FROM (SELECT *, DATE '2025-09-16' - order_date AS days FROM ({ORDER_FACT}))
WHERE revenue_impact_status = 'REVENUE_PENDING' GROUP BY ALL
"""

SEGMENT_MIX = f"""
WITH cells AS (
    SELECT {ORDER_MONTH} AS order_month, channel, order_value_segment, count(*) AS row_cnt,
           {_sum_line_amount_sql()} AS line_amount
    FROM stored_fact WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT cell.*,
       cell.row_cnt / sum(cell.row_cnt) OVER (PARTITION BY cell.order_month, cell.channel)
           AS row_share,
       (cell.line_amount - prior.line_amount)::DECIMAL(23, 2) AS amount_change
FROM cells cell LEFT JOIN cells prior
  ON prior.order_month + INTERVAL 1 MONTH = cell.order_month
 AND prior.channel IS NOT DISTINCT FROM cell.channel
 AND prior.order_value_segment IS NOT DISTINCT FROM cell.order_value_segment
"""

TOP_PRODUCTS = f"""
WITH products AS (
    SELECT {ORDER_MONTH} AS order_month, country_code, product_code,
           {_sum_line_amount_sql()} AS realized_amount, ifnull(sum(quantity), 0)::BIGINT AS total_qty,
           count(DISTINCT order_id) AS order_cnt
    FROM stored_fact
    WHERE revenue_impact_status = 'REVENUE_REALIZED'
      AND product_code IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, country_code, (row_number() OVER market)::INT AS product_rank,
       product_code, realized_amount, total_qty, order_cnt
FROM products
WINDOW market AS (
    PARTITION BY order_month, country_code ORDER BY realized_amount DESC, product_code
)
QUALIFY product_rank <= 10
"""

LATENCY_PERCENTILES = """
WITH payments AS (
    SELECT DISTINCT order_id, payment_ts, payment_mode, channel, pay_latency_minutes AS latency
    FROM stored_fact WHERE latency IS NOT NULL
),
gathered AS (
    SELECT payment_mode, channel, count(*) AS payment_cnt,
           count(*) FILTER (latency < 0) AS negative_cnt, avg(latency) AS mean_minutes,
           list(latency ORDER BY latency) AS ascending
    FROM payments GROUP BY ALL
)
SELECT * EXCLUDE (ascending),
       ascending[(payment_cnt * 50 + 99) // 100] AS p50_minutes,
       ascending[(payment_cnt * 90 + 99) // 100] AS p90_minutes,
       ascending[(payment_cnt * 99 + 99) // 100] AS p99_minutes,
       ascending[payment_cnt] AS max_minutes
FROM gathered
"""

PAYMENT_RECOVERIES = f"""
WITH attempts AS (
    SELECT *, min(payment_ts) FILTER (payment_status = 'FAILED') OVER (PARTITION BY order_id)
        AS first_failed_ts
    FROM (SELECT DISTINCT * FROM payment_feed WHERE order_id IS NOT NULL AND payment_ts IS NOT NULL)
),
followed AS (
    SELECT *, min(payment_ts) FILTER (payment_status = 'COMPLETED' AND payment_ts > first_failed_ts)
        OVER (PARTITION BY order_id) AS recovered_ts
    FROM attempts WHERE first_failed_ts IS NOT NULL
)
SELECT order_id, first_failed_ts, recovered_ts,
       count(*) FILTER (payment_status = 'FAILED' AND payment_ts < ifnull(recovered_ts, 'infinity'))
           AS failed_cnt,
       {minute_boundaries("first_failed_ts", "recovered_ts")} AS recovery_minutes,
       min(payment_mode) FILTER (payment_status = 'COMPLETED' AND payment_ts = recovered_ts)
           AS recovery_mode
FROM followed GROUP BY ALL
"""

PROCESSING_DAYS_SHARES = """
WITH histogram AS (
    SELECT country_code, channel,
           placed.updated_ts::DATE - placed.created_ts::DATE AS processing_days,
           count(DISTINCT order_id) AS order_cnt
    FROM order_feed placed JOIN customer_feed USING (customer_id)
    WHERE order_status = 'DELIVERED' AND order_id IS NOT NULL AND processing_days IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(order_cnt) OVER (market ORDER BY processing_days) / sum(order_cnt) OVER market
    AS within_share
FROM histogram WINDOW market AS (PARTITION BY country_code, channel)
"""

STATUS_TRANSITIONS = f"""
WITH moments AS (
    SELECT order_id, updated_ts, max(order_status) AS status FROM ({versions(ORDERS)})
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND updated_ts IS NOT NULL GROUP BY ALL
),
stays AS (
    FROM moments
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY updated_ts)
),
transitions AS (
    SELECT order_id, lag(status) OVER in_order AS from_status, status AS to_status,
           (epoch_us(updated_ts) - epoch_us(lag(updated_ts) OVER in_order)) / 3.6e9 AS duration
    FROM stays WINDOW in_order AS (PARTITION BY order_id ORDER BY updated_ts)
)
SELECT from_status, to_status, count(*) AS transition_cnt, count(DISTINCT order_id) AS order_cnt,
       avg(duration) AS mean_hours, max(duration) AS max_hours
FROM transitions WHERE from_status IS NOT NULL GROUP BY ALL
"""

CUSTOMER_RANKING = """
WITH placed AS (FROM order_feed WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
kept AS (
    SELECT customer_id, order_id FROM placed
    WHERE order_id IN (SELECT order_id FROM payment_feed WHERE payment_status = 'COMPLETED')
    EXCEPT SELECT customer_id, order_id FROM placed WHERE order_status = 'CANCELLED'
),
revenue AS (
    SELECT customer_id, sum(amount) AS earned FROM kept JOIN order_item_feed USING (order_id)
    GROUP BY ALL
),
customers AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_cnt, min(order_date) AS first_order_date,
           max(order_date) AS last_order_date, ifnull(earned, 0)::DECIMAL(32, 2) AS realized_amount
    FROM placed LEFT JOIN revenue USING (customer_id) GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS value_rank,
       sum(realized_amount) OVER ranking AS running_amount
FROM customers WINDOW ranking AS (ORDER BY realized_amount DESC, customer_id)
"""

COHORT_RETENTION = """
WITH members AS (
    SELECT customer_id, date_trunc('month', min(created_ts))::DATE AS cohort_month
    FROM customer_feed WHERE customer_id IS NOT NULL AND created_ts IS NOT NULL GROUP BY customer_id
),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members)
SELECT cohort_month, date_diff('month', cohort_month, created_ts::DATE)::INT AS month_offset,
       cohort_size, count(DISTINCT customer_id) AS active_cnt, active_cnt / cohort_size AS retention
FROM sized JOIN order_feed USING (customer_id)
WHERE order_status IS DISTINCT FROM 'CANCELLED' AND month_offset >= 0
GROUP BY cohort_month, month_offset, cohort_size
"""
