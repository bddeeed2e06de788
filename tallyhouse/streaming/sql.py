"""DuckDB batch queries that compute the expected final output of the streaming jobs for tests."""

from __future__ import annotations

from tallyhouse.plans.audits.sql import GROSS_ERROR
from tallyhouse.plans.consistency.sql import PARSED_LINES, KEYS_MATCH, VALUES_MATCH
from tallyhouse.plans.loads.sql import (
    FACT_OF_DELIVERED_ITEMS,
    LATEST_ITEMS,
    STAGED_CUSTOMERS,
    STAGED_ORDERS,
    minute_boundaries,
    latest_rows,
    versions,
)
from tallyhouse.sources.inputs import ORDERS

LATEST_ORDERS = latest_rows(ORDERS)

STREAMED_FACT = FACT_OF_DELIVERED_ITEMS

PRODUCT_TOTALS = f"""
SELECT product_code, count(*) AS item_cnt, ifnull(sum(quantity), 0)::BIGINT AS total_qty,
       ifnull(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM ({LATEST_ITEMS}) GROUP BY ALL
"""

NEW_PAYMENT_VERSIONS = (
    "SELECT * EXCLUDE (etl_nr) FROM payment_delta EXCEPT FROM payment_feed"
)

PAYMENT_OUTCOMES = f"""
SELECT placed.order_id, created_ts, if(count(payment_ts) > 0, 'PAID', 'TIMED_OUT') AS outcome,
       min(payment_ts) AS paid_ts,
       {minute_boundaries("created_ts", "paid_ts")} AS pay_latency_minutes
FROM order_feed placed
LEFT JOIN payment_feed paid
  ON paid.order_id = placed.order_id AND payment_status = 'COMPLETED'
 AND payment_ts BETWEEN created_ts AND created_ts + INTERVAL 24 HOURS
WHERE placed.order_id IS NOT NULL AND created_ts IS NOT NULL
GROUP BY placed.order_id, created_ts
"""

FAILURE_BURSTS = """
WITH attempts AS (
    SELECT DISTINCT order_id, payment_id, payment_ts FROM payment_feed
    WHERE payment_status = 'FAILED'
      AND order_id IS NOT NULL AND payment_id IS NOT NULL AND payment_ts IS NOT NULL
),
flagged AS (
    SELECT *, payment_ts > lag(payment_ts) OVER in_order + INTERVAL 30 MINUTES AS opens
    FROM attempts WINDOW in_order AS (PARTITION BY order_id ORDER BY payment_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY order_id ORDER BY payment_ts) AS burst
    FROM flagged
)
SELECT order_id, min(payment_ts) AS first_ts, max(payment_ts) AS last_ts, count(*) AS attempt_cnt
FROM numbered GROUP BY order_id, burst HAVING attempt_cnt >= 3
"""

DAILY_GROSS_AUDIT_RESULTS = f"""
SELECT order_created_ts::DATE AS audit_dt, count(*) AS total_cnt,
       count(*) FILTER ({GROSS_ERROR} <> 0) AS failed_cnt,
       if(failed_cnt > 0, 'F', 'P') AS status_cd,
       ifnull(sum({GROSS_ERROR}), 0)::DECIMAL(26, 2) AS gross_error
FROM stored_fact GROUP BY audit_dt
"""

LINE_RECONCILIATION_RESULTS = f"""
SELECT line_id, src.order_id, src.product_code,
       if(reject_reason IS NULL, count(is_stored), NULL) AS tgt_cnt,
       CASE WHEN tgt_cnt IS NULL THEN 'REJECTED'
            WHEN tgt_cnt = 0 THEN 'SOURCE_ONLY'
            WHEN bool_or({VALUES_MATCH}) THEN 'MATCH'
            ELSE 'CHANGED' END AS verdict
FROM ({PARSED_LINES}) src LEFT JOIN (SELECT *, true AS is_stored FROM stored_fact) tgt ON {KEYS_MATCH}
GROUP BY line_id, src.order_id, src.product_code, reject_reason
"""

ORDERS_WITHOUT_ID = (
    f"SELECT * EXCLUDE (etl_nr) FROM ({versions(ORDERS)}) WHERE order_id IS NULL"
)

UNMATCHED_ITEMS = f"""
FROM order_item_delta
ANTI JOIN (FROM ({STAGED_ORDERS}) SEMI JOIN ({STAGED_CUSTOMERS}) USING (customer_id))
USING (order_id)
"""

LOGGED_FAILURES = f"FROM stored_fact WHERE {GROSS_ERROR} <> 0"
