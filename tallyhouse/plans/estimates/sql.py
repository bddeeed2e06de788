"""DuckDB reference queries that compute exact results for testing the approximate jobs."""

from __future__ import annotations

from tallyhouse.plans.audits.sql import GROSS_ERROR
from tallyhouse.plans.loads.sql import minute_boundaries

PRODUCT_BUYERS = """
SELECT product_code, count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
FROM order_item_feed JOIN order_feed USING (order_id)
WHERE product_code IS NOT NULL GROUP BY ALL
"""

SORTED_LATENCIES = f"""
SELECT date_trunc('month', created_ts)::DATE, payment_mode,
       list_sort(list({minute_boundaries("created_ts", "payment_ts")}))
FROM order_feed JOIN payment_feed USING (order_id)
WHERE created_ts IS NOT NULL AND payment_ts IS NOT NULL GROUP BY ALL
"""

ROWS_PER_KEY = """
SELECT column_nm, value_txt, count(*)
FROM (
    SELECT 'product_code' AS column_nm, product_code AS value_txt FROM order_item_feed
    UNION ALL SELECT 'customer_id', customer_id::TEXT FROM order_feed
)
WHERE value_txt IS NOT NULL GROUP BY ALL
"""

FAILURE_RATES = f"""
SELECT country_code, count(*), avg(if({GROSS_ERROR} <> 0, 1, 0)) FROM stored_fact GROUP BY ALL
"""

ORPHAN_ORDER_IDS = """
SELECT table_nm, order_id, count(*) AS row_cnt
FROM (
    SELECT 'order_item_feed' AS table_nm, order_id FROM order_item_feed
    UNION ALL SELECT 'payment_feed', order_id FROM payment_feed
)
ANTI JOIN order_feed USING (order_id)
WHERE order_id IS NOT NULL GROUP BY ALL
"""
