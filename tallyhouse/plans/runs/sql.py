"""DuckDB reference queries used to test the batch run reports."""

from __future__ import annotations

from tallyhouse.plans.audits.sql import GROSS_ERROR
from tallyhouse.plans.loads.sql import (
    FACT_TARGET_BY_RUN,
    ORDER_FACT,
    RUN_NUMBERS,
    SALES_BY_RUN,
    SALES_SUMMARY,
    staged_by_run,
)
from tallyhouse.sources.inputs import ITEMS

AUDITS_BY_BATCH = f"""
WITH batches AS ({RUN_NUMBERS}),
item_sums AS (
    SELECT run_nr, order_id, sum(amount) AS item_sum FROM ({staged_by_run(ITEMS)}) GROUP BY ALL
),
sales AS (
    SELECT batches.run_nr, order_id, total_amount
    FROM ({SALES_BY_RUN}) appended JOIN batches ON appended.run_nr <= batches.run_nr
),
checked AS (
    SELECT run_nr, 'GROSS_AMOUNT_INTEGRITY_CHECK' AS dq_type_dc, {GROSS_ERROR} <> 0 AS fails,
           1 AS row_cnt, fails::INT AS detail_cnt
    FROM ({FACT_TARGET_BY_RUN})
    UNION ALL
    SELECT run_nr, 'SOURCE_TARGET_SUM_CHECK', sum(item_sum) <> max(total_amount),
           count(*), count(*) FILTER (item_sum <> total_amount)
    FROM sales LEFT JOIN item_sums USING (run_nr, order_id) GROUP BY run_nr, order_id
    UNION ALL
    SELECT run_nr, unnest(['GROSS_AMOUNT_INTEGRITY_CHECK', 'SOURCE_TARGET_SUM_CHECK']), false, 0, 0
    FROM batches
)
SELECT run_nr AS etl_nr, dq_type_dc, if(bool_or(fails), 'F', 'P') AS status_cd,
       count(*) FILTER (fails) AS failed_cnt, sum(row_cnt)::BIGINT AS total_cnt,
       sum(detail_cnt)::BIGINT AS detail_cnt
FROM checked GROUP BY ALL
"""

TABLES_AFTER_FIRST_BATCH = f"""
WITH audits AS (
    SELECT *, if(dq_type_dc LIKE 'GROSS%', 'dq_order_consistency', 'dq_sales_consistency') AS log
    FROM ({AUDITS_BY_BATCH}) WHERE etl_nr = 20250916001
),
stored(table_nm, row_cnt, amount_sum, failed_cnt, status_cd) AS (
    SELECT 'stg_order_item', count(*), sum(amount), NULL, NULL FROM order_item_feed
    UNION ALL SELECT 'stg_payment', count(*), sum(payment_amount), NULL, NULL FROM payment_feed
    UNION ALL SELECT 'stg_customer', count(*), NULL, NULL, NULL FROM customer_feed
    UNION ALL SELECT 'stg_order', count(*), NULL, NULL, NULL FROM order_feed
    UNION ALL SELECT 'tgt_sales', count(*), sum(total_amount), NULL, NULL FROM ({SALES_SUMMARY})
    UNION ALL SELECT log || '_header', 1, NULL, failed_cnt, status_cd FROM audits
    UNION ALL SELECT log || '_detail', detail_cnt, NULL, NULL, NULL FROM audits
    UNION ALL
    SELECT 'fct_order_analytics', count(*), sum(gross_amount), NULL, NULL FROM ({ORDER_FACT})
)
SELECT * REPLACE (amount_sum::DECIMAL(32, 2) AS amount_sum) FROM stored
"""
