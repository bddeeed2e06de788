"""DuckDB reference queries that give the expected results of the warehouse maintenance jobs."""

from __future__ import annotations

from tallyhouse.plans.consistency.sql import LAYOUT_COLUMNS, with_flat_gross
from tallyhouse.plans.loads.sql import (
    APPENDED_SALES,
    CURRENT_FACT,
    FACT_TARGET_BY_RUN,
    REBUILT_FACT,
    REBUILT_SALES,
    RUN_NUMBERS,
    SALES_BY_RUN,
    STAGED_CUSTOMERS,
    UPSERTED_FACT,
    current_source,
    staged_at_end,
    staged_by_run,
)
from tallyhouse.plans.runs.sql import AUDITS_BY_BATCH
from tallyhouse.sources.inputs import CUSTOMERS, ITEMS, ORDERS, PAYMENTS
from tallyhouse.sources.schemas import FACT_LAYOUT

_STAGED_AMOUNT_COLUMNS = {
    CUSTOMERS: "NULL",
    ORDERS: "NULL",
    ITEMS: "amount",
    PAYMENTS: "payment_amount",
}
_CHECK_BY_LOG = {
    "dq_order_consistency": "GROSS_AMOUNT_INTEGRITY_CHECK",
    "dq_sales_consistency": "SOURCE_TARGET_SUM_CHECK",
}

_DETAILS_BY_BATCH = f"""
SELECT run_nr AS etl_nr, 'GROSS_AMOUNT_INTEGRITY_CHECK' AS dq_type_dc, fct_order_sk AS record_id,
       'ORDER_ID=' || order_id || '|PROD=' || product_code AS key_cde_txt,
       gross_amount::TEXT AS src_failed_value_txt,
       (line_item_amount + tax_amount)::TEXT AS tgt_failed_value_txt
FROM ({FACT_TARGET_BY_RUN}) WHERE gross_amount <> line_item_amount + tax_amount
UNION ALL
SELECT items.run_nr, 'SOURCE_TARGET_SUM_CHECK', order_id::TEXT, 'ORDER_ID=' || order_id,
       item_sum::TEXT, total_amount::TEXT
FROM (SELECT run_nr, order_id, sum(amount) AS item_sum FROM ({staged_by_run(ITEMS)}) GROUP BY ALL)
     AS items
JOIN ({SALES_BY_RUN}) sales USING (order_id)
WHERE sales.run_nr <= items.run_nr AND item_sum <> total_amount
"""

SINGLE_CHECK_LOGS = f"""
WITH last_run AS (SELECT max(run_nr) AS nr FROM ({RUN_NUMBERS})),
audited(dq_type_dc, logged_nr, etl_nr) AS (
    SELECT unnest({list(_CHECK_BY_LOG.values())}), 20250916001, 20250916001
    UNION SELECT 'SOURCE_TARGET_SUM_CHECK', 0, nr FROM last_run
    UNION SELECT 'GROSS_AMOUNT_INTEGRITY_CHECK', nr, nr FROM last_run
)
SELECT dq_type_dc, logged_nr AS etl_nr, status_cd, failed_cnt, total_cnt,
       record_id, key_cde_txt, src_failed_value_txt, tgt_failed_value_txt
FROM audited
JOIN ({AUDITS_BY_BATCH}) USING (dq_type_dc, etl_nr)
LEFT JOIN ({_DETAILS_BY_BATCH}) USING (dq_type_dc, etl_nr)
"""


def _table_metrics_sql(
    table_name: str, by_run_sql: str, key: str, amount_expr: str = "NULL"
) -> str:
    return f"""
    SELECT run_nr AS etl_nr, '{table_name}' AS table_nm, count(stored.run_nr) AS row_cnt,
           count(DISTINCT stored.{key}) AS key_cnt, sum({amount_expr})::DECIMAL(32, 2) AS amount_sum
    FROM ({RUN_NUMBERS}) LEFT JOIN ({by_run_sql}) stored USING (run_nr) GROUP BY run_nr
    """


def _log_by_run(log_sql: str, check_type: str) -> str:
    return f"FROM ({log_sql}) JOIN ({RUN_NUMBERS}) ON etl_nr <= run_nr WHERE dq_type_dc = '{check_type}'"


TABLE_METRICS_BY_BATCH = " UNION ALL ".join(
    [
        *(
            _table_metrics_sql(f"stg_{f.name}", staged_by_run(f), f.key, expr)
            for f, expr in _STAGED_AMOUNT_COLUMNS.items()
        ),
        _table_metrics_sql(
            "fct_order_analytics", FACT_TARGET_BY_RUN, "fct_order_sk", "gross_amount"
        ),
        _table_metrics_sql(
            "tgt_sales",
            f"""
            SELECT runs.run_nr, order_id, total_amount
            FROM ({SALES_BY_RUN}) sales JOIN ({RUN_NUMBERS}) runs ON sales.run_nr <= runs.run_nr
            """,
            "order_id",
            "total_amount",
        ),
        *(
            _table_metrics_sql(
                f"{log_name}_{suffix}", _log_by_run(log_sql, check_type), key
            )
            for log_name, check_type in _CHECK_BY_LOG.items()
            for suffix, log_sql, key in (
                ("header", AUDITS_BY_BATCH, "etl_nr"),
                ("detail", _DETAILS_BY_BATCH, "record_id"),
            )
        ),
    ]
)


def _table_diff_sql(
    table_name: str, before_sql: str, after_sql: str, amount_expr: str
) -> str:
    return f"""(
    WITH old AS MATERIALIZED ({before_sql}), new AS MATERIALIZED ({after_sql})
    SELECT '{table_name}' AS table_nm, (SELECT count(*) FROM old) AS before_cnt, count(*) AS after_cnt,
           (SELECT count(*) FROM (FROM old EXCEPT ALL FROM new)) AS removed_cnt,
           (SELECT count(*) FROM (FROM new EXCEPT ALL FROM old)) AS added_cnt,
           sum({amount_expr})::DECIMAL(32, 2) AS amount_sum
    FROM new
    )"""


REBUILD_DIFF = " UNION ALL ".join(
    [
        *(
            _table_diff_sql(
                f"stg_{feed.name}",
                f"SELECT * EXCLUDE (run_nr) {staged_at_end(feed)}",
                current_source(feed),
                amount_expr,
            )
            for feed, amount_expr in _STAGED_AMOUNT_COLUMNS.items()
        ),
        _table_diff_sql(
            "fct_order_analytics", UPSERTED_FACT, REBUILT_FACT, "gross_amount"
        ),
        _table_diff_sql("tgt_sales", APPENDED_SALES, REBUILT_SALES, "total_amount"),
    ]
)

NAMES_AFTER_ERASURE = f"""
WITH chosen AS (
    SELECT customer_id FROM ({STAGED_CUSTOMERS}) GROUP BY customer_id
    HAVING count(*) = count(*) FILTER (customer_status = 'INACTIVE')
),
stored(table_nm, customer_id, name, email) AS (
    SELECT 'stg_customer', customer_id, customer_name, email_id FROM ({STAGED_CUSTOMERS})
    UNION ALL SELECT 'fct_order_analytics', customer_id, customer_name, NULL FROM ({UPSERTED_FACT})
    UNION ALL SELECT 'tgt_sales', customer_id, customer_name, NULL FROM ({APPENDED_SALES})
),
marked AS (
    SELECT *, chosen.customer_id IS NOT NULL AS erased
    FROM stored LEFT JOIN chosen USING (customer_id)
)
SELECT table_nm, customer_id, if(erased, NULL, name) AS customer_name,
       if(erased, NULL, email) AS email_id, count(*) AS row_cnt, erased
FROM marked GROUP BY ALL
"""


def _distinct_values_sql(side: str, column: str) -> str:
    return f"list_sort(list(DISTINCT {column}) FILTER ({side} > 0))"


_CHANGED_COLUMNS = ", ".join(
    f"if({_distinct_values_sql('src', name)} IS DISTINCT FROM {_distinct_values_sql('tgt', name)}, ['{name}'], [])"
    for name in FACT_LAYOUT.value.names
)

UNMATCHED_KEYS = f"""
WITH copies AS (
    SELECT {LAYOUT_COLUMNS}, count(*) FILTER (is_src) AS src, count(*) FILTER (NOT is_src) AS tgt
    FROM (
        SELECT {LAYOUT_COLUMNS}, true AS is_src FROM ({with_flat_gross(CURRENT_FACT)})
        UNION ALL SELECT {LAYOUT_COLUMNS}, false FROM ({UPSERTED_FACT})
    )
    GROUP BY ALL
)
SELECT order_id, product_code, sum(src)::BIGINT AS src_cnt, sum(tgt)::BIGINT AS tgt_cnt,
       sum(greatest(src - tgt, 0))::BIGINT AS missing_cnt,
       sum(greatest(tgt - src, 0))::BIGINT AS surplus_cnt,
       CASE WHEN tgt_cnt = 0 THEN 'SOURCE_ONLY' WHEN src_cnt = 0 THEN 'TARGET_ONLY'
            WHEN src_cnt <> tgt_cnt THEN 'COUNT_DIFFERS' ELSE 'CHANGED' END AS status,
       if(src_cnt = 0 OR tgt_cnt = 0, [], flatten([{_CHANGED_COLUMNS}])) AS changed_columns
FROM copies GROUP BY order_id, product_code HAVING missing_cnt + surplus_cnt > 0
"""

MART_BALANCES = f"""
WITH entries(order_id, in_sales, qty, amount, is_paid) AS (
    SELECT order_id, true, total_qty, total_amount, NULL FROM ({SALES_BY_RUN})
    QUALIFY run_nr = max(run_nr) OVER (PARTITION BY order_id)
    UNION ALL
    SELECT order_id, false, quantity, line_item_amount,
           coalesce(payment_ts::TEXT, payment_mode, payment_status) IS NOT NULL
    FROM ({UPSERTED_FACT})
)
SELECT order_id, count(*) FILTER (in_sales) AS sales_cnt, count(*) - sales_cnt AS fact_cnt,
       ifnull(sum(qty) FILTER (in_sales), 0)::BIGINT AS sales_qty,
       ifnull(sum(qty) FILTER (NOT in_sales), 0)::BIGINT AS fact_qty,
       ifnull(sum(amount) FILTER (in_sales), 0)::DECIMAL(32, 2) AS sales_amount,
       ifnull(sum(amount) FILTER (NOT in_sales), 0)::DECIMAL(32, 2) AS fact_amount,
       (sales_amount - fact_amount)::DECIMAL(33, 2) AS difference,
       CASE WHEN fact_cnt = 0 THEN 'SALES_ONLY'
            WHEN sales_cnt = 0 THEN if(bool_or(is_paid), 'FACT_ONLY', 'UNPAID')
            WHEN sales_qty = fact_qty AND difference = 0 THEN 'BALANCED'
            ELSE 'DIFFERS' END AS status
FROM entries GROUP BY order_id
"""


def _amount(prefix: str, expr: str) -> str:
    return f"ifnull(sum({expr}), 0)::DECIMAL(32, 2) AS {prefix}_amount"


REVENUE_MOVEMENTS = f"""
WITH lines AS (
    SELECT run_nr, order_id, date_trunc('month', order_date)::DATE AS order_month,
           revenue_impact_status, line_item_amount AS amount
    FROM ({FACT_TARGET_BY_RUN})
),
runs AS (
    SELECT run_nr AS etl_nr, lag(run_nr) OVER (ORDER BY run_nr) AS last_nr FROM ({RUN_NUMBERS})
),
sided AS (
    SELECT *, run_nr = etl_nr AS is_after,
           bool_and(is_after) OVER (PARTITION BY etl_nr, order_id) AS is_new,
           bool_and(is_after) OVER cell AS only_after,
           NOT bool_or(is_after) OVER cell AS only_before
    FROM runs JOIN lines ON run_nr IN (etl_nr, last_nr)
    WINDOW cell AS (PARTITION BY etl_nr, order_id, order_month, revenue_impact_status)
)
SELECT etl_nr, order_month, revenue_impact_status,
       {_amount("opening", "if(is_after, 0, amount)")},
       {_amount("new", "if(is_new, amount, 0)")},
       {_amount("moved_in", "if(only_after AND NOT is_new, amount, 0)")},
       {_amount("moved_out", "if(only_before, amount, 0)")},
       {_amount("adjusted", "if(only_before OR only_after, 0, if(is_after, amount, -amount))")},
       {_amount("closing", "if(is_after, amount, 0)")}
FROM sided GROUP BY ALL
"""
