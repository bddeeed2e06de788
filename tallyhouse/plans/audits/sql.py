"""DuckDB reference queries that compute the expected results for the audit job tests."""

from __future__ import annotations

from tallyhouse.functions.keys import NULL_PLACEHOLDER
from tallyhouse.plans.loads.sql import (
    ORDER_FACT,
    REVENUE_STATUS,
    SALES_SUMMARY,
    VALUE_SEGMENT,
    minute_boundaries,
)

GROSS_ERROR = "(gross_amount - line_item_amount - tax_amount)"
ORDER_MONTH = "date_trunc('month', order_date)::DATE"

_GROSS = "GROSS_AMOUNT_INTEGRITY_CHECK"


def hashed_key(*exprs: str) -> str:
    """Return SQL that hashes the given expressions into a 60-bit key."""
    text_exprs = ", ".join(
        f"ifnull(({expr})::TEXT, '{NULL_PLACEHOLDER}')" for expr in exprs
    )
    return f"('0x' || left(md5(concat_ws('-', {text_exprs})), 15))::BIGINT"


def _headers(check_type: str, source: str, target: str, counts_sql: str) -> str:
    return f"""
    WITH past AS (FROM audit_headers WHERE dq_type_dc = '{check_type}')
    FROM past
    UNION ALL
    SELECT {hashed_key("20250916001", repr(target))}, '{target}', '{check_type}', DATE '2025-09-16',
           if(failed_cnt > 0, 'F', 'P'), failed_cnt, total_cnt, 20250916001,
           TIMESTAMP '2025-09-16', '{source}'
    FROM ({counts_sql}) WHERE NOT EXISTS (FROM past WHERE etl_nr = 20250916001)
    """


def _details_sql(
    headers_sql: str,
    etl_nr: int,
    keys: list[str],
    codes: tuple[str, str],
    failures_sql: str,
) -> str:
    return f"""
    SELECT {hashed_key(*keys, "etl_nr")} AS dq_detail_sk, dq_header_sk,
           DATE '2025-09-16' AS controlm_o_dt, record_id, etl_nr,
           TIMESTAMP '2025-09-16' AS etl_recorded_gmts,
           src::TEXT AS src_failed_value_txt, '{codes[0]}' AS src_failed_cde_txt, key_cde_txt,
           tgt::TEXT AS tgt_failed_value_txt, '{codes[1]}' AS tgt_failed_cde_txt
    FROM (SELECT *, {etl_nr}::BIGINT AS etl_nr FROM ({failures_sql}))
    JOIN ({headers_sql}) USING (etl_nr)
    ANTI JOIN (FROM audit_details WHERE src_failed_cde_txt = '{codes[0]}') USING (etl_nr)
    """


def _gross_details_sql(headers_sql: str, etl_nr: int, record_id_expr: str) -> str:
    failures_sql = f"""
    SELECT order_id, product_code, {record_id_expr} AS record_id, gross_amount AS src,
           line_item_amount + tax_amount AS tgt,
           printf('ORDER_ID=%d|PROD=%s', order_id, product_code) AS key_cde_txt
    FROM stored_fact WHERE src <> tgt
    """
    codes = ("GROSS_AMOUNT", "EXPECTED_GROSS_AMOUNT")
    return _details_sql(
        headers_sql, etl_nr, ["order_id", "product_code"], codes, failures_sql
    )


GROSS_COUNTS = f"""
SELECT count(*) FILTER ({GROSS_ERROR} <> 0) AS failed_cnt, count(*) AS total_cnt FROM stored_fact
"""
GROSS_HEADERS = _headers(
    _GROSS, "FCT_ORDER_ANALYTICS", "FCT_ORDER_ANALYTICS", GROSS_COUNTS
)
GROSS_DETAILS = _gross_details_sql(GROSS_HEADERS, 20250916001, "fct_order_sk")
DASHED_GROSS_DETAILS = _gross_details_sql(
    GROSS_HEADERS, 0, "printf('%d-%s', order_id, product_code)"
)

REPLAYED_AUDIT_COUNTS = f"""
WITH past AS (FROM audit_headers WHERE dq_type_dc = '{_GROSS}'),
past_details AS (
    SELECT etl_nr, count(*) AS detail_cnt FROM audit_details
    WHERE src_failed_cde_txt = 'GROSS_AMOUNT' GROUP BY ALL
),
audited AS (
    SELECT etl_nr, (SELECT failed_cnt FROM ({GROSS_COUNTS})) AS failed_cnt
    FROM (SELECT max(etl_nr) AS etl_nr FROM past UNION VALUES (0), (20250916001))
    WHERE etl_nr IS NOT NULL
),
headers AS (
    SELECT etl_nr, status_cd, failed_cnt FROM past
    UNION ALL
    SELECT etl_nr, if(failed_cnt > 0, 'F', 'P'), failed_cnt
    FROM audited ANTI JOIN past USING (etl_nr)
),
details AS (
    FROM past_details
    UNION ALL
    FROM audited ANTI JOIN past_details USING (etl_nr) WHERE failed_cnt > 0
)
SELECT etl_nr, (status_cd IS NOT NULL)::BIGINT AS header_cnt, ifnull(detail_cnt, 0) AS detail_cnt,
       status_cd, failed_cnt
FROM headers FULL JOIN details USING (etl_nr)
"""

ITEM_SUMS = """
SELECT order_id, sum(amount)::DECIMAL(22, 2) AS item_sum
FROM order_item_feed WHERE order_id IS NOT NULL GROUP BY ALL
"""

_SUM_FINDINGS = f"""
SELECT order_id, item_sum, count(customer_id) AS sales_cnt,
       ifnull(item_sum * sales_cnt <> max(total_amount), false) AS header_fails,
       count(*) FILTER (total_amount <> item_sum) AS detail_cnt
FROM ({ITEM_SUMS}) LEFT JOIN ({SALES_SUMMARY}) USING (order_id)
GROUP BY order_id, item_sum
"""

SUM_COUNTS = f"""
SELECT count(*) FILTER (header_fails) AS failed_cnt, ifnull(sum(sales_cnt), 0)::BIGINT AS total_cnt
FROM ({_SUM_FINDINGS})
"""
SUM_HEADERS = _headers(
    "SOURCE_TARGET_SUM_CHECK", "STG_ORDER_ITEM", "TGT_SALES", SUM_COUNTS
)

_SUM_FAILURES = f"""
SELECT order_id, order_id::TEXT AS record_id, item_sum AS src, total_amount AS tgt,
       printf('ORDER_ID=%d', order_id) AS key_cde_txt
FROM ({ITEM_SUMS}) JOIN ({SALES_SUMMARY}) USING (order_id) WHERE src <> tgt
"""
SUM_DETAILS = _details_sql(
    SUM_HEADERS,
    20250916001,
    ["order_id"],
    ("TOTAL_AMOUNT", "TOTAL_AMOUNT"),
    _SUM_FAILURES,
)

ORDERS_FAILING_SUM_HEADER = f"""
SELECT order_id, count(*) AS sales_cnt, max(total_amount) AS greatest_total, item_sum
FROM ({SALES_SUMMARY}) JOIN ({ITEM_SUMS}) USING (order_id)
GROUP BY ALL HAVING sum(item_sum) <> greatest_total
"""

SUM_COVERAGE_GAPS = f"""
SELECT *, CASE WHEN sales_cnt = 0 THEN 'NOT_IN_SALES'
               WHEN item_sum IS NULL THEN 'NULL_SUM'
               WHEN header_fails AND detail_cnt = 0 THEN 'HEADER_ONLY'
               WHEN NOT header_fails AND detail_cnt > 0 THEN 'DETAIL_ONLY' END AS finding
FROM ({_SUM_FINDINGS}) WHERE finding IS NOT NULL
"""

LINE_AMOUNT_FINDINGS = """
SELECT order_id, item_id, product_code, amount,
       (quantity::DECIMAL(22, 0) * unit_price)::DECIMAL(32, 2) AS expected_amount,
       (amount - expected_amount)::DECIMAL(33, 2) AS difference,
       if(difference IS NULL, 'UNCHECKABLE', 'MISMATCH') AS finding
FROM order_item_feed WHERE difference IS DISTINCT FROM 0
"""


def _scenario_sql(name: str, factor_expr: str) -> str:
    return f"""
    SELECT '{name}' AS scenario, count(*) AS total_cnt, count(*) FILTER (miss <> 0) AS failed_cnt,
           count(*) FILTER (miss = 0 AND factor <> 1.10) AS hidden_cnt,
           if(failed_cnt > 0, 'F', 'P') AS status_cd,
           ifnull(sum(miss), 0)::DECIMAL(26, 2) AS gross_error
    FROM (
        SELECT {factor_expr} AS factor,
               round(line_item_amount * factor, 2) - line_item_amount - tax_amount AS miss
        FROM fact
    )
    """


FAULT_SCENARIOS = f"""
WITH fact AS ({ORDER_FACT})
{_scenario_sql("FLAT_110", "1.10")}
UNION ALL {_scenario_sql("US_115", "if(country_code = 'US', 1.15, 1.10)")}
UNION ALL {_scenario_sql("ALL_112", "1.12")}
"""

FAILING_FACT_ROWS = f"""
SELECT *, {GROSS_ERROR}::DECIMAL(15, 2) AS gross_error FROM stored_fact WHERE gross_error <> 0
"""

_RULES = {
    "pay_latency_minutes": minute_boundaries("order_created_ts", "payment_ts"),
    "tax_amount": "round(line_item_amount * 0.1, 2)",
    "gross_amount": "round(line_item_amount * 1.1, 2)",
    "order_value_segment": VALUE_SEGMENT,
    "revenue_impact_status": REVENUE_STATUS,
    "fct_order_sk": "order_id || product_code",
}

DERIVATION_MISMATCHES = " UNION ALL ".join(f"""
    SELECT order_id, product_code, '{name}' AS column_nm, {name}::TEXT AS stored_txt,
           ({rule})::TEXT AS expected_txt
    FROM stored_fact WHERE stored_txt IS DISTINCT FROM expected_txt
    """ for name, rule in _RULES.items())

FAILURE_SLICES = f"""
WITH assessed AS (SELECT *, {ORDER_MONTH} AS order_month, {GROSS_ERROR} AS miss FROM stored_fact)
SELECT grouping(order_month, country_code, channel)::INT AS rolled_up,
       order_month, country_code, channel, count(*) AS row_cnt,
       count(*) FILTER (miss <> 0) AS failed_cnt, failed_cnt / row_cnt AS failure_rate,
       failure_rate / (SELECT avg(if(miss <> 0, 1, 0)) FROM assessed) AS lift,
       sum(miss)::DECIMAL(26, 2) AS gross_error
FROM assessed GROUP BY CUBE (order_month, country_code, channel) HAVING failed_cnt > 0
"""

FITTED_FACTORS = f"""
WITH ratios AS (
    SELECT {ORDER_MONTH} AS order_month, country_code, abs(line_item_amount) AS weight,
           (gross_amount * 100)::BIGINT / (line_item_amount * 100)::BIGINT AS ratio
    FROM stored_fact
    WHERE order_date IS NOT NULL AND gross_amount IS NOT NULL AND line_item_amount <> 0
),
weighed AS (
    SELECT *, 2 * sum(weight) OVER (market ORDER BY ratio) >= sum(weight) OVER market AS past_half
    FROM ratios WINDOW market AS (PARTITION BY order_month, country_code)
)
SELECT order_month, country_code, count(*) AS row_cnt, min(ratio) FILTER (past_half) AS factor,
       factor < 1.095 OR factor > 1.105 AS suspect
FROM weighed GROUP BY order_month, country_code
"""

REPAIRED_MONTHS = f"""
SELECT {ORDER_MONTH} AS order_month, count(*) AS row_cnt, count(*) FILTER (wrong) AS repaired_cnt,
       ifnull(sum(gross_amount), 0)::DECIMAL(24, 2) AS gross_before,
       ifnull(sum(if(wrong, round(line_item_amount * 1.1, 2), gross_amount)), 0)::DECIMAL(24, 2)
           AS gross_after,
       ifnull(sum(tax_amount), 0)::DECIMAL(22, 2) AS tax_before,
       ifnull(sum(if(wrong, round(line_item_amount * 0.1, 2), tax_amount)), 0)::DECIMAL(22, 2)
           AS tax_after
FROM (SELECT *, {GROSS_ERROR} <> 0 AS wrong FROM stored_fact) GROUP BY ALL
"""

LATEST_FAILURES = r"""
WITH latest AS (
    FROM audit_headers WHERE status_cd = 'F'
    QUALIFY etl_nr = max(etl_nr) OVER (PARTITION BY dq_type_dc)
),
split AS (
    SELECT dq_type_dc, latest.etl_nr, record_id, split_part(key_cde_txt, '|PROD=', 1) AS head,
           key_cde_txt, src_failed_value_txt AS src, tgt_failed_value_txt AS tgt
    FROM audit_details JOIN latest USING (dq_header_sk)
)
SELECT dq_type_dc, etl_nr, record_id,
       if(head SIMILAR TO 'ORDER_ID=-?\d+', try_cast(head[10:] AS BIGINT), NULL) AS order_id,
       if(order_id IS NOT NULL AND head <> key_cde_txt, key_cde_txt[length(head) + 7:], NULL)
           AS product_code,
       if(src SIMILAR TO '-?\d{1,20}\.\d\d', src, NULL)::DECIMAL(22, 2) AS src_value,
       if(tgt SIMILAR TO '-?\d{1,20}\.\d\d', tgt, NULL)::DECIMAL(22, 2) AS tgt_value,
       (src_value - tgt_value)::DECIMAL(23, 2) AS difference
FROM split
"""

_FAILURES_CTE = """
WITH audits AS (
    SELECT *, row_number() OVER (PARTITION BY dq_type_dc ORDER BY etl_nr) AS nr FROM audit_headers
),
failures AS (
    SELECT DISTINCT dq_type_dc, nr, key_cde_txt
    FROM audit_details JOIN audits USING (dq_header_sk) WHERE key_cde_txt IS NOT NULL
)
"""

FAILURE_CHURN = f"""
{_FAILURES_CTE},
compared AS (
    FROM (SELECT *, true AS fails FROM failures)
    FULL JOIN (SELECT * REPLACE (nr + 1 AS nr), true AS failed FROM failures)
    USING (dq_type_dc, nr, key_cde_txt)
)
SELECT dq_type_dc, etl_nr, status_cd,
       count(*) FILTER (fails AND failed IS NULL) AS new_cnt,
       count(*) FILTER (fails AND failed) AS persisting_cnt,
       count(*) FILTER (fails IS NULL AND failed) AS resolved_cnt
FROM audits LEFT JOIN compared USING (dq_type_dc, nr) GROUP BY ALL
"""

FAILURE_EPISODES = f"""
{_FAILURES_CTE},
islands AS (
    SELECT *, nr - row_number() OVER (PARTITION BY dq_type_dc, key_cde_txt ORDER BY nr) AS island
    FROM failures JOIN audits USING (dq_type_dc, nr)
),
episodes AS (
    SELECT dq_type_dc, key_cde_txt, island, min(etl_nr) AS first_etl_nr, max(etl_nr) AS last_etl_nr,
           count(*) AS audit_cnt, arg_min(controlm_o_dt, etl_nr) AS opened, max(nr) + 1 AS nr
    FROM islands GROUP BY ALL
)
SELECT dq_type_dc, key_cde_txt,
       row_number() OVER (PARTITION BY dq_type_dc, key_cde_txt ORDER BY island) AS episode_nr,
       first_etl_nr, last_etl_nr, audit_cnt, etl_nr AS resolved_etl_nr,
       controlm_o_dt - opened AS open_days
FROM episodes LEFT JOIN audits USING (dq_type_dc, nr)
"""

LOG_INTEGRITY = """
SELECT dq_header_sk, dq_type_dc, audit_headers.etl_nr, failed_cnt,
       count(dq_detail_sk) AS detail_cnt, detail_cnt - count(DISTINCT dq_detail_sk) AS repeated_cnt,
       CASE WHEN dq_type_dc IS NULL THEN 'NO_HEADER'
            WHEN status_cd = 'P' AND detail_cnt > 0 THEN 'DETAILS_ON_PASS'
            WHEN status_cd = 'F' AND detail_cnt = 0 THEN 'DETAILS_MISSING'
            WHEN failed_cnt <> detail_cnt THEN 'COUNT_DIFFERS'
            ELSE 'OK' END AS finding
FROM audit_headers FULL JOIN audit_details USING (dq_header_sk)
GROUP BY dq_header_sk, dq_type_dc, audit_headers.etl_nr, failed_cnt, status_cd
"""
