"""DuckDB reference queries for testing the extract and reconciliation jobs."""

from __future__ import annotations

from tallyhouse.plans.loads.sql import CURRENT_FACT, ORDER_FACT
from tallyhouse.sources.schemas import FACT, FACT_LAYOUT

LAYOUT_COLUMNS = ", ".join(FACT_LAYOUT.schema.names)
KEYS_MATCH = """
src.order_id IS NOT DISTINCT FROM tgt.order_id
AND src.product_code IS NOT DISTINCT FROM tgt.product_code
"""
VALUES_MATCH = " AND ".join(
    f"src.{n} IS NOT DISTINCT FROM tgt.{n}" for n in FACT_LAYOUT.value.names
)

_TYPES = {
    f.name: f.dataType.simpleString().removesuffix("_ntz") for f in FACT_LAYOUT.schema
}
_MAX_DIGITS = {"pay_latency_minutes": 18, "processing_days": 18, "quantity": 10}
_TIME_FORMATS = {"date": "%Y-%m-%d", "timestamp": "%Y-%m-%d %H:%M:%S.%f"}


def as_text(expr: str, sql_type: str) -> str:
    """Return SQL that converts ``expr`` to the text format used in extracts and reports."""
    if sql_type in _TIME_FORMATS:
        return f"strftime({expr}, '{_TIME_FORMATS[sql_type]}')"
    return f"{expr}::TEXT"


def _is_valid(expr: str, column: str) -> str:
    sql_type = _TYPES[column]
    cast_expr = f"try_cast({expr} AS {sql_type})"
    if sql_type == "string":
        return "true"
    if sql_type in _TIME_FORMATS:
        return f"{as_text(cast_expr, sql_type)} = {expr} AND year({cast_expr}) BETWEEN 1 AND 9999"
    pattern = (
        rf"\d{{1,{_MAX_DIGITS.get(column, 19)}}}"
        if sql_type == "bigint"
        else r"\d+(\.\d\d?)?"
    )
    return f"{expr} SIMILAR TO '-?{pattern}' AND {cast_expr} IS NOT NULL"


def with_flat_gross(fact_sql: str) -> str:
    corrected_gross = "(line_item_amount + tax_amount)::DECIMAL(14, 2) AS gross_amount"
    return f"SELECT {LAYOUT_COLUMNS} FROM (SELECT * REPLACE ({corrected_gross}) FROM ({fact_sql}))"


def _key_statuses(source_sql: str, target_sql: str) -> str:
    return f"""
    WITH sides AS (
        SELECT {LAYOUT_COLUMNS}, true AS is_src FROM ({source_sql})
        UNION ALL SELECT {LAYOUT_COLUMNS}, false FROM ({target_sql})
    )
    SELECT order_id, product_code, count(*) FILTER (is_src) AS src_cnt,
           count(*) FILTER (NOT is_src) AS tgt_cnt,
           CASE WHEN src_cnt > 1 OR tgt_cnt > 1 THEN 'DUPLICATE_KEY'
                WHEN tgt_cnt = 0 THEN 'SOURCE_ONLY'
                WHEN src_cnt = 0 THEN 'TARGET_ONLY'
                WHEN count(DISTINCT ({LAYOUT_COLUMNS})) > 1 THEN 'CHANGED'
                ELSE 'MATCH' END AS status
    FROM sides GROUP BY order_id, product_code
    """


SOURCE_EXTRACT = with_flat_gross(ORDER_FACT)
TARGET_EXTRACT = f"SELECT {LAYOUT_COLUMNS} FROM stored_fact"

_FIELDS = {name: f"fields[{position}]" for position, name in enumerate(_TYPES, 1)}
_FIRST_INVALID = " ".join(
    f"WHEN {expr} <> '' AND ({_is_valid(expr, name)}) IS NOT TRUE THEN '{name}'"
    for name, expr in _FIELDS.items()
)
_TYPED_FIELDS = ", ".join(
    f"if(reject_reason IS NULL, nullif({expr}, ''), NULL)::{_TYPES[name]} AS {name}"
    for name, expr in _FIELDS.items()
)

PARSED_LINES = f"""
SELECT line_id, reject_reason, {_TYPED_FIELDS}
FROM (
    SELECT *, CASE WHEN len(fields) <> 21 THEN 'FIELD_COUNT' {_FIRST_INVALID} END AS reject_reason
    FROM (SELECT line_id, string_split(record_txt, chr(9)) AS fields FROM extract_lines)
)
"""
ACCEPTED_RECORDS = (
    f"SELECT {LAYOUT_COLUMNS} FROM ({PARSED_LINES}) WHERE reject_reason IS NULL"
)

_TEXT_FIELDS = ", ".join(
    f"ifnull({as_text(name, dtype)}, '')" for name, dtype in _TYPES.items()
)
_WITHIN_DIGIT_LIMITS = " AND ".join(
    f"length(ltrim(ifnull({name}, 0)::TEXT, '-')) <= {limit}"
    for name, limit in _MAX_DIGITS.items()
)

EXPORTED_LINES = rf"""
SELECT concat_ws(chr(9), {_TEXT_FIELDS}) AS record_txt FROM stored_fact
WHERE {_WITHIN_DIGIT_LIMITS} AND NOT regexp_matches(concat({_TEXT_FIELDS}), '[\t\r\n]')
"""

EXPORT_LOSSES = f"""
WITH extract_lines AS (SELECT 0 AS line_id, record_txt FROM ({EXPORTED_LINES}))
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS change_cnt
FROM (SELECT *, 1 AS sign FROM ({ACCEPTED_RECORDS}) UNION ALL SELECT *, -1 FROM ({TARGET_EXTRACT}))
GROUP BY ALL HAVING change_cnt <> 0
"""

KEY_STATUSES = _key_statuses(ACCEPTED_RECORDS, "FROM stored_fact")

_DIFFERENCES = " UNION ALL ".join(f"""
    SELECT order_id, product_code, '{name}' AS column_nm,
           {as_text(f"src.{name}", _TYPES[name])} AS src_value_txt,
           {as_text(f"tgt.{name}", _TYPES[name])} AS tgt_value_txt
    FROM pairs WHERE src.{name} IS DISTINCT FROM tgt.{name}
    """ for name in FACT_LAYOUT.value.names)
_UNIQUE_KEY_FILTER = "QUALIFY count(*) OVER (PARTITION BY order_id, product_code) = 1"

COLUMN_DIFFERENCES = f"""
WITH pairs AS MATERIALIZED (
    SELECT src.order_id, src.product_code, src, tgt
    FROM (FROM ({ACCEPTED_RECORDS}) {_UNIQUE_KEY_FILTER}) src
    JOIN (FROM stored_fact {_UNIQUE_KEY_FILTER}) tgt ON {KEYS_MATCH}
)
{_DIFFERENCES}
"""

CONTROL_TOTALS = f"""
SELECT order_date, country_code,
       count(*) FILTER (is_src) AS src_cnt, count(*) FILTER (NOT is_src) AS tgt_cnt,
       ifnull(sum(quantity) FILTER (is_src), 0)::BIGINT AS src_qty,
       ifnull(sum(quantity) FILTER (NOT is_src), 0)::BIGINT AS tgt_qty,
       ifnull(sum(gross_amount) FILTER (is_src), 0)::DECIMAL(24, 2) AS src_gross,
       ifnull(sum(gross_amount) FILTER (NOT is_src), 0)::DECIMAL(24, 2) AS tgt_gross,
       src_cnt = tgt_cnt AND src_qty = tgt_qty AND src_gross = tgt_gross AS balanced
FROM (
    SELECT *, true AS is_src FROM ({ACCEPTED_RECORDS})
    UNION ALL SELECT *, false FROM ({TARGET_EXTRACT})
)
GROUP BY order_date, country_code
"""

REPAIRED_FACT = f"""
WITH statuses AS ({KEY_STATUSES})
SELECT {", ".join(FACT.names)}
FROM (
    SELECT tgt.* FROM stored_fact tgt JOIN statuses src ON {KEYS_MATCH}
    WHERE status IN ('MATCH', 'DUPLICATE_KEY')
    UNION ALL BY NAME
    SELECT src.*, src.order_id || src.product_code AS fct_order_sk
    FROM ({ACCEPTED_RECORDS}) src JOIN statuses tgt ON {KEYS_MATCH}
    WHERE status IN ('CHANGED', 'SOURCE_ONLY')
)
"""

DRIFT_BY_STATUS = f"""
SELECT status, count(src_cnt) AS key_cnt, ifnull(sum(src_cnt), 0)::BIGINT AS src_cnt,
       ifnull(sum(tgt_cnt), 0)::BIGINT AS tgt_cnt
FROM (SELECT unnest(['MATCH', 'CHANGED', 'SOURCE_ONLY', 'TARGET_ONLY', 'DUPLICATE_KEY']) AS status)
LEFT JOIN ({_key_statuses(with_flat_gross(CURRENT_FACT), ORDER_FACT)}) USING (status)
GROUP BY status
"""
