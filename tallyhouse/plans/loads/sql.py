"""DuckDB reference queries used to test the load jobs."""

from __future__ import annotations

from tallyhouse.functions.keys import NULL_PLACEHOLDER
from tallyhouse.sources.inputs import (
    CURSOR_FEEDS,
    CUSTOMERS,
    FEEDS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    Feed,
)

RUN_NUMBERS = """
SELECT 20250916001 AS run_nr
UNION SELECT etl_nr FROM customer_delta
UNION SELECT etl_nr FROM order_delta
UNION SELECT etl_nr FROM order_item_delta
UNION SELECT etl_nr FROM payment_delta
"""


def minute_boundaries(start: str, end: str) -> str:
    """Return SQL for the signed number of minute boundaries between two timestamps."""
    return f"date_diff('minute', date_trunc('minute', {start}), date_trunc('minute', {end}))"


def versions(feed: Feed) -> str:
    """Return SQL for a feed's initial and delta rows, each with its batch number."""
    return f"SELECT *, 20250916001 AS etl_nr FROM {feed.name}_feed UNION ALL FROM {feed.name}_delta"


def staged_by_run(feed: Feed) -> str:
    """Return SQL for a snapshot of a feed's staging table after each run."""
    watermark_filter = "mark IS NULL OR updated_ts > mark" if feed.cursor else "true"
    return f"""
    WITH received AS ({versions(feed)}),
    runs AS ({RUN_NUMBERS}),
    marks AS (
        SELECT run_nr, (SELECT max(updated_ts) FROM received WHERE etl_nr < run_nr) AS mark
        FROM runs
    ),
    taken AS (SELECT received.* FROM received JOIN marks ON run_nr = etl_nr WHERE {watermark_filter})
    SELECT run_nr, old.* EXCLUDE (etl_nr)
    FROM taken old JOIN runs ON old.etl_nr <= run_nr
    WHERE NOT EXISTS (
        FROM taken newer
        WHERE newer.{feed.key} = old.{feed.key}
          AND newer.etl_nr > old.etl_nr AND newer.etl_nr <= run_nr
    )
    """


def staged_at_end(feed: Feed) -> str:
    """Return SQL for a feed's staging table after the last run."""
    return f"FROM ({staged_by_run(feed)}) WHERE run_nr = (SELECT max(run_nr) FROM ({RUN_NUMBERS}))"


def latest_rows(feed: Feed) -> str:
    """Return SQL for the latest row per key by cursor, breaking ties on the other columns."""
    tiebreakers = [
        name for name in feed.schema.names if name not in (feed.key, "updated_ts")
    ]
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ("updated_ts", *tiebreakers)
    )
    return f"""
    SELECT * EXCLUDE (etl_nr) FROM ({versions(feed)}) WHERE {feed.key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {feed.key} ORDER BY {order_by}) = 1
    """


def current_source(feed: Feed) -> str:
    """Return SQL for each key's rows from its most recent batch, plus all null-key rows."""
    return f"""
    SELECT * EXCLUDE (etl_nr) FROM ({versions(feed)})
    QUALIFY {feed.key} IS NULL OR etl_nr = max(etl_nr) OVER (PARTITION BY {feed.key})
    """


def _staging_ctes(build_query) -> str:
    return "WITH " + ", ".join(
        f"stg_{feed.name} AS ({build_query(feed)})" for feed in FEEDS
    )


# CTEs for four states of the staging tables. Each can prefix either of the two mart queries below.
_INITIAL_STAGING_CTES = _staging_ctes(
    lambda feed: f"SELECT 20250916001 AS run_nr, * FROM {feed.name}_feed"
)
_PER_RUN_STAGING_CTES = _staging_ctes(staged_by_run)
_FINAL_STAGING_CTES = _staging_ctes(staged_at_end)
_REBUILT_STAGING_CTES = _staging_ctes(
    lambda feed: f"SELECT 0 AS run_nr, * FROM ({current_source(feed)})"
)

VALUE_SEGMENT = """
if(line_item_amount >= 50, if(line_item_amount > 200, 'HIGH_VALUE', 'MID_VALUE'), 'LOW_VALUE')
"""
REVENUE_STATUS = """
if(order_status = 'CANCELLED' OR payment_status = 'FAILED', 'REVENUE_LOST',
   if(payment_status = 'COMPLETED', 'REVENUE_REALIZED', 'REVENUE_PENDING'))
"""

_FACT = f"""
SELECT
    run_nr, item_id, payment_id,
    order_id, customer_id, customer_name, country_code, order_date,
    stg_order.created_ts AS order_created_ts, payment_ts,
    {minute_boundaries("order_created_ts", "payment_ts")} AS pay_latency_minutes,
    stg_order.updated_ts::DATE - order_created_ts::DATE AS processing_days,
    product_code, quantity, unit_price, amount AS line_item_amount,
    (amount * 0.1)::DECIMAL(12, 2) AS tax_amount,
    (amount * if(country_code = 'US', 1.15, 1.1))::DECIMAL(14, 2) AS gross_amount,
    order_status, channel, payment_mode, payment_status,
    {VALUE_SEGMENT} AS order_value_segment, {REVENUE_STATUS} AS revenue_impact_status,
    order_id || product_code AS fct_order_sk
FROM stg_order_item
JOIN stg_order USING (run_nr, order_id)
JOIN stg_customer USING (run_nr, customer_id)
LEFT JOIN stg_payment USING (run_nr, order_id)
"""


def _sales_sql(payments_relation: str = "stg_payment") -> str:
    return f"""
    SELECT run_nr, order_id, customer_id, customer_name, country_code,
           sum(quantity)::BIGINT AS total_qty, sum(amount)::DECIMAL(22, 2) AS total_amount,
           payment_status
    FROM stg_order_item
    JOIN {payments_relation} USING (run_nr, order_id)
    JOIN stg_order USING (run_nr, order_id)
    JOIN stg_customer USING (run_nr, customer_id)
    GROUP BY ALL
    """


STAGED_CUSTOMERS = f"SELECT * EXCLUDE (run_nr) {staged_at_end(CUSTOMERS)}"
STAGED_ORDERS = f"SELECT * EXCLUDE (run_nr) {staged_at_end(ORDERS)}"
STAGED_ITEMS = f"SELECT * EXCLUDE (run_nr) {staged_at_end(ITEMS)}"
STAGED_PAYMENTS = f"SELECT * EXCLUDE (run_nr) {staged_at_end(PAYMENTS)}"
LATEST_ITEMS = latest_rows(ITEMS)

RECOVERED_KEYS = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed_nm, {feed.key} AS record_key, max(late.updated_ts) AS updated_ts
    FROM {feed.name}_delta late LEFT JOIN ({staged_at_end(feed)}) staged USING ({feed.key})
    WHERE record_key IS NOT NULL GROUP BY record_key
    HAVING count(run_nr) = 0 OR max(late.updated_ts) > ifnull(max(staged.updated_ts), '-infinity')
    """ for feed in CURSOR_FEEDS)

FACT_WITH_LINEAGE = f"{_INITIAL_STAGING_CTES} {_FACT}"
ORDER_FACT = (
    f"SELECT * EXCLUDE (run_nr, item_id, payment_id) FROM ({FACT_WITH_LINEAGE})"
)
FACT_BY_RUN = (
    f"SELECT * EXCLUDE (item_id, payment_id) FROM ({_PER_RUN_STAGING_CTES} {_FACT})"
)
CURRENT_FACT = f"SELECT * EXCLUDE (run_nr, item_id, payment_id) FROM ({_FINAL_STAGING_CTES} {_FACT})"
REBUILT_FACT = f"SELECT * EXCLUDE (run_nr, item_id, payment_id) FROM ({_REBUILT_STAGING_CTES} {_FACT})"

FACT_OF_DELIVERED_ITEMS = f"""
WITH stg_customer AS (SELECT 0 AS run_nr, * FROM ({STAGED_CUSTOMERS})),
stg_order AS (SELECT 0 AS run_nr, * FROM ({STAGED_ORDERS})),
stg_payment AS (SELECT 0 AS run_nr, * FROM ({STAGED_PAYMENTS})),
stg_order_item AS (
    SELECT 0 AS run_nr, * REPLACE (struct_pack(item_id, etl_nr) AS item_id) FROM order_item_delta
)
SELECT unnest(item_id), * EXCLUDE (run_nr, item_id, payment_id) FROM ({_FACT})
"""

PAID_LINES = """
SELECT order_id, customer_id, item_id, payment_id, payment_status, quantity, amount
FROM order_item_feed
JOIN payment_feed USING (order_id)
JOIN order_feed USING (order_id)
JOIN customer_feed USING (customer_id)
"""

SALES_SUMMARY = (
    f"SELECT * EXCLUDE (run_nr) FROM ({_INITIAL_STAGING_CTES} {_sales_sql()})"
)
SALES_BY_RUN = f"{_PER_RUN_STAGING_CTES} {_sales_sql()}"
APPENDED_SALES = f"SELECT * EXCLUDE (run_nr) FROM ({SALES_BY_RUN})"
REBUILT_SALES = (
    f"SELECT * EXCLUDE (run_nr) FROM ({_REBUILT_STAGING_CTES} {_sales_sql()})"
)

FACT_TARGET_BY_RUN = f"""
WITH rebuilt AS ({FACT_BY_RUN}), runs AS ({RUN_NUMBERS})
SELECT runs.run_nr, rebuilt.* EXCLUDE (run_nr)
FROM rebuilt JOIN runs ON rebuilt.run_nr <= runs.run_nr
QUALIFY fct_order_sk IS NULL
     OR rebuilt.run_nr = max(rebuilt.run_nr) OVER (PARTITION BY runs.run_nr, fct_order_sk)
"""

UPSERTED_FACT = f"""
SELECT * EXCLUDE (run_nr) FROM ({FACT_BY_RUN})
QUALIFY fct_order_sk IS NULL OR run_nr = max(run_nr) OVER (PARTITION BY fct_order_sk)
"""

_SALES_BY_STATUS = _sales_sql(
    "(SELECT DISTINCT run_nr, order_id, payment_status FROM stg_payment)"
)

UPSERTED_SALES = f"""
WITH first_load AS ({_INITIAL_STAGING_CTES} {_SALES_BY_STATUS}), second_load AS ({_FINAL_STAGING_CTES} {_SALES_BY_STATUS})
SELECT * EXCLUDE (run_nr)
FROM (FROM second_load UNION ALL FROM first_load ANTI JOIN second_load USING (order_id))
"""

STALE_KEYS = f"""
SELECT fct_order_sk, count(*) AS row_cnt, sum(gross_amount)::DECIMAL(24, 2) AS gross_sum
FROM ({UPSERTED_FACT}) ANTI JOIN ({CURRENT_FACT}) USING (fct_order_sk)
WHERE fct_order_sk IS NOT NULL
GROUP BY ALL
"""

NET_FACT_CHANGES = f"""
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS change_cnt
FROM (SELECT *, 1 AS sign FROM ({CURRENT_FACT}) UNION ALL SELECT *, -1 FROM ({ORDER_FACT}))
GROUP BY ALL
HAVING change_cnt <> 0
"""

KEY_CONFLICTS = f"""
SELECT fct_order_sk, count(*) AS row_cnt, count(DISTINCT order_id) AS order_cnt,
       count(DISTINCT item_id) AS item_cnt, count(DISTINCT payment_id) AS payment_cnt,
       CASE WHEN fct_order_sk IS NULL THEN 'NULL_KEY'
            WHEN order_cnt > 1 THEN 'COLLISION'
            WHEN item_cnt > 1 THEN 'REPEATED_PRODUCT'
            WHEN payment_cnt > 1 THEN 'SEVERAL_PAYMENTS'
            ELSE 'REPEATED_ROWS' END AS cause
FROM ({FACT_WITH_LINEAGE})
GROUP BY fct_order_sk
HAVING fct_order_sk IS NULL OR row_cnt > 1
"""

SURROGATE_KEYS = f"""
SELECT DISTINCT order_id, product_code, order_id || product_code AS fct_order_sk,
       md5(ifnull(order_id::TEXT, '{NULL_PLACEHOLDER}') || '-' || ifnull(product_code, '{NULL_PLACEHOLDER}'))
           AS surrogate_key,
       ('0x' || left(surrogate_key, 15))::BIGINT AS numeric_key
FROM order_item_feed
"""

PUBLICATION_OUTCOMES = f"""
WITH keyed AS (SELECT *, count(*) OVER (PARTITION BY fct_order_sk) AS key_rows FROM ({ORDER_FACT})),
assessed AS (
    SELECT count(*) AS row_cnt, sum(ifnull(line_item_amount, 0)) AS amount,
           CASE WHEN bool_or(gross_amount <> line_item_amount + tax_amount) THEN 'HELD_GROSS'
                WHEN bool_or(line_item_amount IS NULL OR fct_order_sk IS NULL) THEN 'HELD_NULL'
                WHEN max(key_rows) > 1 THEN 'HELD_KEY'
                ELSE 'PUBLISHED' END AS outcome
    FROM keyed GROUP BY order_id
)
SELECT outcome, count(*) AS order_cnt, sum(row_cnt)::BIGINT AS row_cnt,
       sum(amount)::DECIMAL(22, 2) AS line_amount
FROM assessed GROUP BY ALL
"""

CUSTOMER_HISTORY = f"""
WITH moments AS (
    SELECT *, [customer_name, email_id, country_code, customer_status] AS state
    FROM ({versions(CUSTOMERS)})
    WHERE customer_id IS NOT NULL AND updated_ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, updated_ts
        ORDER BY customer_name DESC NULLS LAST, email_id DESC NULLS LAST,
                 country_code DESC NULLS LAST, customer_status DESC NULLS LAST
    )
),
openers AS (
    FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY updated_ts)
)
SELECT customer_id, row_number() OVER in_order AS version_nr,
       customer_name, email_id, country_code, customer_status, updated_ts AS valid_from,
       lead(updated_ts) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM openers
WINDOW in_order AS (PARTITION BY customer_id ORDER BY updated_ts)
"""

CUSTOMERS_AT_ORDER_TIME = f"""
SELECT placed.*, account.updated_ts AS customer_updated_ts, country_code, customer_status
FROM (SELECT DISTINCT order_id, customer_id, created_ts FROM ({versions(ORDERS)})) placed
LEFT JOIN ({versions(CUSTOMERS)}) account
  ON account.customer_id = placed.customer_id AND account.updated_ts <= placed.created_ts
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, placed.customer_id, placed.created_ts
    ORDER BY updated_ts DESC, country_code DESC NULLS LAST, customer_status DESC NULLS LAST
)
"""
