"""DuckDB reference queries used to test the monitor jobs."""

from __future__ import annotations

from tallyhouse.plans.consistency.sql import as_text
from tallyhouse.plans.loads.sql import staged_at_end, versions
from tallyhouse.sources.inputs import CURSOR_FEEDS, FEEDS


def _union_all(queries) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def _test_sql(table: str, test_name: str, failure_condition: str) -> str:
    return f"""
    SELECT '{table}' AS table_nm, '{test_name}' AS test_nm, count(*) FILTER (fails) AS failed_cnt,
           count(*) AS total_cnt, if(failed_cnt > 0, 'F', 'P') AS status_cd
    FROM (SELECT {failure_condition} AS fails FROM {table} child)
    """


def _unique_test_sql(table: str, key: str) -> str:
    return _test_sql(table, "KEY_UNIQUE", f"count({key}) OVER (PARTITION BY {key}) > 1")


def _foreign_key_test_sql(table: str, key: str, parent: str) -> str:
    is_orphan = (
        f"{key} IS NOT NULL AND NOT EXISTS (FROM {parent} WHERE {key} = child.{key})"
    )
    return _test_sql(table, "PARENT_EXISTS", is_orphan)


FEED_TEST_RESULTS = _union_all(
    [
        *(
            _test_sql(feed.table_name, "KEY_NOT_NULL", f"{feed.key} IS NULL")
            for feed in FEEDS
        ),
        *(_unique_test_sql(feed.table_name, feed.key) for feed in FEEDS),
        _foreign_key_test_sql("order_feed", "customer_id", "customer_feed"),
        _foreign_key_test_sql("order_item_feed", "order_id", "order_feed"),
        _foreign_key_test_sql("payment_feed", "order_id", "order_feed"),
    ]
)


def _profile_sql(table: str, column: str, sql_type: str) -> str:
    return f"""
    SELECT '{table}' AS table_nm, '{column}' AS column_nm, count(*) AS row_cnt,
           count(*) - count(value) AS null_cnt, count(DISTINCT value) AS distinct_cnt,
           ifnull(max(copies), 0) AS top_cnt,
           {as_text("min(value)", sql_type)} AS min_txt,
           {as_text("max(value)", sql_type)} AS max_txt
    FROM (
        SELECT {column} AS value, count({column}) OVER (PARTITION BY {column}) AS copies
        FROM {table}
    )
    """


COLUMN_PROFILES = _union_all(
    _profile_sql(
        feed.table_name, field.name, field.dataType.simpleString().removesuffix("_ntz")
    )
    for feed in FEEDS
    for field in feed.schema
)

VOLUME_CHECK_RESULTS = """
WITH dated AS (
    SELECT 'order_feed' AS table_nm, created_ts::DATE AS volume_dt FROM order_feed
    UNION ALL SELECT 'order_item_feed', updated_ts::DATE FROM order_item_feed
    UNION ALL SELECT 'payment_feed', payment_ts::DATE FROM payment_feed
),
calendar AS (
    SELECT table_nm, unnest(generate_series(first_dt, last_dt, INTERVAL 1 DAY))::DATE AS volume_dt
    FROM (SELECT table_nm, min(volume_dt) first_dt, max(volume_dt) last_dt FROM dated GROUP BY ALL)
),
days AS (
    SELECT table_nm, volume_dt, count(dated.volume_dt) AS row_cnt
    FROM calendar LEFT JOIN dated USING (table_nm, volume_dt) GROUP BY ALL
),
baselines AS (
    SELECT table_nm, volume_dt, median(row_cnt) AS baseline
    FROM (SELECT * REPLACE (volume_dt + unnest([7, 14, 21, 28]) AS volume_dt) FROM days)
    GROUP BY ALL HAVING count(*) = 4
)
SELECT *, CASE WHEN baseline IS NULL THEN 'NO_BASELINE'
               WHEN row_cnt > 2 * baseline THEN 'HIGH'
               WHEN 2 * row_cnt < baseline THEN 'LOW'
               ELSE 'NORMAL' END AS verdict
FROM days LEFT JOIN baselines USING (table_nm, volume_dt)
"""


def _drift_sql(feed: str, column: str) -> str:
    return f"""
    WITH observed AS (
        SELECT etl_nr, {column} AS value, true AS in_batch FROM {feed}_delta
        UNION ALL
        SELECT unnest((SELECT list(DISTINCT etl_nr) FROM {feed}_delta)), {column}, false
        FROM {feed}_feed
    ),
    counted AS (
        SELECT etl_nr, count(*) FILTER (in_batch) AS seen, count(*) FILTER (NOT in_batch) AS known
        FROM observed GROUP BY etl_nr, value
    ),
    shares AS (
        SELECT *, seen / sum(seen) OVER batch - known / nullif(sum(known) OVER batch, 0) AS shift
        FROM counted WINDOW batch AS (PARTITION BY etl_nr)
    )
    SELECT '{column}' AS column_nm, etl_nr, sum(seen)::BIGINT AS row_cnt,
           count(*) FILTER (known = 0) AS new_value_cnt, sum(abs(shift)) / 2 AS distance
    FROM shares GROUP BY etl_nr
    """


DISTRIBUTION_DISTANCES = _union_all(
    [
        _drift_sql("customer", "country_code"),
        _drift_sql("order", "order_status"),
        _drift_sql("order", "channel"),
        _drift_sql("order_item", "product_code"),
        _drift_sql("payment", "payment_mode"),
        _drift_sql("payment", "payment_status"),
    ]
)

LOAD_WATERMARKS = _union_all(f"""
    SELECT '{feed.name}' AS feed_nm, etl_nr, mark_ts, count(*) AS delivered_cnt,
           count(*) FILTER (mark_ts IS NULL OR updated_ts > mark_ts) AS taken_cnt,
           count(*) FILTER (updated_ts <= mark_ts) AS late_cnt,
           delivered_cnt - taken_cnt - late_cnt AS undated_cnt
    FROM (
        SELECT *, (SELECT max(updated_ts) FROM ({versions(feed)}) WHERE etl_nr < delivery.etl_nr)
            AS mark_ts
        FROM {feed.name}_delta delivery
    )
    GROUP BY etl_nr, mark_ts
    """ for feed in CURSOR_FEEDS)

MISSED_CHANGES = _union_all(f"""
    WITH newest AS (
        SELECT {feed.key} AS record_key, max(updated_ts) AS newest_ts
        FROM ({versions(feed)}) WHERE record_key IS NOT NULL GROUP BY ALL
    ),
    staged AS (
        SELECT {feed.key} AS staged_key, max(updated_ts) AS staged_ts
        {staged_at_end(feed)} GROUP BY ALL
    )
    SELECT '{feed.name}' AS feed_nm, record_key,
           if(staged_key IS NULL, 'NEVER_LOADED', 'OUTDATED') AS reason, newest_ts, staged_ts
    FROM newest LEFT JOIN staged ON staged_key = record_key
    WHERE staged_key IS NULL OR newest_ts > ifnull(staged_ts, '-infinity')
    """ for feed in CURSOR_FEEDS)

ITEM_JOIN_OUTCOMES = """
WITH matched AS (
    SELECT ifnull(amount, 0) AS amount,
           (SELECT count(*) FROM order_feed WHERE order_id = item.order_id) AS order_rows,
           (SELECT count(*) FROM order_feed JOIN customer_feed USING (customer_id)
            WHERE order_id = item.order_id) AS buyers,
           (SELECT count(*) FROM payment_feed WHERE order_id = item.order_id) AS payments
    FROM order_item_feed item
)
SELECT CASE WHEN order_rows = 0 THEN 'NO_ORDER'
            WHEN buyers = 0 THEN 'NO_CUSTOMER'
            WHEN payments = 0 THEN 'NO_PAYMENT'
            WHEN buyers * payments > 1 THEN 'MULTIPLIED'
            ELSE 'ONCE' END AS fate,
       count(*) AS item_cnt, sum(amount)::DECIMAL(32, 2) AS item_amount,
       sum(buyers * greatest(payments, 1))::BIGINT AS fact_row_cnt,
       sum(amount * (buyers * greatest(payments, 1)))::DECIMAL(32, 2) AS fact_amount
FROM matched GROUP BY ALL
"""

PAYMENT_COVERAGE = """
WITH owed AS (
    SELECT order_id, sum(round(amount * 1.1, 2)) AS due, count(*) AS item_cnt
    FROM (SELECT DISTINCT * FROM order_item_feed) GROUP BY ALL
),
settled AS (
    SELECT order_id, sum(payment_amount) AS paid, count(*) AS payments
    FROM (SELECT DISTINCT * FROM payment_feed) WHERE payment_status = 'COMPLETED' GROUP BY ALL
)
SELECT order_id, ifnull(due, 0)::DECIMAL(24, 2) AS due_amount,
       ifnull(paid, 0)::DECIMAL(22, 2) AS paid_amount, ifnull(payments, 0) AS payment_cnt,
       (due_amount - paid_amount)::DECIMAL(25, 2) AS balance,
       CASE WHEN item_cnt IS NULL THEN 'NO_ITEMS'
            WHEN balance = 0 THEN 'SETTLED'
            WHEN payment_cnt = 0 THEN 'UNPAID'
            WHEN balance > 0 THEN 'UNDERPAID'
            ELSE 'OVERPAID' END AS status
FROM owed FULL JOIN settled USING (order_id) WHERE order_id IS NOT NULL
"""

DOUBLE_CHARGES = """
SELECT *, lag(payment_id) OVER alike AS earlier_id, lag(payment_ts) OVER alike AS earlier_ts
FROM (
    SELECT order_id, payment_mode, payment_amount, payment_id, min(payment_ts) AS payment_ts
    FROM payment_feed
    WHERE payment_status = 'COMPLETED' AND payment_amount > 0
      AND order_id IS NOT NULL AND payment_id IS NOT NULL AND payment_ts IS NOT NULL
    GROUP BY ALL
)
WINDOW alike AS (
    PARTITION BY order_id, payment_mode, payment_amount ORDER BY payment_ts, payment_id
)
QUALIFY payment_ts <= earlier_ts + INTERVAL 1 HOUR
"""

_DELIVERED = _union_all(
    f"SELECT etl_nr, '{feed.name}' AS feed_nm, updated_ts FROM {feed.name}_delta"
    for feed in FEEDS
)

LOOKBACK_SHARES = f"""
WITH days AS (
    SELECT feed_nm, (epoch_us(mark_ts) - epoch_us(updated_ts)) // 86400000000 + 1 AS lookback_days,
           count(*) AS late_cnt
    FROM ({_DELIVERED}) JOIN ({LOAD_WATERMARKS}) USING (feed_nm, etl_nr)
    WHERE updated_ts <= mark_ts GROUP BY ALL
)
SELECT *, sum(late_cnt) OVER (feed ORDER BY lookback_days) / sum(late_cnt) OVER feed AS caught_share
FROM days WINDOW feed AS (PARTITION BY feed_nm)
"""

UNAUDITED_DELIVERIES = f"""
SELECT etl_nr, feed_nm, count(*) AS row_cnt
FROM ({_DELIVERED}) ANTI JOIN audit_headers USING (etl_nr) GROUP BY ALL
"""
