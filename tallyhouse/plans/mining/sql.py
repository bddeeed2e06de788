"""Recursive DuckDB reference queries over the input tables, used to test the mining jobs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from tallyhouse.plans.loads.sql import versions
from tallyhouse.sources.inputs import CUSTOMERS

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE accounts AS (
    SELECT customer_id,
           translate(regexp_replace(COLUMNS(['email_id', 'customer_name', 'country_code']),
                                    '^ +| +$', '', 'g'), '{ascii_uppercase}', '{ascii_lowercase}')
    FROM ({versions(CUSTOMERS)}) WHERE customer_id IS NOT NULL
),
traits AS (
    SELECT DISTINCT * FROM (
        SELECT customer_id, [email_id] AS trait FROM accounts WHERE contains(email_id, '@')
        UNION ALL
        SELECT customer_id, [customer_name, country_code] FROM accounts
        WHERE customer_name <> '' AND country_code <> ''
    )
),
reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT reached.customer_id, theirs.customer_id
    FROM reached JOIN traits ours ON ours.customer_id = member JOIN traits theirs USING (trait)
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
"""

CLIPPED_PRICES = """
WITH RECURSIVE kept(pass, product_code, cents) AS (
    SELECT 0, product_code, (unit_price * 100)::HUGEINT FROM order_item_feed
    WHERE product_code IS NOT NULL AND unit_price IS NOT NULL
    UNION ALL
    SELECT pass + 1, product_code, cents
    FROM (
        SELECT *, count(*) OVER product AS n, sum(cents) OVER product AS total,
               sum(cents * cents) OVER product AS squares
        FROM kept WHERE pass < 10 WINDOW product AS (PARTITION BY product_code)
    )
    WHERE (n * cents - total) * (n * cents - total) <= 9 * (n * squares - total * total)
),
passes AS (
    SELECT product_code, pass, count(*) AS n, min(cents) AS low, max(cents) AS high,
           avg(cents) AS mean
    FROM kept GROUP BY ALL
)
SELECT product_code, min(n) AS kept_cnt, max(n) - min(n) AS removed_cnt,
       (count(DISTINCT n) - 1)::INT AS round_cnt,
       (max(low)::BIGINT * 0.01)::DECIMAL(10, 2) AS low_price,
       (min(high)::BIGINT * 0.01)::DECIMAL(10, 2) AS high_price,
       arg_max(mean, pass) / 100 AS mean_price
FROM passes GROUP BY ALL
"""

FREQUENT_PRODUCT_SETS = """
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_code FROM order_item_feed
    WHERE order_id IS NOT NULL AND product_code IS NOT NULL AND quantity > 0
),
baskets AS (SELECT count(DISTINCT order_id) FROM contents),
held(order_id, product_codes) AS (
    SELECT DISTINCT order_id, []::TEXT[] FROM contents
    UNION ALL
    SELECT order_id, list_append(product_codes, product_code) AS extended
    FROM held JOIN contents USING (order_id)
    WHERE ifnull(product_code > product_codes[-1], true)
    QUALIFY count(*) OVER (PARTITION BY extended) >= greatest(3, (FROM baskets) / 500)
)
SELECT product_codes, len(product_codes)::INT AS set_size, count(*) AS order_cnt,
       order_cnt / (FROM baskets) AS support
FROM held WHERE set_size > 1 GROUP BY product_codes
"""
