"""End-to-end batch tests on a synthetic shop dataset small enough to verify by hand."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from tallyhouse.cli import find_jobs, main
from tallyhouse.functions.money import US_FAULT
from tallyhouse.plans.loads.sql import LATEST_ITEMS
from tallyhouse.plans.loads.staging import (
    LatestVersionTable,
    iter_loads,
    stage,
    staged_table,
)
from tallyhouse.sources.inputs import ITEMS, ORDERS, PAYMENTS, read_feeds
from tests.support import assert_matches_sql, to_multiset, create_df, write_inputs


def at(day_and_time: str) -> datetime:
    return datetime.fromisoformat(f"2025-09-{day_and_time}")


def order(order_id, customer_id, status, created, updated):
    return (
        order_id,
        customer_id,
        at(created).date(),
        status,
        "WEB",
        at(created),
        at(updated),
    )


def item(item_id, order_id, product, amount):
    price = amount and Decimal(amount)
    return order_id, item_id, product, 1, price, price, at("01 00:00")


def payment(payment_id, order_id, status, time):
    return payment_id, order_id, "CARD", status, None, at(time), at(time)


SHOP_TABLES = {
    "customer_feed": [
        (1, "Ada", None, "US"),
        (2, "Bo", None, "GB"),
        (3, "Cy", None, None),
    ],
    "order_feed": [
        order(101, 1, "DELIVERED", "01 23:59:59", "02 00:00:01"),
        order(102, 2, "CANCELLED", "02 10:00", "02 23:00"),
        order(103, 2, "PLACED", "03 08:00", "03 08:00"),
        order(104, 3, "SHIPPED", "04 12:00", "07 11:00"),
        order(105, 99, "PLACED", "05 09:00", "05 09:00"),
        order(106, 2, "PLACED", "06 09:00", "06 09:00"),
    ],
    "order_item_feed": [
        item(1, 101, "A", "200.00"),
        item(2, 101, "B", "0.05"),
        item(3, 102, "A", "200.01"),
        item(4, 103, "C", "50.00"),
        item(5, 104, "A", "49.99"),
        item(6, 104, "B", None),
        item(7, 105, "A", "10.00"),
    ],
    "payment_feed": [
        payment(1, 101, "COMPLETED", "02 00:00:01"),
        payment(2, 102, "COMPLETED", "02 10:00:59"),
        payment(3, 104, "FAILED", "04 11:58:30"),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)


@pytest.fixture
def shop(spark, shop_dir):
    return read_feeds(spark, shop_dir)


@pytest.mark.parametrize(
    ("feed", "staged_keys"), [(ORDERS, [1, 2]), (PAYMENTS, [1, 2, 3, 4, 5])]
)
def test_late_rows_are_staged_only_for_feeds_without_a_cursor(
    spark, warehouse, feed, staged_keys
):
    watermark = at("10 00:00")
    loads = [
        {},
        {1: watermark},
        {2: at("10 00:00:00.000001"), 3: watermark, 4: at("09 00:00"), 5: None},
    ]
    for load in loads:
        rows = [
            {feed.key: key, "updated_ts": updated_ts}
            for key, updated_ts in load.items()
        ]
        stage(warehouse, feed, create_df(spark, feed.schema, rows))
    assert to_multiset(staged_table(warehouse, feed).read(), feed.key) == Counter(
        zip(staged_keys)
    )


def test_staging_non_empty_out_of_order_load_raises(spark, warehouse):
    payments_df = create_df(spark, PAYMENTS.schema, SHOP_TABLES["payment_feed"])
    stage(warehouse, PAYMENTS, payments_df, 20250923001)
    stage(warehouse, PAYMENTS, payments_df.limit(0), 20250916002)
    with pytest.raises(ValueError, match="too late for 20250916002"):
        stage(warehouse, PAYMENTS, payments_df, 20250916002)


def test_latest_version_loads_are_idempotent_and_order_independent(
    spark, awkward_dir, warehouse
):
    latest = LatestVersionTable(warehouse, ITEMS, "latest")
    first, second, third = iter_loads(spark, awkward_dir, [ITEMS])
    for etl_nr, (items_df,) in (third, first, third, second, first):
        latest.load(items_df, etl_nr)
    assert_matches_sql(latest.table.read(), LATEST_ITEMS, awkward_dir)
    null_key_df = ITEMS.read_versions(spark, awkward_dir).where("item_id IS NULL")
    assert to_multiset(latest.quarantine.read()) == to_multiset(null_key_df)


def test_command_line_lists_and_runs_jobs(spark, shop_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        find_jobs()
    )
    main(
        [
            "job",
            "sales_summary",
            "--input",
            shop_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
    with pytest.raises(SystemExit, match="takes no"):
        main(["job", "sales_summary", "--input", shop_dir, "--etl-nr", "1"])
