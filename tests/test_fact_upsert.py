"""Tests that incremental refreshes from staged changes match a full rebuild."""

from datetime import datetime
from decimal import Decimal

import pytest
from tallyhouse.plans.loads.marts import FACT_KEY, build_fact
from tallyhouse.plans.loads.refresh import IncrementalFact
from tallyhouse.plans.loads.staging import read_staged, stage
from tallyhouse.sources.inputs import FEEDS
from tallyhouse.sources.tables import Table
from tests.support import to_multiset, create_df


def item(item_id, order_id, product):
    return {
        "item_id": item_id,
        "order_id": order_id,
        "product_code": product,
        "amount": Decimal(9),
    }


# Orders 1 and 12 collide on the fact key "123". Order 9 is never updated.
INITIAL_LOAD = {
    "customer": [{"customer_id": 1}, {"customer_id": 2}],
    "order": [
        {"order_id": n, "customer_id": 2 if n == 5 else 1} for n in (1, 5, 9, 12)
    ],
    "order_item": [
        item(1, 1, "23"),
        item(2, 12, "3"),
        item(3, 5, "A"),
        item(4, 9, "A"),
    ],
    "payment": [{"payment_id": 1, "order_id": 5, "payment_status": "COMPLETED"}],
}


def load_delivery(warehouse, load_nr, delivery, day):
    """Stage only the feeds present in the delivery."""
    timestamp_field = {"updated_ts": datetime(2025, 9, day)}
    for feed in (feed for feed in FEEDS if feed.name in delivery):
        df = create_df(
            warehouse.spark,
            feed.schema,
            [row | timestamp_field for row in delivery[feed.name]],
        )
        stage(warehouse, feed, df, load_nr)


@pytest.fixture
def merged_keys(monkeypatch):
    """Record the fact keys passed to the most recent merge of each fact table."""
    keys_by_table, original_merge = {}, Table.merge

    def record_and_merge(table, df, *args, **kwargs):
        if FACT_KEY in df.columns:
            keys_by_table[table.name] = {key for (key,) in to_multiset(df, FACT_KEY)}
        original_merge(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "merge", record_and_merge)
    return keys_by_table


def test_refresh_upserts_only_changed_orders_after_partial_and_multiple_deliveries(
    warehouse, merged_keys
):
    load_delivery(warehouse, 1, INITIAL_LOAD, day=1)
    fact = IncrementalFact(warehouse)
    fact.create()
    refreshes = [
        ([2], item(3, 5, "B")),
        ([3], item(2, 12, "C")),
        (range(4, 21), item(3, 5, "D")),
    ]
    for load_nrs, row in refreshes:
        for load_nr in load_nrs:
            load_delivery(warehouse, load_nr, {"order_item": [row]}, day=load_nr)
        fact.refresh(load_nr)
        assert merged_keys[fact.table.name] == {
            f"{row['order_id']}{row['product_code']}"
        }
    assert to_multiset(fact.table.read()) == to_multiset(
        build_fact(read_staged(warehouse))
    )
