"""Change tracking between staging and the incremental marts.

Before modifying a table, staging writes the keys of incoming and replaced rows to a change log.
Each mart bookmarks its offset in the log and advances it only after applying the changes. This
gives at-least-once processing: after a failure a mart may rebuild an order twice, but never skips
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.key_filter import semi_join_with_key_filter
from tallyhouse.session import literal_row
from tallyhouse.sources.files import glob_paths
from tallyhouse.sources.inputs import (
    CUSTOMERS,
    FEEDS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    Feed,
    Feeds,
)
from tallyhouse.sources.schemas import BIGINT, TEXT, schema_of
from tallyhouse.sources.tables import Table, Warehouse

_CHANGE_LOG_COLUMNS = {
    CUSTOMERS: ["customer_id"],
    ORDERS: ["order_id"],
    ITEMS: ["order_id", "product_code"],
    PAYMENTS: ["order_id"],
}


def _change_log_table(warehouse: Warehouse, feed: Feed) -> Table:
    key_fields = (feed.schema[name] for name in _CHANGE_LOG_COLUMNS[feed])
    return warehouse.table(
        f"stg_{feed.name}_touched", schema_of(*key_fields, note_nr=BIGINT)
    )


def has_bookmarks(warehouse: Warehouse) -> bool:
    """Return whether any mart consumes the change log. An initial full build does not need it."""
    return bool(glob_paths(warehouse.spark, warehouse.path("*_bookmark")))


def log_changed_keys(warehouse: Warehouse, feed: Feed, df: DataFrame) -> None:
    """Log the keys of rows about to be inserted into or removed from a staging table."""
    change_log = _change_log_table(warehouse, feed)
    change_log.append(df.withColumn("note_nr", lit(change_log.version() + 1)))


def change_log_count(warehouse: Warehouse, feed: Feed) -> int:
    """Return the number of change batches logged for a staging table."""
    return _change_log_table(warehouse, feed).version()


class Bookmark:
    """A mart's processed change log offsets and the rule it was built with.

    The rule is any other input that the mart's rows depend on, such as the fact's gross rule.
    """

    def __init__(self, warehouse: Warehouse, mart: Table):
        self.warehouse = warehouse
        schema = schema_of(rule=TEXT, **{feed.name: BIGINT for feed in FEEDS})
        self.table = warehouse.table(f"{mart.name}_bookmark", schema)

    def pending(self, rule: object) -> Feeds | None:
        """Return unprocessed changed keys, or None if the mart is not fully built with ``rule``."""
        checkpoint = self.table.read().first() if self.table.exists() else None
        if checkpoint is None or checkpoint.rule != repr(rule):
            return None
        logs = {
            feed.name: _change_log_table(self.warehouse, feed).read() for feed in FEEDS
        }
        return Feeds(
            *(df.where(col("note_nr") > checkpoint[name]) for name, df in logs.items())
        )

    def advance(self, rule: object) -> None:
        """Commit the latest offsets, marking the mart as up to date with staging."""
        offsets = {feed.name: change_log_count(self.warehouse, feed) for feed in FEEDS}
        self.table.replace(
            literal_row(self.warehouse.spark, rule=repr(rule), **offsets)
        )

    def clear(self) -> None:
        """Reset the bookmark before a full rebuild so that a failure cannot leave it stale."""
        if self.table.exists():
            self.table.replace(self.table.read().limit(0))


def orders_with_changed_headers(staged: Feeds, changed_keys: Feeds) -> DataFrame:
    """Return ids of orders whose order, customer or payment rows changed, without deduplicating."""
    order_refs = [
        changed_keys.orders,
        changed_keys.payments,
        semi_join_with_key_filter(
            staged.orders, changed_keys.customers, ["customer_id"]
        ),
    ]
    return union_all(df.select("order_id") for df in order_refs)
