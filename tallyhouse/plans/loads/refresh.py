"""Incremental refresh of the fact table, limited to orders affected by new deliveries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.batch import INITIAL_LOAD_BATCH
from tallyhouse.functions.money import FLAT_GROSS, US_FAULT, GrossRule
from tallyhouse.operators.incremental import net_changes
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.key_filter import prefilter_by_keys, semi_join_with_key_filter
from tallyhouse.plans.loads.changes import Bookmark, orders_with_changed_headers
from tallyhouse.plans.loads.marts import build_fact
from tallyhouse.plans.loads.staging import (
    catch_up_all,
    read_staged,
    stage_all,
    staged_table,
)
from tallyhouse.sources.inputs import FEEDS, Feeds, read_feeds
from tallyhouse.sources.schemas import BIGINT, FACT, schema_of
from tallyhouse.sources.scratch import working_copies
from tallyhouse.sources.tables import Warehouse

logger = logging.getLogger(__name__)


class IncrementalFact:
    """A fact table kept equivalent to a full rebuild, plus its latest refresh's net changes."""

    def __init__(self, warehouse: Warehouse, rule: GrossRule = FLAT_GROSS):
        self.warehouse = warehouse
        self.rule = rule
        self.table = warehouse.table("fct_order_current", FACT, ["order_id"])
        self.changes = warehouse.table(
            "fct_order_changes", schema_of(*FACT, change_cnt=BIGINT)
        )
        self.bookmark = Bookmark(warehouse, self.table)

    def create(self) -> None:
        """Run the initial full build from the staging tables, unless it has already completed."""
        if not self.bookmark.table.exists():
            self.table.replace(build_fact(read_staged(self.warehouse), self.rule))
            self.bookmark.advance(self.rule)

    def refresh(self, load_nr: int | None = None) -> None:
        """Rebuild the orders that have changed in staging since the last refresh.

        Net changes are written before the fact table, so a failure between the writes loses neither.
        """
        if self.table.has_load(load_nr):
            return
        staged = read_staged(self.warehouse)
        stored_fact = self.table.required().read()
        with working_copies(self.warehouse.spark, "fact-refresh") as materialize:
            order_ids = materialize(self._outdated_orders(staged, stored_fact))
            orders = materialize(
                semi_join_with_key_filter(staged.orders, order_ids, ["order_id"])
            )
            # A prefilter is enough: the join drops items and payments that belong to other orders.
            child_dfs = (
                prefilter_by_keys(df, order_ids, ["order_id"]) for df in staged[2:]
            )
            rebuilt = materialize(
                build_fact(Feeds(staged.customers, orders, *child_dfs), self.rule)
            )
            outdated = semi_join_with_key_filter(stored_fact, order_ids, ["order_id"])
            self.changes.replace(net_changes(outdated, rebuilt), load_nr)
            self.table.merge(rebuilt, load_nr, delete=order_ids)
        self.bookmark.advance(self.rule)

    def _outdated_orders(self, staged: Feeds, stored_fact: DataFrame) -> DataFrame:
        if changed_keys := self.bookmark.pending(self.rule):
            order_refs = [
                orders_with_changed_headers(staged, changed_keys),
                changed_keys.items,
            ]
        else:
            logger.warning(
                "%s has another gross rule; rebuilding every order", self.table.name
            )
            self.bookmark.clear()
            order_refs = [staged.orders, stored_fact]
        return union_all(df.select("order_id") for df in order_refs).distinct()


def fact_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rule: GrossRule = US_FAULT,
) -> DataFrame:
    """Refresh the fact table for orders affected by new deliveries and return the net changes."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact = IncrementalFact(warehouse, rule)
    stage_all(warehouse, read_feeds(spark, data_dir), INITIAL_LOAD_BATCH.etl_nr)
    fact.create()
    catch_up_all(warehouse, data_dir)
    fact.refresh(
        max(nr for feed in FEEDS for nr in staged_table(warehouse, feed).loads())
    )
    return fact.changes.read()
