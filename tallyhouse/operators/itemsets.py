"""Level-wise frequent itemset mining with Apriori (Agrawal and Srikant, VLDB 1994)."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.sources.scratch import materialize, working_copies

_ITEMSET_KEY = ["prefix", "item"]


def find_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: Fraction,
    min_baskets: int = 1,
) -> DataFrame:
    """Return frequent itemsets of two or more items as ``items``, ``basket_cnt`` and ``support``.

    An itemset is represented as a sorted ``prefix`` and a last ``item``. A basket generates a
    candidate only if it contains two frequent itemsets from the previous level that differ only in
    their last item.

    Infrequent items are dropped before items are collected per basket. This bounds the size of any
    basket: the number of frequent items is at most the mean rows per basket divided by
    ``min_support``.
    """
    basket_items = (
        df.where(all_not_null(basket_col, item_col))
        .select(basket_col, item_col)
        .toDF("basket", "item")
    )
    levels = []
    with working_copies(df.sparkSession, "baskets") as checkpoint:
        basket_items = checkpoint(basket_items.distinct())
        basket_cnt = basket_items.select("basket").distinct().count()
        min_count = max(min_baskets, ceil(basket_cnt * min_support))
        candidates = basket_items.withColumn("prefix", array_repeat("item", 0))
        while True:
            counts = candidates.groupBy(_ITEMSET_KEY).agg(
                count("*").alias("basket_cnt")
            )
            levels.append(
                materialize(counts.where(col("basket_cnt") >= min_count), "item-sets")
            )
            if levels[-1].isEmpty():
                break
            prefix_groups = lookup_join(
                candidates, levels[-1], _ITEMSET_KEY, "left_semi"
            ).groupBy("basket", "prefix")
            suffixes = prefix_groups.agg(
                sort_array(collect_list("item")).alias("endings")
            )
            candidates = _extend_itemsets(
                checkpoint(suffixes.where(size("endings") > 1))
            )
    return (
        union_all(levels)
        .where(size("prefix") > 0)
        .select(
            array_append("prefix", col("item")).alias("items"),
            "basket_cnt",
            (col("basket_cnt") / basket_cnt).alias("support"),
        )
    )


def _extend_itemsets(suffixes: DataFrame) -> DataFrame:
    """Generate candidates per basket by extending each prefix with every pair of its suffix items."""
    remaining_items = F.slice("endings", col("pos") + 2, size("endings"))
    return suffixes.select("*", posexplode("endings").alias("pos", "first")).select(
        "basket",
        array_append("prefix", col("first")).alias("prefix"),
        explode(remaining_items).alias("item"),
    )
