"""Identity resolution for customer accounts that belong to the same person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, translate, trim

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.sources.inputs import CUSTOMERS
from tallyhouse.sources.scratch import materialize


def _normalised(name: str) -> Column:
    """Trim spaces and lowercase ASCII letters only, as other case mappings vary by locale."""
    return translate(trim(name), ascii_uppercase, ascii_lowercase)


def account_links(customers: DataFrame) -> DataFrame:
    """Build edges between accounts that share an email address, or a name and country.

    Each account is linked only to the minimum id with the same match key. This keeps the edge count
    linear: a key shared by a million accounts produces a million edges.
    """
    email, name, country = map(
        _normalised, ("email_id", "customer_name", "country_code")
    )
    # Name keys always have a country, so email keys use an empty one to avoid colliding with them.
    match_keys = union_all(
        customers.select(
            "customer_id", value.alias("text"), scope.alias("place")
        ).where(is_valid)
        for value, scope, is_valid in (
            (email, lit(""), col("text").contains("@")),
            (name, country, (col("text") != "") & (col("place") != "")),
        )
    )
    match_keys = materialize(match_keys, "account-traits")
    shared_keys = (
        match_keys.groupBy("text", "place")
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .where(col("lowest") < col("highest"))
    )
    return (
        lookup_join(match_keys, shared_keys, ["text", "place"])
        .select("lowest", "customer_id")
        .toDF("a", "b")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared email, or name and country."""
    customers = CUSTOMERS.read_versions(spark, data_dir).where(
        all_not_null("customer_id")
    )
    labels = connected_components(account_links(customers)).withColumnRenamed(
        "node", "customer_id"
    )
    linked_accounts = materialize(labels, "linked-accounts")
    clusters = linked_accounts.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    members = lookup_join(linked_accounts, clusters, ["component"])
    accounts = customers.select("customer_id").distinct()
    return accounts.join(members, "customer_id", "left").select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
