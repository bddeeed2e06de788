"""Revenue loss prediction: which orders will be cancelled or have a failed payment."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, hour, lit, log1p

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.labels import ORDER_CANCELLED, PAYMENT_FAILED
from tallyhouse.operators.joins import lookup_join, filter_unique_key_rows
from tallyhouse.plans.loads.marts import item_sums
from tallyhouse.session import literal_row
from tallyhouse.sources.inputs import Feeds, read_feeds
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Warehouse

TRAINING_CUTOFF = datetime(2025, 7, 1)
MODEL_NAME = "revenue_loss_model"

_NUM_HASH_FEATURES = 2**12
# Fallback score for every order when there is no training data.
_DEFAULT_PROBABILITY = 0.5


def order_examples(feeds: Feeds) -> DataFrame:
    """Build order-time features and the ``lost`` label for each order whose id is unique."""
    orders = filter_unique_key_rows(feeds.orders, "order_id").where(
        all_not_null("created_ts")
    )
    countries = feeds.customers.groupBy("customer_id").agg(
        F.max("country_code").alias("country")
    )
    failure_counts = (
        feeds.payments.where(col("payment_status") == PAYMENT_FAILED)
        .groupBy("order_id")
        .agg(count("*").alias("failures"))
    )
    enriched_orders = (
        lookup_join(orders, countries, ["customer_id"], "left")
        .join(item_sums(feeds.items), "order_id", "left")
        .join(failure_counts, "order_id", "left")
    )
    return enriched_orders.select(
        "order_id",
        "created_ts",
        (
            col("order_status").eqNullSafe(ORDER_CANCELLED) | all_not_null("failures")
        ).alias("lost"),
        "channel",
        "country",
        floor(hour("created_ts") / 3).cast("string").alias("time_of_day"),
        log1p(greatest("item_sum", lit(0))).alias("log_amount"),
    )


def _with_features(examples: DataFrame) -> DataFrame:
    # Feature hashing needs no vocabulary, so model size is fixed and null or unseen values are safe.
    input_cols = ["channel", "country", "time_of_day", "log_amount"]
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=input_cols, outputCol="features"
    )
    return hasher.transform(examples)


def fit_loss_model(training: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression with an N(0, 1) prior per weight; return None for empty input."""
    example_cnt = training.count()
    if not example_cnt:
        return None
    regression = LogisticRegression(
        family="binomial",
        regParam=1 / example_cnt,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return regression.fit(
        _with_features(training.withColumn("label", col("lost").cast("int")))
    )


def score_orders(
    model: LogisticRegressionModel | None, examples: DataFrame
) -> DataFrame:
    """Add each order's ``loss_probability``."""
    if model is None:
        return examples.withColumn("loss_probability", lit(_DEFAULT_PROBABILITY))
    probability = vector_to_array(col("probability"))[1].alias("loss_probability")
    return model.transform(_with_features(examples)).select(
        *examples.columns, probability
    )


def save_loss_model(warehouse: Warehouse, model: LogisticRegressionModel) -> None:
    """Save a new model version, marking it as current only after the write succeeds."""
    version_dir = f"{MODEL_NAME}_versions/{uuid.uuid4().hex}"
    model.save(warehouse.path(version_dir))
    warehouse.table(MODEL_NAME).replace(
        literal_row(warehouse.spark, folder=version_dir)
    )


def load_loss_model(warehouse: Warehouse) -> LogisticRegressionModel:
    """Load the most recently saved model."""
    version_dir = warehouse.table(MODEL_NAME).read().first().folder
    return LogisticRegressionModel.load(warehouse.path(version_dir))


def revenue_loss_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a revenue loss model on orders before the cutoff, save it and score the holdout set."""
    examples = materialize(
        order_examples(read_feeds(spark, data_dir)), "order-examples"
    )
    is_training = col("created_ts") < timestamp_literal(cutoff)
    model = fit_loss_model(examples.where(is_training))
    if model is not None:
        save_loss_model(Warehouse(spark, warehouse_dir), model)
    scored = score_orders(model, examples.where(~is_training))
    return scored.select("order_id", "lost", "loss_probability")
