"""Tests for warehouse tables: merges, idempotent loads and failed writes."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, raise_error, timestamp_seconds, when

from tallyhouse.operators.incremental import upsert
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import BIGINT, TEXT, conform_to_schema, schema_of
from tallyhouse.sources.scratch import scratch_folder, working_copies
from tallyhouse.sources.tables import PartitionedTable, Warehouse
from tests.support import to_multiset, create_df

KEY_VALUE_SCHEMA = schema_of(k=BIGINT, v=TEXT)

batches = st.lists(
    st.tuples(st.none() | st.integers(0, 3), st.sampled_from("ab")), max_size=5
)


def failing(df):
    """Return a copy of `df` that raises an error when the row with key 2 is evaluated."""
    value = when(col("k") == 2, raise_error("stopped")).otherwise(col("v"))
    return df.repartition(2).select("k", value.alias("v"))


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(batches, min_size=2, max_size=4))
def test_merge_and_upsert_match_in_memory_reference(spark, loads):
    table = Warehouse(spark).table("t", KEY_VALUE_SCHEMA, ["k"])
    upserted, expected = create_df(spark, KEY_VALUE_SCHEMA, []), []
    for rows in loads:
        table.merge(create_df(spark, KEY_VALUE_SCHEMA, rows))
        upserted = upsert(upserted, create_df(spark, KEY_VALUE_SCHEMA, rows), ["k"])
        replaced_keys = {key for key, _ in rows} - {None}
        expected = [row for row in expected if row[0] not in replaced_keys] + rows
    assert to_multiset(table.read()) == to_multiset(upserted) == Counter(expected)


@pytest.mark.parametrize("rows", [[(1, "a"), (1, "b")], [(None, "a")]])
def test_strict_upsert_rejects_null_and_duplicate_keys(spark, rows):
    with pytest.raises(ValueError, match="null or repeated key"):
        upsert(
            create_df(spark, KEY_VALUE_SCHEMA, []),
            create_df(spark, KEY_VALUE_SCHEMA, rows),
            ["k"],
            strict=True,
        )


def test_merge_supports_deletes_and_null_safe_keys(spark, warehouse):
    table = warehouse.table("t", KEY_VALUE_SCHEMA, ["k"], nulls_match=True)
    table.merge(
        create_df(spark, KEY_VALUE_SCHEMA, [(None, "a"), (0, "a"), (1, "a"), (2, "a")])
    )
    table.merge(
        create_df(spark, KEY_VALUE_SCHEMA, [(None, "b")]),
        delete=create_df(spark, KEY_VALUE_SCHEMA, [(1, "x"), (2, "x")]),
    )
    table.merge(create_df(spark, KEY_VALUE_SCHEMA, [(2, "back")]))
    assert to_multiset(table.read()) == Counter([(None, "b"), (0, "a"), (2, "back")])


@pytest.mark.parametrize("method", ["replace", "append", "merge"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, warehouse, method
):
    warehouse.table("t", KEY_VALUE_SCHEMA, ["k"]).replace(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]), load_nr=1
    )
    updates = create_df(spark, KEY_VALUE_SCHEMA, [(1, "new"), (2, "new")])
    with pytest.raises(Exception, match="stopped"):
        getattr(warehouse.table("t", KEY_VALUE_SCHEMA, ["k"]), method)(
            failing(updates), load_nr=2
        )

    reopened = warehouse.table("t", KEY_VALUE_SCHEMA, ["k"])
    assert to_multiset(reopened.read()) == Counter([(1, "old")])
    for _ in range(2):
        getattr(reopened, method)(updates, load_nr=2)
    retained_rows = [(1, "old")] if method == "append" else []
    assert to_multiset(reopened.read()) == Counter(
        [*retained_rows, (1, "new"), (2, "new")]
    )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    table = warehouse.table("t", KEY_VALUE_SCHEMA)
    snapshot = table.store(create_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    table.replace(snapshot.withColumn("v", lit("new")))
    assert (to_multiset(snapshot), to_multiset(table.read())) == (
        Counter([(1, "old")]),
        Counter([(1, "new")]),
    )


def test_merge_rewrites_only_matching_files_and_retains_superseded_files(
    spark, warehouse
):
    table = warehouse.table("t", KEY_VALUE_SCHEMA, ["k"])
    for load_nr in range(3):
        table.append(
            create_df(
                spark, KEY_VALUE_SCHEMA, [(load_nr, "a"), (load_nr + 10, "a")]
            ).coalesce(1),
            load_nr,
        )
    table.merge(create_df(spark, KEY_VALUE_SCHEMA, [(1, "b")]))
    assert to_multiset(table.read_last_write()) == Counter([(1, "b"), (11, "a")])
    table.merge(create_df(spark, KEY_VALUE_SCHEMA, [(5, "new")]))
    assert to_multiset(table.read_last_write()) == Counter([(5, "new")])
    unchanged = [(key, "a") for key in (0, 2, 10, 11, 12)]
    assert to_multiset(table.read()) == Counter([*unchanged, (1, "b"), (5, "new")])
    assert table.loads() == {0, 1, 2}
    assert to_multiset(spark.read.parquet(*warehouse.superseded())) == Counter(
        [(1, "a"), (11, "a")]
    )


@pytest.mark.parametrize("method", ["append", "merge"])
def test_only_already_committed_loads_are_skipped(spark, warehouse, method):
    table = warehouse.table("t", KEY_VALUE_SCHEMA, ["k"])
    for key, load_nr in enumerate([7, 3, 7, 3]):
        getattr(table, method)(
            create_df(spark, KEY_VALUE_SCHEMA, [(key, "a")]), load_nr
        )
    assert to_multiset(table.read(), "k") == Counter([(0,), (1,)])


def test_run_expires_only_its_own_superseded_files(spark, warehouse):
    warehouse.table("t", KEY_VALUE_SCHEMA).replace(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, "earlier run")])
    )
    table = Warehouse(spark, warehouse.root).table("t", KEY_VALUE_SCHEMA)
    for value in ("this run", "current"):
        table.replace(create_df(spark, KEY_VALUE_SCHEMA, [(1, value)]))
    assert to_multiset(spark.read.parquet(*table.expire_own())) == Counter(
        [(1, "earlier run")]
    )
    assert to_multiset(table.read()) == Counter([(1, "current")])


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    table = PartitionedTable(spark, warehouse.path("t"), KEY_VALUE_SCHEMA, "k")
    initial_files = set(
        table.store(
            create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (None, "a")])
        ).inputFiles()
    )
    table.replace_partitions(create_df(spark, KEY_VALUE_SCHEMA, [(None, "b")]))
    assert to_multiset(table.read()) == Counter([(1, "a"), (None, "b")])
    assert len(initial_files & set(table.read().inputFiles())) == 1


def test_conform_to_schema_reorders_casts_and_reports_missing_columns(spark):
    df = create_df(spark, "V string, extra int, K int", [("a", 0, 1)])
    assert conform_to_schema(df, KEY_VALUE_SCHEMA).dtypes == [
        ("k", "bigint"),
        ("v", "string"),
    ]
    with pytest.raises(ValueError, match="missing columns: v"):
        conform_to_schema(df.drop("V"), KEY_VALUE_SCHEMA)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_working_copies_are_cleaned_up_on_failure(spark):
    with pytest.raises(KeyError), working_copies(spark, "x") as materialize:
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert Path(urlparse(file).path).exists()
        raise KeyError
    assert not Path(urlparse(file).path).parent.parent.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "x")


def measure_bytes_per_row(warehouse, field) -> float:
    """Return on-disk bytes per row for a column of increasing values, each occurring three times."""
    num_rows, value = 30_000, expr("id div 3")
    if field.dataType == schemas.TIMESTAMP:
        value = timestamp_seconds(value)
    df = warehouse.spark.range(num_rows, numPartitions=1).select(
        value.alias(field.name)
    )
    (file,) = warehouse.table("t", schema_of(field)).store(df).inputFiles()
    return Path(urlparse(file).path).stat().st_size / num_rows


@pytest.mark.parametrize(
    "name", ["order_id", "order_created_ts", "payment_ts", "fct_order_sk"]
)
def test_fact_ids_and_timestamps_are_delta_encoded(warehouse, name):
    assert measure_bytes_per_row(warehouse, schemas.FACT[name]) < 0.5


@pytest.mark.parametrize(
    "field", [schemas.PAYMENT["payment_amount"], schemas.SALES["total_amount"]]
)
def test_order_totals_are_not_dictionary_encoded(warehouse, field):
    assert measure_bytes_per_row(warehouse, field) < 0.5


def test_update_timestamps_are_delta_encoded(warehouse):
    assert measure_bytes_per_row(warehouse, schemas.ORDER_ITEM["updated_ts"]) < 0.5
