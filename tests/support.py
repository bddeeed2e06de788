"""Helpers shared by the tests."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources import schemas
from tallyhouse.sources.inputs import FEEDS

INPUT_SCHEMAS = {
    **{feed.table_name: feed.schema for feed in FEEDS},
    **{feed.delivery_table_name: feed.delivery_schema for feed in FEEDS},
    "stored_fact": schemas.FACT,
    "extract_lines": schemas.EXTRACT_LINE,
    "audit_headers": schemas.AUDIT_HEADER,
    "audit_details": schemas.AUDIT_DETAIL,
}

_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def _to_arrow_table(rows: Sequence, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_inputs(folder: Path, **tables: Sequence) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, selecting only ``columns`` if given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each input table registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, with float tolerance."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(name, name)
            for name in (str(t).lower() for t in relation.types)
        ]
        assert result.dtypes == list(zip(relation.columns, types))
        expected = relation.fetchall()

    def non_float_key(row) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual = result.collect()
    actual_keys = Counter(map(non_float_key, actual))
    expected_keys = Counter(map(non_float_key, expected))
    unexpected = list(actual_keys - expected_keys)[:3]
    missing = list(expected_keys - actual_keys)[:3]
    assert (unexpected, missing) == (
        [],
        [],
    ), f"unexpected {unexpected}, missing {missing}"
    for row, expected_row in zip(
        sorted(actual, key=non_float_key), sorted(expected, key=non_float_key)
    ):
        for value, expected_value in zip(row, expected_row):
            if isinstance(value, float):
                assert math.isclose(
                    value, expected_value, rel_tol=1e-9, abs_tol=1e-12
                ), (row, expected_row)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
