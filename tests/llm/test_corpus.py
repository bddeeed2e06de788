"""Test the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, rpad

from tallyhouse.llm.corpus import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_SETTING,
    limit_arrow_batch_size,
)


def test_limits_batch_bytes_without_dropping_rows(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts_df = session.range(300, numPartitions=1).select(
        rpad("id", 100_000, "x").alias("text")
    )

    @arrow_udf("long")
    def batch_bytes(column: pa.Array) -> pa.Array:
        return pa.repeat(column.nbytes, len(column))

    def measure_batches(batches):
        return (pa.record_batch({"size": pa.repeat(b.nbytes, len(b))}) for b in batches)

    for df in (
        texts_df.select(batch_bytes("text")),
        texts_df.mapInArrow(measure_batches, "size long"),
    ):
        sizes = [size for (size,) in df.collect()]
        assert len(sizes) == 300 and max(sizes) < 1.1 * ARROW_BATCH_BYTES


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_SETTING, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_SETTING) == "32m"
