"""Deterministic stratified sampling with an exact sample size per group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from tallyhouse.operators.incremental import get_max_row_per_key
from tallyhouse.operators.joins import lookup_join, semi_join
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

_BUCKET_BITS = 16
_COPIES_PER_CHUNK = 10_000


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add a 0-based ``_copy`` index that distinguishes duplicate rows.

    Duplicates are counted and then re-exploded; large counts are split across several tasks.
    """
    counts = df.groupBy(df.columns).agg(count("*").alias("_copies"))
    exceeds_chunk_size = col("_copies") > _COPIES_PER_CHUNK
    chunk_starts = sequence(lit(0), col("_copies") - 1, lit(_COPIES_PER_CHUNK))
    chunked = counts.withColumn("_start", explode(chunk_starts))
    repartitioned = chunked.where(exceeds_chunk_size).repartition(
        shuffle_partitions(df.sparkSession), *df.columns, "_start"
    )
    chunk_end = least(col("_start") + _COPIES_PER_CHUNK, "_copies")
    copy_idx = explode(sequence("_start", chunk_end - 1)).alias("_copy")
    return (
        chunked.where(~exceeds_chunk_size)
        .unionByName(repartitioned)
        .select(*df.columns, copy_idx)
    )


def stratified_sample(
    df: DataFrame, keys: Sequence[str], size: Callable[[Column], Column], seed: int
) -> DataFrame:
    """Sample ``size(group_cnt)`` rows from each group without replacement, and add ``group_cnt``.

    Each row is hashed with the seed and the lowest hashes are selected, so the sample doesn't
    depend on row order. Duplicate rows get different hashes. Sampling runs on 128-bit fingerprints,
    and full rows are fetched only for the selected fingerprints.
    """
    # Spark's hashes skip nulls, so without the null flags (1, null) and (null, 1) would collide.
    hash_inputs = [expr for name in df.columns for expr in (isnull(name), name)]
    fingerprints = {
        f"_print_{half}": xxhash64(lit(half), *hash_inputs) for half in (0, 1)
    }
    fingerprinted = df.withColumns(fingerprints)

    candidates = with_duplicate_index(
        materialize(fingerprinted.select(*keys, *fingerprints), "fingerprints")
    )
    hashed = candidates.withColumn(
        "_ticket", xxhash64(lit(seed), *fingerprints, "_copy")
    )
    bottom_k = _bottom_k_per_group(hashed, keys, size).select(
        *fingerprints, "group_cnt"
    )
    selected = materialize(bottom_k, "winners")
    full_rows = get_max_row_per_key(
        semi_join(fingerprinted, selected, list(fingerprints)), list(fingerprints)
    )
    return lookup_join(selected, full_rows, list(fingerprints)).select(
        *df.columns, "group_cnt"
    )


def _bottom_k_per_group(
    df: DataFrame, keys: Sequence[str], size: Callable[[Column], Column]
) -> DataFrame:
    """Return the ``size(group_cnt)`` rows with the lowest ``_ticket`` hash in each group.

    A histogram of the hashes' leading bits identifies the bucket containing the cutoff, so only
    that bucket of each group has to be sorted.
    """
    df = df.withColumn("_bucket", shiftright("_ticket", 64 - _BUCKET_BITS))
    group_window = Window.partitionBy(*keys)
    histogram = df.groupBy(*keys, "_bucket").agg(count("*").alias("_rows"))
    preceding_cnt = F.sum("_rows").over(group_window.orderBy("_bucket")) - col("_rows")
    group_cnt = F.sum("_rows").over(group_window)
    cutoffs = (
        histogram.withColumns(
            {"group_cnt": group_cnt, "_wanted": size(group_cnt) - preceding_cnt}
        )
        .where(col("_wanted").between(1, col("_rows")))
        .select(*keys, "group_cnt", "_wanted", col("_bucket").alias("_last_bucket"))
    )

    with_cutoff = lookup_join(
        df, materialize(cutoffs, "quotas"), keys, nulls_match=True
    )
    boundary_rows = (
        with_cutoff.where(col("_bucket") == col("_last_bucket"))
        .withColumn(
            "_rank", row_number().over(group_window.orderBy("_ticket", *df.columns))
        )
        .where(col("_rank") <= col("_wanted"))
        .drop("_rank")
    )
    return with_cutoff.where(col("_bucket") < col("_last_bucket")).unionByName(
        boundary_rows
    )
