"""Parquet tables with atomic writes.

Overwriting a Parquet directory deletes the old rows before the new ones exist. To avoid partial
writes, each write goes to a new numbered subdirectory and is committed only once Spark creates its
``_SUCCESS`` marker. Reads are always plain scans. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join, semi_join, anti_join
from tallyhouse.operators.key_filter import (
    KeyFilter,
    semi_join_with_key_filter,
    should_prefilter,
)
from tallyhouse.sources.files import (
    COMPACT_PARQUET,
    glob_paths,
    read_text,
    remove,
    write_text,
)
from tallyhouse.sources.schemas import conform_to_schema
from tallyhouse.sources.scratch import reused, scratch_folder, working_copies

logger = logging.getLogger(__name__)

_NO_LOAD_NR = "unnumbered"
# Manifest in a merge's directory that lists the existing files it did not rewrite.
_RETAINED_FILES = "_kept_files"
# Merges rewrite whole files, so cap the number of rows per file.
_ROWS_PER_FILE = 1_000_000


class _WriteFolder(NamedTuple):
    """A write directory, named ``write_id=<position>_<kind>_<load number>_<attempt>``."""

    folder: str
    position: int
    kind: str
    load_nr: int | None

    @classmethod
    def named(cls, folder: str) -> _WriteFolder:
        position, kind, load_label, _ = folder.partition("=")[2].split("_")
        return cls(
            folder,
            int(position),
            kind,
            None if load_label == _NO_LOAD_NR else int(load_label),
        )


class Dataset:
    """A named, versioned dataset that supports full overwrites.

    A write can include a ``load_nr`` that identifies its batch or micro-batch. Writes with an
    already committed load number are skipped, so retries after a restart are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.own_folders: set[str] = set()
        self._schema = schema

    @property
    def schema(self) -> StructType:
        """The declared schema, falling back to the schema of the stored data."""
        if self._schema is None:
            self._schema = self.spark.read.parquet(self.required()._live()[-1]).schema
        return self._schema

    def version(self) -> int:
        """Return the number of committed writes."""
        return max((commit.position for commit in self._finished()), default=0)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def required(self) -> Self:
        """Return this dataset, raising if it was never written rather than reading it as empty."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return self

    def loads(self) -> set[int]:
        """Return the committed load numbers."""
        return {commit.load_nr for commit in self._finished()} - {None}

    def has_load(self, load_nr: int | None) -> bool:
        """Return whether this exact load number has been committed."""
        return load_nr in self.loads()

    def require_in_order(self, load_nr: int | None) -> None:
        """Raise if a higher load number has already been committed."""
        if (
            load_nr is not None
            and (latest := max(self.loads(), default=load_nr)) > load_nr
        ):
            raise ValueError(
                f"{self.path} has load {latest}, so it is too late for {load_nr}"
            )

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes don't affect the returned DataFrame."""
        return self._scan(self._live())

    def replace(self, df: DataFrame, load_nr: int | None = None) -> None:
        """Overwrite the dataset with ``df``, which may be derived from the current snapshot."""
        self._commit(df, "full", load_nr)

    def store(self, df: DataFrame) -> DataFrame:
        """Overwrite the dataset and read it back."""
        self.replace(df)
        return self.read()

    def superseded(self) -> list[str]:
        """List data paths the current snapshot no longer uses, for a retention policy to expire.

        Write directories and their markers are excluded because they record the load history.
        """
        live_paths = set(self._live())
        version = self.version()
        stale_paths = []
        for path in glob_paths(
            self.spark, f"{self.path}/write_id=*/{{[^_]*,_temporary}}"
        ):
            folder, name = path.split("/")[-2:]
            is_live = live_paths & {
                f"{self.path}/{folder}",
                f"{self.path}/{folder}/{name}",
            }
            if not is_live and _WriteFolder.named(folder).position <= version:
                stale_paths.append(f"{self.path}/{folder}/{name}")
        return stale_paths

    def expire_own(self) -> list[str]:
        """Delete the ``superseded`` paths written by this run; return those from earlier runs."""
        for path in self.superseded():
            if path.split("/")[-2] in self.own_folders:
                remove(self.spark, path)
        return self.superseded()

    def _finished(self) -> list[_WriteFolder]:
        markers = glob_paths(self.spark, f"{self.path}/write_id=*/_SUCCESS")
        return [_WriteFolder.named(marker.split("/")[-2]) for marker in markers]

    def _live(self) -> list[str]:
        """List the files and directories in the current snapshot, oldest first."""
        relative_paths: list[str] = []
        for commit in reversed(self._finished()):
            relative_paths.append(commit.folder)
            if commit.kind == "merge":
                relative_paths += read_text(
                    self.spark, f"{self.path}/{commit.folder}/{_RETAINED_FILES}"
                ).split()
            if commit.kind in ("full", "merge"):
                break
        return [f"{self.path}/{path}" for path in reversed(relative_paths)]

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        load_nr: int | None,
        retained_files: Sequence[str] = (),
    ) -> None:
        commits = self._finished()
        if load_nr is not None and any(commit.load_nr == load_nr for commit in commits):
            logger.info("%s has load %d already", self.path, load_nr)
            return
        if self._schema is None:
            self._schema = df.schema
        writer = conform_to_schema(df, self._schema).write.mode("append")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )

        position = commits[-1].position + 1 if commits else 1
        load_label = _NO_LOAD_NR if load_nr is None else load_nr
        folder = f"write_id={position:09d}_{kind}_{load_label}_{uuid.uuid4().hex[:12]}"
        self.own_folders.add(folder)
        if retained_files:
            write_text(
                self.spark,
                f"{self.path}/{folder}/{_RETAINED_FILES}",
                "\n".join(retained_files),
            )
        self._save(writer, f"{self.path}/{folder}")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.options(**COMPACT_PARQUET, maxRecordsPerFile=_ROWS_PER_FILE).parquet(
            path
        )


class Table(Dataset):
    """A dataset that also supports appends and upserts on ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        keys: Sequence[str] = (),
        nulls_match: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.nulls_match = nulls_match

    def append(self, df: DataFrame, load_nr: int | None = None) -> None:
        """Append rows without modifying existing data."""
        self._commit(df, "append", load_nr)

    def merge(
        self, df: DataFrame, load_nr: int | None = None, delete: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows for each of its keys with all incoming rows.

        Existing rows with a key in ``delete`` are also removed. Null keys never match unless the
        table was opened with ``nulls_match``. Only files containing an affected key are rewritten.
        The initial load sorts each partition by key so that changes to recent IDs touch few files.
        The inputs are evaluated more than once, so materialize them first if they are expensive.
        """
        if not self.keys:
            raise ValueError(
                f"{self.path} must be opened with its keys to take a merge"
            )
        if self.has_load(load_nr) or not self.exists():
            self.replace(df.sortWithinPartitions(self.keys), load_nr)
            return
        keys = df.select(self.keys)
        if delete is not None:
            keys = keys.unionByName(delete.select(self.keys))
        target_df = self.read()
        with self._displace(target_df, keys) as (touched_files, retained_df):
            retained_files = sorted(
                set(map(_relative_file_path, target_df.inputFiles())) - touched_files
            )
            merged_df = retained_df.unionByName(conform_to_schema(df, self.schema))
            self._commit(
                merged_df,
                "merge" if retained_files else "full",
                load_nr,
                retained_files,
            )

    def read_last_write(self) -> DataFrame:
        """Read only the files from the latest write, such as the most recent append."""
        return self._scan(self._live()[-1:])

    @contextmanager
    def _displace(
        self, target_df: DataFrame, keys: DataFrame
    ) -> Iterator[tuple[set[str], DataFrame]]:
        """Yield the files containing any of ``keys`` and the non-matching rows in those files.

        For large tables, a key filter selects candidate rows and a key-only join verifies them,
        so the only full rows shuffled are the filter's few false positives.
        """
        file_keys_df = target_df.select(
            *self.keys, col("_metadata.file_path").alias("_file")
        )
        if not should_prefilter(target_df):
            touched_files, touched_df = self._files_of(
                semi_join(file_keys_df, keys, self.keys, self.nulls_match)
            )
            yield touched_files, anti_join(
                touched_df, keys, self.keys, self.nulls_match
            )
            return
        key_filter = KeyFilter(target_df, keys, self.keys, self.nulls_match)
        with reused(key_filter.blocks), working_copies(
            self.spark, "merge"
        ) as materialize:
            flagged_keys_df = keys.distinct().withColumn("_given", lit(True))
            candidates_df = lookup_join(
                key_filter.passing(file_keys_df),
                flagged_keys_df,
                self.keys,
                "left",
                self.nulls_match,
            )
            false_positive_key = when(isnull("_given"), struct(*self.keys)).alias(
                "_spared"
            )
            match_results_df = materialize(
                candidates_df.select("_file", false_positive_key).distinct()
            )
            touched_files, touched_df = self._files_of(
                match_results_df.where(isnull("_spared"))
            )
            false_positives_df = match_results_df.where(isnotnull("_spared")).select(
                "_spared.*"
            )
            retained_df = key_filter.failing(touched_df)
            if not false_positives_df.isEmpty():
                retained_df = retained_df.union(
                    semi_join_with_key_filter(
                        touched_df, false_positives_df, self.keys, nulls_match=True
                    )
                )
            yield touched_files, retained_df

    def _files_of(self, files_df: DataFrame) -> tuple[set[str], DataFrame]:
        """Return the relative paths of the files in the ``_file`` column, and all their rows."""
        relative_paths = {
            _relative_file_path(path)
            for (path,) in files_df.select("_file").distinct().collect()
        }
        return relative_paths, self._scan(
            [f"{self.path}/{name}" for name in sorted(relative_paths)]
        )


def _relative_file_path(path: str) -> str:
    return "/".join(path.split("/")[-2:])


class PartitionedTable(Dataset):
    """A dataset partitioned by one column, with support for dynamic partition overwrites."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_col: str
    ):
        super().__init__(spark, path, schema)
        self.partition = partition_col

    def replace_partitions(self, df: DataFrame) -> None:
        """Atomically overwrite only the partitions present in ``df``."""
        self._commit(df, "partitions", None)

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        super()._save(writer.partitionBy(self.partition), path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        latest_partition_paths = {
            folder.rpartition("/")[2]: folder
            for path in paths
            for folder in glob_paths(self.spark, f"{path}/{self.partition}=*")
        }
        return super()._scan(list(latest_partition_paths.values()))


class TextDataset(Dataset):
    """A single-column text dataset, stored as UTF-8 files with one line per row."""

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.text(path, lineSep="\n")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.text(list(paths), lineSep="\n").toDF(*self.schema.names)


class Warehouse:
    """A directory of tables. ``root`` defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_folder(spark, "warehouse")
        self._own_folders: set[str] = set()

    def path(self, name: str) -> str:
        """Return the path of the named table or directory."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        keys: Sequence[str] = (),
        nulls_match: bool = False,
    ) -> Table:
        """Open a table, whether or not it has been written yet."""
        table = Table(self.spark, self.path(name), schema, keys, nulls_match)
        table.own_folders = self._own_folders
        return table

    def partitioned_table(
        self, name: str, schema: StructType, partition_col: str
    ) -> PartitionedTable:
        """Open a table partitioned by ``partition_col``."""
        return PartitionedTable(self.spark, self.path(name), schema, partition_col)

    def superseded(self) -> list[str]:
        """List data paths that are no longer used by any table's current snapshot."""
        tables = [
            Dataset(self.spark, path) for path in glob_paths(self.spark, self.path("*"))
        ]
        return [path for table in tables for path in table.superseded()]


def create_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view without materializing it, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
