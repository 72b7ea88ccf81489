"""A partitioned Parquet table with crash-safe appends and merges.

Parquet directories are not transactional: a job that fails mid-commit leaves a partial append, or a partition that
was removed but not replaced. Each change is therefore fully written to a staging directory and marked ready first.
Applying it only requires renames and is idempotent, so the next writer can complete any pending commit. Replaced
partitions are kept under ``_replaced``, which readers ignore. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemark.functions.periods import utc_date
from tidemark.sources.files import STAGING, Files
from tidemark.sources.inputs import read_parquet_or_empty
from tidemark.sources.schemas import DATE, INT

_READY, _APPLIED = "_READY", "_APPLIED"
_APPEND, _REPLACE = "append", "replace"


@dataclass(frozen=True)
class PartitionLevel:
    """A derived, low-cardinality partition column: a calendar period or one of a fixed number of hash buckets."""

    field: StructField
    value: Callable[[], Column]


def by_year() -> PartitionLevel:
    return PartitionLevel(StructField("year", INT), lambda: F.year("date"))


def by_month(date_column: str = "date") -> PartitionLevel:
    return PartitionLevel(
        StructField("month", DATE), lambda: F.trunc(date_column, "month")
    )


def by_utc_month(time_column: str) -> PartitionLevel:
    return PartitionLevel(
        StructField("month", DATE),
        lambda: F.trunc(utc_date(F.col(time_column)), "month"),
    )


def by_utc_week(time_column: str) -> PartitionLevel:
    return PartitionLevel(
        StructField("week", DATE), lambda: F.trunc(utc_date(F.col(time_column)), "week")
    )


def by_bucket(key_column: str, buckets: int) -> PartitionLevel:
    return PartitionLevel(
        StructField("bucket", INT), lambda: F.pmod(F.hash(key_column), F.lit(buckets))
    )


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path`` whose files are sorted by ``key`` to enable data skipping when filtering by coin."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    levels: Sequence[PartitionLevel]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally restricted to ``partitions``. A missing table yields an empty DataFrame."""
        df = read_parquet_or_empty(self.spark, self.path, self._stored_schema)
        if partitions is not None:
            df = df.where(F.concat_ws("/", *self._level_names).isin(list(partitions)))
        return df.drop(*self._level_names)

    def read_for_update(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Complete any pending commits, then read the table. Intended for writers."""
        self.recover()
        return self.read(partitions)

    def recover(self) -> None:
        """Complete any pending commits left by an interrupted writer."""
        for marker in self._files.find(self.path, f"{STAGING}/*/{_READY}"):
            self._apply(marker.removesuffix(f"/{_READY}"))

    def is_empty(self) -> bool:
        return not self._top_folders()

    def size(self) -> int:
        """Return the total size of the table's partitions in bytes."""
        return sum(map(self._files.size, self._top_folders()))

    def partition(self) -> Column:
        """Return an expression for each row's partition name."""
        return F.concat_ws("/", *(level.value() for level in self.levels))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition names for the rows in ``df``."""
        return df.agg(F.collect_set(self.partition())).first()[0]

    def seed(self, df: DataFrame) -> None:
        """If the table is empty, initialize it with ``df``."""
        self.recover()
        if self.is_empty():
            self._commit(df, _APPEND)

    def rebuild(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back. ``df`` may be derived from this table."""
        with self._files.new_version(self.path) as target:
            self._writer(self._placed(df)).parquet(target)
        return self.read()

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` in an all-or-nothing commit and read back the new rows. Missing columns are set to null."""
        added_paths = self._commit(df, _APPEND)
        return self.spark.read.schema(self.schema).parquet(*added_paths)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, which may be derived from this table."""
        self._commit(df, _REPLACE)

    def merge(
        self, updates_df: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``updates_df`` into the table, reading and rewriting only the affected partitions.

        ``resolve`` receives the union of those partitions' existing rows and the updates, and returns the rows to keep.
        """
        self.replace_partitions(
            resolve(
                self.read_for_update(self.partitions_of(updates_df)).unionByName(
                    updates_df
                )
            )
        )

    @cached_property
    def _files(self) -> Files:
        return Files(self.spark, self.path)

    @property
    def _level_names(self) -> list[str]:
        return [level.field.name for level in self.levels]

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, *(level.field for level in self.levels)])

    def _top_folders(self) -> list[str]:
        return self._files.find(self.path, f"{self._level_names[0]}=*")

    def _placed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the stored schema and rebalance each partition into as few tasks as its size allows."""
        partition_exprs = {level.field.name: level.value() for level in self.levels}
        return (
            df.to(self.schema)
            .withColumns(partition_exprs)
            .hint("rebalance", *partition_exprs)
        )

    def _writer(self, rebalanced_df: DataFrame) -> DataFrameWriter:
        return rebalanced_df.sortWithinPartitions(
            *self._level_names, *self.key
        ).write.partitionBy(*self._level_names)

    def _commit(self, df: DataFrame, mode: str) -> list[str]:
        if self._files.is_file(self.path) or self._files.find(self.path, "*.parquet"):
            raise ValueError(
                f"{self.path} holds a table with another layout; write to a different folder."
            )
        with self._files.new_folder(f"{self.path}/{STAGING}", mode) as staging_dir:
            self._writer(self._placed(df)).parquet(staging_dir)
            self._files.touch(f"{staging_dir}/{_READY}")
            return self._apply(staging_dir)

    def _apply(self, staging_dir: str) -> list[str]:
        added_paths = []
        if staging_dir.endswith(_APPEND):
            for partition in self._files.partitions(staging_dir, self._level_names):
                added_paths += self._move_in(
                    f"{staging_dir}/{partition}", f"{self.path}/{partition}"
                )
        else:
            self._files.swap_in(staging_dir, self.path, self._level_names)
        self._files.move(f"{staging_dir}/{_READY}", f"{staging_dir}/{_APPLIED}")
        return added_paths

    def _move_in(self, source_dir: str, partition_dir: str) -> list[str]:
        """Move staged files into a partition and return the added paths. A new partition needs only one rename."""
        if not self._files.exists(partition_dir):
            self._files.move(source_dir, partition_dir)
            return [partition_dir]
        sources = self._files.find(source_dir, "*.parquet")
        targets = [f"{partition_dir}/{source.rpartition('/')[2]}" for source in sources]
        self._files.move_all(sources, targets)
        return targets
