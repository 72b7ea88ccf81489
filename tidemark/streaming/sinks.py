"""Append and upsert sinks that run a stream until all available data is processed."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tidemark.sources.files import Files
from tidemark.sources.inputs import read_parquet_or_empty
from tidemark.sources.journaled_table import JournaledTable
from tidemark.sources.stored_table import PartitionLevel, by_bucket

_BUCKETS_MARKER = "_BUCKETS_"
_CORES_PER_BUCKET = 8


def get_coin_bucket_partitioning(
    spark: SparkSession,
    table_path: str,
    coin_column: str = "asset",
    buckets: int | None = None,
) -> PartitionLevel:
    """Return hash partitioning by coin, so that backfilling a few coins touches only a fraction of each period.

    The first call for a table persists the bucket count in a marker file: ``buckets`` if given, otherwise a count
    derived from the cluster's default parallelism.
    """
    files = Files(spark, table_path)
    num_cores = spark.sparkContext.defaultParallelism
    if not (markers := files.find(table_path, f"{_BUCKETS_MARKER}*")):
        markers = [
            f"{table_path}/{_BUCKETS_MARKER}{buckets or math.ceil(num_cores / _CORES_PER_BUCKET)}"
        ]
        files.touch(markers[0])
    return by_bucket(coin_column, int(markers[0].rpartition(_BUCKETS_MARKER)[2]))


def run_append_stream(stream_df: DataFrame, path: str) -> DataFrame:
    """Append all available data to a Parquet table with exactly-once semantics, and read the table back."""
    _run_until_complete(
        stream_df.writeStream.format("parquet").option("path", path), path
    )
    return read_parquet_or_empty(stream_df.sparkSession, path, stream_df.schema)


def run_upsert_stream(
    stream_df: DataFrame,
    table: JournaledTable,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform_batch`` to each micro-batch, upsert the result into ``table``, and read the table back.

    The last micro-batch may be replayed after a restart, which is safe because upserts are idempotent.
    """
    table.recover()
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda df, _: table.update(transform_batch(df))
    )
    _run_until_complete(writer, table.stored.path)
    return table.read()


def get_checkpoint_path(table_path: str) -> str:
    """Return the checkpoint location for a table's stream, next to the table on the same storage."""
    return f"{table_path.removesuffix('.parquet')}.checkpoint"


def _run_until_complete(writer: DataStreamWriter, table_path: str) -> None:
    query = (
        writer.option("checkpointLocation", get_checkpoint_path(table_path))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
