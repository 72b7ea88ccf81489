"""Batch and streaming readers for input tables and landing directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidemark.sources.files import Files, escape_glob
from tidemark.sources.schemas import INPUT_TABLE_SCHEMAS, SNAPSHOT_RESPONSES_SCHEMA

# Approximate input size limit per core for one micro-batch.
_BATCH_BYTES_PER_CORE = 1 << 30

# By default, a file stream ignores files whose modification time is over a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    assets: Sequence[str] | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Read an input table with its declared schema. The optional ``assets`` filter is pushed down to the scan."""
    path = table_path(data_dir, name)
    schema = INPUT_TABLE_SCHEMAS[name]
    df = (
        read_parquet_or_empty(spark, path, schema)
        if missing_ok
        else spark.read.schema(schema).parquet(path)
    )
    # Spark adds a warehouse table's partition columns, which are not part of the declared schema.
    df = df.select(*schema.names)
    return df if assets is None else df.where(F.col("asset").isin(list(assets)))


def to_panel(history_df: DataFrame) -> DataFrame:
    """Rename typed history columns to the names that operators expect: ``price`` and ``market_cap``."""
    return history_df.withColumnsRenamed(
        {"current_price_usd": "price", "market_cap_usd": "market_cap"}
    )


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed history in ``data_dir`` as a panel."""
    return to_panel(read_table(spark, data_dir, "daily_history"))


def read_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read responses from a directory of JSON Lines files. Malformed records keep the raw line as ``payload``."""
    lines_df = spark.read.text(landing_dir).where(F.col("value").rlike(r"\S"))
    parsed_df = lines_df.select(
        "value",
        F.inline_outer(F.from_json("value", ArrayType(SNAPSHOT_RESPONSES_SCHEMA))),
    )
    payload = F.when(is_malformed_response(), F.col("value")).otherwise(
        F.col("payload")
    )
    return parsed_df.withColumn("payload", payload).drop("value")


def is_malformed_response() -> Column:
    """Return a predicate matching responses with a null ``fetch_id``, ``coin_id`` or ``date``."""
    return F.isnull("fetch_id") | F.isnull("coin_id") | F.isnull("date")


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet data from ``path``, or return an empty DataFrame if the path does not exist."""
    paths = [path] if Files(spark, path).exists(path) else []
    return spark.read.schema(schema).parquet(*paths)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream files from ``path``, limiting each micro-batch to approximately ``batch_bytes``."""
    if Files(spark, path).is_file(path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        directory, _, file_name = path.rpartition("/")
        path = f"{escape_glob(directory or '.')}/{{{escape_glob(file_name)}}}"
    batch_bytes = (
        batch_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    return reader.format(file_format).load(path)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, ingesting new files as they land in its directory."""
    return read_file_stream(
        spark, table_path(data_dir, name), INPUT_TABLE_SCHEMAS[name]
    ).select(*INPUT_TABLE_SCHEMAS[name].names)
