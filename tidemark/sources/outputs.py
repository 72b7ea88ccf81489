"""Writers for full-refresh outputs: tables, views and exports for other tools."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import STAGING, Files

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# These options preserve nulls, empty strings, whitespace, line breaks and full precision in a write/read round trip.
_EXPORT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": _TIMESTAMP_FORMAT,
    },
    "json": {"ignoreNullFields": "false", "timestampFormat": _TIMESTAMP_FORMAT},
    "parquet": {},
}

# An empty CSV field is always null. A custom null marker stops quoted empty strings from also being read as null.
_READ_BACK_OPTIONS = {"nullValue": "\0", "mode": "FAILFAST"}

EXPORT_FORMATS = tuple(_EXPORT_OPTIONS)


def export(
    df: DataFrame, path: str, file_format: str, replace: bool = False
) -> DataFrame:
    """Write ``df`` as CSV with a header, JSON Lines or Parquet, and read it back.

    ``path`` must not exist unless ``replace`` is set to overwrite a previous version of the same output. That version
    is moved to the sibling ``_replaced`` directory.
    """
    if file_format not in _EXPORT_OPTIONS:
        raise ValueError(
            f"Unknown export format {file_format!r}; choose from {', '.join(EXPORT_FORMATS)}."
        )
    options = _EXPORT_OPTIONS[file_format]
    with (
        Files(df.sparkSession, path).new_version(path) if replace else nullcontext(path)
    ) as target:
        df.write.options(**options).format(file_format).save(target)
    reader = df.sparkSession.read.schema(df.schema)
    return (
        reader.options(**options, **_READ_BACK_OPTIONS).format(file_format).load(path)
    )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Fully overwrite a Parquet table with ``df`` and read it back.

    Spark cannot write columns whose names differ only in case, which can happen with per-coin columns. In the stored
    files, each colliding name after the first gets a numeric suffix.
    """
    name_counts: Counter[str] = Counter()
    stored_names = []
    for name in df.columns:
        name_counts[name.lower()] += 1
        stored_names.append(
            name
            if name_counts[name.lower()] == 1
            else f"{name}_{name_counts[name.lower()]}"
        )
    return export(df.toDF(*stored_names), path, "parquet", replace=True).toDF(
        *df.columns
    )


def save_table_if_absent(
    spark: SparkSession, build_fn: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Read the Parquet table at ``path``, first building and atomically publishing it if it does not exist."""
    files = Files(spark, path)
    if not files.exists(path):
        with files.new_folder(
            f"{files.parent(path)}/{STAGING}", "build"
        ) as staging_dir:
            build_fn().write.parquet(f"{staging_dir}/rows", compression="zstd")
            files.move(f"{staging_dir}/rows", path)
    return spark.read.parquet(path)


def create_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
