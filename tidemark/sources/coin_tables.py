"""Raw history stored as one table per coin, the layout used by small deployments.

Each table is a ``table=<coin>_history`` directory of Parquet files with no asset column. All tables are written in
one job and read in one scan, so the query plan does not grow with the number of coins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemark.sources.files import STAGING, Files
from tidemark.sources.inputs import read_parquet_or_empty
from tidemark.sources.schemas import RAW_HISTORY_SCHEMA, TEXT

COIN_TABLE_SCHEMA = StructType(
    [field for field in RAW_HISTORY_SCHEMA if field.name != "asset"]
)

_TABLE_SUFFIX = "_history"


def write_coin_tables(raw_df: DataFrame, base_dir: str) -> None:
    """Create or overwrite one table per coin in ``raw_df``, leaving other coins' tables unchanged."""
    tables_df = raw_df.select(
        *COIN_TABLE_SCHEMA.names, F.concat("asset", F.lit(_TABLE_SUFFIX)).alias("table")
    )
    files = Files(tables_df.sparkSession, base_dir)
    if not files.exists(base_dir):
        tables_df.write.parquet(base_dir, partitionBy="table")
        return
    with files.new_folder(f"{base_dir}/{STAGING}", "replace") as staging_dir:
        tables_df.write.parquet(staging_dir, partitionBy="table")
        files.swap_in(staging_dir, base_dir, ["table"])


def union_coin_tables(base_dir: str, coins_df: DataFrame) -> DataFrame:
    """Combine the tables for each ``asset`` in ``coins_df`` into one raw history, skipping coins with no table."""
    stored_df = read_parquet_or_empty(
        coins_df.sparkSession,
        base_dir,
        StructType([*COIN_TABLE_SCHEMA, StructField("table", TEXT)]),
    )
    table_names_df = coins_df.select(
        "asset", F.concat("asset", F.lit(_TABLE_SUFFIX)).alias("table")
    ).distinct()
    return stored_df.join(table_names_df, "table").select(*RAW_HISTORY_SCHEMA.names)
