"""Warehouse directory containing the raw history, the typed history and the models built from them.

Every step is idempotent: loads atomically append only missing rows, and models are fully rebuilt. To resume an
interrupted refresh, run it again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators import calendars, history, panels, responses, wide
from tidemark.operators.day_sets import exclude_existing_days
from tidemark.operators.fields import PANEL_FIELDS, JsonField, extract_fields
from tidemark.operators.keyed import first_per_key, salted_join
from tidemark.session import checkpoint_dataframe, resolve_output_dir
from tidemark.sources.inputs import to_panel
from tidemark.sources.outputs import overwrite_table, create_temp_view
from tidemark.sources.schemas import (
    BIGINT,
    COIN_DAY_KEY,
    DAILY_HISTORY_SCHEMA,
    DATE,
    DOUBLE,
    RAW_HISTORY_SCHEMA,
    SNAPSHOT_RESPONSES_SCHEMA,
    TEXT,
    columns,
)
from tidemark.sources.stored_table import PartitionLevel, StoredTable, by_month, by_year

# Raw rows loaded from a response carry lineage columns: the source fetch_id and an origin of 'inserted' or 'replaced'.
STORED_RAW_HISTORY_SCHEMA = StructType(
    [*RAW_HISTORY_SCHEMA, *columns(fetch_id=BIGINT, origin=TEXT)]
)

REJECTED_RESPONSES_SCHEMA = StructType(
    [*SNAPSHOT_RESPONSES_SCHEMA, *columns(rejection=TEXT)]
)


class Warehouse:
    """Manage the tables under ``folder``, which defaults to a new directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = resolve_output_dir(spark, folder)
        self.raw = StoredTable(
            spark,
            self.path("raw_history"),
            STORED_RAW_HISTORY_SCHEMA,
            COIN_DAY_KEY,
            [by_month()],
        )
        self.typed = StoredTable(
            spark,
            self.path("daily_history"),
            DAILY_HISTORY_SCHEMA,
            COIN_DAY_KEY,
            [by_month()],
        )
        self.rejected = StoredTable(
            spark,
            self.path("rejected_responses"),
            REJECTED_RESPONSES_SCHEMA,
            ["date"],
            [by_year()],
        )

    def path(self, table_name: str) -> str:
        """Return a table's path. The layout matches a data directory, so jobs can read a warehouse as their input."""
        return f"{self.folder}/{table_name}.parquet"

    def refresh(
        self,
        responses_df: DataFrame,
        universe_df: DataFrame,
        coins: Sequence[str],
        as_of: date,
    ) -> DataFrame:
        """Ingest responses, incrementally load the typed history and rebuild every model. Return the long panel.

        ``universe_df`` selects the coins for the long panel; ``coins`` selects those for the wide panel and correlations.
        """
        self.ingest(responses_df)
        self.load_newer()
        typed_df = self.typed.read()
        self.publish_yearly_stats(typed_df)
        long_panel_df, *_ = self.side_by_side(
            lambda: self.publish_long_panel(typed_df, universe_df),
            lambda: self.publish_correlations(self.publish_wide_panel(typed_df, coins)),
            lambda: self.publish_time_spine(as_of),
        )
        return long_panel_df

    def ingest(self, responses_df: DataFrame) -> DataFrame:
        """Insert the first valid response for each coin day missing from the raw history. Return the inserted rows."""
        validated_df = checkpoint_dataframe(responses.validate_responses(responses_df))
        existing_df = self.raw.read_for_update()
        deduplicated_df = first_per_key(
            responses.get_accepted_snapshots(validated_df), COIN_DAY_KEY, "fetch_id"
        )
        new_df = exclude_existing_days(deduplicated_df, existing_df)
        inserted_df, _ = self.side_by_side(
            lambda: self.insert(new_df), lambda: self._set_aside(validated_df)
        )
        return inserted_df

    def insert(self, snapshots_df: DataFrame) -> DataFrame:
        """Append accepted snapshots to the raw history with the next row IDs. Return the inserted rows."""
        numbered_df = history.with_next_row_ids(
            snapshots_df, self.raw.read_for_update()
        )
        return self.raw.append(numbered_df.withColumn("origin", F.lit("inserted")))

    def upsert(
        self, responses_df: DataFrame, as_of: date, lookback_days: int = 1
    ) -> DataFrame:
        """Upsert the latest valid responses, replacing recent days and inserting missing ones. Return the raw history.

        The provider may still revise ``as_of`` and the preceding ``lookback_days``. Only monthly partitions containing
        a replaced day are rewritten; missing days are appended.
        """
        validated_df = checkpoint_dataframe(responses.validate_responses(responses_df))
        existing_df = self.raw.read_for_update()
        lookback_start = as_of - timedelta(days=lookback_days)
        pending_df = history.get_pending_upserts(
            responses.get_accepted_snapshots(validated_df), existing_df, lookback_start
        )
        changes_df, _ = self.side_by_side(
            lambda: checkpoint_dataframe(
                history.with_next_row_ids(pending_df, existing_df)
            ),
            lambda: self._set_aside(validated_df),
        )
        updates_df = changes_df.where(F.col("origin") == "replaced")
        self.raw.append(changes_df.where(F.col("origin") == "inserted"))
        if affected_partitions := self.raw.partitions_of(updates_df):
            update_keys_df = updates_df.select(
                *COIN_DAY_KEY, F.lit(True).alias("is_replaced")
            )
            flagged_df = salted_join(
                self.raw.read(affected_partitions),
                update_keys_df,
                COIN_DAY_KEY,
                salt_by="row_id",
                how="left",
            )
            unchanged_df = flagged_df.where(F.isnull("is_replaced")).drop("is_replaced")
            self.raw.replace_partitions(unchanged_df.unionByName(updates_df))
        return self.raw.read()

    def load_newer(self, raw_df: DataFrame | None = None) -> DataFrame:
        """Load raw days after each coin's high-water mark into the typed history. Return the inserted rows."""
        return self._load(raw_df, history.days_beyond_mark)

    def load_missing(self, raw_df: DataFrame | None = None) -> DataFrame:
        """Load all raw days missing from the typed history, including late backfills. Return the inserted rows."""
        return self._load(raw_df, history.days_not_loaded)

    def field_table(
        self,
        raw_df: DataFrame,
        fields: Mapping[str, JsonField | Column],
        table_name: str,
    ) -> StoredTable:
        """Return a typed history table with custom ``fields`` instead of the five defaults."""
        schema = (
            extract_fields(raw_df.select(*RAW_HISTORY_SCHEMA.names), fields)
            .drop("row_id")
            .schema
        )
        return StoredTable(
            self.spark,
            self.path(table_name),
            schema.toNullable(),
            COIN_DAY_KEY,
            [by_month()],
        )

    def load_fields(
        self,
        raw_df: DataFrame,
        fields: Mapping[str, JsonField | Column],
        table_name: str,
    ) -> DataFrame:
        """Incrementally load a ``field_table`` as in ``load_newer``, creating it if needed. Return the inserted rows."""
        table = self.field_table(raw_df, fields, table_name)
        return table.append(
            extract_fields(
                history.days_beyond_mark(raw_df, table.read_for_update()), fields
            )
        )

    def growing_wide_panel(self, coins: Sequence[str]) -> StoredTable:
        """Return the wide panel table that is loaded incrementally by date instead of being rebuilt."""
        measure_types = {
            asset + suffix: DOUBLE
            for asset in coins
            for suffix in wide.SHORT_SUFFIXES.values()
        }
        schema = columns(date=DATE, **measure_types)
        return StoredTable(
            self.spark, self.path("growing_wide_panel"), schema, ["date"], [by_year()]
        )

    def extend_wide_panel(
        self, coins: Sequence[str], raw_df: DataFrame | None = None
    ) -> DataFrame:
        """Append dates after the incremental wide panel's latest date, parsed from raw JSON. Return the full panel."""
        table = self.growing_wide_panel(coins)
        latest_date = table.read_for_update().agg(F.max("date")).first()[0]
        raw_df = (self.raw.read_for_update() if raw_df is None else raw_df).where(
            F.col("asset").isin(list(coins))
        )
        new_df = (
            raw_df if latest_date is None else raw_df.where(F.col("date") > latest_date)
        )
        table.append(
            wide.to_wide(
                history.extract_daily_measures(new_df, PANEL_FIELDS),
                coins,
                wide.SHORT_SUFFIXES,
            )
        )
        return table.read()

    def publish(
        self,
        df: DataFrame,
        table_name: str,
        key_cols: Sequence[str],
        partition_level: PartitionLevel = by_month(),
    ) -> DataFrame:
        """Rebuild a table that scales with the market, partitioned by time and sorted by ``key_cols``, and read it back."""
        return StoredTable(
            self.spark,
            self.path(table_name),
            df.schema.toNullable(),
            key_cols,
            [partition_level],
        ).rebuild(df)

    def publish_long_panel(
        self, typed_df: DataFrame, universe_df: DataFrame
    ) -> DataFrame:
        return self.publish(
            panels.long_panel(to_panel(typed_df), universe_df),
            "long_panel",
            ["token", "date"],
        )

    def publish_wide_panel(
        self, typed_df: DataFrame, coins: Sequence[str]
    ) -> DataFrame:
        return overwrite_table(
            wide.to_wide(to_panel(typed_df), coins), self.path("wide_panel")
        )

    def publish_correlations(self, wide_panel_df: DataFrame) -> DataFrame:
        return overwrite_table(
            wide.build_correlation_table(wide_panel_df), self.path("correlations")
        )

    def publish_time_spine(self, as_of: Column | date) -> DataFrame:
        return create_temp_view(
            overwrite_table(
                calendars.time_spine(self.spark, as_of), self.path("time_spine")
            ),
            "time_spine",
        )

    @staticmethod
    def publish_yearly_stats(typed_df: DataFrame) -> DataFrame:
        return create_temp_view(panels.yearly_stats(typed_df), "yearly_stats")

    def side_by_side(self, *steps: Callable[[], object]) -> list:
        """Run steps that write to different tables concurrently, so a small step does not leave the cluster idle."""
        with_session = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(steps)) as pool:
            return [
                future.result()
                for future in [pool.submit(with_session(step)) for step in steps]
            ]

    def _set_aside(self, validated_df: DataFrame) -> None:
        """Quarantine new rejected responses with their reason. The payload hash distinguishes malformed responses."""
        rejected_df = responses.rejected_responses(validated_df)
        existing_df = self.rejected.read_for_update()
        rejected_key, existing_key = (
            F.struct(df["fetch_id"], F.md5(df["payload"]).alias("body"))
            for df in (rejected_df, existing_df)
        )
        self.rejected.append(
            rejected_df.join(existing_df, rejected_key == existing_key, "left_anti")
        )

    def _load(
        self,
        raw_df: DataFrame | None,
        get_pending_rows: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        raw_df = self.raw.read_for_update() if raw_df is None else raw_df
        return self.typed.append(
            extract_fields(get_pending_rows(raw_df, self.typed.read_for_update()))
        )
