from __future__ import annotations

import itertools
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.awkward_market import EDGE_CASE_NAMES
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    session_settings,
    sorted_tuples,
    stop_at_move,
)
from tidemark import session
from tidemark.operators.keyed import first_per_key
from tidemark.operators.panels import union_asset_tables
from tidemark.sources.coin_tables import union_coin_tables, write_coin_tables
from tidemark.sources.inputs import read_table
from tidemark.sources.journaled_table import JournaledTable
from tidemark.sources.outputs import (
    EXPORT_FORMATS,
    export,
    save_table_if_absent,
    overwrite_table,
)
from tidemark.sources.schemas import DATE, INT, columns
from tidemark.sources.stored_table import StoredTable, by_month

SCHEMA = columns(date=DATE, version=INT)
MONTHS = [date(2024, month, 5) for month in (1, 2, 3)]


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), SCHEMA, ["date"], [by_month()])


def version(spark, number, days=MONTHS):
    return create_df(spark, [(day, number) for day in days], SCHEMA)


def newest(rows):
    return first_per_key(rows, ["date"], F.desc("version"))


def test_table_is_seeded_only_once(spark, table):
    assert table.read().isEmpty()
    table.seed(version(spark, 1))
    table.seed(version(spark, 2))
    assert_same_rows(
        table.append(version(spark, 3, MONTHS[:1])), version(spark, 3, MONTHS[:1])
    )
    assert [number for _, number in sorted_tuples(table.read())] == [1, 3, 1, 1]


@pytest.mark.parametrize("moves", range(4))
def test_interrupted_append_is_recovered_exactly_once(spark, table, moves):
    with stop_at_move(moves), pytest.raises(SimulatedCrash):
        table.append(version(spark, 1))
    for _ in range(2):
        assert_same_rows(table.read_for_update(), version(spark, 1))


def test_append_moves_new_partition_directory_and_extends_existing_partition(
    spark, table
):
    table.seed(version(spark, 1, MONTHS[:1]))
    df = version(spark, 2, [MONTHS[0], *MONTHS[1:2] * 9])
    # Three moves: the existing partition's new file, the new partition's directory, and the marker.
    with session_settings(
        spark, {"spark.sql.files.maxRecordsPerFile": "1"}
    ), stop_at_move(3):
        appended_df = table.append(df)
    table.append(version(spark, 3))
    assert_same_rows(appended_df, df)
    assert table.read().count() == 14


def test_failed_write_leaves_table_unchanged(spark, table):
    table.seed(version(spark, 1))
    failing_df = (
        version(spark, 2)
        .repartition(3)
        .withColumn("version", F.raise_error("lost").cast("int"))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_partitions(failing_df)
    assert_same_rows(table.read_for_update(), version(spark, 1))


@pytest.mark.parametrize("moves", range(3))
def test_merge_recovers_from_crash_before_or_after_partition_removal(
    spark, table, moves
):
    table.seed(version(spark, 1))
    with stop_at_move(moves), pytest.raises(SimulatedCrash):
        table.merge(version(spark, 2, [date(2024, 2, 6)]), newest)
    table.merge(version(spark, 3, [date(2024, 2, 7)]), newest)
    assert [number for _, number in sorted_tuples(table.read_for_update())] == [
        1,
        1,
        2,
        3,
        1,
    ]


def test_merge_rewrites_only_affected_partitions(spark, table):
    table.seed(version(spark, 1))
    files_before = set(table.read().inputFiles())
    table.merge(version(spark, 2, MONTHS[2:]), newest)
    assert len(files_before & set(table.read().inputFiles())) == 2
    assert [number for _, number in sorted_tuples(table.read())] == [1, 1, 2]


@pytest.mark.parametrize("moves", [0, 3, 5])
def test_large_journal_is_compacted_even_after_crash(spark, table, moves):
    journaled = JournaledTable(table, newest)
    journaled.update(version(spark, 1))
    journaled.update(version(spark, 3, MONTHS[:1]))
    assert [
        [number for _, number in sorted_tuples(tbl.read())]
        for tbl in (table, journaled)
    ] == [[1, 1, 1], [3, 1, 1]]
    with stop_at_move(moves), pytest.raises(SimulatedCrash):
        journaled.update(version(spark, 2, MONTHS[:2]))
    journaled.update(version(spark, 2, MONTHS[:2]))
    assert [
        [number for _, number in sorted_tuples(tbl.read())]
        for tbl in (table, journaled)
    ] == [[3, 2, 1]] * 2


def test_rebuild_replaces_all_existing_rows(spark, table, tmp_path):
    for rebuild in (
        table.rebuild,
        lambda rows: overwrite_table(rows, str(tmp_path / "plain")),
    ):
        rebuild(version(spark, 1))
        assert sorted_tuples(rebuild(version(spark, 2, MONTHS[:1]))) == [(MONTHS[0], 2)]


@pytest.mark.parametrize("partitioned", [True, False])
def test_rebuild_preserves_previous_version_on_failure_and_success(
    spark, table, tmp_path, partitioned
):
    rebuild = (
        table.rebuild if partitioned else lambda rows: overwrite_table(rows, table.path)
    )
    original_df = rebuild(version(spark, 1))
    with pytest.raises(Exception, match="lost"):
        rebuild(original_df.withColumn("version", F.raise_error("lost").cast("int")))
    assert_same_rows(
        rebuild(original_df.withColumn("version", F.col("version") + 1)),
        version(spark, 2),
    )
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert_same_rows(
        spark.read.parquet(str(backup_dir)).select(*SCHEMA.names), version(spark, 1)
    )


def test_save_table_if_absent_keeps_first_successful_write(spark, tmp_path):
    def save_version(number):
        return save_table_if_absent(
            spark, lambda: version(spark, number), str(tmp_path / "table")
        )

    with stop_at_move(0), pytest.raises(SimulatedCrash):
        save_version(1)
    for number in (2, 3):
        assert_same_rows(save_version(number), version(spark, 2))


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    texts = [None, "", " padded ", 'a "quote", a \\ and\na line break', "é\U0001f600"]
    numbers = [None, 0.1 + 0.2, 5e-324, -1.7976931348623157e308]
    timestamp = datetime(2024, 3, 10, 10, 0, 0, 123_456, tzinfo=UTC)
    records = [
        (i, *pair, MONTHS[0], timestamp)
        for i, pair in enumerate(itertools.product(texts, numbers))
    ]
    df = create_df(
        spark, records, "at int, text string, number double, day date, moment timestamp"
    )
    assert sorted_tuples(
        export(df, str(tmp_path / "export"), file_format)
    ) == sorted_tuples(df)


def test_coin_tables_round_trip(spark, awkward, tmp_path):
    coins_dir = str(tmp_path / "coins")
    coins = ["brumvik", "never_traded", *EDGE_CASE_NAMES]
    assets_df = create_df(spark, zip(coins), "asset string")
    assert union_coin_tables(coins_dir, assets_df).isEmpty()
    write_coin_tables(read_table(spark, awkward, "raw_history"), coins_dir)
    expected = read_table(spark, awkward, "raw_history", coins)
    assert sorted_tuples(union_coin_tables(coins_dir, assets_df)) == sorted_tuples(
        expected
    )
    write_coin_tables(
        read_table(spark, awkward, "raw_history", EDGE_CASE_NAMES), coins_dir
    )
    assert sorted_tuples(union_coin_tables(coins_dir, assets_df)) == sorted_tuples(
        expected
    )


def test_union_tags_rows_with_asset(spark):
    reordered_df = version(spark, 2, MONTHS[:1]).select("version", "date")
    union_df = union_asset_tables(
        {"a": version(spark, 1, MONTHS[:1]), "b": reordered_df}
    )
    assert sorted_tuples(union_df) == [("a", MONTHS[0], 1), ("b", MONTHS[0], 2)]


def test_outputs_and_checkpoints_use_shared_dir(spark):
    shared_dir = session.get_shared_dir(spark)
    assert session.resolve_output_dir(spark).startswith(shared_dir)
    assert session.resolve_output_dir(spark) != session.resolve_output_dir(spark)
    session.checkpoint_dataframe(spark.range(1))
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_materialize_writes_to_shared_dir(spark):
    df = spark.range(9).repartition(2)
    materialized_df = session.materialize(df)
    assert sorted_tuples(materialized_df) == sorted_tuples(df)
    assert all(
        session.get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_shared_dir():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(cluster_spark)
