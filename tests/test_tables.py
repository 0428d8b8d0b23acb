"""Tests for atomic table writes and Spark catalog synchronization."""

from __future__ import annotations

import uuid
from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.faults import fail_after_moves, fail_before_publish
from tests.shop import create_df
from tillhouse import Lakehouse
from tillhouse.sources.schemas import SchemaConflictError
from tillhouse.sources.tables import TableSpec

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
TABLE_SCHEMA = "day date, key long, value string"
ROWS = [(MONDAY, 1, "a"), (MONDAY, 1, "a"), (TUESDAY, 2, ""), (None, None, None)]
BY_DAY = TableSpec("things", "day")
PLAIN = TableSpec("things")
FLAT_SPEC = TableSpec("things", "same_day", lambda: F.col("day"), flat=True)
OTHER = TableSpec("others")

parametrize_layouts = pytest.mark.parametrize(
    "spec", [BY_DAY, PLAIN, FLAT_SPEC], ids=["by_day", "plain", "by_name"]
)


@pytest.fixture
def rows(spark):
    return create_df(spark, ROWS, TABLE_SCHEMA)


@parametrize_layouts
def test_replace_is_idempotent(lake, rows, spec):
    lake.open(spec).replace(rows).replace(rows)
    assert lake.read(spec.name).dtypes == rows.dtypes
    assert_same_rows(lake.read(spec.name), ROWS)


@parametrize_layouts
def test_empty_table_preserves_schema(lake, rows, spec):
    stored_df = lake.open(spec).replace(rows.where("key > 99")).read()
    assert (stored_df.dtypes, stored_df.count()) == (rows.dtypes, 0)


def test_reading_missing_table_raises(lake):
    with pytest.raises(FileNotFoundError, match="things"):
        lake.read(PLAIN)


def test_table_can_be_overwritten_from_itself_with_new_schema(lake, rows):
    original_df = lake.open(PLAIN).replace(rows).read()
    lake.open(PLAIN).replace(original_df.selectExpr("CAST(key AS string) AS key"))
    assert_same_rows(lake.read(PLAIN), [("1",), ("1",), ("2",), (None,)])


@parametrize_layouts
def test_append_matches_by_name_and_adds_columns(spark, lake, rows, spec):
    evolved_df = create_df(
        spark, [(True, 3, MONDAY)], "`is.new` boolean, key int, day date"
    )
    lake.open(spec).replace(rows).append(evolved_df)
    assert_same_rows(
        lake.read(spec), [(*row, None) for row in ROWS] + [(MONDAY, 3, None, True)]
    )


def test_append_rejects_incompatible_column_type(lake, rows):
    table = lake.open(PLAIN).replace(rows)
    with pytest.raises(SchemaConflictError, match="key must be bigint"):
        table.append(rows.selectExpr("value AS key"))
    assert_same_rows(lake.read(PLAIN), ROWS)


@parametrize_layouts
def test_failed_write_leaves_table_unchanged(lake, rows, spec):
    table = lake.open(spec).replace(rows)
    with pytest.raises(Exception, match="bad row"):
        table.replace(rows.where("key != 2 OR raise_error('bad row') IS NULL"))
    with fail_before_publish(spec):
        table.append(rows)
    assert_same_rows(lake.read(spec), ROWS)
    assert_same_rows(lake.open(spec).append(rows).read(), ROWS * 2)


def test_concurrent_table_creation_rejects_second_writer(lake, rows):
    first_writer = lake.open(PLAIN)
    second_writer = lake.open(PLAIN)
    first_writer.append(rows)
    with pytest.raises(FileExistsError):
        second_writer.append(rows)
    assert_same_rows(lake.read(PLAIN), ROWS)


def test_multi_table_transaction_is_atomic(lake, rows):
    with pytest.raises(ZeroDivisionError), lake.together() as txn:
        assert_same_rows(
            txn.open(BY_DAY).append(rows, {"number": 1}).staged_rows(), ROWS
        )
        txn.open(OTHER).append(rows.limit(1 // 0))
    assert lake.home.names() == []
    with lake.together() as txn:
        txn.open(BY_DAY).append(rows, {"number": 2})
        txn.open(OTHER).append(rows)
    assert lake.home.names() == [OTHER.name, BY_DAY.name]
    assert lake.open(BY_DAY).notes == {"number": 2}


@pytest.mark.parametrize("n_moves", range(1, 8))
def test_interrupted_commit_is_completed_on_restart(spark, lake, rows, n_moves):
    lake.open(BY_DAY).replace(rows)
    with fail_after_moves(n_moves), lake.together() as txn:
        txn.open(BY_DAY).replace_partitions(rows.dropna(), [str(MONDAY)])
        txn.open(OTHER).append(rows)
    restarted_lake = Lakehouse(spark, lake.root)
    assert_same_rows(restarted_lake.read(OTHER), ROWS)
    assert_same_rows(restarted_lake.read(BY_DAY), [*ROWS, ROWS[2]])


@pytest.mark.parametrize("spec", [BY_DAY, FLAT_SPEC], ids=["by_day", "by_name"])
def test_upsert_rewrites_only_affected_partitions(spark, lake, rows, spec):
    table = lake.open(spec).replace(rows)
    monday_files = table.read([str(MONDAY)]).inputFiles()
    updates = [(TUESDAY, 5, "inserted"), (None, None, "updated")]
    keys_df = create_df(spark, updates, "day date, key long")
    assert set(table.upsert(create_df(spark, updates, TABLE_SCHEMA), keys_df)) == {
        str(TUESDAY),
        None,
    }
    assert_same_rows(table.read(), ROWS[:3] + updates)
    assert table.read([str(MONDAY)]).inputFiles() == monday_files != []


@pytest.mark.parametrize("spec", [PLAIN, FLAT_SPEC], ids=["plain", "by_name"])
def test_external_reader_sees_only_current_rows_and_old_files_are_archived(
    lake, rows, tmp_path, spec
):
    original_files = lake.open(spec).replace(rows).read().inputFiles()
    lake.open(spec).replace(rows).upsert(
        rows.limit(0), rows.where("key = 1").select("day")
    )
    with duckdb.connect() as connection:
        duckdb_rows = connection.read_parquet(
            f"{tmp_path}/lake/things/**/*.parquet"
        ).fetchall()
    assert_same_rows(duckdb_rows, ROWS[2:])
    archived_files = {
        file.name for file in tmp_path.glob("lake/_writes/*/old/things/*.parquet")
    }
    assert archived_files > {file.rpartition("/")[2] for file in original_files}


@parametrize_layouts
def test_catalog_stays_in_sync_after_each_write(spark, tmp_path, rows, spec):
    lake = Lakehouse(spark, tmp_path / "shop's lake", f"shop_{uuid.uuid4().hex}")
    table = lake.open(spec)
    updates_df = rows.where("key IS DISTINCT FROM 1")
    for write in (
        lambda: table.replace(rows.limit(0)),
        lambda: table.append(rows),
        lambda: table.upsert(updates_df, updates_df.select("day", "key")),
        lambda: table.append(rows.selectExpr("*", "1.5D AS added")),
        lambda: table.replace(rows.selectExpr("value AS key", "day")),
    ):
        write()
        stored_df = table.read()
        catalog_df = spark.table(f"{lake.database}.{spec.name}")
        # The catalog lists partition columns last.
        assert sorted(catalog_df.dtypes) == sorted(stored_df.dtypes)
        assert_same_rows(catalog_df.to(stored_df.schema), stored_df)
