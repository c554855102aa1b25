"""Tests for stored tables and scratch space: atomic writes, idempotent replays and cleanup."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

from airtally.sources.files import Folder
from airtally.sources.scratch import materialize, scratch_scope, shared_folder
from airtally.sources.tables import ChangeId, StoredTable

MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "day date, id long")


@pytest.fixture
def table(spark, tmp_path, rows):
    stored_table = StoredTable(spark, tmp_path / "table", "day")
    stored_table.replace(rows((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    return stored_table


def read_sorted_ids(table):
    return sorted(row.id for row in table.read().collect())


def local_paths(rows):
    return [Path(uri.removeprefix("file:")) for uri in rows.inputFiles()]


def test_round_trip_preserves_rows_and_column_order(table):
    assert set(table.read().collect()) == {(MONDAY, 1), (TUESDAY, 2), (None, 3)}
    assert table.read([None]).collect() == [(None, 3)]


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_replace_with_empty_dataframe_preserves_schema(table, rows):
    table.replace(rows())
    assert (table.read().dtypes, read_sorted_ids(table)) == (rows().dtypes, [])


def test_failed_write_preserves_existing_rows_and_is_not_committed(table, rows):
    failing_df = rows((MONDAY, 9)).withColumn(
        "id", raise_error("made-up failure").cast("long")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, ChangeId("load"))
    assert read_sorted_ids(table) == [1, 2, 3]
    assert table.spark.read.parquet(table.path).count() == 3
    assert not table.has(ChangeId("load"))


def test_replace_partitions_overwrites_only_listed_partitions(table, rows):
    untouched_files = table.read([None]).inputFiles()
    table.replace_partitions(rows((MONDAY, 9)), [MONDAY, TUESDAY])
    assert read_sorted_ids(table) == [3, 9]
    assert table.read([None]).inputFiles() == untouched_files


def test_replayed_change_is_skipped_after_reopening_table(spark, table, rows):
    table.append(rows((MONDAY, 4)), ChangeId("batch", 0))
    table.merge(rows((MONDAY, 5)), DataFrame.unionByName, ChangeId("batch", 1))
    reopened = StoredTable(spark, table.path, "day")
    reopened.append(rows((MONDAY, 4)), ChangeId("batch", 0))
    reopened.merge(rows((MONDAY, 5)), DataFrame.unionByName, ChangeId("batch", 1))
    assert read_sorted_ids(reopened) == [1, 2, 3, 4, 5]


def test_insert_new_uses_null_safe_equality(table, rows):
    table.insert_new(rows((None, 3), (None, 4), (MONDAY, 1)), ["day", "id"])
    assert read_sorted_ids(table) == [1, 2, 3, 4]


@pytest.mark.parametrize("partition_by", ["day", None])
def test_compaction_merges_small_files(spark, tmp_path, rows, partition_by):
    table = StoredTable(spark, tmp_path, partition_by)
    for batch_id in range(3):
        table.append(rows((MONDAY, batch_id)), ChangeId("batch", batch_id))
    small_files = set(table.read().inputFiles())
    table.compact(max_writes=2)
    assert read_sorted_ids(table) == [0, 1, 2]
    merged_files = set(table.read().inputFiles())
    table.compact(max_writes=1)
    assert (
        small_files.isdisjoint(merged_files)
        and set(table.read().inputFiles()) == merged_files
    )
    assert table.has(ChangeId("batch", 2))


def test_writer_retires_previous_run_files_and_deletes_only_its_own(spark, table, rows):
    previous_files = {path.name for path in local_paths(table.read())}
    reopened = StoredTable(spark, table.path, "day")
    for row_id in range(5):
        reopened.replace(rows((MONDAY, row_id)))
    assert spark.read.parquet(table.path).collect() == [(4, MONDAY)]
    [retired_folder] = reopened.unused_folders()
    assert {
        path.name for path in Path(retired_folder).rglob("*.parquet")
    } == previous_files
    assert len(list(Path(table.path).rglob("*.parquet"))) == 4


@pytest.mark.parametrize("partition_by, moves", [("day", 0), ("day", 3), (None, 1)])
def test_interrupted_swap_is_read_as_committed_and_completed_by_next_writer(
    spark, tmp_path, rows, monkeypatch, partition_by, moves
):
    StoredTable(spark, tmp_path, partition_by).replace(
        rows((MONDAY, 1), (TUESDAY, 2), (None, 3))
    )
    original_move = Folder.move
    allowed_moves = iter(range(moves))

    def move_or_fail(*args):
        if next(allowed_moves, None) is None:
            raise InterruptedError("made-up stop")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_or_fail)
        StoredTable(spark, tmp_path, partition_by).replace(
            rows((MONDAY, 4), (TUESDAY, 5))
        )
    reopened = StoredTable(spark, tmp_path, partition_by)
    assert read_sorted_ids(reopened) == [4, 5]
    reopened.append(rows((MONDAY, 6)))
    assert sorted(row.id for row in spark.read.parquet(str(tmp_path)).collect()) == [
        4,
        5,
        6,
    ]


def test_old_manifests_may_be_pruned(table, rows):
    table.append(rows((MONDAY, 4)))
    Path(table.path, "_manifests", "000000001.json").unlink()
    assert read_sorted_ids(table) == [1, 2, 3, 4]


def test_replace_refuses_to_overwrite_unmanaged_files(spark, tmp_path, rows):
    rows((MONDAY, 1)).write.parquet(str(tmp_path / "foreign"))
    with pytest.raises(FileExistsError, match="no stored table"):
        StoredTable(spark, tmp_path / "foreign").replace(rows((MONDAY, 2)))


def test_two_writers_cannot_create_same_manifest(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outside = local_paths(materialize(spark.range(3)))
    with scratch_scope():
        inside = local_paths(materialize(spark.range(3)))
    assert all(
        path.is_relative_to(shared_folder(spark).removeprefix("file:"))
        for path in inside
    )
    assert all(path.exists() for path in outside)
    assert not any(path.exists() for path in inside)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=sc
    )
    assert shared_folder(session) == "hdfs:///shared"
