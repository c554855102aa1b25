"""Tests for the stored output, idempotency and order independence of the maintenance jobs."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airtally import Config, Inputs, StoredTable
from airtally.plans.quality.inputs import collector_outages, input_quality_report
from airtally.plans.upkeep import channels, genres, retention, samples
from airtally.sources.genre_file import read_genre_file
from airtally.sources.schemas import SchemaError, check_schema
from tests.compare import assert_matches_definition, assert_same_rows
from tests.worlds import MINUTE, World, at, make_example_dataset


def read_stored_table(spark, path):
    return StoredTable(spark, path).read()


def count_statuses(df):
    return Counter(row.status for row in df.collect())


def get_partition_days(files):
    return {path.split("/")[-2].removeprefix("pulled_day=") for path in files}


def test_export_ingest_stores_valid_samples_and_quarantines_invalid_lines(
    spark, awkward, tmp_path
):
    lines_df = samples.sample_export_ingest(spark, awkward, tmp_path)
    quarantine_counts = {
        "header": 1,
        "blank": 3,
        "bad_shape": 2,
        "bad_number": 5,
        "bad_time": 13,
    }
    assert count_statuses(lines_df) == {"ok": 6, **quarantine_counts}
    assert (
        count_statuses(read_stored_table(spark, tmp_path / "quarantine"))
        == quarantine_counts
    )

    valid_df = read_stored_table(spark, tmp_path / "samples")
    check_schema("stream_peeks", valid_df.schema)
    assert valid_df.count() == 6
    assert get_partition_days(valid_df.inputFiles()) == {
        "2024-02-29",
        "2024-04-02",
        "2024-04-03",
        "2024-04-04",
    }


def test_export_merge_rerun_rewrites_no_files(spark, awkward, tmp_path):
    samples.sample_export_merge(spark, awkward, tmp_path)
    stored_df = read_stored_table(spark, tmp_path)
    inserted_rows = stored_df.filter("from_export AND channel_id = 0").collect()
    assert [row.viewers for row in inserted_rows] == [6]

    rerun_df = samples.sample_export_merge(spark, awkward, tmp_path)
    assert_matches_definition(rerun_df, awkward, "sample_export_merge")
    assert set(read_stored_table(spark, tmp_path).inputFiles()) == set(
        stored_df.inputFiles()
    )


def test_compaction_reconciles_row_counts_and_overwrites_on_rerun(
    spark, example, awkward, tmp_path
):
    samples.sample_slot_compaction(spark, example, output=tmp_path)
    compacted_df = samples.sample_slot_compaction(spark, awkward, output=tmp_path)
    accepted_count = compacted_df.agg(F.sum("copies")).first()[0]
    quarantined_count = read_stored_table(spark, tmp_path / "quarantine").count()
    assert (
        accepted_count + quarantined_count
        == Inputs.from_folder(spark, awkward).samples.count()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/samples").drop("pulled_day"), compacted_df
    )


def test_rollup_merge_is_idempotent_and_independent_of_batch_cutoffs(
    spark, awkward, tmp_path
):
    samples_df = Inputs.from_folder(spark, awkward).samples
    rollup_table = StoredTable(spark, tmp_path, "pulled_day")
    for cutoff in (
        "2020-01-01",
        "2024-02-01",
        "2024-02-01",
        "2024-01-01",
        "2024-03-02 03:00",
    ):
        samples.merge_load(rollup_table, samples_df, at(cutoff))
    for _ in range(2):
        result_df = samples.daily_rollup_merge(spark, awkward, output=tmp_path)
        assert_matches_definition(result_df, awkward, "daily_rollup_merge")

    late_df = spark.createDataFrame(
        [(1, 1, 5, at("2024-03-01"), at("2024-06-01"))], samples_df.schema
    )
    samples.merge_load(rollup_table, samples_df.union(late_df))
    rewritten_files = set(result_df.inputFiles()).symmetric_difference(
        rollup_table.read().inputFiles()
    )
    assert get_partition_days(rewritten_files) == {"2024-03-01"}


def test_rollup_picks_up_later_samples_after_partial_day_run(spark, tmp_path):
    dataset = make_example_dataset()
    last_loaded_at = at("2024-04-01 06:00")
    dataset.poll(1, 1, 7, last_loaded_at - 5 * MINUTE)
    samples.daily_rollup_merge(
        spark, dataset.write(tmp_path / "early"), output=tmp_path / "rollup"
    )

    dataset.poll(1, 1, 7, last_loaded_at - 5 * MINUTE)
    dataset.poll(2, 3, 9, at("2024-03-01"), delay=last_loaded_at - at("2024-03-01"))
    dataset.poll(1, 1, 8, at("2024-04-01 18:00"))
    updated_source = dataset.write(tmp_path / "later")
    output = tmp_path / "rollup"
    for job in (samples.rollup_channel_profile, samples.daily_rollup_merge):
        assert_matches_definition(
            job(spark, updated_source, output=output), updated_source, job.__name__
        )


def test_purge_interrupted_between_commits_recovers_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch, caplog
):
    dataset = World()
    base_time = at("2024-01-02")
    output = tmp_path / "store"
    dataset.rows["channel_updates"] = [
        *(
            (1, 1, "upsert", "a", "en", base_time),
            (2, 1, "delete", None, None, base_time),
        ),
        *(
            (4, 2, "delete", None, None, base_time),
            (3, 2, "upsert", "b", "en", base_time + MINUTE),
        ),
    ]
    for channel_id in (1, 2, 2, None):
        for pulled_at in (base_time - MINUTE, base_time, None):
            dataset.poll(channel_id, 1, 5, pulled_at)
    dataset.poll(2, 1, None, at("2024-03-01"))
    source = dataset.write(tmp_path / "in")
    original_commit = StoredTable._commit

    def commit_then_interrupt(table, manifest, change):
        original_commit(table, manifest, change)
        if change:
            raise InterruptedError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_commit", commit_then_interrupt)
        retention.sample_store_purge(spark, source, output=output)
    assert set(
        retention.sample_store_purge(spark, source, output=output).collect()
    ) == {
        (date(2024, 1, 1), 0, 3, 0, 15, 0),
        (date(2024, 1, 2), 0, 0, 3, 0, 15),
        (date(2024, 3, 1), 0, 0, 1, 0, 0),
        (None, 0, 0, 3, 0, 15),
    }
    assert "Remove these folders" in caplog.text

    files = sorted(output.rglob("pulled_day=*/*.parquet"))
    assert spark.read.parquet(*map(str, files)).filter("channel_id = 1").isEmpty()
    retention.sample_store_purge(spark, source, Config(), output)
    assert sorted(output.rglob("pulled_day=*/*.parquet")) == files


def test_channel_upsert_handles_out_of_order_and_duplicate_updates(
    spark, awkward, tmp_path
):
    inputs = Inputs.from_folder(spark, awkward)
    channel_table = StoredTable(spark, tmp_path)
    channel_table.replace(inputs.channels)
    for remainder in (2, 0, 2, 1, 0):
        batch_df = inputs.channel_updates.filter(col("update_id") % 3 == remainder)
        channels.merge_updates(channel_table, batch_df)
    assert_matches_definition(
        channels.current_channels(channel_table), awkward, "channel_upsert"
    )


def test_channel_history_is_stored(spark, tmp_path):
    dataset = World()
    dataset.channel(1, "old")
    days = [at(f"2024-01-0{day}") for day in range(1, 5)]
    dataset.rows["channel_updates"] = [
        (1, 1, "upsert", "old", "en", days[0]),
        (2, 1, "upsert", "overruled", "en", days[1]),
        (3, 1, "upsert", "new", None, days[1]),
        (4, 1, "delete", None, None, days[2]),
        (5, 1, "upsert", "new", None, days[3]),
    ]
    channels.channel_history(
        spark, dataset.write(tmp_path / "in"), tmp_path / "history"
    )
    versions = (
        read_stored_table(spark, tmp_path / "history")
        .orderBy("version_no")
        .toArrow()
        .to_pylist()
    )
    assert [tuple(version.values()) for version in versions] == [
        (1, 1, "old", "en", None, days[1]),
        (1, 2, "new", None, days[1], days[2]),
        (1, 3, "new", None, days[3], None),
    ]


def test_genre_load_stores_valid_entries_and_quarantines_invalid_lines(
    spark, awkward, tmp_path
):
    lines_df = genres.genre_file_load(spark, awkward, tmp_path)
    quarantine_counts = {"malformed": 6, "incomplete": 2}
    assert count_statuses(lines_df) == {
        "header": 2,
        "ok": 10,
        "blank": 3,
        **quarantine_counts,
    }
    assert (
        count_statuses(read_stored_table(spark, tmp_path / "quarantine"))
        == quarantine_counts
    )
    assert {('A, "B"', " C "), ('"', '""')} < set(
        read_stored_table(spark, tmp_path / "lookup").collect()
    )


def test_genre_lookup_merge_overwrites_existing_file(spark, example, awkward, tmp_path):
    genres.genre_lookup_merge(spark, example, output=tmp_path / "genres")
    merged_df = genres.genre_lookup_merge(spark, awkward, output=tmp_path / "genres")
    assert_same_rows(
        read_genre_file(spark, tmp_path / "genres"), merged_df.select("title", "genre")
    )


def test_quality_report_is_stored_and_validates_schemas(spark, awkward, tmp_path):
    inputs = Inputs.from_folder(spark, awkward)
    input_quality_report(spark, inputs, tmp_path)
    with pytest.raises(SchemaError):
        input_quality_report(
            spark, inputs.replacing(games=inputs.games.drop("title")), tmp_path
        )
    assert read_stored_table(spark, tmp_path).count() == 14


def test_adjacent_partial_and_full_outages_are_merged(spark, tmp_path):
    dataset, start = World(), at("2024-03-01")
    for slot in range(3 * 144):
        channel_count = (
            1
            if 270 <= slot < 280
            else 0 if 280 <= slot < 330 else 2 if slot == 400 else 4
        )
        for channel_id in range(channel_count):
            dataset.poll(channel_id, 1, 1, start + slot * 10 * MINUTE)
    [outage] = collector_outages(spark, dataset.write(tmp_path)).toArrow().to_pylist()
    assert tuple(outage.values()) == (
        at("2024-03-02 21:00"),
        at("2024-03-03 07:00"),
        60,
        10,
        240,
    )
