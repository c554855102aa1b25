"""Tests for refreshes, backfills and extracts, including recovery from interruptions."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from airtally import Config, StoredTable
from airtally.plans.publishing.history import merge_run, scorecard_backfill
from airtally.plans.scoring.run import ScoringRun
from airtally.sources.jdbc import execute
from tests.compare import assert_matches_definition, assert_same_rows


class UnreachableTarget:
    def replace(self, rows):
        raise ConnectionError("made-up outage")


@pytest.fixture
def targets(spark, tmp_path):
    """Return two target tables seeded with a previous result."""
    tables = {
        name: StoredTable(spark, tmp_path / name) for name in ("warehouse", "source")
    }
    for table in tables.values():
        table.replace(spark.sql("SELECT 'earlier' AS name"))
    return tables


def read_directly(spark, path, reference_df):
    df = spark.read.parquet(str(path))
    assert sorted(df.columns) == sorted(reference_df.columns)
    return df.select(*reference_df.columns)


def is_unchanged(target):
    return target.read().collect() == [("earlier",)]


def test_interrupted_backfill_resumes_and_can_reprocess_date(
    spark, awkward, tmp_path, monkeypatch
):
    day1, day2, day3 = Config().latest_runs(3)
    original_start, passes = ScoringRun.start, []

    def fail_on_second_start(spark, source, config, run_dates):
        passes.append(list(run_dates))
        if len(passes) == 2:
            raise InterruptedError("made-up stop")
        return original_start(spark, source, config, run_dates)

    monkeypatch.setattr(ScoringRun, "start", fail_on_second_start)
    with pytest.raises(InterruptedError):
        scorecard_backfill(spark, awkward, output=tmp_path, dates_per_pass=1)
    original_files = set(
        scorecard_backfill(spark, awkward, output=tmp_path).inputFiles()
    )
    rerun_df = scorecard_backfill(
        spark, awkward, output=tmp_path, run_dates=[day2], redo=True
    )

    assert passes == [[day1], [day2], [day2, day3], [day2]]
    assert_matches_definition(rerun_df, awkward, "scorecard_backfill")
    assert_same_rows(read_directly(spark, tmp_path, rerun_df), rerun_df)
    changed_files = original_files.symmetric_difference(rerun_df.inputFiles())
    assert changed_files and all(f"run_date={day2}" in path for path in changed_files)


def test_merge_run_retains_channels_missing_from_later_runs(spark, tmp_path):
    registry = StoredTable(spark, tmp_path)
    run_dates = Config().latest_runs(4)
    schema = "channel_id long, name string, final_loyalty_score double, loyalty_category string"
    runs = [
        [(1, "a", 1.0, "Low"), (2, "b", 2.0, "High")],
        [(2, "b", 3.0, "Medium")],
        [],
        [(1, "renamed", 4.0, "High")],
    ]
    for run_index in (0, 1, 1, 2, 3, 0):
        merge_run(
            registry,
            spark.createDataFrame(runs[run_index], schema),
            run_dates[run_index],
        )
    assert sorted(registry.read().collect()) == [
        (1, "renamed", run_dates[0], run_dates[3], 2, 4.0, "High", "Low", True),
        (2, "b", run_dates[0], run_dates[1], 2, 3.0, "Medium", "High", False),
    ]
