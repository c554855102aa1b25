"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from airtally import Config, Inputs
from airtally.functions.periods import DAY, HOUR
from airtally.plans.scoring.activity import build_audience_cells, merge_cells
from airtally.sources.tables import ChangeId
from airtally.streaming import channels, events, rolling, scores, windows
from airtally.streaming.feed import BATCH, read_feed
from airtally.streaming.upserts import BUCKET
from tests.compare import assert_matches_definition, assert_same_rows, query
from tests.worlds import MINUTE, World, at


def append_samples(samples_df, folder):
    samples_df.coalesce(1).write.mode("append").parquet(str(folder))


def run_job_on_samples(job, samples_df):
    append_samples(samples_df, f"{job.output}/feed")
    job.catch_up(read_feed(job.spark, f"{job.output}/feed"))


def get_definition_name(name):
    return "scorecard" if name.endswith("scorecard") else f"stream_{name}"


def test_restart_without_new_samples_is_noop(spark, typical, tmp_path):
    job, restarted_job = (
        channels.LiveStatusJob(spark, typical, output=tmp_path) for _ in range(2)
    )
    run_job_on_samples(job, job.inputs.samples)
    original_files = job.result().inputFiles()
    restarted_job.catch_up(read_feed(spark, tmp_path / "feed"))
    assert_matches_definition(restarted_job.result(), typical, "stream_live_status")
    assert restarted_job.result().inputFiles() == original_files


def test_run_date_advances_without_new_samples_after_failure(
    spark, awkward, tmp_path, monkeypatch
):
    first_date, *later_dates = Config().latest_runs(3)
    samples_df = Inputs.from_folder(spark, awkward).samples
    dim_inputs = Inputs.from_folder(spark, awkward).replacing(
        stream_peeks=samples_df.limit(0)
    )

    def create_job():
        return rolling.RollingScorecardJob(
            spark, dim_inputs, Config(run_date=first_date), tmp_path
        )

    def simulate_failure(*_):
        raise InterruptedError("made-up stop")

    run_job_on_samples(create_job(), samples_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rolling.RollingScorecardJob, "scored", simulate_failure)
        create_job().move_to(later_dates[0])
    job = create_job()
    job.catch_up(read_feed(spark, tmp_path / "feed"))
    job.move_to(later_dates[1])
    assert_matches_definition(job.result(), awkward, "scorecard_backfill")


class CellsOnlyJob(rolling.RollingScorecardJob):
    """Rolling scorecard stub that maintains audience cells and lists channels without scoring."""

    def scored(self, cells_df):
        return cells_df.select("channel_id").distinct()

    def tiered(self, df):
        return df

    def assert_holds(self, samples_df):
        expected_df = build_audience_cells(
            samples_df, self.config, [self.config.run_date]
        )
        assert_same_rows(merge_cells(self.cells.read().drop(BUCKET)), expected_df)


@pytest.fixture
def around_the_clock(tmp_path):
    """Write hourly samples spanning a DST change, with nulls, duplicates and short-lived cells."""
    dataset = World()
    dataset.channel(1, "one")
    dataset.poll(1, 1, 1, None)
    for hour in range(50 * 24):
        pulled_at = at("2024-02-20") + hour * HOUR
        for row in [
            (1, 1, hour // 30),
            (1, 1, hour // 30),
            (1, None, None),
            (None, 1, 5),
        ]:
            dataset.poll(*row, pulled_at)
    return dataset.write(tmp_path / "in")


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Pacific/Kiritimati"])
def test_cells_match_new_run_date_after_short_and_long_advances(
    spark, around_the_clock, zone
):
    config = Config(run_date=date(2024, 3, 9), lookback_days=15, timezone=zone)
    job = CellsOnlyJob(spark, around_the_clock, config)
    job.apply(job.prepare(job.inputs.samples), ChangeId(BATCH))
    for days in (1, 3, 20):
        job.move_to(job.config.run_date + days * DAY)
        job.assert_holds(job.inputs.samples)


@pytest.mark.parametrize("stopped_at", ["append", "replace", "record"])
def test_batch_is_applied_exactly_once_despite_failure_around_run_date_advance(
    spark, around_the_clock, monkeypatch, stopped_at
):
    def simulate_failure(*_):
        raise InterruptedError("made-up stop")

    job = CellsOnlyJob(
        spark, around_the_clock, Config(run_date=date(2024, 3, 9), lookback_days=15)
    )
    samples_df = job.prepare(job.inputs.samples)
    job.apply(samples_df, ChangeId(BATCH, 0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job.cells, stopped_at, simulate_failure)
        if stopped_at == "append":
            job.apply(samples_df, ChangeId(BATCH, 1))
        job.move_to(date(2024, 3, 10))
    job.config = job.config.on(date(2024, 3, 10))
    job.apply(samples_df, ChangeId(BATCH, 1))
    job.move_to(date(2024, 3, 11))
    job.assert_holds(samples_df.union(samples_df))


def test_invalid_samples_are_quarantined_with_reason(spark, awkward):
    job = events.SampleDedupJob(spark, awkward)
    run_job_on_samples(job, job.inputs.samples)
    [expected] = query(
        awkward,
        """SELECT count(*) FILTER (channel_id IS NULL),
                  count(channel_id) FILTER (pulled_at IS NULL),
                  count(channel_id) FILTER (pulled_at IS NOT NULL AND viewers < 0)
           FROM stream_peeks""",
    )
    reason_counts = dict(
        job.table("quarantine").read().groupBy("reason").count().collect()
    )
    assert reason_counts == dict(
        zip(["null_channel", "null_time", "negative_viewers"], expected)
    )


def test_late_sample_merges_sessions_across_midnight(spark, tmp_path):
    dataset = World()
    for minutes in (0, 30, 60):
        dataset.poll(1, 1, minutes, at("2024-03-01 23:50") + minutes * MINUTE)
    job = windows.BroadcastSessionsJob(
        spark, dataset.write(tmp_path / "in"), output=tmp_path / "job"
    )
    session_sizes = []
    for batch_filter in (col("viewers") != 30, col("viewers") == 30):
        append_samples(job.inputs.samples.filter(batch_filter), tmp_path / "feed")
        job.catch_up(read_feed(spark, tmp_path / "feed"))
        session_sizes.append([row.samples for row in job.result().collect()])
    assert session_sizes == [[1, 1], [3]]


def test_channel_is_removed_from_scorecard_when_no_longer_eligible(
    spark, example, tmp_path
):
    job = scores.ScorecardJob(spark, example, output=tmp_path / "job")
    feed_dir = tmp_path / "feed"
    # This many identical viewer counts collapse the IQR, so the other title's samples are outliers.
    constant_dataset = World()
    constant_dataset.air(2, 3, [10] * 1000)
    names_by_batch = []
    for folder in (example, constant_dataset.write(tmp_path / "flood")):
        append_samples(Inputs.from_folder(spark, folder).samples, feed_dir)
        job.catch_up(read_feed(spark, feed_dir))
        names_by_batch.append({row.name for row in job.result().collect()})
    assert names_by_batch[0] - names_by_batch[1] == {"pair"}

    next_day_job = scores.ScorecardJob(
        spark, example, Config(run_date=date(2024, 4, 2)), job.output
    )
    with pytest.raises(ValueError, match="belongs to the run date 2024-04-01"):
        next_day_job.catch_up(read_feed(spark, feed_dir))
