"""Tests for query plans: scan pushdown, shuffle counts and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from airtally import StoredTable
from airtally.functions.periods import DAY
from airtally.operators.groups import join_group_aggregates
from airtally.operators.ranking import equal_frequency_band
from airtally.operators.salting import salted_join, salted_star_join
from airtally.plans.estimates.quantiles import approx_outlier_filter
from airtally.plans.insights.backtest import loyalty_backtest
from airtally.plans.insights.broadcasts import broadcast_sessions
from airtally.plans.publishing.history import scorecard_backfill
from airtally.plans.scoring.jobs import channel_acv, clean_samples, viewer_fences
from airtally.plans.upkeep.samples import sample_gap_repair, sample_slot_compaction
from airtally.sources.scratch import materialize
from airtally.sources.tables import ChangeId
from airtally.streaming.events import SampleDedupJob
from airtally.streaming.rolling import RollingScorecardJob
from tests.compare import assert_same_rows

# Simulate a cluster, where dimension tables are too large to broadcast and partitions are full.
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def written_plans(monkeypatch, plan_of):
    """Capture the query plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in 32 partitions: 50% of rows have key 0 and 10% a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 5 != 0, row_id % 1000)
    return spark.range(0, 60_000, numPartitions=32).withColumn("key", key)


def largest_task_share(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_scan_pushes_down_time_filter_and_prunes_columns(spark, typical, plan_of):
    plan = plan_of(channel_acv(spark, typical))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(pulled_at.*LessThan\(pulled_at", plan
    )
    assert (
        "ReadSchema: struct<channel_id:bigint,viewers:bigint,pulled_at:timestamp>"
        in plan
    )


@pytest.mark.parametrize("job", [scorecard_backfill])
def test_scoring_scans_samples_once_and_stays_in_jvm(
    spark, typical, written_plans, job
):
    job(spark, typical)
    plans = "\n".join(written_plans)
    assert len(re.findall(r"ReadSchema: .*pulled_at", plans)) == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plans)


@pytest.mark.parametrize(
    "job, scans, tables",
    [(clean_samples, 2, 3), (viewer_fences, 1, 3), (approx_outlier_filter, 1, 0)],
)
def test_no_redundant_scans_or_writes(
    spark, typical, written_plans, plan_of, job, scans, tables
):
    plan = plan_of(job(spark, typical))
    assert (
        len(re.findall(r"ReadSchema: .*pulled_at", "\n".join([*written_plans, plan])))
        == scans
    )
    assert len(written_plans) == tables


def test_backtest_switch_scan_starts_one_gap_before_past_run_ends(
    spark, example, written_plans
):
    loyalty_backtest(spark, example)
    [plan] = [
        plan for plan in written_plans if re.search("ReadSchema: .*loaded_at", plan)
    ]
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(pulled_at", plan)
    assert re.search(r"pulled_at#\d+ >= 2024-03-05 07:30:00", plan)


def test_broadcast_sessions_shuffles_samples_and_spans_once_each(
    spark, example, written_plans, plan_of
):
    final_plan = plan_of(broadcast_sessions(spark, example))
    samples_plan, spans_plan = (
        plan.partition("\n\n")[0] for plan in [*written_plans, final_plan]
    )
    assert re.findall(r"\b(?:Exchange|Sort)\b", samples_plan) == ["Sort", "Exchange"]
    assert re.findall("Exchange|Join", spans_plan) == ["Exchange"]


def test_key_lookup_in_new_partition_skips_join(spark, tmp_path, plan_of):
    table = StoredTable(spark, tmp_path, "day")
    table.replace(spark.sql("SELECT 1 AS day, 1 AS id"))
    assert "Join" not in plan_of(
        table.unseen(spark.sql("SELECT 2 AS day, 2 AS id"), ["id"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(
    spark, spark_settings, lopsided, how
):
    dim_df = spark.range(900).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with spark_settings(SHUFFLE_JOIN_SETTINGS):
        unsalted_df = lopsided.join(dim_df, "key", how)
        salted_df = salted_join(lopsided, dim_df, ["key"], how)
        assert_same_rows(salted_df, unsalted_df)
        assert largest_task_share(unsalted_df) > 0.5
        assert largest_task_share(salted_df) < 0.25


def test_salted_join_splits_hot_key_from_single_input_partition(
    spark, spark_settings, lopsided
):
    with spark_settings(SHUFFLE_JOIN_SETTINGS):
        salted_df = salted_join(
            lopsided.coalesce(1), spark.range(900).toDF("key"), ["key"]
        )
        assert largest_task_share(salted_df) < 0.25


def test_values_between_0_and_1_fill_one_band_per_shuffle_partition(
    spark, spark_settings
):
    values_df = spark.range(20_000).select(F.pow(col("id") / 20_000, 8).alias("value"))
    with spark_settings({"spark.sql.shuffle.partitions": "200"}):
        band_col = equal_frequency_band(values_df, "value")
    bands = [row[0] for row in values_df.select(band_col).collect()]
    assert bands == sorted(bands)
    assert len(set(bands)) == 200 and max(Counter(bands).values()) < 130


def test_salted_star_join_matches_unsalted_joins(spark, lopsided):
    keys_df = spark.range(500).toDF("key")
    ids_df = spark.range(0, 60_000, 3)
    unsalted_df = lopsided.join(keys_df, "key").join(ids_df, "id")
    assert_same_rows(salted_star_join(lopsided, key=keys_df, id=ids_df), unsalted_df)


def test_join_group_aggregates_supports_aqe_skew_join(
    spark_settings, lopsided, plan_of
):
    skew_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    df = materialize(lopsided)
    with spark_settings({**SHUFFLE_JOIN_SETTINGS, **skew_settings}):
        joined_df = join_group_aggregates(df, df.groupBy("key").count(), ["key"])
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)


def count_shuffles_before_partitioned_write(plans):
    [plan] = [plan for plan in plans if "pulled_day" in plan]
    tree = plan.partition("\n\n")[0]
    *post_shuffle_stages, scan_stage = re.split(r"\bExchange\b", tree)
    assert not re.search("Aggregate|Sort", scan_stage)
    return len(post_shuffle_stages)


def test_feed_is_shuffled_once_before_deduplication(spark, example, written_plans):
    job = SampleDedupJob(spark, example)
    job.apply(job.prepare(job.inputs.samples), ChangeId("batch"))
    assert count_shuffles_before_partitioned_write(written_plans) == 1


def test_rolling_scorecard_does_not_broadcast_dimensions_or_scores(
    spark, example, written_plans
):
    job = RollingScorecardJob(spark, example)
    samples_df = job.prepare(job.inputs.samples)
    for batch_id in range(2):
        job.apply(samples_df, ChangeId("batch", batch_id))
    job.move_to(job.config.run_date + DAY)
    broadcast_exchanges = re.findall(
        r"\) BroadcastExchange\nInput .*", "\n".join(written_plans)
    )
    assert broadcast_exchanges
    assert not re.search(
        r"\b(lang|language|acv|\w+_score)#", "\n".join(broadcast_exchanges)
    )


def test_history_is_scanned_once_and_advancing_run_date_scans_only_boundary_days(
    spark, example, written_plans
):
    def count_scans(column):
        return len(re.findall(f"ReadSchema: .*{column}", "\n".join(written_plans)))

    job = RollingScorecardJob(spark, example)
    job.apply(job.prepare(job.inputs.samples), ChangeId("batch"))
    assert count_scans("pulled_at") == 1
    written_plans.clear()
    # None of the example samples fall near a window boundary.
    job.move_to(job.config.run_date + DAY)
    assert written_plans and count_scans("local_day") == 0


@pytest.mark.parametrize(
    "job, shuffles", [(sample_slot_compaction, 1), (sample_gap_repair, 2)]
)
def test_grouping_by_slot_adds_no_extra_shuffle(
    spark, example, written_plans, job, shuffles
):
    job(spark, example)
    assert count_shuffles_before_partitioned_write(written_plans) == shuffles
