"""Score history: one scorecard per run date, and a register of every channel ever scored."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from airtally.config import DEFAULTS, Config
from airtally.plans.scoring.run import ScoringRun
from airtally.sources.inputs import Source, open_inputs
from airtally.sources.scratch import materialize, scratch_path, scratch_scope
from airtally.sources.tables import ChangeId, StoredTable

_DEFAULT_RUNS = 3
_DATES_PER_PASS = 4
_LATEST_VALUE_COLS = ("name", "final_loyalty_score", "loyalty_category")


def scorecard_backfill(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    output: str | None = None,
    run_dates: Sequence[date] | None = None,
    redo: bool = False,
    dates_per_pass: int = _DATES_PER_PASS,
) -> DataFrame:
    """Backfill the scorecard history, partitioned by run date, and return the stored table.

    Completed dates are skipped unless ``redo`` is set, so an interrupted backfill can resume.
    Windows of adjacent dates mostly overlap, so each batch of ``dates_per_pass`` dates shares one
    scan of the samples. Defaults to the last three scheduled runs.
    """
    inputs = open_inputs(spark, source)
    history = StoredTable(spark, output or scratch_path(spark, "history"), "run_date")
    requested_dates = sorted(set(run_dates or config.latest_runs(_DEFAULT_RUNS)))
    pending_dates = [
        day
        for day in requested_dates
        if redo or not history.has(ChangeId(f"run {day}"))
    ]
    for batch_dates in batched(pending_dates, dates_per_pass):
        with scratch_scope():
            run = ScoringRun.start(spark, inputs, config, batch_dates)
            history.replace_partitions(run.scorecard, batch_dates)
        for day in batch_dates:
            history.record(ChangeId(f"run {day}"))
    return history.read()


def scorecard_merge(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    output: str | None = None,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Upsert runs into a persistent register, retaining channels that are no longer scored.

    Defaults to the last three scheduled runs. Returns the stored register.
    """
    inputs = open_inputs(spark, source)
    register = StoredTable(spark, output or scratch_path(spark, "register"))
    requested_dates = sorted(set(run_dates or config.latest_runs(_DEFAULT_RUNS)))
    pending_dates = [
        day for day in requested_dates if not register.has(_change_for_run(day))
    ]
    for batch_dates in batched(pending_dates, _DATES_PER_PASS):
        with scratch_scope():
            scored = ScoringRun.start(
                spark, inputs, config, batch_dates
            ).scored_channels
            scored = materialize(
                scored.select("run_date", "channel_id", *_LATEST_VALUE_COLS)
            )
            for day in batch_dates:
                merge_run(register, scored.filter(col("run_date") == day), day)
    return register.read()


def merge_run(register: StoredTable, scorecard: DataFrame, run_date: date) -> None:
    """Upsert a run's channels into the register and mark absent channels as not current.

    Runs must be merged in date order: a run that is not newer than the last merged run is a no-op.
    """
    updates = scorecard.select(
        "channel_id",
        "name",
        lit(run_date).alias("first_run"),
        lit(run_date).alias("last_run"),
        lit(1).alias("runs_scored"),
        "final_loyalty_score",
        "loyalty_category",
        lit(None).cast("string").alias("previous_category"),
        lit(True).alias("is_current"),
    )
    register.merge(updates, _upsert_register, _change_for_run(run_date))


def _change_for_run(run_date: date) -> ChangeId:
    return ChangeId("run", run_date.toordinal())


def _upsert_register(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    is_current = col("new.last_run").isNotNull()
    merge_exprs = {
        "channel_id": col("channel_id"),
        **{
            c: coalesce(f"new.{c}", f"old.{c}")
            for c in (*_LATEST_VALUE_COLS, "last_run")
        },
        "first_run": coalesce("old.first_run", "new.first_run"),
        "runs_scored": coalesce("old.runs_scored", lit(0)) + is_current.cast("int"),
        "previous_category": when(is_current, col("old.loyalty_category")).otherwise(
            col("old.previous_category")
        ),
        "is_current": is_current,
    }
    joined = stored.alias("old").join(arrivals.alias("new"), "channel_id", "full")
    return joined.select(*(merge_exprs[name].alias(name) for name in arrivals.columns))
