"""Streaming scorecard with a run date that advances daily."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airtally.functions.periods import DAY
from airtally.plans.scoring.activity import (
    build_daily_cells,
    update_cells_incrementally,
    roll_up_daily_cells,
)
from airtally.sources.scratch import scratch_scope
from airtally.sources.tables import ChangeId, StoredTable
from airtally.streaming.feed import BATCH
from airtally.streaming.scores import ScorecardJob
from airtally.streaming.upserts import channel_bucket

_RUN_DATE_CHANGE_NAME = "run date"


class RollingScorecardJob(ScorecardJob):
    """Maintain a live scorecard for the current run date and a final snapshot for each earlier one.

    Each micro-batch is also stored as daily audience aggregates (cells). Advancing the run date
    adds the days entering the windows to the stored cells, subtracts the days leaving them and
    rescores all channels without reading raw samples. The first batch, which backfills the history,
    is read once and then scored from its daily cells.
    """

    def prepare(self, feed: DataFrame) -> DataFrame:
        self.move_to(self.config.run_date)
        return feed

    def apply(self, batch_df: DataFrame, change: ChangeId) -> None:
        # Complete any failed rollover so the batch is not merged into cells for an earlier date.
        self._move_to(self.config.run_date)
        self._days.append(build_daily_cells(batch_df, self.config), change)
        if self.table("scorecard").exists():
            super().apply(batch_df, change)
        else:
            self.cells.replace(self._cells_in_windows(), change)
            self._score_all(change)

    def result(self) -> DataFrame:
        current_df = self._dated_scorecard()
        history = self.table("closed", "run_date")
        if not history.exists():
            return current_df
        return (
            history.read()
            .filter(col("run_date") < self._scored_date())
            .unionByName(current_df)
        )

    def follow(
        self,
        feed: DataFrame,
        interval: str,
        today: Callable[[], date] = date.today,
        poll_seconds: float = 60,
    ) -> None:
        """Run until stopped, advancing the run date daily even if no samples arrive."""
        query = self.start(feed, interval)
        try:
            while not query.awaitTermination(poll_seconds):
                self.move_to(today())
        finally:
            query.stop()

    def move_to(self, run_date: date) -> None:
        """Snapshot the current scorecard and roll over to ``run_date``. The date never moves back.

        The new date is committed first and its scorecard last, so an interrupted rollover is
        retried.
        """
        with self.writing, scratch_scope():
            self._move_to(run_date)

    def _move_to(self, run_date: date) -> None:
        last_ordinal = self._days.last_applied(_RUN_DATE_CHANGE_NAME) or 0
        rollover = ChangeId(
            _RUN_DATE_CHANGE_NAME, max(run_date.toordinal(), last_ordinal)
        )
        if rollover.number > last_ordinal:
            self._days.record(rollover)
        self.config = self.config.on(date.fromordinal(rollover.number))
        scorecard = self.table("scorecard")
        if scorecard.has(rollover):
            return
        if not self._days.exists():
            self.cells.record(rollover)
            scorecard.record(rollover)
            return
        if scorecard.exists():
            history = self.table("closed", "run_date")
            history.replace_partitions(self._dated_scorecard(), [self._scored_date()])
        self.cells.replace(self._moved_cells(), rollover)
        self.cells.record(ChangeId(BATCH, self._days.last_applied(BATCH)))
        self._score_all(rollover)

    def _score_all(self, change: ChangeId) -> None:
        self.table("scorecard").replace(
            self.tiered(self.scored(self.cells.read())), change
        )

    @property
    def _days(self) -> StoredTable:
        return self.table("days", "pulled_day")

    def _days_reached(self, run_date: date) -> set[date]:
        # The local-time window may overlap the UTC day after the run date.
        return {
            run_date - offset * DAY
            for offset in range(-1, self.config.lookback_days + 1)
        }

    def _days_covered(self, run_date: date) -> set[date]:
        """Return the UTC days fully contained in both windows, regardless of time zone."""
        return {
            run_date - offset * DAY
            for offset in range(1, self.config.lookback_days - 1)
        }

    def _cells_in_windows(self) -> DataFrame:
        daily_cells_df = self._days.read(self._days_reached(self.config.run_date))
        return roll_up_daily_cells(daily_cells_df, self.config).select(
            "*", channel_bucket()
        )

    def _moved_cells(self) -> DataFrame:
        """Compute the run date's cells incrementally from stored cells and window boundary days.

        Falls back to a full recompute if an interruption left the stored cells a batch behind, if
        they have no recorded run date, or if changed days outnumber unchanged days.
        """
        last_ordinal = self.cells.last_applied(_RUN_DATE_CHANGE_NAME)
        if last_ordinal is None or self.cells.last_applied(
            BATCH
        ) != self._days.last_applied(BATCH):
            return self._cells_in_windows()
        old_date = date.fromordinal(last_ordinal)
        new_date = self.config.run_date
        unchanged_days = self._days_covered(old_date) & self._days_covered(new_date)
        changed_days = (
            self._days_reached(old_date) | self._days_reached(new_date)
        ) - unchanged_days
        if len(changed_days) > len(unchanged_days):
            return self._cells_in_windows()
        updated_df = update_cells_incrementally(
            self.cells.read(), self._days.read(changed_days), old_date, self.config
        )
        return updated_df.select("*", channel_bucket())

    def _scored_date(self) -> date:
        return date.fromordinal(
            self.table("scorecard").last_applied(_RUN_DATE_CHANGE_NAME)
        )

    def _dated_scorecard(self) -> DataFrame:
        scorecard_df = self.table("scorecard").read()
        return scorecard_df.select(lit(self._scored_date()).alias("run_date"), "*")
