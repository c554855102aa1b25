"""Hourly, weekly and per-broadcast aggregations that accept arbitrarily late samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, lit, sequence

from airtally.functions.measures import (
    audience_totals,
    average_viewers,
    merge_audience_totals,
)
from airtally.functions.nulls import not_null
from airtally.functions.periods import (
    HOUR,
    interval_number,
    interval_start,
    utc_day,
    utc_midnight,
)
from airtally.operators.sequences import with_session_number
from airtally.plans.insights.broadcasts import time_span
from airtally.sources.scratch import materialize
from airtally.sources.tables import ChangeId
from airtally.streaming.feed import FeedJob


class HourlyGameAudienceJob(FeedJob):
    """Maintain hours watched and the exact distinct count of live channels per game and hour.

    Distinct counts are not additive across batches, so a second table tracks counted channels.
    """

    _HOUR = ["day", "game_id", "hour_start"]
    _SIGHTING = [*_HOUR, "channel_id"]

    def apply(self, batch: DataFrame, change_id: ChangeId) -> None:
        hourly_totals = self.table("hours", "day")
        seen_keys = self.table("counted", "day")
        channel_totals = materialize(
            batch.filter(not_null("game_id", "pulled_at"))
            .withColumn("hour_start", interval_start("pulled_at", HOUR))
            .withColumn("day", utc_day("hour_start"))
            .groupBy(*self._SIGHTING)
            .agg(*audience_totals())
        )
        new_keys = seen_keys.unseen(
            channel_totals.select(*self._SIGHTING).dropna(), self._SIGHTING
        )
        count_increments = new_keys.withColumn("channel_count", lit(1))
        updates = channel_totals.unionByName(count_increments, allowMissingColumns=True)
        # Write totals first: if the batch is replayed between the writes, its keys are still new.
        hourly_totals.accumulate(updates, self._totalled, change_id)
        seen_keys.append(new_keys, change_id)

    def result(self) -> DataFrame:
        return (
            self.table("hours", "day")
            .read()
            .select(
                "game_id",
                "hour_start",
                "samples",
                "channel_count",
                "hours_watched",
                col("peak_viewers").alias("top_viewers"),
            )
        )

    def _totalled(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self._HOUR)
            .agg(
                *merge_audience_totals(), F.sum("channel_count").alias("channel_count")
            )
            .fillna(0, ["channel_count"])
            .withColumn(
                "hours_watched", col("viewer_sum") / self.config.samples_per_hour
            )
        )


class SlidingChannelAcvJob(FeedJob):
    """Maintain each channel's average viewers over seven-day windows starting every UTC midnight.

    Only daily totals are stored, so a sample updates one row. Windows are aggregated on read.
    """

    _PERIOD_DAYS = 7

    def apply(self, batch: DataFrame, change_id: ChangeId) -> None:
        daily_totals = (
            batch.filter(not_null("channel_id", "pulled_at"))
            .groupBy(utc_day("pulled_at").alias("day"), "channel_id")
            .agg(*audience_totals())
        )
        self.table("days", "day").accumulate(daily_totals, self._totalled, change_id)

    def result(self) -> DataFrame:
        window_starts = sequence(date_sub("day", self._PERIOD_DAYS - 1), "day")
        windowed = (
            self.table("days", "day").read().withColumn("day", explode(window_starts))
        )
        return self._totalled(windowed).select(
            "channel_id",
            utc_midnight("day").alias("period_start"),
            "samples",
            average_viewers().alias("acv"),
            "peak_viewers",
        )

    @staticmethod
    def _totalled(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "channel_id").agg(*merge_audience_totals())


class BroadcastSessionsJob(FeedJob):
    """Sessionize the feed into broadcasts. A late sample that closes a gap merges two sessions.

    Each batch only appends partial sessions built from its own samples, regardless of their age.
    Adjacent ones are merged on read, and permanently when their day's partition is compacted.
    """

    def apply(self, batch: DataFrame, change_id: ChangeId) -> None:
        table = self.table("stretches", "end_day")
        gap = self.config.broadcast_gap
        # An interval of length `gap` cannot contain a session break, so it is one partial session.
        partial_sessions = (
            batch.filter(not_null("channel_id", "pulled_at"))
            .groupBy("channel_id", interval_number("pulled_at", gap))
            .agg(*time_span("pulled_at", "pulled_at"), *audience_totals())
        )
        table.append(self._joined(partial_sessions), change_id)
        table.compact(self._joined)

    def result(self) -> DataFrame:
        return (
            self._joined(self.table("stretches", "end_day").read())
            .withColumn("acv", average_viewers())
            .select(
                "channel_id", "started_at", "ended_at", "samples", "acv", "peak_viewers"
            )
        )

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        gap = self.config.broadcast_gap
        return (
            with_session_number(
                partial_sessions, ["channel_id"], "started_at", "ended_at", gap
            )
            .groupBy("channel_id", "session_no")
            .agg(*time_span(), *merge_audience_totals())
            .withColumn("end_day", utc_day("ended_at"))
            .drop("session_no")
        )
