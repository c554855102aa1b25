"""Streaming jobs that store each event exactly once, despite duplicates and late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from airtally.functions.measures import tukey_fences
from airtally.functions.nulls import not_null
from airtally.functions.periods import split_time_at_days, utc_day
from airtally.operators.dealing import repartition_and_aggregate
from airtally.operators.quantiles import viewer_quartiles
from airtally.operators.salting import salted_join
from airtally.sources.tables import ChangeId
from airtally.streaming.feed import FeedJob


class SampleDedupJob(FeedJob):
    """Deduplicate samples into a table partitioned by UTC day.

    Rows with a null channel, null timestamp or negative viewer count are written to ``quarantine``
    with a rejection reason.
    """

    _OBSERVATION = ["channel_id", "game_id", "viewers", "pulled_at"]

    def prepare(self, feed: DataFrame) -> DataFrame:
        reason = (
            when(col("channel_id").isNull(), "null_channel")
            .when(col("pulled_at").isNull(), "null_time")
            .when(col("viewers") < 0, "negative_viewers")
        )
        return feed.withColumn("reason", reason)

    def apply(self, batch_df: DataFrame, change: ChangeId) -> None:
        is_valid = col("reason").isNull()
        key = self._OBSERVATION
        day = utc_day("pulled_at")
        valid_df = batch_df.filter(is_valid).select(*key)
        deduped_df = repartition_and_aggregate(
            valid_df, key, lambda df: df.distinct(), day
        )
        self.table("samples", "pulled_day").insert_new(
            deduped_df.select(*key, day.alias("pulled_day")), key, change, gathered=True
        )
        self.table("quarantine").append(batch_df.filter(~is_valid), change)

    def result(self) -> DataFrame:
        return self.table("samples", "pulled_day").read().drop("pulled_day")


class SpikeAlertsJob(FeedJob):
    """Emit an alert for each sample in the latest period above its channel's upper Tukey fence.

    The fences are based on stored samples pulled before that period. They are computed on the
    first run and persisted, so restarts use the same thresholds.
    """

    _ALERT = ["channel_id", "pulled_at", "viewers"]

    def prepare(self, feed: DataFrame) -> DataFrame:
        self.hold_run_date()
        baseline_range, alert_range = split_time_at_days(
            [self.config.period(0).first_day]
        )
        if not self.table("fences").exists():
            _, upper_fence = tukey_fences(self.config.fence_multiplier)
            baseline_df = self.inputs.samples.filter(baseline_range.holds()).filter(
                not_null("channel_id")
            )
            self.table("fences").replace(
                viewer_quartiles(baseline_df, ["channel_id"])
                .filter(col("samples") > self.config.min_samples)
                .select("channel_id", upper_fence.alias("upper_bound"))
            )
        return feed.filter(alert_range.holds()).select(*self._ALERT)

    def apply(self, batch_df: DataFrame, change: ChangeId) -> None:
        alerts_df = (
            salted_join(batch_df, self.table("fences").read(), ["channel_id"])
            .filter(col("viewers") > col("upper_bound"))
            .distinct()
            .withColumn("pulled_day", utc_day("pulled_at"))
        )
        self.table("alerts", "pulled_day").insert_new(alerts_df, self._ALERT, change)

    def result(self) -> DataFrame:
        return self.table("alerts", "pulled_day").read().drop("pulled_day")
