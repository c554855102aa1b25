"""Streaming jobs that maintain one current row per channel, upserted after each micro-batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airtally.functions.measures import (
    audience_totals,
    average_viewers,
    merge_audience_totals,
)
from airtally.functions.nulls import not_null
from airtally.operators.extremes import prune_intermediate_rows
from airtally.operators.groups import greatest_row
from airtally.plans.scoring.activity import with_game_flags
from airtally.sources.scratch import materialize
from airtally.sources.tables import ChangeId
from airtally.streaming.feed import FeedJob
from airtally.streaming.upserts import BUCKET, KeyedTable, channel_bucket


class ContentMixJob(FeedJob):
    """Track each channel's running airtime, average viewers, and shooter and non-gaming shares."""

    _LISTS = ("shooter", "nongaming")

    def apply(self, batch_df: DataFrame, change: ChangeId) -> None:
        samples_df = batch_df.filter(not_null("channel_id"))
        game_totals_df = samples_df.groupBy("channel_id", "game_id").agg(
            *audience_totals()
        )
        list_counts = {
            f"{name}_samples": col("samples") * col(f"is_{name}").cast("int")
            for name in self._LISTS
        }
        flagged_df = with_game_flags(
            game_totals_df, self.inputs.games, self.inputs.title_lists
        )
        totals_df = self._totalled(flagged_df.withColumns(list_counts))
        if self._channels.table.exists():
            delta_df = materialize(totals_df)
            totals_df = self._totalled(
                delta_df.union(
                    self._channels.lookup(delta_df).select(*delta_df.columns)
                )
            )
        self._channels.upsert(totals_df.withColumns(self._mix()), change)

    def result(self) -> DataFrame:
        return self._channels.read().select("channel_id", *self._mix())

    @property
    def _channels(self) -> KeyedTable:
        return KeyedTable(
            self.table("channels", BUCKET, ["channel_id"]), ["channel_id"]
        )

    def _totalled(self, rows: DataFrame) -> DataFrame:
        list_sums = (
            F.sum(f"{name}_samples").alias(f"{name}_samples") for name in self._LISTS
        )
        return rows.groupBy("channel_id").agg(
            *merge_audience_totals(), *list_sums, channel_bucket()
        )

    def _mix(self) -> dict[str, Column]:
        samples, config = col("samples"), self.config
        return {
            "airtime": samples / config.samples_per_hour,
            "acv": average_viewers(),
            **{
                f"pct_{name}_airtime": col(f"{name}_samples") / samples
                for name in self._LISTS
            },
            f"over_{config.min_airtime_hours}_hours": samples > config.min_samples,
        }


class LiveStatusJob(FeedJob):
    """Track each channel's latest game and viewer count by event time, not arrival order."""

    output_mode = "update"

    def prepare(self, feed: DataFrame) -> DataFrame:
        samples_df = feed.filter(not_null("channel_id", "pulled_at"))
        return greatest_row(
            prune_intermediate_rows(samples_df, "channel_id", "pulled_at"),
            ["channel_id"],
            ["pulled_at", "loaded_at", "viewers", "game_id"],
            F.min("pulled_at").alias("first_seen"),
        )

    def apply(self, batch_df: DataFrame, change: ChangeId) -> None:
        # Evaluating the batch updates Spark's state store, so materialize it once, even on replay.
        updates_df = (
            materialize(batch_df)
            .withColumnRenamed("pulled_at", "last_seen")
            .join(self.inputs.channels, "channel_id", "left")
            .join(self.inputs.games, "game_id", "left")
            .select(
                "channel_id",
                "name",
                "first_seen",
                "last_seen",
                "game_id",
                "title",
                "viewers",
            )
        )
        self._channels.upsert(updates_df, change)

    def result(self) -> DataFrame:
        return self._channels.read()

    @property
    def _channels(self) -> KeyedTable:
        return KeyedTable(self.table("channels"), ["channel_id"])
