"""Incremental scoring jobs. Each batch updates stored aggregates without rereading samples."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, trunc

from airtally.functions.measures import gini_simpson_index, sum_or_zero, whole_hours
from airtally.functions.nulls import not_null
from airtally.functions.periods import utc_day
from airtally.operators.groups import join_group_aggregates, hint_shuffle_join
from airtally.plans.scoring.activity import build_audience_cells, merge_cells
from airtally.plans.scoring.loyalty import with_loyalty_category
from airtally.plans.scoring.run import SCORECARD_COLUMNS, ScoringRun
from airtally.sources.scratch import materialize
from airtally.sources.tables import ChangeId, StoredTable
from airtally.streaming.feed import FeedJob
from airtally.streaming.upserts import BUCKET, KeyedTable, channel_bucket


class _ShuffleJoinScoringRun(ScoringRun):
    """A scoring run that uses shuffle joins instead of broadcasting its per-channel results."""

    @cached_property
    def scores(self) -> DataFrame:
        return hint_shuffle_join(super().scores)

    @cached_property
    def mix(self) -> DataFrame:
        return hint_shuffle_join(super().mix)


class ScorecardJob(FeedJob):
    """Maintain the scorecard for the configured run date over all samples received so far.

    Each batch is appended to the stored audience cells, and the affected entities are rescored
    from their cells. A new score can shift the tier boundaries, so tiers are then recomputed for
    all rows. Because this runs on every batch, channels may be broadcast only to avoid shuffling
    the much larger cells table. The full channels table and the scores are never broadcast.
    """

    def prepare(self, feed: DataFrame) -> DataFrame:
        self.hold_run_date()
        return feed

    def apply(self, batch: DataFrame, change_id: ChangeId) -> None:
        cells = self.cells
        scorecard = self.table("scorecard")
        config = self.config
        new_cells = materialize(build_audience_cells(batch, config, [config.run_date]))
        cells.append(new_cells.select("*", channel_bucket()), change_id)
        cells.compact(merge_cells)

        affected = self._channels_pooled_with(new_cells)
        buckets = cells.partitions_of(affected.select(channel_bucket()))
        if scorecard.exists() and not buckets:
            return
        scores = self.scored(
            materialize(cells.read(buckets).join(affected, "channel_id", "semi"))
        )
        if scorecard.exists():
            unchanged = scorecard.read().join(affected, "channel_id", "anti")
            scores = scores.union(unchanged.select(*scores.columns))
        scorecard.replace(self.tiered(scores), change_id)

    def result(self) -> DataFrame:
        return self.table("scorecard").read()

    @property
    def cells(self) -> StoredTable:
        """The audience cells in the run date's windows, partitioned by channel bucket."""
        return self.table("cells", BUCKET, ["channel_id"])

    def scored(self, cells: DataFrame) -> DataFrame:
        """Compute scorecard rows without tiers. Requires all cells of each entity being scored."""
        inputs = self.inputs.replacing(channels=hint_shuffle_join(self.inputs.channels))
        run = _ShuffleJoinScoringRun(cells.drop(BUCKET), inputs, self.config)
        untiered_columns = [
            name for name in SCORECARD_COLUMNS if name != "loyalty_category"
        ]
        return run.rated(run.mix, tiered=False).select(*untiered_columns)

    def tiered(self, scores: DataFrame) -> DataFrame:
        """Build the scorecard by assigning loyalty tiers to the ``scored`` rows of all entities."""
        scores = hint_shuffle_join(materialize(scores))
        entity_key = self.config.entity_key
        score_col = "final_loyalty_score"
        tiers = with_loyalty_category(
            scores.select(entity_key, score_col).distinct(), [], self.config
        )
        return scores.join(tiers.drop(score_col), entity_key).select(*SCORECARD_COLUMNS)

    def _channels_pooled_with(self, cells: DataFrame) -> DataFrame:
        channels = hint_shuffle_join(self.inputs.channels)
        entity_key = self.config.entity_key
        active = channels.join(
            cells.select("channel_id").distinct(), "channel_id", "semi"
        )
        affected = join_group_aggregates(
            channels, active.select(entity_key).distinct(), [entity_key], "semi"
        )
        return materialize(affected.select("channel_id"))


class GameVarietyJob(FeedJob):
    """Maintain each channel's game variety score and most watched game per UTC month."""

    _MONTH = ["month_start", "channel_id"]
    _GAME_MONTH = [*_MONTH, "game_id"]

    def apply(self, batch: DataFrame, change_id: ChangeId) -> None:
        totals = self.table("totals", "month_start", ["channel_id"])
        samples = (
            batch.filter(not_null("channel_id", "pulled_at"))
            .withColumn("month_start", trunc(utc_day("pulled_at"), "month"))
            .withColumnRenamed("viewers", "viewer_sum")
        )
        titled_games = self.inputs.games.filter(not_null("title"))
        batch_totals = materialize(
            self._totalled(samples).join(titled_games, "game_id", "semi")
        )
        totals.append(batch_totals, change_id)
        totals.compact(self._totalled)

        affected = totals.read(totals.partitions_of(batch_totals)).join(
            batch_totals, self._MONTH, "semi"
        )
        monthly_scores = (
            self._totalled(affected)
            .withColumn(
                "hours", whole_hours("viewer_sum", self.config.samples_per_hour)
            )
            .groupBy("channel_id", "month_start")
            .agg(
                count("*").alias("game_count"),
                F.sum("hours").alias("hours_watched"),
                gini_simpson_index("hours").alias("variety_game_score"),
                min_by("game_id", struct(-col("hours"), "game_id")).alias(
                    "top_game_id"
                ),
            )
        )
        self._scores.upsert(monthly_scores, change_id)

    def result(self) -> DataFrame:
        return self._scores.read()

    @property
    def _scores(self) -> KeyedTable:
        return KeyedTable(self.table("scores", "month_start"), self._MONTH)

    def _totalled(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._GAME_MONTH).agg(
            sum_or_zero("viewer_sum").alias("viewer_sum")
        )
