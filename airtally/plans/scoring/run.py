"""Orchestration of a scoring run, in which each stage is computed once."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtally.config import Config
from airtally.functions.bands import variety_band
from airtally.functions.measures import is_within_fences
from airtally.functions.nulls import not_null
from airtally.operators.groups import join_group_aggregates
from airtally.plans.scoring import activity, loyalty, variety
from airtally.sources.inputs import Inputs, Source, open_inputs
from airtally.sources.scratch import materialize

SCORECARD_COLUMNS = [
    "channel_id",
    "name",
    "lang",
    "acv",
    "pct_shooter_airtime",
    "genre_rank_1",
    "game_rank_1",
    "variety_game_score",
    "final_loyalty_score",
    "variety_cat",
    "loyalty_category",
]


class ScoringRun:
    """Pipeline stages from audience cells to the scorecard, each built lazily on first access.

    The samples are scanned once to build the cells. Stages with multiple downstream consumers are
    materialized.
    """

    def __init__(self, cells: DataFrame, inputs: Inputs, config: Config) -> None:
        self.cells = cells
        self.inputs = inputs
        self.config = config
        self.keys = loyalty.entity_keys(config)

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        source: Source,
        config: Config,
        run_dates: Sequence[date] | None = None,
    ) -> "ScoringRun":
        """Create a run from the samples for ``run_dates``, defaulting to the configured run date."""
        inputs = open_inputs(spark, source).checked("channels", "games")
        run_dates = run_dates or [config.run_date]
        samples = inputs.samples_within(activity.scoring_span(config, run_dates))
        return cls(
            materialize(activity.build_audience_cells(samples, config, run_dates)),
            inputs,
            config,
        )

    @cached_property
    def rollup(self) -> DataFrame:
        """Audience totals per channel and game over the trailing window."""
        return materialize(activity.rollup_cells(self.cells))

    @cached_property
    def eligible(self) -> DataFrame:
        """Channels eligible for scoring, with name, language and average viewers."""
        # Reuse the rollup if it is cached, but avoid materializing it just for channel totals.
        rollup = vars(self).get("rollup") or activity.rollup_cells(
            self.cells, by_game=False
        )
        totals = activity.aggregate_channel_totals(rollup)
        return activity.filter_eligible_channels(
            totals, self.inputs.channels, self.config
        )

    @cached_property
    def local_cells(self) -> DataFrame:
        """Audience cells for known games in the local window."""
        return loyalty.local_cells(self.cells, self.inputs.games)

    @cached_property
    def pooled(self) -> DataFrame:
        """Channels whose samples contribute to the scores, with their names."""
        channels = loyalty.get_pooled_channels(
            self.eligible, self.inputs.channels, self.config
        )
        return materialize(channels)

    @cached_property
    def quartiles(self) -> DataFrame:
        """Pooled channels with their entity's viewer quartiles."""
        return materialize(
            loyalty.compute_channel_quartiles(
                self.local_cells, self.pooled, self.config
            )
        )

    @cached_property
    def pooled_cells(self) -> DataFrame:
        """Local-window cells of the pooled channels, with name and quartiles."""
        return self.local_cells.join(self.quartiles, activity.CHANNEL_KEYS)

    @cached_property
    def clean_cells(self) -> DataFrame:
        """Pooled cells with outliers removed."""
        return self.pooled_cells.filter(is_within_fences(self.config.fence_multiplier))

    @cached_property
    def title_audience(self) -> DataFrame:
        """Mean viewers per entity and title, flagged ``supported`` if there are enough samples."""
        audience = loyalty.compute_mean_audience(
            self.clean_cells, [*self.keys, "title"]
        )
        return audience.withColumn(
            "supported", col("samples") > self.config.min_title_samples
        )

    @cached_property
    def supported_entities(self) -> DataFrame:
        """Supported title count and nullable score for each entity with a supported title."""
        supported_titles = self.title_audience.filter("supported")
        return materialize(
            loyalty.score_titles(supported_titles, self.keys, self.config)
        )

    @cached_property
    def scores(self) -> DataFrame:
        """Raw and final loyalty scores per entity, excluding null scores."""
        return self.supported_entities.filter(not_null("raw_score"))

    @cached_property
    def tiered_scores(self) -> DataFrame:
        """Loyalty scores with tiers assigned within each run date."""
        return loyalty.with_loyalty_category(self.scores, ["run_date"], self.config)

    @cached_property
    def scored_channels(self) -> DataFrame:
        """Scorecard channels with their loyalty scores. Does not require genres or title lists."""
        return self.eligible.join(self.tiered_scores, self.keys)

    @cached_property
    def mix(self) -> DataFrame:
        """Eligible channels with their content mix."""
        return activity.compute_eligible_content_mix(
            self.rollup, self.inputs, self.config
        )

    @cached_property
    def scorecard(self) -> DataFrame:
        """One row per run date and eligible channel whose entity has a loyalty score."""
        return self.rated(self.mix).select("run_date", *SCORECARD_COLUMNS)

    def rated(self, channels: DataFrame, tiered: bool = True) -> DataFrame:
        """Join loyalty and variety metrics to ``channels``, dropping those with no loyalty score.

        Pass ``tiered=False`` to omit the tier, the only value that depends on other entities.
        """
        inputs, config = self.inputs, self.config
        named_rollup = self.rollup.join(self.pooled, activity.CHANNEL_KEYS)
        labels = variety.build_all_labels(inputs.games, inputs.genres)
        entity_scores = (
            (self.tiered_scores if tiered else self.scores)
            .join(
                variety.build_variety_summary(named_rollup, labels, config),
                self.keys,
                "left",
            )
            .withColumn(
                "variety_cat", variety_band("variety_game_score", config.variety_edges)
            )
        )
        return join_group_aggregates(channels, entity_scores, self.keys)
