"""Backtesting of historical loyalty tiers against subsequent audience retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from airtally.config import DEFAULTS, Config
from airtally.functions.measures import sum_or_zero
from airtally.functions.nulls import not_null
from airtally.operators.quantiles import exact_quantiles
from airtally.plans.insights.broadcasts import game_switch_retention
from airtally.plans.scoring.run import ScoringRun
from airtally.sources.inputs import Source
from airtally.sources.scratch import materialize

_QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def loyalty_backtest(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    scored_on: date | None = None,
) -> DataFrame:
    """Evaluate how well a past run's loyalty tiers predicted retention at later game switches.

    For each channel, ``hold`` is the median retention over switches after that run's last local
    day, and ``swing`` is the median of ``abs(retention - 1)``. Each tier reports the median
    ``hold`` and the quartiles of ``swing``, which should be smallest for the High tier.
    ``scored_on`` defaults to two scheduled runs back.
    """
    past_config = config.on(scored_on or config.latest_runs(3)[0])
    run = ScoringRun.start(spark, source, past_config)
    tiers = materialize(run.scored_channels.select("channel_id", "loyalty_category"))
    switches = materialize(
        game_switch_retention(
            spark, run.inputs, config, since=past_config.local_window.end
        )
        .filter(not_null("retention"))
        .selectExpr("channel_id", "retention AS hold", "abs(retention - 1) AS swing")
    )
    measures = switches.unpivot("channel_id", ["hold", "swing"], "measure", "value")
    medians = exact_quantiles(
        measures, ["channel_id", "measure"], "value", {"own": 0.5}, switches=count("*")
    )
    tested = materialize(medians.join(tiers, "channel_id"))
    quartiles = exact_quantiles(
        tested, ["loyalty_category", "measure"], "own", _QUARTILES
    )
    is_hold = col("measure") == "hold"
    tier_stats = quartiles.groupBy("loyalty_category").agg(
        F.max(when(is_hold, col("median"))).alias("median_hold"),
        *(
            F.max(when(~is_hold, col(name))).alias(f"swing_{name}")
            for name in _QUARTILES
        ),
    )
    return (
        tiers.join(
            tested.filter(is_hold).select("channel_id", "switches"),
            "channel_id",
            "left",
        )
        .groupBy("loyalty_category")
        .agg(
            count("*").alias("channel_count"),
            count("switches").alias("tested_channels"),
            sum_or_zero("switches").alias("switches"),
        )
        .join(tier_stats, "loyalty_category", "left")
    )
