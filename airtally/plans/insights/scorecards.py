"""Aggregate reports and shortlists derived from the scorecard."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from airtally.config import DEFAULTS, Config
from airtally.functions.bands import HIGH
from airtally.functions.nulls import not_null
from airtally.operators.groups import top_n_per_group
from airtally.operators.quantiles import exact_quantiles
from airtally.operators.ranking import with_rank_stats
from airtally.plans.scoring.jobs import scorecard
from airtally.plans.scoring.run import ScoringRun
from airtally.sources.inputs import Source
from airtally.sources.scratch import materialize

_DIMENSIONS = ("lang", "variety_cat", "loyalty_category")
_MEASURES = ["acv", "final_loyalty_score", "pct_shooter_airtime", "variety_game_score"]

# Values that are equal after rounding to this many decimals are ranked as ties.
_TIE_DECIMALS = 9


def scorecard_segments(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Aggregate the scorecard by language, variety band and loyalty tier, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1), so 7 is the grand total.
    """
    # Expand grouping sets manually: an exact median over cube() would put all channels in one task.
    grouping_sets = (
        struct(
            lit(grouping_id).alias("rolled_up"),
            *(
                when(lit(include), col(c)).alias(c)
                for c, include in zip(_DIMENSIONS, mask)
            ),
        )
        for grouping_id, mask in enumerate(
            product((True, False), repeat=len(_DIMENSIONS))
        )
    )
    channels = scorecard(spark, source, config).select(
        *_DIMENSIONS, "acv", "pct_shooter_airtime"
    )
    exploded = materialize(channels).withColumn(
        "segment", explode(array(*grouping_sets))
    )
    totals = exploded.groupBy("segment").agg(
        count("*").alias("channel_count"),
        F.sum("acv").alias("total_acv"),
        avg("pct_shooter_airtime").alias("mean_shooter_share"),
    )
    medians = exact_quantiles(exploded, ["segment"], "acv", {"median_acv": 0.5})
    return totals.join(medians, "segment", "left").select(
        "segment.*", "channel_count", "total_acv", "median_acv", "mean_shooter_share"
    )


def sponsor_shortlist(
    spark: SparkSession, source: Source, config: Config = DEFAULTS, length: int = 10
) -> DataFrame:
    """Return the top high-loyalty channels by ACV for each language and primary genre."""
    run = ScoringRun.start(spark, source, config)
    high_loyalty = run.rated(run.eligible).filter(col("loyalty_category") == HIGH)
    group_cols = ["lang", "genre_rank_1"]
    candidates = high_loyalty.filter(not_null("genre_rank_1", "acv"))
    return top_n_per_group(
        candidates, group_cols, [desc("acv"), "channel_id"], length
    ).select(
        *group_cols,
        "place",
        "channel_id",
        "name",
        "acv",
        "game_rank_1",
        "variety_cat",
        "final_loyalty_score",
    )


def tier_migration(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Count channel transitions between loyalty tiers and variety bands since the previous run."""
    run_dates = config.latest_runs(2)
    run = ScoringRun.start(spark, source, config, run_dates)
    old_label, new_label = (
        coalesce(F.max(when(col("run_date") == day, col("label"))), lit("Unscored"))
        for day in run_dates
    )
    old_label_total = F.sum("channel_count").over(
        Window.partitionBy("measure", "old_label")
    )
    return (
        run.rated(run.eligible)
        .withColumnsRenamed({"loyalty_category": "loyalty", "variety_cat": "variety"})
        .unpivot(["run_date", "channel_id"], ["loyalty", "variety"], "measure", "label")
        .groupBy("measure", "channel_id")
        .agg(old_label.alias("old_label"), new_label.alias("new_label"))
        .groupBy("measure", "old_label", "new_label")
        .agg(count("*").alias("channel_count"))
        .withColumn("share_of_old", col("channel_count") / old_label_total)
    )


def score_correlations(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Compute Spearman correlations between loyalty, audience size, shooter share and variety."""
    unpivoted = materialize(
        scorecard(spark, source, config)
        .filter(not_null(*_MEASURES))
        .unpivot("channel_id", _MEASURES, "measure", "value")
        .withColumn("value", F.round("value", _TIE_DECIMALS))
    )
    average_rank = col("standing.rows_before") + (col("standing.rows_equal") + 1) / 2
    ranks = (
        with_rank_stats(unpivoted, ["measure"], "value")
        .groupBy("channel_id")
        .agg(
            *(
                F.max(when(col("measure") == m, average_rank)).alias(m)
                for m in _MEASURES
            )
        )
    )

    def compute_correlation(col_a: str, col_b: str) -> Column:
        stddev_product = sqrt(var_pop(col_a) * var_pop(col_b))
        return struct(
            lit(col_a).alias("measure_a"),
            lit(col_b).alias("measure_b"),
            count("*").alias("channel_count"),
            try_divide(covar_pop(col_a, col_b), stddev_product).alias(
                "rank_correlation"
            ),
        )

    correlations = array(
        *(compute_correlation(*pair) for pair in combinations(_MEASURES, 2))
    )
    return ranks.agg(correlations.alias("pairs")).select(inline("pairs"))
