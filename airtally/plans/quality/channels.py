"""Reports on channels that are excluded from the scorecard or have name collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from airtally.config import DEFAULTS, Config
from airtally.functions.nulls import not_null
from airtally.functions.text import normalize_name
from airtally.operators.groups import with_group_totals
from airtally.plans.scoring.activity import aggregate_channel_totals
from airtally.plans.scoring.jobs import channel_acv
from airtally.plans.scoring.run import ScoringRun
from airtally.sources.inputs import Source, open_inputs
from airtally.sources.scratch import materialize


def unscored_channel_reasons(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Return ``scored`` or the first exclusion reason per registered or recently live channel."""
    run = ScoringRun.start(spark, source, config)
    registered = run.inputs.channels.withColumn("registered", lit(True))
    live_channels = (
        aggregate_channel_totals(run.rollup).select("channel_id", "samples").dropna()
    )
    reason = (
        when(col("registered").isNull(), "not_registered")
        .when(col("name").isNull(), "no_name")
        .when(col("language").isNull(), "no_language")
        .when(col("samples") == 0, "not_live")
        .when(col("samples") <= config.min_samples, "low_airtime")
        .when(col("title_count") < 2, "too_few_titles")
        .when(col("raw_score").isNull(), "undefined_score")
        .otherwise("scored")
    )
    return (
        registered.join(live_channels, "channel_id", "full")
        .join(run.supported_entities, config.entity_key, "left")
        .fillna(0, ["samples", "title_count"])
        .select("channel_id", "samples", reason.alias("reason"))
    )


def shared_channel_names(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Find channels with duplicate names, ignoring case and leading or trailing spaces.

    Exact duplicates are scored together, and ``pooled_share`` is each channel's fraction of their
    recent samples. Near-duplicates are scored separately, but may be one channel registered twice.
    """
    inputs = open_inputs(spark, source)
    named_channels = inputs.channels.filter(not_null("name")).withColumn(
        "name_key", normalize_name("name")
    )
    key_counts = named_channels.groupBy("name_key").agg(
        count("*").alias("similar_names")
    )
    duplicates = materialize(
        named_channels.join(
            materialize(key_counts.filter(col("similar_names") > 1)), "name_key"
        )
        .join(channel_acv(spark, inputs, config), "channel_id", "left")
        .fillna(0, ["samples"])
        .drop("language", "acv")
    )
    return with_group_totals(
        duplicates, ["name"], same_names=count("*"), pooled_samples=F.sum("samples")
    ).select(
        "channel_id",
        "name",
        "name_key",
        "similar_names",
        "same_names",
        "samples",
        try_divide("samples", "pooled_samples").alias("pooled_share"),
    )
