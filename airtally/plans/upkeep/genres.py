"""Genre lookup maintenance: load manual edits and find unmapped titles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from airtally.config import DEFAULTS, Config
from airtally.functions.measures import sum_or_zero
from airtally.functions.nulls import not_null
from airtally.functions.text import normalize_title
from airtally.operators.fuzzy import edit_distance_join
from airtally.operators.groups import greatest_row
from airtally.operators.ranking import with_rank_stats
from airtally.plans.scoring.activity import rollup_samples
from airtally.plans.scoring.loyalty import entity_keys
from airtally.plans.scoring.variety import (
    build_genre_labels,
    build_variety_summary,
    with_channel_names,
)
from airtally.sources.genre_file import (
    parse_genre_lines,
    read_genre_file,
    write_genre_file,
)
from airtally.sources.inputs import Inputs, Source, open_inputs
from airtally.sources.scratch import materialize, materialize_with_metrics, scratch_path
from airtally.sources.tables import overwrite_table


def genre_file_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse a manually edited genre file and return each line's status and values.

    Valid lines are written to ``lookup``. Malformed or incomplete lines are written to
    ``quarantine`` with their raw text for manual correction.
    """
    output = output or scratch_path(spark, "genre-load")
    lines = parse_genre_lines(open_inputs(spark, source).genre_upload)
    overwrite_table(
        lines.filter(col("status") == "ok").select("title", "genre"), f"{output}/lookup"
    )
    invalid_lines = lines.filter(col("status").isin("malformed", "incomplete"))
    overwrite_table(
        invalid_lines.select("line_no", "raw_line", "status"), f"{output}/quarantine"
    )
    return lines.select("line_no", "status", "title", "genre")


def genre_lookup_merge(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Upsert an uploaded genre file into the lookup and write the result as CSV to ``output``.

    The last valid line for a title replaces all of its existing entries. Returns each entry of the
    merged lookup with its merge outcome and the number of recent samples it covers.
    """
    inputs = open_inputs(spark, source)
    merged = materialize(_merge_genre_lookup(inputs))
    write_genre_file(merged, output or scratch_path(spark, "genres"))
    return merged.join(_count_samples_by_title(inputs, config), "title", "left").fillna(
        0, ["samples"]
    )


def genre_upload_impact(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Preview an uploaded genre file by returning the entities whose top genre would change.

    The merged lookup is round-tripped through a genre file to match what a refresh would read.
    Each row has the entity's top genre and genre concentration before and after the merge.
    """
    inputs = open_inputs(spark, source)
    path = scratch_path(spark, "genres")
    write_genre_file(_merge_genre_lookup(inputs), path)
    rollup = materialize(
        with_channel_names(rollup_samples(inputs, config), inputs.channels)
    )
    old_summary, new_summary = (
        build_variety_summary(
            rollup, build_genre_labels(inputs.games, genres), config
        ).alias(alias)
        for alias, genres in (
            ("old", inputs.genres),
            ("new", read_genre_file(spark, path)),
        )
    )
    return (
        old_summary.join(new_summary, entity_keys(config), "full")
        .select(
            config.entity_key,
            col("old.genre_rank_1").alias("old_genre"),
            col("new.genre_rank_1").alias("new_genre"),
            col("old.variety_genre_score").alias("old_concentration"),
            col("new.variety_genre_score").alias("new_concentration"),
        )
        .filter(~col("old_genre").eqNullSafe(col("new_genre")))
    )


def unmapped_titles(
    spark: SparkSession, source: Source, config: Config = DEFAULTS
) -> DataFrame:
    """Rank aired titles with no genre by hours watched, to prioritize additions to the lookup.

    ``coverage_after`` is the share of total hours watched that will have a genre once that title
    and all higher-priority titles are mapped.
    """
    inputs = open_inputs(spark, source)
    titles, totals = materialize_with_metrics(
        rollup_samples(inputs, config)
        .join(inputs.games.filter(not_null("title")), "game_id")
        .groupBy("title")
        .agg(
            F.sum("samples").alias("samples"),
            count_distinct("channel_id").alias("channel_count"),
            sum_or_zero("viewer_sum").alias("viewer_sum"),
        ),
        viewer_sum=sum_or_zero("viewer_sum"),
    )
    unmapped = titles.join(inputs.genres.dropna(), "title", "anti")
    ranked = with_rank_stats(
        unmapped, [], "viewer_sum", True, {"viewers": "viewer_sum"}
    )
    tie_position = row_number().over(Window.partitionBy("viewer_sum").orderBy("title"))
    cumulative_viewers = (
        col("standing.viewers_before") + col("viewer_sum") * tie_position
    )
    covered_viewers = (
        totals["viewer_sum"] - col("standing.viewers_total") + cumulative_viewers
    )
    return ranked.select(
        "title",
        "samples",
        "channel_count",
        (col("viewer_sum") / config.samples_per_hour).alias("hours_watched"),
        (col("standing.rows_before") + tie_position).cast("int").alias("priority"),
        try_divide(covered_viewers, lit(totals["viewer_sum"])).alias("coverage_after"),
    )


def title_match_suggestions(
    spark: SparkSession,
    source: Source,
    config: Config = DEFAULTS,
    max_distance: int = 2,
) -> DataFrame:
    """Suggest the closest fuzzy match in the lookup for each aired title with no genre.

    Titles are compared case-insensitively on their ASCII letters and digits, and match if their
    edit distance is at most ``max_distance``.
    """
    inputs = open_inputs(spark, source)
    lookup = inputs.genres.dropna()
    unmatched = materialize(
        _count_samples_by_title(inputs, config)
        .join(lookup, "title", "anti")
        .withColumn("text", normalize_title("title"))
    )
    candidates = lookup.groupBy(normalize_title("title").alias("match")).agg(
        F.min(struct(col("title").alias("lookup_title"), "genre")).alias("entry")
    )
    matches = edit_distance_join(
        unmatched.select("text"), candidates.select("match"), max_distance
    )
    best_matches = (
        matches.join(candidates, "match")
        .groupBy("text")
        .agg(F.min(struct("distance", "entry")).alias("best"))
    )
    return unmatched.join(best_matches, "text").select(
        "title", "best.entry.*", "best.distance", "samples"
    )


def _merge_genre_lookup(inputs: Inputs) -> DataFrame:
    existing = inputs.genres.dropna().distinct()
    valid_lines = parse_genre_lines(inputs.genre_upload).filter(col("status") == "ok")
    updates = greatest_row(valid_lines, ["title"], ["line_no", "genre"])
    old_genre = col("old.genre")
    new_genre = col("new.genre")
    outcome = (
        when(count(old_genre) == 0, "inserted")
        .when(bool_or(old_genre != new_genre), "updated")
        .otherwise("unchanged")
    )
    return (
        existing.alias("old")
        .join(updates.alias("new"), "title", "full")
        .groupBy("title", coalesce(new_genre, old_genre).alias("genre"))
        .agg(outcome.alias("outcome"))
    )


def _count_samples_by_title(inputs: Inputs, config: Config) -> DataFrame:
    game_counts = (
        inputs.samples_within(config.trailing_window).groupBy("game_id").count()
    )
    with_titles = game_counts.join(inputs.games.filter(not_null("title")), "game_id")
    return with_titles.groupBy("title").agg(F.sum("count").alias("samples"))
