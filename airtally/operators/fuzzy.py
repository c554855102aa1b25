"""An exact edit-distance join that avoids a cross join.

If a string is split into k + 1 segments, k edits leave at least one segment unchanged and shifted
by at most k characters. Candidate pairs are therefore limited to strings that share a segment at
about the same position (Li et al., "Pass-Join", 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    substring,
    when,
)


def edit_distance_join(
    texts: DataFrame, dictionary: DataFrame, max_distance: int
) -> DataFrame:
    """Join each distinct ``text`` to every dictionary ``match`` within ``max_distance`` edits.

    Returns distinct pairs with their Levenshtein ``distance``. Empty strings never match.
    """
    segment_count = max_distance + 1
    segment_numbers = sequence(lit(0), lit(max_distance))
    deltas = sequence(lit(-max_distance), lit(max_distance))

    def extract_segment(column: str, shift: Column | int) -> Column:
        start, end = (
            floor(col("length") * (col("segment_no") + step) / segment_count).cast(
                "int"
            )
            for step in (0, 1)
        )
        return when(
            start + shift >= 0, substring(column, start + shift + 1, end - start)
        )

    segment_index = (
        dictionary.filter(col("match") != "")
        .distinct()
        .select("match", length("match").alias("length"))
        .withColumn("segment_no", explode(segment_numbers))
        .withColumn("segment", extract_segment("match", 0))
    )
    probes = (
        texts.filter(col("text") != "")
        .distinct()
        .withColumn("growth", explode(deltas))
        .withColumn("shift", explode(deltas))
        # The shift costs edits before the segment; any remaining length change costs edits after.
        .filter(F.abs("shift") + F.abs(col("growth") - col("shift")) <= max_distance)
        .withColumn("length", length("text") - col("growth"))
        .withColumn("segment_no", explode(segment_numbers))
        .withColumn("segment", extract_segment("text", col("shift")))
    )
    return (
        probes.join(segment_index, ["length", "segment_no", "segment"])
        .select(
            "text",
            "match",
            levenshtein("text", "match", max_distance).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )
