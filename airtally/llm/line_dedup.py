"""Fuzzy line deduplication by edit distance, using Pass-Join (Li, Deng, Wang and Feng, 2011).

If a line is split into ``max_edits + 1`` segments, the edits leave at least one unchanged. Each
line is therefore indexed in one bucket per segment, keyed by line length, segment number and
segment text. It also uses its substrings to probe the buckets of lines of equal or slightly shorter
length. Only lines that share a bucket are compared. The ``resident`` column is true for index
entries and false for probes.

A common segment can produce a skewed bucket. Its lines are first compared with its earliest line,
which resolves a cluster of near-duplicates in one pass, and it is then split on the lines'
remaining text. Buckets that are still oversized are compared in tiles, so no task holds a whole
bucket.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    floor,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from airtally.llm.corpus import Corpus, join_with_bitmap_filter
from airtally.llm.edit_distance import MAX_EDITS, within_edit_distance
from airtally.llm.expressions import indexes, with_columns_no_inline
from airtally.llm.staging import stage, staged
from airtally.operators.groups import join_group_aggregates

_MAX_BUCKET_SPLITS = 4


def remove_similar_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    tile_lines: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every line that is at most ``max_edits`` edits from an earlier line of the input.

    Lines are split on line feeds and ordered by id (nulls last), text and position, so exactly one
    of a group of duplicate rows keeps its lines. Lines shorter than ``min_chars`` code points can
    be similar by chance, so they are removed only if identical to an earlier line, and never if
    blank (only ASCII whitespace). ``tile_lines`` is the bucket size compared by one task and does
    not affect the result.

    Returns every row with its remaining lines as text, ``n_lines`` (the number of lines compared)
    and ``removed_lines`` (zero-based line numbers). Null and empty texts are unchanged. Other
    columns pass through unless they share a name with an output column. Empty input returns an
    empty result.
    """
    if not 0 <= max_edits <= min(MAX_EDITS, min_chars - 1):
        raise ValueError(
            f"max_edits must be from 0 to {MAX_EDITS} and less than min_chars"
        )
    corpus = Corpus.of(docs, id=id_col, text=text_col).numbered()
    originals = _find_original_lines(corpus.rows, max_edits, min_chars, tile_lines)

    lines = col("lines")
    df = corpus.rows.join(originals, "row", "left")
    df = with_columns_no_inline(df, lines=split("text", "\n"))
    eligible_indexes = F.filter(
        indexes(lines), lambda i: _is_eligible_line(lines[i], min_chars)
    )
    df = with_columns_no_inline(df, compared=coalesce(eligible_indexes, array()))
    removed_indexes = array_except("compared", coalesce("originals", array()))
    remaining_lines = transform(
        array_except(indexes(lines), removed_indexes), lambda i: lines[i]
    )
    return corpus.result(
        df,
        {
            text_col: array_join(remaining_lines, "\n"),
            "n_lines": size("compared").cast("long"),
            "removed_lines": removed_indexes,
        },
    )


def _is_eligible_line(line: Column, min_chars: int) -> Column:
    return (length(line) >= min_chars) | line.rlike(r"\S")


@staged
def _find_original_lines(
    rows: DataFrame, max_edits: int, min_chars: int, tile_lines: int
) -> DataFrame:
    """Return, per row, the indexes of eligible lines with no earlier exact or near-duplicate."""
    lines = stage(
        rows.select("row", posexplode(split("text", "\n")).alias("number", "line"))
        .filter(_is_eligible_line(col("line"), min_chars))
        .groupBy("line")
        .agg(F.min(struct("row", "number")).alias("place"))
        .withColumns(
            {"length": length("line"), "line_id": monotonically_increasing_id()}
        )
    )
    long_lines = lines.filter(col("length") >= min_chars)
    entries = _split_oversized_buckets(
        _find_candidate_lines(long_lines, max_edits), max_edits, tile_lines
    )
    return (
        lines.join(
            _find_near_duplicate_ids(entries, max_edits, tile_lines),
            "line_id",
            "left_anti",
        )
        .groupBy(col("place.row").alias("row"))
        .agg(collect_list("place.number").alias("originals"))
    )


def _find_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the bucket entries of lines that share a bucket with another line.

    The index is probed with ids only, and text is joined back just for the candidates.
    """
    probes = _bucket_by_length(lines, max_edits)
    index = (
        probes.filter("resident").groupBy("bucket").agg(F.min("line_id").alias("owner"))
    )
    shared_buckets = (
        join_group_aggregates(probes.select("bucket", "line_id"), index, ["bucket"])
        .filter(col("line_id") != col("owner"))
        .select("bucket", explode(array("line_id", "owner")).alias("line_id"))
        .groupBy("line_id")
        .agg(collect_set("bucket").alias("shared"))
    )
    entries = _bucket_by_length(
        join_with_bitmap_filter(lines, stage(shared_buckets), "line_id"), max_edits
    )
    return entries.filter(array_contains("shared", col("bucket"))).drop("shared")


def _bucket_by_length(lines: DataFrame, max_edits: int) -> DataFrame:
    """Bucket lines by length, then by segment. Each probes lengths up to ``max_edits`` shorter."""
    base_length = col("length") - col("surplus")
    entries = lines.withColumn(
        "surplus", explode(lit(list(range(max_edits + 1))))
    ).withColumns(
        {
            "bucket": base_length,
            "base": base_length,
            "rest": col("line"),
            "resident": col("surplus") == 0,
            "settled": lit(False),
        }
    )
    return _bucket_by_segment(entries.filter(col("base") > max_edits), max_edits)


def _bucket_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to sub-buckets keyed by the segments of its remaining text (``rest``).

    ``rest`` has ``base`` characters for an index entry and ``base + surplus`` for a probe. At
    least one unchanged segment has no more edits than segments before it, and likewise after it,
    so only a few shifts need to be checked.
    """
    num_segments = max_edits + 1
    segment = col("segment")
    shift = col("shift")
    segment_shifts = [
        struct(lit(segment_index).alias("segment"), lit(offset).alias("shift"))
        for segment_index in range(num_segments)
        for offset in range(-segment_index, segment_index + 1)
    ]
    start, end = (
        floor(col("base") * bound / num_segments).cast("int") + shift
        for bound in (segment, segment + 1)
    )
    segment_text = substring("rest", start + 1, end - start)
    return (
        entries.select("*", inline(array(*segment_shifts)))
        .filter(F.abs(col("surplus") - shift) <= max_edits - segment)
        .withColumns(
            {
                "bucket": xxhash64("bucket", segment, segment_text),
                "base": col("base") - (end - start),
                "rest": concat(left("rest", start), substr("rest", end + 1)),
                "resident": col("resident") & (shift == 0),
            }
        )
        .drop("segment", "shift")
    )


def _split_oversized_buckets(
    entries: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Split oversized buckets and return the entries with their bucket's statistics.

    ``residents`` counts the bucket's index entries and ``visitors`` counts its probes.
    """
    is_oversized = (col("residents") > tile_lines) & (col("shortest") > max_edits)
    matches_earliest = _is_near_duplicate(col("earliest"), max_edits)
    levels = []
    for depth in range(_MAX_BUCKET_SPLITS + 1):
        entries = stage(entries)
        bucket_stats = stage(_summarize_buckets(entries))
        with_stats = entries.join(bucket_stats, "bucket")
        if depth == _MAX_BUCKET_SPLITS or bucket_stats.filter(is_oversized).isEmpty():
            levels.append(with_stats)
            break
        levels.append(with_stats.filter(~is_oversized))
        flagged = with_stats.filter(is_oversized).withColumn(
            "settled", col("settled") | matches_earliest
        )
        entries = _bucket_by_segment(flagged.select(*entries.columns), max_edits)
    return stage(reduce(DataFrame.unionByName, levels).drop("rest", "earliest"))


def _summarize_buckets(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("bucket")
        .agg(
            count_if("resident").alias("residents"),
            count_if(~col("resident")).alias("visitors"),
            F.min("base").alias("shortest"),
            F.min(struct("place", "line")).alias("earliest"),
        )
        .filter("residents > 0 AND residents + visitors > 1")
    )


def _find_near_duplicate_ids(
    entries: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Return the ids of lines that are near-duplicates of an earlier line.

    The semi-join stops at the first match and avoids materializing pairs.
    """
    is_indexed = col("resident")
    index_tiles, probe_tiles = (
        ceil(col(count_col) / tile_lines) for count_col in ("residents", "visitors")
    )
    id_hash = xxhash64("line_id")
    tile_id = when(is_indexed, pmod(id_hash, index_tiles)).otherwise(
        index_tiles + pmod(id_hash, probe_tiles)
    )
    reference_lines = entries.select(
        col("bucket").alias("witness_bucket"),
        tile_id.alias("witness_tile"),
        struct("place", "line").alias("witness"),
    )
    # Index entries occupy a bucket's first tiles. Probes need not be compared with each other.
    target_tiles = sequence(
        lit(0), when(is_indexed, index_tiles + probe_tiles).otherwise(index_tiles) - 1
    )
    candidates = entries.filter(~col("settled")).select(
        "bucket", "line_id", "place", "line", explode(target_tiles).alias("tile")
    )
    same_tile = expr("bucket = witness_bucket AND tile = witness_tile")
    duplicates = candidates.join(
        reference_lines,
        same_tile & _is_near_duplicate(col("witness"), max_edits),
        "semi",
    )
    return (
        duplicates.select("line_id")
        .union(entries.filter("settled").select("line_id"))
        .distinct()
    )


def _is_near_duplicate(other: Column, max_edits: int) -> Column:
    is_similar = within_edit_distance(col("line"), other["line"], max_edits)
    return when(other["place"] < col("place"), is_similar).otherwise(False)
