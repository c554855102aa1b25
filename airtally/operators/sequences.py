"""Per-key time series operators: change detection, runs, sessionization and sliding means.

A window partitioned by channel would put all rows of a busy channel into one task. These operators
split each timeline into chunks of a few hours, process the chunks independently, and pass only the
boundary rows through a second window to merge the results. The size of that second window is
bounded by the timeline's duration, regardless of its row count.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from airtally.functions.nulls import not_null
from airtally.functions.periods import (
    MICROSECOND,
    follows_within,
    interval_number,
    shift_timestamp,
)
from airtally.operators.ranking import sum_before
from airtally.sources.scratch import materialize

CHUNK_DURATION = timedelta(hours=4)

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
Measure = tuple[Callable[[Column | str], Column], Column | str]


class StepCondition(NamedTuple):
    """A predicate on a column's values in two consecutive rows, called as (previous, current)."""

    column: str
    allows: Callable[[Column, Column], Column]


def with_chunk(rows: DataFrame, time: str) -> DataFrame:
    """Add the index of the ``chunk`` containing each row's timestamp."""
    return rows.withColumn("chunk", interval_number(time, CHUNK_DURATION))


def with_overlapping_chunks(rows: DataFrame, time: str, margin: timedelta) -> DataFrame:
    """Replicate each row to every ``chunk`` within ``margin``; ``is_home`` flags its own chunk.

    Operations that look no further than ``margin`` from a row then need no cross-chunk merge.
    """
    first, last = (
        interval_number(shift_timestamp(time, offset), CHUNK_DURATION)
        for offset in (-margin, margin)
    )
    replicated = rows.withColumn("chunk", explode(sequence(first, last)))
    return replicated.withColumn(
        "is_home", col("chunk") == interval_number(time, CHUNK_DURATION)
    )


def detect_changes(
    rows: DataFrame, keys: Sequence[str], time: str, label: str
) -> DataFrame:
    """Return each key's first row and every row whose label differs from the previous row's.

    The ``previous`` struct holds the previous row's time and label, and is null for the first
    row. Timestamps must be unique within a key. Label comparison is null-safe.
    """
    current = struct(time, label)
    previous = col("previous")
    is_change = previous.isNull() | ~previous[label].eqNullSafe(col(label))
    chunk_window = _chunk_window(keys, time)
    return (
        with_chunk(rows, time)
        .withColumns(
            {
                "previous": lag(current).over(chunk_window),
                "next": lead(time).over(chunk_window),
            }
        )
        .withColumn("at_edge", previous.isNull() | col("next").isNull())
        .filter(col("at_edge") | is_change)
        .transform(_group_chunk_boundaries)
        .withColumn("previous", coalesce(previous, lag(current).over(chunk_window)))
        .filter(is_change)
        .drop("chunk", "next", "at_edge")
    )


def find_runs(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    condition: Column,
    max_gap: timedelta,
    measures: Mapping[str, Measure],
    step: StepCondition | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows matching ``condition`` (gaps and islands).

    A run ends at a non-matching row, at a gap longer than ``max_gap``, or when the ``step``
    predicate fails. The result has the keys, ``started_at``, ``ended_at`` and the measures.
    Timestamps must be unique within a key.
    """

    def continues_run(previous: Column, current: Column) -> Column:
        within_gap = follows_within(previous[time], current[time], max_gap)
        return (
            within_gap & step.allows(previous[step.column], current[step.column])
            if step
            else within_gap
        )

    chunk_window = _chunk_window(keys, time)
    member = col("member")
    is_chunk_start = col("opens_chunk")
    is_chunk_end = col("closes_chunk")
    partial_runs = (
        with_chunk(rows, time)
        .withColumn(
            "member", when(condition, struct(time, *([step.column] if step else [])))
        )
        .withColumns(
            {
                "previous": lag(member).over(chunk_window),
                "opens_chunk": lag(time).over(chunk_window).isNull(),
                "closes_chunk": lead(time).over(chunk_window).isNull(),
            }
        )
        # Keep each chunk's last row even if it is not in a run: it separates the adjacent runs.
        .filter(member.isNotNull() | is_chunk_end)
        .withColumn(
            "piece",
            count_if(~continues_run(col("previous"), member)).over(
                _cumulative_window(chunk_window)
            ),
        )
        .groupBy(*keys, "chunk", "piece")
        .agg(
            F.min(time).alias("started_at"),
            F.min(member).alias("first"),
            F.max(member).alias("last"),
            F.max(is_chunk_start).alias("opens_chunk"),
            F.max(is_chunk_start | is_chunk_end).alias("at_edge"),
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            ),
        )
    )

    merge_window = _chunk_window(keys, "started_at")
    new_run_start = when(
        ~(is_chunk_start & continues_run(col("previous"), col("first"))),
        col("started_at"),
    )
    return (
        _group_chunk_boundaries(partial_runs)
        .withColumn("previous", lag("last").over(merge_window))
        .filter(not_null("first"))
        .withColumn(
            "started_at", F.max(new_run_start).over(_cumulative_window(merge_window))
        )
        .groupBy(*keys, "chunk", "started_at")
        .agg(
            F.max(col("last")[time]).alias("ended_at"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()),
        )
        .drop("chunk")
    )


def with_session_number(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, max_gap: timedelta
) -> DataFrame:
    """Add a 1-based ``session_no`` per key; a gap longer than ``max_gap`` starts a new session.

    Intervals may overlap. All intervals for a key are processed in one task, so either include the
    chunk in the keys or merge the intervals within each chunk first.
    """
    # A duplicate sort column would trigger another sort, even if the rows are already in order.
    time_window = Window.partitionBy(*keys).orderBy(
        [start] if start == end else [start, end]
    )
    max_previous_end = F.max(end).over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "starts", ~follows_within(max_previous_end, start, max_gap)
        )
        .withColumn("session_no", count_if("starts").over(time_window).cast("int"))
        .drop("starts")
    )


def with_next_time(
    rows: DataFrame, keys: Sequence[str], time: str, counted: Column
) -> DataFrame:
    """Add the ``next_time`` and the ``running_count`` of rows matching ``counted``, per key.

    Timestamps must be unique within a key.
    """
    rows = materialize(with_chunk(rows, time))
    key_window = Window.partitionBy(*keys).orderBy("chunk")
    chunk_stats = (
        rows.groupBy(*keys, "chunk")
        .agg(F.min(time).alias("first_time"), count_if(counted).alias("count"))
        .select(
            *keys,
            "chunk",
            lead("first_time").over(key_window).alias("next_time"),
            sum_before("count", key_window).alias("running_count"),
        )
    )
    chunk_window = _chunk_window(keys, time)
    row_exprs = {
        "next_time": coalesce(lead(time).over(chunk_window), "next_time"),
        "running_count": col("running_count")
        + count_if(counted).over(_cumulative_window(chunk_window)),
    }
    return rows.join(chunk_stats, [*keys, "chunk"]).withColumns(row_exprs).drop("chunk")


def sliding_mean(
    value_col: str,
    keys: Sequence[str],
    micros_col: str,
    start: timedelta,
    end: timedelta,
) -> Column:
    """Return a window expression for the per-key mean of an integer column over ``[start, end)``.

    Both bounds are offsets from the row's time, given in microseconds by ``micros_col``. Spark
    would recompute a sliding frame for every row, so this subtracts two running totals instead,
    which takes linear time regardless of row density.
    """
    time_window = Window.partitionBy(*keys).orderBy(micros_col)
    before_start, before_end = (
        time_window.rangeBetween(Window.unboundedPreceding, offset // MICROSECOND - 1)
        for offset in (start, end)
    )
    total = F.sum(value_col).over(before_end) - coalesce(
        F.sum(value_col).over(before_start), lit(0)
    )
    return try_divide(
        total, count(value_col).over(before_end) - count(value_col).over(before_start)
    )


def _chunk_window(keys: Sequence[str], time: str) -> WindowSpec:
    return Window.partitionBy(*keys, "chunk").orderBy(time)


def _group_chunk_boundaries(rows: DataFrame) -> DataFrame:
    """Set ``chunk`` to null on boundary rows so they become adjacent in one window partition."""
    return rows.withColumn("chunk", when(~col("at_edge"), col("chunk")))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
