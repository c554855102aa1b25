"""Exact ranks and running totals over groups too large to sort in one task.

An ordered window sends a whole group to one task. To avoid this, values are first bucketed into
narrow bands. Only the band totals are sorted per group; each band is then sorted independently and
offset by the total of the preceding bands.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    count,
    desc,
    floor,
    from_json,
    get,
    lit,
    log1p,
    percentile_approx,
    signum,
    struct,
    when,
)

# Each band is 1.6% wide, so values from 0 to one million span fewer than 900 bands.
_BANDS_PER_LOG_UNIT = 64


def magnitude_band(value_col: str) -> Column:
    """Return a log-scale band index that is monotonically non-decreasing in the value."""
    return floor(signum(value_col) * log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT)


def equal_frequency_band(distinct_values: DataFrame, value_col: str) -> Column:
    """Like ``magnitude_band``, but with one equal-frequency band per shuffle partition."""
    num_bands = int(
        distinct_values.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = [band / num_bands for band in range(1, num_bands + 1)]
    value = col(value_col).cast("double")
    boundaries = (
        distinct_values.agg(
            percentile_approx(value, quantiles, 10 * num_bands)
        ).first()[0]
        or []
    )
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<double>")

    def bisect(band: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, band + stride - 1) < value, band + stride
        ).otherwise(band)

    strides = [1 << power for power in reversed(range(num_bands.bit_length()))]
    return aggregate(lit(strides), lit(0), bisect)


def sum_before(column: str, window: WindowSpec) -> Column:
    """Return the sum over the preceding rows of an ordered window, or 0 for the first row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def with_rank_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    descending: bool = False,
    amounts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add rank statistics for each row's value within its group.

    Adds a ``standing`` struct. Its fields ``rows_before``, ``rows_equal`` and ``rows_total`` count
    the rows that sort strictly earlier, the tied rows and all rows in the group. The same three
    fields exist for ``values``, counting distinct values, and for each name in ``amounts``, summing
    the column it maps to. Keys and values must not be null. ``df`` is scanned several times, so it
    should be materialized.
    """
    sums = {name: F.sum(column) for name, column in (amounts or {}).items()}
    measures = {"rows": count("*"), "values": lit(1), **sums}
    sort_order = desc if descending else asc

    distinct_values = df.groupBy(*keys, value_col).agg(
        *(m.alias(name) for name, m in measures.items())
    )
    distinct_values = distinct_values.withColumn(
        "band", equal_frequency_band(distinct_values, value_col)
    )
    group_window = Window.partitionBy(*keys)
    band_offsets = (
        distinct_values.groupBy(*keys, "band")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            "band",
            *(
                sum_before(m, group_window.orderBy(sort_order("band"))).alias(
                    f"{m}_start"
                )
                for m in measures
            ),
            *(F.sum(m).over(group_window).alias(f"{m}_total") for m in measures),
        )
    )
    band_window = Window.partitionBy(*keys, "band").orderBy(sort_order(value_col))
    rank_struct = struct(
        *(
            (col(f"{m}_start") + sum_before(m, band_window)).alias(f"{m}_before")
            for m in measures
        ),
        *(col(m).alias(f"{m}_equal") for m in measures),
        *(f"{m}_total" for m in measures),
    )
    rank_stats = distinct_values.join(band_offsets, [*keys, "band"]).select(
        *keys, value_col, rank_struct.alias("standing")
    )
    return df.join(rank_stats, [*keys, value_col])
