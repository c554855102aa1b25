"""Size-bounded partitioning for aggregations that keep most rows, such as deduplication.

Spark runs a partial aggregation in each scan task, which buffers the task's entire input while
barely reducing it, and a write partitioned by day then shuffles the result again. This module
instead counts the rows, repartitions them evenly in day order and only then aggregates, leaving
the result ready to write.
"""

import json
import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    from_json,
    greatest,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)

TASK_COL = "task"

_ROWS_PER_TASK = 1_000_000

# Minimum number of rows that justifies an extra task, even if a core is idle.
_MIN_ROWS = 10_000

# Hash buckets per day for skew detection. A bucket several times the average size has a hot key.
_NUM_BUCKETS = 256
_SKEW_FACTOR = 4


def repartition_and_aggregate(
    rows: DataFrame,
    keys: Sequence[Column | str],
    aggregate: Callable[[DataFrame], DataFrame],
    day: Column | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Aggregate after a single shuffle that co-locates equal keys and clusters rows by ``day``.

    ``aggregate`` receives the rows with an added ``TASK_COL`` column and must group by at least
    that column and the keys. It must also accept its own output, because hot keys are
    pre-aggregated before the shuffle to prevent skew. The keys must determine the day. ``rows`` is
    read more than once and should come directly from a scan.
    """
    spark = rows.sparkSession
    key_hash = xxhash64(*keys)
    day_number = lit(0) if day is None else coalesce(unix_date(day), lit(0))
    bucket = day_number.cast("long") * _NUM_BUCKETS + pmod(key_hash, lit(_NUM_BUCKETS))
    daily_stats = _collect_daily_stats(
        rows.select(day_number.alias("day"), bucket.alias("cell"))
    )
    *offsets, total_rows = accumulate((stats.size for stats in daily_stats), initial=0)
    parallelism = min(spark.sparkContext.defaultParallelism, total_rows // _MIN_ROWS)
    num_partitions = max(
        math.ceil(total_rows / (rows_per_task or _ROWS_PER_TASK)), parallelism, 1
    )

    day_spans = [
        {"day": stats.day, "start": offset, "size": stats.size}
        for stats, offset in zip(daily_stats, offsets)
    ]
    spans_array = from_json(
        lit(json.dumps(day_spans)), "array<struct<day:int,start:long,size:long>>"
    )
    spans_df = spark.range(1, numPartitions=1).select(
        explode(spans_array).alias("span")
    )
    # Fall back to the key hash, since a live source may have gained a day after it was counted.
    position = coalesce(col("span.start") + pmod(key_hash, "span.size"), key_hash)
    partition_id = pmod(
        floor(position / (total_rows // num_partitions + 1)), lit(num_partitions)
    ).cast("int")
    assigned = rows.join(
        broadcast(spans_df), day_number == col("span.day"), "left"
    ).select(*rows.columns, partition_id.alias(TASK_COL))
    if hot_buckets := [
        bucket_id for stats in daily_stats for bucket_id in stats.hot_cells
    ]:
        is_hot = bucket.isin(hot_buckets)
        assigned = assigned.filter(~is_hot).union(
            aggregate(assigned.filter(is_hot)).select(*assigned.columns)
        )
    return aggregate(assigned.repartitionById(num_partitions, TASK_COL))


def _collect_daily_stats(buckets: DataFrame) -> list[Row]:
    """Collect the row count (``size``) and hot buckets (``hot_cells``) per ``day``, in order."""
    avg_bucket_size = F.sum("count").over(Window.partitionBy("day")) / _NUM_BUCKETS
    is_hot = col("count") > greatest(_SKEW_FACTOR * avg_bucket_size, lit(_MIN_ROWS))
    return sorted(
        buckets.groupBy("day", "cell")
        .count()
        .withColumn("hot_cell", when(is_hot, col("cell")))
        .groupBy("day")
        .agg(F.sum("count").alias("size"), collect_list("hot_cell").alias("hot_cells"))
        .collect()
    )
