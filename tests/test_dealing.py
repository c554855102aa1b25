"""Test that aggregation uses balanced, size-bounded partitions regardless of date or key skew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    lit,
    spark_partition_id,
    when,
)

from airtally.operators import dealing
from airtally.operators.dealing import TASK_COL, repartition_and_aggregate


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(dealing, "_ROWS_PER_TASK", 3_000)


def counted(rows):
    agg_exprs = F.sum("copies").alias("copies"), count("*").alias("shuffled")
    return rows.groupBy(TASK_COL, "day", "key").agg(*agg_exprs)


def combined(spark, key):
    """Aggregate 60,000 generated rows. Keys below 30,000 share one day; the rest span ten days."""
    day = date_from_unix_date(when(key < 30_000, 0).otherwise(1 + key % 10).cast("int"))
    df = spark.range(0, 60_000, numPartitions=4).select(day, key, lit(1))
    result_df = repartition_and_aggregate(
        df.toDF("day", "key", "copies"), ["key"], counted, col("day")
    )
    return result_df.withColumn("partition", spark_partition_id()).collect()


def test_skewed_day_is_split_and_partitions_span_few_days(spark):
    rows = combined(spark, col("id"))
    assert sorted(row.key for row in rows) == list(range(60_000))
    assert max(Counter(row.partition for row in rows).values()) < 3_300
    day_counts = Counter(
        partition for partition, _ in {(row.partition, row.day) for row in rows}
    )
    assert max(day_counts.values()) <= 2


def test_hot_key_is_pre_aggregated_before_repartitioning(spark):
    rows = combined(spark, col("id") * (col("id") % 2))
    expected = [(0, 30_000), *((key, 1) for key in range(1, 60_000, 2))]
    assert sorted((row.key, row.copies) for row in rows) == expected
    assert {row.shuffled for row in rows} == {1}
