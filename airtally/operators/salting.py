"""Salted joins of unaggregated samples to dimension tables, for heavily skewed join keys.

Spark's built-in skew handling uses compressed sizes, so it misses large numbers of identical rows.
This module detects hot keys by row count and salts them explicitly.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# A key is hot if it accounts for more than 1/N of all rows, so there are fewer than N hot keys.
_HOT_KEY_SHARE_DENOMINATOR = 50
_TRACKED_KEYS = 10 * _HOT_KEY_SHARE_DENOMINATOR

# Salt buckets for the whole table. Each hot key gets a share proportional to its row count.
_NUM_SALT_BUCKETS = 2_000


def salted_join(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot values of the first join key.

    Only the dimension rows for hot keys are replicated, so Spark can still broadcast a small
    dimension. ``df`` is read an extra time to find hot keys, and should come directly from a scan.
    """
    hot_key_buckets = _estimate_hot_keys(df, keys[:1])[keys[0]]
    return _join_with_salt(
        _with_row_hash(df), dimension, keys, how, hot_key_buckets
    ).drop("origin")


def salted_star_join(
    df: DataFrame, counts: DataFrame | None = None, **dimensions: DataFrame
) -> DataFrame:
    """Apply an inner ``salted_join`` to several dimension tables, each named by its join key.

    Hot keys are found in one scan of ``df``. To skip that scan, pass ``counts``, a table with the
    row ``count`` grouped by those keys.
    """
    keys = list(dimensions)
    joined = _with_row_hash(df)
    hot_keys = (
        _estimate_hot_keys(df, keys)
        if counts is None
        else _hot_keys_from_counts(counts, keys)
    )
    for key, hot_key_buckets in hot_keys.items():
        joined = _join_with_salt(
            joined, dimensions[key], [key], "inner", hot_key_buckets
        )
    return joined.drop("origin")


def _hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str]
) -> dict[str, dict[object, int]]:
    share = F.sum("count") / counts.agg(F.sum("count")).scalar()
    hot_keys = (
        counts.unpivot("count", list(keys), "key", "value")
        .groupBy("key", "value")
        .agg(share.alias("share"))
        .filter(col("share") * _HOT_KEY_SHARE_DENOMINATOR > 1)
        .collect()
    )
    return {
        key: {
            row.value: math.ceil(_NUM_SALT_BUCKETS * row.share)
            for row in hot_keys
            if row.key == key
        }
        for key in keys
    }


def _estimate_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> dict[str, dict[object, int]]:
    """Estimate each key's hot values and their salt bucket counts with a frequent-items sketch."""
    sketch_args = lit(_HOT_KEY_SHARE_DENOMINATOR), lit(_TRACKED_KEYS)
    top_k_exprs = (
        call_function("approx_top_k", key, *sketch_args).alias(key) for key in keys
    )
    stats = df.agg(F.count("*").alias("total"), *top_k_exprs).first()
    return {
        key: {
            value: math.ceil(_NUM_SALT_BUCKETS * count / stats.total)
            for value, count in stats[key]
            if count * _HOT_KEY_SHARE_DENOMINATOR > stats.total
        }
        for key in keys
    }


def _with_row_hash(df: DataFrame) -> DataFrame:
    # Unlike a random number or row position, a row's values and input partition are stable across
    # task retries. Only identical rows from the same input partition always share a salt.
    return df.withColumn("origin", xxhash64(spark_partition_id(), *df.columns))


def _join_with_salt(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_key_buckets: Mapping[object, int],
) -> DataFrame:
    if not hot_key_buckets:
        return df.join(dimension, list(keys), how)
    cases = (
        when(col(keys[0]).eqNullSafe(value), count)
        for value, count in hot_key_buckets.items()
    )
    num_buckets = coalesce(*cases, lit(1))
    salted = df.withColumn("salt", pmod("origin", num_buckets))
    replicated = dimension.withColumn(
        "salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")
