"""Stage corpus-sized intermediate tables to survive executor loss without accumulating on disk."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from airtally.sources.scratch import scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage, clean up its shuffle files, and read it back."""
    return _write_and_reload(df, scratch_path(df.sparkSession, "corpus"))


def staged(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to stage its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = scratch_path(df.sparkSession, "corpus")
        with scratch_scope():
            return _write_and_reload(step(df, *args, **kwargs), path)

    return wrapper


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
