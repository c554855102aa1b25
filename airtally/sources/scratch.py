"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from airtally.sources.files import UniqueFolder

_scoped_scratch_folders: ContextVar[list[UniqueFolder] | None] = ContextVar(
    "scratch_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(_local_temp_dir().name).as_uri()


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback directory for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="airtally-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared directory."""
    folder = UniqueFolder(spark, shared_folder(spark), f"airtally-{purpose}-")
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    DataFrames built in the block may depend on those folders, so write them out before it exits.
    """
    scoped_folders: list[UniqueFolder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared directory as Parquet and read it back.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives Spark
    accurate size statistics, so a later join broadcasts the table only if it is under the
    broadcast threshold. Otherwise both sides are reshuffled, which is the only plan where Spark
    can apply skew join optimization.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and return it with the named aggregates over all rows."""
    materialized_df = materialize(rows)
    metrics_df = materialized_df.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialized_df, metrics_df.first().asDict()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, row_count=count("*"))
    return materialized_df, metrics["row_count"]
