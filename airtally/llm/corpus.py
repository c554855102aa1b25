"""Input DataFrame wrapper that prevents column name collisions and provides a unique row key."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from airtally.llm.staging import stage, staged

_BITMAP_WORDS = 1 << 18


@dataclass(frozen=True)
class Corpus:
    """An input table whose ``rows`` contain internally aliased columns plus working columns."""

    rows: DataFrame
    names: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, **col_map: str) -> Self:
        """Wrap a DataFrame. Each keyword maps a working column to the input column it copies."""
        names = tuple(df.columns)
        if missing := [name for name in col_map.values() if name not in names]:
            raise ValueError(f"the table has no column {', '.join(missing)}")
        aliased_df = df.toDF(*map(_input_column_alias, range(len(names))))
        working_cols = {
            alias: col(_input_column_alias(names.index(name)))
            for alias, name in col_map.items()
        }
        return cls(aliased_df.withColumns(working_cols), names)

    def numbered(self) -> Self:
        """Add ``row``, a unique long key ordered by ``id`` (nulls last) and then ``text``.

        Unique, non-null integer IDs are reused. Otherwise, the rows are sorted and numbered once.
        """
        if _has_unique_integer_ids(self.rows):
            return replace(
                self, rows=self.rows.withColumn("row", col("id").cast("long"))
            )
        return replace(
            self, rows=add_row_numbers(self.rows, asc_nulls_last("id"), asc("text"))
        )

    def result(self, rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Restore the input columns and append ``columns``, replacing any with the same name."""
        new_cols = {
            name.lower(): column.alias(name) for name, column in columns.items()
        }
        input_cols = {
            name.lower() if name.lower() in new_cols else index: col(
                _input_column_alias(index)
            ).alias(name)
            for index, name in enumerate(self.names)
        }
        return rows.select(*(input_cols | new_cols).values())


def join_with_bitmap_filter(
    rows: DataFrame, right_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a staged table with a subset of their keys, shuffling only likely matches.

    A bitmap of join key hashes (at most 2 MB of bits) filters the rows before the shuffle. With
    very many keys the bitmap saturates, and this degrades to a regular join.
    """
    word_index = pmod(shiftright(xxhash64(key), 6), lit(_BITMAP_WORDS)).alias(
        "bitmap_word"
    )
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap_df = right_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bitmap_bits"))
    probe_df = rows.select("*", word_index).join(
        broadcast(bitmap_df), "bitmap_word", "left"
    )
    may_match = coalesce("bitmap_bits", lit(0)).bitwiseAND(bit_mask) != 0
    joined_df = (
        probe_df.filter(may_match).select(*rows.columns).join(right_df, key, how)
    )
    if how != "left":
        return joined_df
    return joined_df.unionByName(
        probe_df.filter(~may_match).select(*rows.columns), allowMissingColumns=True
    )


def add_row_numbers(rows: DataFrame, *order: Column) -> DataFrame:
    """Add a zero-based ``row`` number in the given sort order.

    The single-task global window processes only one summary row per partition.
    """
    sorted_df = _sort_with_partition_ids(rows, *order)
    preceding_count = F.sum("rows").over(Window.orderBy("part")) - col("rows")
    offsets_df = (
        sorted_df.groupBy("part")
        .agg(count("*").alias("rows"), F.min("serial").alias("first"))
        .select("part", (preceding_count - col("first")).alias("offset"))
    )
    numbered_df = sorted_df.join(stage(offsets_df), "part").withColumn(
        "row", expr("serial + offset")
    )
    return numbered_df.drop("part", "serial", "offset")


@staged
def _sort_with_partition_ids(rows: DataFrame, *order: Column) -> DataFrame:
    # Use a materialized unique ID as a tiebreaker so equal sort keys can span partitions.
    indexed_df = stage(rows.withColumn("serial", monotonically_increasing_id()))
    return indexed_df.orderBy(*order, "serial").withColumns(
        {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    )


def _has_unique_integer_ids(rows: DataFrame) -> bool:
    if not isinstance(rows.schema["id"].dataType, IntegralType):
        return False
    return rows.groupBy("id").count().filter("id IS NULL OR count > 1").count() == 0


def _input_column_alias(index: int) -> str:
    return f"input_{index}"
