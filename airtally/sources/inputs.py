"""Access to input tables backed by Parquet, JDBC or existing DataFrames."""

from collections.abc import Callable, Mapping
from functools import cache
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from airtally.functions.periods import TimeRange
from airtally.sources.genre_file import read_genre_file
from airtally.sources.jdbc import Database, read_query_by_ranges, read_table
from airtally.sources.schemas import (
    SCHEMAS,
    SchemaError,
    check_schema,
    conform_to_schema,
)

# Partition column for parallel JDBC reads of each table that grows over time.
_JDBC_PARTITION_COLUMNS = {
    "stream_peeks": "pulled_at",
    "channels": "channel_id",
    "channel_updates": "update_id",
    "peek_export": "line_id",
}


class Inputs:
    """Lazily opens each input table and validates it against its declared schema."""

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        open_window: Callable[[TimeRange], DataFrame] | None = None,
    ) -> None:
        self.table = cache(open_table)
        self._open_window = open_window

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str | PathLike,
        columns: Mapping[str, Mapping[str, str]] | None = None,
    ) -> "Inputs":
        """Create inputs from ``<folder>/<table>.parquet`` paths, each a file or a directory.

        ``columns`` maps declared column names to source column names for each table. Samples
        stored without a load timestamp need ``{"stream_peeks": {"loaded_at": "pulled_at"}}``.
        """
        for table, mapping in (columns or {}).items():
            if table not in SCHEMAS or not set(mapping) <= set(SCHEMAS[table].names):
                raise SchemaError(
                    f"the mapping for {table} names no declared table or column"
                )

        def open_table(table: str) -> DataFrame:
            path = f"{folder}/{table}.parquet"
            schema = SCHEMAS[table]
            mapping = (columns or {}).get(table, {})
            # Validate first: with an explicit schema, missing columns are silently read as null.
            check_schema(table, spark.read.parquet(path).schema, mapping)
            source_cols = [mapping.get(name, name) for name in schema.names]
            fields = {
                name: StructField(name, field.dataType)
                for name, field in zip(source_cols, schema)
            }
            df = spark.read.schema(StructType(list(fields.values()))).parquet(path)
            return df.select(*source_cols).toDF(*schema.names)

        return cls(open_table)

    @classmethod
    def from_database(
        cls,
        spark: SparkSession,
        database: Database,
        queries: Mapping[str, str] | None = None,
    ) -> "Inputs":
        """Create inputs from a database. ``queries`` gives SQL for tables whose schema differs."""

        def resolve_relation(table: str) -> str:
            return f"({queries[table]}) {table}" if table in (queries or {}) else table

        def open_table(table: str) -> DataFrame:
            df = read_table(
                spark,
                database,
                resolve_relation(table),
                _JDBC_PARTITION_COLUMNS.get(table),
            )
            return conform_to_schema(table, df)

        def open_window(window: TimeRange) -> DataFrame:
            sql = f"SELECT * FROM {resolve_relation('stream_peeks')}"
            time_ranges = window.slices(database.max_connections)
            df = read_query_by_ranges(spark, database, sql, "pulled_at", time_ranges)
            return conform_to_schema("stream_peeks", df)

        return cls(open_table, open_window)

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> "Inputs":
        """Create inputs from existing DataFrames, keyed by table name."""
        return cls(lambda table: conform_to_schema(table, frames[table]))

    def replacing(self, **frames: DataFrame) -> "Inputs":
        """Return new inputs with the named tables overridden by the given DataFrames."""
        overrides = Inputs.from_frames(**frames)
        return Inputs(
            lambda table: (overrides if table in frames else self).table(table),
            None if "stream_peeks" in frames else self._open_window,
        )

    def with_genre_file(self, spark: SparkSession, path: str | None) -> "Inputs":
        """Return inputs that read the genre lookup from the CSV file at ``path``, if given."""
        return (
            self
            if path is None
            else self.replacing(game_genres=read_genre_file(spark, path))
        )

    def checked(self, *tables: str) -> "Inputs":
        """Eagerly validate ``tables`` to fail fast before expensive work, and return ``self``."""
        for table in tables:
            self.table(table)
        return self

    @property
    def samples(self) -> DataFrame:
        """One row per poll of a live channel."""
        return self.table("stream_peeks")

    def samples_within(self, window: TimeRange) -> DataFrame:
        """Return samples pulled in ``window``. Bounded JDBC reads are split across connections."""
        if self._open_window and window.start and window.end:
            return self._open_window(window)
        return self.samples.filter(window.holds())

    @property
    def channels(self) -> DataFrame:
        """The channel dimension table, one row per ``channel_id``."""
        return self.table("channels")

    @property
    def games(self) -> DataFrame:
        """The game dimension table, one row per ``game_id``."""
        return self.table("games")

    @property
    def genres(self) -> DataFrame:
        """The manually maintained lookup from exact title to genre."""
        return self.table("game_genres")

    @property
    def title_lists(self) -> DataFrame:
        """The titles classified as ``shooter`` or ``nongaming``."""
        return self.table("title_lists")

    @property
    def genre_upload(self) -> DataFrame:
        """The numbered lines of a manually edited genre file."""
        return self.table("genre_upload")

    @property
    def sample_export(self) -> DataFrame:
        """The numbered lines of a text export of polls."""
        return self.table("peek_export")

    @property
    def channel_updates(self) -> DataFrame:
        """Change records not yet applied to the channel dimension table."""
        return self.table("channel_updates")


Source = str | PathLike | Inputs


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Open a directory of Parquet tables as ``Inputs``, or return existing ``Inputs`` unchanged."""
    return source if isinstance(source, Inputs) else Inputs.from_folder(spark, source)
