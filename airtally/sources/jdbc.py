"""Read from and write to relational databases over JDBC."""

import logging
import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    VarcharType,
)

from airtally.functions.periods import TimeRange
from airtally.sources.schemas import SchemaError

log = logging.getLogger(__name__)

_MAX_LOAD_ATTEMPTS = 3

# Compatible target column types for each source type. The database validates all other types.
_COMPATIBLE_TYPES = {
    IntegralType: (IntegralType, DecimalType),
    FractionalType: (FractionalType,),
    StringType: (StringType, VarcharType),
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings supplied by the caller.

    Attributes:
        url: JDBC URL. The JDBC driver jar must be on Spark's classpath.
        properties: Connection properties such as ``user`` and ``password``.
        batch_size: Rows per round trip when fetching or inserting.
        max_connections: Maximum number of concurrent connections per load.
        stores_infinity: Whether floating-point columns support +Infinity. If not, it is written
            as the largest finite double and converted back on read.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 10_000
    max_connections: int = 8
    stores_infinity: bool = True


def read_query(spark: SparkSession, database: Database, sql: str) -> DataFrame:
    """Run a query in the database and return its result with the database's column types.

    Uses a single connection. Use ``read_query_by_ranges`` for large results.
    """
    return spark.read.jdbc(
        database.url, f"({sql}) delivered", properties=_read_options(database)
    )


def read_query_by_ranges(
    spark: SparkSession,
    database: Database,
    sql: str,
    column: str,
    ranges: Sequence[TimeRange],
) -> DataFrame:
    """Read the query rows whose ``column`` falls in one of the ranges, one partition per range.

    The ranges are half-open, so adjacent ranges return every row exactly once. ``column`` is
    inserted into the SQL verbatim, so quote it if the database requires it.
    """
    if not ranges:
        raise ValueError("at least one range is needed")

    def to_timestamp_literal(timestamp: datetime) -> str:
        # JDBC reads and writes timestamps in the JVM's time zone, so the bounds must use it too.
        jvm_timestamp = spark._jvm.java.sql.Timestamp(
            math.floor(timestamp.timestamp()) * 1000
        )
        jvm_timestamp.setNanos(timestamp.microsecond * 1000)
        return f"{{ts '{jvm_timestamp.toString()}'}}"

    def build_predicate(time_range: TimeRange) -> str:
        bounds = ((">=", time_range.start), ("<", time_range.end))
        clauses = [
            f"{column} {op} {to_timestamp_literal(bound)}"
            for op, bound in bounds
            if bound
        ]
        return " AND ".join(clauses) or f"{column} IS NOT NULL"

    return spark.read.jdbc(
        database.url,
        f"({sql}) delivered",
        predicates=[build_predicate(time_range) for time_range in ranges],
        properties=_read_options(database),
    )


def read_table(
    spark: SparkSession,
    database: Database,
    table: str,
    partition_col: str | None = None,
) -> DataFrame:
    """Read a table, in parallel if given a numeric, date or timestamp partition column.

    Filters on the result are pushed down to the database.
    """
    options = {"url": database.url, "dbtable": table, **_read_options(database)}
    if partition_col is not None:
        query = f"SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {table}"
        bounds_df = read_query(spark, database, query).selectExpr(
            "string(low)", "string(high)"
        )
        lower_bound, upper_bound = bounds_df.first()
        if lower_bound is not None:
            options |= {
                "partitionColumn": partition_col,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
                "numPartitions": str(database.max_connections),
            }
    return spark.read.format("jdbc").options(**options).load()


def execute(spark: SparkSession, database: Database, *statements: str) -> None:
    """Execute the SQL statements in a single transaction."""
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as conn:
        conn.setAutoCommit(False)
        try:
            with closing(conn.createStatement()) as jdbc_statement:
                for sql in statements:
                    jdbc_statement.execute(sql)
            conn.commit()
        except BaseException:
            conn.rollback()
            raise


def _read_options(database: Database) -> dict[str, str]:
    return {"fetchsize": str(database.batch_size), **database.properties}


def _is_compatible_type(target_type: DataType, source_type: DataType) -> bool:
    for type_class, compatible_types in _COMPATIBLE_TYPES.items():
        if isinstance(source_type, type_class):
            return isinstance(target_type, compatible_types)
    return True


class DatabaseTable:
    """An existing database table that can be overwritten without changing its definition.

    ``columns`` maps DataFrame column names to database column names where they differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        columns: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.database = database
        self.name = name
        self.columns = {
            df_name: db_name.lower() for df_name, db_name in (columns or {}).items()
        }

    def read(self) -> DataFrame:
        """Read all rows, lowercasing the column names and mapping them to DataFrame names."""
        df = read_table(self.spark, self.database, self.name)
        reverse_mapping = {
            db_name: df_name for df_name, db_name in self.columns.items()
        }
        df = df.toDF(
            *(reverse_mapping.get(name.lower(), name.lower()) for name in df.columns)
        )
        return self._recode_infinity(df, sys.float_info.max, math.inf)

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``, matching columns by name.

        The executors batch-insert into a staging table. A single transaction then empties the
        target and reloads it from staging, so a failed load leaves the existing data intact.
        ``rows`` is evaluated more than once and should come from a stored table.
        """
        target_columns = self.columns_for(rows)
        expected_count = rows.count()
        cols_sql = ", ".join(f'"{column}"' for column in target_columns)
        rows = self._recode_infinity(rows, math.inf, sys.float_info.max).toDF(
            *target_columns
        )
        for _ in range(_MAX_LOAD_ATTEMPTS):
            with self._staged(rows) as staging:
                # If an executor is lost just after committing, the retried task inserts duplicates.
                if self._count(staging) == expected_count:
                    insert_sql = f"INSERT INTO {self.name} ({cols_sql}) SELECT {cols_sql} FROM {staging}"
                    execute(
                        self.spark,
                        self.database,
                        f"DELETE FROM {self.name}",
                        insert_sql,
                    )
                    return
            log.warning(
                "The rows staged for %s were not the %d expected",
                self.name,
                expected_count,
            )
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {self.name}"
        )

    def columns_for(self, rows: DataFrame) -> list[str]:
        """Return target column names, raising ``SchemaError`` if any is missing or incompatible."""
        target_schema = read_table(self.spark, self.database, self.name).schema
        unmatched_fields = {target.name.lower(): target for target in target_schema}
        target_columns, missing, errors = [], [], []
        for source in rows.schema:
            name = self.columns.get(source.name, source.name.lower())
            if (target := unmatched_fields.pop(name, None)) is None:
                missing.append(name)
            elif _is_compatible_type(target.dataType, source.dataType):
                target_columns.append(target.name)
            else:
                actual = target.dataType.simpleString()
                expected = source.dataType.simpleString()
                errors.append(f"has {name} as {actual}, not {expected}")
        if missing:
            errors.append(f"lacks the columns {', '.join(missing)}")
        if errors:
            raise SchemaError(f"{self.name} {' and '.join(errors)}")
        return target_columns

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Load ``rows`` into a staging table using the target's schema and types; drop on exit."""
        schema, dot, _ = self.name.rpartition(".")
        staging = f"{schema}{dot}staging_{uuid4().hex}"
        url = self.database.url
        options = {
            "batchsize": str(self.database.batch_size),
            **self.database.properties,
        }
        execute(
            self.spark,
            self.database,
            f"CREATE TABLE {staging} AS {self._empty_copy(rows)}",
        )
        try:
            rows.coalesce(self.database.max_connections).write.jdbc(
                url, staging, "append", options
            )
            yield staging
        finally:
            execute(self.spark, self.database, f"DROP TABLE {staging}")

    def _empty_copy(self, rows: DataFrame) -> str:
        if not self.database.url.startswith("jdbc:derby:"):
            cols_sql = ", ".join(f'"{column}"' for column in rows.columns)
            return f"SELECT {cols_sql} FROM {self.name} WHERE 1 = 0"
        # Spark binds null strings as CLOB on Derby, which other column types reject.
        cols_sql = ", ".join(
            f'CAST("{name}" AS CLOB) AS "{name}"' if dtype == "string" else f'"{name}"'
            for name, dtype in rows.dtypes
        )
        return f"SELECT {cols_sql} FROM {self.name} WITH NO DATA"

    def _count(self, table: str) -> int:
        count_df = read_query(
            self.spark, self.database, f"SELECT COUNT(*) AS total FROM {table}"
        )
        return count_df.first()[0]

    def _recode_infinity(self, rows: DataFrame, old: float, new: float) -> DataFrame:
        if self.database.stores_infinity:
            return rows
        return rows.replace(
            old, new, [name for name, dtype in rows.dtypes if dtype == "double"]
        )
