"""Input table schemas and schema validation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampType()

# Source types that can be cast losslessly to each expected type.
_ACCEPTED_TYPES = {
    _LONG: (IntegralType,),
    _TEXT: (StringType, VarcharType),
    _TIME: (TimestampType, TimestampNTZType),
}


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    "stream_peeks": _build_schema(
        channel_id=_LONG, game_id=_LONG, viewers=_LONG, pulled_at=_TIME, loaded_at=_TIME
    ),
    "channels": _build_schema(channel_id=_LONG, name=_TEXT, language=_TEXT),
    "games": _build_schema(game_id=_LONG, title=_TEXT),
    "game_genres": _build_schema(title=_TEXT, genre=_TEXT),
    "title_lists": _build_schema(title=_TEXT, list_name=_TEXT),
    "genre_upload": _build_schema(line_no=_LONG, raw_line=_TEXT),
    "peek_export": _build_schema(line_id=_LONG, raw_line=_TEXT),
    "channel_updates": _build_schema(
        update_id=_LONG,
        channel_id=_LONG,
        change_kind=_TEXT,
        name=_TEXT,
        language=_TEXT,
        changed_at=_TIME,
    ),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def check_schema(
    table: str, schema: StructType, mapping: Mapping[str, str] | None = None
) -> None:
    """Raise ``SchemaError`` listing any missing or mistyped columns. Extra columns are allowed.

    ``mapping`` maps expected column names to source column names where they differ.
    """
    actual_types = {field.name.lower(): field.dataType for field in schema}
    errors = []
    for field in SCHEMAS[table]:
        name = (mapping or {}).get(field.name, field.name).lower()
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif not isinstance(actual_types[name], _ACCEPTED_TYPES[field.dataType]):
            actual = actual_types[name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Validate, select and cast the expected columns. Timestamps without a time zone are UTC."""
    check_schema(table, df.schema)
    ntz_columns = {
        name.lower() for name, dtype in df.dtypes if dtype == "timestamp_ntz"
    }

    def cast_column(field: StructField) -> Column:
        column = col(field.name)
        if field.name in ntz_columns:
            column = concat(column.cast("string"), lit("Z"))
        return column.cast(field.dataType).alias(field.name)

    return df.select(*map(cast_column, SCHEMAS[table]))
