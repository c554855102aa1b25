"""Parse the collector's text export of samples: four unquoted, comma-separated fields per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, regexp_replace, size, split, when

FIELDS = ("channel_id", "game_id", "viewers", "pulled_at")

# Up to 18 digits always fit in a bigint. Of the numeric fields, only channel_id is required.
_NUMERIC_FIELDS_PATTERN = r"\A[0-9]{1,18},[0-9]{0,18},[0-9]{0,18},"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-](0[0-9]|1[0-4])"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``raw_line``, adding a ``status`` column and the four typed fields.

    The status is ``blank``, ``header``, ``bad_shape``, ``bad_number``, ``bad_time`` or ``ok``. The
    fields are null unless the status is ``ok``. Malformed lines never fail the job.
    """
    line, fields = col("line"), col("fields")
    *numbers, raw_time = (get(fields, index) for index in range(len(FIELDS)))
    # The regex validates the format; the cast rejects invalid calendar dates.
    timestamp = when(
        raw_time.rlike(_TIMESTAMP_PATTERN), raw_time.try_cast("timestamp_ltz")
    )
    status = (
        when(line.isNull() | (line == ""), "blank")
        .when(line == ",".join(FIELDS), "header")
        .when(size(fields) != len(FIELDS), "bad_shape")
        .when(~line.rlike(_NUMERIC_FIELDS_PATTERN), "bad_number")
        .when(col("instant").isNull(), "bad_time")
        .otherwise("ok")
    )
    values = [*(number.try_cast("bigint") for number in numbers), col("instant")]
    is_valid = col("status") == "ok"
    return (
        lines_df.withColumn("line", regexp_replace("raw_line", r"\r\z", ""))
        .withColumn("fields", split(line, ","))
        .withColumn("instant", timestamp)
        .withColumn("status", status)
        .withColumns(
            {name: when(is_valid, value) for name, value in zip(FIELDS, values)}
        )
        .drop("line", "fields", "instant")
    )
