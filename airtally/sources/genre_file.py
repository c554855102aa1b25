"""Read and write the genre lookup as CSV: a header, then one title and genre per line."""

import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from airtally.sources.files import Folder, UniqueFolder, StagedSwap

# Column names in the CSV header.
HEADER = ("Game", "Primary Genre")

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_TWO_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN}\z"
_BOM_OR_CR_PATTERN = r"\A\x{FEFF}|\r\z"


def read_genre_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a well-formed genre file into ``title`` and ``genre`` columns, leaving values unchanged.

    An invalid header or malformed line fails the job; use ``parse_genre_lines`` for files that may
    contain them. An empty field is read as null and a quoted empty field as an empty string.
    """
    schema = StructType([StructField(name, StringType()) for name in HEADER])
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue="\0",
    )
    return reader.csv(str(path)).toDF("title", "genre")


def write_genre_file(genres: DataFrame, path: str) -> None:
    """Write the lookup as CSV to the directory ``path``.

    A lookup small enough to edit manually produces a single file. Files from a previous export are
    retired once the new ones are fully written.
    """
    spark = genres.sparkSession
    folder = Folder(spark, path)
    staging = UniqueFolder(spark, f"{path}/{StagedSwap.STAGED}", "w")
    existing_files = fnmatch.filter(folder.names(), "part-*.csv")
    swap = StagedSwap(folder, staging.name, existing_files)
    entries = genres.select("title", "genre").hint("rebalance")
    sorted_entries = entries.sortWithinPartitions("title", "genre").toDF(*HEADER)
    sorted_entries.write.options(**_CSV_OPTIONS).csv(swap.incoming.path)
    swap.exchange()
    if existing_files:
        swap.retire()
    else:
        staging.remove()


def parse_genre_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` of a manually edited file into ``status``, ``title`` and ``genre``.

    Lines are parsed independently, so an unclosed quote cannot affect subsequent lines. The status
    is ``blank``, ``malformed``, ``header``, ``incomplete`` or ``ok``. ``title`` and ``genre`` are
    null unless the status is ``ok``.
    """
    line = regexp_replace("raw_line", _BOM_OR_CR_PATTERN, "")
    title, genre = col("title"), col("genre")
    status = (
        when(line.isNull() | (line == ""), "blank")
        .when(~line.rlike(_TWO_FIELDS_PATTERN), "malformed")
        .when((title == HEADER[0]) & (genre == HEADER[1]), "header")
        .when((title == "") | (genre == ""), "incomplete")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    return (
        lines.withColumns(
            {"title": _extract_field(line, 1), "genre": _extract_field(line, 2)}
        )
        .withColumn("status", status)
        .withColumns({"title": when(is_valid, title), "genre": when(is_valid, genre)})
    )


def _extract_field(line: Column, position: int) -> Column:
    field = regexp_extract(line, _TWO_FIELDS_PATTERN, position)
    return replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
