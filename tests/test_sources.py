"""Tests for schema validation, the genre CSV file, and JDBC reads and writes."""

import math
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit, spark_partition_id

from airtally import DatabaseTable, Inputs
from airtally.config import DEFAULTS
from airtally.functions.periods import DAY
from airtally.plans.scoring.jobs import scorecard
from airtally.sources import jdbc
from airtally.sources.genre_file import read_genre_file, write_genre_file
from airtally.sources.schemas import SchemaError
from tests.compare import assert_same_rows
from tests.worlds import World, at


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    spark.sql("SELECT '1' AS channel_id, 'x' AS name").write.parquet(
        f"{tmp_path}/channels.parquet"
    )
    with pytest.raises(
        SchemaError, match="channel_id is string, not bigint; language is missing"
    ):
        Inputs.from_folder(spark, tmp_path).table("channels")


def test_narrow_integers_and_timestamp_ntz_are_accepted(
    spark, spark_settings, tmp_path
):
    naive_time = datetime(2024, 3, 10, 2, 30, 0, 5)
    source_df = spark.createDataFrame(
        [("extra", 1, 2, 3, naive_time, naive_time)],
        "note string, CHANNEL_ID int, game_id int, viewers short, "
        "pulled_at timestamp_ntz, loaded_at timestamp_ntz",
    )
    source_df.write.parquet(f"{tmp_path}/stream_peeks.parquet")
    expected_time = at("2024-03-10 02:30:00.000005")
    with spark_settings({"spark.sql.session.timeZone": "America/Los_Angeles"}):
        dataframe_inputs = Inputs.from_frames(stream_peeks=source_df)
        for inputs in (Inputs.from_folder(spark, tmp_path), dataframe_inputs):
            [row] = inputs.samples.toArrow().to_pylist()
            assert list(row.values()) == [1, 2, 3, expected_time, expected_time]


def test_genre_file_is_read_unchanged(spark, tmp_path):
    header = "\N{BYTE ORDER MARK}Game,Primary Genre"
    lines = [header, '"A, ""B""",Récit', "dayz, x ", "DayZ,", 'E,""']
    (tmp_path / "genres.csv").write_bytes("\r\n".join([*lines, ""]).encode())
    assert read_genre_file(spark, tmp_path / "genres.csv").collect() == [
        ('A, "B"', "Récit"),
        ("dayz", " x "),
        ("DayZ", None),
        ("E", ""),
    ]


@pytest.mark.parametrize("text", ["Title,Kind\na,b\n", "Game,Primary Genre\na,b,c\n"])
def test_malformed_genre_file_raises(spark, tmp_path, text):
    (tmp_path / "genres.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_genre_file(spark, tmp_path / "genres.csv").collect()


def test_genre_file_round_trips(spark, tmp_path):
    texts = [
        "",
        " a ",
        'q"',
        '"',
        "b,c",
        "d\r",
        "\re",
        "f\ng",
        "h\r\ni",
        "\\",
        "#j",
        "ゾ",
        "null",
    ]
    df = spark.createDataFrame(
        list(zip(texts, reversed(texts))), "title string, genre string"
    )
    write_genre_file(df, tmp_path / "lookup")
    [csv_path] = (tmp_path / "lookup").glob("*.csv")
    assert csv_path.read_bytes().startswith(b"Game,Primary Genre\n")
    assert_same_rows(read_genre_file(spark, csv_path), df)


def create_and_load_table(spark, database, table, df):
    """Create a table with unquoted column names, as in handwritten DDL, and load the DataFrame."""
    sql_types = {"string": "VARCHAR(2000)"}
    column_defs = ", ".join(
        f"{name} {sql_types.get(dtype, dtype)}" for name, dtype in df.dtypes
    )
    jdbc.execute(spark, database, f"CREATE TABLE {table} ({column_defs})")
    df.write.jdbc(database.url, f"{table}_load")
    jdbc.execute(spark, database, f"INSERT INTO {table} SELECT * FROM {table}_load")


def test_jdbc_window_read_is_partitioned_evenly_across_connections(
    spark, database, tmp_path
):
    dataset = World()
    window = DEFAULTS.trailing_window
    for days_ago in range(3 * 365):
        dataset.poll(1, 1, days_ago, window.end - days_ago * DAY)
    file_inputs = Inputs.from_folder(spark, dataset.write(tmp_path))
    create_and_load_table(spark, database, "stream_peeks", file_inputs.samples)
    jdbc_inputs = Inputs.from_database(spark, database).replacing(
        games=file_inputs.games
    )
    recent_df = jdbc_inputs.samples_within(window)
    assert_same_rows(recent_df, file_inputs.samples_within(window))
    sizes = [
        row[1] for row in recent_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) == database.max_connections and set(sizes) == {11, 12}


def test_folder_source_rejects_missing_columns_and_invalid_mappings(
    spark, example, tmp_path
):
    samples_df = Inputs.from_folder(spark, example).samples
    samples_df.drop("loaded_at").write.parquet(f"{tmp_path}/stream_peeks.parquet")
    for mapping, error in [
        ({}, "loaded_at is missing"),
        ({"loaded_at": "viewers"}, "is bigint"),
    ]:
        with pytest.raises(SchemaError, match=error):
            Inputs.from_folder(spark, tmp_path, {"stream_peeks": mapping}).checked(
                "stream_peeks"
            )
    with pytest.raises(SchemaError, match="no declared table or column"):
        Inputs.from_folder(
            spark, tmp_path, {"stream_peeks": {"load_time": "pulled_at"}}
        )


@pytest.fixture
def target(spark, database):
    jdbc.execute(
        spark,
        database,
        "CREATE TABLE scores (score DOUBLE, name CLOB, id BIGINT PRIMARY KEY, kept INT DEFAULT 7)",
        "INSERT INTO scores (id) VALUES (-1)",
    )
    return DatabaseTable(spark, database, "scores")


def scores(spark, *rows):
    return spark.createDataFrame(list(rows), "id long, name string, score double")


def list_tables(spark, database):
    sql = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    return [row[0] for row in jdbc.read_query(spark, database, sql).collect()]


def test_replace_preserves_table_definition_and_values(spark, database, target):
    df = scores(spark, (1, "", math.inf), (2, None, None), (3, " ゾ " * 20_000, -0.1))
    target.replace(df)
    target.replace(df)
    assert_same_rows(target.read().filter("kept = 7").select(*df.columns), df)
    assert list_tables(spark, database) == ["SCORES"]


def test_rejected_load_preserves_existing_rows(spark, database, target):
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        target.replace(scores(spark, (1, "a", 1.0), (1, "b", 2.0)))
    assert [row.id for row in target.read().collect()] == [-1]
    assert list_tables(spark, database) == ["SCORES"]


def test_load_is_retried_when_task_retry_duplicates_staged_rows(
    spark, target, monkeypatch
):
    original_stage = target._staged
    copy_counts = iter([2, 1])

    def stage_with_duplicates_once(df):
        return original_stage(df.union(df) if next(copy_counts) == 2 else df)

    monkeypatch.setattr(target, "_staged", stage_with_duplicates_once)
    target.replace(scores(spark, (1, "a", 1.0)))
    assert [row.id for row in target.read().collect()] == [1]


def test_column_missing_from_target_raises_schema_error(spark, target):
    with pytest.raises(SchemaError, match="extra"):
        target.replace(scores(spark).withColumn("extra", lit(1)))
