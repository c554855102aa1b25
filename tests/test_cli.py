"""End-to-end CLI tests, from arguments and a settings file to stored results."""

import pytest

from airtally import DatabaseTable, Inputs, StoredTable
from airtally.catalog import BATCH_JOBS, STREAMING_JOBS
from airtally.cli import main
from airtally.sources.jdbc import execute
from tests.compare import assert_matches_definition, assert_same_rows


@pytest.fixture
def command(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_list_describes_every_job(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * (
        len(BATCH_JOBS) + len(STREAMING_JOBS)
    )


def test_refresh_with_column_mappings_then_query_database(
    spark, command, awkward, database, tmp_path
):
    execute(
        spark,
        database,
        """CREATE TABLE cards (
               caster BIGINT, name CLOB, lang CLOB, acv DOUBLE, pct_shooter_airtime DOUBLE,
               genre_rank_1 VARCHAR(99), game_rank_1 CLOB, variety_game_score DOUBLE,
               final_loyalty_score DOUBLE, variety_cat VARCHAR(30), loyalty_category VARCHAR(30)
           )""",
    )
    (tmp_path / "settings.toml").write_text(f"""
        [config]
        entity_key = "channel_id"
        whole_hours = false
        tier_quantiles = [0.2, 0.5]

        [databases.shop]
        url = "{database.url}"
        stores_infinity = false

        [input_columns]
        stream_peeks = {{ channel_id = "caster", loaded_at = "pulled_at" }}
        channels = {{ channel_id = "caster" }}

        [target_columns]
        "db:shop:cards" = {{ channel_id = "caster" }}
        """)
    for table in ("stream_peeks", "channels", "games", "game_genres", "title_lists"):
        df = Inputs.from_folder(spark, awkward).table(table).drop("loaded_at")
        df.withColumnRenamed("channel_id", "caster").write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    common_args = ["--settings", tmp_path / "settings.toml", "--run-date", "2024-04-01"]
    command(
        "refresh",
        tmp_path / "cards",
        "db:shop:cards",
        "--source",
        tmp_path,
        *common_args,
    )
    published_df = StoredTable(spark, tmp_path / "cards").read()
    assert_matches_definition(published_df, awkward, "scorecard_by_channel_id")
    cards_table = DatabaseTable(spark, database, "cards", {"channel_id": "caster"})
    assert_same_rows(cards_table.read(), published_df)

    command(
        "query",
        "shop",
        "SELECT name FROM cards",
        "--output",
        tmp_path / "names",
        *common_args,
    )
    assert_same_rows(
        StoredTable(spark, tmp_path / "names").read(), published_df.select("name")
    )


def test_run_writes_result(spark, command, example, tmp_path):
    options = ["--source", example, "--run-date", "2024-04-01"]
    command("run", "channel_profile", "--result", tmp_path, *options)
    assert_matches_definition(
        StoredTable(spark, tmp_path).read(), example, "channel_profile"
    )


def test_job_that_persists_tables_requires_output_path(command, example):
    with pytest.raises(SystemExit, match="needs --output"):
        command("run", "daily_rollup_merge", "--source", example)


def test_stream_processes_available_data_and_stops(spark, command, example, tmp_path):
    Inputs.from_folder(spark, example).samples.write.parquet(str(tmp_path / "feed"))
    path_args = [
        "--source",
        example,
        "--feed",
        tmp_path / "feed",
        "--output",
        tmp_path / "job",
    ]
    command("stream", "content_mix", *path_args)
    result_df = STREAMING_JOBS["content_mix"](
        spark, example, output=tmp_path / "job"
    ).result()
    assert_matches_definition(result_df, example, "stream_content_mix")
