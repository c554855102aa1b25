"""Command-line interface: ``python -m airtally <command>``. A failed job exits with its error."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from airtally.catalog import BATCH_JOBS, STREAMING_JOBS
from airtally.plans.publishing.extract import database_query_source
from airtally.plans.publishing.history import scorecard_backfill
from airtally.plans.publishing.refresh import scorecard_refresh
from airtally.session import build_session
from airtally.settings import Settings
from airtally.sources.inputs import Inputs
from airtally.sources.scratch import materialize, scratch_scope
from airtally.streaming.feed import read_feed
from airtally.streaming.rolling import RollingScorecardJob

Command = Callable[[SparkSession, Settings, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    settings = Settings.read(options.settings)
    spark = build_session(f"airtally {options.command}", settings.spark)
    with scratch_scope():
        options.handler(spark, settings, options)


def _refresh_scorecard(
    spark: SparkSession, settings: Settings, options: Namespace
) -> None:
    """Score every channel and replace the scorecard in each target."""
    scorecard_refresh(
        spark,
        settings.inputs(spark, options.source),
        settings.config_for(options.run_date),
        targets={
            address: settings.target(spark, address) for address in options.targets
        },
        genre_file=options.genre_file,
        journal=options.journal,
        new_run=options.new_run,
    )


def _backfill(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Add past run dates to the scorecard history."""
    scorecard_backfill(
        spark,
        _load_inputs(spark, settings, options),
        settings.config_for(max(options.run_dates)),
        output=options.output,
        run_dates=options.run_dates,
        redo=options.redo,
    )


def _run_batch_job(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Run one batch job, and store or show its result."""
    job = BATCH_JOBS[options.job]
    job_params = inspect.signature(job).parameters
    if ("output" in job_params) != (options.output is not None):
        requirement = (
            "needs" if "output" in job_params else "stores no tables and takes no"
        )
        raise SystemExit(f"{options.job} {requirement} --output")
    available_kwargs = {
        "config": settings.config_for(options.run_date),
        "output": options.output,
    }
    job_kwargs = {
        name: value for name, value in available_kwargs.items() if name in job_params
    }
    result_df = job(spark, _load_inputs(spark, settings, options), **job_kwargs)
    if options.result:
        settings.target(spark, options.result).replace(materialize(result_df))
    else:
        result_df.show()


def _run_streaming_job(
    spark: SparkSession, settings: Settings, options: Namespace
) -> None:
    """Start or resume a streaming job."""
    job = STREAMING_JOBS[options.job](
        spark,
        _load_inputs(spark, settings, options),
        settings.config_for(options.run_date),
        options.output,
    )
    feed_df = read_feed(spark, options.feed)
    if options.every and isinstance(job, RollingScorecardJob):
        job.follow(feed_df, options.every)
    else:
        job.start(feed_df, options.every).awaitTermination()


def _run_query(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Run SQL on a database and store its result."""
    ranges = [period.span for period in settings.config_for(options.run_date).periods]
    database = settings.database(options.database)
    database_query_source(
        spark, database, options.sql, options.output, options.split_by, ranges
    )


def _load_inputs(spark: SparkSession, settings: Settings, options: Namespace) -> Inputs:
    return settings.inputs(spark, options.source).with_genre_file(
        spark, options.genre_file
    )


def _list_jobs() -> None:
    for command, jobs in (("run", BATCH_JOBS), ("stream", STREAMING_JOBS)):
        for name, job in jobs.items():
            print(f"{command} {name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="airtally", description="Audience analytics for live streams."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name every job and say what it does.")

    def add_command(
        name: str, handler: Command, source: bool = True, run_date: bool = True
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        command.add_argument(
            "--settings", help="TOML file with constants and databases"
        )
        if source:
            command.add_argument(
                "--source", required=True, help="folder of inputs, or db:NAME"
            )
            command.add_argument(
                "--genre-file", help="CSV file to use in place of game_genres"
            )
        if run_date:
            command.add_argument(
                "--run-date",
                type=date.fromisoformat,
                default=date.today(),
                help="default: today",
            )
        return command

    refresh = add_command("refresh", _refresh_scorecard)
    refresh.add_argument("targets", nargs="+", help="folder or db:NAME:TABLE, in order")
    refresh.add_argument(
        "--journal", help="folder that lets a stopped refresh be completed"
    )
    refresh.add_argument(
        "--new-run",
        action="store_true",
        help="score afresh although the journal has this date",
    )

    backfill = add_command("backfill", _backfill, run_date=False)
    backfill.add_argument("run_dates", nargs="+", type=date.fromisoformat)
    backfill.add_argument("--output", required=True, help="folder of the history table")
    backfill.add_argument(
        "--redo", action="store_true", help="also redo finished dates"
    )

    run = add_command("run", _run_batch_job)
    run.add_argument("job", choices=BATCH_JOBS, metavar="JOB")
    run.add_argument(
        "--output", help="folder for the tables or model that the job keeps"
    )
    run.add_argument(
        "--result", help="folder or db:NAME:TABLE to replace with the result"
    )

    stream = add_command("stream", _run_streaming_job)
    stream.add_argument("job", choices=STREAMING_JOBS, metavar="JOB")
    stream.add_argument(
        "--feed", required=True, help="folder that new sample files arrive in"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the checkpoint and tables"
    )
    stream.add_argument(
        "--every", help='such as "5 minutes"; default: stop once caught up'
    )

    query = add_command("query", _run_query, source=False)
    query.add_argument("database", help="name of a database in the settings")
    query.add_argument("sql")
    query.add_argument("--output", required=True, help="folder of the result table")
    query.add_argument(
        "--split-by", help="time column: fetch the run's periods in parallel"
    )
    return parser
