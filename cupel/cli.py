"""Run the lakehouse jobs from a shell or a scheduler."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import profiling
from cupel.plans.air import lake as air_lake
from cupel.plans.air import queries as air
from cupel.plans.air.publishing import publish
from cupel.plans.air.readings import REPORTING_PERIOD, Period
from cupel.plans.archive import lake as archive_lake
from cupel.plans.archive import queries as archive
from cupel.plans.language import queries as language
from cupel.plans.notices import queries as notices
from cupel.plans.shipping import lake as shipping_lake
from cupel.plans.shipping import queries as shipping
from cupel.plans.weather import queries as weather
from cupel.session import build_session, local_session
from cupel.sinks.table import Table
from cupel.sinks.warehouse import get_configured_warehouse
from cupel.sources.inputs import has_parquet_input, read_input, read_without_schema
from cupel.streaming import queries as streaming

Job = Callable[..., DataFrame]

_JOB_MODULES = (shipping, archive, language, weather, air, notices, streaming)
_JOB_OPTIONS = ("folder", "every", "watermark", "delivery", "buckets", "table_format")


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the ``queries`` modules, keyed by name.

    Each takes a Spark session and a data directory.
    """
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:28}{_get_doc_summary(job)}"
                for name, job in discover_jobs().items()
            )
        )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    if options.local:
        spark = local_session(options.local, settings=dict(options.conf))
    else:
        spark = build_session(settings=dict(options.conf))
    options.action(spark, options).show(options.show, truncate=60)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = ArgumentParser("cupel", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name every job and say what it returns.")

    def add_command(name: str, action: Job, **dir_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(action), description=_get_doc_summary(action)
        )
        subparser.set_defaults(action=action)
        for option, help_text in dir_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="FOLDER", help=help_text
            )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run in this one process"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
        subparser.add_argument(
            "--show", type=int, default=40, metavar="ROWS", help="rows to print"
        )
        return subparser

    run_parser = add_command("run", _run, data="the inputs")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the whole result"
    )
    run_parser.add_argument(
        "--format", default="parquet", help="the format of the output"
    )
    run_parser.add_argument(
        "--folder", help="where a job that stores tables keeps them and its progress"
    )
    run_parser.add_argument(
        "--every", help="keep a stream running, a batch every so often: '1 minute'"
    )
    run_parser.add_argument(
        "--watermark", type=datetime.fromisoformat, help="take only later files"
    )
    run_parser.add_argument(
        "--delivery", help="a name for this run's silver files; reuse replaces them"
    )

    profile_parser = add_command("profile", _profile, data="the inputs")
    profile_parser.add_argument(
        "table", help="NAME.parquet or the CSV folder NAME in the data folder"
    )
    profile_parser.add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    profile_parser.add_argument(
        "--numbers", action="store_true", help="describe the numeric columns"
    )

    layer_options = {"silver": "the silver tables", "gold": "the gold tables"}
    shipping_lake_parser = add_command(
        "shipping-lake", _shipping_lake, raw="the raw manifests", **layer_options
    )
    shipping_lake_parser.add_argument(
        "--years", type=int, nargs="+", help="default: all that are found"
    )
    archive_lake_parser = add_command(
        "archive-lake", _archive_lake, bronze="the raw event lines", **layer_options
    )
    for lake_parser in (shipping_lake_parser, archive_lake_parser):
        lake_parser.add_argument(
            "--journal", metavar="FOLDER", help="lets a restart skip finished steps"
        )
    shipping_gold_parser = add_command("shipping-gold", _shipping_gold, **layer_options)
    archive_gold_parser = add_command(
        "archive-gold", _archive_gold, data="the labelled samples", **layer_options
    )
    parsers_by_format = {
        None: [run_parser],
        "csv": [shipping_lake_parser, shipping_gold_parser],
        "parquet": [archive_lake_parser, archive_gold_parser],
    }
    for default_format, command_parsers in parsers_by_format.items():
        for command_parser in command_parsers:
            command_parser.add_argument(
                "--table-format",
                default=default_format,
                help="of silver and gold tables",
            )

    air_lake_parser = add_command("air-lake", _air_lake, **layer_options)
    air_lake_parser.add_argument("--year", type=int, default=REPORTING_PERIOD.year)
    air_lake_parser.add_argument(
        "--months", type=int, nargs="+", default=REPORTING_PERIOD.months
    )
    air_lake_parser.add_argument(
        "--append-only", action="store_true", help="never update older means"
    )
    air_lake_parser.add_argument(
        "--publish", action="store_true", help="then update the warehouse"
    )
    for command_parser in (run_parser, air_lake_parser):
        command_parser.add_argument(
            "--buckets", type=int, help="divide a new gold folder by station"
        )
    return parser


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a single job on a data directory."""
    job = discover_jobs()[options.job]
    job_kwargs = {
        name: value for name in _JOB_OPTIONS if (value := getattr(options, name))
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{options.job} takes no --{min(unsupported).replace('_', '-')}"
        )
    if not options.output:
        return job(spark, options.data, **job_kwargs)
    output_table = Table(spark, options.output, format=options.format)
    if output_table.exists():
        raise SystemExit(f"{options.output} exists already; name a new folder")
    result_df = job(spark, options.data, **job_kwargs)
    output_table.append(result_df)
    return output_table.read(result_df.schema)


def _profile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Profile a table, reporting the data type and completeness of each column."""
    df = read_without_schema(spark, options.data, options.table)
    if not has_parquet_input(spark, options.data, options.table):
        df = profiling.infer_numeric_types(df)
    profile_func = profiling.describe if options.numbers else profiling.column_fill
    return profile_func(df, options.by)


def _shipping_lake(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load raw manifests through the silver and gold layers into the warehouse."""
    warehouse = get_configured_warehouse(spark, f"{options.gold}/warehouse")
    layer_dirs = (options.raw, options.silver, options.gold)
    pipeline_kwargs = {
        "journal_folder": options.journal,
        "table_format": options.table_format,
    }
    counts_df = shipping_lake.run_lake(
        spark, *layer_dirs, warehouse, options.years, **pipeline_kwargs
    )
    return counts_df.orderBy("file_year", "dataset")


def _shipping_gold(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build gold shipments from the existing silver manifests."""
    return shipping_lake.silver_to_gold(
        spark, options.silver, options.gold, options.table_format
    )


def _archive_gold(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the gold aggregates, language breakdown and star schema from existing silver events."""
    samples_df = read_input(spark, options.data, "message_samples")
    layer_dirs = (options.silver, options.gold)
    tables = archive_lake.silver_to_gold(
        spark, *layer_dirs, samples_df, options.table_format
    )
    return archive_lake.count_table_rows(tables)


def _archive_lake(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load event files through the silver layer into the gold aggregates and star schema."""
    layer_dirs = (options.bronze, options.silver, options.gold)
    tables = archive_lake.run_lake(
        spark, *layer_dirs, options.journal, options.table_format
    )
    return archive_lake.count_table_rows(tables)


def _air_lake(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally load new silver files into the air-quality and weather gold tables."""
    layer_dirs = (options.silver, options.gold)
    period = Period(options.year, tuple(options.months))
    if options.append_only:
        air_lake.run_increment(spark, *layer_dirs, period=period)
    else:
        air_lake.run_lake(spark, *layer_dirs, period=period, buckets=options.buckets)
    if options.publish:
        publish(
            spark,
            options.gold,
            get_configured_warehouse(spark, f"{options.gold}/warehouse"),
        )
    return air_lake.get_gold_status(spark, options.gold)


def _get_doc_summary(func: Job) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value
