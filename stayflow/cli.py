"""Command-line interface. Job failures propagate so the scheduler sees a non-zero exit code."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stayflow.commands import COMMANDS
from stayflow.config import TARGET_SETTINGS, Config, read_config
from stayflow.feeds import FEEDS
from stayflow.queries import QUERIES
from stayflow.scratch import materialize
from stayflow.session import build_session

MAX_DISPLAY_ROWS = 50
MAX_DISPLAY_CHARS = 60

# Maps each command parameter name to its argparse flag and options.
ARGUMENTS = {
    "feed": ("feed", {"help": "bookings, payments or reviews"}),
    "source": ("source", {"help": "a landing folder, or one daily file"}),
    "landing": ("landing", {"help": "the landing folder"}),
    "data_dir": (
        "data_dir",
        {"help": "the folder of stored tables, each named NAME.parquet"},
    ),
    "name": (
        "name",
        {"choices": QUERIES, "metavar": "name", "help": "see 'stayflow queries'"},
    ),
    "statement": (
        "statement",
        {
            "help": "for example: SELECT count(*) FROM Booking JOIN Listings USING (listingId)"
        },
    ),
    "feeds": ("--feeds", {"nargs": "+", "help": "default: all that are configured"}),
    "days": (
        "--days",
        {"type": date.fromisoformat, "nargs": "+", "help": "YYYY-MM-DD; default: all"},
    ),
    "rerun": ("--rerun", {"action": "store_true", "help": "load finished dates again"}),
    "feed_tables": (
        "--feed-tables",
        {"action": "store_true", "help": "check the feeds' own tables instead"},
    ),
    "end_waits": (
        "--end-waits",
        {"action": "store_true", "help": "report waiting bookings as unpaid"},
    ),
    **{
        feed.name: (
            feed.name,
            {"help": f"the folder in which {feed.name} arrive as Parquet"},
        )
        for feed in FEEDS
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="stayflow", description="Load, check and report on rental feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        _add_command(subparsers, command)
    cli_args = vars(parser.parse_args(argv))
    try:
        config = read_config(cli_args["config"]) if cli_args.get("config") else Config()
        command_args = _resolve_arguments(cli_args, config)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stayflow").setLevel(logging.INFO)
    if "spark" in command_args:
        command_args["spark"] = spark or build_session(settings=config.spark_settings)
    result_df = cli_args["command"](**command_args)
    if result_df is not None:
        _output_result(result_df, cli_args["output"], cli_args["fail_if"])


def _output_result(
    result_df: DataFrame, output_path: str | None, fail_if: str | None
) -> None:
    if output_path:
        result_df.write.parquet(output_path)
        result_df = result_df.sparkSession.read.schema(result_df.schema).parquet(
            output_path
        )
    if fail_if:
        violations_df = materialize(result_df.filter(fail_if))
        if count := violations_df.count():
            violations_df.show(MAX_DISPLAY_ROWS, truncate=MAX_DISPLAY_CHARS)
            raise SystemExit(f"stayflow: rows with {fail_if}: {count}")
    elif not output_path:
        result_df.show(MAX_DISPLAY_ROWS, truncate=MAX_DISPLAY_CHARS)


def _add_command(subparsers, command: Callable) -> None:
    summary = inspect.getdoc(command)
    signature = inspect.signature(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"), help=summary, description=summary
    )
    parser.set_defaults(command=command)
    for flag, options in (
        ARGUMENTS[name] for name in signature.parameters if name in ARGUMENTS
    ):
        parser.add_argument(flag, **options)
    if "spark" in signature.parameters:
        parser.add_argument(
            "--config", help="a TOML file with targets, feeds and Spark settings"
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing its start",
        )
        parser.add_argument(
            "--fail-if",
            metavar="CONDITION",
            help="exit with an error if a result row meets this SQL",
        )
    if "targets" in signature.parameters:
        group = parser.add_argument_group(
            "targets", "These go before --config. Folders default to ROOT/NAME."
        )
        for name in TARGET_SETTINGS:
            group.add_argument(f"--{name}")


def _resolve_arguments(cli_args: dict[str, Any], config: Config) -> dict[str, Any]:
    """Build the command's keyword arguments, resolving feed names and paths to configured feeds and targets."""
    parameters = inspect.signature(cli_args["command"]).parameters
    command_args = {name: cli_args.get(name) for name in parameters}
    if "feed" in parameters:
        command_args["feed"] = config.feed(cli_args["feed"])
    if "feeds" in parameters:
        command_args["feeds"] = [
            config.feed(name) for name in cli_args["feeds"] or ()
        ] or config.feeds
    if "targets" in parameters:
        command_args["targets"] = config.targets(
            **{name: cli_args[name] for name in TARGET_SETTINGS if cli_args[name]}
        )
        if (
            command_args["targets"] is None
            and parameters["targets"].default is inspect.Parameter.empty
        ):
            raise ValueError("say where to write, with --root or in --config")
    return command_args
