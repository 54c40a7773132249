"""Command-line interface. Each function in ``commands.ALL_COMMANDS`` becomes a subcommand.

Function parameters map to CLI options, and those without a default are required. The ``lake``,
``raw`` and ``suite`` parameters are each built from a group of options.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from hemline import commands
from hemline.functions.encodings import DETECT, LATIN_1, UTF_8
from hemline.ingest.raw import RAW_FORMATS, RawSource
from hemline.jobs.workflow import STAGES
from hemline.lake import Lake
from hemline.plans.rules import Rules
from hemline.quality.checks import BRONZE_CHECKS, CheckSuite, RowRule
from hemline.runtime import DataError, start_session


def _choice_kwargs(choices) -> dict:
    return {"choices": list(choices), "metavar": "NAME", "help": "one of %(choices)s"}


_OPTIONS = {
    "processed": {"help": "the root of the lake"},
    "rules": {
        **_choice_kwargs(rule.name for rule in fields(Rules)),
        "nargs": "+",
        "help": "how this lake departs from the standard layers: any of %(choices)s",
    },
    "raw": {"help": "where the uploads are"},
    "raw_format": {
        "choices": RAW_FORMATS,
        "help": "; ".join(
            f"{name}: {description}" for name, description in RAW_FORMATS.items()
        ),
    },
    "encoding": {
        "help": f"of the uploads: {UTF_8}, {DETECT}, or one-byte such as {LATIN_1}"
    },
    "run_date": {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD; today in UTC if not given",
    },
    "only": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the dates of the loads to process",
    },
    "results": {"help": "where quality reports and metrics go"},
    "min_rows": {"type": int, "help": "the fewest rows that pass"},
    "tolerance": {"type": float, "help": "the share of rows that may fail each check"},
    "reject": {
        "action": "append",
        "nargs": 2,
        "metavar": ("NAME", "CONDITION"),
        "help": "a further check, which rows that meet the SQL condition fail",
    },
    "output": {"help": "the folder to write"},
    "database": {"help": "the catalog database"},
    "raw_csv": {
        "help": "a folder of listings from the recode command, to register as table raw"
    },
    "buckets": {
        "type": int,
        "help": "how many; one per shuffle partition if not given",
    },
    "table": {
        "help": "a catalog table to read in place of the layer, such as a bucketed one"
    },
    "rows_per_file": {"type": int, "help": "the most rows in one file"},
    "start_at": {"choices": STAGES, "help": "the stage to resume from"},
    "incremental": {
        "action": "store_true",
        "help": "do not read the earlier loads again",
    },
    "repair": {"action": "store_true", "help": "restore garbled accents first"},
    "clean": {
        "action": "store_true",
        "help": "mend garbled cells and delete invisible characters",
    },
    "loadable": {
        "action": "store_true",
        "help": "skip the files that lack a column bronze needs",
    },
    "run": {"help": "a run's date and its number on that date, such as 2024-03-04.2"},
    "archive": {"help": "the folder that keeps expired loads"},
    "retention_days": {
        "type": int,
        "help": "how much older than the newest a load may be",
    },
    "every": {
        "help": "a trigger interval such as '5 minutes'; without it, catch up and stop"
    },
    "name": _choice_kwargs(commands.REPORTS),
    "audit": _choice_kwargs([*commands.RAW_AUDITS, *commands.FILE_AUDITS]),
    "mart": _choice_kwargs(commands.CURATED_MARTS),
    "model": _choice_kwargs(commands.MODELS),
    "job": _choice_kwargs(commands.STREAMS),
    "source": {"help": "the folder in which new files arrive"},
    "statement": {"help": "SQL over the tables and views that the command registers"},
}


def _lake(spark: SparkSession, processed: str, rules: Sequence[str] = ()) -> Lake:
    return Lake(spark, processed, rules=Rules(**dict.fromkeys(rules, True)))


def _raw(raw: str, raw_format: str = "csv", encoding: str = LATIN_1) -> RawSource:
    return RawSource(raw, raw_format, encoding)


def _suite(
    min_rows: int = BRONZE_CHECKS.min_rows,
    tolerance: float = 0.0,
    reject: list | None = None,
) -> CheckSuite:
    custom_rules = (
        RowRule(name, f"{name}_rows", condition) for name, condition in reject or ()
    )
    return CheckSuite(min_rows, (*BRONZE_CHECKS.rules, *custom_rules), tolerance)


_OPTION_GROUPS = {"lake": _lake, "raw": _raw, "suite": _suite}


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())


def _call_with_options(function: Callable, options: dict):
    return function(
        *(options[parameter.name] for parameter in _get_parameters(function))
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name != "spark":
        required = parameter.default is parameter.empty
        argument_kwargs = (
            {"required": True} if required else {"default": parameter.default}
        )
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(flag, **_OPTIONS[parameter.name], **argument_kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="hemline", description="Run a job of the listing lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.ALL_COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in _get_parameters(command):
            group_builder = _OPTION_GROUPS.get(parameter.name)
            for option in (
                _get_parameters(group_builder) if group_builder else [parameter]
            ):
                _add_option(subparser, option)
    return parser


def _run_command(command: Callable[..., None], **options) -> None:
    options["spark"] = start_session(f"hemline {command.__name__}")
    for parameter in _get_parameters(command):
        if parameter.name in _OPTION_GROUPS:
            options[parameter.name] = _call_with_options(
                _OPTION_GROUPS[parameter.name], options
            )
    _call_with_options(command, options)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on ``DataError``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hemline").setLevel(logging.INFO)
    try:
        _run_command(**vars(args))
    except DataError as error:
        print(f"hemline: {error}", file=sys.stderr)
        return 1
    return 0
