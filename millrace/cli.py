"""Command-line interface that exposes each job in :mod:`millrace.commands` as a subcommand."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

import millrace
from millrace.commands import COMMANDS
from millrace.session import build_session

OPTION_HELP = {
    "every": "keep running and look for new files this often, e.g. '1 hour'; otherwise stop when caught up"
}


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(command, eval_str=True).parameters.values())[1:]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    parse = datetime.fromisoformat if param_type is datetime else param_type
    if parameter.kind is parameter.KEYWORD_ONLY:
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag,
            type=parse,
            default=parameter.default,
            help=OPTION_HELP.get(parameter.name),
        )
    else:
        parser.add_argument(
            parameter.name,
            type=parse,
            nargs="+" if parameter.kind is parameter.VAR_POSITIONAL else 1,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands from each command's signature and docstring."""
    parser = argparse.ArgumentParser(prog="millrace", description=millrace.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        for parameter in _get_command_parameters(command):
            _add_parameter(subparser, parameter)
        if inspect.signature(command, eval_str=True).return_annotation is DataFrame:
            subparser.add_argument(
                "--save",
                metavar="PATH",
                help="write the whole result to a new Parquet table",
            )
        subparser.set_defaults(command=command)
    return parser


def _run_command(args: argparse.Namespace, spark: SparkSession) -> Any:
    positional_args, kwargs = [], {}
    for parameter in _get_command_parameters(args.command):
        if parameter.kind is parameter.KEYWORD_ONLY:
            kwargs[parameter.name] = getattr(args, parameter.name)
        else:
            positional_args.extend(getattr(args, parameter.name))
    return args.command(spark, *positional_args, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and preview or save its result. Exceptions propagate so schedulers see a non-zero exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(millrace.__name__).setLevel(logging.INFO)
    result = _run_command(args, SparkSession.getActiveSession() or build_session())
    if not isinstance(result, DataFrame):
        print("done" if result is None else result)
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)
