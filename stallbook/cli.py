"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from stallbook.jobs import JOBS
from stallbook.plans.ledger.load import look_up_ledger_lines
from stallbook.plans.ledger.repair import repair_ledger
from stallbook.plans.orders.evidence import look_up_orders
from stallbook.plans.profit.rate_screening import screen_rate_workbooks
from stallbook.session import build_session, temporary_tables
from stallbook.sources.files import pack_landed_files, read_json_dump

# Unlike jobs, utilities need more than the input directory: files to read, or an already populated output directory.
UTILITY_COMMANDS = (
    pack_landed_files,
    read_json_dump,
    repair_ledger,
    screen_rate_workbooks,
    look_up_orders,
    look_up_ledger_lines,
)
COMMANDS = JOBS | {command.__name__: command for command in UTILITY_COMMANDS}

# A scheduled job must never fall back to the library's default date or to a temporary directory.
_REQUIRED_PARAMETERS = ("data_dir", "output_dir", "as_of", "refreshed_at")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in the arguments and show or save its result."""
    arguments = vars(build_parser().parse_args(argv))
    job_name, master, output_path, num_rows = (
        arguments.pop(name) for name in ("job", "master", "save_to", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stallbook").setLevel(logging.INFO)
    spark = build_session(master)
    with temporary_tables(spark):
        result = COMMANDS[job_name](spark, **arguments)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(num_rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job and utility."""
    parser = argparse.ArgumentParser(
        prog="stallbook", description="Run a seller analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(COMMANDS.items()):
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--save-to", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print otherwise"
        )
    return parser


class _NameValue(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        option_kwargs = {"action": "store_true"}
    elif typing.get_origin(param_type) is Mapping:
        option_kwargs = {"action": _NameValue, "nargs": "+", "metavar": "NAME=VALUE"}
    elif typing.get_origin(param_type) is Sequence:
        option_kwargs = {
            "type": _get_type_converter(typing.get_args(param_type)[0]),
            "nargs": "+",
        }
    else:
        option_kwargs = {"type": _get_type_converter(param_type)}
    required = (
        parameter.name in _REQUIRED_PARAMETERS or parameter.default is parameter.empty
    )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=argparse.SUPPRESS,
        help=(
            None
            if required or parameter.default is None
            else f"default: {parameter.default}"
        ),
        **option_kwargs,
    )


def _get_type_converter(param_type: type) -> Callable[[str], object]:
    return param_type.fromisoformat if param_type in (date, datetime) else param_type
