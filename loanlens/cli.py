"""Command-line interface: ``python -m loanlens JOB DATA_DIR [options]``."""

import argparse
import inspect
import json
from collections.abc import Sequence
from typing import get_args

from loanlens.catalog import JOBS
from loanlens.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job keyword parameter."""
    parser = argparse.ArgumentParser(
        prog="loanlens", description="Credit-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--result", help="new folder for the result; without it, show rows"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            is_string = parameter.annotation in (str, str | None)
            has_scalar_default = (
                is_string
                or not get_args(parameter.annotation)
                or parameter.default is None
            )
            default_help = (
                parameter.default
                if has_scalar_default
                else f"{json.dumps(parameter.default)}, as JSON"
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=str if is_string else json.loads,
                default=parameter.default,
                help=f"default: {default_help}",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either write its result to Parquet or print it."""
    options = vars(build_parser().parse_args(argv))
    job_name, master, output_path = (
        options.pop(name) for name in ("job", "master", "result")
    )
    result = JOBS[job_name](build_session(master), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)
