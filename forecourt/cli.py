"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from forecourt.jobs import JOBS
from forecourt.session import build_session, local_session
from forecourt.sources.messages import MessageSink
from forecourt.sources.tables import write_table

Jobs = Mapping[str, Sequence[Callable]]

_DESCRIPTION = "Load, deduplicate, grade and publish car ads."

# argparse options by type annotation. Parameters of other types can only be set from Python.
_ARGUMENT_OPTIONS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "+"},
    "MessageSink": {
        "type": MessageSink.at,
        "help": "a folder, or kafka://SERVERS/TOPIC",
    },
}

# Required on the CLI: jobs otherwise write to the scratch directory, which is deleted on exit.
_DESTINATIONS = ("output_dir", "sink")


def _format_job_overview(jobs: Jobs) -> str:
    lines = []
    for category, category_jobs in jobs.items():
        lines += [f"{category}:", *(f"  {job.__name__}" for job in category_jobs), ""]
    return "\n".join(lines)


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in inspect.signature(job).parameters.values():
        type_options = _ARGUMENT_OPTIONS_BY_TYPE.get(
            parameter.annotation.replace(" | None", "")
        )
        if type_options is None:
            continue
        if parameter.default is parameter.empty or parameter.name in _DESTINATIONS:
            subparser.add_argument(parameter.name, **type_options)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            default_options = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            subparser.add_argument(flag, **default_options, **type_options)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def build_parser(
    jobs: Jobs = JOBS, purpose: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    group = common.add_argument_group("session and result")
    group.add_argument("--local", type=int, metavar="CORES", help="run on this machine")
    group.add_argument("--conf", type=_setting, action="append", metavar="KEY=VALUE")
    group.add_argument("--save", metavar="DIR", help="store the result as Parquet")
    group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="default: 20"
    )

    parser = argparse.ArgumentParser(
        prog="forecourt",
        description=f"{purpose} JOB --help explains a job.",
        epilog=_format_job_overview(jobs),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for category_jobs in jobs.values():
        for job in category_jobs:
            subparser = subparsers.add_parser(
                job.__name__, description=job.__doc__, parents=[common]
            )
            subparser.set_defaults(job=job)
            _add_job_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, purpose: str = _DESCRIPTION
) -> None:
    arguments = vars(build_parser(jobs, purpose).parse_args(argv))
    job, cores, conf, save_path, show_rows = map(
        arguments.pop, ("job", "local", "conf", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)

    settings = dict(conf or ())
    spark = (
        local_session(cores, settings) if cores else build_session(settings=settings)
    )
    job_output = job(spark, **arguments)
    result = job_output if isinstance(job_output, DataFrame) else job_output.result()
    if save_path:
        result = write_table(result, save_path)
    if show_rows:
        result.show(show_rows)
