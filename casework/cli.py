"""Command-line interface: ``casework run`` for an end-to-end run, plus one subcommand per job.

Options are generated from each job's keyword-only parameters, so the two stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from casework.catalog import JOBS
from casework.plans.runs.end_to_end import run
from casework.session import build_session
from casework.sources.endpoint import PagedEndpoint
from casework.sources.lookups import LiveLookups
from casework.streaming.runner import Pace

_TYPE_PARSERS = {
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
}

# Object-valued parameters: parameter name -> (class, {option: (field, help text)}).
_OBJECT_OPTIONS = {
    "endpoint": (
        PagedEndpoint,
        {
            "source_url": ("url", "download the feeds from this SQL endpoint"),
            "request_table": ("request_table", "the endpoint's table of requests"),
            "violation_table": (
                "violation_table",
                "the endpoint's table of violations",
            ),
            "calls_per_second": ("calls_per_second", "the endpoint's rate limit"),
            "pages_per_task": (
                "pages_per_task",
                "the pages that each task fetches between saves",
            ),
        },
    ),
    "lookup": (
        LiveLookups,
        {
            "lookup_url": (
                "base_url",
                "resolve addresses by appending them to this URL",
            ),
            "max_calls": ("max_calls", "the most lookups under way at once"),
            "lookups_per_save": (
                "batch_size",
                "the lookups that are made between saves",
            ),
        },
    ),
    "pace": (
        Pace,
        {
            "files_per_batch": (
                "files_per_batch",
                "the most new files of an input in one batch",
            ),
            "every": (
                "every",
                "keep running and look for new files this often, e.g. '1 minute'",
            ),
        },
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show or save its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        job_kwargs = build_job_kwargs(args)
    except TypeError:
        parser.error("the options of a remote service need its URL")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casework").setLevel(args.log_level)

    with build_session(f"casework {args.job.__name__}") as spark:
        result = args.job(spark, args.data_dir, **job_kwargs)
        if not isinstance(result, DataFrame):
            return
        if args.save_as:
            result.write.parquet(args.save_as)
        else:
            result.show(args.show, truncate=80)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        "casework",
        description="Measure how often service requests are followed by violations.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (run, *JOBS):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        for parameter in _get_keyword_parameters(job):
            _add_options(subparser, parameter)
        if job is not run:
            subparser.add_argument(
                "--save-as", help="write the result to this new Parquet folder"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="or print this many rows"
            )
        levels = ("DEBUG", "INFO", "WARNING", "ERROR")
        subparser.add_argument(
            "--log-level", type=str.upper, choices=levels, default="INFO"
        )
    return parser


def build_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Build the selected job's keyword arguments from the parsed CLI arguments."""
    provided = {name: value for name, value in vars(args).items() if value is not None}
    for name, (cls, fields) in _OBJECT_OPTIONS.items():
        values = {
            field: provided[option]
            for option, (field, _) in fields.items()
            if option in provided
        }
        if values:
            provided[name] = cls(**values)
    names = [parameter.name for parameter in _get_keyword_parameters(args.job)]
    return {name: provided[name] for name in names if name in provided}


def _get_keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    def add_option(name: str = parameter.name, **kwargs: object) -> None:
        parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)

    if parameter.name in _OBJECT_OPTIONS:
        cls, fields = _OBJECT_OPTIONS[parameter.name]
        for option, (field, help_text) in fields.items():
            add_option(
                option,
                type=_get_type_parser(cls.__annotations__[field]),
                help=help_text,
            )
    elif parameter.name == "output_dir":
        add_option(
            required=True, help="the folder for the job's tables, models and report"
        )
    elif parameter.name == "run_time":
        add_option(
            type=datetime.fromisoformat, default=datetime.now(UTC), help="default: now"
        )
    elif parameter.annotation is bool:
        add_option(action="store_true")
    elif parameter.annotation == Sequence[str]:
        add_option(nargs="+")
    else:
        add_option(
            type=_get_type_parser(parameter.annotation),
            help=f"default: {parameter.default}",
        )


def _get_type_parser(annotation: object) -> Callable[[str], object]:
    """Return the parser for a ``T`` or ``T | None`` annotation, falling back to ``str``."""
    return next(
        (
            parse
            for type_, parse in _TYPE_PARSERS.items()
            if annotation in (type_, type_ | None)
        ),
        str,
    )
