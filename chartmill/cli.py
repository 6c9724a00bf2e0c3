"""Command-line interface: ``python -m chartmill list`` and ``python -m chartmill run JOB --data DIR``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from chartmill.functions.dates import DateRange
from chartmill.jobs import all_jobs
from chartmill.session import build_session, embedded_metastore_settings
from chartmill.streaming.runner import TriggerConfig
from chartmill.warehouse import WorkSchema


def parse_option(text: str, annotation: object) -> object:
    """Parse a command-line value according to the job parameter's type annotation.

    Date ranges are a year or ``first..last``, lists are comma-separated, and a trigger config is a JSON object.
    """
    if annotation is DateRange:
        if text.isdecimal():
            return DateRange.year(int(text))
        first, _, last = text.partition("..")
        return DateRange(
            date.fromisoformat(first), date.fromisoformat(last) if last else None
        )
    if annotation is TriggerConfig:
        return TriggerConfig(**json.loads(text))
    if annotation is date:
        return date.fromisoformat(text)
    if annotation in (int, float, bool):
        return annotation(json.loads(text))
    if get_origin(annotation) is Sequence:
        return [
            parse_option(part, *get_args(annotation))
            for part in text.split(",")
            if part
        ]
    return text


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    return dict(assignment.partition("=")[::2] for assignment in assignments)


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return {
        name: p
        for name, p in inspect.signature(job).parameters.items()
        if p.kind is p.KEYWORD_ONLY
    }


def _create_session(given: argparse.Namespace) -> SparkSession:
    metastore_conf = (
        embedded_metastore_settings(given.metastore) if given.metastore else {}
    )
    return build_session(given.master, metastore_conf | _parse_assignments(given.conf))


def _open_work_schema(given: argparse.Namespace) -> WorkSchema:
    return WorkSchema(_create_session(given), given.schema, given.work_dir)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _describe_job(given: argparse.Namespace) -> None:
    job = all_jobs()[given.job]
    print(inspect.getdoc(job), end="\n\n")
    for name, parameter in _get_job_parameters(job).items():
        default = (
            "required"
            if parameter.default is parameter.empty
            else f"default {parameter.default!r}"
        )
        print(f"--option {name}=...  ({default})")


def _run(given: argparse.Namespace) -> None:
    job = all_jobs()[given.job]
    raw_options = _parse_assignments(given.option)
    params = _get_job_parameters(job)
    if unknown := sorted(set(raw_options) - set(params)):
        raise SystemExit(
            f"{given.job} has no option {', '.join(unknown)}; it takes {', '.join(params) or 'none'}"
        )
    options = {
        name: parse_option(text, params[name].annotation)
        for name, text in raw_options.items()
    }
    signature = inspect.signature(job)
    if given.work_dir and "work" in signature.parameters:
        options["work"] = _open_work_schema(given)
    inputs = [given.data] if given.data else []
    try:
        signature.bind("the session", *inputs, **options)
    except TypeError as error:
        raise SystemExit(
            f"{given.job} does not fit --data, --work-dir and --option as given: {error}"
        ) from None
    result = job(_create_session(given), *inputs, **options)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(truncate=40)


def _list_unused_folders(given: argparse.Namespace) -> None:
    for folder in _open_work_schema(given).unused_folders():
        print(folder)


def _drop_schema(given: argparse.Namespace) -> None:
    _open_work_schema(given).drop()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "chartmill", description="Migrate, load and profile health records on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs, "name every job, with one line on what it does")
    describe = add_command("describe", _describe_job, "explain one job and its options")
    run = add_command("run", _run, "run one job")
    unused = add_command(
        "unused",
        _list_unused_folders,
        "list the folders that a work schema's tables no longer use",
    )
    drop = add_command(
        "drop", _drop_schema, "remove a work schema and its tables from the catalog"
    )

    for subparser in (describe, run):
        subparser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--data", help="the input folder; jobs on stored tables take none")
    run.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    for subparser in (run, unused, drop):
        subparser.add_argument(
            "--work-dir",
            required=subparser is not run,
            help="the shared folder of the work tables",
        )
        subparser.add_argument(
            "--schema",
            default="work",
            required=subparser is drop,
            help="their catalog schema",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--metastore",
            help="without a cluster's catalog, a local folder to keep one in",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("chartmill").setLevel(logging.INFO)
    args = _parser().parse_args(argv)
    args.action(args)
