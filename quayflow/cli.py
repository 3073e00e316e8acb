"""Run the shipment jobs and manage their tables."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from argparse import Namespace as Arguments
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from quayflow.jobs import JOB_GROUPS, Job, get_all_jobs, discover_jobs, summary
from quayflow.layouts import NUMBER, TEXT, FieldType
from quayflow.runtime import build_session, materialize
from quayflow.sources.namespace import Namespace
from quayflow.streaming.runner import TriggerConfig


def hours(text: str) -> timedelta:
    """Parse a duration in hours, such as ``1.5``."""
    return timedelta(hours=float(text))


def fields(text: str) -> dict[str, FieldType]:
    """Read a list of typed fields, such as ``teu:number,agent:text``."""
    field_types = {field_type.json_type: field_type for field_type in (NUMBER, TEXT)}
    specs = [field.partition(":") for field in text.split(",") if field]
    if any(type_name not in field_types for _, _, type_name in specs):
        raise ArgumentTypeError("write each field as NAME:number or NAME:text")
    return {name: field_types[type_name] for name, _, type_name in specs}


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry in ``name=value`` format."""
    name, value = text.split("=", 1)
    return name, value


# (metavar, parser) for job-specific options, keyed by the type of the default value.
_OPTION_TYPES = {
    str: ("NAME", str),
    int: ("N", int),
    float: ("NUMBER", float),
    date: ("YYYY-MM-DD", date.fromisoformat),
    timedelta: ("HOURS", hours),
    dict: ("NAME:TYPE,...", fields),
}


def list_jobs(_arguments: Arguments) -> None:
    """List the available jobs."""
    for group, modules in JOB_GROUPS.items():
        print(group)
        for name, job in discover_jobs(*modules).items():
            print(f"  {name:30}{summary(job)}")


def run_job(arguments: Arguments) -> None:
    """Run one job and show or save its result."""
    job_args = {**vars(arguments), "spark": _get_or_create_session(arguments)}
    if "max_files" in job_args:
        job_args["pace"] = TriggerConfig(arguments.max_files, arguments.interval)
    parameters = inspect.signature(arguments.job).parameters
    result = arguments.job(**{name: job_args[name] for name in parameters})
    if arguments.fail_if:
        result = materialize(result)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)
    if arguments.fail_if and (failures := result.where(arguments.fail_if).count()):
        raise SystemExit(
            f"{failures} rows of the result meet the condition {arguments.fail_if}"
        )


def list_tables(arguments: Arguments) -> None:
    """List the stored tables with their versions, progress and unused directories."""
    namespace = Namespace(_get_or_create_session(arguments), arguments.namespace)
    for table in namespace.all_tables():
        print(f"{table.path}: version {table.version}, notes {dict(table.notes)}")
        for folder in table.unused_folders():
            print(f"  unused: {folder}")


def compact_tables(arguments: Arguments) -> None:
    """Compact each table into a single plain Parquet directory and print its path."""
    for table in Namespace(
        _get_or_create_session(arguments), arguments.namespace
    ).all_tables():
        print(*table.compact().folders)


def publish_tables(arguments: Arguments) -> None:
    """Register the stored tables in a catalog database. Later writes keep the catalog in sync."""
    namespace = Namespace(_get_or_create_session(arguments), arguments.namespace)
    print(*namespace.publish(arguments.database), sep="\n")


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each job is a subcommand of ``run``, with its parameters as options."""
    parser = ArgumentParser(prog="quayflow", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--conf",
        action="append",
        type=setting,
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for name, command in {
        "jobs": list_jobs,
        "run": run_job,
        "tables": list_tables,
        "compact": compact_tables,
        "publish": publish_tables,
    }.items():
        commands[name] = subparsers.add_parser(name, help=command.__doc__)
        commands[name].set_defaults(command=command)

    for name in ("tables", "compact", "publish"):
        commands[name].add_argument(
            "--namespace", required=True, help="folder of the tables"
        )
    commands["publish"].add_argument("--database", required=True)

    jobs = commands["run"].add_subparsers(
        required=True, metavar="JOB", help="see 'quayflow jobs'"
    )
    for name, job in get_all_jobs().items():
        job_parser = jobs.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_job_options(job_parser, job)
    return parser


def _add_job_options(parser: ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    source_help = "a Parquet folder, catalog:DATABASE, landing:FOLDER or lake:NAMESPACE"
    parser.add_argument("--source", required=True, help=source_help)
    parser.add_argument(
        "--output", help="save the result as Parquet in this new folder"
    )
    parser.add_argument(
        "--fail-if",
        metavar="SQL",
        help="exit with an error if a result row meets this condition",
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name == "namespace":
            parser.add_argument(
                "--namespace", required=True, help="folder of the stored tables"
            )
        elif name == "pace":
            parser.add_argument(
                "--max-files", type=int, help="most input files per increment"
            )
            parser.add_argument(
                "--interval", help="keep running, such as every '1 minute'"
            )
        else:
            metavar, parse_value = _OPTION_TYPES[type(parameter.default)]
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, type=parse_value, default=parameter.default, metavar=metavar
            )


def _get_or_create_session(arguments: Arguments) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        arguments.master, dict(arguments.conf or [])
    )


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayflow").setLevel(logging.INFO)
    arguments.command(arguments)
