"""Run reporting jobs on a directory of raw tables and inspect their output."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import SparkSession

from tallymill.catalog import JOBS
from tallymill.session import start_session
from tallymill.sources.files import SharedPath
from tallymill.sources.scratch import short_lived_stages
from tallymill.sources.store import Store, publish
from tallymill.sources.tables import SchemaError

RUNNER_PARAMETERS = ("spark", "data_dir", "output_dir")


class CommandError(Exception):
    """A command failure reported to the user as a one-line message."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    command = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    try:
        command.action(command)
    except (CommandError, FileNotFoundError, SchemaError) as error:
        print(f"tallymill: {error}", file=sys.stderr)
        return 1
    return 0


def run_job(
    spark: SparkSession, name: str, data_dir: str, output_dir: str, **options
) -> Store:
    """Run a job with its own ``output_dir``. If it writes no tables itself, publish its result there."""
    job = JOBS[name]
    with short_lived_stages():
        if "output_dir" in inspect.signature(job).parameters:
            job(spark, data_dir, output_dir, **options)
        else:
            publish(job(spark, data_dir, **options), output_dir, name)
    return Store(spark, output_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _name_and_value,
        "metavar": "NAME=VALUE",
    }
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    write_parser = argparse.ArgumentParser(add_help=False, parents=[spark_parser])
    write_parser.add_argument("--input", required=True, help="the folder of raw tables")
    write_parser.add_argument(
        "--output",
        required=True,
        help="each job gets a folder of its name below this one",
    )
    write_parser.add_argument(
        "--option", help="a parameter of the job", **key_value_kwargs
    )
    read_parser = argparse.ArgumentParser(add_help=False, parents=[spark_parser])
    read_parser.add_argument("folder", help="one job's output folder")
    read_parser.add_argument("table", nargs="?", help="default: all of its tables")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command.set_defaults(action=handler)
        return command

    job_arg_kwargs = {
        "choices": JOBS,
        "metavar": "JOB",
        "help": "a name from 'tallymill list'",
    }
    add_command("list", _list)
    add_command("describe", _describe).add_argument("job", **job_arg_kwargs)
    add_command("check", _check, write_parser).set_defaults(
        jobs=["data_quality_report"]
    )
    add_command("run", _run, write_parser).add_argument(
        "jobs", nargs="+", **job_arg_kwargs
    )
    add_command("show", _show, read_parser).add_argument("--rows", type=int, default=20)
    folders_parser = add_command("folders", _folders, read_parser)
    folders_parser.add_argument(
        "--unused",
        action="store_true",
        help="list replaced and uncommitted folders instead",
    )
    return parser


def _list(_command: argparse.Namespace) -> None:
    """List the available jobs with their options and summaries."""
    lines = []
    for category, jobs in groupby(
        JOBS.values(), key=lambda job: job.__module__.split(".")[-2]
    ):
        lines.append(category)
        for job in jobs:
            options = "".join(
                f" [{name}={default}]"
                for name, default in _get_option_defaults(job).items()
            )
            lines += [
                f"  {job.__name__}{options}",
                f"      {inspect.getdoc(job).splitlines()[0]}",
            ]
    sys.stdout.write("\n".join([*lines, ""]))


def _describe(command: argparse.Namespace) -> None:
    """Describe a job's business rules and output."""
    print(inspect.getdoc(JOBS[command.job]))


def _check(command: argparse.Namespace) -> None:
    """Write the data quality report and exit non-zero if any rule fails, so a scheduler can block downstream jobs."""
    [store] = _run(command)
    if (
        failed := store.read("data_quality")
        .filter("NOT passed")
        .orderBy("rule_name")
        .collect()
    ):
        raise CommandError(
            "; ".join(
                f"{rule.rule_name} fails for {rule.failed} of {rule.checked}"
                for rule in failed
            )
        )


def _run(command: argparse.Namespace) -> list[Store]:
    """Run jobs sequentially."""
    options = {
        name: _parse_job_options(JOBS[name], dict(command.option))
        for name in command.jobs
    }
    spark = start_session("tallymill", dict(command.conf))
    stores = []
    for name in command.jobs:
        store = run_job(
            spark,
            name,
            command.input,
            f"{command.output.rstrip('/')}/{name}",
            **options[name],
        )
        print(
            f"{store.root} holds {', '.join(SharedPath(spark, store.root).names('[a-z]*')) or 'no tables'}"
        )
        stores.append(store)
    return stores


def _show(command: argparse.Namespace) -> None:
    """Print the first rows of stored tables."""
    store, table_names = _resolve_stored_tables(command)
    for name in table_names:
        print(name)
        store.read(name).show(command.rows, truncate=40)


def _folders(command: argparse.Namespace) -> None:
    """Print the current data directories of stored tables, for use by external tools."""
    store, table_names = _resolve_stored_tables(command)
    for name in table_names:
        for folder in (
            store.unused_folders(name) if command.unused else store.used_folders(name)
        ):
            print(folder)


def _resolve_stored_tables(command: argparse.Namespace) -> tuple[Store, list[str]]:
    store = Store(
        start_session("tallymill", dict(command.conf)), command.folder.rstrip("/")
    )
    table_names = [name for name in store.tables if command.table in (None, name)]
    if not table_names:
        raise CommandError(
            f"{store.root} holds {', '.join(store.tables) or 'no tables'}"
        )
    return store, table_names


def _get_option_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameters[name].default
        for name in parameters
        if name not in RUNNER_PARAMETERS
    }


def _parse_job_options(
    job: Callable, raw_options: Mapping[str, str]
) -> dict[str, object]:
    """Cast each option to the type of its default value."""
    defaults = _get_option_defaults(job)
    if unknown := raw_options.keys() - defaults.keys():
        raise CommandError(f"{job.__name__} has no option {', '.join(sorted(unknown))}")
    try:
        return {name: type(defaults[name])(text) for name, text in raw_options.items()}
    except ValueError as error:
        raise CommandError(f"{job.__name__}: {error}") from error


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
