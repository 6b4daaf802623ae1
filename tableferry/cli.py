"""Command-line interface: ``python -m tableferry JOB DATA_DIR``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

import tableferry
from tableferry.errors import MigrationError, summarize_error
from tableferry.jobs import (
    catalog,
    changes,
    loading,
    partitioning,
    planning,
    quality,
    replication,
    standby,
    validation,
)
from tableferry.session import build_session
from tableferry.storage.folders import Folder

Job = Callable[..., DataFrame]

JOB_MODULES = (
    catalog,
    planning,
    quality,
    loading,
    partitioning,
    validation,
    changes,
    replication,
)

# Maps a job parameter's type annotation to its argparse options.
_OPTIONS = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": "store_true"},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str] | None: {"nargs": "+"},
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions in ``modules``, keyed by name. Defaults to standalone jobs."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job and write or show its result. ``jobs`` defaults to discovered jobs."""
    options = vars(
        _build_parser(jobs or discover_jobs([*JOB_MODULES, standby])).parse_args(argv)
    )
    job = options.pop("job")
    master = options.pop("master")
    output = options.pop("output")
    spark = build_session(master)
    if output and Folder(spark, output).exists():
        raise SystemExit(f"error: {output} already exists")
    try:
        result = job(spark, **options)
    except (MigrationError, AnalysisException) as error:
        raise SystemExit(f"error: {summarize_error(error)}") from error
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=80)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option per job-specific parameter."""
    parser = argparse.ArgumentParser(prog="tableferry", description=tableferry.__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of exports")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; else it is shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            required = parameter.default is parameter.empty
            default = None if required else parameter.default
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=default,
                help=f"default: {default}" if default else None,
                **_OPTIONS[parameter.annotation],
            )
    return parser
