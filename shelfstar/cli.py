"""Run any job from the command line: ``python -m shelfstar JOB DATA_DIR``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shelfstar import learning, plans, streaming
from shelfstar.session import build_session
from shelfstar.sources.scratch import scratch_scope

Job = Callable[..., DataFrame]


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# A job exposes an option only if it has a parameter of the same name.
_OPTIONS = {
    "output_dir": {
        "help": "where to keep the job's tables; without it they are discarded"
    },
    "load_time": {
        "type": _instant,
        "help": "ISO time that identifies the load; default: now",
    },
    "moments": {"type": _instant, "nargs": "+", "help": "ISO times to look back to"},
    "period": {
        "type": _instant,
        "nargs": 2,
        "help": "ISO times of its start and its end",
    },
    "strict": {
        "action": "store_true",
        "help": "declare size limits and references too",
    },
    "base_url": {"help": "address of the site that the folder is a plain copy of"},
    "run_id": {"type": int, "help": "crawl run to file the imported rows under"},
    "sql_file": {"help": "file of SQL statements separated by semicolons"},
    "table": {"help": "name of the database table"},
}


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions that require exactly ``spark`` and ``data_dir``."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        parameters = inspect.signature(function).parameters.values()
        required = [param.name for param in parameters if param.default is param.empty]
        if required == ["spark", "data_dir"] and not name.startswith("_"):
            jobs[name] = function
    return jobs


def find_jobs() -> dict[str, Job]:
    """Discover all book catalogue jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming, learning):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def parse_arguments(
    argv: Sequence[str] | None, jobs: dict[str, Job] | None = None
) -> argparse.Namespace:
    """Parse the command line into the selected ``job`` and its arguments."""
    parser = argparse.ArgumentParser(
        prog="shelfstar", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or find_jobs()).items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder holding the input tables or files"
        )
        subparser.add_argument(
            "--save", help="new folder to write the result to, instead of showing it"
        )
        for option in sorted(_OPTIONS.keys() & inspect.signature(job).parameters):
            flag = f"--{option.replace('_', '-')}"
            default = datetime.now(UTC) if option == "load_time" else argparse.SUPPRESS
            subparser.add_argument(flag, default=default, **_OPTIONS[option])
    return parser.parse_args(argv)


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    with scratch_scope(spark):
        result = args.job(spark, args.data_dir, **options)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(truncate=60)


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the ``shelfstar`` CLI. ``jobs`` defaults to the book catalogue jobs."""
    args = parse_arguments(argv, jobs)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfstar").setLevel(logging.INFO)
    with build_session() as spark:
        run_job(spark, args)
