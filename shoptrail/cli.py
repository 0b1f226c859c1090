"""Command-line interface: ``python -m shoptrail <job> <source> [options]``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from shoptrail.operators.tasks import TaskError
from shoptrail.plans import (
    audiences,
    backlog,
    category_reports,
    estimates,
    incremental,
    ingest,
    keyword_reports,
    page_reports,
    page_tasks,
    predictions,
    product_reports,
    session_reports,
    session_tasks,
    user_reports,
)
from shoptrail.session import PERSISTENT_CATALOG, build_session, read_settings
from shoptrail.sources.tables import SchemaMismatch
from shoptrail.streaming import activity, conversion, feed, orders, sessions

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Find the modules' public functions whose first parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


JOBS = discover_jobs(
    *(session_tasks, page_tasks, backlog, audiences, ingest, incremental),
    *(
        session_reports,
        category_reports,
        product_reports,
        page_reports,
        keyword_reports,
    ),
    *(
        user_reports,
        estimates,
        predictions,
        feed,
        activity,
        sessions,
        conversion,
        orders,
    ),
)

_OPTIONS = {
    "output": (str, "folder for the job's tables; task jobs also take a JDBC URL"),
    "task_id": (int, "the task to run (default: the first runnable one)"),
    "tasks_from": (str, "source or JDBC URL of the task table (default: the source)"),
    "catalog": (
        str,
        "database of the Hive catalog that the source's tables are entered into",
    ),
    "tokenizers": (str, "folder of the vocabulary files (default: $TOKENIZER_DIR)"),
    "loads": (int, "how many loads the log is divided into"),
    "size": (int, "the most sessions to draw"),
    "per_minute": (int, "actions in one minute from which a session counts as a robot"),
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's parameters."""
    parser = argparse.ArgumentParser("shoptrail", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "source", help="folder of the input tables, or catalog:<database>"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            arg_type, help_text = _OPTIONS[param.name]
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(
                flag, type=arg_type, default=param.default, help=help_text
            )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--settings", help="file of Spark settings, such as the database's"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job, and save its result or show the first rows."""
    args = vars(build_parser(jobs).parse_args(argv))
    name, save_path, settings_file = (
        args.pop(option) for option in ("job", "save", "settings")
    )
    settings = read_settings(settings_file) if settings_file else {}
    sources = (args.get(option) or "" for option in ("source", "tasks_from"))
    if args.get("catalog") or any(source.startswith("catalog:") for source in sources):
        settings = PERSISTENT_CATALOG | settings
    try:
        result_df = jobs[name](
            build_session(f"shoptrail {name}", settings=settings), **args
        )
    except (TaskError, SchemaMismatch) as error:
        raise SystemExit(f"shoptrail: {error}") from None
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)
