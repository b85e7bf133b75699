"""Command-line interface to list jobs, run a job, or import CSV files into a data folder."""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from demandcast import plans
from demandcast.plans.project import CALENDAR_SETTINGS, WORK_DIR_SETTING, Project
from demandcast.plans.raw_files import import_files, summarize_imported_members
from demandcast.session import build_session
from demandcast.sources.folder import Folder

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the public functions in :mod:`demandcast.plans` that take ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse overrides like ``feedback=True`` or ``model.boosting.max_depth=6`` into keyword arguments for ``job``."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    options = {parameter.name: parameter.default for parameter in parameters}
    for assignment in assignments:
        path, text = _split_assignment(assignment)
        options = _set_nested_value(options, path.split("."), _parse_literal(text))
    return options


def _set_nested_value(
    values: dict[str, Any], path: Sequence[str], value: Any
) -> dict[str, Any]:
    name, *rest = path
    if name not in values:
        raise ValueError(f"Unknown option {name!r}; choose from {sorted(values)}.")
    if rest:
        settings = values[name]
        value = replace(
            settings,
            **_set_nested_value(
                vars(settings) if is_dataclass(settings) else {}, rest, value
            ),
        )
    return {**values, name: value}


def _split_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ValueError(f"Expected NAME=VALUE, not {text!r}.")
    return name, value


def _parse_literal(text: str) -> Any:
    try:
        value = ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return text
    return tuple(value) if isinstance(value, list) else value


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="demandcast", description="Weekly demand forecasting on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")

    run_cmd = subparsers.add_parser("run", help="run a job on a data folder")
    run_cmd.add_argument("job", choices=sorted(jobs), metavar="JOB")
    run_cmd.add_argument("data_dir", metavar="DATA_DIR")
    run_cmd.add_argument(
        "--work-dir",
        help="where tables, models and exports go (default: in spark.checkpoint.dir)",
    )
    run_cmd.add_argument(
        "--last-week", type=int, help="the last week with observed sales (default: 9)"
    )
    run_cmd.add_argument(
        "--training-span",
        type=int,
        help="how many weeks up to it the trees learn from (default: 3)",
    )
    run_cmd.add_argument(
        "--horizon", type=int, help="how many weeks after it to forecast (default: 2)"
    )
    run_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="change an option of the job",
    )
    run_cmd.add_argument(
        "--save",
        metavar="PATH",
        help="also write the job's result to this new Parquet folder",
    )

    import_cmd = subparsers.add_parser(
        "import", help="make a data folder from CSV files"
    )
    import_cmd.add_argument("data_dir", metavar="DATA_DIR")
    for kind in ("history", "requests", "products", "depots"):
        import_cmd.add_argument(
            f"--{kind}",
            required=True,
            metavar="PATH",
            help=f"the CSV file or folder of {kind}",
        )
    import_cmd.add_argument(
        "--replace", action="store_true", help="replace an earlier import in DATA_DIR"
    )
    import_cmd.add_argument(
        "--header",
        action="append",
        default=[],
        type=_split_assignment,
        metavar="COLUMN=NAME",
        help="the name that the files use for a column",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("demandcast").setLevel(logging.INFO)

    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "import":
        spark = build_session()
        paths = (args.history, args.requests, args.products, args.depots, args.data_dir)
        import_files(
            *(Folder(spark, path) for path in paths),
            header_names=dict(args.header),
            replace=args.replace,
        )
        summarize_imported_members(Folder(spark, args.data_dir)).groupBy(
            "kind", "is_listed"
        ).count().show()
    else:
        try:
            options = parse_job_options(jobs[args.job], args.set)
        except ValueError as error:
            parser.error(str(error))
        _run_job(jobs[args.job], options, args)


def _run_job(job: Job, options: dict[str, Any], args: argparse.Namespace) -> None:
    settings = {
        setting: getattr(args, field) for field, setting in CALENDAR_SETTINGS.items()
    }
    settings[WORK_DIR_SETTING] = args.work_dir
    spark = build_session(
        settings={
            name: str(value) for name, value in settings.items() if value is not None
        }
    )
    result = job(spark, args.data_dir, **options)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show()
    print(
        f"Stored tables, models and exports are in {Project(spark, args.data_dir).home.path}"
    )
