"""Command-line interface to list and run built-in jobs, refresh a warehouse, or query metrics."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark import plans
from tidemark.metrics import Basis, Market, TimeRange, query_metrics
from tidemark.operators.wide import collect_ordered_assets
from tidemark.session import build_session
from tidemark.sources.inputs import read_table
from tidemark.sources.outputs import EXPORT_FORMATS, export


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``tidemark.plans`` functions that take ``spark`` and ``data_dir`` first, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in sorted(available_jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    result = options.handler(
        SparkSession.getActiveSession() or build_session(), options
    )
    if options.export:
        export(result, options.export, options.format)
    else:
        result.show(options.show, truncate=False)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = available_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    if unused := job_kwargs.keys() - job_params.keys():
        raise SystemExit(
            f"{options.job} does not take {', '.join(_JOB_OPTIONS[name][0] for name in sorted(unused))}."
        )
    if "as_of" in job_params:
        job_kwargs.setdefault("as_of", date.today())
    if "coins" in job_params and "coins" not in job_kwargs:
        job_kwargs["coins"] = collect_ordered_assets(
            read_table(spark, options.data, "watchlist")
        )
    return job(spark, options.data, **job_kwargs)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    try:
        return query_metrics(
            Market.read(spark, options.data),
            options.metrics,
            options.group_by,
            options.where,
            options.order_by,
            options.limit,
            time_range=TimeRange(options.start, options.end),
            basis=Basis(options.basis),
        )
    except ValueError as error:
        raise SystemExit(str(error)) from error


def _names(text: str) -> list[str]:
    return [name for name in map(str.strip, text.split(",")) if name]


def _assets(text: str) -> list[str]:
    return [coin.replace("-", "_") for coin in _names(text)]


# Job parameters exposed on the command line, mapped to (flag, converter, help text).
_JOB_OPTIONS = {
    "out_dir": ("--out", str, "folder for the tables that the job writes"),
    "as_of": (
        "--as-of",
        date.fromisoformat,
        "the business date of the run; default: today",
    ),
    "coins": (
        "--coins",
        _assets,
        "coins of the wide panel, anchor first; default: the watchlist",
    ),
    "coin_ids": (
        "--coin-ids",
        _names,
        "coins of a single download run; default: the runs of coin_lists",
    ),
    "landing_dir": (
        "--landing",
        str,
        "folder of JSON responses; default: the table snapshot_responses",
    ),
    "metrics": ("--metrics", _names, "names, separated by commas"),
    "where": ("--where", str, "a SQL condition on panel rows"),
    "test_from": (
        "--test-from",
        date.fromisoformat,
        "the first day that a model is scored on",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    common_parser.add_argument(
        "--export", help="write the result to this new folder instead of showing it"
    )
    common_parser.add_argument(
        "--format",
        choices=EXPORT_FORMATS,
        default="parquet",
        help="format of the export",
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )

    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the ready-made jobs")

    run = commands.add_parser(
        "run", parents=[common_parser], help="run a ready-made job"
    )
    run.add_argument("job", choices=sorted(available_jobs()), metavar="JOB")
    refresh = commands.add_parser(
        "refresh",
        parents=[common_parser],
        help="load new responses and rebuild all models",
    )
    refresh.set_defaults(job="warehouse_refresh")
    for command in (run, refresh):
        command.set_defaults(handler=_run)
        for name, (flag, converter, help_text) in _JOB_OPTIONS.items():
            is_required = command is refresh and name == "out_dir"
            command.add_argument(
                flag, dest=name, type=converter, required=is_required, help=help_text
            )

    query = commands.add_parser(
        "query", parents=[common_parser], help="answer a metric query"
    )
    query.add_argument(
        "--metrics", type=_names, required=True, help="names, separated by commas"
    )
    query.add_argument(
        "--group-by", type=_names, default=[], help="such as metric_time__month,symbol"
    )
    query.add_argument(
        "--order-by", type=_names, default=[], help="such as --order-by=-metric_time"
    )
    query.add_argument(
        "--where", help="a SQL condition on panel rows, such as 'market_cap > 1e6'"
    )
    query.add_argument("--limit", type=float)
    query.add_argument(
        "--start", type=date.fromisoformat, help="first day to report on"
    )
    query.add_argument("--end", type=date.fromisoformat, help="last day to report on")
    query.add_argument(
        "--basis",
        choices=[basis.value for basis in Basis],
        default=Basis.EXPANDING_MEAN.value,
    )
    query.set_defaults(handler=_query)
    return parser
