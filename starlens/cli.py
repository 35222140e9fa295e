"""The ``starlens`` CLI. Exits with status 1 on data errors so schedulers can detect the failure."""

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from starlens.catalog import discover_queries
from starlens.plans.dashboard.refresh import refresh_dashboard
from starlens.plans.loading.etl import run_etl
from starlens.plans.measures.evaluation import MEASURES, evaluate_measures
from starlens.plans.validation.integrity import ValidationError, enforce_quality_gate
from starlens.plans.validation.invariants import build_invariant_report
from starlens.session import session_builder
from starlens.sources.json_exports import ExportError
from starlens.star import RequestError, Slicers, read_star
from starlens.streaming.runner import StreamOptions

_PREVIEW_ROWS = 40
_QUERY_OPTIONS = (
    "output",
    "year",
    "as_of",
    "customer_key",
    "database",
    "export_id",
    "cut_off",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    if args.command == "run":
        query_params = inspect.signature(discover_queries()[args.query]).parameters
        if unsupported := sorted(_get_query_options(args).keys() - query_params.keys()):
            parser.error(f"{args.query} takes no {' or '.join(unsupported)}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starlens").setLevel(logging.INFO)
    try:
        result = args.job(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), args
        )
    except (ExportError, RequestError, ValidationError) as error:
        print(f"starlens: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(_PREVIEW_ROWS, truncate=60)
    return 0


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of JSON exports into a validated star schema of seven CSV tables."""
    return run_etl(spark, args.source, args.output, args.format)


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Enforce the data quality gate on a star schema and report additional invariant checks."""
    star = read_star(spark, args.model)
    enforce_quality_gate(star)
    return build_invariant_report(star)


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild and publish the dashboard tables, optionally filtered by slicers."""
    return refresh_dashboard(
        spark, args.model, args.output, args.year, _build_slicers(args) or None
    )


def _measure(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate measures, grouped by the given attributes and filtered by slicers."""
    star = read_star(spark, args.model)
    result = evaluate_measures(
        star, args.measures, args.by, _build_slicers(args), args.year
    )
    return result.orderBy(*args.by) if args.by and not args.save else result


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a data folder."""
    return discover_queries()[args.query](
        spark, args.folder, **_get_query_options(args)
    )


def _get_query_options(args: Namespace) -> dict[str, object]:
    options = {name: getattr(args, name) for name in _QUERY_OPTIONS}
    options["slicers"] = _build_slicers(args) or None
    if args.interval or args.state_partitions:
        options["options"] = StreamOptions(args.interval, args.state_partitions)
    return {name: value for name, value in options.items() if value is not None}


def _build_slicers(args: Namespace) -> Slicers:
    slicers: dict[str, list[str]] = {}
    for attribute, value in args.slice:
        slicers.setdefault(attribute, []).append(value)
    return slicers


def _parse_selection(text: str) -> tuple[str, str]:
    attribute, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected ATTRIBUTE=VALUE, got {text!r}")
    return attribute, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starlens", description="Sales and forecast analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, job: Callable, **path_args: str) -> ArgumentParser:
        sub = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job)
        for arg_name, help_text in path_args.items():
            sub.add_argument(arg_name, help=help_text)
        sub.add_argument(
            "--save", metavar="PATH", help="write the whole result as Parquet"
        )
        return sub

    model_help = (
        "folder of a star: a load's CSV output, a store, or Parquet mart tables"
    )
    load = add_command(
        "load", _load, source="folder of Sales* and Forecast*", output="star folder"
    )
    load.add_argument(
        "--format", choices=["array", "lines"], default="array", help="kind of JSON"
    )
    add_command("validate", _validate, model=model_help)
    dashboard = add_command(
        "dashboard", _dashboard, model=model_help, output="folder for the tables"
    )

    measure = add_command("measure", _measure, model=model_help)
    measure.add_argument("measures", nargs="+", choices=MEASURES)
    measure.add_argument(
        "--by", nargs="+", default=[], metavar="ATTRIBUTE", help="the grouping"
    )

    run = add_command("run", _run)
    run.add_argument(
        "query", choices=discover_queries(), metavar="query", help="see `starlens list`"
    )
    run.add_argument("folder", help="folder of the input tables")
    run.add_argument("--output", help="folder for the tables that the query keeps")
    run.add_argument(
        "--interval", help="keep a stream running at this pace, such as '1 minute'"
    )
    run.add_argument(
        "--state-partitions", type=int, help="in how many parts a stream keeps state"
    )
    run.add_argument(
        "--as-of", type=date.fromisoformat, help="the last day that alerts examine"
    )
    run.add_argument("--customer-key", type=int, help="whose history to show")
    run.add_argument(
        "--database", help="where in the catalog to register warehouse tables"
    )
    run.add_argument(
        "--export-id", help="the source's name for the export that is appended"
    )
    run.add_argument(
        "--cut-off", type=_parse_timestamp, help="when sales were reported, in ISO 8601"
    )

    for sub in (dashboard, measure, run):
        sub.add_argument(
            "--year", type=int, required=sub is dashboard, help="the year reported on"
        )
        sub.add_argument(
            "--slice",
            action="append",
            default=[],
            type=_parse_selection,
            metavar="ATTRIBUTE=VALUE",
            help="select a value; repeat for more values and attributes",
        )
    return parser
