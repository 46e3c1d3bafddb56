"""Command-line interface. Every command exits with 0 on success and 1 on failure, so schedulers can chain them."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, isnull

import landfall
from landfall.operators.profile import count_rows
from landfall.plans import build, deliveries, export
from landfall.plans.raw_files import build_from_files
from landfall.plans.releases import RELEASED_TABLES, ReleaseManager
from landfall.quality.audit import audit_warehouse, assert_audit_passed
from landfall.quality.reissues import compare_delivery
from landfall.runtime.files import Folder
from landfall.runtime.scratch import materialize
from landfall.runtime.session import create_session
from landfall.sources.folders import FEED_NAMES, land_files
from landfall.sources.importing import IMPORTABLE_TABLES, import_source
from landfall.sources.landing import read_delivered_files
from landfall.streaming import dashboards, open_stays, publishing
from landfall.streaming.deliveries import load_new_deliveries
from landfall.streaming.inbox import Inbox, StreamJob
from landfall.warehouse.database import Database
from landfall.warehouse.gates import QualityError
from landfall.warehouse.model import TABLES
from landfall.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100

_JOB_PACKAGES = (
    "cleaning",
    "models",
    "plans",
    "quality",
    "reports",
    "sources",
    "streaming",
)

_OPTION_TO_TABLE = {
    "arrivals": "arrivals",
    "airports": "airport_codes",
    "demographics": "city_demographics",
    "countries": "country_codes",
    "visas": "visa_codes",
}

_DELIVERY_MODES = {
    "append": deliveries.append_delivery,
    "replace-months": deliveries.replace_delivered_months,
    "whole-files": deliveries.copy_whole_files,
    "compare": lambda warehouse, landing, _: compare_delivery(warehouse, landing),
}

_STREAMS: dict[str, StreamJob] = {
    "clean": publishing.publish_new_arrivals,
    "distinct": publishing.publish_first_copies,
    "daily-dashboard": dashboards.count_by_day_and_mode,
    "port-windows": dashboards.count_by_port_and_window,
    "quality-monitor": dashboards.count_losses_by_filing_date,
    "open-stays": open_stays.track_open_stays,
    "warehouse": load_new_deliveries,
    "warehouse-from-sas": partial(load_new_deliveries, bare_files=True),
}


def _is_source_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "source_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_source_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the package's public functions that require only ``spark`` and ``source_dir`` and return a DataFrame."""
    jobs = {}
    for package in (
        importlib.import_module(f"landfall.{name}") for name in _JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and _is_source_job(func):
                    jobs[name] = func
    return jobs


def _write_or_show(df: DataFrame | None, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    elif df is not None:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(create_session(), args.warehouse, args.database)


def _reset(args: argparse.Namespace) -> None:
    """Drop and recreate all seven tables, deleting their data."""
    _write_or_show(build.recreate_tables(_open_warehouse(args)))


def _build(args: argparse.Namespace) -> None:
    """Load and validate all tables from a directory of Parquet sources."""
    warehouse = _open_warehouse(args)
    _write_or_show(
        build.build_warehouse(warehouse.spark, args.source, warehouse, args.resume)
    )


def _build_from_files(args: argparse.Namespace) -> None:
    """Load and validate all tables from SAS and text files."""
    files = {table: getattr(args, option) for option, table in _OPTION_TO_TABLE.items()}
    _write_or_show(build_from_files(_open_warehouse(args), files))


def _import(args: argparse.Namespace) -> None:
    """Import SAS, text, lookup or label files as a table in a source directory."""
    _write_or_show(import_source(create_session(), args.table, args.files, args.source))


def _deliver(args: argparse.Namespace) -> None:
    """Load SAS files into an existing warehouse's fact table, or only compare them against it."""
    warehouse = _open_warehouse(args)
    landing = deliveries.land_delivery(
        warehouse, read_delivered_files(warehouse.spark, args.files), args.batch
    )
    _write_or_show(landing.receipts)
    _write_or_show(
        _DELIVERY_MODES[args.mode](warehouse, landing, args.batch), args.output
    )


def _land(args: argparse.Namespace) -> None:
    """Ingest SAS and text files into typed landing tables and report the result for each file."""
    files = {feed: getattr(args, feed) for feed in FEED_NAMES if getattr(args, feed)}
    _write_or_show(land_files(create_session(), files, args.landing), args.output)


def _check(args: argparse.Namespace) -> None:
    """Count stored rows, non-null values, duplicate keys and orphans; fail if a checked column has no values."""
    if args.column and not args.table:
        raise ValueError("A column is checked only together with its --table")
    columns_by_table = {args.table: args.column or ()} if args.table else None
    report_df = materialize(
        audit_warehouse(create_session(), args.warehouse, columns_by_table)
    )
    _write_or_show(report_df, args.output)
    checked_columns = [
        f"{spec.name}.{spec.checked_column}" for spec in TABLES if spec.checked_column
    ]
    is_enforced = concat_ws(".", "table_name", "column_name").isin(
        checked_columns
    ) | isnull("row_count")
    assert_audit_passed(
        report_df if columns_by_table else report_df.filter(is_enforced)
    )


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the warehouse's tables."""
    warehouse = _open_warehouse(args)
    for spec in TABLES:
        warehouse.read(spec).createOrReplaceTempView(spec.name)
    _write_or_show(warehouse.spark.sql(args.statement), args.output)


def _export(args: argparse.Namespace) -> None:
    """Export the dimension tables to the database configured by the spark.landfall.jdbc.* settings."""
    warehouse = _open_warehouse(args)
    database = Database.from_settings(warehouse.spark)
    export.export_dimensions(warehouse, database)
    _write_or_show(export.exported_counts(database))


def _release(args: argparse.Namespace) -> None:
    """Publish a release if a source is given, then report row counts or run SQL on the current release."""
    spark = create_session()
    manager = ReleaseManager(spark, args.releases, args.keep)
    release = (
        manager.publish(build.read_raw_tables(spark, args.source))
        if args.source
        else manager.current()
    )
    release.create_views()
    counts_df = count_rows({spec.name: release.read(spec) for spec in RELEASED_TABLES})
    _write_or_show(spark.sql(args.sql) if args.sql else counts_df, args.output)


def _stream(args: argparse.Namespace) -> None:
    """Process new files in the inbox directory, then stop."""
    spark = create_session()
    if Folder(spark, args.inbox).names():
        _write_or_show(_STREAMS[args.job](Inbox(spark, args.inbox, args.job_dir)))
    else:
        log.warning("There are no files in %s", args.inbox)


def _run(args: argparse.Namespace) -> None:
    """Run a report, check or extract on a directory of Parquet sources."""
    jobs = discover_source_jobs()
    if args.job not in jobs:
        raise ValueError(f"There is no job {args.job}; the command `jobs` lists them")
    _write_or_show(jobs[args.job](create_session(), args.source), args.output)


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    for name, job in sorted(discover_source_jobs().items()):
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landfall", description=landfall.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        if "warehouse" in path_options:
            subparser.add_argument(
                "--database", help="name of the warehouse in the Spark catalog"
            )
        return subparser

    output_help = "write the result as Parquet to this new folder instead of showing its first rows"
    add_command("reset", _reset, "warehouse")
    subparser = add_command("build", _build, "source", "warehouse")
    subparser.add_argument(
        "--resume",
        action="store_true",
        help="continue the last build if it did not finish",
    )
    add_command("build-from-files", _build_from_files, *_OPTION_TO_TABLE, "warehouse")
    add_command("import", _import, "files", "source").add_argument(
        "table", choices=IMPORTABLE_TABLES
    )
    subparser = add_command("deliver", _deliver, "files", "warehouse")
    subparser.add_argument("--mode", choices=_DELIVERY_MODES, required=True)
    subparser.add_argument(
        "--batch",
        required=True,
        help="name under which landed and refused rows are kept",
    )
    subparser.add_argument("--output", help=output_help)
    subparser = add_command("land", _land, "landing")
    for feed in FEED_NAMES:
        subparser.add_argument(f"--{feed}", nargs="+", metavar="PATH")
    subparser.add_argument("--output", help=output_help)
    subparser = add_command("check", _check, "warehouse")
    subparser.add_argument("--table", help="check only this stored table")
    subparser.add_argument(
        "--column",
        action="append",
        help="check only this column of the table; may be repeated",
    )
    subparser.add_argument("--output", help=output_help)
    subparser = add_command("sql", _sql, "warehouse")
    subparser.add_argument("statement")
    subparser.add_argument("--output", help=output_help)
    add_command("export", _export, "warehouse")
    subparser = add_command("release", _release, "releases")
    subparser.add_argument("--source", metavar="PATH")
    subparser.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many of the latest releases stay readable",
    )
    subparser.add_argument(
        "--sql",
        help="a Spark SQL statement, whose tables all come from the current release",
    )
    subparser.add_argument("--output", help=output_help)
    add_command("stream", _stream, "inbox", "job-dir").add_argument(
        "job", choices=_STREAMS
    )
    subparser = add_command("run", _run, "source")
    subparser.add_argument("job")
    subparser.add_argument("--output", help=output_help)
    add_command("jobs", _jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        args.action(args)
    except QualityError as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("The command failed")
        return 1
    return 0
