"""Build the warehouse from raw files in their original formats, without an intermediate Parquet source."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.build import build_and_report
from landfall.plans.deliveries import land_delivery
from landfall.plans.loading import FULL_LOAD
from landfall.runtime.session import run_in_parallel
from landfall.sources.feeds import (
    AIRPORT_FEED,
    DEMOGRAPHICS_FEED,
    read_airport_csv,
    read_demographics_csv,
)
from landfall.sources.importing import read_raw_files
from landfall.sources.sas import get_latest_records
from landfall.sources.tables import read_source
from landfall.warehouse.store import Warehouse, WarehouseTarget, open_warehouse


def build_from_files(
    warehouse: Warehouse, source_paths: Mapping[str, str]
) -> DataFrame:
    """Build, check and report on the warehouse, given a file, directory or glob for each of the five raw tables."""
    read_tasks = (
        partial(
            read_raw_files,
            warehouse.spark,
            table,
            path,
            warehouse.batch_path(FULL_LOAD, "landed", table),
        )
        for table, path in source_paths.items()
    )
    return build_and_report(
        warehouse,
        dict(zip(source_paths, run_in_parallel(warehouse.spark, *read_tasks))),
    )


def build_from_deliveries(
    spark: SparkSession, source_dir: str, target: WarehouseTarget = None
) -> DataFrame:
    """Build and check all seven tables from the delivered SAS and CSV files, and return a per-table report."""
    warehouse = open_warehouse(spark, target)
    arrivals_df, airports_df, demographics_df = run_in_parallel(
        spark,
        lambda: get_latest_records(
            land_delivery(warehouse, read_source(spark, source_dir, "arrival_files"))
        ),
        lambda: read_airport_csv(
            spark, source_dir, warehouse.path("landed", AIRPORT_FEED.name)
        ),
        lambda: read_demographics_csv(
            spark, source_dir, warehouse.path("landed", DEMOGRAPHICS_FEED.name)
        ),
    )
    raw = {
        "arrivals": arrivals_df,
        "airport_codes": airports_df.drop("file_id"),
        "city_demographics": demographics_df.drop("file_id"),
        "country_codes": read_source(spark, source_dir, "country_codes"),
        "visa_codes": read_source(spark, source_dir, "visa_codes"),
    }
    return build_and_report(warehouse, raw)
