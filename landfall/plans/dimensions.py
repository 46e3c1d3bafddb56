"""Standalone load jobs for the five dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from landfall.cleaning.arrivals import read_cleaned_arrivals
from landfall.cleaning.dimensions import build_time_dimension, city_populations
from landfall.cleaning.tables import cleaned_rows
from landfall.operators.keys import anti_join_aggregate
from landfall.plans.loading import load_table
from landfall.runtime.session import run_in_parallel
from landfall.sources.feeds import read_demographics_csv
from landfall.warehouse.gates import assert_tables_loaded
from landfall.warehouse.model import AIRPORT, COUNTRY, FACT, POPULATION, TIME, VISA
from landfall.warehouse.spec import TableSpec
from landfall.warehouse.store import Warehouse, WarehouseTarget, open_warehouse


def rebuild_time(warehouse: Warehouse) -> None:
    """Rebuild the time dimension from the full fact table, so it also covers earlier deliveries."""
    warehouse.replace(TIME, build_time_dimension(warehouse.read(FACT)))


def extend_time_dimension(warehouse: Warehouse, arrivals_df: DataFrame) -> None:
    """Append the dates in ``arrivals_df`` that are missing from the time dimension."""
    warehouse.append(
        TIME,
        anti_join_aggregate(
            build_time_dimension(arrivals_df), warehouse.read(TIME).select("start_time")
        ),
    )


def append_cities(warehouse: Warehouse, demographics_df: DataFrame, batch: str) -> None:
    """Append a delivery's cities with new IDs, without deduplicating against existing rows."""
    load_table(
        warehouse,
        POPULATION,
        city_populations(demographics_df),
        append=True,
        batch=batch,
    )


def _load_dimension(
    spark: SparkSession, source_dir: str, target: WarehouseTarget, spec: TableSpec
) -> DataFrame:
    warehouse = open_warehouse(spark, target)
    load_table(warehouse, spec, cleaned_rows(spark, source_dir, spec))
    assert_tables_loaded(warehouse, spec)
    return warehouse.read(spec)


def load_time_dimension(
    spark: SparkSession, source_dir: str, target: WarehouseTarget = None
) -> DataFrame:
    """Overwrite the ``time`` table with the dates of the cleaned arrivals, and return it."""
    warehouse = open_warehouse(spark, target)
    warehouse.replace(
        TIME, build_time_dimension(read_cleaned_arrivals(spark, source_dir))
    )
    assert_tables_loaded(warehouse, TIME)
    return warehouse.read(TIME)


def load_airport_dimension(
    spark: SparkSession, source_dir: str, target: WarehouseTarget = None
) -> DataFrame:
    """Overwrite the ``airportus`` table with the US airports that have an IATA code, and return it."""
    return _load_dimension(spark, source_dir, target, AIRPORT)


def load_population_dimension(
    spark: SparkSession, source_dir: str, target: WarehouseTarget = None
) -> DataFrame:
    """Overwrite the ``population`` table with one row per city in the demographics data, and return it."""
    return _load_dimension(spark, source_dir, target, POPULATION)


def load_country_dimension(
    spark: SparkSession, source_dir: str, target: WarehouseTarget = None
) -> DataFrame:
    """Overwrite the ``country`` table with the country list, including retired codes, and return it."""
    return _load_dimension(spark, source_dir, target, COUNTRY)


def load_visa_dimension(
    spark: SparkSession, source_dir: str, target: WarehouseTarget = None
) -> DataFrame:
    """Overwrite the ``visa`` table with the visa categories, and return it."""
    return _load_dimension(spark, source_dir, target, VISA)


def append_population_dimension(
    spark: SparkSession, source_dir: str, target: WarehouseTarget = None
) -> DataFrame:
    """Load the ``population`` table, append the cities from the delivered CSV files, and return it."""
    warehouse = open_warehouse(spark, target)
    demographics_df, _ = run_in_parallel(
        spark,
        lambda: read_demographics_csv(
            spark, source_dir, warehouse.path("landed", "demographics")
        ),
        lambda: load_table(
            warehouse, POPULATION, cleaned_rows(spark, source_dir, POPULATION)
        ),
    )
    append_cities(warehouse, demographics_df.drop("file_id"), batch="delivered")
    assert_tables_loaded(warehouse, POPULATION)
    return warehouse.read(POPULATION)
