"""Map each warehouse table to its source table and cleaning function."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from landfall.cleaning.arrivals import cleaned
from landfall.cleaning.dimensions import (
    build_time_dimension,
    city_populations,
    code_list,
    us_airports,
)
from landfall.sources.tables import read_source
from landfall.warehouse.constraints import get_valid_rows
from landfall.warehouse.model import (
    AIRPORT,
    COUNTRY,
    FACT,
    POPULATION,
    STAGING,
    TIME,
    VISA,
)
from landfall.warehouse.spec import TableSpec


class TableSource(NamedTuple):
    source: str
    clean: Callable[[DataFrame], DataFrame]


TABLE_SOURCES = {
    STAGING: TableSource("arrivals", cleaned),
    FACT: TableSource("arrivals", cleaned),
    AIRPORT: TableSource("airport_codes", us_airports),
    POPULATION: TableSource("city_demographics", city_populations),
    COUNTRY: TableSource("country_codes", partial(code_list, label="country")),
    VISA: TableSource("visa_codes", partial(code_list, label="description")),
}


def cleaned_rows(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """Return a table's cleaned source rows, before constraint validation."""
    table_source = TABLE_SOURCES[spec]
    return table_source.clean(read_source(spark, source_dir, table_source.source))


def loadable_rows(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """Return the rows a build would load into a table, excluding surrogate keys, without running the build."""
    if spec == TIME:
        return build_time_dimension(loadable_rows(spark, source_dir, FACT))
    return get_valid_rows(cleaned_rows(spark, source_dir, spec), spec)
