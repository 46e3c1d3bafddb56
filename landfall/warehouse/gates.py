"""Data quality checks that a load must pass to be considered complete."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.runtime.session import run_in_parallel
from landfall.warehouse.spec import TableSpec
from landfall.warehouse.store import Warehouse

CheckedColumns = Mapping[str, tuple[DataFrame, str]]
"""Maps each table name to its DataFrame and the column that must contain at least one non-null value."""


class QualityError(ValueError):
    """Raised when a data quality check fails."""


def assert_columns_populated(spark: SparkSession, checks: CheckedColumns) -> None:
    """Raise ``QualityError`` listing every table whose checked column has no non-null values.

    Each scan stops at the first non-null value, so a populated table passes quickly regardless of its size.
    """
    tasks = [
        df.filter(col(column).isNotNull()).isEmpty for df, column in checks.values()
    ]
    results = zip(checks.items(), run_in_parallel(spark, *tasks))
    empty_columns = [
        f"{table}.{column}" for (table, (_, column)), is_empty in results if is_empty
    ]
    if empty_columns:
        raise QualityError(f"No values in {', '.join(empty_columns)}")


def assert_tables_loaded(warehouse: Warehouse, *specs: TableSpec) -> None:
    """Run ``assert_columns_populated`` on each given table that declares a ``checked_column``."""
    checks = {
        spec.name: (warehouse.read(spec), spec.checked_column)
        for spec in specs
        if spec.checked_column
    }
    assert_columns_populated(warehouse.spark, checks)
