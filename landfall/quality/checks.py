"""Data quality checks for warehouse tables: emptiness, uniqueness, referential integrity, constraints and counts.

Reports take a reader that maps a table spec to a DataFrame. Pass ``Warehouse.read`` to check stored data.
Jobs that take a source directory check the data a build would load, without running the build;
``audit`` inspects the files of an existing warehouse.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from landfall.cleaning.arrivals import (
    INTEGER_COLUMN_TYPES,
    cleaned,
    has_address,
    cast_to_staging_schema,
)
from landfall.cleaning.tables import cleaned_rows, loadable_rows
from landfall.functions.dates import epoch_to_date
from landfall.operators.keys import orphan_codes, repeated_keys
from landfall.operators.profile import profile_completeness, count_rows
from landfall.operators.stacking import union_with_source, union_and_sum
from landfall.plans.arrivals import replace_fact_months, stage_cleaned_arrivals
from landfall.plans.loading import FULL_LOAD
from landfall.runtime.scratch import materialize
from landfall.sources.tables import read_source
from landfall.warehouse.constraints import violation_conditions, count_violations
from landfall.warehouse.gates import CheckedColumns
from landfall.warehouse.model import (
    AIRPORT,
    COUNTRY,
    FACT,
    FOREIGN_KEYS,
    MONTH_COLUMNS,
    POPULATION,
    SOURCED_DIMENSIONS,
    STAGING,
    TABLES,
    TIME,
    VISA,
)
from landfall.warehouse.spec import TableSpec
from landfall.warehouse.store import WarehouseTarget, open_warehouse

TableReader = Callable[[TableSpec], DataFrame]


def get_checked_columns(
    read_table: TableReader, tables: Sequence[TableSpec] = TABLES
) -> CheckedColumns:
    """Map each table with a checked column to its DataFrame and column, for quality gates and ``presence_report``."""
    return {
        spec.name: (read_table(spec), spec.checked_column)
        for spec in tables
        if spec.checked_column
    }


def presence_report(checked_columns: CheckedColumns) -> DataFrame:
    """Count non-null values in each table's checked column. A table passes if it has at least one."""
    counts = {
        table: profile_completeness(df.select(column))
        for table, (df, column) in checked_columns.items()
    }
    return (
        union_with_source(counts, "table_name")
        .drop("total_rows")
        .withColumn("passed", col("present_rows") > 0)
    )


def duplicate_key_report(
    read_table: TableReader, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Return each table's duplicate natural keys, cast to strings in ``key_1`` to ``key_3``."""
    keyed_specs = [spec for spec in tables if spec.natural_key]
    max_key_columns = max(len(spec.natural_key) for spec in keyed_specs)

    def find_duplicate_keys(spec: TableSpec) -> DataFrame:
        padded_key = [*spec.natural_key, *["NULL"] * max_key_columns][:max_key_columns]
        key_exprs = (
            f"CAST({name} AS string) AS key_{position}"
            for position, name in enumerate(padded_key, start=1)
        )
        duplicates = repeated_keys(
            read_table(spec).select(*spec.supplied_columns), spec.natural_key
        )
        return duplicates.selectExpr(*key_exprs, "row_count", "variants")

    return union_with_source(
        {spec.name: find_duplicate_keys(spec) for spec in keyed_specs}, "table_name"
    )


def orphan_report(read_table: TableReader) -> DataFrame:
    """Return the fact table's foreign key values that have no dimension match, with a row count for each."""
    dimension_keys = {
        column: read_table(dimension).select(key)
        for column, (dimension, key) in FOREIGN_KEYS.items()
    }
    return orphan_codes(read_table(FACT), dimension_keys).toDF(
        "fact_column", "code", "fact_rows"
    )


def reconciliation(raw: DataFrame, rejected: DataFrame, fact: DataFrame) -> DataFrame:
    """Check that each reporting month's source row count equals the sum of dropped, rejected and loaded rows."""
    dropped_flag = (~has_address()).cast("int")
    source = cast_to_staging_schema(raw).select(
        *MONTH_COLUMNS, lit(1).alias("source_rows"), dropped_flag.alias("dropped_rows")
    )
    counts = union_and_sum(
        MONTH_COLUMNS,
        source,
        rejected.selectExpr(*MONTH_COLUMNS, "1 AS rejected_rows"),
        fact.selectExpr(*MONTH_COLUMNS, "1 AS loaded_rows"),
    )
    return counts.withColumn(
        "balanced", expr("source_rows = dropped_rows + rejected_rows + loaded_rows")
    )


def count_arrival_violations(raw: DataFrame) -> DataFrame:
    """Count staging constraint violations. Values nulled by integer overflow are reported under rule ``type``."""
    raw_columns = {f"raw_{name}": col(name) for name in INTEGER_COLUMN_TYPES}
    overflow_checks = {
        (name, "type"): f"{name} IS NULL AND raw_{name} <> double('NaN')"
        for name in INTEGER_COLUMN_TYPES
    }
    return count_violations(
        cleaned(raw.withColumns(raw_columns), *raw_columns),
        {**violation_conditions(STAGING), **overflow_checks},
    )


def _fact_and_time_counts(
    fact: DataFrame, count_column: str, output_column: str
) -> DataFrame:
    """Count a fact column (or ``*``) and derive the ``time`` row count from the same small daily aggregate."""
    daily_counts = fact.groupBy("start_time").agg(count(count_column).alias("count"))
    totals = daily_counts.agg(
        coalesce(F.sum("count"), lit(0)).alias(FACT.name),
        count(epoch_to_date(col("start_time"))).alias(TIME.name),
    )
    return totals.unpivot([], None, "table_name", output_column)


def check_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each checked column has data. ``assert_columns_populated`` runs the same check but raises."""
    read_table = partial(loadable_rows, spark, source_dir)
    column_name = when(col("table_name") == FACT.name, FACT.checked_column).otherwise(
        TIME.checked_column
    )
    fact_and_time_report = _fact_and_time_counts(
        read_table(FACT), FACT.checked_column, "present_rows"
    ).withColumns({"column_name": column_name, "passed": col("present_rows") > 0})
    return presence_report(
        get_checked_columns(read_table, SOURCED_DIMENSIONS)
    ).unionByName(fact_and_time_report)


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows in the fact table and the four dimensions that join to it at row level."""
    read_table = partial(loadable_rows, spark, source_dir)
    dimension_counts = count_rows(
        {spec.name: read_table(spec) for spec in (VISA, COUNTRY, AIRPORT)}
    )
    return dimension_counts.unionByName(
        _fact_and_time_counts(read_table(FACT), "*", "row_count")
    )


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate natural keys and whether their rows are identical or conflicting."""
    time_dim = materialize(loadable_rows(spark, source_dir, TIME))
    return duplicate_key_report(
        lambda spec: (
            time_dim if spec == TIME else loadable_rows(spark, source_dir, spec)
        )
    )


def check_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report country, visa, port and state codes in the fact table that have no matching dimension row."""
    return orphan_report(partial(loadable_rows, spark, source_dir))


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count constraint violations by table, column and rule before loading."""
    counts = {
        STAGING.name: count_arrival_violations(
            read_source(spark, source_dir, "arrivals")
        )
    }
    for spec in (AIRPORT, POPULATION):
        counts[spec.name] = count_violations(
            cleaned_rows(spark, source_dir, spec), violation_conditions(spec)
        )
    return union_with_source(counts, "table_name")


def quarantine_arrivals(
    spark: SparkSession, source_dir: str, target: WarehouseTarget = None
) -> DataFrame:
    """Stage arrivals and return the full quarantined records with all their rejection reasons."""
    warehouse = open_warehouse(spark, target)
    stage_cleaned_arrivals(warehouse, cleaned_rows(spark, source_dir, STAGING))
    return warehouse.refused(STAGING, FULL_LOAD)


def reconcile_counts(
    spark: SparkSession, source_dir: str, target: WarehouseTarget = None
) -> DataFrame:
    """Load the fact table and reconcile each month's stored row counts against the source."""
    warehouse = open_warehouse(spark, target)
    rejected = quarantine_arrivals(spark, source_dir, warehouse)
    replace_fact_months(warehouse)
    return reconciliation(
        read_source(spark, source_dir, "arrivals"), rejected, warehouse.read(FACT)
    )
