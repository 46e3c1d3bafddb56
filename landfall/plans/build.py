"""Build the full warehouse, resume an interrupted build or reset the tables."""

from collections.abc import Mapping
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from landfall.cleaning.arrivals import cleaned
from landfall.cleaning.tables import TABLE_SOURCES
from landfall.operators.stacking import union_with_source
from landfall.plans.arrivals import (
    load_staging,
    publish,
    published_path,
    read_published,
    replace_fact_months,
)
from landfall.plans.dimensions import load_visa_dimension, rebuild_time
from landfall.plans.loading import load_table
from landfall.runtime.session import run_in_parallel
from landfall.sources.tables import read_source
from landfall.warehouse.gates import assert_tables_loaded
from landfall.warehouse.journal import (
    Journal,
    InjectedFailure,
    FaultInjectingJournal,
    abandon_interrupted_build,
)
from landfall.warehouse.model import FACT, SOURCED_DIMENSIONS, STAGING, TABLES, TIME
from landfall.warehouse.spec import ID, TableSpec
from landfall.warehouse.store import Warehouse, WarehouseTarget, open_warehouse

RawTables = Mapping[str, DataFrame]
"""The five raw input tables of a build, keyed by name."""


def read_raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    """Read the build's input tables from ``source_dir`` with their declared schemas."""
    return {
        name: read_source(spark, source_dir, name)
        for name in {entry.source for entry in TABLE_SOURCES.values()}
    }


def _load_arrivals(warehouse: Warehouse, raw: RawTables, journal: Journal) -> None:
    spark = warehouse.spark
    published_dir = published_path(warehouse)
    journal.once("published", lambda: publish(cleaned(raw["arrivals"]), published_dir))
    journal.once(
        STAGING.name,
        lambda: load_staging(
            warehouse, read_published(spark, published_dir), journal.batch
        ),
    )
    journal.once(FACT.name, lambda: replace_fact_months(warehouse))
    journal.once(TIME.name, lambda: rebuild_time(warehouse))


def _load_dimension(
    warehouse: Warehouse, raw: RawTables, journal: Journal, spec: TableSpec
) -> None:
    source, clean = TABLE_SOURCES[spec]
    journal.once(
        spec.name,
        lambda: load_table(warehouse, spec, clean(raw[source]), journal.batch),
    )


def _summarize_load(warehouse: Warehouse, spec: TableSpec, batch: str) -> DataFrame:
    rejected_count = lit(0).cast("bigint")
    if spec in (STAGING, *SOURCED_DIMENSIONS):
        rejected_count = warehouse.refused(spec, batch).agg(count("*")).scalar()
    passed = (
        count(spec.checked_column) > 0
        if spec.checked_column
        else lit(None).cast("boolean")
    )
    summary_df = warehouse.read(spec).agg(
        count("*").alias("loaded_rows"), passed.alias("passed")
    )
    checked_column = lit(spec.checked_column).cast("string").alias("checked_column")
    return summary_df.select(
        "loaded_rows", rejected_count.alias("rejected_rows"), checked_column, "passed"
    )


def load_all_tables(warehouse: Warehouse, raw: RawTables, journal: Journal) -> None:
    """Run the load steps that ``journal`` has not recorded as complete.

    Dimensions load in parallel with the arrivals. Each step overwrites the output of any previous attempt.
    """
    run_in_parallel(
        warehouse.spark,
        partial(_load_arrivals, warehouse, raw, journal),
        *(
            partial(_load_dimension, warehouse, raw, journal, spec)
            for spec in SOURCED_DIMENSIONS
        ),
    )


def run_build(warehouse: Warehouse, raw: RawTables, journal: Journal) -> None:
    """Load all tables, then raise ``QualityError`` if a quality check fails."""
    load_all_tables(warehouse, raw, journal)
    # A failed quality check requires corrected sources and a new run, so there is nothing left to resume.
    journal.close()
    assert_tables_loaded(warehouse, *TABLES)


def build_and_report(
    warehouse: Warehouse, raw: RawTables, resume: bool = False
) -> DataFrame:
    """Run a build and return each table's loaded and rejected row counts and quality check result."""
    journal = Journal(warehouse, resume)
    run_build(warehouse, raw, journal)
    return union_with_source(
        {spec.name: _summarize_load(warehouse, spec, journal.batch) for spec in TABLES},
        "table_name",
    )


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    target: WarehouseTarget = None,
    resume: bool = False,
) -> DataFrame:
    """Load all seven tables from ``source_dir``, run quality checks and return a per-table report.

    Missing tables are created. Fact partitions for months absent from the source are preserved. With ``resume``,
    an interrupted build continues where it left off.
    """
    return build_and_report(
        open_warehouse(spark, target), read_raw_tables(spark, source_dir), resume
    )


def resume_warehouse_build(
    spark: SparkSession, source_dir: str, target: WarehouseTarget = None
) -> DataFrame:
    """Inject a failure after the fact table write, resume the build and count rows and distinct IDs per table."""
    warehouse = open_warehouse(spark, target)
    raw = read_raw_tables(spark, source_dir)
    with suppress(InjectedFailure):
        _load_arrivals(
            warehouse, raw, FaultInjectingJournal(warehouse, stop_at=FACT.name)
        )

    reopened = Warehouse(spark, warehouse.root.path, warehouse.database)
    run_build(reopened, raw, Journal(reopened, resume=True))

    def count_rows_and_ids(spec: TableSpec) -> DataFrame:
        distinct_ids = (
            lit(None).cast("bigint") if spec.first_id is None else count_distinct(ID)
        )
        return reopened.read(spec).agg(
            count("*").alias("row_count"), distinct_ids.alias("distinct_ids")
        )

    return union_with_source(
        {spec.name: count_rows_and_ids(spec) for spec in TABLES}, "table_name"
    )


def recreate_tables(warehouse: Warehouse) -> DataFrame:
    """Drop the seven tables and their data, recreate them and return a summary. Other tables are unaffected."""
    abandon_interrupted_build(warehouse)
    run_in_parallel(
        warehouse.spark, *(partial(warehouse.recreate, spec) for spec in TABLES)
    )

    def describe_table(spec: TableSpec) -> DataFrame:
        declaration = warehouse.declaration(spec)
        df = warehouse.read(spec)
        return df.agg(
            lit(len(df.columns)).alias("column_count"),
            lit(sum(field.required for field in declaration.fields)).alias(
                "required_columns"
            ),
            lit(declaration.primary_key).cast("string").alias("primary_key"),
            count("*").alias("row_count"),
        )

    return union_with_source(
        {spec.name: describe_table(spec) for spec in TABLES}, "table_name"
    )


def reset_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exercise a reset on a partially built scratch warehouse that contains only the visa table."""
    warehouse = open_warehouse(spark, None)
    load_visa_dimension(spark, source_dir, warehouse)
    return recreate_tables(warehouse)
