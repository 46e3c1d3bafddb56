"""Arrivals pipeline: publish cleaned records, stage the valid ones and load them into the fact table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, when

from landfall.cleaning.arrivals import read_cleaned_arrivals
from landfall.operators.identity import assign_ids_to_scan
from landfall.plans.loading import FULL_LOAD, next_id
from landfall.runtime.scratch import materialize, scratch_path
from landfall.runtime.writing import materialize_parquet, write_parquet
from landfall.warehouse.constraints import is_rejected, reasons, get_rejected_rows
from landfall.warehouse.gates import QualityError, assert_tables_loaded
from landfall.warehouse.journal import abandon_interrupted_build
from landfall.warehouse.model import FACT, STAGING
from landfall.warehouse.store import Warehouse, WarehouseTarget, open_warehouse

log = logging.getLogger(__name__)

Selection = Callable[[DataFrame], DataFrame]
"""A transformation of the staged rows that returns the staging columns."""


def publish(arrivals_df: DataFrame, path: str, compression: str = "snappy") -> int:
    """Overwrite ``path`` with cleaned arrivals and return the row count observed during the write.

    ``compression`` is a Parquet codec or ``none``.
    """
    observation = Observation()
    write_parquet(
        arrivals_df.observe(observation, count("*").alias("rows")),
        path,
        compression=compression,
    )
    log.info("Published %d arrivals to %s", observation.get["rows"], path)
    return observation.get["rows"]


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read published arrivals. Parquet resolves columns by name, regardless of their order in the files."""
    return spark.read.schema(STAGING.ddl).parquet(path)


def published_path(warehouse: Warehouse) -> str:
    """Return the path of the cleaned arrivals from the warehouse's latest load."""
    return warehouse.path("published")


def load_staging(warehouse: Warehouse, arrivals_df: DataFrame, batch: str) -> None:
    """Validate cleaned arrivals in one pass, staging valid rows and quarantining the rest under ``batch``."""
    validated_df = arrivals_df.withColumn(
        "reasons", when(is_rejected(STAGING), reasons(STAGING))
    )
    warehouse.replace_and_set_aside(STAGING, batch, validated_df)


def stage_cleaned_arrivals(
    warehouse: Warehouse, arrivals_df: DataFrame, batch: str = FULL_LOAD
) -> None:
    """Overwrite staging with the valid cleaned arrivals and quarantine the rest. For use outside a build."""
    abandon_interrupted_build(warehouse)
    load_staging(warehouse, arrivals_df, batch)


def publish_and_stage(
    warehouse: Warehouse, arrivals_df: DataFrame, batch: str = FULL_LOAD
) -> None:
    """Publish cleaned arrivals, then load staging from the published files."""
    abandon_interrupted_build(warehouse)
    publish(arrivals_df, published_path(warehouse))
    stage_cleaned_arrivals(
        warehouse, read_published(warehouse.spark, published_path(warehouse)), batch
    )


def append_to_fact(warehouse: Warehouse, selection: Selection | None = None) -> None:
    """Append staged rows to the fact table with the next available IDs, applying ``selection`` first if given.

    Raises ``QualityError`` and appends nothing if any row from ``selection`` violates the fact table's constraints.
    """
    staged_df = warehouse.read(STAGING)
    if selection:
        staged_df = materialize(selection(staged_df))
        if rejected_row := get_rejected_rows(staged_df, FACT).first():
            raise QualityError(f"The selection breaks {rejected_row.reasons}")
    warehouse.append(FACT, assign_ids_to_scan(staged_df, next_id(warehouse, FACT)))


def replace_fact_months(warehouse: Warehouse) -> None:
    """Overwrite the fact partitions for the staged reporting months, so reruns do not create duplicates.

    Staging must contain complete months. Other months keep their files and IDs.
    """
    warehouse.replace(
        FACT, assign_ids_to_scan(warehouse.read(STAGING), next_id(warehouse, FACT))
    )


def clean_arrivals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    publish_to: str | None = None,
    compression: str = "snappy",
) -> DataFrame:
    """Write the cleaned arrivals to ``output_dir``, publish a copy to ``publish_to`` and return that copy."""
    cleaned_df = materialize_parquet(
        read_cleaned_arrivals(spark, source_dir),
        output_dir or scratch_path(spark, "cleaned"),
    )
    publish_to = publish_to or scratch_path(spark, "published")
    publish(cleaned_df, publish_to, compression)
    return read_published(spark, publish_to)


def stage_arrivals(
    spark: SparkSession, source_dir: str, target: WarehouseTarget = None
) -> DataFrame:
    """Overwrite staging with the arrivals that meet its constraints, quarantine the rest and return the table."""
    warehouse = open_warehouse(spark, target)
    publish_and_stage(warehouse, read_cleaned_arrivals(spark, source_dir))
    return warehouse.read(STAGING)


def append_arrival_fact(
    spark: SparkSession,
    source_dir: str,
    target: WarehouseTarget = None,
    current_year: int = 2016,
    selection: Selection | None = None,
) -> DataFrame:
    """Stage and append the years before ``current_year``, then the remaining rows, and return the fact table."""
    warehouse = open_warehouse(spark, target)
    arrivals_df = read_cleaned_arrivals(spark, source_dir)
    is_history = (col("i94yr") < current_year) & col("i94yr").isNotNull()
    for batch, batch_df in (
        ("history", arrivals_df.filter(is_history)),
        ("current", arrivals_df.filter(~is_history)),
    ):
        stage_cleaned_arrivals(warehouse, batch_df, batch)
        append_to_fact(warehouse, selection)
    assert_tables_loaded(warehouse, FACT)
    return warehouse.read(FACT)
