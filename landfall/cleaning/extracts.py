"""Cleaned source extracts for analysts. These are not loaded into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from landfall.cleaning.arrivals import (
    admitted_until,
    arrival_date,
    cleaned,
    departure_date,
    filed_date,
    read_cleaned_arrivals,
)
from landfall.functions.dates import epoch_to_timestamp
from landfall.functions.values import normalize_missing_values
from landfall.operators.identity import assign_ordered_ids
from landfall.operators.profile import distinct_with_counts, first_rows
from landfall.operators.sampling import stratified_sample
from landfall.sources.tables import read_source
from landfall.warehouse.model import MONTH_COLUMNS, RECORD_KEY

# Country name as it appears in the temperature data.
UNITED_STATES = "United States"


def city_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct US cities and coordinates in the temperature data. Coordinates are left unparsed."""
    readings_df = read_source(spark, source_dir, "city_temperatures").filter(
        col("country") == UNITED_STATES
    )
    return normalize_missing_values(
        readings_df.select("city", "country", "latitude", "longitude")
    ).distinct()


def city_temperature_history(
    spark: SparkSession,
    source_dir: str,
    city: str = "Newark",
    country: str = UNITED_STATES,
) -> DataFrame:
    """Return monthly temperature readings for all locations matching the given city and country."""
    readings_df = read_source(spark, source_dir, "city_temperatures")
    return normalize_missing_values(
        readings_df.filter((col("country") == country) & (col("city") == city))
    )


def race_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return population counts by city and race. Groups overlap, so the counts are not summed."""
    demographics_df = read_source(spark, source_dir, "city_demographics")
    return normalize_missing_values(
        demographics_df.select("city", "state", "state_code", "race", "count")
    ).distinct()


def typed_arrival_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert the SAS day numbers, epoch seconds and date strings of cleaned arrivals to date types."""
    return read_cleaned_arrivals(spark, source_dir).select(
        "cicid",
        col("start_time").cast("string").alias("start_time_text"),
        epoch_to_timestamp(col("start_time")).alias("arrival_time"),
        arrival_date().alias("arrival_date"),
        departure_date().alias("departure_date"),
        filed_date().alias("filed_date"),
        admitted_until().alias("admitted_until"),
    )


def distinct_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate raw records on all columns and count the occurrences of each. NaN is treated as null."""
    return distinct_with_counts(
        normalize_missing_values(
            read_source(spark, source_dir, "arrivals"), empty_text=False
        )
    )


def preview_arrivals(
    spark: SparkSession, source_dir: str, num_rows: int = 5
) -> DataFrame:
    """Return the first ``num_rows`` cleaned arrivals, ordered by record key.

    A key-only scan finds the first keys, which are then used as upper-bound filters on the raw columns. Predicate
    pushdown lets the full-row scan skip most of the table using Parquet statistics.
    """
    raw_df = read_source(spark, source_dir, "arrivals")
    first_keys = first_rows(
        cleaned(raw_df).select(*RECORD_KEY), RECORD_KEY, num_rows
    ).collect()
    for name, values in zip(RECORD_KEY, zip(*first_keys)):
        if None not in values:
            raw_df = raw_df.filter(col(name) <= float(max(values) + 1))
    return first_rows(cleaned(raw_df), RECORD_KEY, num_rows)


def sample_arrivals(
    spark: SparkSession, source_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample raw records (1% by default), stratified by reporting month. Deterministic for a given seed."""
    return stratified_sample(
        read_source(spark, source_dir, "arrivals"), MONTH_COLUMNS, one_in, seed
    )


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign cleaned arrivals sequential ids from 1 in record key order, so ids are stable across rebuilds."""
    keys_df = read_cleaned_arrivals(spark, source_dir).select(*RECORD_KEY)
    num_ranges = max(
        keys_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    return assign_ordered_ids(
        keys_df, [asc_nulls_last(name) for name in RECORD_KEY], ranges=num_ranges
    )
