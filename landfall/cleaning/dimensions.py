"""Build dimension tables from raw reference data and code lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landfall.functions.dates import extract_date_parts, epoch_to_date
from landfall.functions.values import normalize_missing_values, trim_to_null
from landfall.warehouse.model import AIRPORT, POPULATION

# Facility types that count as airports, largest first.
AIRPORT_TYPES = ("large_airport", "medium_airport", "small_airport")


def us_airports(register: DataFrame) -> DataFrame:
    """Return US airports that have an IATA code, without deduplicating by code."""
    return (
        normalize_missing_values(
            register.filter(
                col("type").isin(*AIRPORT_TYPES) & (col("iso_country") == "US")
            )
        )
        .filter("iata_code IS NOT NULL")
        .select(*AIRPORT.columns)
    )


def cities(demographics: DataFrame) -> DataFrame:
    """Deduplicate city rows across race groups, dropping rows where both male and female population are null."""
    valid_df = demographics.filter(
        "male_population IS NOT NULL OR female_population IS NOT NULL"
    )
    return normalize_missing_values(valid_df.drop("race", "count")).distinct()


def city_populations(demographics: DataFrame) -> DataFrame:
    """Return ``cities`` with the dimension's column names, filling null optional metrics with 0.

    Nulls are filled after deduplication, so two rows that differ only by null versus 0 are both kept.
    """
    deduplicated_df = cities(demographics)
    renamed_df = deduplicated_df.toDF(
        *(name.replace("_", "") for name in deduplicated_df.columns)
    )
    optional_columns = [field.name for field in POPULATION.fields if not field.required]
    return renamed_df.fillna(0, optional_columns).select(*POPULATION.supplied_columns)


def code_list(listing: DataFrame, label: str) -> DataFrame:
    """Return the distinct trimmed ``code`` and label pairs. Codes remain strings."""
    return listing.select(
        trim_to_null("id").alias("code"), trim_to_null(label).alias(label)
    ).distinct()


def build_time_dimension(arrivals_df: DataFrame) -> DataFrame:
    """Build one row per arrival date. Deduplicates first so date parts are computed only once per date."""
    dates_df = (
        arrivals_df.select("start_time")
        .distinct()
        .withColumn("date", epoch_to_date(col("start_time")))
    )
    return dates_df.filter("date IS NOT NULL").select(
        "start_time", *extract_date_parts(col("date"))
    )
