"""Source data profiling: completeness, value frequencies and candidate keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag

from landfall.cleaning.arrivals import has_address, typed_column
from landfall.cleaning.dimensions import cities, us_airports
from landfall.cleaning.extracts import city_locations, race_counts
from landfall.functions.values import all_not_null, normalize_missing_values
from landfall.operators.profile import (
    profile_completeness,
    ranked_value_counts,
    occurrence_histogram,
)
from landfall.operators.sketches import estimate_column_cardinalities
from landfall.operators.stacking import union_with_source
from landfall.sources.tables import read_source
from landfall.warehouse.model import MONTH_COLUMNS, STAGING

CODE_COLUMNS = (
    "i94port",
    "i94addr",
    "visapost",
    "gender",
    "airline",
    "fltno",
    "visatype",
)


def _read_raw_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read raw arrivals with NaN converted to null. Empty strings count as invalid codes, not missing values."""
    return normalize_missing_values(
        read_source(spark, source_dir, "arrivals"), empty_text=False
    )


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile column completeness of the five cleaned extracts, before casting types or filling nulls."""
    arrivals = _read_raw_arrivals(spark, source_dir).filter(has_address())
    extracts = {
        "arrivals": arrivals.select(
            *(name for name in arrivals.columns if name in STAGING.columns)
        ),
        "airports": us_airports(read_source(spark, source_dir, "airport_codes")),
        "cities": cities(read_source(spark, source_dir, "city_demographics")),
        "races": race_counts(spark, source_dir),
        "locations": city_locations(spark, source_dir),
    }
    return union_with_source(
        {name: profile_completeness(df) for name, df in extracts.items()}, "dataset"
    )


def completeness_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each raw column's monthly completeness with that of the previous delivered month."""
    arrivals = _read_raw_arrivals(spark, source_dir).withColumns(
        {name: typed_column(name) for name in MONTH_COLUMNS}
    )
    column_window = Window.partitionBy("column_name").orderBy(*MONTH_COLUMNS)
    return (
        profile_completeness(
            arrivals.filter(all_not_null(*MONTH_COLUMNS)), by=MONTH_COLUMNS
        )
        .withColumn("present_share", col("present_rows") / col("total_rows"))
        .withColumn("previous_share", lag("present_share").over(column_window))
        .drop("present_rows")
    )


def arrival_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank raw code values by frequency. Frequent values reveal skew, and rare ones reveal invalid codes."""
    return ranked_value_counts(read_source(spark, source_dir, "arrivals"), CODE_COLUMNS)


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw arrival column."""
    return estimate_column_cardinalities(_read_raw_arrivals(spark, source_dir))


def city_name_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count city names by number of occurrences in the two sources where they are a candidate join key."""
    datasets = {
        "locations": city_locations(spark, source_dir),
        "cities": cities(read_source(spark, source_dir, "city_demographics")),
    }
    histograms = {
        name: occurrence_histogram(df, "city", "city_names")
        for name, df in datasets.items()
    }
    return union_with_source(histograms, "dataset")
