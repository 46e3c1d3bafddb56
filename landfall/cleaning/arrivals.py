"""Clean raw arrivals into the warehouse schema. Uses only filters and projections, for both batch and streaming."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.dates import (
    day_number_to_date,
    day_number_to_epoch,
    days_between,
    parse_compact_date,
    epoch_to_date,
)
from landfall.functions.values import safe_cast_integer
from landfall.sources.tables import SCHEMAS, read_source
from landfall.warehouse.model import STAGING

# Target integer type for each column that SAS stores as floating point.
INTEGER_COLUMN_TYPES = {
    field.name: field.type
    for field in STAGING.fields
    if SCHEMAS["arrivals"].get(field.name) == "double"
}


def has_address() -> Column:
    """Return true where the destination is non-null, even if invalid. Only these records are loaded."""
    return col("i94addr").isNotNull()


def typed_column(name: str) -> Column:
    """Return the expression that derives the given warehouse column from the raw columns."""
    if name == "start_time":
        return day_number_to_epoch(col("arrdate")).alias(name)
    return (
        safe_cast_integer(name, INTEGER_COLUMN_TYPES[name])
        if name in INTEGER_COLUMN_TYPES
        else col(name)
    )


def cast_to_staging_schema(raw: DataFrame, *carried: str) -> DataFrame:
    """Cast all records to the 26 warehouse columns, preceded by any ``carried`` passthrough columns, e.g. a file id."""
    return raw.select(*carried, *map(typed_column, STAGING.columns))


def cleaned(raw: DataFrame, *carried: str) -> DataFrame:
    """Cast records that have an address to the staging schema. Does not deduplicate or validate codes."""
    return cast_to_staging_schema(raw.filter(has_address()), *carried)


def read_cleaned_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read arrivals that have an address and cast them to the staging schema, without persisting the result."""
    return cleaned(read_source(spark, source_dir, "arrivals"))


def arrival_date() -> Column:
    """Return the arrival date, consistent with the time dimension."""
    return epoch_to_date(col("start_time"))


def departure_date() -> Column:
    """Return the departure date, or null if unknown."""
    return day_number_to_date(col("depdate"))


def filed_date() -> Column:
    """Return the filing date of this version of the record."""
    return parse_compact_date(col("dtadfile"), "yyyyMMdd")


def admitted_until() -> Column:
    """Return the last date of the authorized stay, or null for an open-ended admission."""
    return parse_compact_date(col("dtaddto"), "MMddyyyy")


def stay_days() -> Column:
    """Return the length of stay in days, or null if either date is missing or departure precedes arrival."""
    return days_between(col("arrdate"), col("depdate"))


def has_admission_number() -> Column:
    """Return true where the admission number is positive. 0 is the sentinel value for unknown."""
    return col("admnum") > 0
