"""Lookup tables with columns ``code, label``, where ``code`` is a unique join key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, trim

from landfall.cleaning.dimensions import code_list
from landfall.cleaning.tables import loadable_rows
from landfall.operators.lookup import deduplicate_lookup
from landfall.operators.stacking import union_with_source
from landfall.sources.tables import read_source
from landfall.warehouse.model import AIRPORT, COUNTRY, VISA

# Domestic port labels have the format "TOWN, ST", optionally followed by a space and a note.
_CITY_STATE_PATTERN = r"(?s)\A(.*), *([A-Z]{2})(?: [^,]*)?\z"


def _read_text_lookup(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    return (
        code_list(read_source(spark, source_dir, source), "description")
        .toDF("code", "label")
        .dropna()
    )


def port_state_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the cleaned port and state codes with all their labels. The ``lookup`` column identifies the source."""
    lookups = {
        name: _read_text_lookup(spark, source_dir, f"{name}_codes")
        for name in ("port", "state")
    }
    return union_with_source(lookups, "lookup")


def port_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a lookup from port code to label."""
    return deduplicate_lookup(_read_text_lookup(spark, source_dir, "port_codes"))


def state_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a lookup from state code to label."""
    return deduplicate_lookup(_read_text_lookup(spark, source_dir, "state_codes"))


def country_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a lookup from code to label for the country dimension."""
    return deduplicate_lookup(
        loadable_rows(spark, source_dir, COUNTRY), label="country"
    )


def visa_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a lookup from code to description for the visa dimension."""
    return deduplicate_lookup(
        loadable_rows(spark, source_dir, VISA), label="description"
    )


def airport_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a lookup from IATA code to name for the airport dimension."""
    return deduplicate_lookup(
        loadable_rows(spark, source_dir, AIRPORT), code="iata_code", label="name"
    )


def domestic_ports(ports_df: DataFrame) -> DataFrame:
    """Return ``code, town, state`` for ports whose label includes a state code."""
    return ports_df.filter(col("label").rlike(_CITY_STATE_PATTERN)).select(
        "code",
        trim(regexp_extract("label", _CITY_STATE_PATTERN, 1)).alias("town"),
        regexp_extract("label", _CITY_STATE_PATTERN, 2).alias("state"),
    )
