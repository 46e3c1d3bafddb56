"""Decode arrival codes into human-readable labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from landfall.cleaning.arrivals import (
    arrival_date,
    read_cleaned_arrivals,
    cast_to_staging_schema,
)
from landfall.cleaning.lookups import (
    airport_names,
    country_labels,
    port_labels,
    state_labels,
    visa_labels,
)
from landfall.functions.dates import extract_date_parts
from landfall.functions.values import map_code_to_label
from landfall.operators.intervals import join_as_of
from landfall.operators.lookup import attach_label, attach_listed_code
from landfall.sources.labels import PORT_LIST, label_history
from landfall.sources.tables import read_source
from landfall.warehouse.model import MODE_LABELS, OTHER_STATE


def with_dimensions(
    arrivals: DataFrame, visas: DataFrame, countries: DataFrame, airports: DataFrame
) -> DataFrame:
    """Enrich arrivals with date parts and visa, country and airport labels, without dropping or duplicating rows.

    Date parts depend only on ``start_time``, so they are computed directly rather than joined.
    """
    return (
        arrivals.select("*", *extract_date_parts(arrival_date()))
        .transform(attach_label, "i94visa", visas, "visa")
        .transform(attach_label, "i94cit", countries, "citizenship_country")
        .transform(attach_label, "i94res", countries, "residence_country")
        .transform(attach_label, "i94port", airports, "airport_name")
    )


def with_labels(arrivals: DataFrame, states: DataFrame, ports: DataFrame) -> DataFrame:
    """Add state, port and mode labels. States missing from the lookup fall back to ``OTHER_STATE``."""
    return (
        arrivals.transform(
            attach_listed_code, "i94addr", states, "state_code", OTHER_STATE
        )
        .transform(attach_label, "state_code", states, "state_label")
        .transform(attach_label, "i94port", ports, "port_label")
        .withColumn("mode_label", map_code_to_label(col("i94mode"), MODE_LABELS))
    )


def arrivals_by_port_period(arrivals: DataFrame, port_history: DataFrame) -> DataFrame:
    """Count arrivals by port and the label version (``code, valid_from, label``) in effect on the arrival date."""
    daily_counts = arrivals.groupBy("i94port", arrival_date().alias("day")).count()
    versions = port_history.select(col("code").alias("i94port"), "valid_from", "label")
    return (
        join_as_of(daily_counts, versions, key="i94port", at="day", since="valid_from")
        .groupBy("i94port", "valid_from", "label")
        .agg(F.sum("count").alias("arrivals"))
    )


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich every cleaned arrival with attributes from the dimensions it references."""
    arrivals = read_cleaned_arrivals(spark, source_dir)
    dimensions = (
        read_lookup(spark, source_dir)
        for read_lookup in (visa_labels, country_labels, airport_names)
    )
    code_columns = ("i94visa", "i94cit", "i94res")
    return with_dimensions(
        arrivals.select("cicid", "i94port", "start_time", *code_columns), *dimensions
    ).drop(*code_columns)


def decode_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode the state, port and mode of every record, including those without an address."""
    records = cast_to_staging_schema(read_source(spark, source_dir, "arrivals")).select(
        "cicid", "i94addr", "i94port", "i94mode"
    )
    return with_labels(
        records, state_labels(spark, source_dir), port_labels(spark, source_dir)
    ).drop("i94mode")


def decode_ports_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count arrivals by the port's name as of the arrival date rather than its current name."""
    port_history = label_history(spark, source_dir).filter(
        col("format_name") == PORT_LIST
    )
    return arrivals_by_port_period(
        read_cleaned_arrivals(spark, source_dir), port_history
    )
