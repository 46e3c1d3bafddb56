"""Reports on destination states, enriched with city demographics and temperature data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, try_divide, year

from landfall.cleaning.arrivals import read_cleaned_arrivals
from landfall.cleaning.extracts import UNITED_STATES
from landfall.cleaning.lookups import domestic_ports, port_labels, state_labels
from landfall.cleaning.tables import loadable_rows
from landfall.functions.values import all_not_null, is_finite
from landfall.operators.lookup import attach_label, attach_listed_code
from landfall.sources.tables import read_source
from landfall.warehouse.model import MONTH_COLUMNS, OTHER_STATE, POPULATION


def join_arrivals_with_population(
    arrivals: DataFrame, population: DataFrame
) -> DataFrame:
    """Join arrival counts per state with demographic totals, which cover only listed cities, not the whole state.

    The dimension has city grain, so both sides are aggregated to one row per state before the join.
    """
    state_demographics = population.groupBy(col("statecode").alias("i94addr")).agg(
        count("*").alias("cities"),
        F.sum("totalpopulation").alias("city_population"),
        F.sum("foreignborn").alias("foreign_born"),
        F.sum("numberofveterans").alias("veterans"),
    )
    return (
        arrivals.groupBy("i94addr")
        .agg(count("*").alias("arrivals"))
        .join(state_demographics, "i94addr", "left")
        .fillna(0, ["cities"])
        .withColumn(
            "arrivals_per_1000", try_divide(col("arrivals") * 1000.0, "city_population")
        )
    )


def join_arrivals_with_temperature(
    arrivals: DataFrame, population: DataFrame, temperatures: DataFrame
) -> DataFrame:
    """Join arrival counts per state and month with the mean temperature reading across that state's cities.

    Readings have a city but no state, so city names that occur in multiple states are excluded as ambiguous.
    """
    join_keys = ["i94addr", *MONTH_COLUMNS]
    city_state_lookup = (
        population.groupBy("city")
        .agg(
            F.min("statecode").alias("i94addr"), F.max("statecode").alias("last_state")
        )
        .filter("i94addr = last_state")
    )
    monthly_temperatures = (
        temperatures.filter(
            (col("country") == UNITED_STATES) & is_finite("average_temperature")
        )
        .groupBy("city", year("dt").alias("i94yr"), month("dt").alias("i94mon"))
        .agg(
            count("*").alias("readings"), F.sum("average_temperature").alias("degrees")
        )
        .join(city_state_lookup, "city")
        .groupBy(*join_keys)
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("degrees") / F.sum("readings")).alias("mean_temperature"),
        )
    )
    monthly_counts = (
        arrivals.filter(all_not_null(*MONTH_COLUMNS))
        .groupBy(*join_keys)
        .agg(count("*").alias("arrivals"))
    )
    return monthly_counts.join(monthly_temperatures, join_keys, "left").fillna(
        0, ["readings"]
    )


def compute_state_flows(
    arrivals: DataFrame, ports: DataFrame, states: DataFrame
) -> DataFrame:
    """Count arrivals by entry (port) and destination (address) state, with each flow's share of its entry state."""
    port_state_lookup = domestic_ports(ports).select(
        "code", col("state").alias("label")
    )
    return (
        arrivals.groupBy("i94port", "i94addr")
        .count()
        .transform(attach_label, "i94port", port_state_lookup, "entry_state")
        .transform(
            attach_listed_code, "i94addr", states, "destination_state", OTHER_STATE
        )
        .groupBy("entry_state", "destination_state")
        .agg(F.sum("count").alias("arrivals"))
        .withColumn(
            "share",
            col("arrivals") / F.sum("arrivals").over(Window.partitionBy("entry_state")),
        )
    )


def state_demographics_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each state's arrivals alongside the demographics of its larger cities."""
    population = loadable_rows(spark, source_dir, POPULATION)
    return join_arrivals_with_population(
        read_cleaned_arrivals(spark, source_dir), population
    )


def arrivals_and_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report arrivals and mean temperature by state and month."""
    return join_arrivals_with_temperature(
        read_cleaned_arrivals(spark, source_dir),
        loadable_rows(spark, source_dir, POPULATION),
        read_source(spark, source_dir, "city_temperatures"),
    )


def port_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report visitor flows from entry state to destination state."""
    arrivals = read_cleaned_arrivals(spark, source_dir)
    return compute_state_flows(
        arrivals, port_labels(spark, source_dir), state_labels(spark, source_dir)
    )
