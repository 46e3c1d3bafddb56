"""Airport traffic reports and matching of airports to ports of entry and cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    lit,
    struct,
    upper,
    when,
)

from landfall.cleaning.arrivals import read_cleaned_arrivals
from landfall.cleaning.dimensions import AIRPORT_TYPES
from landfall.cleaning.extracts import city_locations
from landfall.cleaning.lookups import airport_names, domestic_ports, port_labels
from landfall.cleaning.tables import loadable_rows
from landfall.functions.geo import (
    compass_to_degrees,
    is_valid_coordinate,
    parse_coordinates,
)
from landfall.functions.values import all_not_null
from landfall.operators.fuzzy import fuzzy_match_texts
from landfall.operators.nearest import join_nearest
from landfall.operators.sketches import find_frequent_combinations
from landfall.warehouse.model import AIR, AIRPORT


def summarize_air_traffic(arrivals: DataFrame, airport_lookup: DataFrame) -> DataFrame:
    """Return every airport with its air arrival count, number of airlines and top airline."""
    airline_sort_key = when(
        col("airline").isNotNull(), struct(-col("count"), "airline", "count")
    )
    traffic = (
        arrivals.filter(col("i94mode") == AIR)
        .groupBy(col("i94port").alias("iata_code"), "airline")
        .count()
        .groupBy("iata_code")
        .agg(
            F.sum("count").alias("arrivals"),
            count("airline").alias("airlines"),
            F.min(airline_sort_key).alias("top"),
        )
        .selectExpr(
            "* EXCEPT (top)",
            "top.airline AS top_airline",
            "top.count / arrivals AS top_share",
        )
    )
    return (
        airport_lookup.toDF("iata_code", "name")
        .join(traffic, "iata_code", "left")
        .fillna(0, ["arrivals", "airlines"])
    )


def fuzzy_match_ports_to_airports(
    ports: DataFrame, airports: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each domestic port to the airport in its state with the closest town name by edit distance.

    Ties are broken by airport type, largest first, and then by IATA code.
    """
    port_towns = domestic_ports(ports).selectExpr(
        "code AS port_code",
        "state AS port_state",
        "'US-' || state AS block",
        "upper(town) AS text",
    )
    type_rank = array_position(lit(list(AIRPORT_TYPES)), col("type"))
    airport_towns = airports.groupBy(
        col("iso_region").alias("block"), upper("municipality").alias("match")
    ).agg(F.min(struct(type_rank, "iata_code")).alias("airport"))
    best_matches = (
        fuzzy_match_texts(
            port_towns.select("block", "text"),
            airport_towns.selectExpr("block", "match AS text"),
            max_edits,
        )
        .join(airport_towns, ["block", "match"])
        .groupBy("block", "text")
        .agg(F.min(struct("edits", "airport")).alias("best"))
    )
    matched = port_towns.join(best_matches, ["block", "text"], "left")
    return matched.select(
        "port_code", "port_state", "best.airport.iata_code", "best.edits"
    )


def find_false_code_matches(
    arrivals: DataFrame, ports: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the ports whose code matches only airports outside the port's state, with their arrival counts."""
    port_regions = domestic_ports(ports).selectExpr(
        "code", "'US-' || state AS port_region"
    )
    code_collisions = (
        ports.join(port_regions, "code", "left")
        .join(airports, col("code") == col("iata_code"))
        .groupBy(col("code").alias("i94port"), col("label").alias("port_label"))
        .agg(
            F.min(struct("name", "iso_region")).alias("airport"),
            bool_or(col("iso_region").eqNullSafe(col("port_region"))).alias(
                "same_state"
            ),
        )
        .filter("NOT same_state")
        .selectExpr(
            "i94port",
            "port_label",
            "airport.name AS airport_name",
            "airport.iso_region AS airport_region",
        )
    )
    traffic = arrivals.groupBy("i94port").agg(count("*").alias("arrivals"))
    return code_collisions.join(traffic, "i94port", "left").fillna(0, ["arrivals"])


def find_nearest_cities(airports: DataFrame, locations: DataFrame) -> DataFrame:
    """Find the nearest city to each airport location. Rows with invalid coordinates are dropped from both inputs."""
    is_valid = is_valid_coordinate(col("latitude"), col("longitude"))
    latitude, longitude = parse_coordinates(col("coordinates"))
    airport_points = airports.select(
        "iata_code",
        "coordinates",
        latitude.alias("latitude"),
        longitude.alias("longitude"),
    )
    city_points = locations.filter("city IS NOT NULL").select(
        "city",
        compass_to_degrees(col("latitude"), "N", "S").alias("latitude"),
        compass_to_degrees(col("longitude"), "E", "W").alias("longitude"),
    )
    return join_nearest(
        airport_points.filter(is_valid).distinct(), city_points.filter(is_valid), "city"
    ).drop("latitude", "longitude")


def airport_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report air arrivals for each US airport by joining port codes to IATA codes."""
    return summarize_air_traffic(
        read_cleaned_arrivals(spark, source_dir), airport_names(spark, source_dir)
    )


def match_ports_to_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match ports to airports by location, because port codes and IATA codes are different code systems."""
    return fuzzy_match_ports_to_airports(
        port_labels(spark, source_dir), loadable_rows(spark, source_dir, AIRPORT)
    )


def port_code_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report arrivals that a join on port code would misattribute to an airport in another state or country."""
    airports = loadable_rows(spark, source_dir, AIRPORT)
    return find_false_code_matches(
        read_cleaned_arrivals(spark, source_dir),
        port_labels(spark, source_dir),
        airports,
    )


def nearest_city_to_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the nearest city with temperature data for each US airport."""
    return find_nearest_cities(
        loadable_rows(spark, source_dir, AIRPORT), city_locations(spark, source_dir)
    )


def approx_busiest_flights(
    spark: SparkSession, source_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find flights that account for at least ``min_share`` of flight arrivals, without counting infrequent ones."""
    flight_arrivals = read_cleaned_arrivals(spark, source_dir).filter(
        all_not_null("airline", "fltno")
    )
    return find_frequent_combinations(
        flight_arrivals, ["airline", "fltno"], min_share
    ).withColumnRenamed("row_count", "arrivals")
