"""Schemas of the raw tables. Each table is stored as ``<name>.parquet`` in the source directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.values import quoted

Columns = Mapping[str, str]
"""An ordered mapping of column names to Spark SQL types."""


def columns(schema_ddl: str) -> Columns:
    """Parse a string such as ``"a int, b string"`` into a mapping from column name to type."""
    return dict(column.split() for column in schema_ddl.split(","))


def ddl(column_types: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


SCHEMAS: Mapping[str, Columns] = {
    "arrivals": columns(
        """cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string,
        arrdate double, i94mode double, i94addr string, depdate double, i94bir double, i94visa double,
        count double, dtadfile string, visapost string, occup string, entdepa string, entdepd string,
        entdepu string, matflag string, biryear double, dtaddto string, gender string, insnum string,
        airline string, admnum double, fltno string, visatype string"""
    ),
    "airport_codes": columns(
        """ident string, type string, name string, elevation_ft double, continent string, iso_country string,
        iso_region string, municipality string, gps_code string, iata_code string, local_code string,
        coordinates string"""
    ),
    "city_demographics": columns(
        """city string, state string, median_age double, male_population bigint, female_population bigint,
        total_population bigint, number_of_veterans bigint, foreign_born bigint, average_household_size double,
        state_code string, race string, count bigint"""
    ),
    "city_temperatures": columns(
        """dt date, average_temperature double, average_temperature_uncertainty double, city string,
        country string, latitude string, longitude string"""
    ),
    "country_codes": columns("id string, country string"),
    "country_regions": columns("country_code bigint, region string"),
    "visa_codes": columns("id string, description string"),
    "port_codes": columns("id string, description string"),
    "state_codes": columns("id string, description string"),
    "arrival_files": columns(
        "file_id bigint, file_name string, received_at timestamp, content binary"
    ),
    "csv_files": columns(
        "file_id bigint, file_name string, feed string, content binary"
    ),
    "label_docs": columns(
        "doc_id bigint, file_name string, issued_on date, text string"
    ),
}


def read_source(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema, which also avoids a schema inference pass."""
    return spark.read.schema(ddl(SCHEMAS[table_name])).parquet(
        f"{source_dir}/{table_name}.parquet"
    )
