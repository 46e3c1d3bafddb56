"""Definitions and ingestion jobs for the four delimited text feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode

from landfall.runtime.scratch import scratch_path
from landfall.sources.delimited import Feed, audit_files, parse_feed_lines, land_feed
from landfall.sources.tables import SCHEMAS, read_source

# Headers match those written by the upstream publishers.
AIRPORT_FEED = Feed(
    name="airports",
    header=",".join(SCHEMAS["airport_codes"]),
    fields=SCHEMAS["airport_codes"],
)
DEMOGRAPHICS_FEED = Feed(
    name="demographics",
    header=(
        "City;State;Median Age;Male Population;Female Population;Total Population;"
        "Number of Veterans;Foreign-born;Average Household Size;State Code;Race;Count"
    ),
    fields=SCHEMAS["city_demographics"],
    separator=";",
)
TEMPERATURE_FEED = Feed(
    name="temperatures",
    header="dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude",
    fields=SCHEMAS["city_temperatures"],
    encoding="UTF-8",
    quoting=False,
)
ARRIVAL_FEED = Feed(
    name="arrivals",
    header="," + ",".join(SCHEMAS["arrivals"]),
    fields={"row_index": "index", **SCHEMAS["arrivals"]},
)
FEEDS = (AIRPORT_FEED, DEMOGRAPHICS_FEED, TEMPERATURE_FEED, ARRIVAL_FEED)


def _read_feed(
    spark: SparkSession, source_dir: str, feed: Feed, output_dir: str | None
) -> DataFrame:
    files = read_source(spark, source_dir, "csv_files").filter(col("feed") == feed.name)
    return land_feed(files, feed, output_dir or scratch_path(spark, feed.name)).rows


def read_airport_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the airport CSV files: Latin-1, comma-separated, with quoted fields."""
    return _read_feed(spark, source_dir, AIRPORT_FEED, output_dir)


def read_demographics_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the city demographics CSV files: Latin-1, semicolon-separated, with display names as headers."""
    return _read_feed(spark, source_dir, DEMOGRAPHICS_FEED, output_dir)


def read_temperature_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the temperature CSV files: UTF-8 and unquoted, so quote characters are preserved as data."""
    return _read_feed(spark, source_dir, TEMPERATURE_FEED, output_dir)


def read_arrival_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the arrival CSV files; the unnamed first column becomes ``row_index``."""
    return _read_feed(spark, source_dir, ARRIVAL_FEED, output_dir)


def audit_csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each CSV file's status and its accepted and rejected line counts."""
    return audit_files(read_source(spark, source_dir, "csv_files"), FEEDS)


def rejected_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every rejected line with its location and rejection reason, for reporting back to the publisher."""
    lines = parse_feed_lines(read_source(spark, source_dir, "csv_files"), FEEDS)
    # Filter with explode: a plain filter would be pushed down below the parsing and split each line once per condition.
    error = explode(array_compact(array("problem")))
    return lines.select(
        "file_id", "feed", "line_number", error.alias("problem"), "line"
    )
