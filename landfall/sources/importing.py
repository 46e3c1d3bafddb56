"""Import raw tables from their upstream file formats."""

from pyspark.sql import DataFrame, SparkSession

from landfall.runtime.writing import write_parquet
from landfall.sources.delimited import land_feed_from_disk
from landfall.sources.feeds import (
    AIRPORT_FEED,
    ARRIVAL_FEED,
    DEMOGRAPHICS_FEED,
    TEMPERATURE_FEED,
)
from landfall.sources.landing import (
    as_deliveries,
    select_file_metadata,
    read_delivered_files,
    scan_files,
)
from landfall.sources.lookup_files import read_lookup
from landfall.sources.sas import land_sas, get_latest_records
from landfall.sources.tables import SCHEMAS, read_source

_FEED_BY_TABLE = {
    "arrivals": ARRIVAL_FEED,
    "airport_codes": AIRPORT_FEED,
    "city_demographics": DEMOGRAPHICS_FEED,
    "city_temperatures": TEMPERATURE_FEED,
}
_CODE_LISTS = ("country_codes", "visa_codes", "port_codes", "state_codes")
IMPORTABLE_TABLES = (*_FEED_BY_TABLE, *_CODE_LISTS, "label_docs")


def _label_documents(files: DataFrame) -> DataFrame:
    """Convert files to ``label_docs`` rows. Documents have no issue date, so use the UTC date of ``received_at``."""
    return files.selectExpr(
        "file_id AS doc_id",
        "file_name",
        "date_from_unix_date(int(unix_seconds(received_at) DIV 86400)) AS issued_on",
        "make_valid_utf8(string(content)) AS text",
    )


def read_raw_files(
    spark: SparkSession, table: str, files: str, landing_dir: str
) -> DataFrame:
    """Read a file, folder or glob as the raw table ``table``. Unreadable input is quarantined in ``landing_dir``.

    Arrivals are read as SAS files unless ``files`` ends in ``.csv``.
    """
    if table == "arrivals" and not files.lower().endswith(".csv"):
        return get_latest_records(
            land_sas(read_delivered_files(spark, files), landing_dir)
        )
    if table in _FEED_BY_TABLE:
        return land_feed_from_disk(
            spark, files, _FEED_BY_TABLE[table], landing_dir
        ).rows.select(*SCHEMAS[table])
    if table in _CODE_LISTS:
        return read_lookup(spark, files, SCHEMAS[table])
    if table == "label_docs":
        return _label_documents(
            as_deliveries(select_file_metadata(scan_files(spark, files), "content"))
        )
    raise ValueError(f"{table} is none of {', '.join(IMPORTABLE_TABLES)}")


def import_source(
    spark: SparkSession, table: str, files: str, source_dir: str
) -> DataFrame:
    """Import a raw table into ``source_dir`` and return it. Raises if the table already exists."""
    raw_df = read_raw_files(spark, table, files, f"{source_dir}/landed/{table}")
    write_parquet(raw_df, f"{source_dir}/{table}.parquet", "errorifexists")
    return read_source(spark, source_dir, table)
