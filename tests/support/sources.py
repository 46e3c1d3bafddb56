"""Helpers for writing small source directories. All rows are synthetic test data."""

from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from landfall.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "double": pa.float64(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_FILES_PER_TABLE = 3


def source_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in SCHEMAS[table_name].items()
            }
        ),
    )


def source_frame(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(source_table(table_name, rows))


def write_sources(folder: Path, **tables: list[dict]) -> str:
    """Write each raw table as multiple Parquet files. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        path = folder / f"{table_name}.parquet"
        path.mkdir(parents=True)
        for part in range(_FILES_PER_TABLE):
            pq.write_table(
                source_table(
                    table_name, tables.get(table_name, [])[part::_FILES_PER_TABLE]
                ),
                path / f"{part}.parquet",
            )
    return str(folder)


def arrival(**overrides) -> dict:
    """Build a valid raw arrival record dated 2016-04-22, then apply any field overrides."""
    record = dict.fromkeys(SCHEMAS["arrivals"])
    record.update(
        cicid=1.0,
        i94yr=2016.0,
        i94mon=4.0,
        i94cit=101.0,
        i94res=101.0,
        i94port="AAA",
        arrdate=20566.0,
    )
    record.update(
        i94mode=1.0,
        i94addr="NA",
        i94visa=1.0,
        dtadfile="20160422",
        admnum=50_000_000_007.0,
    )
    return record | overrides


def delivery(file_id: int, file_name: str, content: bytes, day: int = 1) -> dict:
    received_at = datetime(2017, 3, day, tzinfo=timezone.utc)
    return {
        "file_id": file_id,
        "file_name": file_name,
        "received_at": received_at,
        "content": content,
    }
