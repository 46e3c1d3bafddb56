"""Land delivered SAS7BDAT files as Parquet.

Ingestion is all-or-nothing at any file size: a file yields its declared number of records, in page order, or none.
To decode a file in parallel, the records in each split are counted before decoding starts.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.operators.keys import get_latest_per_key
from landfall.runtime.scratch import materialize, scratch_path
from landfall.runtime.writing import replace_partitions
from landfall.sources.landing import write_by_part, repartition_if_few_splits
from landfall.sources.sas_decoding import count_pieces, cut_files, decode_pieces
from landfall.sources.tables import SCHEMAS, Columns, ddl, read_source

log = logging.getLogger(__name__)

_RECEIPT_SCHEMA = "struct<file_name: string, received_at: timestamp, records: bigint, problem: string>"
_BYTES_PER_TASK = 128 * 2**20


def _decoded_schema(column_types: Columns) -> str:
    return ddl(
        {
            "file_id": "bigint",
            "record": "bigint",
            **column_types,
            "receipt": _RECEIPT_SCHEMA,
            "part": "string",
        }
    )


@dataclass(frozen=True)
class SasLanding:
    """The records and receipts of a landed delivery.

    ``numbered`` contains ``file_id``, ``record`` (the zero-based index within the file), and the declared columns.
    ``receipts`` has one row per delivered file: ``file_id, file_name, received_at``, ``records`` (the landed row
    count), and ``problem`` (the error message if the file is unreadable).
    """

    numbered: DataFrame
    receipts: DataFrame

    @property
    def records(self) -> DataFrame:
        return self.numbered.drop("record")


def _aggregate_receipts(landed_df: DataFrame) -> DataFrame:
    """Aggregate split receipts by file, summing record counts and keeping the error of the first failed split."""
    first_error = expr(
        "min_by(problem, record) FILTER (WHERE problem IS NOT NULL) AS problem"
    )
    split_receipts = landed_df.where("part = 'receipts'").select(
        "file_id", "record", "receipt.*"
    )
    return split_receipts.groupBy("file_id", "file_name", "received_at").agg(
        F.sum("records").alias("records"), first_error
    )


def _to_sas_landing(landed_df: DataFrame) -> SasLanding:
    return SasLanding(
        landed_df.where("part <> 'receipts' AND record IS NOT NULL").drop(
            "part", "receipt"
        ),
        _aggregate_receipts(landed_df).withColumn(
            "records", expr("IF(problem IS NULL, records, 0)")
        ),
    )


def read_landing(
    spark: SparkSession, path: str, column_types: Columns = SCHEMAS["arrivals"]
) -> SasLanding:
    """Read the output of ``land_sas``."""
    return _to_sas_landing(
        spark.read.schema(_decoded_schema(column_types)).parquet(path)
    )


def _records_partition() -> Column:
    return expr("'records-' || file_id")


def _split_in_memory_files(files: DataFrame, piece_bytes: int) -> DataFrame:
    schema = StructType.fromDDL(
        f"{files.schema.toDDL()}, start bigint, before bigint, held bigint"
    ).toNullable()
    splits = files.mapInArrow(
        partial(cut_files, schema=to_arrow_schema(schema), piece_bytes=piece_bytes),
        schema,
    )
    return repartition_if_few_splits(splits, "file_id", "before")


def _split_stored_files(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Split stored files into byte ranges. Only the range metadata is shuffled; each task reads its own bytes."""
    files = materialize(files)
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    splits = files.withColumn(
        "start", expr(f"explode(sequence(0L, greatest(size - 1, 0), {piece_bytes:d}))")
    )
    splits = splits.withColumn("stop", col("start") + piece_bytes).repartition(
        num_partitions, "file_id", "start"
    )
    split_counts = splits.mapInArrow(
        count_pieces, splits.withColumn("held", col("size")).schema.toNullable()
    )
    record_offset = F.sum("held").over(
        Window.partitionBy("file_id").orderBy("start")
    ) - col("held")
    return split_counts.withColumn("before", record_offset).repartition(
        num_partitions, "file_id", "start"
    )


def land_sas(
    files: DataFrame,
    path: str,
    column_types: Columns = SCHEMAS["arrivals"],
    encoding: str = "utf-8",
    piece_bytes: int = 32 * 2**20,
) -> SasLanding:
    """Decode delivered files on the executors and write records and receipts under ``path``.

    ``files`` contains ``file_id, file_name, received_at`` and either ``content`` or, for files of any size on a
    file system Arrow supports, ``path`` and ``size``. ``piece_bytes`` sets the split size and does not affect results.

    Columns are matched by name and values stay raw: SAS dates remain numeric, and missing values become null.
    A file that is corrupt or does not match ``column_types`` yields no records and does not fail the job.
    """
    spark = files.sparkSession
    schema = StructType.fromDDL(_decoded_schema(column_types))
    split_files = _split_stored_files
    if "content" in files.columns:
        files = files.withColumn("size", length("content").cast("bigint"))
        split_files = _split_in_memory_files
    # A file with multiple splits can partially fail, so it gets its own partition to make rollback easy.
    files = files.withColumn(
        "part",
        when(col("size") > piece_bytes, _records_partition()).otherwise("records"),
    )
    decode = partial(decode_pieces, schema=to_arrow_schema(schema), encoding=encoding)
    write_by_part(
        split_files(files, piece_bytes).mapInArrow(decode, schema), col("part"), path
    )

    landed_df = spark.read.schema(schema).parquet(path)
    failed_files = _aggregate_receipts(landed_df).where("problem IS NOT NULL")
    num_failed, num_partial = failed_files.selectExpr(
        "count(*)", "count_if(records > 0)"
    ).first()
    if num_failed:
        log.warning(
            "%d delivered files are unreadable; their receipts under %s say why",
            num_failed,
            path,
        )
    if not num_partial:
        return _to_sas_landing(landed_df)
    # Roll back all partially decoded files in one write by overwriting each partition with a tombstone row.
    tombstones = failed_files.where("records > 0").select(
        "file_id", _records_partition().alias("part")
    )
    replace_partitions(tombstones, path, ["part"])
    return read_landing(spark, path, column_types)


def get_latest_receipts(receipts: DataFrame) -> DataFrame:
    """Return the receipt of the latest readable file for each file name."""
    return get_latest_per_key(
        receipts.where("problem IS NULL"), ["file_name"], ["received_at", "file_id"]
    )


def get_latest_records(landing: SasLanding) -> DataFrame:
    """Return the raw records of the latest readable file for each file name, excluding superseded files."""
    latest_file_ids = materialize(
        get_latest_receipts(landing.receipts).select("file_id")
    )
    return landing.records.join(latest_file_ids, "file_id", "left_semi").drop("file_id")


def land_sas_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the delivered arrival files unchanged and return their records as read back from Parquet."""
    files = read_source(spark, source_dir, "arrival_files")
    return land_sas(files, output_dir or scratch_path(spark, "landed")).records
