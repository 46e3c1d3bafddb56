"""A content-addressed web archive that deduplicates payloads and reconstructs records with a join.

A record consists of a ``head`` (all bytes before the payload) and a ``payload``. The archive directory contains
two Parquet tables: ``heads`` (``address, head``) and ``payloads`` (``address, payload``). The join key, ``address``,
is the SHA-256 of the payload.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    raise_error,
    sha2,
    unhex,
    when,
)

from landfall.runtime.scratch import shuffle_cleanup
from landfall.runtime.writing import write_parquet


def content_address(payload: Column | str) -> Column:
    return unhex(sha2(payload, 256))


class ContentArchive:
    """A write-once archive stored at ``path`` on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def heads(self) -> DataFrame:
        return self.spark.read.schema("address binary, head binary").parquet(
            f"{self.path}/heads"
        )

    def payloads(self) -> DataFrame:
        return self.spark.read.schema("address binary, payload binary").parquet(
            f"{self.path}/payloads"
        )

    def write(self, heads_df: DataFrame, payloads_df: DataFrame) -> None:
        """Write ``address, head`` rows and the ``payload`` rows they reference, which may contain duplicates.

        Payloads are deduplicated by byte equality, first within each task, and a hash collision raises an error.
        Heads are written last, so their presence guarantees that all payloads have been written.
        """
        unique_df = (
            payloads_df.select("payload")
            .distinct()
            .select(content_address("payload").alias("address"), "payload")
        )
        with shuffle_cleanup(self.spark):
            write_parquet(
                unique_df, f"{self.path}/payloads", "errorifexists", compression="zstd"
            )
        collision = (
            self.payloads().groupBy("address").count().filter("count > 1").first()
        )
        if collision:
            raise ValueError(
                f"Different payloads have the address {collision['address'].hex()}"
            )
        write_parquet(
            heads_df.select("address", "head"),
            f"{self.path}/heads",
            "errorifexists",
            compression="zstd",
        )

    def write_records(self, records_df: DataFrame) -> None:
        """Write ``head, payload`` rows to the archive unmodified."""
        self.write(
            records_df.select(content_address("payload").alias("address"), "head"),
            records_df,
        )

    def records(self) -> DataFrame:
        """Return all records as ``head, payload``. Reading fails if a payload is missing or corrupt."""
        integrity_error = raise_error(
            concat(lit("The archive has no intact payload "), lower(F.hex("address")))
        )
        verified = when(
            content_address("payload") == col("address"), col("payload")
        ).otherwise(integrity_error)
        return (
            self.heads()
            .join(self.payloads(), "address", "left")
            .select("head", verified.alias("payload"))
        )
