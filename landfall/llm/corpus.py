"""Corpus table schemas and column expressions shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from landfall.runtime.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
}

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
"""Regex character class for the whitespace that separates words."""

ROW_KEY = ["id_key", "text_key"]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")


def text_bytes(column: str = "text") -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def valid_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, treating null as empty and replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def row_key() -> list[Column]:
    """Return two non-null key columns that distinguish documents even when ids are null or duplicated."""
    doc_id = col("doc_id").cast("bigint")
    return [
        coalesce(doc_id, lit(0)).alias("id_key"),
        xxhash64(doc_id, text_bytes()).alias("text_key"),
    ]


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``keep_flags``, which must contain every document's ``row_key``.

    Rows with the same id and text are deduplicated. Only those are aggregated; the rest just go through an anti join
    against the keys to drop, which avoids shuffling the texts as long as Spark can broadcast the keys.
    """
    key_stats = keep_flags.groupBy(ROW_KEY).agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    excluded_keys = materialize(
        key_stats.filter("copies > 1 OR NOT kept").drop("copies")
    )
    keyed_docs = docs.select(*row_key(), struct("*").alias("row"))
    kept_docs = keyed_docs.join(excluded_keys, ROW_KEY, "left_anti")
    duplicate_keys = excluded_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        kept_docs = kept_docs.unionByName(
            keyed_docs.join(duplicate_keys, ROW_KEY, "left_semi").dropDuplicates(
                ROW_KEY
            )
        )
    return kept_docs.select("row.*")
