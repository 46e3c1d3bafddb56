"""Read and write lookup files: UTF-8 text with a header followed by one unquoted ``code;label`` line per code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    left,
    length,
    lit,
    posexplode,
    split,
    substring_index,
    when,
)

from landfall.runtime.files import Folder
from landfall.runtime.scratch import materialize, scratch_path
from landfall.runtime.writing import assert_safe_to_overwrite
from landfall.sources.labels import COUNTRY_LIST, get_latest_labels, label_entries
from landfall.sources.tables import Columns, columns, ddl, read_source


def read_lookup(spark: SparkSession, path: str, column_types: Columns) -> DataFrame:
    """Read lookup files into the first two columns of ``column_types``; any others are partition columns.

    Codes are strings, so ``070`` keeps its leading zero and ``NA`` is not null. Parsing is lossless: each line is split
    at its last semicolon, and a line without one becomes a code with a null label. Loads quarantine such codes.
    """
    code_col, label_col, *partition_cols = column_types
    schema = ddl(
        {"value": "string", **{name: column_types[name] for name in partition_cols}}
    )
    files = spark.read.schema(schema).text(path, wholetext=True)
    if not files.inputFiles():
        # Without partition directories, Spark would look for the partition columns inside the files.
        files = files.limit(0)
    lines = files.select(
        *partition_cols, posexplode(split("value", r"\r?\n")).alias("offset", "line")
    )
    label = when(col("line").contains(";"), substring_index("line", ";", -1))
    code = left("line", length("line") - coalesce(length(label) + 1, lit(0)))
    return lines.filter("offset > 0 AND line <> ''").select(
        code.alias(code_col), label.alias(label_col), *partition_cols
    )


def write_lookups(labels: DataFrame, path: str) -> None:
    """Overwrite the lookups under ``path`` with one single-file partition per ``format_name`` in ``labels``.

    Fields are unquoted, so semicolons in labels are replaced with commas. Lines end with LF, or with CRLF if the
    label itself ends with a carriage return, which readers would otherwise treat as part of the line terminator.
    """
    assert_safe_to_overwrite(Folder(labels.sparkSession, path))
    header_line = when(col("format_name") == COUNTRY_LIST, "ID;COUNTRY").otherwise(
        "ID;DESCRIPTION"
    )
    headers = labels.select(
        "format_name", lit(None).alias("code"), header_line.alias("line")
    ).distinct()
    data_line = expr(
        r"code || ';' || translate(label, ';', ',') || IF(endswith(label, '\r'), '\r', '')"
    )
    lines = headers.union(labels.select("format_name", "code", data_line))
    sorted_lines = lines.repartition("format_name").sortWithinPartitions(
        "format_name", asc_nulls_first("code")
    )
    writer = (
        sorted_lines.drop("code").write.mode("overwrite").partitionBy("format_name")
    )
    writer.options(partitionOverwriteMode="static", maxRecordsPerFile=0).text(
        path, lineSep="\n"
    )


def build_lookup_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current code lists as lookup files, then read them back and add each label's ``doc_id``."""
    path = output_dir or scratch_path(spark, "lookups")
    labels = materialize(
        get_latest_labels(label_entries(read_source(spark, source_dir, "label_docs")))
    )
    write_lookups(labels, path)
    lookups = read_lookup(
        spark, path, columns("code string, label string, format_name string")
    )
    return lookups.join(labels.drop("label"), ["format_name", "code"], "left")
