"""Parse code lists from label documents, which contain SAS ``value`` statements and are periodically reissued."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    explode,
    expr,
    lag,
    lead,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    trim,
    unix_date,
    when,
)

from landfall.sources.landing import repartition_if_few_splits
from landfall.sources.tables import read_source

# SAS format names of the country and port code lists.
COUNTRY_LIST = "i94cntyl"
PORT_LIST = "$i94prtl"

# An unterminated quote runs to the end of the line, and an unterminated comment to the end of the document,
# so a semicolon inside either cannot make a truncated list look complete.
_QUOTED = r"'[^'\n]*+'?+"
_QUOTED_OR_COMMENT = rf"(?s)({_QUOTED})|/\*.*?(?:\*/|\z)"
_LIST_START = r"(?imd)^[ \t]*value[ \t]+(\$?\w+)[ \t]*\r?\n"
_LIST = rf"{_LIST_START}(?:[^';]++|{_QUOTED})*+;?"
_LITERAL = r"'[^']*+(?:''[^']*+)*+'"
_ENTRY = rf"\A[ \t]*+([0-9]++|{_LITERAL})[ \t]*+=[ \t]*+({_LITERAL})[ \t]*+[\r;]?\z"


def _extract_entry_group(group_index: int) -> Column:
    return regexp_extract("line", _ENTRY, group_index)


def _unquote(col_name: str) -> Column:
    unquoted = replace(
        expr(f"substr({col_name}, 2, length({col_name}) - 2)"), lit("''"), lit("'")
    )
    return when(col(col_name).startswith("'"), trim(unquoted)).otherwise(col(col_name))


def label_entries(documents: DataFrame) -> DataFrame:
    """Parse documents (``doc_id, issued_on, text``) into ``doc_id, issued_on, format_name, code, label``.

    Ignores comments, lines that do not match ``code = 'label'``, and lists with no terminating semicolon.
    """
    stripped_text = concat(regexp_replace("text", _QUOTED_OR_COMMENT, "$1"), lit("\n"))
    return (
        repartition_if_few_splits(
            documents.select("doc_id", "issued_on", "text"), "doc_id"
        )
        .withColumn("list", explode(regexp_extract_all(stripped_text, lit(_LIST), 0)))
        .filter(col("list").endswith(";"))
        .withColumn("format_name", regexp_extract("list", _LIST_START, 1))
        .withColumn("line", explode(split("list", "\n")))
        .filter(col("line").rlike(_ENTRY))
        .select(
            "doc_id",
            "issued_on",
            "format_name",
            _extract_entry_group(1).alias("code"),
            _extract_entry_group(2).alias("label"),
        )
        .withColumns({"code": _unquote("code"), "label": _unquote("label")})
    )


def _deduplicate_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Keep one entry per key, preferring the latest issue date, then the highest ``doc_id``, then the lowest label."""
    # Bitwise NOT reverses the sort order without overflow, so a single `min` can apply all three rules.
    sort_key = struct(
        bitwise_not(unix_date("issued_on")).alias("age"),
        bitwise_not("doc_id").alias("document"),
        "label",
    )
    return (
        entries.groupBy(*keys)
        .agg(F.min(sort_key).alias("entry"))
        .select(*keys, "entry.label", bitwise_not("entry.document").alias("doc_id"))
    )


def get_latest_labels(entries: DataFrame) -> DataFrame:
    """Return the latest label for every code ever listed, as ``format_name, code, label, doc_id``."""
    return _deduplicate_entries(entries, "format_name", "code")


def label_periods(entries: DataFrame) -> DataFrame:
    """Return one row per validity period of each code's label (SCD Type 2); ``valid_to`` is exclusive.

    Entries are first deduplicated by issue date, which limits each window partition to one row per date.
    """
    code_window = Window.partitionBy("format_name", "code").orderBy("valid_from")
    return (
        _deduplicate_entries(entries, "format_name", "code", "issued_on")
        .withColumnRenamed("issued_on", "valid_from")
        .withColumn(
            "unchanged", lag("label").over(code_window).eqNullSafe(col("label"))
        )
        .filter(~col("unchanged"))
        .select(
            "format_name",
            "code",
            "valid_from",
            lead("valid_from").over(code_window).alias("valid_to"),
            "label",
        )
    )


def extract_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract all codes and labels from every label document."""
    return label_entries(read_source(spark, source_dir, "label_docs")).drop("issued_on")


def label_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the label history of each code, with validity dates."""
    return label_periods(label_entries(read_source(spark, source_dir, "label_docs")))
