"""Parse delimited text files so that each line becomes a typed row or is rejected with a reason.

Spark's CSV source cannot read file contents stored in a table, does not provide line numbers, and silently repairs
malformed quoting. Files are therefore parsed and validated with SQL functions, entirely in the JVM.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, posexplode, split, when

from landfall.functions.values import quoted, to_sql_literal
from landfall.sources.landing import Paths, write_by_part, repartition_if_few_splits
from landfall.sources.tables import Columns
from landfall.sources.text_lines import numbered_lines

_LINES_PER_BLOCK = 1024


class _FieldFormat(NamedTuple):
    """The validation regex and SQL conversion template for a field type."""

    pattern: str
    conversion: str


_FIELD_FORMATS = {
    "string": _FieldFormat(r"[^\n]*+", "{}"),
    "double": _FieldFormat(r"(-?[0-9]+(\.[0-9]+)?)?", "CAST({} AS double)"),
    "bigint": _FieldFormat(
        r"(-?[0-9]{1,18}(\.0)?)?", "CAST(substring_index({}, '.', 1) AS bigint)"
    ),
    "date": _FieldFormat(
        r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})?", "try_cast({} AS date)"
    ),
    "index": _FieldFormat(r"[0-9]{1,18}", "CAST({} AS bigint)"),
}


@dataclass(frozen=True)
class Feed:
    """The schema and format options of a delimited text feed.

    ``fields`` maps output column names, in file order, to ``string``, ``double``, ``bigint``, ``date`` or ``index``
    (a row number, the only type that cannot be empty). If ``quoting`` is false, quotes are literal characters.
    """

    name: str
    header: str
    fields: Columns
    separator: str = ","
    encoding: str = "ISO-8859-1"
    quoting: bool = True


@dataclass(frozen=True)
class FeedLanding:
    """``rows`` has ``file_id`` and the typed fields; ``rejected`` has ``file_id, line_number, line, problem``."""

    rows: DataFrame
    rejected: DataFrame


def _decode_content_sql(feed: Feed) -> str:
    if feed.encoding == "UTF-8":
        return "make_valid_utf8(CAST(content AS string))"
    return f"decode(content, {to_sql_literal(feed.encoding)})"


def _header_status_sql(feed: Feed) -> str:
    header_pattern = to_sql_literal(rf"\A\Q{feed.header}\E(\r?\n|\z)")
    return f"IF(text RLIKE {header_pattern}, 'read', 'bad_header')"


def _split_fields_sql(feed: Feed) -> str:
    """Build SQL that splits a line into unquoted fields, or returns null if its quoting is malformed."""
    separator = "\\" + feed.separator
    simple_split = f"split(line, {to_sql_literal(separator)})"
    if not feed.quoting:
        return simple_split
    field_pattern = f'"[^"]*+(?:""[^"]*+)*+"|(?!")[^{separator}]*+'
    line_pattern = to_sql_literal(
        rf"\A(?:{field_pattern})(?:{separator}(?:{field_pattern}))*+\z"
    )
    next_field_pattern = to_sql_literal(rf"\G({field_pattern}){separator}")
    return f"""CASE
        WHEN NOT contains(line, '"') THEN {simple_split}
        WHEN line RLIKE {line_pattern} THEN transform(
            regexp_extract_all(line || {to_sql_literal(feed.separator)}, {next_field_pattern}),
            field -> IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))
    END"""


def _validation_error_sql(feed: Feed) -> str:
    """Build SQL that returns a line's validation error, or null if its fields are valid.

    A single regex matches the longest prefix of valid fields, so their count is the index of the first invalid one.
    """
    prefix_pattern = ""
    for field_type in reversed(feed.fields.values()):
        prefix_pattern = (
            rf"(?:(?:{_FIELD_FORMATS[field_type].pattern})\n{prefix_pattern})?"
        )
    valid_prefix = f"regexp_extract(array_join(fields, '\\n') || '\\n', {to_sql_literal(prefix_pattern)}, 0)"
    errors = [to_sql_literal(f"{name}:unreadable") for name in feed.fields]
    first_error = (
        f"get(array({', '.join(errors)}), size(split({valid_prefix}, '\\n')) - 1)"
    )
    date_errors = (
        f"IF(fields[{position}] <> '' AND try_cast(fields[{position}] AS date) IS NULL, {errors[position]}, NULL)"
        for position, field_type in enumerate(feed.fields.values())
        if field_type == "date"
    )
    return f"""CASE
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN size(fields) <> {len(feed.fields)} THEN 'field_count'
        ELSE coalesce({", ".join([first_error, *date_errors])})
    END"""


def _cast_fields_sql(feed: Feed) -> list[str]:
    cast_exprs = []
    for position, (name, field_type) in enumerate(feed.fields.items()):
        field = f"fields[{position}]"
        value = _FIELD_FORMATS[field_type].conversion.format(field)
        cast_exprs.append(
            f"IF(problem IS NULL AND {field} <> '', {value}, NULL) AS {quoted(name)}"
        )
    return cast_exprs


def _case_by_feed(
    feeds: Sequence[Feed], build_sql: Callable[[Feed], str], otherwise: str = "NULL"
) -> Column:
    cases = " ".join(
        f"WHEN {to_sql_literal(feed.name)} THEN {build_sql(feed)}" for feed in feeds
    )
    return expr(f"CASE feed {cases} ELSE {otherwise} END")


def parse_feed_lines(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Split files (``file_id, feed, content``) from any mix of feeds into numbered lines in a single scan.

    Line 1 is always returned, even if empty; later empty lines are skipped. ``status`` applies to the whole file:
    ``read``, ``bad_header`` or ``unknown_feed``. ``problem`` is null if both the line and its file are valid.
    """
    lines = (
        files.select(
            "file_id",
            "feed",
            _case_by_feed(
                feeds, _decode_content_sql, "decode(content, 'ISO-8859-1')"
            ).alias("text"),
        )
        .withColumn(
            "status", _case_by_feed(feeds, _header_status_sql, "'unknown_feed'")
        )
        .select(
            "file_id",
            "feed",
            "status",
            posexplode(split("text", r"\r?\n")).alias("offset", "line"),
        )
        .filter("offset = 0 OR line <> ''")
        .selectExpr("file_id", "feed", "status", "offset + 1L AS line_number", "line")
    )
    # Repartition by blocks of lines rather than by file, so that a large file is parsed in parallel.
    return _validate_lines(
        repartition_if_few_splits(
            lines, "file_id", expr(f"line_number DIV {_LINES_PER_BLOCK}")
        ),
        feeds,
    )


def _validate_lines(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    file_error = when(col("status") != "read", col("status"))
    error = file_error.when(
        col("line_number") > 1, _case_by_feed(feeds, _validation_error_sql)
    )
    return lines.withColumn(
        "fields", _case_by_feed(feeds, _split_fields_sql)
    ).withColumn("problem", error)


def _land_lines(lines: DataFrame, feed: Feed, path: str) -> FeedLanding:
    parsed = lines.filter("line_number > 1 OR status <> 'read'").selectExpr(
        "file_id",
        "line_number",
        "IF(problem IS NULL, NULL, line) AS line",
        "problem",
        *_cast_fields_sql(feed),
    )
    write_by_part(
        parsed, when(col("problem").isNull(), "rows").otherwise("rejected"), path
    )
    landed = lines.sparkSession.read.schema(
        f"{parsed.schema.toDDL()}, part string"
    ).parquet(path)
    return FeedLanding(
        rows=landed.filter("part = 'rows'").select("file_id", *feed.fields),
        rejected=landed.filter("part = 'rejected'").select(
            "file_id", "line_number", "line", "problem"
        ),
    )


def land_feed(files: DataFrame, feed: Feed, path: str) -> FeedLanding:
    """Parse a table of files (``file_id, content``) and write valid rows and rejected lines under ``path``.

    If a file's first line does not match the feed's header, all of its lines are rejected, including the first.
    """
    return _land_lines(
        parse_feed_lines(files.withColumn("feed", lit(feed.name)), [feed]), feed, path
    )


def land_feed_from_disk(
    spark: SparkSession, input_paths: Paths, feed: Feed, path: str
) -> FeedLanding:
    """Ingest files of any size with the same rules as ``land_feed``, reading them in splits directly from storage."""
    lines = numbered_lines(
        spark, input_paths, feed.header.encode(feed.encoding)
    ).select(
        "file_id",
        lit(feed.name).alias("feed"),
        expr("IF(has_header, 'read', 'bad_header') AS status"),
        "line_number",
        expr(_decode_content_sql(feed)).alias("line"),
    )
    return _land_lines(
        _validate_lines(lines.filter("line_number = 1 OR line <> ''"), [feed]),
        feed,
        path,
    )


def audit_files(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Count accepted and rejected data lines per file and report the first rejected line number."""
    is_data = col("line_number") > 1
    is_rejected = is_data & col("problem").isNotNull()
    return (
        parse_feed_lines(files, feeds)
        .groupBy("file_id", "feed", "status")
        .agg(
            count_if(is_data).alias("data_lines"),
            (count_if(is_data) - count_if(is_rejected)).alias("accepted_lines"),
            count_if(is_rejected).alias("rejected_lines"),
            F.min(when(is_rejected, col("line_number"))).alias("first_rejected_line"),
        )
    )
