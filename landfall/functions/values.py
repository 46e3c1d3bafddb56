"""Helpers for null handling, integer casts and small code mappings.

Helpers applied to every column of a wide table take a column name and build a single SQL expression, which is
much faster to plan than a chain of Column methods.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, expr, lit, try_element_at

# Predicates that check whether a float fits each integer type after truncation. NaN fails both.
_INTEGER_RANGE_CHECKS = {
    "int": "{0} > -2147483649D AND {0} < 2147483648D",
    "bigint": "{0} >= -9223372036854775808D AND {0} < 9223372036854775808D",
}


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: str) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def safe_cast_integer(name: str, integer_type: str = "int") -> Column:
    """Truncate a floating-point column to an integer, keeping its name. NaN and out-of-range values become null.

    Uses a range check instead of ``try_cast``, which throws and catches an exception for every invalid value.
    """
    column = quoted(name)
    in_range = _INTEGER_RANGE_CHECKS[integer_type].format(column)
    return expr(
        f"CASE WHEN {in_range} THEN CAST({column} AS {integer_type}) END AS {column}"
    )


def normalize_missing_values(df: DataFrame, *, empty_text: bool = True) -> DataFrame:
    """Replace NaN with null. Empty strings also become null unless ``empty_text`` is false."""

    def normalize_column(column: str, data_type: str) -> str:
        if data_type in ("double", "float"):
            return f"IF(isnan({column}), NULL, {column}) AS {column}"
        if data_type == "string" and empty_text:
            return f"nullif({column}, '') AS {column}"
        return column

    return df.selectExpr(
        *(normalize_column(quoted(name), data_type) for name, data_type in df.dtypes)
    )


def trim_to_null(name: str) -> Column:
    """Trim leading and trailing spaces from a string column, returning null if the result is empty."""
    return expr(f"nullif(trim({quoted(name)}), '')")


def all_not_null(*names: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def map_code_to_label(code: Column, labels: Mapping[int, str]) -> Column:
    """Look up a code's label in a small static mapping. Unknown codes return null."""
    return try_element_at(
        create_map(*(lit(part) for entry in labels.items() for part in entry)), code
    )


def is_finite(name: str) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark sorts above infinity."""
    return F.abs(quoted(name)) < float("inf")


def row_hash(*names: str) -> Column:
    """Compute a fast 64-bit hash of the columns. Null flags keep ``(x, null)`` and ``(null, x)`` from colliding."""
    return expr(
        "xxhash64("
        + ", ".join(f"isnull({column}), {column}" for column in map(quoted, names))
        + ")"
    )


def row_digest(*names: str) -> Column:
    """Compute a SHA-256 of the columns that distinguishes nulls from empty strings and preserves column boundaries."""
    cast_exprs = ", ".join(f"CAST({quoted(name)} AS string)" for name in names)
    return expr(f"unhex(sha2(to_json(array({cast_exprs})), 256))")
