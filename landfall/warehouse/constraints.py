"""Validate rows against a table's declared constraints, since Parquet does not enforce them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from landfall.functions.values import quoted, to_sql_literal
from landfall.warehouse.spec import TableSpec

ViolationConditions = Mapping[tuple[str, str], str]
"""Maps each (column, rule) pair to a SQL predicate that is true for rows that violate the rule."""


def violation_conditions(spec: TableSpec) -> ViolationConditions:
    """Build the ``required``, ``length`` and ``format`` violation predicates for the non-generated columns."""
    conditions = {}
    for field in spec.supplied_fields:
        column = quoted(field.name)
        if field.required:
            conditions[field.name, "required"] = f"{column} IS NULL"
        if field.max_length is not None:
            conditions[field.name, "length"] = f"length({column}) > {field.max_length}"
        if field.written_as is not None:
            conditions[field.name, "format"] = f"{column} NOT RLIKE " + to_sql_literal(
                rf"\A(?:{field.written_as})\z"
            )
    return conditions


def is_rejected(spec: TableSpec) -> Column:
    """Return a non-null boolean column that is true for rows that violate any constraint."""
    return expr(
        f"({' OR '.join(violation_conditions(spec).values()) or 'false'}) IS TRUE"
    )


def reasons(spec: TableSpec) -> Column:
    """Every rule that a row breaks, sorted and joined as in ``arrdate:required,gender:length``."""
    checks = sorted(
        (f"{column}:{rule}", condition)
        for (column, rule), condition in violation_conditions(spec).items()
    )
    reason_exprs = (
        f"IF({condition}, {to_sql_literal(reason)}, NULL)"
        for reason, condition in checks
    )
    return expr(f"concat_ws({', '.join([to_sql_literal(','), *reason_exprs])})")


def get_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that satisfy all constraints, with columns selected by name and cast to the table's types."""
    cast_exprs = (
        f"{'try_cast' if field.written_as else 'cast'}({quoted(field.name)} AS {field.type}) AS {quoted(field.name)}"
        for field in spec.supplied_fields
    )
    return df.filter(~is_rejected(spec)).selectExpr(*cast_exprs)


def get_rejected_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that violate a constraint, with their original values and a ``reasons`` column."""
    return df.filter(is_rejected(spec)).withColumn("reasons", reasons(spec))


def count_violations(df: DataFrame, conditions: ViolationConditions) -> DataFrame:
    """Count violations in a single pass, returning ``column_name, rule, violations`` for each violated rule."""
    count_exprs = ", ".join(
        f"({to_sql_literal(column)} AS column_name, {to_sql_literal(rule)} AS rule, count_if({condition}) AS violations)"
        for (column, rule), condition in conditions.items()
    )
    return df.selectExpr(f"inline(array({count_exprs}))").filter("violations > 0")
