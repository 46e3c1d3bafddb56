"""Audit a warehouse directly from storage to detect failed writes and missing tables.

The audit reads only the tables' files and does not modify them or any catalog.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, when

from landfall.operators.profile import profile_completeness
from landfall.operators.stacking import union_with_source
from landfall.quality.checks import orphan_report
from landfall.warehouse.gates import QualityError
from landfall.warehouse.model import FACT, FOREIGN_KEYS, TABLES
from landfall.warehouse.store import read_stored_files

_SPECS_BY_NAME = {spec.name: spec for spec in TABLES}


def _count_duplicate_keys(df: DataFrame, table: str) -> Column:
    natural_key = _SPECS_BY_NAME[table].natural_key if table in _SPECS_BY_NAME else ()
    if not natural_key:
        return lit(None).cast("bigint")
    return (
        df.groupBy(*natural_key)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .agg(count("*"))
        .scalar()
    )


def _column_counts(
    spark: SparkSession, df: DataFrame | None, table: str, columns: Sequence[str]
) -> DataFrame:
    if df is None:
        null_metrics = (
            lit(None).cast("bigint").alias(name)
            for name in ("row_count", "present_rows", "repeated_keys")
        )
        return spark.range(1).select(
            explode(lit(list(columns))).alias("column_name"), *null_metrics
        )
    selected_df = df.select(
        *(df[name] if name in df.columns else lit(None).alias(name) for name in columns)
    )
    counts_df = profile_completeness(selected_df).withColumnRenamed(
        "total_rows", "row_count"
    )
    return counts_df.withColumn("repeated_keys", _count_duplicate_keys(df, table))


def audit_warehouse(
    spark: SparkSession, root: str, columns: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return audit metrics for the warehouse at ``root``, with one row per ``table_name, column_name``.

    ``columns`` maps any stored table to the columns to check; an empty sequence selects all of its columns.
    By default, all declared tables are audited.

    - ``row_count`` and ``present_rows``: total and non-null counts. ``passed`` is true if any value is non-null.
    - ``repeated_keys``: the number of duplicated natural key values; null if the table has no natural key.
    - ``orphan_rows``: for the fact table's foreign keys, the rows with no match in the stored dimension; else null.

    A missing table has null counts, fails the audit and is treated as empty in foreign key checks.
    A missing column is treated as all null.
    """
    columns = columns or dict.fromkeys(_SPECS_BY_NAME, ())
    dfs = {
        table: read_stored_files(spark, root, table, _SPECS_BY_NAME.get(table))
        for table in {*_SPECS_BY_NAME, *columns}
    }

    def audit_table(table: str) -> DataFrame:
        schema_source = _SPECS_BY_NAME.get(table, dfs[table])
        if schema_source is None and not columns[table]:
            raise FileNotFoundError(f"There is no table {table} under {root}")
        return _column_counts(
            spark, dfs[table], table, columns[table] or schema_source.columns
        )

    report_df = union_with_source(
        {table: audit_table(table) for table in columns}, "table_name"
    )
    orphan_rows = lit(None).cast("bigint")
    if FACT.name in columns and dfs[FACT.name] is not None:
        orphans_df = orphan_report(
            lambda spec: (
                spec.no_rows(spark) if dfs[spec.name] is None else dfs[spec.name]
            )
        )
        orphan_counts_df = orphans_df.groupBy(
            col("fact_column").alias("column_name")
        ).agg(F.sum("fact_rows").alias("orphans"))
        report_df = report_df.join(orphan_counts_df, "column_name", "left")
        is_foreign_key = (col("table_name") == FACT.name) & col("column_name").isin(
            list(FOREIGN_KEYS)
        )
        orphan_rows = when(is_foreign_key, coalesce("orphans", lit(0)))
    return report_df.select(
        "table_name",
        "column_name",
        "row_count",
        "present_rows",
        "repeated_keys",
        orphan_rows.alias("orphan_rows"),
        expr("(present_rows > 0) IS TRUE AS passed"),
    )


def assert_audit_passed(audit_df: DataFrame) -> None:
    """Raise ``QualityError`` listing every table and column that failed the audit, if any."""
    failures = (
        audit_df.filter("NOT passed")
        .selectExpr("table_name || '.' || column_name")
        .collect()
    )
    if failures:
        raise QualityError(
            f"No values in {', '.join(sorted(name for (name,) in failures))}"
        )
