"""Store warehouse tables as Parquet tables in the Spark catalog, under a single root directory."""

import hashlib
import json
import re
from collections.abc import Collection
from dataclasses import asdict
from secrets import randbelow
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr, struct, to_json

from landfall.functions.values import quoted, to_sql_literal
from landfall.runtime.files import Folder
from landfall.runtime.scratch import scratch_path
from landfall.runtime.writing import assert_safe_to_overwrite, write_parquet
from landfall.warehouse.partitions import list_partition_folders
from landfall.warehouse.spec import Field, TableSpec

_SPEC_PROPERTY = "landfall.declaration"
# A dropped table's directory is emptied and keeps this tombstone marker until the table is recreated.
_DROPPED_MARKER = "_dropped"
_RESERVED_IDS_FILE = "_reserved_ids"


def _stored_fields(spec: TableSpec) -> list[Field]:
    """Return the fields in catalog order (partition columns last), since inserts resolve columns by position."""
    fields_by_name = {field.name: field for field in spec.fields}
    partition_fields = [fields_by_name.pop(name) for name in spec.partitioned_by]
    return [*fields_by_name.values(), *partition_fields]


def _conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    casts = (
        f"CAST({quoted(field.name)} AS {field.type}) AS {quoted(field.name)}"
        for field in _stored_fields(spec)
    )
    return df.selectExpr(*casts)


def _partition_clause(spec: TableSpec, values: dict[str, object]) -> str:
    literals = {
        key: to_sql_literal(str(values[key])) if key in values else "NULL"
        for key in spec.partitioned_by
    }
    return f"PARTITION ({', '.join(f'{quoted(key)} = {literal}' for key, literal in literals.items())})"


class Warehouse:
    """Manages the tables under ``root``, which can be queried in SQL as ``<database>.<table>``.

    The files are the only durable state: tables missing from a session's catalog are registered again on first
    use. Only one job may write to a warehouse at a time.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = Folder(spark, Folder(spark, root).uri())
        self.database = (
            database
            or "landfall_" + hashlib.sha256(self.root.path.encode()).hexdigest()[:16]
        )
        self._opened: set[str] = set()
        # Use a separate location for the database so that dropping it cannot delete the tables' files.
        location = self.path("_database")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {to_sql_literal(location)}"
        )
        if (
            database
            and unquote(spark.catalog.getDatabase(quoted(database)).locationUri)
            != location
        ):
            raise ValueError(
                f"Database {database} does not belong to the warehouse at {root}"
            )

    def path(self, *segments: str) -> str:
        return "/".join([self.root.path, *segments])

    def batch_path(self, batch_id: str | int, *segments: str) -> str:
        """Return the subdirectory under ``segments`` that the given batch may write and overwrite."""
        if not re.fullmatch(r"[\w.-]+", str(batch_id)):
            raise ValueError(
                f"A batch is named with letters, digits, dots and dashes, not {batch_id!r}"
            )
        return self.path(*segments, f"batch={batch_id}")

    def _name(self, spec: TableSpec) -> str:
        return f"{quoted(self.database)}.{quoted(spec.name)}"

    def create(self, spec: TableSpec) -> str:
        """Create the table if it does not exist and return its qualified name."""
        table_name = self._name(spec)
        if spec.name in self._opened:
            return table_name
        partition_column = self._outer_partition_column(spec)
        if partition_column and (partition_column,) != spec.partitioned_by[:1]:
            raise ValueError(
                f"Table {spec.name} is not partitioned by {spec.partitioned_by}"
            )
        if not self.spark.catalog.tableExists(table_name):
            self._register(spec)
        elif self.declaration(spec).partitioned_by != spec.partitioned_by:
            raise ValueError(
                f"Table {table_name} is not partitioned by {spec.partitioned_by}"
            )
        if partition_column:
            # Another application, or an interrupted one, may have written partitions missing from the catalog.
            self.spark.catalog.recoverPartitions(table_name)
        self._opened.add(spec.name)
        return table_name

    def _register(self, spec: TableSpec) -> None:
        """Register the table in the catalog.

        Parquet does not enforce constraints, so they are stored in a table property and applied at load time.
        """
        table_dir = self.root / spec.name
        table_dir.create()
        if table_dir.has(_DROPPED_MARKER):
            self._empty(spec)
        schema_ddl = ", ".join(
            f"{quoted(field.name)} {field.type}" for field in _stored_fields(spec)
        )
        partition_by = ", ".join(map(quoted, spec.partitioned_by))
        partition_ddl = (
            f"PARTITIONED BY ({partition_by}) OPTIONS (partitionOverwriteMode 'dynamic')"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name(spec)} ({schema_ddl}) USING parquet {partition_ddl}
            LOCATION {to_sql_literal(table_dir.path)}
            TBLPROPERTIES ({to_sql_literal(_SPEC_PROPERTY)} = {to_sql_literal(json.dumps(asdict(spec)))})"""
        )

    def _outer_partition_column(self, spec: TableSpec) -> str | None:
        """Return the top-level partition column found in storage, or None if there are no partitions yet."""
        return next(
            (entry.split("=")[0] for entry in (self.root / spec.name).names("*=*")),
            None,
        )

    def declaration(self, spec: TableSpec) -> TableSpec:
        """Return the spec that the table was created with, read from its table properties."""
        row = self.spark.sql(
            f"SHOW TBLPROPERTIES {self._name(spec)} ({to_sql_literal(_SPEC_PROPERTY)})"
        ).first()
        attrs = json.loads(row["value"])
        attrs["fields"] = [Field(**field) for field in attrs["fields"]]
        return TableSpec(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in attrs.items()
            }
        )

    def _empty(self, spec: TableSpec) -> None:
        write_parquet(
            spec.no_rows(self.spark),
            self.path(spec.name),
            partition_by=spec.partitioned_by,
        )

    def _discard(self, spec: TableSpec) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._name(spec)}")
        self._opened.discard(spec.name)
        if self.root.has(spec.name):
            # Dropping an external table does not delete its data files.
            self._empty(spec)

    def drop(self, spec: TableSpec) -> None:
        """Drop the table if it exists and delete its data."""
        self._discard(spec)
        (self.root / spec.name).write(_DROPPED_MARKER)

    def recreate(self, spec: TableSpec) -> None:
        """Drop the table if it exists and recreate it empty."""
        self._discard(spec)
        self.create(spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table, refreshing its file listing first because streaming queries write from their own session."""
        table_name = self.create(spec)
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name).selectExpr(*map(quoted, spec.columns))

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite the table. Partitions with no rows in ``df`` are preserved (dynamic partition overwrite)."""
        assert_safe_to_overwrite(self.root / spec.name)
        _conform_to_schema(df, spec).write.insertInto(self.create(spec), overwrite=True)

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows to the table, resolving columns by name."""
        table_name = self.create(spec)
        # Use a random attempt id: Hadoop commits all task output in the attempt's directory, which with the
        # default id would include tasks completed by an earlier append whose application was killed.
        write_options = {"mapreduce.job.application.attempt.id": randbelow(2**31)}
        df = _conform_to_schema(df, spec)
        observation = Observation()
        if spec.partitioned_by:
            partitions_json = to_json(collect_set(struct(*spec.partitioned_by)))
            df = df.observe(observation, partitions_json.alias("partitions"))
        write_parquet(
            df, self.path(spec.name), "append", spec.partitioned_by, **write_options
        )
        if spec.partitioned_by and (
            partitions := json.loads(observation.get["partitions"])
        ):
            clauses = " ".join(_partition_clause(spec, values) for values in partitions)
            self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(table_name)

    def replace_partitions(
        self, spec: TableSpec, partitions: Collection[str], df: DataFrame
    ) -> None:
        """Like ``replace``, but also truncate any partition path in ``partitions`` that has no rows in ``df``."""
        self.replace(spec, df)
        for partition in set(partitions) - set(
            list_partition_folders(df, spec.partitioned_by)
        ):
            write_parquet(
                spec.no_rows(self.spark).drop(*spec.partitioned_by),
                self.path(spec.name, partition),
            )

    def replace_and_set_aside(
        self, spec: TableSpec, batch_id: str, df: DataFrame
    ) -> None:
        """Overwrite an unpartitioned table with the rows whose ``reasons`` is null and quarantine the rest.

        To write in a single pass, both directories are temporarily registered as partitions of one table.
        """
        table_name = self.create(spec)
        load_table = f"{quoted(self.database)}.{quoted(f'{spec.name}_load')}"
        paths = {
            "false": self.path(spec.name),
            "true": self.batch_path(batch_id, "refused", spec.name),
        }
        for output_path in paths.values():
            assert_safe_to_overwrite(Folder(self.spark, output_path))
        clauses = (
            f"PARTITION (refused = '{key}') LOCATION {to_sql_literal(path)}"
            for key, path in paths.items()
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {load_table}")
        self.spark.sql(
            f"""CREATE TABLE {load_table} ({spec.ddl}, reasons string, refused string) USING parquet
            PARTITIONED BY (refused) OPTIONS (partitionOverwriteMode 'static')
            LOCATION {to_sql_literal(self.path("_loads", spec.name))}"""
        )
        try:
            self.spark.sql(f"ALTER TABLE {load_table} ADD {' '.join(clauses)}")
            df.select(
                *spec.columns, "reasons", expr("string(reasons IS NOT NULL)")
            ).write.insertInto(load_table, True)
        finally:
            self.spark.sql(f"DROP TABLE {load_table}")
        for output_path in paths.values():
            if not Folder(self.spark, output_path).names():
                write_parquet(df.select(*spec.columns, "reasons").limit(0), output_path)
        self.spark.catalog.refreshTable(table_name)

    def reserve_ids(self, spec: TableSpec, upper_bound: int) -> None:
        """Reserve all ids below ``upper_bound`` so that later loads cannot use them until the table is dropped."""
        (self.root / spec.name).write(_RESERVED_IDS_FILE, str(upper_bound))

    def first_unreserved_id(self, spec: TableSpec) -> int:
        table_dir = self.root / spec.name
        return int(
            table_dir.has(_RESERVED_IDS_FILE)
            and table_dir.read(_RESERVED_IDS_FILE)
            or spec.first_id
        )

    def set_aside(self, spec: TableSpec, batch_id: str, rejected_df: DataFrame) -> None:
        """Quarantine a batch's rejected rows. Rerunning the batch overwrites only its own quarantined rows."""
        write_parquet(rejected_df, self.batch_path(batch_id, "refused", spec.name))

    def refused(self, spec: TableSpec, batch_id: str | None = None) -> DataFrame:
        """Read quarantined rows and their ``reasons`` for one batch, or for all batches with a ``batch`` column."""
        segments = ("refused", spec.name)
        return self.spark.read.parquet(
            self.batch_path(batch_id, *segments) if batch_id else self.path(*segments)
        )


def read_stored_files(
    spark: SparkSession, root: str, table: str, spec: TableSpec | None = None
) -> DataFrame | None:
    """Read a table's files without creating or registering anything. Return None if the table does not exist."""
    table_dir = Folder(spark, root) / table
    if not table_dir.has("") or table_dir.has(_DROPPED_MARKER):
        return None
    return (spark.read.schema(spec.ddl) if spec else spark.read).parquet(table_dir.path)


WarehouseTarget = Warehouse | str | None
"""A job's load target: an open warehouse, a warehouse root path, or None for a dry run in scratch space."""


def open_warehouse(spark: SparkSession, target: WarehouseTarget) -> Warehouse:
    """Resolve a ``WarehouseTarget`` to a ``Warehouse``."""
    if isinstance(target, Warehouse):
        return target
    return Warehouse(spark, target or scratch_path(spark, "warehouse"))
