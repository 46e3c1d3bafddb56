"""Read and write copies of warehouse tables in a SQL database over JDBC."""

import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from landfall.runtime.session import is_local
from landfall.warehouse.spec import ID, Field, TableSpec

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.landfall.jdbc."

_SQL_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE PRECISION"}
# Default limits on concurrent connections per table and rows per insert batch.
_DEFAULT_JDBC_OPTIONS = {"numPartitions": "8", "batchsize": "10000"}
_MAX_ATTEMPTS = 3


def _has_table(connection, table: str) -> bool:
    catalog = connection.getCatalog()
    schema = connection.getSchema()
    with closing(
        connection.getMetaData().getTables(catalog, schema, table.strip('"'), None)
    ) as result_set:
        return result_set.next()


def _execute_transaction(connection, *statements: str) -> None:
    connection.setAutoCommit(False)
    try:
        with closing(connection.createStatement()) as jdbc_statement:
            for sql in statements:
                jdbc_statement.executeUpdate(sql)
        connection.commit()
    finally:
        connection.rollback()
        connection.setAutoCommit(True)


@dataclass(frozen=True)
class Database:
    """A database configured with Spark JDBC options. The options contain credentials and are omitted from ``repr``."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Build from the session's ``spark.landfall.jdbc.*`` settings, such as ``url``, ``user`` and ``password``.

        A local session with no ``url`` falls back to an in-memory Derby database, visible only to its own process.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" in options:
            return cls(spark, options)
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that every executor can reach"
            )
        # Prevent Derby from creating a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, {"url": "jdbc:derby:memory:landfall;create=true"})

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table. Tables with generated ids are read in parallel, partitioned by id range."""
        table = f'"{spec.name}"'
        if spec.first_id is None:
            return self._scan(table)
        bounds = {
            "lowerBound": spec.first_id,
            "upperBound": spec.first_id + self._count(table),
        }
        return self._scan(table, partitionColumn=ID, **bounds)

    def _scan(self, relation: str, **ranges: object) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**{**_DEFAULT_JDBC_OPTIONS, **self.options}, **ranges)
            .load(dbtable=relation)
        )

    def _count(self, table: str) -> int:
        return int(
            self._scan(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]
        )

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite a table's rows, creating the table if needed and otherwise preserving its definition.

        Executors insert into a staging table. A single transaction then copies the rows to the target, so
        readers see either the old data or the new.
        """
        table = f'"{spec.name}"'
        staging_table = f'"{spec.name}_{uuid4().hex[:12]}"'
        column_list = ", ".join(f'"{column.name}"' for column in spec.fields)
        select_list = ", ".join(
            f'CAST("{column.name}" AS {self._sql_type(column)})'
            for column in spec.fields
        )
        with closing(self._connect()) as connection:
            if not _has_table(connection, table):
                _execute_transaction(
                    connection,
                    f"CREATE TABLE {table} ({', '.join(map(self._sql_column, spec.fields))})",
                )
            try:
                self._upload(df.select(*spec.columns), staging_table)
                insert_sql = f"INSERT INTO {table} ({column_list}) SELECT {select_list} FROM {staging_table}"
                _execute_transaction(connection, f"DELETE FROM {table}", insert_sql)
            finally:
                if _has_table(connection, staging_table):
                    _execute_transaction(connection, f"DROP TABLE {staging_table}")

    def _sql_type(self, column: Field) -> str:
        # Declared lengths are in code points, but Derby counts UTF-16 code units (up to two per code point).
        units_per_char = 2 if self.options["url"].startswith("jdbc:derby:") else 1
        return (
            f"VARCHAR({column.max_length * units_per_char})"
            if column.type == "string"
            else _SQL_TYPES[column.type]
        )

    def _sql_column(self, column: Field) -> str:
        """Build a column's DDL without key constraints, since duplicate keys are reported rather than rejected."""
        return f'"{column.name}" {self._sql_type(column)}' + (
            " NOT NULL" if column.required else ""
        )

    def _upload(self, df: DataFrame, table: str) -> None:
        """Write ``df`` to ``table``, retrying on a row count mismatch.

        A task that is lost right after it commits is rerun and inserts its rows twice.
        """
        expected_count = df.count()
        writer = (
            df.write.format("jdbc")
            .options(**{**_DEFAULT_JDBC_OPTIONS, **self.options})
            .option("dbtable", table)
        )
        for _ in range(_MAX_ATTEMPTS):
            writer.save(mode="overwrite")
            actual_count = self._count(table)
            if actual_count == expected_count:
                return
            log.warning(
                "Sent %d rows to %s but found %d", expected_count, table, actual_count
            )
        raise RuntimeError(f"Could not upload exactly {expected_count} rows to {table}")

    def _connect(self):
        """Open a connection the way Spark's JDBC source does, so that the same options and jars apply."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(
            {**self.options, "dbtable": "unused"}
        )
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            scala_options
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.options["url"])
        return dialect.createConnectionFactory(jdbc_options).apply(-1)
