"""Table specs. A single spec drives a table's DDL, casts, constraints and id generation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.values import quoted

ID = "id"


@dataclass(frozen=True)
class Field:
    """A column definition. ``written_as`` is a regex that input strings must match to be cast to ``type``."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    written_as: str | None = None


def text(name: str, max_length: int, *, required: bool = False) -> Field:
    return Field(name, "string", required, max_length)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and partitioning.

    If ``first_id`` is set, loads generate the ``id`` column starting at that value. ``checked_column`` must contain
    at least one non-null value after a load. ``primary_key`` is not enforced; the key check reports violations.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    first_id: int | None = None
    natural_key: tuple[str, ...] = ()
    checked_column: str | None = None
    partitioned_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def supplied_fields(self) -> list[Field]:
        """The fields that the input data must supply: all except a generated id."""
        return [
            field for field in self.fields if self.first_id is None or field.name != ID
        ]

    @property
    def supplied_columns(self) -> list[str]:
        return [field.name for field in self.supplied_fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string accepted by Spark readers."""
        return ", ".join(f"{quoted(field.name)} {field.type}" for field in self.fields)

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        null_exprs = (
            f"CAST(NULL AS {field.type}) AS {quoted(field.name)}"
            for field in self.fields
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)
