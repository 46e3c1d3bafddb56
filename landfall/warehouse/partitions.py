"""Copy-on-write partition updates that keep a large table's existing data intact and readable.

Each partition rotates through a fixed set of directories called *slots*. New rows are written to a slot that no
current reader uses, and a *layout* then records the active slot of every partition. Unchanged partitions are
shared between layouts, and storage is bounded by a fixed multiple of the table size.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr

from landfall.runtime.writing import replace_partitions
from landfall.warehouse.spec import TableSpec
from landfall.warehouse.versions import VersionedFolder

PartitionLayout = Mapping[str, int]
"""Maps each partition path, such as ``i94yr=2016/i94mon=4``, to its active slot."""

_LAYOUT_FILE = "layout.json"


def partition_folder(columns: Sequence[str]) -> Column:
    """Return the partition path that Spark writes each row to. Assumes integer partition columns."""
    segments = (
        expr(f"'{name}=' || nvl(string({name}), '__HIVE_DEFAULT_PARTITION__')")
        for name in columns
    )
    return concat_ws("/", *segments).alias("folder")


def list_partition_folders(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the distinct partition paths of ``rows``. This collects no more data than a directory listing would."""
    return [
        path
        for (path,) in rows.select(*columns)
        .distinct()
        .select(partition_folder(columns))
        .collect()
    ]


@dataclass(frozen=True)
class SlottedPartitions:
    """A table's data files under ``path``. A layout remains readable through the next ``slots - 1`` writes."""

    spark: SparkSession
    path: str
    spec: TableSpec
    slots: int

    def read(self, layout: PartitionLayout) -> DataFrame:
        """Read the partitions in ``layout`` without listing any others."""
        paths = (
            f"{self.path}/{partition}/slot={slot}" for partition, slot in layout.items()
        )
        reader = self.spark.read.schema(f"{self.spec.ddl}, slot int").option(
            "basePath", self.path
        )
        return (
            reader.parquet(*paths).select(self.spec.columns)
            if layout
            else self.spec.no_rows(self.spark)
        )

    def write(
        self, rows: DataFrame, partitions: Collection[str], layout: PartitionLayout
    ) -> PartitionLayout:
        """Write the full contents of ``partitions`` to their next slots and return the updated layout."""
        next_slots = {
            partition: (layout.get(partition, -1) + 1) % self.slots
            for partition in partitions
        }
        if next_slots:
            slots = self.spark.createDataFrame(
                pa.table(
                    {"folder": list(next_slots), "slot": list(next_slots.values())}
                )
            )
            slotted_df = rows.select(
                *self.spec.columns, partition_folder(self.spec.partitioned_by)
            ).join(slots, "folder")
            replace_partitions(
                slotted_df.drop("folder"),
                self.path,
                [*self.spec.partitioned_by, "slot"],
            )
        return {**layout, **next_slots}


class VersionedTable:
    """A partitioned table under ``root`` with atomic commits: an interrupted write has no visible effect."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec, slots: int = 2):
        self._partitions = SlottedPartitions(spark, f"{root}/rows", spec, slots)
        self._versions = VersionedFolder(spark, root, slots)

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._versions.version()

    def _layout(self) -> PartitionLayout:
        version_dir = self._versions.current()
        return json.loads(version_dir.read(_LAYOUT_FILE)) if version_dir else {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        layout = self._layout()
        selected_partitions = (
            layout if partitions is None else layout.keys() & partitions
        )
        return self._partitions.read(
            {partition: layout[partition] for partition in selected_partitions}
        )

    def replace(self, partitions: Collection[str], rows: DataFrame) -> None:
        """Overwrite ``partitions`` with ``rows``, which may be derived from their current contents.

        ``rows`` must contain at least one row for each of these partitions.
        """
        layout = self._partitions.write(rows, partitions, self._layout())
        with self._versions.next_version() as version_dir:
            version_dir.write(_LAYOUT_FILE, json.dumps(layout))
