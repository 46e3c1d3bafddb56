"""Atomically replace stored data so that readers never see an empty or partially written version.

New data is written to an inactive folder, then published by creating an empty marker file.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from landfall.runtime.files import Folder
from landfall.runtime.writing import write_parquet

_PUBLISHED_MARKER_PREFIX = "_published-"
_RUNS_FILE = "_runs.json"


class VersionedFolder:
    """Versioned storage that rotates through ``slots`` folders."""

    def __init__(self, spark: SparkSession, root: str, slots: int):
        self._root = Folder(spark, root)
        self._slots = slots

    def _latest(self) -> tuple[int, int]:
        """Return the current version number and its slot."""
        published = (
            (
                int(marker.removeprefix(_PUBLISHED_MARKER_PREFIX)),
                int(name.removeprefix("v")),
            )
            for name in self._root.names("v[0-9]*")
            for marker in (self._root / name).names(f"{_PUBLISHED_MARKER_PREFIX}*")
        )
        return max(published, default=(0, 0))

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        return self._latest()[0]

    def current(self) -> Folder | None:
        version, slot = self._latest()
        return self._root / f"v{slot}" if version else None

    @contextmanager
    def next_version(self) -> Iterator[Folder]:
        """Yield the next version's folder and publish it on success. On failure, the next attempt reuses it."""
        version, slot = self._latest()
        folder = self._root / f"v{(slot + 1) % self._slots}"
        yield folder
        folder.write(f"{_PUBLISHED_MARKER_PREFIX}{version + 1}")


class SummaryTable:
    """An aggregate table that is fully rewritten on each update. A scan stays valid through the next two rewrites."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._versions = VersionedFolder(spark, root, slots=3)

    def read(self) -> DataFrame:
        current = self._versions.current()
        if current is None:
            raise FileNotFoundError(f"No summary has been published under {self._root}")
        return self._spark.read.parquet(current.path)

    def replace(self, df: DataFrame, run_ids: Sequence[int] = ()) -> None:
        """Atomically publish ``df`` together with the IDs of the runs it includes."""
        with self._versions.next_version() as folder:
            write_parquet(df, folder.path)
            folder.write(_RUNS_FILE, json.dumps(list(run_ids)))

    def applied_runs(self) -> list[int]:
        current = self._versions.current()
        return json.loads(current.read(_RUNS_FILE)) if current else []

    def add(self, run_id: int, delta_df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently add a run's counts to the stored totals, skipping runs that were already applied.

        Every column of ``delta_df`` not in ``keys`` is summed. ``last_run`` records the latest run to update each row.
        """
        applied_run_ids = self.applied_runs()
        if run_id in applied_run_ids:
            return
        sum_exprs = [
            F.sum(name).alias(name) for name in delta_df.columns if name not in keys
        ]
        df = delta_df.withColumn("last_run", lit(run_id))
        if applied_run_ids:
            df = df.unionByName(self.read())
        self.replace(
            df.groupBy(*keys).agg(*sum_exprs, F.max("last_run").alias("last_run")),
            [*applied_run_ids, run_id],
        )
