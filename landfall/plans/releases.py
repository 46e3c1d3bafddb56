"""Refresh a live warehouse with snapshot isolation by writing each release alongside the current one.

A release consists of the five dimensions and a manifest of the fact table's month partitions. Unchanged partitions
are shared with earlier releases. A single marker file commits the whole release.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc

from landfall.cleaning.arrivals import cleaned, typed_column
from landfall.cleaning.dimensions import build_time_dimension
from landfall.cleaning.tables import TABLE_SOURCES
from landfall.functions.values import row_hash
from landfall.operators.identity import assign_ids_to_scan
from landfall.operators.profile import count_rows
from landfall.operators.stacking import union_and_sum
from landfall.plans.build import RawTables, read_raw_tables
from landfall.plans.loading import FULL_LOAD, load_table
from landfall.runtime.files import Folder
from landfall.runtime.scratch import materialize, scratch_path, workspace
from landfall.runtime.session import run_in_parallel
from landfall.warehouse.constraints import get_valid_rows, get_rejected_rows
from landfall.warehouse.gates import assert_columns_populated
from landfall.warehouse.model import (
    DIMENSIONS,
    FACT,
    MONTH_COLUMNS,
    SOURCED_DIMENSIONS,
    TIME,
)
from landfall.warehouse.partitions import (
    PartitionLayout,
    SlottedPartitions,
    partition_folder,
)
from landfall.warehouse.spec import TableSpec
from landfall.warehouse.store import Warehouse
from landfall.warehouse.versions import VersionedFolder

RELEASED_TABLES = (FACT, *DIMENSIONS)

_MANIFEST = "months.json"


@dataclass(frozen=True)
class _ReleaseManifest:
    """The location and checksum of each month partition in a release, and the first ID unused by any release."""

    layout: PartitionLayout = field(default_factory=dict)
    checksums: dict[str, str] = field(default_factory=dict)
    next_id: int = FACT.first_id


@dataclass(frozen=True)
class Release:
    """A consistent snapshot of the tables. ``warehouse`` holds its dimensions and rejected rows."""

    warehouse: Warehouse
    months: SlottedPartitions
    manifest: _ReleaseManifest

    def read(self, spec: TableSpec) -> DataFrame:
        return (
            self.months.read(self.manifest.layout)
            if spec == FACT
            else self.warehouse.read(spec)
        )

    def create_views(self) -> None:
        """Register each table as a temp view of the same name. The views point to this release until replaced."""
        for spec in RELEASED_TABLES:
            self.read(spec).createOrReplaceTempView(spec.name)


class ReleaseManager:
    """Manage versioned releases under one directory. The latest committed release is current.

    The latest ``keep`` releases stay readable, even while the next is written; older releases' storage is reused.
    A reader holding the result of ``current()`` therefore never blocks and never sees a mix of two releases.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        if keep < 1:
            raise ValueError("The current release is always kept")
        self._spark, self._root = spark, root
        self._versions = VersionedFolder(spark, root, slots=keep + 1)
        self._months = SlottedPartitions(
            spark, f"{root}/{FACT.name}", FACT, slots=keep + 1
        )

    def _open(self, folder: Folder) -> Release:
        manifest = _ReleaseManifest(**json.loads(folder.read(_MANIFEST)))
        return Release(Warehouse(self._spark, folder.path), self._months, manifest)

    def current(self) -> Release:
        """Open the most recently published release."""
        folder = self._versions.current()
        if folder is None:
            raise FileNotFoundError(f"No release has been published under {self._root}")
        return self._open(folder)

    def _write_changed_months(self, arrivals_df: DataFrame) -> _ReleaseManifest:
        """Write only the month partitions whose checksums differ from the current release; return the new manifest."""
        previous = (
            self.current().manifest if self._versions.version() else _ReleaseManifest()
        )
        checksum = concat_ws(
            "/", count("*"), F.sum(row_hash(*arrivals_df.columns).cast("decimal(28)"))
        )
        month_stats = arrivals_df.groupBy(*MONTH_COLUMNS).agg(
            count("*").alias("size"), checksum.alias("checksum")
        )
        month_stats = month_stats.select(
            partition_folder(MONTH_COLUMNS), "size", "checksum"
        ).collect()
        changed = {
            month.folder: month
            for month in month_stats
            if previous.checksums.get(month.folder) != month.checksum
        }
        with workspace(self._spark) as persist:
            changed_df = persist(
                arrivals_df.filter(partition_folder(MONTH_COLUMNS).isin(list(changed)))
            )
            layout = self._months.write(
                assign_ids_to_scan(changed_df, previous.next_id),
                changed,
                previous.layout,
            )
        checksums = previous.checksums | {
            name: month.checksum for name, month in changed.items()
        }
        return _ReleaseManifest(
            layout,
            checksums,
            previous.next_id + sum(month.size for month in changed.values()),
        )

    @contextmanager
    def draft(self, raw: RawTables) -> Iterator[Release]:
        """Load and validate a release, yield it for inspection, and publish it if the block exits without error.

        The arrivals must contain complete months. Months absent from the input carry over from the current release.
        """
        arrivals_df = cleaned(raw["arrivals"])
        with self._versions.next_version() as folder:
            warehouse = Warehouse(self._spark, folder.path)
            dimensions = ((spec, *TABLE_SOURCES[spec]) for spec in SOURCED_DIMENSIONS)
            manifest, *_ = run_in_parallel(
                self._spark,
                partial(self._write_changed_months, get_valid_rows(arrivals_df, FACT)),
                partial(
                    warehouse.set_aside,
                    FACT,
                    FULL_LOAD,
                    get_rejected_rows(arrivals_df, FACT),
                ),
                *(
                    partial(load_table, warehouse, spec, clean(raw[source]))
                    for spec, source, clean in dimensions
                ),
            )
            folder.write(_MANIFEST, json.dumps(asdict(manifest)))
            release = self._open(folder)
            warehouse.replace(TIME, build_time_dimension(release.read(FACT)))
            checked_specs = (spec for spec in RELEASED_TABLES if spec.checked_column)
            assert_columns_populated(
                self._spark,
                {
                    spec.name: (release.read(spec), spec.checked_column)
                    for spec in checked_specs
                },
            )
            yield release

    def publish(self, raw: RawTables) -> Release:
        """Load, validate and publish a release. On failure, the previous release remains current."""
        with self.draft(raw) as release:
            return release


def _release_row_counts(release: Release, count_column: str) -> DataFrame:
    counts_df = count_rows({spec.name: release.read(spec) for spec in RELEASED_TABLES})
    return counts_df.withColumnRenamed("row_count", count_column)


def _without_latest_month(raw_df: DataFrame) -> DataFrame:
    """Filter out the latest month that has valid rows, unless fewer than two months have any."""
    months_df = get_valid_rows(cleaned(raw_df), FACT).select(*MONTH_COLUMNS).distinct()
    latest_months = months_df.orderBy(*map(desc, MONTH_COLUMNS)).take(2)
    if len(latest_months) < 2:
        return raw_df
    year_matches, month_matches = (
        typed_column(name).eqNullSafe(latest_months[0][name]) for name in MONTH_COLUMNS
    )
    return raw_df.filter(~(year_matches & month_matches))


def refresh_while_readers_query(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all but the latest month, refresh with all arrivals, and report the row counts visible to readers.

    ``rows_during`` is counted by a new reader after the refresh has written every table but before it is
    published. ``rows_before`` is counted after the refresh, by a reader pinned to the first release.
    """
    manager = ReleaseManager(spark, output_dir or scratch_path(spark, "releases"))
    raw = read_raw_tables(spark, source_dir)
    first_release = manager.publish(
        {**raw, "arrivals": _without_latest_month(raw["arrivals"])}
    )
    with manager.draft(raw):
        during_df = materialize(_release_row_counts(manager.current(), "rows_during"))
    before_df = _release_row_counts(first_release, "rows_before")
    after_df = _release_row_counts(manager.current(), "rows_after")
    counts_df = union_and_sum(["table_name"], before_df, during_df, after_df)
    return counts_df.withColumn("undisturbed", col("rows_during") == col("rows_before"))
