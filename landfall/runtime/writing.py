"""Parquet writers that refuse to overwrite anything other than previous Spark output."""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from landfall.runtime.files import Folder

# Spark's data, metadata and staging files, plus the marker files that the warehouse stores alongside its data.
_SPARK_OUTPUT_PATTERN = (
    r"part-\d{5,}-.+|_SUCCESS|_metadata|_common_metadata|_temporary|\.spark-staging-.+"
)
_MARKER_PATTERN = r"_dropped|_reserved_ids|_published-\d+|_runs\.json"
_OUTPUT_OR_CHECKSUM_PATTERN = re.compile(
    rf"\.?({_SPARK_OUTPUT_PATTERN}|{_MARKER_PATTERN})(\.crc)?"
)


def _find_unexpected_paths(folder: Folder) -> Iterator[str]:
    """Yield relative paths in ``folder`` and its partitions that are not Spark output or marker files."""
    for name in folder.names():
        if "=" in name and folder.has_folder(name):
            yield from (
                f"{name}/{entry}" for entry in _find_unexpected_paths(folder / name)
            )
        elif not _OUTPUT_OR_CHECKSUM_PATTERN.fullmatch(name):
            yield name


def assert_safe_to_overwrite(folder: Folder) -> None:
    """Raise unless the folder is missing or contains only Spark output, to prevent data loss from a mistyped path."""
    if unexpected_path := next(_find_unexpected_paths(folder), None):
        raise FileExistsError(
            f"{folder.path} is not replaced, because it holds {unexpected_path}"
        )


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    **options: object,
) -> None:
    """Write Parquet. Overwriting replaces the whole folder, regardless of the session's ``partitionOverwriteMode``."""
    if mode == "overwrite":
        assert_safe_to_overwrite(Folder(rows.sparkSession, path))
    writer = rows.write.options(partitionOverwriteMode="static", **options)
    writer.parquet(path, mode, list(partition_by) or None)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite."""
    assert_safe_to_overwrite(Folder(rows.sparkSession, path))
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_by)
    )


def materialize_parquet(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Write ``rows`` to ``path``, overwriting previous output, and read the result back."""
    write_parquet(rows, path, **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
