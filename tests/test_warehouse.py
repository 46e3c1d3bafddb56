import shutil
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from landfall.warehouse.database import Database
from landfall.warehouse.model import FACT
from landfall.warehouse.partitions import VersionedTable, list_partition_folders
from landfall.warehouse.spec import Field, TableSpec, text
from landfall.warehouse.store import Warehouse
from landfall.warehouse.versions import SummaryTable
from tests.support.compare import assert_same_rows
from tests.support.settings import session_settings

VISITS = TableSpec(
    "visits", (Field("month", "int"), text("name", 5)), partitioned_by=("month",)
)


def visits(spark, *rows):
    return spark.createDataFrame(list(rows), "name string, month int")


def test_replace_resolves_columns_by_name_and_preserves_other_partitions(
    spark, warehouse
):
    warehouse.append(VISITS, visits(spark, ("a", 1), ("b", 2), ("c", None)))
    assert (
        spark.sql(f"SHOW PARTITIONS {warehouse.database}.visits").count()
        == warehouse.read(VISITS).count()
        == 3
    )
    warehouse.replace(VISITS, visits(spark, ("d", 2), ("e", None)))
    assert_same_rows(warehouse.read(VISITS), [(1, "a"), (2, "d"), (None, "e")])
    assert (
        spark.sql(f"SELECT count(*) FROM {warehouse.database}.visits").first()[0] == 3
    )
    warehouse.replace_partitions(VISITS, ["month=1"], visits(spark))
    assert_same_rows(warehouse.read(VISITS), [(2, "d"), (None, "e")])


@pytest.mark.parametrize("folder", ["plain", "it's a folder"])
def test_tables_are_recovered_after_catalog_database_is_dropped(
    spark, tmp_path, folder
):
    warehouse = Warehouse(spark, str(tmp_path / folder), "forgotten")
    warehouse.append(VISITS, visits(spark, ("a", 1), ("c", None)))
    spark.sql("DROP DATABASE forgotten CASCADE")
    assert_same_rows(
        Warehouse(spark, str(tmp_path / folder)).read(VISITS), [(1, "a"), (None, "c")]
    )


def test_replace_fails_when_table_directory_contains_unrelated_file(
    spark, tmp_path, warehouse
):
    unpartitioned_spec = replace(VISITS, partitioned_by=())
    warehouse.replace(unpartitioned_spec, visits(spark, ("a", 1)))
    (tmp_path / "warehouse" / "visits" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        warehouse.replace(unpartitioned_spec, visits(spark))


def test_versioned_table_prunes_partitions_and_removes_old_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), VISITS)
    for rows in (
        [("a", 1), ("b", 11), ("c", None)],
        [("d", 1)],
        [("e", 1)],
        [],
        [("f", 1)],
    ):
        table.replace(
            list_partition_folders(visits(spark, *rows), ["month"]),
            visits(spark, *rows),
        )
    assert_same_rows(table.read(), [(1, "f"), (11, "b"), (None, "c")])
    pruned_df = table.read(
        list_partition_folders(
            visits(spark, ("x", 1), ("x", None), ("x", 3)), ["month"]
        )
    )
    assert_same_rows(pruned_df, [(1, "f"), (None, "c")])
    assert (
        len(pruned_df.inputFiles()),
        len(list(tmp_path.glob("rows/month=1/*/*.parquet"))),
    ) == (2, 2)


def test_uncommitted_files_from_aborted_append_are_excluded(spark, tmp_path, warehouse):
    warehouse.append(VISITS, visits(spark, ("a", 1)))
    table_dir = tmp_path / "warehouse" / "visits"
    shutil.copytree(
        table_dir / "month=1",
        table_dir / "_temporary" / "0" / "task_1_0001_m_000000" / "month=9",
    )
    warehouse.append(VISITS, visits(spark, ("b", 1)))
    assert_same_rows(warehouse.read(VISITS), [(1, "a"), (1, "b")])


def test_warehouse_rejects_mismatched_database_or_partitioning(
    spark, tmp_path, warehouse
):
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.database)
    warehouse.create(replace(FACT, partitioned_by=("i94visa",)))
    with pytest.raises(ValueError, match="not partitioned by"):
        Warehouse(spark, warehouse.root.path).read(FACT)


def test_externally_written_partitions_are_discovered_on_open(spark, warehouse):
    warehouse.append(VISITS, visits(spark, ("a", 1)))
    visits(spark, ("b", 2)).write.parquet(warehouse.path("visits"), "append", "month")
    assert Warehouse(spark, warehouse.root.path).read(VISITS).count() == 2


def test_rejects_path_traversal_in_batch_name(spark, warehouse):
    with pytest.raises(ValueError, match="A batch is named"):
        warehouse.set_aside(VISITS, "x/../../../visits", visits(spark))


def test_summary_applies_each_run_exactly_once_in_any_order(spark, tmp_path):
    def make_counts_df(*rows):
        return spark.createDataFrame(list(rows), "key string, n bigint")

    runs = [
        (2, make_counts_df(("a", 1), (None, 1))),
        (1, make_counts_df((None, 2))),
        (2, make_counts_df(("a", 1))),
        (3, make_counts_df()),
    ]
    for run_id, changes_df in runs:
        SummaryTable(spark, str(tmp_path)).add(run_id, changes_df, ["key"])
    table = SummaryTable(spark, str(tmp_path))
    table.add(4, make_counts_df(("a", 5), ("b", 1)), ["key"])
    assert_same_rows(table.read(), [("a", 6, 4), ("b", 1, 4), (None, 3, 2)])
    assert table.applied_runs() == [2, 1, 3, 4]
    assert len(list(tmp_path.iterdir())) == 3


def test_failed_run_leaves_summary_unchanged_and_can_be_retried(spark, tmp_path):
    table = SummaryTable(spark, str(tmp_path))
    counts_df = spark.range(2).selectExpr("id", "1L AS n")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(1, counts_df, ["id"])
    with pytest.raises(Exception, match="lost"):
        table.add(
            2, counts_df.selectExpr("id", "bigint(raise_error('lost')) AS n"), ["id"]
        )
    assert_same_rows(table.read(), [(0, 1, 1), (1, 1, 1)])
    table.add(2, counts_df, ["id"])
    assert_same_rows(table.read(), [(0, 2, 2), (1, 2, 2)])


def test_database_replace_round_trips_and_preserves_data_on_failure(spark):
    spec = TableSpec(
        "select",
        (
            Field("year", "bigint", required=True),
            text("name", 9),
            Field("share", "double"),
        ),
    )
    rows = [
        (2**62 + 1, 'O\'Hé "x" ', 33.8),
        (-1, None, None),
        (0, "", 1e-300),
        (0, "", 1e-300),
    ]
    rows.append((7, "\U0001f6eb" * 9, 0.1))
    database = Database.from_settings(spark)

    def replace_rows(*new_rows):
        database.replace(
            spec,
            spark.createDataFrame(
                list(new_rows), "year bigint, name string, share double"
            ),
        )

    replace_rows((5, "old", 1.0))
    replace_rows(*rows)
    assert_same_rows(database.read(spec), rows)
    with pytest.raises(Exception, match="NULL"):
        replace_rows((None, "bad", 1.0))
    assert_same_rows(database.read(spec), rows)


def test_database_replace_retries_after_duplicate_write(spark, monkeypatch):
    spec = TableSpec("numbers", (Field("id", "bigint"),))
    original_save = DataFrameWriter.save
    calls = []

    def save_twice_on_first_call(writer, mode):
        calls.append(original_save(writer, mode=mode))
        if len(calls) == 1:
            original_save(writer, mode="append")

    monkeypatch.setattr(DataFrameWriter, "save", save_twice_on_first_call)
    database = Database.from_settings(spark)
    database.replace(spec, spark.range(3))
    assert_same_rows(database.read(spec), spark.range(3))


def test_jdbc_options_come_from_settings_and_repr_hides_password(spark):
    # This is a dummy password used only for the test.
    settings = {
        "spark.landfall.jdbc.url": "jdbc:derby:memory:other",
        "spark.landfall.jdbc.password": "not-a-secret",
    }
    with session_settings(spark, settings):
        database = Database.from_settings(spark)
    assert database.options == {
        "url": "jdbc:derby:memory:other",
        "password": "not-a-secret",
    }
    assert "not-a-secret" not in repr(database)
