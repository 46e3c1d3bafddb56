"""Tests for batch and streaming ingestion of delivered SAS files."""

import pytest

from landfall.plans import deliveries
from landfall.streaming.deliveries import (
    delivery_report,
    load_batch,
    stream_warehouse_load,
)
from landfall.warehouse.gates import QualityError
from landfall.warehouse.model import FACT, STAGING, TIME
from landfall.warehouse.store import Warehouse
from tests.support import plain
from tests.support.compare import assert_same_rows, query_reference_sql
from tests.support.sas_files import sas_file
from tests.support.sources import arrival, delivery, source_frame


def count_valid_and_rejected(source_dir: str, records: list[dict]) -> tuple[int, int]:
    query = "SELECT count(*) FILTER (len(breaches) = 0), count(*) FILTER (len(breaches) > 0) FROM defined"
    return query_reference_sql(source_dir, "judged_arrivals", query, arrivals=records)[
        0
    ]


def expected_stream_report(source_dir: str) -> list[tuple]:
    file_names = [
        file["file_name"] for file in plain.raw_rows(source_dir, "arrival_files")
    ]
    latest_files = dict.fromkeys(
        file_names, {"file_id": None, "records": []}
    ) | plain.latest_files(source_dir)
    return [
        (
            name,
            file_names.count(name),
            file["file_id"],
            *count_valid_and_rejected(source_dir, file["records"]),
        )
        for name, file in latest_files.items()
    ]


def test_loads_latest_readable_file_per_name(spark, source_dir, warehouse):
    fact_df = deliveries.load_sas_deliveries(spark, source_dir, warehouse)
    records = plain.delivered_records(source_dir)
    assert_same_rows(
        fact_df.drop("id"),
        query_reference_sql(source_dir, "staged_arrivals", arrivals=records),
    )
    assert_same_rows(fact_df.select("id"), spark.range(1, fact_df.count() + 1))
    assert_same_rows(
        warehouse.read(TIME),
        query_reference_sql(source_dir, "fact_days", arrivals=records),
    )


def test_empty_delivery_fails_append_but_is_noop_for_copy_and_refresh(spark, empty_dir):
    with pytest.raises(QualityError, match="immigration.cicid, time.start_time"):
        deliveries.load_sas_deliveries(spark, empty_dir)
    assert deliveries.copy_files_all_or_nothing(spark, empty_dir).count() == 0
    assert deliveries.refresh_fact_months(spark, empty_dir).count() == 0


def test_file_with_any_invalid_row_is_rolled_back(spark, source_dir, warehouse):
    expected, committed = [], []
    for file in plain.raw_rows(source_dir, "arrival_files"):
        records = plain.sas_records(file["content"])
        num_valid, num_rejected = count_valid_and_rejected(source_dir, records or [])
        status = (
            "unreadable"
            if records is None
            else "rolled_back" if num_rejected else "committed"
        )
        expected.append(
            (
                file["file_id"],
                status,
                num_valid + num_rejected,
                num_rejected,
                0 if num_rejected else num_valid,
            )
        )
        committed += records if status == "committed" else []

    assert_same_rows(
        deliveries.copy_files_all_or_nothing(spark, source_dir, warehouse), expected
    )
    assert_same_rows(
        warehouse.read(FACT).drop("id"),
        query_reference_sql(source_dir, "staged_arrivals", arrivals=committed),
    )
    file_statuses = spark.read.parquet(warehouse.path("verdicts")).collect()
    assert all(
        (row.why is None) == (row.status == "committed") for row in file_statuses
    )


def test_refresh_adds_or_replaces_delivered_months_and_preserves_others(
    spark, source_dir, warehouse
):
    query = "SELECT i94yr, i94mon, count(*), count(DISTINCT start_time) FROM defined GROUP BY ALL"
    existing, incoming = (
        {
            row[:2]: row[2:]
            for row in query_reference_sql(
                source_dir, "staged_arrivals", query, **tables
            )
        }
        for tables in ({}, {"arrivals": plain.delivered_records(source_dir)})
    )
    actions = dict.fromkeys(existing, "kept") | {
        month: "replaced" if month in existing else "added" for month in incoming
    }
    expected = [
        (*month, actions[month], existing.get(month, [0])[0], *counts)
        for month, counts in (existing | incoming).items()
    ]
    assert set(actions.values()) == {"kept", "replaced", "added"}
    assert_same_rows(
        deliveries.refresh_fact_months(spark, source_dir, warehouse), expected
    )

    before = warehouse.read(FACT).collect()
    files_df = source_frame(
        spark, "arrival_files", plain.raw_rows(source_dir, "arrival_files")
    )
    deliveries.replace_delivered_months(
        warehouse, deliveries.land_delivery(warehouse, files_df)
    )
    after = warehouse.read(FACT).collect()
    assert_same_rows([row[1:] for row in after], [row[1:] for row in before])
    assert {row for row in before if actions[row.i94yr, row.i94mon] == "kept"} == set(
        before
    ) & set(after)
    assert len({row.id for row in after}) == len(after)


def test_stream_report_includes_every_file_name(spark, any_source_dir):
    assert_same_rows(
        stream_warehouse_load(spark, any_source_dir),
        expected_stream_report(any_source_dir),
    )


@pytest.mark.parametrize("order", [1, -1], ids=["oldest first", "newest first"])
def test_streaming_load_matches_batch_load_regardless_of_order_or_replays(
    spark, awkward_dir, warehouse, order
):
    files = plain.raw_rows(awkward_dir, "arrival_files")
    for batch_id, file_ids in enumerate(
        [{8}, {1, 2, 6}, {3, 7, 9, 10}, {4, 5, *range(11, 16)}][::order]
    ):
        batch_df = source_frame(
            spark,
            "arrival_files",
            [file for file in files if file["file_id"] in file_ids],
        )
        load_batch(warehouse, batch_df, batch_id)
        before_replay = warehouse.read(FACT).collect()
        load_batch(warehouse, batch_df.repartition(3), batch_id)
        assert_same_rows(warehouse.read(FACT), before_replay)

    fact_df = warehouse.read(FACT)
    records = plain.delivered_records(awkward_dir)
    assert_same_rows(
        fact_df.select(*STAGING.columns),
        query_reference_sql(awkward_dir, "staged_arrivals", arrivals=records),
    )
    assert fact_df.select("id").distinct().count() == fact_df.count()
    assert_same_rows(
        warehouse.read(TIME),
        query_reference_sql(awkward_dir, "fact_days", arrivals=records),
    )
    assert_same_rows(delivery_report(warehouse), expected_stream_report(awkward_dir))


def sas_delivery(spark, day: int, **files: list[tuple[int, int]]):
    """Build a DataFrame of SAS files delivered on ``day``, each with one record per (month, cicid) pair."""
    contents = (
        sas_file([arrival(i94mon=month, cicid=cicid) for month, cicid in rows])
        for rows in files.values()
    )
    delivery_rows = [
        delivery(10 * day + index, *file, day)
        for index, file in enumerate(zip(files, contents))
    ]
    return source_frame(spark, "arrival_files", delivery_rows)


def test_redelivery_preserves_other_partitions_and_allows_later_batch_loads(
    spark, tmp_path, warehouse
):
    def list_june_files():
        return set(tmp_path.glob("warehouse/immigration/i94yr=2016/i94mon=6/*.parquet"))

    load_batch(
        warehouse,
        sas_delivery(spark, 1, spring=[(4, 1), (5, 2)], late=[(4, 3)], june=[(6, 4)]),
        0,
    )
    june_files = list_june_files()
    load_batch(warehouse, sas_delivery(spark, 2, spring=[(4, 5)]), 1)
    assert june_files and list_june_files() == june_files
    assert_same_rows(
        warehouse.read(FACT).select("i94mon", "cicid"), [(4, 3), (4, 5), (6, 4)]
    )
    assert len(spark.read.parquet(warehouse.path(FACT.name)).columns) == 27

    april_delivery = deliveries.land_delivery(
        warehouse, sas_delivery(spark, 3, april=[(4, 6)])
    )
    deliveries.replace_delivered_months(warehouse, april_delivery)
    load_batch(warehouse, sas_delivery(spark, 4, spring=[(5, 7)]), 2)
    assert_same_rows(
        warehouse.read(FACT).select("i94mon", "cicid"), [(4, 6), (5, 7), (6, 4)]
    )


def test_stream_recovers_from_failed_partition_overwrite_without_data_loss(
    spark, warehouse, monkeypatch
):
    def truncate_partitions_and_fail(self, spec, partition_dirs, df):
        replace_partitions(self, spec, partition_dirs, df.limit(0))
        raise RuntimeError("stopped on purpose")

    replace_partitions = Warehouse.replace_partitions
    redelivery_df = sas_delivery(spark, 2, one=[(4, 3)])
    load_batch(warehouse, sas_delivery(spark, 1, one=[(4, 1)], other=[(4, 2)]), 0)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(Warehouse, "replace_partitions", truncate_partitions_and_fail)
        load_batch(warehouse, redelivery_df, 1)
    load_batch(warehouse, redelivery_df, 1)
    assert_same_rows(warehouse.read(FACT).select("cicid"), [(2,), (3,)])
