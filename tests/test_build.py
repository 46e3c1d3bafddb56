"""Tests for building, resuming, resetting and publishing the full warehouse."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from landfall.operators.profile import count_rows
from landfall.plans import build
from landfall.plans.arrivals import stage_arrivals
from landfall.plans.raw_files import build_from_deliveries
from landfall.plans.releases import (
    RELEASED_TABLES,
    ReleaseManager,
    refresh_while_readers_query,
)
from landfall.sources.feeds import AIRPORT_FEED, DEMOGRAPHICS_FEED
from landfall.warehouse.gates import QualityError
from landfall.warehouse.journal import Journal, InjectedFailure, FaultInjectingJournal
from landfall.warehouse.model import FACT, TABLES, TIME, VISA
from landfall.warehouse.spec import Field, TableSpec
from tests.support import plain
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    query_reference_sql,
)
from tests.support.sources import arrival, source_frame, write_sources


def loaded_rows(source_dir) -> dict[str, int]:
    return {row[0]: row[1] for row in query_reference_sql(source_dir, "build_report")}


def test_build_is_idempotent(spark, source_dir, warehouse):
    for _ in range(2):
        assert_matches_reference_sql(
            build.build_warehouse(spark, source_dir, warehouse),
            source_dir,
            "build_report",
        )
        assert_matches_reference_sql(
            warehouse.read(FACT).drop("id"), source_dir, "staged_arrivals"
        )
        assert_matches_reference_sql(warehouse.read(TIME), source_dir, "fact_days")
        assert warehouse.read(FACT).groupBy("id").count().filter("count > 1").isEmpty()


def test_build_error_lists_all_empty_tables(spark, empty_dir):
    with pytest.raises(
        QualityError,
        match="immigration.cicid, time.start_time, airportus.iata_code, population",
    ):
        build.build_warehouse(spark, empty_dir)


def test_build_from_deliveries_matches_build_from_decoded_rows(spark, source_dir):
    decoded_tables = {
        "arrivals": plain.delivered_records(source_dir),
        "airport_codes": plain.feed_rows(source_dir, AIRPORT_FEED),
        "city_demographics": plain.feed_rows(source_dir, DEMOGRAPHICS_FEED),
    }
    assert_same_rows(
        build_from_deliveries(spark, source_dir),
        query_reference_sql(source_dir, "build_report", **decoded_tables),
    )


def test_failure_recovery_loads_each_row_exactly_once(spark, source_dir):
    assert_matches_reference_sql(
        build.resume_warehouse_build(spark, source_dir), source_dir, "rows_and_ids"
    )


@pytest.mark.parametrize(
    "step", ["staging_immigration", "immigration", "time", "population"]
)
def test_build_resumes_after_failure_and_skips_completed_steps(
    spark, small_dir, tmp_path, warehouse, step
):
    with pytest.raises(InjectedFailure):
        build.run_build(
            warehouse,
            build.read_raw_tables(spark, small_dir),
            FaultInjectingJournal(warehouse, step),
        )
    visa_files = warehouse.read(VISA).inputFiles()
    spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    report_df = build.build_warehouse(
        spark, small_dir, str(tmp_path / "warehouse"), resume=True
    )
    assert_matches_reference_sql(report_df, small_dir, "build_report")
    assert warehouse.read(VISA).inputFiles() == visa_files


def test_interrupted_build_restarts_if_another_load_overwrote_staging(
    spark, small_dir, awkward_dir, warehouse
):
    with pytest.raises(InjectedFailure):
        build.run_build(
            warehouse,
            build.read_raw_tables(spark, small_dir),
            FaultInjectingJournal(warehouse, FACT.name),
        )
    stage_arrivals(spark, awkward_dir, warehouse)
    report_df = build.build_warehouse(spark, small_dir, warehouse, resume=True)
    assert_matches_reference_sql(report_df, small_dir, "build_report")


def test_reset_creates_all_tables_with_declared_schemas(spark, small_dir):
    assert_same_rows(
        build.reset_warehouse(spark, small_dir),
        [
            ("staging_immigration", 26, 5, None, 0),
            ("immigration", 27, 6, "id", 0),
            ("time", 6, 6, "start_time", 0),
            ("airportus", 10, 7, "iata_code", 0),
            ("population", 11, 8, "id", 0),
            ("country", 3, 3, "id", 0),
            ("visa", 3, 3, "id", 0),
        ],
    )


def test_reset_clears_warehouse_state_and_preserves_unrelated_tables(
    spark, small_dir, warehouse
):
    notes_spec = TableSpec("notes", (Field("id", "bigint"),))
    warehouse.replace(notes_spec, spark.range(3))
    build.build_warehouse(spark, small_dir, warehouse)
    Journal(warehouse).record(FACT.name)
    for _ in range(2):
        assert {
            row.row_count for row in build.recreate_tables(warehouse).collect()
        } == {0}
    assert warehouse.read(notes_spec).count() == 3
    assert tuple(map(warehouse.declaration, TABLES)) == TABLES

    report_df = build.build_warehouse(spark, small_dir, warehouse, resume=True)
    assert_matches_reference_sql(report_df, small_dir, "build_report")
    assert warehouse.read(FACT).selectExpr("min(id)").first()[0] == 1


def expected_release_counts(source_dir) -> dict[str, int]:
    return {spec.name: loaded_rows(source_dir)[spec.name] for spec in RELEASED_TABLES}


def with_arrivals(spark, source_dir, *rows):
    return {
        **build.read_raw_tables(spark, source_dir),
        "arrivals": source_frame(spark, "arrivals", list(rows)),
    }


def test_refresh_report_confirms_reader_isolation(spark, small_dir):
    rows = refresh_while_readers_query(spark, small_dir).collect()
    assert all(row.undisturbed and row.rows_before > 0 for row in rows)
    assert {row.table_name: row.rows_after for row in rows} == expected_release_counts(
        small_dir
    )
    assert {row.table_name for row in rows if row.rows_before < row.rows_after} == {
        FACT.name,
        TIME.name,
    }


def test_refresh_handles_single_month_source(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, **generate_edge_case_tables() | {"arrivals": [arrival(), arrival()]}
    )
    assert (FACT.name, 2, 2, 2, True) in refresh_while_readers_query(
        spark, source_dir
    ).collect()


def test_releases_share_unchanged_partitions_and_reclaim_expired_storage(
    spark, awkward_dir, tmp_path
):
    release_manager = ReleaseManager(spark, str(tmp_path), keep=1)
    published_rows = []
    for cicid in (2.0, 3.0, 4.0):
        raw_tables = with_arrivals(
            spark, awkward_dir, arrival(), arrival(i94mon=5.0, cicid=cicid)
        )
        published_rows.append(
            release_manager.publish(raw_tables)
            .read(FACT)
            .select("id", "cicid")
            .collect()
        )
    april_row, _ = sorted(published_rows[0], key=lambda row: row.cicid)
    assert [set(rows) for rows in published_rows[1:]] == [
        {april_row, (3, 3)},
        {april_row, (4, 4)},
    ]
    file_counts = [
        len(list(tmp_path.glob(f"immigration/*/i94mon={month}/*/*.parquet")))
        for month in (4, 5)
    ]
    assert (file_counts, len(list(tmp_path.glob("v*")))) == ([1, 2], 2)


def test_readers_never_see_failed_or_partial_release(
    spark, small_dir, medium_dir, awkward_dir, tmp_path
):
    def read_current_counts() -> dict[str, int]:
        current_release = ReleaseManager(spark, str(tmp_path)).current()
        current_release.create_views()
        assert spark.sql(
            "FROM immigration ANTI JOIN time USING (start_time) SELECT id"
        ).isEmpty()
        return dict(
            count_rows(
                {spec.name: current_release.read(spec) for spec in RELEASED_TABLES}
            ).collect()
        )

    release_manager = ReleaseManager(spark, str(tmp_path))
    old_counts = expected_release_counts(small_dir)
    new_counts = expected_release_counts(medium_dir)
    release_manager.publish(build.read_raw_tables(spark, small_dir))
    edge_case_tables = build.read_raw_tables(spark, awkward_dir)
    with pytest.raises(QualityError):
        release_manager.publish(
            {
                **edge_case_tables,
                "airport_codes": edge_case_tables["airport_codes"].filter("false"),
            }
        )

    observed_counts = [read_current_counts()]
    with ThreadPoolExecutor() as pool:
        refresh_future = pool.submit(
            release_manager.publish, build.read_raw_tables(spark, medium_dir)
        )
        while not refresh_future.done():
            observed_counts.append(read_current_counts())
    refresh_future.result()
    assert observed_counts[0] == old_counts
    assert all(counts in (old_counts, new_counts) for counts in observed_counts)
    assert read_current_counts() == new_counts
