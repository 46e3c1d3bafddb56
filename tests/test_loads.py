"""Tests for single-table loads."""

import pyarrow.parquet as pq
import pytest

from landfall.cleaning.arrivals import cleaned, read_cleaned_arrivals
from landfall.plans import arrivals, dimensions, refresh
from landfall.plans.loading import FULL_LOAD
from landfall.sources.feeds import DEMOGRAPHICS_FEED
from landfall.warehouse import partitions
from landfall.warehouse.gates import QualityError
from landfall.warehouse.model import COUNTRY, CURRENT_ARRIVALS, FACT, STAGING
from tests.support import plain
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    query_reference_sql,
    job_name,
)
from tests.support.sources import arrival, source_frame


@pytest.mark.parametrize(
    "job, definition",
    [
        (refresh.upsert_refiled_arrivals, "current_versions"),
        (refresh.refresh_daily_dashboard, "daily_dashboard"),
    ],
    ids=job_name,
)
def test_merge_matches_reference_sql_and_is_idempotent(
    spark, any_source_dir, tmp_path, job, definition
):
    for _ in range(2):
        assert_matches_reference_sql(
            job(spark, any_source_dir, str(tmp_path)), any_source_dir, definition
        )


@pytest.mark.parametrize(
    "job, column",
    [
        (arrivals.append_arrival_fact, "immigration.cicid"),
        (dimensions.load_time_dimension, "time.start_time"),
        (dimensions.load_airport_dimension, "airportus.iata_code"),
        (dimensions.load_population_dimension, "population.statecode"),
    ],
)
def test_empty_load_raises_data_quality_error(spark, empty_dir, job, column):
    with pytest.raises(QualityError, match=column):
        job(spark, empty_dir)


@pytest.mark.parametrize(
    "codec, stored_as", [("none", "UNCOMPRESSED"), ("zstd", "ZSTD")]
)
def test_publish_returns_row_count_and_uses_codec(
    spark, small_dir, empty_dir, tmp_path, codec, stored_as
):
    assert (
        arrivals.publish(read_cleaned_arrivals(spark, empty_dir), str(tmp_path), codec)
        == 0
    )
    df = read_cleaned_arrivals(spark, small_dir)
    assert (
        arrivals.publish(df.select(*reversed(df.columns)), str(tmp_path), codec)
        == df.count()
    )
    assert (
        pq.read_metadata(next(tmp_path.glob("*.parquet")))
        .row_group(0)
        .column(0)
        .compression
        == stored_as
    )
    assert_same_rows(arrivals.read_published(spark, str(tmp_path)), df)


def test_append_assigns_consecutive_ids_in_batch_order(spark, source_dir):
    fact_df = arrivals.append_arrival_fact(spark, source_dir).orderBy("id")
    assert_matches_reference_sql(fact_df.drop("id"), source_dir, "staged_arrivals")
    ids, is_second_batch = zip(
        *fact_df.selectExpr("id", "coalesce(i94yr >= 2016, true)").collect()
    )
    assert list(ids) == list(range(1, len(ids) + 1))
    assert list(is_second_batch) == sorted(is_second_batch)


def test_reappending_selected_rows_assigns_new_ids(spark, warehouse):
    rows = [arrival(cicid=1.0), arrival(cicid=2.0), arrival(cicid=3.0, gender="XX")]
    arrivals.publish_and_stage(
        warehouse, cleaned(source_frame(spark, "arrivals", rows))
    )
    arrivals.append_to_fact(warehouse)
    before = warehouse.read(FACT).select("id", "cicid").collect()
    arrivals.append_to_fact(
        warehouse,
        lambda staged_df: spark.sql(
            "SELECT * FROM {rows} WHERE cicid = 2", rows=staged_df
        ),
    )
    with pytest.raises(QualityError, match="gender:length"):
        arrivals.append_to_fact(
            warehouse,
            lambda staged_df: staged_df.withColumn("gender", staged_df.i94port),
        )
    assert_same_rows(warehouse.read(FACT).select("id", "cicid"), [*before, (3, 2)])
    assert warehouse.refused(STAGING, FULL_LOAD).select(
        "gender", "reasons"
    ).collect() == [("XX", "gender:length")]


def test_rejected_country_codes_preserve_raw_values(spark, awkward_dir, warehouse):
    dimensions.load_country_dimension(spark, awkward_dir, warehouse)
    assert dict(warehouse.refused(COUNTRY).select("code", "reasons").collect()) == {
        None: "code:required",
        "7O1": "code:format",
        "1234567890": "code:format",
        "\t103": "code:format",
        "104": "country:required",
        "105": "country:required",
        "107": "country:length",
    }


def test_population_append_continues_existing_id_sequence(spark, source_dir):
    existing_rows = query_reference_sql(source_dir, "population_dimension")
    feed_rows = plain.feed_rows(source_dir, DEMOGRAPHICS_FEED)
    new_rows = query_reference_sql(
        source_dir, "population_dimension", city_demographics=feed_rows
    )
    assert new_rows
    expected = existing_rows + [
        (row[0] + len(existing_rows), *row[1:]) for row in new_rows
    ]
    assert_same_rows(
        dimensions.append_population_dimension(spark, source_dir), expected
    )


def test_merge_keeps_whole_rows_and_rewrites_only_affected_partitions(
    spark, tmp_path, warehouse
):
    def merge(batch_id, *rows):
        refresh.merge_filings(
            warehouse, cleaned(source_frame(spark, "arrivals", list(rows))), batch_id
        )
        return list(
            tmp_path.glob("warehouse/current_arrivals/**/i94mon=5/**/*.parquet")
        )

    may_files = merge(
        "first",
        arrival(depdate=20570.0, airline="NEW"),
        arrival(i94mon=5.0),
        arrival(cicid=None),
    )
    assert (
        may_files
        and merge("late", arrival(airline="OLD", fltno="1"), arrival(cicid=2.0))
        == may_files
    )
    assert_same_rows(
        refresh.current_arrivals(warehouse)
        .read()
        .select("i94mon", "cicid", "airline", "fltno"),
        [(4, 1, "NEW", None), (4, 2, None, None), (5, 1, None, None)],
    )
    assert warehouse.refused(CURRENT_ARRIVALS).select("reasons").collect() == [
        ("cicid:required",)
    ]


def test_merge_failure_during_commit_preserves_existing_rows(
    spark, warehouse, monkeypatch
):
    def merge(*rows):
        refresh.merge_filings(
            warehouse, cleaned(source_frame(spark, "arrivals", list(rows))), "any"
        )

    def commit_partially_and_fail(df, *args):
        replace_partitions(df.limit(1), *args)
        raise RuntimeError("stopped on purpose")

    replace_partitions = partitions.replace_partitions
    table = refresh.current_arrivals(warehouse)
    merge(arrival(), arrival(cicid=2.0))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(partitions, "replace_partitions", commit_partially_and_fail)
        merge(arrival(depdate=20570.0))
    assert_same_rows(table.read().select("cicid", "depdate"), [(1, None), (2, None)])
    merge(arrival(depdate=20570.0))
    assert_same_rows(table.read().select("cicid", "depdate"), [(1, 20570), (2, None)])
