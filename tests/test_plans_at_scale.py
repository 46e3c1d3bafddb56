"""Tests that check physical plans for scalability problems that run times on small inputs would not reveal."""

import re

import pytest
from pyspark.sql import DataFrame

from landfall.cleaning import extracts
from landfall.cleaning.arrivals import read_cleaned_arrivals
from landfall.operators.identity import assign_ids_to_scan
from landfall.operators.keys import deduplicate_within_batches
from landfall.operators.lookup import attach_label, deduplicate_lookup
from landfall.plans import deliveries, refresh
from landfall.quality import checks, plausibility, profiles
from landfall.reports import (
    admissions,
    airports,
    decoding,
    destinations,
    origins,
    ports,
    stays,
)
from landfall.runtime.scratch import addressed, materialize
from landfall.sources import feeds, labels
from landfall.sources.tables import SCHEMAS, read_source
from landfall.warehouse.model import RECORD_KEY
from tests.support.settings import session_settings


def final_plan(df: DataFrame, capsys) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        df.collect()
        df.explain()
    return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def count_records_written(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        node_records = (
            node.longMetric("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan().executedPlan())


def visits(spark, num_uniform: int, num_skewed: int) -> DataFrame:
    """Generate arrivals: ``num_uniform`` rows, four per admission number, plus ``num_skewed`` rows on one hot key."""
    return spark.range(num_uniform + num_skewed, numPartitions=4).selectExpr(
        f"least(id, {num_uniform}) DIV 4 + 1 AS admnum",
        *(
            f"int(id % 2) AS {name}"
            for name in ("i94yr", "i94visa", "i94mode", "arrdate")
        ),
        *(f"string(id % 5) AS {name}" for name in ("i94addr", "i94port")),
    )


@pytest.mark.parametrize(
    "job",
    [
        admissions.repeat_admissions,
        airports.airport_traffic,
        airports.approx_busiest_flights,
        airports.match_ports_to_airports,
        airports.nearest_city_to_airports,
        checks.check_constraints,
        checks.check_not_empty,
        checks.check_orphans,
        checks.check_unique_keys,
        checks.table_counts,
        decoding.decode_labels,
        decoding.decode_ports_as_of,
        decoding.star_join,
        destinations.arrivals_and_climate,
        destinations.port_state_flows,
        extracts.surrogate_keys,
        extracts.typed_arrival_dates,
        feeds.audit_csv_files,
        labels.label_history,
        origins.arrivals_by_world_region,
        origins.main_ports_by_country,
        origins.top_origin_countries,
        plausibility.filing_delays,
        plausibility.port_volume_anomalies,
        ports.daily_port_traffic,
        profiles.arrival_value_counts,
        profiles.completeness_drift,
        profiles.profile_sources,
        stays.stay_lengths,
        stays.visitors_present_daily,
    ],
)
def test_plan_avoids_repeated_scans_python_udfs_cross_joins_and_global_windows(
    spark, small_dir, capsys, job
):
    plan = final_plan(job(spark, small_dir), capsys)
    assert all(
        plan.count(f"/{table}.parquet") <= 1
        for table in ("arrivals", "csv_files", "label_docs")
    )
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        airports.airport_traffic,
        airports.port_code_conflicts,
        checks.check_not_empty,
        checks.check_orphans,
        checks.table_counts,
        decoding.decode_ports_as_of,
        destinations.arrivals_and_climate,
        destinations.port_state_flows,
        destinations.state_demographics_join,
        origins.arrivals_by_country_month_visa,
        origins.arrivals_by_world_region,
        origins.main_ports_by_country,
        origins.top_origin_countries,
        ports.resolve_collapsed_ports,
    ],
)
def test_arrivals_are_partially_aggregated_before_any_join_or_shuffle(
    spark, small_dir, capsys, job
):
    plan = final_plan(job(spark, small_dir), capsys)
    above_scan = plan[: plan.index("/arrivals.parquet")]
    assert not re.search(
        "Join|Exchange", above_scan[above_scan.rindex("partial_count") :]
    )


def test_main_report_prunes_scan_to_four_columns(spark, small_dir, capsys):
    plan = final_plan(origins.arrivals_by_country_month_visa(spark, small_dir), capsys)
    assert (
        "ReadSchema: struct<i94res:double,arrdate:double,i94addr:string,i94visa:double>"
        in plan
    )


def test_cleaning_and_id_assignment_do_not_shuffle(spark, awkward_dir, capsys):
    plan = final_plan(read_cleaned_arrivals(spark, awkward_dir), capsys)
    assert "PushedFilters: [IsNotNull(i94addr)]" in plan
    plan += final_plan(
        assign_ids_to_scan(read_source(spark, awkward_dir, "arrivals")), capsys
    )
    assert not re.search(r"\bExchange", plan)


def test_lookup_predicates_are_pushed_down_to_parquet(spark, small_dir, capsys):
    assert "EqualTo(city,Newark)" in final_plan(
        extracts.city_temperature_history(spark, small_dir), capsys
    )
    assert "LessThanOrEqual(cicid," in final_plan(
        extracts.preview_arrivals(spark, small_dir), capsys
    )


def test_unique_key_check_shuffles_only_keys_and_hashes(spark, small_dir, capsys):
    plan = final_plan(checks.check_unique_keys(spark, small_dir), capsys)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((i94yr.*), \d+\)", plan)
    assert {re.sub(r"#\w+", "", keys) for keys in shuffle_keys} == {
        "i94yr, i94mon, cicid",
        "i94yr, i94mon, cicid, _hash",
    }


def test_distinct_arrivals_shuffles_once_with_string_columns_first(
    spark, small_dir, capsys
):
    with session_settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        plan = final_plan(extracts.distinct_arrivals(spark, small_dir), capsys)
    (keys,) = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert [SCHEMAS["arrivals"][name] for name in re.findall(r"(\w+)#", keys)] == [
        "string"
    ] * 15 + ["double"] * 13
    assert "partial_count" in plan.split("Exchange")[1]


@pytest.mark.parametrize("crowded", [0, 5_000])
def test_cube_shuffles_rare_keys_once_and_preaggregates_hot_key(spark, crowded):
    assert (
        0
        < count_shuffled_rows(
            admissions.compute_cube_totals(visits(spark, 20_000, crowded))
        )
        < 22_000
    )


@pytest.mark.parametrize("crowded", [0, 5_000])
def test_reused_admissions_shuffles_rare_keys_once_and_deduplicates_hot_key(
    spark, crowded
):
    assert (
        0
        < count_shuffled_rows(
            admissions.find_reused_admissions(visits(spark, 20_000, crowded))
        )
        < 22_000
    )


def test_reused_admissions_avoids_hash_aggregation_in_window_stage(
    spark, awkward_dir, capsys
):
    plan = final_plan(admissions.repeat_admissions(spark, awkward_dir), capsys)
    final_stage, *_, scan_stage = re.split(r"\bExchange", plan)
    assert "Window" in final_stage and not re.search(
        "HashAggregate|collect_", final_stage
    )
    assert "HashAggregate(keys=[admnum, arrdate, i94port]" in re.sub(
        r"#\w+", "", scan_stage
    )


def test_file_copy_counts_rows_without_joining_on_id(spark, small_dir, capsys):
    plan = final_plan(deliveries.copy_files_all_or_nothing(spark, small_dir), capsys)
    assert "partial_count" in plan and not re.search(r"Join.*\[id#", plan)


def test_single_row_upsert_shuffles_only_rows_with_matching_key(
    spark, small_dir, capsys
):
    target_df = materialize(read_cleaned_arrivals(spark, small_dir))
    update_df = materialize(target_df.limit(1))
    plan = final_plan(
        refresh.upsert_rows(target_df, update_df, update_df.select(*RECORD_KEY)), capsys
    )
    unmatched_plan, matched_plan = re.split(r"\bExchange", plan)
    assert re.search("BroadcastHashJoin.*LeftAnti", unmatched_plan) and re.search(
        "BroadcastHashJoin.*LeftSemi", matched_plan
    )


def test_fetch_by_address_does_not_shuffle_bucketed_table(spark, capsys):
    with addressed(spark.range(1000, numPartitions=5)) as table:
        fetched_df = table.fetch(
            materialize(table.rows.where("id % 100 = 7").select("address"))
        )
        assert sorted(row.id for row in fetched_df.collect()) == list(
            range(7, 1000, 100)
        )
        plan = final_plan(fetched_df, capsys)
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "join",
    [
        lambda df: df.join(materialize(df.groupBy("key").count()), "key"),
        lambda df: attach_label(
            df, "key", deduplicate_lookup(df, "key", "payload"), "label"
        ),
    ],
    ids=["materialized aggregate", "code list"],
)
def test_non_broadcast_join_splits_skewed_partition(spark, capsys, join):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(hash(id) > 0, -1, id) AS key", "hash(id) AS payload"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, skew_join_conf):
        assert "skew=true" in final_plan(join(df), capsys)


def test_deduplicates_within_batches_without_shuffle(spark, capsys):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "IF(id < 10, id, NULL) AS n", "'' AS text"
    )
    assert deduplicate_within_batches(df).count() == 13
    assert "Exchange" not in final_plan(deduplicate_within_batches(df), capsys)
