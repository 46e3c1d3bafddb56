import pytest

from landfall.cleaning.arrivals import cleaned
from landfall.quality import checks, plausibility, profiles
from landfall.sources.tables import SCHEMAS
from landfall.warehouse.gates import QualityError, assert_columns_populated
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
        (checks.check_not_empty, "presence_report"),
        (checks.table_counts, "table_counts"),
        (checks.check_constraints, "constraint_violations"),
        (checks.quarantine_arrivals, "refused_arrivals"),
        (checks.check_unique_keys, "repeated_keys"),
        (checks.reconcile_counts, "reconciliation"),
        (checks.check_orphans, "orphan_codes"),
        (plausibility.check_field_consistency, "contradiction_counts"),
        (plausibility.port_volume_anomalies, "volume_scores"),
        (plausibility.filing_delays, "filing_delays"),
        (profiles.profile_sources, "source_profile"),
        (profiles.completeness_drift, "completeness_drift"),
        (profiles.arrival_value_counts, "ranked_value_counts"),
        (profiles.city_name_repeats, "city_name_repeats"),
    ],
    ids=job_name,
)
def test_checks_and_profiles_match_reference_sql(
    spark, any_source_dir, job, definition
):
    assert_matches_reference_sql(job(spark, any_source_dir), any_source_dir, definition)


def test_quality_gate_reports_empty_tables_and_all_null_columns(spark):
    df = spark.createDataFrame([(1, None)], "filled int, blank int")
    targets = {
        "good": (df, "filled"),
        "nulls": (df, "blank"),
        "empty": (df.filter("false"), "filled"),
    }
    assert_same_rows(
        checks.presence_report(targets),
        [
            ("good", "filled", 1, True),
            ("nulls", "blank", 0, False),
            ("empty", "filled", 0, False),
        ],
    )
    with pytest.raises(QualityError, match=r"^No values in nulls.blank, empty.filled$"):
        assert_columns_populated(spark, targets)
    assert_columns_populated(spark, {"good": targets["good"]})


def test_reconciliation_reports_missing_and_unexpected_rows(spark):
    raw_df = source_frame(
        spark, "arrivals", [arrival(), arrival(), arrival(i94mon=None, i94addr=None)]
    )
    fact_df = cleaned(source_frame(spark, "arrivals", [arrival(), arrival(i94mon=5.0)]))
    assert_same_rows(
        checks.reconciliation(raw_df, fact_df.filter("false"), fact_df),
        [
            (2016, 4, 2, 0, 0, 1, False),
            (2016, 5, 0, 0, 0, 1, False),
            (2016, None, 1, 1, 0, 0, True),
        ],
    )


def test_zero_port_volume_is_flagged_as_anomaly(spark):
    weekly_dates = [20500.0 + 7 * week for week in range(5)]
    rows = [arrival(arrdate=day) for day in weekly_dates[:4]] * 25 + [
        arrival(i94port="BBB", arrdate=weekly_dates[4])
    ]
    scores_df = plausibility.volume_scores(
        cleaned(source_frame(spark, "arrivals", rows))
    )
    assert scores_df.collect() == [("AAA", 20528, 0, 25.0, -5.0, True)]


def test_cardinality_is_within_tolerance_and_non_null_counts_are_exact(
    spark, any_source_dir
):
    estimates = {
        row[0]: row[1:]
        for row in profiles.approx_column_cardinality(spark, any_source_dir).collect()
    }
    query = "SELECT count(COLUMNS(*)) FROM defined UNION ALL SELECT count(DISTINCT COLUMNS(*)) FROM defined"
    non_null_counts, distinct_counts = query_reference_sql(
        any_source_dir, "arrivals_without_nan", query
    )
    assert estimates == {
        name: (
            non_null_count,
            pytest.approx(distinct_count, rel=0.03, abs=2 if non_null_count else 0),
        )
        for name, non_null_count, distinct_count in zip(
            SCHEMAS["arrivals"], non_null_counts, distinct_counts
        )
    }
