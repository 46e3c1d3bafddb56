"""Tests for auditing a stored warehouse and reconciling deliveries against it."""

from collections import Counter, defaultdict

import pytest

from landfall.cleaning.arrivals import cleaned
from landfall.plans.arrivals import append_to_fact, stage_cleaned_arrivals
from landfall.plans.loading import load_table
from landfall.quality.audit import audit_warehouse, assert_audit_passed
from landfall.quality.reissues import diff_records, compare_reissued_months
from landfall.warehouse.gates import QualityError
from landfall.warehouse.model import COUNTRY, FACT, STAGING, TIME, VISA
from tests.support import plain
from tests.support.compare import assert_same_rows, query_reference_sql
from tests.support.sources import arrival, source_frame


@pytest.fixture
def damaged(spark, warehouse):
    """Return a warehouse with three arrivals, two countries, ``time`` empty, ``visa`` dropped and no other dimensions."""
    rows = [arrival(), arrival(i94res=7.0, airline=""), arrival(cicid=2.0, i94res=None)]
    stage_cleaned_arrivals(warehouse, cleaned(source_frame(spark, "arrivals", rows)))
    append_to_fact(warehouse)
    load_table(
        warehouse,
        COUNTRY,
        spark.createDataFrame([("101", "A"), ("101", "B")], ["code", "country"]),
    )
    load_table(
        warehouse, VISA, spark.createDataFrame([("1", "Work")], ["code", "description"])
    )
    warehouse.create(TIME)
    warehouse.drop(VISA)
    return warehouse


def test_audit_reports_empty_and_missing_tables_and_is_read_only(
    spark, tmp_path, damaged
):
    files_before = set(tmp_path.rglob("*"))
    report = {
        row[:2]: row[2:] for row in audit_warehouse(spark, damaged.root.path).collect()
    }
    assert len(report) == 86 and set(tmp_path.rglob("*")) == files_before
    expected = {
        ("staging_immigration", "i94res"): (3, 2, None, None, True),
        ("immigration", "i94cit"): (3, 3, 1, 0, True),
        ("immigration", "i94res"): (3, 2, 1, 1, True),
        ("immigration", "i94visa"): (3, 3, 1, 3, True),
        ("immigration", "airline"): (3, 1, 1, None, True),
        ("immigration", "depdate"): (3, 0, 1, None, False),
        ("country", "id"): (2, 2, 1, None, True),
        ("time", "day"): (0, 0, 0, None, False),
        ("visa", "code"): (None, None, None, None, False),
        ("airportus", "name"): (None, None, None, None, False),
    }
    assert {key: report[key] for key in expected} == expected

    damaged.create(VISA)
    spark.range(2).write.parquet(damaged.path("notes"))
    subset_report_df = audit_warehouse(
        spark,
        damaged.root.path,
        {"notes": (), "visa": ["code"], "country": ["capital"]},
    )
    assert_same_rows(
        subset_report_df.select("row_count", "present_rows"), [(2, 2), (0, 0), (2, 0)]
    )
    with pytest.raises(QualityError, match="^No values in country.capital, visa.code$"):
        assert_audit_passed(subset_report_df)


def test_diff_compares_rows_as_multisets_and_columns_as_sets(spark):
    stored = [
        (1, "x", 1),
        (2, "x", 1),
        (3, "x", 1),
        (4, "x", 1),
        (4, "y", 2),
        (None, None, 1),
        (5, "x", 1),
    ]
    delivered = [
        (1, "x", 1),
        (6, "x", 1),
        (3, "x", 1),
        (3, "x", 1),
        (4, "x", 2),
        (4, "y", 1),
    ]
    delivered += [(None, "", 1), (5, "y", 2)]
    input_dfs = (
        spark.createDataFrame(rows, "k int, b string, a int")
        for rows in (stored, delivered)
    )
    assert_same_rows(
        diff_records(*input_dfs, ["k"]),
        [
            (None, "changed", 1, 1, "b"),
            (2, "removed", 1, 0, None),
            (3, "changed", 1, 2, ""),
            (4, "changed", 2, 2, ""),
            (5, "changed", 1, 1, "a,b"),
            (6, "added", 0, 1, None),
        ],
    )


def test_compares_only_overlapping_months_without_modifying_fact_table(
    spark, any_source_dir, warehouse
):
    overrides = {}, {"arrivals": plain.delivered_records(any_source_dir)}
    datasets = [
        query_reference_sql(any_source_dir, "staged_arrivals", **tables)
        for tables in overrides
    ]
    common_months = set.intersection(*({row[1:3] for row in rows} for rows in datasets))
    rows_by_key = defaultdict(lambda: ([], []))
    expected = []
    for dataset_index, rows in enumerate(datasets):
        for row in rows:
            rows_by_key[(*row[1:3], row[0])][dataset_index].append(row)
    for key, (old, new) in rows_by_key.items():
        if key[:2] in common_months and Counter(old) != Counter(new):
            changed_columns = sorted(
                name
                for name, a, b in zip(STAGING.columns, zip(*old), zip(*new))
                if set(a) != set(b)
            )
            change_type = "changed" if old and new else "removed" if old else "added"
            expected.append(
                (
                    *key,
                    change_type,
                    len(old),
                    len(new),
                    ",".join(changed_columns) if old and new else None,
                )
            )
    assert_same_rows(
        compare_reissued_months(spark, any_source_dir, warehouse), expected
    )
    assert warehouse.read(FACT).count() == len(datasets[0])
