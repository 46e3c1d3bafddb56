"""Check reports and data quality checks against hand-calculated results for seven synthetic arrivals.

The lookup tables have duplicate codes and labels. The arrivals include nulls, ties, an exact duplicate and
codes missing from the lookup tables.
"""

import math
from datetime import date

import pytest

from landfall.cli import discover_source_jobs
from tests.support.compare import assert_same_rows
from tests.support.sources import arrival, write_sources

# SAS dates 20566, 20573 and 20200 as Unix timestamps in seconds.
APRIL_22 = 1_461_283_200
APRIL_29 = 1_461_888_000
YEAR_BEFORE = 1_429_660_800
KM_PER_DEGREE = 6371 * math.pi / 180

OVERSTAY_ARRIVAL = arrival(
    depdate=20570,
    dtaddto="04252016",
    matflag="M",
    visatype="B1",
    airline="ZZ",
    gender="F",
)
DAY_TRIP_ARRIVAL = arrival(
    cicid=2,
    i94cit=999,
    i94res=102,
    arrdate=20573,
    depdate=20573,
    dtaddto="04292016",
    visatype="B1",
)
LAND_ARRIVAL = arrival(
    cicid=3,
    i94res=103,
    i94port="BBB",
    i94mode=3,
    i94addr="TX",
    i94visa=2,
    admnum=0,
    matflag="M",
)
ARRIVALS = [
    *[OVERSTAY_ARRIVAL | {"i94bir": 39, "biryear": 1977}] * 2,
    DAY_TRIP_ARRIVAL
    | {
        "airline": "AA",
        "gender": "M",
        "i94bir": 30,
        "biryear": 1980,
        "dtadfile": "20160501",
    },
    LAND_ARRIVAL
    | {"arrdate": 20573, "depdate": 20572, "dtadfile": "20160428", "i94bir": 120},
    arrival(
        i94yr=2015,
        i94mon=5,
        i94res=102,
        i94port="OLD",
        arrdate=20200,
        i94mode=None,
        dtadfile="20150422",
    )
    | {"dtaddto": "05012015"},
    arrival(
        cicid=4,
        i94res=None,
        i94port=None,
        arrdate=None,
        i94addr="zz",
        i94visa=7,
        i94mode=9,
        dtadfile=None,
    )
    | {"admnum": None},
    arrival(cicid=5, i94addr=None),
]

EXPECTED = {
    "arrivals_by_country_month_visa": [
        ("A", 2016, 4, "Work", 3),
        ("A", 2015, 4, "Work", 1),
        (None, 2016, 4, None, 1),
        (None, None, None, None, 1),
    ],
    "star_join": [
        *[(1, "AAA", APRIL_22, 22, 16, 4, 2016, 5, "Work", "A", "A", "Ash Field")] * 2,
        (2, "AAA", APRIL_29, 29, 17, 4, 2016, 5, "Work", None, "A", "Ash Field"),
        (3, "BBB", APRIL_29, 29, 17, 4, 2016, 5, None, "A", None, "Far Field"),
        (1, "OLD", YEAR_BEFORE, 22, 17, 4, 2015, 3, "Work", "A", "A", None),
        (4, *[None] * 8, "A", None, None),
    ],
    "state_demographics_join": [
        ("NA", 4, 2, 4000, 40, 5, 1.0),
        ("TX", 1, 0, *[None] * 4),
        ("zz", 1, 0, *[None] * 4),
    ],
    "decode_labels": [
        *[
            (cicid, "NA", "AAA", "NA", "North", "DOVER, NA", "Air")
            for cicid in (1, 1, 2)
        ],
        (3, "TX", "BBB", "99", "Other", "ELM, TX", "Land"),
        (1, "NA", "OLD", "NA", "North", "Collapsed (AAA)", None),
        (4, "zz", None, "99", "Other", None, "Not reported"),
        (5, None, "AAA", None, None, "DOVER, NA", "Air"),
    ],
    "label_history": [
        ("$i94prtl", "AAA", date(2016, 1, 29), date(2016, 4, 29), "FIRST"),
        ("$i94prtl", "AAA", date(2016, 4, 29), None, "SECOND"),
    ],
    "decode_ports_as_of": [
        ("AAA", date(2016, 1, 29), "FIRST", 2),
        ("AAA", date(2016, 4, 29), "SECOND", 1),
        *[(port, None, None, 1) for port in ("BBB", "OLD", None)],
    ],
    "top_origin_countries": [
        (2015, 1, 102, "A", 1, 1.0, None),
        (2016, 1, 101, "A", 2, 0.5, 0),
        (2016, 2, 102, "A", 1, 0.25, 1),
        (2016, 3, 103, None, 1, 0.25, 0),
    ],
    "main_ports_by_country": [
        (101, 1, "AAA", "DOVER, NA", 2, 1.0),
        (102, 1, "AAA", "DOVER, NA", 1, 0.5),
        (102, 2, "OLD", "Collapsed (AAA)", 1, 1.0),
        (103, 1, "BBB", "ELM, TX", 1, 1.0),
    ],
    "age_group_profile": [
        (101, 1, 30, 2, 2, 0, 0, 1.0),
        (102, 1, 30, 1, 0, 1, 0, 0.5),
        (102, 1, None, 1, 0, 0, 1, 0.5),
        (103, 2, None, 1, 0, 0, 1, 1.0),
        (None, 7, None, 1, 0, 0, 1, 1.0),
    ],
    "arrivals_and_climate": [
        ("NA", 2016, 4, 3, 2, 15.0),
        ("NA", 2015, 5, 1, 0, None),
        ("TX", 2016, 4, 1, 0, None),
        ("zz", 2016, 4, 1, 0, None),
    ],
    "port_state_flows": [
        ("NA", "NA", 3, 1.0),
        ("TX", "99", 1, 1.0),
        (None, "NA", 1, 0.5),
        (None, "99", 1, 0.5),
    ],
    "daily_port_traffic": [
        ("AAA", 20566, 2, 2 / 7, 2),
        ("AAA", 20573, 1, 1 / 7, 3),
        ("BBB", 20573, 1, 1 / 7, 1),
        ("OLD", 20200, 1, 1 / 7, 1),
    ],
    "resolve_collapsed_ports": [
        ("AAA", "AAA", 0, 3, 4),
        ("OLD", "AAA", 1, 1, 4),
        ("BBB", "BBB", 0, 1, 1),
        ("LOOP", None, None, 0, None),
    ],
    "airport_traffic": [
        ("AAA", "Ash Field", 3, 2, "ZZ", 2 / 3),
        ("BBB", "Far Field", 0, 0, None, None),
    ],
    "port_code_conflicts": [("BBB", "ELM, TX", "Far Field", "US-ID", 1)],
    "nearest_city_to_airports": [
        ("AAA", "0, 0", "Dover", KM_PER_DEGREE),
        ("BBB", "3, 0", "Dover", 2 * KM_PER_DEGREE),
    ],
    "stay_lengths": [("NA", 1, 3, 8 / 3, 4.0, 4)],
    "approx_stay_quantiles": [(101, 2, 4, 4, 4), (102, 1, 0, 0, 0)],
    "overstay_rates": [
        (2016, "B1", 3, 0, 2, 2 / 3, 1.0),
        (2015, None, 0, 1, 0, None, None),
    ],
    "visitors_present_daily": [("NA", 20566, 2, 2, 0), ("NA", 20573, 1, 1, 1)],
    "repeat_admissions": [(50_000_000_007, 3, 20200, 20573, 366, 2)],
    "check_orphans": [
        ("i94cit", "999", 1),
        ("i94res", "103", 1),
        ("i94visa", "2", 1),
        ("i94port", "OLD", 1),
        ("i94addr", "TX", 1),
    ],
    "check_unique_keys": [
        ("immigration", "2016", "4", "1", 2, 1),
        ("airportus", "AAA", None, None, 2, 2),
        ("country", "101", None, None, 2, 2),
    ],
    "table_counts": [
        ("time", 3),
        ("visa", 1),
        ("country", 3),
        ("airportus", 3),
        ("immigration", 5),
    ],
    "check_not_empty": [
        ("airportus", "iata_code", 3, True),
        ("population", "statecode", 3, True),
        ("time", "start_time", 3, True),
        ("immigration", "cicid", 5, True),
    ],
    "check_constraints": [
        ("staging_immigration", name, "required", 1)
        for name in ("i94port", "arrdate", "start_time")
    ],
    "check_field_consistency": [
        ("departure_order", 4, 1),
        ("age_birth_year", 3, 1),
        ("reporting_month", 5, 1),
        ("match_flag", 6, 1),
    ],
    "filing_delays": [
        (1, 0, 2, 2 / 3),
        (1, 2, 1, 1.0),
        (3, -1, 1, 1.0),
        (None, 0, 1, 1.0),
        (9, None, 1, None),
    ],
    "reconcile_counts": [(2016, 4, 6, 1, 1, 4, True), (2015, 5, 1, 0, 0, 1, True)],
    "city_name_repeats": [("cities", 1, 1), ("cities", 2, 1), ("locations", 1, 2)],
    "refresh_daily_dashboard": [
        (APRIL_22, "NA", 2, 2, 1),
        (APRIL_29, "NA", 1, 1, 1),
        (APRIL_29, "TX", 1, 1, 1),
        (YEAR_BEFORE, "NA", 1, 0, 1),
    ],
    "stream_port_windows": [
        *[
            ("AAA", monday, count)
            for monday, count in zip(range(20541, 20570, 7), (2, 3, 3, 3, 1))
        ],
        *[("BBB", monday, 1) for monday in range(20548, 20570, 7)],
        *[("OLD", monday, 1) for monday in range(20177, 20199, 7)],
    ],
    "stream_daily_dashboard": [
        (APRIL_22, 1, 2, 2, 0, 0, 0),
        (APRIL_29, 1, 1, 1, 0, 0, 0),
        (APRIL_29, 2, 1, 0, 0, 1, 0),
        (YEAR_BEFORE, 1, 1, 0, 0, 0, 1),
    ],
    "stream_quality_monitor": [
        ("20160422", 3, 1, 0, 2, True),
        *[(day, 1, 0, 0, 1, True) for day in ("20160501", "20160428", "20150422")],
        (None, 1, 0, 1, 0, False),
    ],
}

# For jobs with large outputs: a filter condition and the rows expected to match it.
EXPECTED_SUBSETS = {
    "arrivals_cube": (
        "rolled_up >= 14",
        [(15, None, None, None, None, 6, 1)]
        + [
            (14, None, None, None, *by_mode)
            for by_mode in [(1, 3, 1), (3, 1, 0), (9, 1, 0), (None, 1, 1)]
        ],
    ),
    "completeness_drift": (
        "column_name = 'depdate'",
        [(2015, 5, "depdate", 1, 0.0, None), (2016, 4, "depdate", 6, 4 / 6, 0.0)],
    ),
    "profile_sources": (
        "column_name IN ('depdate', 'number_of_veterans', 'race')",
        [
            ("arrivals", "depdate", 6, 4),
            ("cities", "number_of_veterans", 3, 2),
            ("races", "race", 4, 4),
        ],
    ),
}


def codes(label: str, *entries: tuple[str, str]) -> list[dict]:
    return [{"id": code, label: text} for code, text in entries]


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    airport = {
        "ident": "X",
        "type": "small_airport",
        "iso_country": "US",
        "municipality": "Dover",
    }
    city = {
        "state": "North",
        "median_age": 30,
        "male_population": 1,
        "female_population": 1,
    }
    city_columns = (
        "city",
        "state_code",
        "total_population",
        "foreign_born",
        "number_of_veterans",
        "race",
    )
    reading = {"dt": date(2016, 4, 1), "country": "United States", "latitude": "0N"}
    return write_sources(
        tmp_path_factory.mktemp("example"),
        arrivals=ARRIVALS,
        country_codes=codes("country", ("101", "B"), ("101", "A"), ("102", "A")),
        visa_codes=codes("description", ("1", "Work")),
        state_codes=codes("description", ("NA", "North"), ("99", "Other")),
        port_codes=codes("description", ("AAA", "DOVER, NA"), ("BBB", "ELM, TX"))
        + codes(
            "description", ("OLD", "Collapsed (AAA)"), ("LOOP", "Collapsed (LOOP)")
        ),
        airport_codes=[
            airport
            | {
                "iata_code": "AAA",
                "name": "Zed Field",
                "iso_region": "US-NA",
                "coordinates": "0, 0",
            },
            airport
            | {
                "iata_code": "AAA",
                "name": "Ash Field",
                "iso_region": "US-NA",
                "coordinates": "0, 0",
            },
            airport
            | {
                "iata_code": "BBB",
                "name": "Far Field",
                "iso_region": "US-ID",
                "coordinates": "3, 0",
            },
        ],
        city_demographics=[
            city | dict(zip(city_columns, ("Dover", "NA", 1000, 10, None, "One"))),
            city | dict(zip(city_columns, ("Dover", "NA", 1000, 10, None, "Two"))),
            city | dict(zip(city_columns, ("Elm", "NA", 3000, 30, 5, "One"))),
            city | dict(zip(city_columns, ("Elm", "ID", 50, 1, 1, "One"))),
        ],
        city_temperatures=[
            *(
                reading | {"city": "Dover", "longitude": "1E", "average_temperature": t}
                for t in (10, 20, math.nan)
            ),
            reading | {"city": "Elm", "longitude": "1W", "average_temperature": 99},
        ],
        label_docs=[
            {
                "doc_id": month,
                "issued_on": date(2016, month, 29),
                "text": f"value $i94prtl\n'AAA' = '{label}'\n;",
            }
            for month, label in [(1, "FIRST"), (4, "SECOND"), (6, "SECOND")]
        ],
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_output_matches_expected(spark, example_dir, job):
    assert_same_rows(discover_source_jobs()[job](spark, example_dir), EXPECTED[job])


@pytest.mark.parametrize("job", EXPECTED_SUBSETS)
def test_filtered_output_matches_expected(spark, example_dir, job):
    condition, expected = EXPECTED_SUBSETS[job]
    assert_same_rows(
        discover_source_jobs()[job](spark, example_dir).filter(condition), expected
    )
