"""Test dimensions and extracts against hand-computed results for small synthetic source and lookup tables."""

import math
from datetime import date

import pytest

from landfall.cli import discover_source_jobs
from landfall.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.sources import arrival, write_sources

JANUARY, US = date(2016, 1, 1), "United States"


def records(table, *rows):
    return [dict(zip(SCHEMAS[table], row, strict=True)) for row in rows]


def variants(table, base_row, *overrides):
    return [records(table, base_row)[0] | override for override in ({}, *overrides)]


SOURCES = {
    "arrivals": [arrival(arrdate=day) for day in (20454, 20454, 3652, None)]
    + [arrival(i94addr=None)],
    "airport_codes": variants(
        "airport_codes",
        (
            "K1",
            "small_airport",
            "Ash",
            10.0,
            "NA",
            "US",
            "US-ID",
            "Dover",
            "G",
            "AAA",
            "L",
            "0, 0",
        ),
        {"ident": "K2", "name": "NA", "elevation_ft": math.nan, "gps_code": ""},
        {"ident": "K3", "type": "heliport"},
        {"ident": "K4", "iso_country": "us"},
        {"ident": "K5", "iata_code": ""},
        {"ident": "K6", "iata_code": "TOOLONG"},
        {"ident": "K7", "municipality": None},
    ),
    "city_demographics": variants(
        "city_demographics",
        ("Dover", "North", 30.5, 40, 60, 100, 0, 7, 2.5, "NA", "One", 80),
        {"count": 81},
        {"race": "", "number_of_veterans": None},
        {"city": "Elm", "male_population": None},
        {"city": "Fir", "male_population": None, "female_population": None},
    ),
    "city_temperatures": variants(
        "city_temperatures",
        (JANUARY, 1.5, 0.25, "Newark", US, "40N", "74W"),
        {},
        {"average_temperature": math.nan, "latitude": ""},
        {"city": "newark"},
        {"country": " United States"},
    ),
    "country_codes": records(
        "country_codes",
        (" 0 ", "A "),
        ("0", "A"),
        ("0", "b"),
        ("7", "A"),
        ("x", "C"),
        ("8", ""),
    ),
    "visa_codes": records(
        "visa_codes", ("1", " Work"), (" 1", "Work"), ("2", "é" * 60), ("3", "é" * 61)
    ),
    "port_codes": records(
        "port_codes",
        ("070", " ELM"),
        ("070 ", "ELM"),
        ("070", "Elm"),
        ("AAA", " "),
        ("B", None),
    ),
    "state_codes": records("state_codes", ("NA", "North "), ("99", "Other")),
}

EXPECTED = {
    "load_time_dimension": [
        (1_451_606_400, 1, 53, 1, 2016, 5),
        (-86_400, 31, 1, 12, 1969, 3),
    ],
    "load_airport_dimension": [
        ("AAA", "Ash", "small_airport", 10.0, "US", "US-ID", "Dover", "G", "L", "0, 0"),
        ("AAA", "NA", "small_airport", None, "US", "US-ID", "Dover", None, "L", "0, 0"),
    ],
    "race_counts": [
        ("Dover", "North", "NA", "One", 81),
        ("Dover", "North", "NA", None, 80),
        *[(city, "North", "NA", "One", 80) for city in ("Dover", "Elm", "Fir")],
    ],
    "city_locations": [
        ("Newark", US, "40N", "74W"),
        ("Newark", US, None, "74W"),
        ("newark", US, "40N", "74W"),
    ],
    "city_temperature_history": [
        *[(JANUARY, 1.5, 0.25, "Newark", US, "40N", "74W")] * 2,
        (JANUARY, None, 0.25, "Newark", US, None, "74W"),
    ],
    "port_state_lookups": [
        ("port", "070", "ELM"),
        ("port", "070", "Elm"),
        ("state", "NA", "North"),
        ("state", "99", "Other"),
    ],
}

EXPECTED_WITHOUT_IDS = {
    "load_population_dimension": [
        ("NA", "Dover", "North", 30.5, 40, 60, 100, 0, 7, 2.5)
    ]
    * 2,
    "load_country_dimension": [(0, "A"), (0, "b"), (7, "A")],
    "load_visa_dimension": [(1, "Work"), (2, "é" * 60)],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("registers"), **SOURCES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, example_dir, job):
    assert_same_rows(discover_source_jobs()[job](spark, example_dir), EXPECTED[job])


@pytest.mark.parametrize("job", EXPECTED_WITHOUT_IDS)
def test_job_returns_expected_rows_with_contiguous_surrogate_keys(
    spark, example_dir, job
):
    rows = discover_source_jobs()[job](spark, example_dir).collect()
    assert_same_rows([row[1:] for row in rows], EXPECTED_WITHOUT_IDS[job])
    assert sorted(row.id for row in rows) == list(range(len(rows)))
