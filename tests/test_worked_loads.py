"""Check load and extract jobs against hand-calculated results for a few synthetic filings and label documents."""

import math
from datetime import date, datetime

import pytest

from landfall.cli import discover_source_jobs
from tests.support.compare import assert_same_rows
from tests.support.sources import arrival, write_sources

COLUMNS = """cicid i94yr i94mon i94cit i94res i94port arrdate i94mode i94addr depdate i94bir i94visa count dtadfile
    visapost entdepa entdepd matflag biryear dtaddto gender airline admnum fltno visatype start_time""".split()
LARGE_ID = 2**33

# A duplicated record that is later refiled, one with dirty values, one that fails validation and one to filter out.
FILED = arrival(dtaddto="10212016", fltno="007")
REFILED = FILED | {"dtadfile": "20160501", "depdate": 20570.9, "i94addr": "TX"}
DIRTY = arrival(
    cicid=LARGE_ID,
    i94yr=2015,
    arrdate=-0.5,
    i94addr="",
    i94bir=-3.7,
    count=2**31,
    dtadfile="20150229",
)
INVALID = arrival(cicid=None, arrdate=math.inf, gender="FF", dtaddto="OPEN")
MISSING_ADDRESS = arrival(cicid=9, i94addr=None, i94port="aaa")
ARRIVALS = [
    FILED,
    FILED | {"depdate": math.nan},
    REFILED,
    DIRTY,
    INVALID,
    MISSING_ADDRESS,
]


def to_warehouse_row(raw: dict, **overrides) -> tuple:
    """Return a raw record, with overrides, as a tuple in warehouse column order. start_time defaults to 2016-04-22."""
    return tuple(
        ({"start_time": 1_461_283_200} | raw | overrides)[name] for name in COLUMNS
    )


FILED_ROW = to_warehouse_row(FILED)
REFILED_ROW = to_warehouse_row(REFILED, depdate=20570)
# arrdate is truncated toward zero, while start_time is floored to 1959-12-31.
DIRTY_ROW = to_warehouse_row(
    DIRTY, arrdate=0, i94bir=-3, count=None, start_time=-315_705_600
)
INVALID_ROW = to_warehouse_row(INVALID, arrdate=None, start_time=None)
STAGED = [FILED_ROW, FILED_ROW, REFILED_ROW, DIRTY_ROW]
APRIL_22 = ("1461283200", datetime(2016, 4, 22), date(2016, 4, 22))

LABEL_DOC_V1 = "VALUE $ports\r\n '070' = ' A;B '\r\n'ID'='O''HARE' /* 'XX' = 'HIDDEN'; */\r\n'NA' = 'OLD'\r\n;"
LABEL_DOC_V2 = "value $ports\n'NA' = 'Z'\n'NA' = 'X=Y'\n;\nvalue cut_short\n1 = 'LOST'"

EXPECTED = {
    "clean_arrivals": [*STAGED, INVALID_ROW],
    "preview_arrivals": [*STAGED, INVALID_ROW],
    "stream_clean_arrivals": [*STAGED, INVALID_ROW],
    "stream_distinct_arrivals": [FILED_ROW, REFILED_ROW, DIRTY_ROW, INVALID_ROW],
    "stage_arrivals": STAGED,
    "quarantine_arrivals": [
        (
            *INVALID_ROW,
            "arrdate:required,cicid:required,gender:length,start_time:required",
        )
    ],
    "distinct_arrivals": [
        (*FILED.values(), 2),
        *((*raw.values(), 1) for raw in (REFILED, DIRTY, INVALID, MISSING_ADDRESS)),
    ],
    "surrogate_keys": [
        (1, 2015, 4, LARGE_ID),
        *((key, 2016, 4, 1) for key in (2, 3, 4)),
        (5, 2016, 4, None),
    ],
    "typed_arrival_dates": [
        *[(1, *APRIL_22, None, date(2016, 4, 22), date(2016, 10, 21))] * 2,
        (1, *APRIL_22, date(2016, 4, 26), date(2016, 5, 1), date(2016, 10, 21)),
        (
            LARGE_ID,
            "-315705600",
            datetime(1959, 12, 31),
            date(1959, 12, 31),
            None,
            None,
            None,
        ),
        (*[None] * 5, date(2016, 4, 22), None),
    ],
    "arrival_value_counts": [
        ("i94port", "AAA", 5, 1),
        ("i94port", "aaa", 1, 2),
        ("i94addr", "NA", 3, 1),
        ("i94addr", "", 1, 2),
        ("i94addr", "TX", 1, 3),
        ("gender", "FF", 1, 1),
        ("fltno", "007", 3, 1),
    ],
    "upsert_refiled_arrivals": [
        (2016, 4, 1, "20160501", 20570, "TX"),
        (2015, 4, LARGE_ID, "20150229", None, ""),
    ],
    "stream_open_stays": [("TX", 1, 0), ("", 1, 1)],
    "build_warehouse": [
        ("staging_immigration", 4, 1, None, None),
        ("immigration", 4, 0, "cicid", True),
        ("time", 2, 0, "start_time", True),
        ("airportus", 1, 0, "iata_code", True),
        ("population", 1, 0, "statecode", True),
        ("country", 1, 1, None, None),
        ("visa", 0, 0, None, None),
    ],
    "resume_warehouse_build": [
        ("staging_immigration", 4, None),
        ("immigration", 4, 4),
        ("time", 2, None),
        ("airportus", 1, None),
        ("population", 1, 1),
        ("country", 1, 1),
        ("visa", 0, 0),
    ],
    "extract_labels": [
        *(
            (7, "$ports", *entry)
            for entry in [("070", "A;B"), ("ID", "O'HARE"), ("NA", "OLD")]
        ),
        *((3, "$ports", "NA", label) for label in ("Z", "X=Y")),
    ],
    "build_lookup_files": [
        ("$ports", "070", "A,B", 7),
        ("$ports", "ID", "O'HARE", 7),
        ("$ports", "NA", "X=Y", 3),
    ],
}


@pytest.fixture(scope="module")
def filings_dir(tmp_path_factory):
    airport = {
        "ident": "X",
        "type": "small_airport",
        "name": "Ash",
        "iso_country": "US",
        "iso_region": "US-NA",
    }
    city = {"city": "Dover", "state": "North", "state_code": "NA", "median_age": 30}
    return write_sources(
        tmp_path_factory.mktemp("filings"),
        arrivals=ARRIVALS,
        airport_codes=[
            airport
            | {"municipality": "Dover", "iata_code": "AAA", "coordinates": "0, 0"}
        ],
        city_demographics=[
            city | {"male_population": 1, "female_population": 1, "total_population": 2}
        ],
        country_codes=[
            {"id": "101", "country": "A"},
            {"id": "no number", "country": "B"},
        ],
        label_docs=[
            {"doc_id": 7, "issued_on": date(2015, 1, 1), "text": LABEL_DOC_V1},
            {"doc_id": 3, "issued_on": date(2016, 1, 1), "text": LABEL_DOC_V2},
        ],
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_output_matches_expected(spark, filings_dir, job):
    assert_same_rows(discover_source_jobs()[job](spark, filings_dir), EXPECTED[job])


def test_scores_spikes_and_zero_volume_against_previous_four_weeks(spark, tmp_path):
    weekly_counts = {
        "AAA": (1, 1, 1, 1, 6),
        "BBB": (2, 6, 8, 0, 0),
        "CCC": (0, 4, 0, 0, 5),
        "NEW": (0, 0, 0, 0, 3),
    }
    rows = [
        arrival(i94port=port, arrdate=7 * week)
        for port, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    assert_same_rows(
        discover_source_jobs()["port_volume_anomalies"](
            spark, write_sources(tmp_path, arrivals=rows)
        ),
        [
            ("AAA", 28, 6, 1.0, 5.0, True),
            ("BBB", 28, 0, 4.0, -2.0, False),
            ("CCC", 28, 5, 1.0, 4.0, False),
        ],
    )
