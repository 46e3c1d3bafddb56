import pytest

from landfall.cleaning.arrivals import cleaned
from landfall.cleaning.dimensions import AIRPORT_TYPES
from landfall.reports import admissions, airports, origins
from landfall.sources.tables import read_source
from tests.support import plain
from tests.support.compare import assert_same_rows, query_reference_sql
from tests.support.sources import arrival, source_frame


def test_reused_admissions_count_distinct_days_and_non_null_ports(spark):
    filings = {
        1: [
            (10, "NYC"),
            (10, "NYC"),
            (10, "LOS"),
            (10, None),
            (13, "nyc"),
            (20, "NYC"),
            (20, ""),
            (None, "MIA"),
        ],
        2: [(5, None), (6, None)],
        3: [(-(2**31), "NYC"), (2**31 - 1, "NYC")],
        4: [(7, "NYC"), (7, "LOS"), (None, "NYC")],
        5: [(7, "NYC")],
        0: [(1, "NYC"), (2, "NYC")],
        None: [(1, "NYC"), (2, "NYC")],
    }
    rows = [
        (admnum, *entry) for admnum, entries in filings.items() for entry in entries
    ]
    assert_same_rows(
        admissions.find_reused_admissions(
            spark.createDataFrame(rows, "admnum bigint, arrdate int, i94port string")
        ),
        [
            (1, 3, 10, 20, 7, 4),
            (2, 2, 5, 6, 1, 0),
            (3, 2, -(2**31), 2**31 - 1, 2**32 - 1, 1),
        ],
    )


@pytest.mark.parametrize("crowded", [None, 0, 1, 2, 3])
def test_duplicate_filings_do_not_change_totals_for_rare_or_skewed_keys(spark, crowded):
    filings = [
        [(7, "NYC"), (7, "NYC"), (7, "LOS"), (None, "NYC")],
        [
            (10, "NYC"),
            (10, "NYC"),
            (10, None),
            (13, "nyc"),
            (20, ""),
            (20, ""),
            (None, "MIA"),
        ],
        [(5, None), (5, None), (6, None), (6, None)],
    ]
    admission_numbers = [*range(1, 3001), *[crowded] * 750]
    rows = [
        (admnum, *entry)
        for admnum in admission_numbers
        for entry in filings[(admnum or 1) % 3]
    ]
    expected = [(admnum, 3, 10, 20, 7, 3) for admnum in range(1, 3001, 3)]
    expected += [(admnum, 2, 5, 6, 1, 0) for admnum in range(2, 3001, 3)]
    arrivals_df = spark.createDataFrame(
        rows, "admnum bigint, arrdate int, i94port string"
    )
    assert_same_rows(admissions.find_reused_admissions(arrivals_df), expected)


def test_region_counts_accept_custom_lookup(spark):
    rows = [
        arrival(i94yr=2015.0),
        arrival(),
        arrival(),
        arrival(),
        arrival(i94res=None),
    ]
    regions_df = spark.createDataFrame([(101, "Balkans")], "code int, label string")
    assert_same_rows(
        origins.count_arrivals_by_region(
            cleaned(source_frame(spark, "arrivals", rows)), regions_df
        ),
        [
            (2015, 4, "Balkans", 1, 1.0, None, None),
            (2016, 4, "Balkans", 3, 0.75, 1, 2.0),
            (2016, 4, "Unknown", 1, 0.25, 0, None),
        ],
    )


def test_fallback_regions_use_code_block_or_country_name_for_later_codes(spark):
    countries = [
        (104, "ANY"),
        (745, "SERBIA"),
        (721, "CURAÇAO"),
        (799, "NEW"),
        (700, "INVALID: X"),
    ]
    regions_df = origins.derive_regions_from_codes(
        spark.createDataFrame(countries, "code int, label string")
    )
    expected = ["Europe", "Europe", origins.REGION_BY_CODE_BLOCK[5], "Other countries"]
    assert [row.label for row in regions_df.collect()] == expected


def test_region_lookup_normalizes_spelling_and_deduplicates_codes(spark, awkward_dir):
    regions_df = origins.clean_region_lookup(
        read_source(spark, awkward_dir, "country_regions")
    )
    assert_same_rows(regions_df, [(7, "Îles"), (101, "Îles"), (102, "West")])


def test_port_to_airport_matching_agrees_with_brute_force(spark, any_source_dir):
    query = "SELECT iso_region, municipality, type, iata_code FROM defined"
    airport_rows = query_reference_sql(any_source_dir, "airport_dimension", query)
    expected = []
    for code, city, state in query_reference_sql(any_source_dir, "domestic_ports"):
        candidates = [
            (
                plain.edit_distance(city.upper(), municipality.upper()),
                AIRPORT_TYPES.index(airport_type),
                iata_code,
            )
            for region, municipality, airport_type, iata_code in airport_rows
            if region == f"US-{state}"
        ]
        distance, _, iata_code = min(
            (match for match in candidates if match[0] <= 2), default=(None, None, None)
        )
        expected.append((code, state, iata_code, distance))
    assert_same_rows(airports.match_ports_to_airports(spark, any_source_dir), expected)


def test_travellers_are_connected_components_of_admission_numbers(
    spark, any_source_dir
):
    edges = []
    for row in plain.raw_rows(any_source_dir, "arrivals"):
        if row["admnum"] is not None and 1 <= row["admnum"] < 2**63:
            edges.append((int(row["admnum"]), row["insnum"] or int(row["admnum"])))
    groups = [
        [node for node in component if isinstance(node, int)]
        for component in plain.components(edges)
    ]
    expected = [
        (admnum, min(group), len(group)) for group in groups for admnum in group
    ]
    assert_same_rows(admissions.link_repeat_visits(spark, any_source_dir), expected)


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def sketched_dir(request):
    """Return a source directory for sketch tests. Only the large one has enough distinct values to fill a sketch."""
    return request.getfixturevalue(request.param)


def test_merged_sketches_estimate_distinct_admissions_at_each_rollup_level(
    spark, sketched_dir
):
    query = """SELECT i94addr, i94yr, i94mon, count(*), count(DISTINCT admnum) FROM defined
        WHERE admnum > 0 AND i94yr IS NOT NULL AND i94mon IS NOT NULL
        GROUP BY ROLLUP (i94addr, i94yr, i94mon) HAVING count(*) > 0"""
    exact_counts = query_reference_sql(sketched_dir, "cleaned_arrivals", query)
    estimates = {
        row[:3]: row[3:]
        for row in admissions.approx_distinct_admissions(spark, sketched_dir).collect()
    }
    assert estimates == {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.04, abs=2))
        for row in exact_counts
    }


def test_busiest_flights_include_all_heavy_hitters_and_no_rare_flights(
    spark, sketched_dir
):
    query = "SELECT airline, fltno, count(*) FROM defined WHERE airline || fltno IS NOT NULL GROUP BY ALL"
    exact_counts = {
        row[:2]: row[2]
        for row in query_reference_sql(sketched_dir, "cleaned_arrivals", query)
    }
    total = sum(exact_counts.values())
    estimates = {
        row[:2]: row[2]
        for row in airports.approx_busiest_flights(spark, sketched_dir).collect()
    }
    assert {
        flight for flight, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    assert all(
        0 <= estimate - exact_counts[flight] <= 0.0002 * total
        for flight, estimate in estimates.items()
    )
    assert all(estimate >= 0.002 * total for estimate in estimates.values())
