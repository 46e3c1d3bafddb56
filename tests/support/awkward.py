"""Source tables generated from boundary values. All data, including the corrupt files, is synthetic."""

import random
from datetime import date
from math import inf, nan

from landfall.sources.feeds import (
    AIRPORT_FEED,
    ARRIVAL_FEED,
    DEMOGRAPHICS_FEED,
    TEMPERATURE_FEED,
)
from landfall.sources.tables import SCHEMAS
from tests.support.sas_files import PAGE_SIZE, sas_file
from tests.support.sources import arrival, delivery

EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -0.5, -1.5, 2.9]
EDGE_CASE_NUMBERS += [2.0**31, 2.0**31 - 0.5, -(2.0**31) - 0.5, 2.0**63, -(2.0**63)]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "na",
    " NA",
    "é",
    "\U0001f6eb",
    "\uff5e",
    "x" * 9,
    "y" * 61,
]
EDGE_CASE_DAYS = [
    -715510.0,
    -715509.0,
    -137780.0,
    2936549.0,
    2936550.0,
    28509.0,
    20454.0,
]
EDGE_CASE_DATE_STRINGS = [
    "20160230",
    "00000101",
    "01010000",
    "15821010",
    "2016042",
    " 20160422",
    "20160422\n",
    "OPEN",
    "٢٠١٦٠٤٢٢",
]

PORTS = ["AAA", "BBB", "070", "CCC", "OLD1", "OLD2", "LOOP1", "ZZZ"]
STATES = ["NA", "ID", "TX", "99", "ZZ"]
TOWNS = [
    "Newark",
    "Newarc",
    "Newmark",
    "Nêwark",
    "Ab",
    "A",
    "Springfield",
    "Spring field",
    "Dover",
]

LABEL_TEXTS = [
    "/* don't */ proc format;\nVALUE\t$i94prtl \r\n 'AAA'\t=\t'ONE; TWO = 3, NA  '\r\n"
    " '070' = ''\r\n'ID'='O''HARA'\r\n;",
    "value $i94prtl\n'AAA' = 'B' /* 'BBB' = 'hidden'; */\n'AAA' = 'A'\n' NA '='a /* b */ \"c\" \\d'\nBBB = 'bare' ;\n"
    "value i94cntyl\n 007 = 'SEVEN'\n 1 = 'x' 2 = 'y'\n 3 = 'open\n 4 = 'LAST' ; 5 = 'after'\n",
    "value $i94prtl\n'AAA' = 'A'\n'A;B' = 'é'\n'' = 'no code'\n;\nvalue i94model\n1 = 'cut short;",
    "/*\nvalue draft\n1 = 'x';\n*/\nvalue $i94prtl\n'AAA' = 'ONE; TWO = 3, NA';\n/* open\nvalue late\n1 = 'x';",
    "value two words\n1 = 'x';\nvalue i94addrl\n'ID'='DESCRIPTION'\nvalue inner\n'NA'='''';",
    "",
]


def _random_row(
    rng: random.Random, typical_values: dict, edge_values: dict, odds: float = 0.06
) -> dict:
    return {
        name: rng.choice(edge_values[name] if rng.random() < odds else values)
        for name, values in typical_values.items()
    }


def _float_range(start: int, stop: int) -> list[float]:
    return [float(number) for number in range(start, stop)]


def _arrivals(rng: random.Random, num_rows: int) -> list[dict]:
    columns = SCHEMAS["arrivals"].items()
    typical_values = {
        name: [None, "A", "B"] if dtype == "string" else _float_range(1, 4)
        for name, dtype in columns
    }
    typical_values.update(
        cicid=_float_range(1, 300),
        i94yr=[2015.0, 2016.0],
        i94mon=[11.0, 12.0],
        i94port=PORTS,
    )
    typical_values.update(
        i94cit=[0.0, 101.0, 250.0],
        i94res=_float_range(95, 125),
        i94addr=[None, *STATES],
        i94mode=_float_range(0, 10),
    )
    typical_values.update(
        arrdate=_float_range(20760, 20825),
        depdate=_float_range(20790, 20850),
        gender=["F", "M", "f"],
    )
    typical_values.update(
        i94bir=[0.0, 9.0, 10.0, 36.0, 119.0, 120.0],
        biryear=_float_range(1978, 1983),
        admnum=_float_range(0, 900),
    )
    typical_values.update(
        dtadfile=["20151231", "20161201", "20161230", "20161231"],
        dtaddto=["12152016", "02292016"],
    )
    typical_values.update(
        insnum=[None] * 600 + [f"{number:03}" for number in range(400)]
    )
    edge_values = {
        name: EDGE_CASE_STRINGS if dtype == "string" else EDGE_CASE_NUMBERS
        for name, dtype in columns
    }
    edge_values.update(
        arrdate=EDGE_CASE_NUMBERS + EDGE_CASE_DAYS,
        depdate=EDGE_CASE_NUMBERS + EDGE_CASE_DAYS,
    )
    edge_values.update(
        dtadfile=EDGE_CASE_STRINGS + EDGE_CASE_DATE_STRINGS,
        dtaddto=EDGE_CASE_STRINGS + EDGE_CASE_DATE_STRINGS,
    )
    edge_values.update(
        i94yr=[None, nan, 2.0**31 - 1, -(2.0**31), 2016.5], i94mon=[None, nan, 12.5]
    )
    return [_random_row(rng, typical_values, edge_values) for _ in range(num_rows)]


def _airports(rng: random.Random) -> list[dict]:
    typical_values = dict.fromkeys(
        SCHEMAS["airport_codes"], ["NA", 'O\'Hare, "Intl"', "Aéroport"]
    )
    typical_values.update(
        type=["small_airport", "medium_airport", "large_airport", "heliport"],
        iso_country=["US"],
    )
    typical_values.update(
        elevation_ft=[-3.5, 10.0], iso_region=["US-NA", "US-ID"], municipality=TOWNS
    )
    typical_values.update(iata_code=PORTS[:4] + [f"K{number}" for number in range(60)])
    typical_values.update(
        coordinates=[
            "179.9,0",
            "-180, 90",
            "0,-90",
            "-74.2,  40.7",
            "10, 10",
            "181, 0",
            "1e1, 2",
            "0 ,0",
        ]
    )
    edge_values = dict.fromkeys(typical_values, EDGE_CASE_STRINGS) | {
        "elevation_ft": [None, nan],
        "name": [None, "", "é" * 255, "é" * 256],
    }
    return [
        _random_row(rng, typical_values, edge_values) | {"ident": str(number)}
        for number in range(250)
    ]


def _demographics(rng: random.Random) -> list[dict]:
    typical_values = dict.fromkeys(SCHEMAS["city_demographics"], [900, 7000, 2**40])
    typical_values.update(
        city=TOWNS + [f"Town {number}" for number in range(60)],
        state=["Somewhere"],
        state_code=STATES[:3],
    )
    typical_values.update(
        median_age=[33.8, 41.7], average_household_size=[2.6, 3.1], race=["One"]
    )
    edge_values_by_type = {
        "string": [None, "", "z" * 256],
        "bigint": [None, 0],
        "double": [None, nan, 0.0],
    }
    edge_values = {
        name: edge_values_by_type[dtype]
        for name, dtype in SCHEMAS["city_demographics"].items()
    }
    cities = [
        _random_row(rng, typical_values, edge_values, odds=0.1) for _ in range(120)
    ]
    cities += [cities[0] | {"foreign_born": value} for value in (None, 0)]
    cities += [cities[1] | {"male_population": None, "female_population": None}]
    return cities + [city | {"race": "Two"} for city in cities] + cities[:5]


def _temperatures(rng: random.Random) -> list[dict]:
    typical_values = {
        "dt": [date(2015, 11, 1), date(2016, 12, 1), date(2016, 12, 15)],
        "average_temperature": [-4.25, 0.0, 21.5],
        "average_temperature_uncertainty": [0.5],
        "city": TOWNS + [f"Town {number}" for number in range(30)],
        "country": ["United States", "United States", "united states", "Canada"],
        "latitude": [
            "0N",
            "89.5N",
            "40.99N",
            "12S",
            "9.5N",
            "10.5N",
            "91N",
            "5",
            "-5N",
        ],
        "longitude": ["179.95W", "74.56W", "10E", "0.5E", "180.5E", "5N"],
    }
    edge_values = dict.fromkeys(typical_values, EDGE_CASE_STRINGS) | {
        "dt": [date(1, 1, 1)],
        "average_temperature_uncertainty": [None, nan],
    }
    edge_values["average_temperature"] = [None, nan, inf, -inf]
    return [_random_row(rng, typical_values, edge_values) for _ in range(700)]


def _arrival_files(rng: random.Random) -> list[dict]:
    def build_valid_file(month: float | None, num_rows: int) -> bytes:
        return sas_file(
            [
                arrival(cicid=float(number // 2), i94mon=month, fltno="007")
                for number in range(num_rows)
            ]
        )

    reordered_schema = {"extra": "double"} | {
        name.upper(): dtype for name, dtype in reversed(SCHEMAS["arrivals"].items())
    }
    return [
        delivery(1, "dirty", sas_file(_arrivals(rng, 80))),
        delivery(2, "resent", build_valid_file(1.0, 10), day=1),
        delivery(3, "resent", build_valid_file(1.0, 7), day=3),
        delivery(4, "resent", build_valid_file(1.0, 30)[:-PAGE_SIZE], day=4),
        delivery(5, "resent", build_valid_file(1.0, 5), day=2),
        delivery(6, "tied", build_valid_file(2.0, 3)),
        delivery(7, "tied", build_valid_file(None, 4)),
        delivery(8, "emptied", build_valid_file(3.0, 6), day=1),
        delivery(9, "emptied", build_valid_file(3.0, 0), day=2),
        delivery(10, "reordered", sas_file([arrival(airline=" é ")], reordered_schema)),
        delivery(11, "nothing", b""),
        delivery(12, "text", b"transfer failed" * 50),
        delivery(13, "cut", build_valid_file(4.0, 30)[:-100]),
        delivery(14, "narrow", sas_file([arrival()], {"cicid": "double"})),
        delivery(
            15, "garbled", sas_file([arrival()] * 20 + [arrival(airline=b"\xff\xfe")])
        ),
    ]


def _csv_files() -> list[dict]:
    airports = [
        'K1,small_airport,"Aéroport ""Un"", Nord",-12.5,NA,US,US-NA,O"Hare, 007,AAA,"","-74.1, 40.2"',
        'K2,small_airport,a""b,,NA,US,US-ID,Dover,,BBB,,"1, 2"',
        "",
        "K3,,\x85,1.,,,,,,,,",
        "K4,,,1e3,,,,,,,,",
        "K5,,,5\x85,,,,,,,,",
        'K6,,"open,,,,,,,,,',
        'K7,,"closed"late,,,,,,,,,',
        'K8,, "spaced",,,,,,,,,"\r"',
        ",,,,,,,,,,,",
        ",,,,,,,,,,,,",
        " ",
        'K9,,"' + 'long ""text"" ' * 5000 + '",,,,,,,,,',
    ]
    demographics = [
        '"Dover; East";État;33.8;1;2.0;-3;;;2.6;NA;One;999999999999999999',
        "Dover;État;33.8;;2;3;4;5;;NA;One;1",
        "Dover;État;33,8;1;2;3;4;5;2.6;NA;One;1",
        "Dover;État;33.8;1.5;2;3;4;5;2.6;NA;One;1",
        "Dover;État;33.8;1;2;3;4;5;2.6;NA;One;1000000000000000000",
    ]
    temperatures = [
        '2016-02-29,-1.5,,"Dôver,United States,1N,2W',
        ",,,,,,",
        '2016-01-01,1,1,"Dover, East",Canada,1N,2W',
        *(
            f"{day},1,1,Dover,Canada,1N,2W"
            for day in ("2015-02-29", "2016-1-01", "0000-01-01", "1582-10-10")
        ),
        "2016-01-01,NaN,1,Dover,Canada,1N,2W",
    ]
    arrivals = [
        f"{index},1.0,2014.0,,,,070{',' * 22}"
        for index in ("7", "", "-1", "1.0", "0" * 18, "0" * 19)
    ]

    def encode_csv(
        feed, lines: list[str], line_sep: str = "\n", suffix: str = "\n"
    ) -> bytes:
        return (line_sep.join([feed.header, *lines]) + suffix).encode(feed.encoding)

    files = [
        ("airports", encode_csv(AIRPORT_FEED, airports)),
        (
            "airports",
            encode_csv(
                AIRPORT_FEED, [*airports, AIRPORT_FEED.header], "\r\n", suffix=""
            ),
        ),
        ("airports", encode_csv(AIRPORT_FEED, [], suffix="")),
        ("airports", b"\n" + encode_csv(AIRPORT_FEED, airports[:2])),
        ("airports", b""),
        (
            "demographics",
            encode_csv(DEMOGRAPHICS_FEED, demographics * 2, "\r\n", "\r\n\r\n"),
        ),
        ("demographics", encode_csv(AIRPORT_FEED, demographics)),
        (
            "temperatures",
            encode_csv(TEMPERATURE_FEED, temperatures)
            + b"2016-01-01,1,1,\xe2\x82 \xff,Canada,1N,2W",
        ),
        ("arrivals", encode_csv(ARRIVAL_FEED, arrivals)),
        ("Arrivals", encode_csv(ARRIVAL_FEED, arrivals)),
    ]
    return [
        {
            "file_id": file_id,
            "file_name": f"{file_id}.csv",
            "feed": feed,
            "content": content,
        }
        for file_id, (feed, content) in enumerate(files)
    ]


def _codes(label: str, *entries: tuple) -> list[dict]:
    return [{"id": code, label: text} for code, text in entries]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for each source table. A third of the arrivals are duplicates of one record."""
    rng = random.Random(seed)
    issue_dates = [
        date(2016, 11, 10),
        date(2016, 12, 1),
        date(2016, 12, 1),
        date(2016, 12, 20),
        date.min,
        date.max,
    ]
    return {
        "arrivals": _arrivals(rng, 3000)
        + [arrival(insnum="001", airline="", fltno="01")] * 1500,
        "airport_codes": _airports(rng),
        "city_demographics": _demographics(rng),
        "city_temperatures": _temperatures(rng),
        "arrival_files": _arrival_files(rng),
        "csv_files": _csv_files(),
        "label_docs": [
            {
                "doc_id": index - 1,
                "file_name": "labels.sas",
                "issued_on": issue_date,
                "text": text,
            }
            for index, (issue_date, text) in enumerate(zip(issue_dates, LABEL_TEXTS))
        ],
        "country_codes": _codes(
            "country",
            *[
                (" 0 ", "RETIRED: NOWHERE "),
                ("101", "Ω"),
                ("101", "B"),
                ("0101", "B"),
                ("102", "B"),
                ("102 ", " B"),
            ],
            *[
                ("7O1", "X"),
                ("", "X"),
                ("1234567890", "X"),
                ("\t103", "X"),
                ("104", None),
                ("105", " "),
            ],
            *[
                ("106", "é" * 255),
                ("107", "é" * 256),
                ("99", "\uff5e"),
                ("99", "\U0001f6eb"),
            ],
        ),
        "country_regions": [
            {"country_code": code, "region": region}
            for code, region in [
                (101, " îles"),
                (102, "Îles "),
                (7, "Îles"),
                (102, "West"),
                (0, " "),
                (99, None),
            ]
        ],
        "visa_codes": _codes(
            "description",
            ("1", "Work"),
            (" 1", "Business"),
            ("2", "v" * 61),
            ("x", "Other"),
        ),
        "state_codes": _codes(
            "description",
            ("NA", "North "),
            (" ID", "Idle"),
            ("TX", " "),
            ("99", "Other"),
        ),
        "port_codes": _codes(
            "description",
            *[
                ("AAA", "NEWARK, NA  "),
                ("AAA ", "ZED, ID"),
                ("BBB", "SPRING, FIELD,ID (note)"),
            ],
            *[("070", "DOVER, SPAIN"), ("070", "DOVER, SPAIN"), (" ", "NO CODE, NA")],
            *[
                ("CCC", None),
                ("D", ", NA"),
                ("E", "NEWARKXYZ, NA"),
                ("F", "DOVER, ID, x"),
                ("G", "nêwark,  ID"),
            ],
            *[
                ("OLD1", "Collapsed (OLD2) 01/08"),
                ("OLD2", "Collapsed into OLD3, NA"),
                ("OLD3", "Collapsed (AAA)"),
            ],
            *[
                ("LOOP1", "Collapsed (LOOP2)"),
                ("LOOP2", "Collapsed (LOOP3)"),
                ("LOOP3", "Collapsed (LOOP2)"),
            ],
            *[("LOOP4", "Collapsed (LOOP4)"), ("K1", "DOVER, TX")],
            *[
                ("ODD1", "Collapsed (GONE)"),
                ("ODD2", "Collapsed () x)"),
                ("ODD3", "collapsed (AAA)"),
            ],
        ),
    }
