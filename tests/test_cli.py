import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from landfall.cli import main
from landfall.sources.feeds import (
    AIRPORT_FEED,
    ARRIVAL_FEED,
    DEMOGRAPHICS_FEED,
    TEMPERATURE_FEED,
)
from tests.support.compare import assert_matches_reference_sql, assert_same_rows
from tests.support.sas_files import sas_file
from tests.support.sources import arrival, delivery, source_table

pytestmark = pytest.mark.usefixtures("spark")


def landfall(*words, **options) -> int:
    return main(
        [
            *words,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_warehouse_lifecycle_end_to_end(spark, tmp_path):
    contents = {
        "arrivals": sas_file([arrival(), arrival(cicid=2.0), arrival(i94addr=None)]),
        "airports": f'{AIRPORT_FEED.header}\n1,small_airport,Aé,1,NA,US,US-NA,Dover,,AAA,,"1, 2"\n'.encode(
            "latin-1"
        ),
        "demographics": f"{DEMOGRAPHICS_FEED.header}\nDover;North;33.8;1;2;3;;;;NA;One;1\n".encode(
            "latin-1"
        ),
        "countries": 'ID;COUNTRY\n 101 ;"SÃO, X \n'.encode(),
        "visas": b"ID;DESCRIPTION\r\n1;Work",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "may").write_bytes(sas_file([arrival(i94mon=5.0, arrdate=20580.0)]))
    warehouse = tmp_path / "warehouse"

    assert (
        landfall(
            "build-from-files",
            warehouse=warehouse,
            **{name: tmp_path / name for name in contents},
        )
        == 0
    )
    query = """SELECT month, country, description, name, count(*) AS arrivals
        FROM immigration JOIN time USING (start_time) JOIN country ON i94res = country.code
        JOIN visa ON i94visa = visa.code JOIN airportus ON i94port = iata_code GROUP BY ALL"""
    for mode, may_count in (("whole-files", 1), ("append", 2), ("replace-months", 1)):
        assert (
            landfall(
                "deliver",
                warehouse=warehouse,
                files=tmp_path / "may",
                mode=mode,
                batch=mode,
            )
            == 0
        )
        assert landfall("sql", query, warehouse=warehouse, output=tmp_path / mode) == 0
        expected = [
            (4, '"SÃO, X', "Work", "Aé", 2),
            (5, '"SÃO, X', "Work", "Aé", may_count),
        ]
        assert_same_rows(spark.read.parquet(str(tmp_path / mode)), expected)

    column_options = [{"column": "admnum"}, {"column": "depdate"}]
    assert [
        landfall("check", warehouse=warehouse, table="immigration", **options)
        for options in column_options
    ] == [0, 1]
    commands = ("check", "export", "reset", "check")
    assert [landfall(command, warehouse=warehouse) for command in commands] == [
        0,
        0,
        0,
        1,
    ]


def test_exit_code_reflects_build_status(small_dir, empty_dir, tmp_path):
    assert landfall("build", source=empty_dir, warehouse=tmp_path) == 1
    assert landfall("build", source=tmp_path / "missing", warehouse=tmp_path) == 1
    assert landfall("build", "--resume", source=small_dir, warehouse=tmp_path) == 0


def test_current_release_can_be_queried(spark, small_dir, tmp_path):
    releases = tmp_path / "releases"
    output = tmp_path / "result"
    assert landfall("release", releases=releases) == 1
    assert landfall("release", releases=releases, source=small_dir, keep=3) == 0
    assert (
        landfall("release", releases=releases, sql="SELECT * FROM time", output=output)
        == 0
    )
    assert_matches_reference_sql(
        spark.read.parquet(str(output)), small_dir, "fact_days"
    )


def test_streamed_warehouse_can_be_queried(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    files = source_table("arrival_files", [delivery(1, "april", sas_file([arrival()]))])
    pq.write_table(files, tmp_path / "inbox" / "first.parquet")
    assert (
        landfall("stream", "warehouse", inbox=tmp_path / "inbox", job_dir=tmp_path) == 0
    )
    assert (
        landfall(
            "sql",
            "SELECT id FROM immigration",
            warehouse=tmp_path / "warehouse",
            output=tmp_path / "ids",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "ids")).collect() == [(1,)]


def test_redelivered_sas_file_replaces_previous_rows(spark, tmp_path):
    for day, cicid in (("monday", 1.0), ("tuesday", 2.0)):
        (tmp_path / "inbox" / day).mkdir(parents=True)
        (tmp_path / "inbox" / day / "april.sas7bdat").write_bytes(
            sas_file([arrival(cicid=cicid)])
        )
        assert (
            landfall(
                "stream",
                "warehouse-from-sas",
                inbox=tmp_path / "inbox",
                job_dir=tmp_path,
            )
            == 0
        )
    assert spark.read.parquet(str(tmp_path / "warehouse" / "immigration")).select(
        "cicid"
    ).collect() == [(2,)]


@pytest.mark.parametrize(
    "table, name, content, job, expected",
    [
        (
            "arrivals",
            "a.sas7bdat",
            sas_file([arrival()]),
            "surrogate_keys",
            (1, 2016, 4, 1),
        ),
        (
            "arrivals",
            "a.csv",
            f"{ARRIVAL_FEED.header}\n9,7.0,,,,,,,,NA{',' * 19}",
            "surrogate_keys",
            (None, 7),
        ),
        (
            "city_temperatures",
            "t.csv",
            f"{TEMPERATURE_FEED.header}\n,,,,United States,,2W",
            "city_locations",
            ("2W",),
        ),
        (
            "port_codes",
            "p.csv",
            "ID;DESCRIPTION\n070 ;DOVER, NA ",
            "port_labels",
            ("070", "DOVER, NA"),
        ),
        (
            "label_docs",
            "l.sas",
            "value modes\n1 = 'Air' ;",
            "extract_labels",
            ("modes", "1", "Air"),
        ),
    ],
    ids=["sas", "arrival text", "temperatures", "lookup", "labels"],
)
def test_imported_files_can_be_used_as_job_source(
    spark, tmp_path, table, name, content, job, expected
):
    (tmp_path / name).write_bytes(
        content if isinstance(content, bytes) else content.encode()
    )
    source = tmp_path / "source"
    assert [
        landfall("import", table, files=tmp_path / name, source=source)
        for _ in range(2)
    ] == [0, 1]
    assert landfall("run", job, source=source, output=tmp_path / "result") == 0
    assert [
        row[-len(expected) :]
        for row in spark.read.parquet(str(tmp_path / "result")).collect()
    ] == [expected]


def test_job_runs_by_name_and_never_overwrites_output(spark, small_dir, tmp_path):
    output = tmp_path / "result"
    assert [
        landfall("run", "stay_lengths", source=small_dir, output=output)
        for _ in range(2)
    ] == [0, 1]
    assert_matches_reference_sql(
        spark.read.parquet(str(output)), small_dir, "stay_summary"
    )
    assert landfall("run", "no_such_job", source=small_dir) == 1


def test_package_runs_as_module():
    command = [sys.executable, "-m", "landfall", "jobs"]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    )
    assert "arrivals_by_country_month_visa" in result.stdout
