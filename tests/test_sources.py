import random

import pytest

from landfall.sources import feeds, labels, lookup_files
from landfall.sources.delimited import Feed, land_feed, land_feed_from_disk
from landfall.sources.folders import land_files
from landfall.sources.landing import read_delivered_files
from landfall.sources.sas import land_sas, land_sas_files
from landfall.sources.tables import SCHEMAS, columns, read_source
from tests.support import plain
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    job_name,
)
from tests.support.sas_files import PAGE_SIZE, Layout, sas_file
from tests.support.settings import session_settings
from tests.support.sources import arrival, delivery, source_frame

FEEDS_BY_NAME = {feed.name: feed for feed in feeds.FEEDS}


def test_lands_records_from_readable_sas_files_only(spark, any_source_dir):
    expected = [
        (file["file_id"], *record.values())
        for file in plain.raw_rows(any_source_dir, "arrival_files")
        for record in plain.sas_records(file["content"]) or []
    ]
    assert_same_rows(land_sas_files(spark, any_source_dir), expected)


def test_sas_receipts_cover_every_file_and_report_errors(spark, awkward_dir, tmp_path):
    receipts = land_sas(
        read_source(spark, awkward_dir, "arrival_files"), str(tmp_path)
    ).receipts.collect()
    errors = {
        receipt.file_id: receipt.problem for receipt in receipts if receipt.problem
    }
    expected = {
        4: "shorter",
        11: "empty",
        12: "not a SAS file",
        13: "shorter",
        14: "i94yr is missing",
        15: "utf8",
    }
    assert len(receipts) == 15
    assert errors.keys() == expected.keys()
    assert all(
        substring.lower() in errors[file_id].lower()
        for file_id, substring in expected.items()
    )


def test_sas_column_type_mismatch_rejects_file(spark, tmp_path):
    content = sas_file([arrival(cicid="1")], {**SCHEMAS["arrivals"], "cicid": "string"})
    landing = land_sas(
        source_frame(spark, "arrival_files", [delivery(1, "a", content)]), str(tmp_path)
    )
    assert landing.records.count() == 0
    assert "cicid is not of type" in landing.receipts.first().problem


def test_sas_files_on_disk_round_trip_and_overwrite_previous_output(spark, tmp_path):
    schema = columns("n double, word string")
    rows = [{"n": i / 7, "word": f"é{i}".encode("latin-1")} for i in range(60_000)]
    (tmp_path / "words.sas7bdat").write_bytes(sas_file(rows, schema))
    files_df = read_delivered_files(spark, str(tmp_path / "*.sas7bdat"))
    for _ in range(2):
        landing = land_sas(
            files_df, str(tmp_path / "landed"), schema, encoding="latin-1"
        )
    assert_same_rows(
        landing.records.drop("file_id"), [(i / 7, f"é{i}") for i in range(60_000)]
    )
    assert landing.receipts.select("file_name", "records").collect() == [
        ("words.sas7bdat", 60_000)
    ]


@pytest.mark.parametrize(
    "layout",
    [
        Layout(),
        Layout(rows_beside_metadata=2),
        Layout(word=4, rows_beside_metadata=2),
        Layout(byte_order=">"),
        Layout(word=4, byte_order=">"),
    ],
    ids=repr,
)
@pytest.mark.parametrize("piece_bytes", [200_000, 24 * PAGE_SIZE])
def test_large_sas_file_is_decoded_in_chunks_and_landed_atomically(
    spark, tmp_path, piece_bytes, layout
):
    rows = [arrival(cicid=float(i), fltno=f"{i:05}") for i in range(1000)]
    content = sas_file(rows, layout=layout)
    # The corruption in these three copies is synthetic.
    garbled = content.replace(b"00990", b"\xff0990")
    truncated = content[:-PAGE_SIZE]
    zeroed = content[:-PAGE_SIZE] + bytes(PAGE_SIZE)
    files = [
        delivery(file_id, "large", data)
        for file_id, data in enumerate([content, garbled, truncated, zeroed])
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        landing = land_sas(
            source_frame(spark, "arrival_files", files),
            str(tmp_path),
            piece_bytes=piece_bytes,
        )
    assert_same_rows(landing.records, [(0, *row.values()) for row in rows])
    assert landing.receipts.filter("problem IS NULL").select(
        "file_id", "records"
    ).collect() == [(0, 1000)]
    assert landing.receipts.count() == 4
    assert len(list(tmp_path.glob("part=records-0/*.parquet"))) > 1


@pytest.mark.parametrize("piece_bytes", [5000, 65_536, 2**25])
@pytest.mark.parametrize("on_disk", [False, True], ids=["in a table", "on disk"])
def test_sas_rows_and_receipts_are_independent_of_chunk_size(
    spark, tmp_path, piece_bytes, on_disk
):
    rows = [arrival(cicid=float(i), fltno=f"{i:05}") for i in range(130)]
    # The surplus records and the corruption are synthetic.
    readable = {
        "surplus": sas_file(rows[:101], surplus=1),
        "garbled surplus": sas_file(rows, surplus=30).replace(b"00120", b"\xff0120"),
        "long+metadata": sas_file(
            rows[:100], layout=Layout(rows_beside_metadata=2, spare_metadata_pages=20)
        ),
        "compressed": sas_file(rows[:100], layout=Layout(compressed=True)),
    }
    unreadable = {"lacking": sas_file(rows, surplus=-1), "empty": b""}
    contents = readable | unreadable
    files_df = source_frame(
        spark,
        "arrival_files",
        [delivery(i, *file) for i, file in enumerate(contents.items())],
    )
    if on_disk:
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content)
        files_df = read_delivered_files(spark, str(tmp_path))

    landing = land_sas(files_df, str(tmp_path / "landed"), piece_bytes=piece_bytes)
    file_names_df = landing.receipts.select("file_id", "file_name")
    expected = [
        (name, i, *row.values())
        for name in readable
        for i, row in enumerate(rows[:100])
    ]
    assert_same_rows(
        file_names_df.join(landing.numbered, "file_id").drop("file_id"), expected
    )
    assert {
        row.file_name: (row.records, row.problem) for row in landing.receipts.collect()
    } == {
        **dict.fromkeys(readable, (100, None)),
        "lacking": (0, "the records cannot be decoded to their end"),
        "empty": (0, "the file is empty"),
    }


@pytest.mark.parametrize(
    "job, feed",
    [
        (feeds.read_airport_csv, feeds.AIRPORT_FEED),
        (feeds.read_demographics_csv, feeds.DEMOGRAPHICS_FEED),
        (feeds.read_temperature_csv, feeds.TEMPERATURE_FEED),
        (feeds.read_arrival_csv, feeds.ARRIVAL_FEED),
    ],
    ids=list(FEEDS_BY_NAME),
)
def test_feed_readers_match_reference_parser(spark, any_source_dir, job, feed):
    assert_same_rows(
        job(spark, any_source_dir),
        [row.values() for row in plain.feed_rows(any_source_dir, feed)],
    )


def test_parsing_random_lines_matches_reference_parser(spark, tmp_path):
    feed = Feed("noise", "a,b,c", columns("a string, b double, c string"))
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('""",,,1-.é \r', k=rng.randrange(10)))
        for _ in range(20_000)
    ]
    content = "\n".join([feed.header, *lines]).encode(feed.encoding)
    landing = land_feed(
        spark.createDataFrame([(1, content)], "file_id bigint, content binary"),
        feed,
        str(tmp_path),
    )
    accepted = plain.accepted_lines(content, feed)
    assert len(accepted) > 500
    assert_same_rows(landing.rows.drop("file_id"), accepted.values())
    rejected = [
        entry
        for entry in plain.numbered_lines(content).items()
        if entry[0] not in (1, *accepted)
    ]
    assert_same_rows(landing.rejected.select("line_number", "line"), rejected)


def test_csv_audit_and_rejections_account_for_every_line(spark, any_source_dir):
    expected_audit, expected_rejects = [], []
    for file in plain.raw_rows(any_source_dir, "csv_files"):
        feed = FEEDS_BY_NAME.get(file["feed"])
        accepted = plain.accepted_lines(file["content"], feed) if feed else None
        status = (
            "unknown_feed" if not feed else "bad_header" if accepted is None else "read"
        )
        data_lines = plain.numbered_lines(file["content"]).keys() - {1}
        rejected = data_lines - set(accepted or ())
        counts = (
            len(data_lines),
            len(data_lines - rejected),
            len(rejected),
            min(rejected, default=None),
        )
        expected_audit.append((file["file_id"], file["feed"], status, *counts))
        expected_rejects += [
            (file["file_id"], lineno)
            for lineno in (rejected if status == "read" else rejected | {1})
        ]
    assert_same_rows(feeds.audit_csv_files(spark, any_source_dir), expected_audit)
    assert_same_rows(
        feeds.rejected_csv_lines(spark, any_source_dir).select(
            "file_id", "line_number"
        ),
        expected_rejects,
    )


def test_rejected_lines_include_rejection_reason(spark, awkward_dir):
    rejected = (
        feeds.rejected_csv_lines(spark, awkward_dir)
        .filter("file_id = 0")
        .orderBy("line_number")
        .collect()
    )
    expected_reasons = (
        ["elevation_ft:unreadable"] * 3 + ["broken_quoting"] * 2 + ["field_count"] * 2
    )
    assert [row.problem for row in rejected] == expected_reasons


@pytest.mark.parametrize(
    "feed, line, expected",
    [
        (
            feeds.AIRPORT_FEED,
            '007,,"Aé, ""N""",1.5,NA,,,,,,,',
            ("007", None, 'Aé, "N"', 1.5, "NA"),
        ),
        (
            feeds.DEMOGRAPHICS_FEED,
            '"É;x"; s ;33.8;4.0;;;;;;;;',
            ("É;x", " s ", 33.8, 4, None),
        ),
        (feeds.TEMPERATURE_FEED, ',-1,,"Dôver,Ω,,', (None, -1.0, None, '"Dôver', "Ω")),
        (feeds.ARRIVAL_FEED, "7,1.0,2014.0" + "," * 26, (7, 1.0, 2014.0, None, None)),
    ],
    ids=list(FEEDS_BY_NAME),
)
def test_feed_files_on_disk_preserve_accents_quotes_and_leading_zeros(
    spark, tmp_path, feed, line, expected
):
    (tmp_path / "feed.csv").write_text(
        f"{feed.header}\r\n{line}\r\ntoo short\r\n", encoding=feed.encoding
    )
    landing = land_feed_from_disk(
        spark, str(tmp_path / "feed.csv"), feed, str(tmp_path / "landed")
    )
    assert [row[1:6] for row in landing.rows.collect()] == [expected]
    assert landing.rejected.select("line", "problem").collect() == [
        ("too short", "field_count")
    ]


def test_landing_feed_from_disk_matches_landing_from_table(spark, tmp_path):
    feed = Feed("noise", "a,b", columns("a string, b string"))
    rng = random.Random(2)
    # All of these files are synthetic, and most are deliberately malformed.
    noise = b"a,b\r\n" + bytes(rng.choices(b'"",,1\xe9\x00\r\n\n', k=40_000))
    contents = [
        noise,
        b"",
        b"a,b",
        b"a,b\r",
        b"\na,b\n1,2",
        b"b,a\n1,2\n",
        b"\xef\xbb\xbfa,b\n1,2",
        b"a,b\na,b\n1,2\r",
    ]
    (tmp_path / "files").mkdir()
    for i, content in enumerate(contents):
        (tmp_path / "files" / f"file {i}").write_bytes(content)
    files = read_delivered_files(spark, str(tmp_path / "files")).collect()
    rows = [(file.file_id, contents[int(file.file_name.split()[1])]) for file in files]

    from_table = land_feed(
        spark.createDataFrame(rows, "file_id bigint, content binary"),
        feed,
        str(tmp_path / "held"),
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        from_disk = land_feed_from_disk(
            spark, str(tmp_path / "files"), feed, str(tmp_path / "read")
        )
    assert len(rows) == len(contents) and from_table.rows.count() > 500
    assert_same_rows(from_disk.rows, from_table.rows)
    assert_same_rows(from_disk.rejected, from_table.rejected)


def test_land_files_returns_one_receipt_per_file(spark, tmp_path):
    header = feeds.TEMPERATURE_FEED.header
    contents = {
        "sas/good": sas_file([arrival(), arrival(i94port="É")]),
        "sas/empty": b"",
        "temperatures/good": f"{header}\n2016-01-01,1.5,,Dôver,,,\n\nshort\n".encode(),
        "temperatures/headless": b"a\nb\nc\n",
        "temperatures/bare": header.encode(),
        "temperatures/empty": b"",
    }
    for feed in ("sas", "temperatures", "airports"):
        (tmp_path / feed).mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    receipts_df = land_files(
        spark,
        {feed.name: str(feed) for feed in tmp_path.iterdir()},
        str(tmp_path / "landed"),
    )
    actual = {f"{row.feed}/{row.file_name}": row[3:] for row in receipts_df.collect()}
    assert {name: row[0] for name, row in actual.items()} == {
        name: len(data) for name, data in contents.items()
    }
    assert {name: row[1:] for name, row in actual.items()} == {
        "sas/good": ("landed", 2, 24, 24, 0),
        "sas/empty": ("unreadable", 0, 0, 0, 0),
        "temperatures/good": ("landed", 1, 3, 5, 1),
        "temperatures/headless": ("bad_header", 0, 0, 0, 2),
        "temperatures/bare": ("landed", 0, 0, 0, 0),
        "temperatures/empty": ("bad_header", 0, 0, 0, 0),
    }


@pytest.mark.parametrize(
    "job, definition",
    [
        (labels.extract_labels, "label_entries"),
        (labels.label_history, "label_periods"),
        (lookup_files.build_lookup_files, "current_lookups"),
    ],
    ids=job_name,
)
def test_label_jobs_match_reference_sql(spark, any_source_dir, job, definition):
    assert_matches_reference_sql(job(spark, any_source_dir), any_source_dir, definition)


def test_extract_labels_skips_comments_unrecognized_lines_and_unterminated_lists(
    spark, awkward_dir
):
    assert_same_rows(
        labels.extract_labels(spark, awkward_dir),
        [
            (-1, "$i94prtl", "AAA", "ONE; TWO = 3, NA"),
            (-1, "$i94prtl", "070", ""),
            (-1, "$i94prtl", "ID", "O'HARA"),
            (0, "$i94prtl", "AAA", "B"),
            (0, "$i94prtl", "AAA", "A"),
            (0, "$i94prtl", "NA", 'a /* b */ "c" \\d'),
            (0, "i94cntyl", "007", "SEVEN"),
            (0, "i94cntyl", "4", "LAST"),
            (1, "$i94prtl", "AAA", "A"),
            (1, "$i94prtl", "A;B", "é"),
            (1, "$i94prtl", "", "no code"),
            (2, "$i94prtl", "AAA", "ONE; TWO = 3, NA"),
            (3, "i94addrl", "ID", "DESCRIPTION"),
            (3, "i94addrl", "NA", "'"),
        ],
    )


def test_lookup_files_are_plain_text_and_overwrite_previous_output(
    spark, small_dir, awkward_dir, tmp_path
):
    lookup_files.build_lookup_files(spark, small_dir, str(tmp_path))
    lookup_files.build_lookup_files(spark, awkward_dir, str(tmp_path))
    contents = {
        path.parent.name.split("=")[1]: path.read_text("utf-8")
        for path in tmp_path.glob("*/part-*")
    }
    assert contents.keys() == {"i94cntyl", "i94addrl", "$i94prtl"}
    assert contents["i94cntyl"] == "ID;COUNTRY\n007;SEVEN\n4;LAST\n"
    assert contents["i94addrl"] == "ID;DESCRIPTION\nID;DESCRIPTION\nNA;'\n"
    assert {"070;", "AAA;ONE, TWO = 3, NA", 'NA;a /* b */ "c" \\d'} <= set(
        contents["$i94prtl"].splitlines()
    )


def test_lookup_round_trips_through_single_unquoted_file(spark, tmp_path):
    entries = [
        ("#3", "hash"),
        ("A;B", '"quoted"'),
        ("C", "in\rside"),
        ("D", "last\r"),
        ("E", ""),
    ]
    labels_df = spark.createDataFrame(
        [(*entry, "odd") for entry in entries], ["code", "label", "format_name"]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lookup_files.write_lookups(labels_df.repartition(4), str(tmp_path))
    (file,) = tmp_path.glob("*/part-*")
    assert (
        file.read_bytes()
        == b'ID;DESCRIPTION\n#3;hash\nA;B;"quoted"\nC;in\rside\nD;last\r\r\nE;\n'
    )
    assert_same_rows(
        lookup_files.read_lookup(spark, str(tmp_path), dict(labels_df.dtypes)),
        labels_df,
    )


def test_read_lookup_preserves_lines_with_extra_or_missing_delimiters(spark, tmp_path):
    (tmp_path / "countries").write_bytes(b"ID;COUNTRY\r\n1;A;B\r\n\r\n2\r\n3;C")
    lookup_df = lookup_files.read_lookup(spark, str(tmp_path), SCHEMAS["country_codes"])
    assert lookup_df.collect() == [("1;A", "B"), ("2", None), ("3", "C")]
