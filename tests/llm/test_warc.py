import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest

from landfall.llm import warc
from landfall.llm.archive import ContentArchive
from landfall.llm.jobs import archived_pages
from tests.llm.texts import documents, id_order, stored_rows
from tests.support.compare import assert_same_rows
from tests.support.settings import session_settings

COLUMNS = ("page_id", "url", "html")

# Synthetic pages. Two attempt WARC header injection, one through its URL and one through its HTML.
PAGES = [
    (2, "http://b.example/", "<p>é</p>"),
    (1, "http://a.example/ x\r\nWARC-Type: revisit", "<p>é</p>"),
    (3, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (4, "", None),
]


def brute_force(pages, min_revisit_bytes=0):
    responses = {}
    for page_id, _, html in sorted(pages, key=lambda page: id_order(page[0])):
        payload = (html or "").encode()
        is_revisit = payload in responses and len(payload) >= min_revisit_bytes
        original_id = responses.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("revisit", original_id) if is_revisit else ("response", None)
        )


@pytest.fixture
def archive(spark, tmp_path):
    captured_at = datetime(2020, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    return warc.archive_pages(
        documents(spark, PAGES, COLUMNS),
        str(tmp_path / "archive"),
        captured_at=captured_at,
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_handles_edge_case_rows(spark, tmp_path, odd_rows, min_revisit_bytes):
    pages = [
        (page_id, None if page_id else "http://example.org/", html)
        for page_id, html in odd_rows
    ]
    archive = warc.archive_pages(
        documents(spark, pages, COLUMNS), str(tmp_path), min_revisit_bytes
    )
    assert_same_rows(
        warc.index_records(archive.records()).drop("url"),
        brute_force(pages, min_revisit_bytes),
    )
    assert archive.payloads().count() == len({html or "" for _, html in odd_rows})


def test_pages_round_trip_and_urls_cannot_inject_headers(archive):
    assert sorted(warc.restore_pages(archive.records()).collect()) == [
        (1, "http://a.example/%20x%0D%0AWARC-Type:%20revisit", "<p>é</p>"),
        PAGES[0],
        (3, "about:blank", PAGES[2][2]),
        (4, "about:blank", ""),
    ]


def test_revisit_refers_to_response_and_content_length_covers_only_http_header(archive):
    records_by_id = {}
    for head, payload in archive.records().collect():
        warc_header, _, http_header = head.decode().partition("\r\n\r\n")
        version, *lines = warc_header.split("\r\n")
        record = dict(line.split(": ", 1) for line in lines)
        assert (version, record["WARC-Date"]) == ("WARC/1.1", "2020-01-02T03:04:05Z")
        assert int(record["Content-Length"]) == len(http_header) + len(payload)
        records_by_id[record["Page-ID"]] = record | {"payload": payload}
    assert (records_by_id["2"]["WARC-Type"], records_by_id["2"]["payload"]) == (
        "revisit",
        b"",
    )
    assert records_by_id["2"]["WARC-Refers-To"] == records_by_id["1"]["WARC-Record-ID"]
    assert (
        records_by_id["2"]["WARC-Payload-Digest"]
        == f"sha1:{next(brute_force(PAGES))[2]}"
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_are_byte_identical_after_export_and_reimport(
    spark, tmp_path, archive, compression
):
    warc.write_warc_files(archive.records(), str(tmp_path / "files"), 3, compression)
    target_archive = ContentArchive(spark, str(tmp_path / "second"))
    target_archive.write_records(warc.read_warc_files(spark, str(tmp_path / "files")))
    assert_same_rows(target_archive.records(), archive.records())


def test_preserves_external_binary_records_and_reports_truncated_file_name(
    spark, tmp_path
):
    record = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length:  3\r\n\r\n\xff\x00\xfe\r\n\r\n"
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record) * 2)
    (tmp_path / "cut.warc").write_bytes(record[:-6])
    records_df = warc.read_warc_files(spark, str(tmp_path / "whole.warc.gz"))
    warc.write_warc_files(records_df, str(tmp_path / "out"), compression="none")
    assert (
        b"".join(file.read_bytes() for file in (tmp_path / "out").glob("part-*"))
        == record * 2
    )
    with pytest.raises(Exception, match="cut.warc has a broken WARC record"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_detects_corrupted_payload(spark, tmp_path, archive):
    archive.heads().write.parquet(str(tmp_path / "damaged" / "heads"))
    corrupted_df = archive.payloads().selectExpr(
        "address", "concat(payload, X'00') AS payload"
    )
    corrupted_df.write.parquet(str(tmp_path / "damaged" / "payloads"))
    with pytest.raises(Exception, match="no intact payload"):
        ContentArchive(spark, str(tmp_path / "damaged")).records().collect()


def test_job_matches_brute_force(spark, medium_dir):
    expected = brute_force(stored_rows(medium_dir, "pages", *COLUMNS))
    assert_same_rows(archived_pages(spark, medium_dir).drop("url"), expected)


def test_duplicate_records_each_produce_one_row(archive):
    records_df = archive.records()
    duplicated_df = records_df.union(records_df).union(records_df)
    for read in (warc.index_records, warc.restore_pages):
        assert_same_rows(read(duplicated_df), read(records_df).collect() * 3)


def test_revisit_without_matching_response_has_no_payload(archive):
    revisits_df = archive.records().filter(warc.header_field("WARC-Type") == "revisit")
    assert warc.index_records(revisits_df).collect() == [
        (2, None, None, "revisit", None, "http://b.example/")
    ]


def test_file_exceeding_binary_file_max_length_is_read_by_path(
    spark, tmp_path, archive
):
    folder = str(tmp_path / "crawl 100%+")
    warc.write_warc_files(archive.records(), folder)
    assert_same_rows(
        warc.read_warc_files(spark, folder, through_spark=True), archive.records()
    )
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "10"}):
        assert_same_rows(warc.read_warc_files(spark, folder), archive.records())
