import gzip

import pytest
from pyspark.sql import functions as F

from moodwire.llm import warc
from moodwire.llm.queries_sql import ARCHIVED_PAGES
from tests.compare import assert_rows
from tests.llm.samples import assert_matches_sql, prose

PAGE_SCHEMA = "page_id bigint, url string, html string"
BIG, EDGE = f"<p>{prose(0, 400)}</p>", "é" * 500
# Synthetic pages, some of which contain text that looks like WARC syntax.
PAGES = [
    *((key, f"https://example.org/{key}", BIG) for key in range(20)),
    *((key, f"https://example.org/{key}", prose(key, 300)) for key in range(20, 40)),
    (19, "https://example.org/19", BIG),
    (None, "https://example.org/none", BIG),
    (40, None, None),
    (41, "", ""),
    (42, "https://example.org/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (43, "https://example.org/é", EDGE),
    (44, None, EDGE),
    (45, "x", "y" * 999),
    (46, "x", "y" * 999),
    (-47, "x", prose(1, 100_000)),
]


@pytest.fixture(scope="module")
def archive(frame, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "with space"
    pages_df = frame(PAGE_SCHEMA, PAGES).withColumns(
        {"digest": F.lit(1), "payload": F.lit(2), "original": F.lit(3)}
    )
    return path, warc.write_archives(pages_df, str(path), file_bytes=4000)


def test_round_tripped_records_match_reference_sql(frame, archive):
    path, index_df = archive
    records_df = warc.read_records(index_df, str(path), max_read=3000)
    summary_df = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_matches_sql(
        summary_df, ARCHIVED_PAGES, pages=frame(PAGE_SCHEMA, PAGES).toArrow()
    )


def test_filtered_index_reads_only_selected_payloads(archive):
    path, index_df = archive
    records_df = warc.read_records(
        index_df.filter("page_id IN (3, 21, 40, 42)"), str(path)
    )
    expected = [
        (3, "https://example.org/3", None),
        (21, "https://example.org/21", prose(21, 300).encode()),
        (40, "about:blank", b""),
        (
            42,
            "https://example.org/a%20b%0D%0AWARC-Type:%20revisit",
            b"\r\n\r\nWARC/1.1\r\n\r\n",
        ),
    ]
    assert_rows(records_df.select("page_id", "url", "payload"), expected)


def test_archives_are_valid_gzip_and_fully_indexed(archive):
    path, index_df = archive
    file_ranges = (
        index_df.groupBy("file").agg(F.min("offset"), F.sum("length")).collect()
    )
    assert len(file_ranges) > 4
    for name, first_offset, length in file_ranges:
        data = (path / "archives" / name).read_bytes()
        assert len(data) == first_offset + length
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")


def test_coalesces_nearby_byte_ranges():
    entries = [("a", 0, 10), ("a", 12, 10), ("a", 50, 10), ("a", 60, 95), ("b", 155, 1)]
    reads = [
        (name, len(members))
        for name, members in warc.coalesce_ranges(entries, max_gap=5, max_read=100)
    ]
    assert reads == [("a", 2), ("a", 1), ("a", 1), ("b", 1)]


def test_corrupt_payload_fails_digest_check(archive):
    path, index_df = archive
    entry = index_df.filter("page_id = 45").first()
    record = gzip.decompress(
        (path / "archives" / entry.file).read_bytes()[entry.offset :][: entry.length]
    )
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(record.replace(b"yyy", b"yzy"))


def test_empty_input_produces_no_records_and_existing_output_is_rejected(
    frame, tmp_path
):
    assert warc.read_records(
        warc.write_archives(frame(PAGE_SCHEMA, []), str(tmp_path)), str(tmp_path)
    ).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archives(frame(PAGE_SCHEMA, []), str(tmp_path))
