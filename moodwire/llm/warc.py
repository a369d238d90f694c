"""Write indexed WARC 1.1 archives and read selected records by byte range.

Each record is a separate gzip member. As a task writes its archives, it emits every record's
offset, length, URL and digest, and those rows are saved as a Parquet index. Readers filter
the index, sort the remaining entries and coalesce nearby records into a single read.

Every task attempt writes to unique file names, and Spark commits the index rows of only one attempt.
The index is therefore the source of truth, and a lost executor leaves at worst an orphaned file.
The folder must be accessible to ``pyarrow.fs`` on the executors: a mount, HDFS, S3 or GCS.
"""

import base64
import datetime
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire.llm.tasks import iter_slices, to_valid_utf8
from moodwire.sources.storage import Folder, materialize

INDEX_SCHEMA = "file string, offset bigint, length bigint, url string, payload_digest string, page_id bigint, record_type string"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_ARCHIVE_INFO = b"software: moodwire\r\nformat: WARC File Format 1.1\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_NO_URL = "about:blank"
_UNSAFE_IN_URL = re.compile(rb"[\x00-\x20\x7f]")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 4
_ENTRIES_PER_BATCH = 10_000


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    captured_at: datetime.datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id``
    is written as a response, and the others as revisit records without a payload. Rows tied for the
    largest ID are all responses, and null IDs sort lowest. Null HTML becomes an empty payload, and a
    null URL becomes ``about:blank``. Spaces and control characters in a URL are percent-encoded in the
    record but not in the index. Other columns are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    if folder.last_name("*"):
        raise FileExistsError(f"{path} is not empty")
    archives_uri = (folder / "archives").create().qualified()
    date = (
        (captured_at or datetime.datetime.now(datetime.UTC))
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col("page_id").cast("long"),
        to_valid_utf8("url").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumns({"digest": F.sha1("payload"), "payload_bytes": F.length("payload")})
    # Materialize this side of the join so Spark knows its size and can split partitions skewed by a hot digest.
    originals = materialize(
        payloads.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    records = payloads.join(originals, "digest", "left").select(
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        "page_id",
        "url",
        "digest",
        "payload_bytes",
        F.when(is_revisit, F.col("original")).alias("original"),
    )
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in iter_slices(batch[0])
            for row in batch[row_slice].to_pylist()
        )
        for first_row in rows:
            yield from _write_file(
                archives_uri, chain([first_row], rows), date, file_bytes, schema
            )

    records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        (folder / "index").uri
    )
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of an archive folder. Filter or join the result to select records."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_records(
    index_rows: DataFrame, path: str, max_gap: int = 1 << 16, max_read: int = 4 << 20
) -> DataFrame:
    """Fetch the records referenced by ``index_rows`` and parse them into ``RECORD_SCHEMA``.

    Records at most ``max_gap`` bytes apart are coalesced into reads of up to ``max_read`` bytes. A
    response's size and digest are computed from the bytes read, and a digest that differs from the header
    raises an error. A revisit has no payload, but reports the size and digest of the record it ``refers_to``.
    Duplicate index rows produce duplicate records, and rows with a null file, offset or length are skipped.
    """
    spark = index_rows.sparkSession
    archives_uri = Folder(spark, f"{path}/archives").qualified()
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = _resolve_file_system(archives_uri)
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        for filename, ranges in coalesce_ranges(entries, max_gap, max_read):
            start = ranges[0][0]
            stop = max(offset + length for offset, length in ranges)
            with filesystem.open_input_file(f"{folder}/{filename}") as archive:
                data = archive.read_at(stop - start, start)
            records, batch_bytes = [], 0
            for offset, length in ranges:
                records.append(
                    parse_record(
                        gzip.decompress(data[offset - start : offset - start + length])
                    )
                )
                if (
                    batch_bytes := batch_bytes + records[-1]["payload_bytes"]
                ) > max_read:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)

    # Index rows are tiny compared with the records they reference, so their partitions must not be coalesced.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        index_rows.select("file", "offset", "length")
        .dropna()
        .repartition(num_partitions, "file", F.floor(F.col("offset") / max_read))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def coalesce_ranges(
    entries: Iterable[tuple[str, int, int]], max_gap: int, max_read: int
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Group sorted ``(file, offset, length)`` entries so each group can be fetched in one read."""
    current_file, ranges = "", []
    for file, offset, length in entries:
        if ranges:
            gap = offset - sum(ranges[-1])
            read_size = offset + length - ranges[0][0]
            if file != current_file or gap > max_gap or read_size > max_read:
                yield current_file, ranges
                ranges = []
        current_file = file
        ranges.append((offset, length))
    if ranges:
        yield current_file, ranges


def parse_record(record: bytes) -> dict:
    """Parse an uncompressed response or revisit record into a dict of fields."""
    warc_header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_headers(warc_header)
    http_header, _, payload = body[: int(fields["content-length"])].partition(
        _BLANK_LINE
    )
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    is_revisit = fields["warc-type"] == "revisit"
    if not is_revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} doesn't match its digest"
        )
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": (
            int(fields["refers-to-page-id"]) if "refers-to-page-id" in fields else None
        ),
        "payload_bytes": (
            int(_parse_headers(http_header)["content-length"])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def _parse_headers(header: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path, mapping the ``s3a`` and ``s3n`` schemes to ``s3``."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def _write_file(
    archives_uri: str,
    rows: Iterator[dict],
    date: str,
    file_bytes: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Write rows to a new archive until it reaches ``file_bytes``, and yield their index entries."""
    filesystem, folder = _resolve_file_system(archives_uri)
    filename = f"pages-{uuid.uuid4().hex}.warc.gz"
    entries = []
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
    }
    with filesystem.open_output_stream(
        f"{folder}/{filename}", compression=None, buffer_size=1 << 20
    ) as archive:
        offset = archive.write(
            _build_gzip_member(warcinfo, "application/warc-fields", _ARCHIVE_INFO)
        )
        for row in rows:
            length = archive.write(_build_page_record(row, date))
            record_type = "revisit" if row["original"] else "response"
            entry = (
                filename,
                offset,
                length,
                row["url"],
                row["digest"],
                row["page_id"],
                record_type,
            )
            entries.append(dict(zip(schema.names, entry)))
            if (offset := offset + length) >= file_bytes:
                break
            if len(entries) == _ENTRIES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(entries, schema)
                entries = []
    yield pa.RecordBatch.from_pylist(entries, schema)


def _build_page_record(row: dict, date: str) -> bytes:
    digest, original = row["digest"], row["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(row["page_id"], row["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(row["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Page-ID": row["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    block = _HTTP_HEAD % row["payload_bytes"] + (row["payload"] or b"")
    return _build_gzip_member(fields, "application/http;msgtype=response", block)


def _build_gzip_member(fields: dict, content_type: str, block: bytes) -> bytes:
    fields = {**fields, "Content-Type": content_type, "Content-Length": len(block)}
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1" + header.encode() + _BLANK_LINE + block + _BLANK_LINE,
        _GZIP_LEVEL,
        wbits=31,
    )


def _record_id(*parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URL.sub(
        lambda match: b"%%%02X" % match[0][0], (url or _NO_URL).encode()
    ).decode()
