"""Read and write indexed web archives in the WARC 1.1 format.

A folder contains ``archives/*.warc.gz``, with each record compressed separately, and a Parquet
``index`` with each record's file, offset, length, URL and payload digest. Readers filter the index,
sort it by position, and coalesce nearby records into one read. Archives are never scanned.

Each task attempt uses unique archive names and only the index is committed, so orphaned archives
from a lost executor are never read.
"""

import base64
import gzip
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr

from shoptrail.llm.workers import (
    Columns,
    create_file,
    file_uri,
    map_partitions,
    open_file,
    slice_batches,
)
from shoptrail.operators.skew import look_up, get_shuffle_partitions
from shoptrail.sources.scratch import materialize

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
# Reading through a gap up to GAP_BYTES is cheaper than a new request. READ_BYTES caps coalescing.
GAP_BYTES = 64 << 10
READ_BYTES = 2 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_INDEX_SCHEMA = (
    "page_id bigint, url string, payload_digest string, record_type string, "
    "file string, offset bigint, length bigint"
)
_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row to a new ``folder``, dated ``captured_at`` (default: now).

    The payload is the UTF-8 encoded ``html``, or empty if null. Payloads of at least
    ``revisit_bytes`` are deduplicated: the largest ``page_id`` gets a response record, and the
    others get revisit records that refer to it and omit the payload. A null id sorts lowest, and
    duplicate rows are kept. ``page_id`` is stored in a custom header field, and a missing URL is
    written as ``about:blank``.
    """
    base_uri = file_uri(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = (
        pages.selectExpr(
            "bigint(page_id) AS page_id", "url", "binary(nvl(html, '')) AS payload"
        )
        .selectExpr("*", "sha1(payload) AS digest", "octet_length(payload) AS size")
        .withColumn("key", concat_ws(":", "digest", "page_id"))
    )
    candidates = materialize(
        hashed_pages.filter(f"size >= {revisit_bytes}").drop("payload", "size")
    )
    originals = (
        candidates.groupBy("digest")
        .agg(expr("count(*) AS copies"), expr("max((page_id, url, key)) AS original"))
        .filter("copies > 1")
    )
    revisits = look_up(candidates, originals, "digest", ["page_id"]).filter(
        "key != original.key"
    )
    # Payloads are never shuffled by digest, and not at all if Spark broadcasts the revisits.
    tagged_pages = hashed_pages.join(
        materialize(revisits.select("key", "original").distinct()), "key", "left"
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = slice_batches(batches, "payload")
        for first_slice in slices:
            file_name = (
                f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex[:12]}.warc.gz"
            )
            with create_file(f"{base_uri}/archives/{file_name}") as stream:
                offset = stream.write(_build_warcinfo_record(file_name, date))
                for batch in chain([first_slice], slices):
                    entries = []
                    for page in batch.to_pylist():
                        length = stream.write(_build_page_record(page, date))
                        entries.append(
                            _build_index_entry(page, file_name, offset, length)
                        )
                        offset += length
                    yield _rows_to_columns(entries)
                    if offset >= archive_bytes:
                        break

    map_partitions(tagged_pages, write_files, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, one row per page record. Filter it and pass it to :func:`read_records`."""
    return spark.read.parquet(f"{folder}/index")


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the given index rows.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, the SHA-1
    ``payload_digest`` in hex, and ``payload``. A revisit has no payload, only its size and digest
    and the ``page_id`` it refers to. A corrupt record fails its checksum and raises an error.
    """
    base_uri = file_uri(index_df.sparkSession, folder)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_name, file_entries in groupby(entries, itemgetter("file")):
            with open_file(f"{base_uri}/archives/{file_name}") as file:
                for group in coalesce(file_entries):
                    start = group[0]["offset"]
                    data = memoryview(
                        file.read_at(_end_offset(group[-1]) - start, start)
                    )
                    members = (
                        data[entry["offset"] - start : _end_offset(entry) - start]
                        for entry in group
                    )
                    urls = [entry["url"] for entry in group]
                    yield {
                        **_rows_to_columns(list(map(_parse_record, members))),
                        "url": urls,
                    }

    # Small index rows expand into large records, so Spark must not coalesce these partitions.
    partitioned_df = index_df.select(
        "file", "offset", "length", "url"
    ).repartitionByRange(
        get_shuffle_partitions(index_df.sparkSession), "file", "offset"
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions("file", "offset"),
        fetch_records,
        _RECORDS_SCHEMA,
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for the given index rows, resolving revisits."""
    responses = (
        read_index(index_df.sparkSession, folder)
        .filter("record_type = 'response'")
        .dropDuplicates(["payload_digest"])
        .join(index_df.select("payload_digest").distinct(), "payload_digest")
    )
    payloads = read_records(responses, folder).select("payload_digest", "payload")
    pages = index_df.select("page_id", "url", "payload_digest")
    return look_up(
        pages, materialize(payloads), "payload_digest", ["page_id"]
    ).selectExpr("page_id", "url", "string(payload) AS html")


def coalesce(
    entries: Iterable[dict], gap_bytes: int = GAP_BYTES, read_bytes: int = READ_BYTES
) -> Iterator[list[dict]]:
    """Coalesce entries, already sorted by ``offset``, into groups that each take one read."""
    group = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > gap_bytes
            or _end_offset(entry) - group[0]["offset"] > read_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _build_index_entry(page: dict, file_name: str, offset: int, length: int) -> dict:
    return {
        "page_id": page["page_id"],
        "url": page["url"],
        "payload_digest": page["digest"],
        "record_type": "revisit" if page["original"] else "response",
        "file": file_name,
        "offset": offset,
        "length": length,
    }


def _record_id(name: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {name}').urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode header-unsafe characters like line breaks; the index keeps the exact URL."""
    return quote(url, safe=punctuation) if url else "about:blank"


def _serialize_record(fields: dict, block: bytes) -> bytes:
    fields = {**fields, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        _BLANK_LINE.join([header, block, b""]), compresslevel=4, mtime=0
    )


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: shoptrail\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["key"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _PROFILE,
            "WARC-Refers-To": _record_id(original["key"], date),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['size']}\r\n\r\n"
    )
    return _serialize_record(
        fields, http_header.encode() + (b"" if original else page["payload"])
    )


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP response into header fields (with lowercase names) and body."""
    header, _, rest = message.partition(_BLANK_LINE)
    pairs = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    return fields, rest[: int(fields["content-length"])]


def _parse_record(member: memoryview) -> dict:
    fields, block = _split_message(gzip.decompress(member))
    http_fields, payload = _split_message(block)
    page_id, refers_to = (fields.get(name) for name in ("page-id", "refers-to-page-id"))
    return {
        "page_id": page_id and int(page_id),
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_fields["content-length"]),
        "payload_digest": base64.b32decode(
            fields["warc-payload-digest"].partition(":")[2]
        ).hex(),
        "payload": payload if fields["warc-type"] == "response" else None,
    }
