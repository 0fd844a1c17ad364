"""Write pages to WARC 1.1 archives (ISO 28500) and read individual records by byte range.

Each record is a separate gzip member, so it can be read without the rest of its file. Payloads are deduplicated: a
shared payload is stored once in a ``response`` record, and the other pages get a ``revisit`` record that refers to it.
"""

from __future__ import annotations

import base64
import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.llm.batches import map_rows
from blockflow.llm.corpus import text_or_empty
from blockflow.llm.task_files import (
    attempt_file_name,
    commit_manifest,
    create_file,
    open_file,
)
from blockflow.llm.urls import target_uri
from blockflow.operators.joins import broadcast_if_small, spread_by
from blockflow.scratch import materialize_with_metrics
from blockflow.sources.filesystem import qualify_path

RESPONSE, REVISIT = "response", "revisit"
MIN_REVISIT_BYTES = 1000

# The standard WARC profile URI for revisits with an identical payload.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 3
_BYTES_PER_READ_TASK = 16 << 20
_BYTES_PER_ORIGINAL = 256

_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` to ``.warc.gz`` files in a new ``folder``.

    The payload is the UTF-8 encoded ``html``, or empty if null. Among duplicate payloads of at least
    ``min_revisit_bytes``, the rows with the largest ``page_id`` become responses and the rest become revisits; a null
    id sorts lowest. URL characters that are invalid in a header are percent-encoded, and a null or empty URL becomes
    ``about:blank``. Rows with the same ``page_id``, ``url`` and ``html`` produce identical records.

    Returns the manifest of captures: ``page_id``, ``url``, ``record_type``, ``payload_digest`` (SHA-1 in hex), and the
    ``file``, ``offset`` and ``length`` of the record.
    """
    payload = text_or_empty("html").cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        target_uri(F.col("url")).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("payload_digest"),
    )
    duplicates, metrics = materialize_with_metrics(
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1"),
        size=F.sum(F.octet_length("original.url") + _BYTES_PER_ORIGINAL),
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    records = payloads.join(
        broadcast_if_small(duplicates, metrics["size"] or 0), "payload_digest", "left"
    ).select(
        "page_id",
        "url",
        "payload",
        "payload_digest",
        F.when(is_revisit, F.col("original")).alias("original"),
    )
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_archive, qualify_path(pages.sparkSession, folder), date
    )
    return commit_manifest(map_rows(records, write_partition, _CAPTURE_SCHEMA), folder)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records at the byte ranges in ``captures``, as returned by :mod:`capture_index`.

    Each row has a ``page_id``, ``url``, ``record_type`` and full ``payload``. A revisit's payload is read from the
    original response, whose page id is returned as ``refers_to``.
    """
    byte_ranges = captures.select(
        "file",
        "offset",
        "length",
        "original_file",
        "original_offset",
        "original_length",
    )
    partitioned_ranges = spread_by(
        byte_ranges, "file", F.floor(F.col("offset") / _BYTES_PER_READ_TASK)
    )
    read_partition = partial(_read_ranges, qualify_path(captures.sparkSession, folder))
    return map_rows(
        partitioned_ranges.sortWithinPartitions("file", "offset"),
        read_partition,
        _RECORD_SCHEMA,
    )


def _write_archive(folder: str, date: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    if (first_row := next(rows, None)) is None:
        return
    name = attempt_file_name("warc.gz")
    with create_file(folder, name) as file:
        info_fields = {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
        offset = file.write(
            _serialize_record(
                "warcinfo",
                _record_id(name),
                date,
                info_fields,
                b"format: WARC File Format 1.1\r\n",
            )
        )
        for page_id, uri, payload, digest, original in chain([first_row], rows):
            length = file.write(
                _serialize_page_record(page_id, uri, payload, digest, original, date)
            )
            yield page_id, uri, (
                REVISIT if original else RESPONSE
            ), digest, name, offset, length
            offset += length


def _serialize_page_record(
    page_id: int | None,
    uri: str,
    payload: bytes,
    digest: str,
    original: dict | None,
    date: str,
) -> bytes:
    record_id = _record_id(page_id, uri, digest)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if not original:
        return _serialize_record(
            RESPONSE, record_id, date, fields, http_header.encode() + payload
        )
    revisit_fields = {
        "WARC-Profile": _SAME_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(
        REVISIT, record_id, date, fields | revisit_fields, http_header.encode()
    )


def _serialize_record(
    record_type: str, record_id: str, date: str, fields: dict[str, object], block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        _GZIP_LEVEL,
        mtime=0,
    )


def _record_id(*key_parts: object) -> str:
    """Derive a deterministic id from the content, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _read_ranges(folder: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    cached_location, cached_payload = None, b""
    for name, file_rows in groupby(rows, itemgetter(0)):
        with open_file(folder, name) as file:
            for _, offset, length, *original_location in file_rows:
                fields, payload = _read_record(file, offset, length)
                if fields["WARC-Type"] == REVISIT:
                    if original_location != cached_location:
                        with open_file(folder, original_location[0]) as original_file:
                            cached_location, cached_payload = (
                                original_location,
                                _read_record(original_file, *original_location[1:])[1],
                            )
                    payload = cached_payload
                page_id, refers_to = (
                    fields.get(key) and int(fields[key])
                    for key in ("Page-ID", "Refers-To-Page-ID")
                )
                yield page_id, fields["WARC-Target-URI"], fields[
                    "WARC-Type"
                ], refers_to, payload


def _read_record(
    file: pa.NativeFile, offset: int, length: int
) -> tuple[dict[str, str], bytes]:
    """Read a record's header fields and HTTP payload. The gzip checksum detects corruption."""
    header, _, body = gzip.decompress(file.read_at(length, offset)).partition(
        _BLANK_LINE
    )
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
