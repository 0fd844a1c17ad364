"""Tests for WARC output using an independent parser, and for capture index lookups."""

import base64
import gzip
import hashlib
import io
import shutil
from datetime import UTC, datetime

import pytest

from blockflow.llm.capture_index import build_index, find_captures
from blockflow.llm.warc import read_records, write_archives
from tests.llm.support import sort_rows, pages, generate_prose
from tests.support import create_df, collect_sorted_rows

LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic payload and URL that attempt to inject WARC record boundaries and headers.
FORGED_HTML = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
FORGED_URL = "http://a.org/é 😀\r\nWARC-Type: revisit"
ROWS = [
    (1, "http://a.org/1", LARGE),
    (9, "http://b.org/9", LARGE),
    (9, "http://b.org/9", LARGE),
    (None, "http://a.org/none", LARGE),
    (2, "HTTPS://A.org/2?q#top", SMALL),
    (3, "http://a.org/2?q", SMALL),
    (4, None, None),
    (0, "", ""),
    (5, FORGED_URL, FORGED_HTML),
    (6, "no scheme", generate_prose("long", 50_000)),
    *[
        (100 + n, f"http://www.site{n % 7}.com/{n}", generate_prose(n, 20))
        for n in range(120)
    ],
    *[(300 + n, "http://busy.net/", generate_prose(n, 5)) for n in range(70)],
]
EXPECTED_TARGET_URIS = {
    None: "about:blank",
    "": "about:blank",
    "no scheme": "no%20scheme",
    FORGED_URL: "http://a.org/%C3%A9%20%F0%9F%98%80%0D%0AWARC-Type:%20revisit",
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    index_dir = tmp_path_factory.mktemp("index")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    captures_df = write_archives(
        pages(session, ROWS), str(archive_dir), datetime(2024, 5, 6, tzinfo=UTC)
    )
    build_index(captures_df, str(index_dir), lines_per_block=4)
    return archive_dir, index_dir


def parse_warc_records(path):
    stream = io.BytesIO(gzip.decompress(path.read_bytes()))
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        headers = dict(
            line.decode().rstrip().split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        yield headers, stream.read(int(headers["Content-Length"])).partition(
            b"\r\n\r\n"
        )[2]
        assert stream.read(4) == b"\r\n\r\n"


def test_archives_are_well_formed_and_deduplicate_payloads(stored):
    records_by_file = [
        list(parse_warc_records(path)) for path in stored[0].glob("*.warc.gz")
    ]
    assert {file_records[0][0]["WARC-Type"] for file_records in records_by_file} == {
        "warcinfo"
    }
    records = [
        record for file_records in records_by_file for record in file_records[1:]
    ]
    payloads = {headers["WARC-Record-ID"]: payload for headers, payload in records}
    assert len(records) == len(ROWS)
    for headers, payload in records:
        if headers["WARC-Type"] == "revisit":
            assert payload == b""
            payload = payloads[headers["WARC-Refers-To"]]
        assert (
            headers["WARC-Payload-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert headers["WARC-Date"] == "2024-05-06T00:00:00Z"


def test_index_lookup_returns_every_page(spark, stored):
    archive_dir, index_dir = map(str, stored)
    records_df = read_records(find_captures(pages(spark, ROWS), index_dir), archive_dir)
    expected_revisits = {1: ("revisit", 9), None: ("revisit", 9)}
    assert collect_sorted_rows(records_df) == sort_rows(
        (
            page_id,
            EXPECTED_TARGET_URIS.get(url, url),
            *expected_revisits.get(page_id, ("response", None)),
            (html or "").encode(),
        )
        for page_id, url, html in ROWS
    )


def test_index_is_sorted_and_splits_hot_key_across_shards(stored):
    shards = [
        gzip.decompress(path.read_bytes()).splitlines()
        for path in sorted(stored[1].glob("*.cdx.gz"))
    ]
    lines = [line for shard in shards for line in shard]
    assert lines == sorted(lines) and len(lines) == len(ROWS)
    assert (
        sum(any(line.startswith(b"net,busy)/ ") for line in shard) for shard in shards)
        > 1
    )


def test_lookup_prunes_blocks_by_key_range(spark, stored, tmp_path):
    index_dir = shutil.copytree(stored[1], tmp_path / "index")
    key = "org,a)/2?q"
    for block_index_path in index_dir.glob("*.blocks"):
        with block_index_path.with_suffix("").open("r+b") as shard:
            for min_key, max_key, offset, length in map(
                str.split, block_index_path.read_text().splitlines()
            ):
                if not min_key <= key <= max_key:
                    # Deliberately corrupt the blocks that the lookup should skip.
                    shard.seek(int(offset))
                    shard.write(b"?" * int(length))
    lookup_df = create_df(
        spark,
        [("ftp://A.ORG/2?q#x",), ("http://a.org/2?q",), ("http://never.zz/",)],
        url="string",
    )
    assert collect_sorted_rows(
        read_records(find_captures(lookup_df, str(index_dir)), str(stored[0])),
        "page_id",
    ) == [(2,), (3,)]
