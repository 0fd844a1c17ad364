"""A two-level index from URLs to the WARC records that captured them.

Each capture is stored as a line that starts with its URL's reversed-host key. Spark sorts the lines into shards. A
shard is a series of gzip blocks with a fixed number of lines each, and has a sidecar sparse index with each block's
first key, last key and byte range. A lookup binary-searches the shards' key ranges, then one block index, then one
block, so it reads only a few kilobytes regardless of the archive size.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.llm.batches import map_rows
from blockflow.llm.task_files import (
    attempt_file_name,
    commit_manifest,
    create_file,
    open_file,
    read_manifest,
)
from blockflow.llm.urls import reversed_host_key, target_uri
from blockflow.llm.warc import RESPONSE, REVISIT
from blockflow.operators.joins import join_aggregates
from blockflow.sources.filesystem import qualify_path

LINES_PER_BLOCK = 1000

_LOCATION_FIELDS = {"file": "string", "offset": "long", "length": "long"}
_FIELDS = {
    "key": "string",
    "url": "string",
    "record_type": "string",
    "payload_digest": "string",
    **_LOCATION_FIELDS,
    **{f"original_{name}": data_type for name, data_type in _LOCATION_FIELDS.items()},
}
_SHARD_SCHEMA = pa.schema(
    {"first_key": pa.string(), "last_key": pa.string(), "shard": pa.string()}
)
_DIRECTORY_SUFFIX = ".blocks"


def build_index(
    captures: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Index the ``captures`` from :func:`warc.write_archives` in a new ``folder`` and return each shard's key range.

    Revisit entries also include the location of the original payload. The sort key is the whole line, so a URL with
    many captures can span several blocks and shards.
    """
    is_revisit = F.col("record_type") == REVISIT
    originals = (
        captures.filter(F.col("record_type") == RESPONSE)
        .groupBy("payload_digest")
        .agg(
            F.min(
                F.struct(
                    *[
                        F.col(name).alias(f"original_{name}")
                        for name in _LOCATION_FIELDS
                    ]
                )
            ).alias("original")
        )
        .select("payload_digest", "original.*")
    )
    revisits = join_aggregates(
        captures.filter(is_revisit), originals, ["payload_digest"]
    )
    lines = (
        revisits.unionByName(captures.filter(~is_revisit), allowMissingColumns=True)
        .withColumn("key", reversed_host_key(F.col("url")))
        .select(F.concat_ws(" ", *_FIELDS).alias("line"))
    )
    write_shard = partial(
        _write_shard, qualify_path(captures.sparkSession, folder), lines_per_block
    )
    return commit_manifest(
        map_rows(lines.orderBy("line"), write_shard, _SHARD_SCHEMA), folder
    )


def find_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Look up each ``url`` by its key in the index at ``folder`` and return every matching capture once.

    Matching ignores the scheme, host case and fragment. Input URLs are deduplicated, and URLs without a capture
    produce no rows. The columns are ``key``, ``url``, ``record_type``, ``payload_digest`` and the record's ``file``,
    ``offset`` and ``length``. For revisits, the ``original_*`` columns locate the original response.
    """
    spark = urls.sparkSession
    shards = sorted(map(tuple, read_manifest(spark, folder).collect()))
    keys = urls.select(
        reversed_host_key(target_uri(F.col("url"))).alias("key")
    ).distinct()
    route_keys = partial(_route_keys_to_shards, spark.sparkContext.broadcast(shards))
    routed_keys = map_rows(
        keys, route_keys, pa.schema({"shard": pa.string(), "key": pa.string()})
    )
    sorted_keys = routed_keys.repartition("shard").sortWithinPartitions("shard", "key")
    lines = map_rows(
        sorted_keys,
        partial(_search_shards, qualify_path(spark, folder)),
        pa.schema({"line": pa.string()}),
    )
    fields = F.split("line", " ")
    return lines.select(
        [
            F.get(fields, i).cast(data_type).alias(name)
            for i, (name, data_type) in enumerate(_FIELDS.items())
        ]
    )


def _write_shard(
    folder: str, lines_per_block: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    if (first_row := next(rows, None)) is None:
        return
    shard_name = attempt_file_name("cdx.gz")
    offset = 0
    with create_file(folder, shard_name) as shard, create_file(
        folder, shard_name + _DIRECTORY_SUFFIX
    ) as block_index:
        for lines in batched(
            (line for (line,) in chain([first_row], rows)), lines_per_block
        ):
            length = shard.write(
                gzip.compress(
                    "\n".join([*lines, ""]).encode(), compresslevel=6, mtime=0
                )
            )
            block_index.write(
                f"{_key_of(lines[0])} {_key_of(lines[-1])} {offset} {length}\n".encode()
            )
            offset += length
    yield _key_of(first_row[0]), _key_of(lines[-1]), shard_name


def _route_keys_to_shards(
    shards: Broadcast[list[tuple]], rows: Iterator[tuple]
) -> Iterator[tuple]:
    return (
        (shard, key)
        for (key,) in rows
        for _, _, shard in _find_covering_ranges(shards.value, key)
    )


def _search_shards(folder: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the index lines matching each ``(shard, key)`` row. The input is sorted, so no block is read twice."""
    for shard_name, lookups in groupby(rows, itemgetter(0)):
        with open_file(folder, shard_name) as shard, open_file(
            folder, shard_name + _DIRECTORY_SUFFIX
        ) as block_index:
            blocks, cached_offset, lines = (
                [entry.split(" ") for entry in _decode_lines(block_index.read())],
                None,
                [],
            )
            for _, key in lookups:
                for _, _, offset, length in _find_covering_ranges(blocks, key):
                    if offset != cached_offset:
                        cached_offset, lines = offset, _decode_lines(
                            gzip.decompress(shard.read_at(int(length), int(offset)))
                        )
                    yield from zip(
                        lines[
                            bisect_left(lines, key, key=_key_of) : bisect_right(
                                lines, key, key=_key_of
                            )
                        ]
                    )


def _find_covering_ranges(
    ranges: Sequence[Sequence[str]], key: str
) -> Sequence[Sequence[str]]:
    """Binary-search sorted ``(first_key, last_key, ...)`` ranges and return those that contain ``key``."""
    return ranges[
        bisect_left(ranges, key, key=itemgetter(1)) : bisect_right(
            ranges, key, key=itemgetter(0)
        )
    ]


def _decode_lines(content: bytes) -> list[str]:
    return content.decode().split("\n")[:-1]


def _key_of(line: str) -> str:
    return line.partition(" ")[0]
