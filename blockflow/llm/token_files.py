"""Read and write a corpus as compressed files of token ids, in ascending ``doc_id`` order.

Each task writes one file for a ``doc_id`` range. The documents' token ids are concatenated and split into
:mod:`range_coder` blocks. The file layout is:

1. ``MAGIC``;
2. the blocks;
3. a checksummed directory: each block's size as uint32, then one ``_DOCUMENT_DTYPE`` entry per document;
4. the block and document counts, packed as ``_FOOTER_FORMAT``.

All numbers are little-endian. The folder's manifest lists the files, whose names sort in ``doc_id`` order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockflow.llm.batches import (
    iter_rows,
    lengths_to_offsets,
    slice_by_weight,
    split_text_batches,
)
from blockflow.llm.corpus import select_id_and_text
from blockflow.llm.range_coder import (
    IDS_PER_BLOCK,
    decode_blocks,
    encode_blocks,
    verify_checksum,
    with_checksum,
)
from blockflow.llm.task_files import (
    attempt_file_name,
    commit_manifest,
    create_file,
    open_file,
    read_manifest,
)
from blockflow.llm.tokenizing import END_ID, SharedEncoder, ids_as_binary
from blockflow.sources.filesystem import qualify_path

MAGIC = b"BFTOKEN1"

_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")]
)
_FOOTER_FORMAT = "<QQ"
_BLOCKS_SIDE_BY_SIDE = 24
_IDS_PER_BATCH = 1 << 19


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and write the token ids to a new ``folder``.

    Empty or null text encodes to just ``end_id``. A null ``doc_id`` sorts first, and ties are broken by a hash of
    the text. Returns the manifest: each ``file`` with its ``n_documents``, ``n_tokens`` and ``n_bytes``.
    """
    spark = documents.sparkSession
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    write_partition = partial(
        _write_file,
        qualify_path(spark, folder),
        SharedEncoder(spark, tokenizer_file, end_id),
    )
    sorted_documents = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files = sorted_documents.mapInArrow(
        write_partition, "file string, n_documents long, n_tokens long, n_bytes long"
    )
    return commit_manifest(files, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder of token files, validating every block.

    Returns one row per document with ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``
    (the token ids, packed as little-endian uint32).
    """
    manifest = read_manifest(spark, folder)
    file_window = Window.orderBy("file")
    files = manifest.select(
        "file",
        (F.sum("n_tokens").over(file_window) - F.col("n_tokens")).alias("start"),
        (F.row_number().over(file_window) - 1).alias("task"),
    )
    partitioned_files = files.repartitionById(max(1, manifest.count()), "task").select(
        "file", "start"
    )
    read_partition = partial(_read_files, qualify_path(spark, folder))
    return partitioned_files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_file(
    folder: str, encoder: SharedEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries, block_sizes = [], []

    def tokenize(batch: pa.RecordBatch) -> np.ndarray:
        ids, lengths = encoder.encode(batch["text"])
        columns = [
            np.asarray(batch["doc_id"].fill_null(0)),
            np.asarray(batch["doc_id"].is_null()),
            lengths,
        ]
        entries.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE))
        return ids

    blocks = _split_into_blocks(map(tokenize, split_text_batches(batches)))
    if (first_block := next(blocks, None)) is None:
        return
    name = attempt_file_name("tokens")
    with create_file(folder, name) as file:
        file.write(MAGIC)
        for block in chain.from_iterable(
            map(
                encode_blocks,
                batched(chain([first_block], blocks), _BLOCKS_SIDE_BY_SIDE),
            )
        ):
            block_sizes.append(file.write(block))
        documents = np.concatenate(entries)
        file.write(
            with_checksum(np.array(block_sizes, "<u4").tobytes() + documents.tobytes())
        )
        file.write(struct.pack(_FOOTER_FORMAT, len(block_sizes), len(documents)))
        stats = {
            "n_documents": len(documents),
            "n_tokens": int(documents["n_tokens"].sum()),
            "n_bytes": file.tell(),
        }
    yield pa.RecordBatch.from_pylist([{"file": name, **stats}])


def _split_into_blocks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    remainder = np.empty(0, np.uint32)
    for chunk in chunks:
        ids = np.concatenate([remainder, chunk])
        aligned_length = len(ids) - len(ids) % IDS_PER_BLOCK
        yield from ids[:aligned_length].reshape(-1, IDS_PER_BLOCK)
        remainder = ids[aligned_length:]
    if len(remainder):
        yield remainder


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name, start in iter_rows(batches):
        with open_file(folder, name) as file:
            if file.read_at(len(MAGIC), 0) != MAGIC:
                raise ValueError(f"{name} is not a token file")
            block_sizes, documents = _read_directory(file)
            blocks, buffer = _read_blocks(file, block_sizes), np.empty(0, np.uint32)
            starts = start + lengths_to_offsets(documents["n_tokens"])
            for rows in slice_by_weight(documents["n_tokens"], _IDS_PER_BATCH):
                doc_ids, id_is_null, lengths = (
                    documents[field][rows].copy() for field in _DOCUMENT_DTYPE.names
                )
                n_ids = int(lengths.sum())
                buffer = np.concatenate(
                    [
                        buffer,
                        *(
                            next(blocks)
                            for _ in range(len(buffer), n_ids, IDS_PER_BLOCK)
                        ),
                    ]
                )
                columns = [
                    pa.array(doc_ids, mask=id_is_null),
                    starts[rows],
                    lengths,
                    ids_as_binary(buffer, lengths),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                buffer = buffer[n_ids:]


def _read_directory(file: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
    footer_start = file.size() - struct.calcsize(_FOOTER_FORMAT)
    n_blocks, n_documents = struct.unpack(
        _FOOTER_FORMAT, file.read_at(struct.calcsize(_FOOTER_FORMAT), footer_start)
    )
    directory_size = 4 * n_blocks + _DOCUMENT_DTYPE.itemsize * n_documents + 4
    if directory_size > footer_start:
        raise ValueError("a token file is cut short or its footer is damaged")
    directory = verify_checksum(
        file.read_at(directory_size, footer_start - directory_size)
    )
    return np.frombuffer(directory, "<u4", n_blocks), np.frombuffer(
        directory, _DOCUMENT_DTYPE, offset=4 * n_blocks
    )


def _read_blocks(file: pa.NativeFile, block_sizes: np.ndarray) -> Iterator[np.ndarray]:
    for spans in batched(
        pairwise((len(MAGIC) + lengths_to_offsets(block_sizes)).tolist()),
        _BLOCKS_SIDE_BY_SIDE,
    ):
        base_offset = spans[0][0]
        encoded = file.read_at(spans[-1][1] - base_offset, base_offset)
        yield from decode_blocks(
            [encoded[start - base_offset : stop - base_offset] for start, stop in spans]
        )
