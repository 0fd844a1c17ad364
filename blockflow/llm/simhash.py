"""Near-duplicate document detection with SimHash (Charikar, 2002), using :mod:`anchors` to link fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from blockflow.llm.anchors import find_spanning_edges
from blockflow.llm.batches import split_text_batches
from blockflow.llm.corpus import document_key, unique_column_name, text_or_empty
from blockflow.operators.graphs import connected_components
from blockflow.operators.joins import join_aggregates, spread_by
from blockflow.scratch import materialize

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

_HASH_SEED = 42
_VOTES_PER_BATCH = (1 << 16) - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a UTF-8 text's 64-bit SimHash: the bits set in over half of its XXH64 shingle hashes, counting repeats.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms one shingle,
    and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    n_shingles = 0
    while hash_batch := b"".join(islice(hashes, _VOTES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes())


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, hex ``fingerprint``, and ``component_id``, the smallest id in its group.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``. Texts without words,
    including nulls, share fingerprint 0 and form one group. A group whose ids are all null has a null ``component_id``.
    """
    fingerprinted, clusters = _cluster_by_fingerprint(
        documents, shingle_words, max_distance
    )
    component_ids = clusters.groupBy("component").agg(
        F.min("first.document.doc_id").alias("component_id")
    )
    labels = join_aggregates(clusters, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return fingerprinted.join(labels, "fingerprint").select(
        "document.doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    Keeps the row with the smallest id, nulls last, and breaks ties by text hash. Among rows with the same id and text,
    an arbitrary one is kept.
    """
    _, clusters = _cluster_by_fingerprint(documents, shingle_words, max_distance)
    join_key = unique_column_name(documents, "document")
    representatives = clusters.groupBy("component").agg(
        F.min("first")["document"].alias(join_key)
    )
    return (
        documents.withColumn(join_key, document_key())
        .join(representatives, join_key, "left_semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _cluster_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each ``document``'s ``fingerprint``, and each distinct fingerprint's ``first`` document and ``component``."""
    texts = documents.select(
        document_key().alias("document"), text_or_empty().cast("binary").alias("text")
    )
    schema = (
        f"document {texts.schema['document'].dataType.simpleString()}, fingerprint long"
    )
    fingerprinted = materialize(
        texts.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)
    )

    # Deduplicate fingerprints before any rows are replicated.
    first_document = F.min(
        F.struct(F.isnull("document.doc_id").alias("lacks_id"), "document")
    ).alias("first")
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(first_document)
    )
    edges = find_spanning_edges(
        spread_by(distinct_fingerprints.select("fingerprint"), "fingerprint"),
        max_distance,
    )
    clusters = distinct_fingerprints.join(
        connected_components(edges).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    return fingerprinted, materialize(
        clusters.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        fingerprints = np.array(
            [simhash(text, shingle_words) for text in batch["text"].to_pylist()],
            np.uint64,
        )
        yield pa.record_batch(
            {"document": batch["document"], "fingerprint": fingerprints.view(np.int64)}
        )
