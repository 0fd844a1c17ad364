"""Benchmark decontamination using size-partitioned MinHash containment search followed by exact verification.

An item's containment in a document is the fraction of its distinct word shingles that occur in the document. Words are
lowercased runs of letters and digits, so matching ignores case, punctuation and line breaks. An item shorter than the
shingle width becomes a single narrower shingle. Documents are shingled at every width used by an item, so short items
match wherever their words appear consecutively. A text without words has no shingles and matches nothing.

Fixed-length signatures cannot find a short item in a long document because their Jaccard similarity is near zero. Both
sides are therefore partitioned by size, in powers of two, with separate bottom-k MinHash signatures per partition:

- For an item partition, k is one more than the number of shingles its largest item can miss and still match.
- A document partition keeps all hashes up to the maximum signature hash of any item small enough to match it.
  A document's signature therefore grows with its size.

Every match shares a known minimum number of signature hashes, so the search has no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.functions.expressions import let
from blockflow.llm.corpus import document_key, text_or_empty
from blockflow.operators.joins import broadcast_if_small
from blockflow.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

_N_PARTITIONS = 32
_BYTES_PER_JOIN_ROW = 256


def shingle_hashes(text: Column, widths: Sequence[int] = (SHINGLE_WORDS,)) -> Column:
    """Return a 64-bit hash of every shingle in ``text`` for each of the ``widths`` (in words), including duplicates."""

    def hash_all_shingles(words: Column, width: int) -> Column:
        def hash_shingle(word: Column, index: Column) -> Column:
            # xxhash64 ignores nulls, so a text shorter than the width hashes as a shingle of its own length.
            return F.xxhash64(
                word, *[F.get(words, index + offset) for offset in range(1, width)]
            )

        return F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(1))),
            hash_shingle,
        )

    return let(
        _split_words(text),
        lambda words: reduce(
            F.concat, [hash_all_shingles(words, width) for width in widths]
        ),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one row per match between a document and one of the benchmark ``items`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment``. Clean documents
    are omitted. Duplicate rows in either input are reported once; identical texts with different ids are reported
    separately.
    """
    leaks = _match_items(documents, items, min_containment, shingle_words)
    containment = (F.col("shared_shingles") / F.col("item_shingles")).alias(
        "containment"
    )
    return leaks.select(
        "document.doc_id",
        "item.item_id",
        "item_shingles",
        "shared_shingles",
        containment,
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop documents containing any of the ``items``. A clean document is kept even if a contaminated one shares its id."""
    leaks = _match_items(documents, items, min_containment, shingle_words)
    contaminated_keys, metrics = materialize_with_metrics(
        leaks.select("document").distinct()
    )
    contaminated_keys = broadcast_if_small(
        contaminated_keys, metrics["rows"] * _BYTES_PER_JOIN_ROW
    )
    return documents.join(
        contaminated_keys, document_key() == contaminated_keys["document"], "left_anti"
    )


def _match_items(
    documents: DataFrame, items: DataFrame, min_containment: float, shingle_words: int
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items, metrics = materialize_with_metrics(
        _build_item_signatures(items, min_containment, shingle_words),
        shingles=F.sum("item_shingles"),
    )
    item_bytes = (metrics["shingles"] or 0) * _BYTES_PER_JOIN_ROW
    texts = documents.select(document_key().alias("document"), "text")
    widths = sorted(width for (width,) in items.select("width").distinct().collect())
    shingles = shingle_hashes(F.col("text"), widths or [shingle_words])

    inverted_index = items.select(
        "item", "needed_hits", F.explode("signature").alias("hash")
    )
    candidates, metrics = materialize_with_metrics(
        texts.select(
            "document", F.explode(_document_signature(shingles, items)).alias("hash")
        )
        .join(broadcast_if_small(inverted_index, item_bytes), "hash")
        .groupBy("document", "item", "needed_hits")
        .count()
        .filter("count >= needed_hits")
        .select("document", "item")
    )
    candidates = broadcast_if_small(candidates, metrics["rows"] * _BYTES_PER_JOIN_ROW)
    # Semi-join first so each document is shingled once, no matter how many items it matches.
    candidate_docs = texts.join(candidates, "document", "left_semi").select(
        "document", shingles.alias("own_shingles")
    )
    n_shared = F.size(F.array_intersect("own_shingles", "shingles")).alias(
        "shared_shingles"
    )
    overlaps = materialize(
        candidate_docs.join(candidates, "document")
        .join(broadcast_if_small(items, item_bytes), "item")
        .select("document", "item", "item_shingles", "needed", n_shared)
    )
    return overlaps.filter("shared_shingles >= needed").distinct()


def _build_item_signatures(
    items: DataFrame, min_containment: float, shingle_words: int
) -> DataFrame:
    """Compute each item's ``shingles`` and ``signature``, and their match thresholds ``needed`` and ``needed_hits``."""

    def compute_min_overlap(size: Column) -> Column:
        return F.ceil(size * F.lit(min_containment).cast("decimal(10,9)")).cast("int")

    size = F.col("item_shingles")
    partition = F.col("partition")
    max_size = (F.pow(2, partition + 1) - 1).cast("int")
    return (
        items.select("item_id", text_or_empty().alias("text"))
        .distinct()
        .select(
            F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item"),
            F.sort_array(
                F.array_distinct(shingle_hashes(F.col("text"), [shingle_words]))
            ).alias("shingles"),
            F.least(F.size(_split_words(F.col("text"))), F.lit(shingle_words)).alias(
                "width"
            ),
        )
        .withColumn("item_shingles", F.size("shingles"))
        .filter(size > 0)
        .withColumns(
            {"partition": _size_partition(size), "needed": compute_min_overlap(size)}
        )
        .withColumn(
            "signature",
            F.slice("shingles", 1, max_size - compute_min_overlap(max_size) + 1),
        )
        .withColumn("needed_hits", F.size("signature") - (size - F.col("needed")))
    )


def _document_signature(shingles: Column, items: DataFrame) -> Column:
    item_partitions = (
        items.groupBy("partition")
        .agg(F.min("needed"), F.max(F.array_max("signature")))
        .collect()
    )
    thresholds = [
        max(
            (
                max_hash
                for _, min_overlap, max_hash in item_partitions
                if min_overlap < 2 << partition
            ),
            default=None,
        )
        for partition in range(_N_PARTITIONS)
    ]
    threshold_by_partition = F.array(
        *[F.lit(threshold).cast("long") for threshold in thresholds]
    )

    def select_smallest_hashes(hashes: Column) -> Column:
        doc_threshold = threshold_by_partition[_size_partition(F.size(hashes))]
        return let(
            doc_threshold,
            lambda threshold: F.array_distinct(
                F.filter(hashes, lambda x: x <= threshold)
            ),
        )

    return let(shingles, select_smallest_hashes)


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty(text)), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def _size_partition(size: Column) -> Column:
    """Return the partition p for ``size``, where partition p covers sizes from 2^p to 2^(p+1) - 1."""
    return F.length(F.bin(size)) - 1
