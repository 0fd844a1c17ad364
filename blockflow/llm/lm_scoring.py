"""Score documents by how well a language model trained on the corpus compresses them.

Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token. A null or empty text
yields only the end token. Two models score the tokens:

- the :mod:`context_tree` reads them as bytes: each word followed by a space, then a line feed for the end token;
- a unigram model with add-one smoothing serves as the baseline.

Both are fitted on all training documents without pruning, so they grow with the corpus and are stored as tables.
A bounded number of the most frequent grams and words is broadcast, so most of each text is scored map-side. The
remaining grams and words are joined with the full tables. The broadcast limit does not affect the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.llm.batches import to_list_array, lengths_to_offsets, split_text_batches
from blockflow.llm.context_tree import MAX_DEPTH, ContextTree
from blockflow.llm.corpus import select_id_and_text, text_or_empty
from blockflow.operators.joins import spread_by
from blockflow.scratch import materialize, materialize_with_metrics

CONTEXT_BYTES = 5
MAX_BROADCAST_ENTRIES = 400_000

_END_BYTE = "\n"
_BYTES_PER_SLICE = 3 << 20
_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, n_bytes long, score double, other_grams array<long>, "
    "n_tokens long, n_frequent long, log_counts double, other_words array<string>"
)


@dataclass(frozen=True)
class CorpusModel:
    """A fitted language model: gram and word counts, the context ``tree``, and total and distinct token counts."""

    grams: DataFrame
    words: DataFrame
    tree: ContextTree
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls, documents: DataFrame, context_bytes: int = CONTEXT_BYTES
    ) -> CorpusModel:
        """Fit on the ``text`` column without deduplicating rows. With empty input, every byte costs eight bits."""
        if not 0 <= context_bytes <= MAX_DEPTH:
            raise ValueError(f"context_bytes must be from 0 to {MAX_DEPTH}")
        texts = documents.select(text_or_empty().alias("text"))
        is_word = F.col("word").isNotNull()
        counts, metrics = materialize_with_metrics(
            texts.mapInArrow(
                partial(_count_batches, context_bytes),
                "gram long, word string, count long",
            )
            .groupBy("gram", "word")
            .agg(F.sum("count").alias("count")),
            n_tokens=F.sum(F.when(is_word, F.col("count"))),
            n_distinct=F.count("word"),
        )
        grams = counts.filter(~is_word).select("gram", "count")
        words = counts.filter(is_word).select("word", "count")
        tree = ContextTree.fit(grams, context_bytes)
        return cls(grams, words, tree, metrics["n_tokens"] or 0, metrics["n_distinct"])

    def score(
        self, documents: DataFrame, max_broadcast_entries: int = MAX_BROADCAST_ENTRIES
    ) -> DataFrame:
        """Score each document independently, without updating the models. The output columns are:

        - ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total training tokens);
        - ``base_score`` and ``score``: the text's log10 probability under the unigram model and the context tree;
        - ``bits_per_byte``: the context tree's code length per byte. Values far above or below the median indicate
          low-quality text.
        """
        frequent_grams = spread_by(
            _most_frequent(self.grams, max_broadcast_entries), "gram"
        )
        frequent_words = _most_frequent(self.words, max_broadcast_entries).select(
            "word", _log_count()
        )
        lookup_tables = (
            self.tree.log_probabilities(frequent_grams).toArrow(),
            frequent_words.toArrow(),
        )
        broadcast = documents.sparkSession.sparkContext.broadcast(
            [table.combine_chunks() for table in lookup_tables]
        )
        partial_scores = select_id_and_text(documents).mapInArrow(
            partial(_score_batches, broadcast, self.tree.depth), _PARTIAL_SCORE_SCHEMA
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )

        rare_grams = partial_scores.select(
            "row", F.explode("other_grams").alias("gram")
        )
        gram_scores = materialize(
            self.tree.log_probabilities(rare_grams.select("gram").distinct())
        )
        rare_gram_totals = (
            rare_grams.join(gram_scores, "gram")
            .groupBy("row")
            .agg(F.sum("log10").alias("more_score"))
        )
        rare_word_totals = (
            partial_scores.select("row", F.explode("other_words").alias("word"))
            .join(self.words, "word")
            .groupBy("row")
            .agg(
                F.sum(_log_count()).alias("more_log_counts"),
                F.count("*").alias("more_known"),
            )
        )
        joined_scores = partial_scores.join(rare_gram_totals, "row", "left").join(
            rare_word_totals, "row", "left"
        )
        score = F.col("score") + F.col("more_score")
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        return joined_scores.fillna(
            0, ["more_score", "more_log_counts", "more_known"]
        ).select(
            "doc_id",
            "n_tokens",
            (F.col("n_frequent") + F.col("more_known")).alias("n_known"),
            F.lit(self.n_tokens).cast("long").alias("train_tokens"),
            (
                F.col("log_counts")
                + F.col("more_log_counts")
                - F.col("n_tokens") * log_total
            ).alias("base_score"),
            score.alias("score"),
            (-score * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
        )


def _log_count() -> Column:
    return F.log10(F.col("count") + 1)


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return the rows of the highest log-scale ``count`` buckets that fit entirely within ``limit`` rows."""
    bucket = F.floor(F.log2("count") * 4)
    cumulative_rows = 0
    min_bucket = math.inf
    for bucket_id, n_rows in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows <= limit:
            min_bucket = bucket_id
    return counts.filter(bucket >= min_bucket)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into ASCII-lowercased words, followed by an empty string as the end token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    space_terminated = pc.if_else(
        pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " ")
    )
    return pc.ascii_split_whitespace(space_terminated)


def _extract_ngrams(tokens: pa.ListArray, depth: int) -> pa.ListArray:
    """Extract one gram per byte of each text, left-padding the initial context with end bytes."""
    padded = pc.binary_join_element_wise(
        _END_BYTE * depth, pc.binary_join(tokens, " "), _END_BYTE, ""
    )
    lengths = pc.binary_length(padded).to_numpy()
    offsets = lengths_to_offsets(lengths)
    text_bytes = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    grams = np.zeros(len(text_bytes) - depth, np.uint32 if depth < 4 else np.int64)
    for start in range(depth + 1):
        grams <<= 8
        grams |= text_bytes[start : start + len(grams)]
    padding_gram_indices = (offsets[1:-1, None] - np.arange(1, depth + 1)).ravel()
    return to_list_array(np.delete(grams, padding_gram_indices), lengths - depth)


def _count_batches(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = ["gram", "word", "count"]
    for batch in split_text_batches(batches, _BYTES_PER_SLICE):
        tokens = _tokenize(batch["text"])
        words, counts = tokens.flatten().value_counts().flatten()
        yield pa.record_batch(
            [pa.nulls(len(words), pa.int64()), words, counts], column_names
        )
        grams, counts = np.unique(
            _extract_ngrams(tokens, depth).flatten().to_numpy(), return_counts=True
        )
        yield pa.record_batch(
            [grams.astype(np.int64), pa.nulls(len(grams), pa.string()), counts],
            column_names,
        )


def _score_batches(
    frequent: Broadcast[list[pa.Table]], depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    frequent_grams, frequent_words = frequent.value
    for batch in split_text_batches(batches, _BYTES_PER_SLICE):
        tokens = _tokenize(batch["text"])
        n_bytes, _, score, other_grams = _lookup_and_sum(
            _extract_ngrams(tokens, depth), frequent_grams
        )
        n_tokens, n_frequent, log_counts, other_words = _lookup_and_sum(
            tokens, frequent_words
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "score": score,
                "other_grams": other_grams.cast(pa.list_(pa.int64())),
                "n_tokens": n_tokens,
                "n_frequent": n_frequent,
                "log_counts": log_counts,
                "other_words": other_words,
            }
        )


def _lookup_and_sum(
    key_lists: pa.ListArray, table: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
    """Look up each list of keys in ``table``. Lists must be non-empty.

    For each list, return the key count, the match count, the sum of the matched values and the unmatched keys.
    """
    keys = key_lists.flatten()
    lengths = key_lists.value_lengths().to_numpy().astype(np.int64)
    offsets, (lookup_keys, lookup_values) = lengths_to_offsets(lengths), table.columns
    match_indices = pc.index_in(
        keys, value_set=lookup_keys.combine_chunks().cast(keys.type)
    )
    missing_indices = np.flatnonzero(match_indices.is_null())
    sums = np.add.reduceat(
        np.append(lookup_values, 0.0)[match_indices.fill_null(len(table)).to_numpy()],
        offsets[:-1],
    )
    n_missing = np.diff(np.searchsorted(missing_indices, offsets))
    return (
        lengths,
        lengths - n_missing,
        sums,
        to_list_array(keys.take(missing_indices), n_missing),
    )
