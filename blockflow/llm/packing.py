"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Pieces are assigned, longest first, to the open sequence with the
smallest remaining capacity that fits them. A segment tree over the remaining capacities finds it in logarithmic time.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. Whole runs of pieces are
therefore assigned at once from a length histogram, whose size depends only on the sequence length. Spark ranks the
pieces within each length and joins them to their runs. The result matches a single best-fit pass over the whole
corpus, with no loss of packing efficiency at partition boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.llm.batches import positions_in_runs, split_text_batches
from blockflow.llm.corpus import select_id_and_text, create_local_df
from blockflow.llm.tokenizing import END_ID, SharedEncoder, ids_as_binary
from blockflow.operators.joins import broadcast_if_small
from blockflow.operators.ordered import with_positions
from blockflow.scratch import materialize

SEQUENCE_TOKENS = 4096

_BYTES_PER_RUN = 128


class PackingRun(NamedTuple):
    """Consecutively ranked pieces of equal ``length``, assigned to consecutive sequences, ``per_sequence`` at a time."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenSequences:
    """A segment tree of sequence id ranges keyed by remaining capacity. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int) -> None:
        self._n_leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._by_room: list[list[range]] = [[] for _ in range(self._n_leaves)]

    def add(self, remaining_capacity: int, sequences: range) -> None:
        if remaining_capacity and sequences:
            self._by_room[remaining_capacity].append(sequences)
            self._refresh(remaining_capacity)

    def pop_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of sequences with the smallest remaining capacity that fits ``length``, or return None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        remaining_capacity = node - self._n_leaves
        sequences = self._by_room[remaining_capacity].pop()
        self._refresh(remaining_capacity)
        return remaining_capacity, sequences

    def _refresh(self, remaining_capacity: int) -> None:
        node = self._n_leaves + remaining_capacity
        self._most_room[node] = (
            remaining_capacity if self._by_room[remaining_capacity] else 0
        )
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_runs(
    pieces_by_length: Mapping[int, int], capacity: int
) -> Iterator[PackingRun]:
    """Run best-fit decreasing over a histogram of lengths from 1 to ``capacity``. Sequences are numbered from 0."""
    open_sequences = _OpenSequences(capacity)
    n_sequences = 0
    for length, count in sorted(pieces_by_length.items(), reverse=True):
        n_assigned = 0
        while n_assigned < count:
            if best_fit := open_sequences.pop_tightest(length):
                remaining_capacity, sequences = best_fit
            else:
                n_new = -((n_assigned - count) // (capacity // length))
                remaining_capacity = capacity
                sequences = range(n_sequences, n_sequences + n_new)
                n_sequences += n_new
            # Adding a piece reduces a sequence's remaining capacity, so it stays the best fit until no more pieces fit.
            per_sequence = remaining_capacity // length
            n_pieces = min(count - n_assigned, per_sequence * len(sequences))
            yield PackingRun(
                length,
                n_assigned,
                n_pieces,
                sequences.start,
                per_sequence,
                capacity - remaining_capacity,
            )
            n_assigned += n_pieces
            n_filled, remainder = divmod(n_pieces, per_sequence)
            n_used = n_filled + bool(remainder)
            open_sequences.add(
                remaining_capacity - per_sequence * length, sequences[:n_filled]
            )
            open_sequences.add(
                remaining_capacity - remainder * length, sequences[n_filled:n_used]
            )
            open_sequences.add(remaining_capacity, sequences[n_used:])


def pack_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize, split and pack ``documents`` into sequences of at most ``capacity`` tokens.

    Return one row per piece with its ``doc_id``, ``piece`` index, ``start`` in the document, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` in the sequence. ``ids`` holds the token ids as little-endian uint32 bytes; pass
    ``with_ids=False`` to plan a layout without shuffling tokens. An empty or null text yields a piece with only the end
    id. Ties between equal-length pieces are broken by ``doc_id``, ``piece`` and a content hash, so the layout does not
    depend on the partitioning.
    """
    spark = documents.sparkSession
    split_documents = partial(
        _split_into_pieces, SharedEncoder(spark, tokenizer_file, end_id), capacity
    )
    pieces = select_id_and_text(documents).mapInArrow(
        split_documents, "doc_id long, piece int, start long, length long, ids binary"
    )
    metadata_columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    token_columns = ["ids"] if with_ids else []
    pieces = materialize(
        pieces.withColumn("ids_crc32", F.crc32("ids")).select(
            *metadata_columns, *token_columns
        )
    )

    runs = list(
        best_fit_runs(dict(pieces.groupBy("length").count().collect()), capacity)
    )
    packing_plan = create_local_df(
        spark, runs, ", ".join(f"{field} long" for field in PackingRun._fields)
    )
    return (
        with_positions(pieces, ["length"], ["doc_id", "piece", "ids_crc32"])
        .join(broadcast_if_small(packing_plan, len(runs) * _BYTES_PER_RUN), "length")
        .withColumn("in_run", F.col("position") - F.col("first_rank"))
        .filter("in_run >= 0 AND in_run < n_pieces")
        .selectExpr(
            *metadata_columns,
            "first_sequence + in_run DIV per_sequence AS sequence_id",
            "first_offset + in_run % per_sequence * length AS offset",
            *token_columns,
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``offsets``.

    A sequence has at most as many pieces as tokens, which bounds the size of the ``collect_list`` result.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
        "ids"
    )
    grouped_pieces = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return grouped_pieces.select(
        "sequence_id",
        ids,
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _split_into_pieces(
    encoder: SharedEncoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        ids, n_tokens = encoder.encode(batch["text"])
        n_pieces = -(-n_tokens // capacity)
        row_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = positions_in_runs(n_pieces)
        lengths = np.minimum(n_tokens[row_indices] - piece_indices * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": ids_as_binary(ids, lengths),
            }
        )
