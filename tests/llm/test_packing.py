"""Test sequence packing against a best-fit decreasing reference that places one chunk at a time."""

from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from blockflow.llm.packing import assemble_sequences, best_fit_runs, pack_documents
from tests.llm.support import (
    token_ids_crc32,
    documents,
    sort_rows,
    make_edge_case_documents,
    pack_token_ids,
    generate_prose,
    token_ids,
)
from tests.support import collect_sorted_rows


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def validated_sequence_lengths(placements):
    """Check (sequence, offset, length) placements for gaps and overlaps, and return the sorted sequence lengths."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(lengths_by_sequence[sequence_id])
        lengths_by_sequence[sequence_id].append(length)
    assert sorted(lengths_by_sequence) == list(range(len(lengths_by_sequence)))
    return sorted(map(sum, lengths_by_sequence.values()))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_best_fit_runs_match_reference_implementation(case):
    capacity, lengths = case
    runs = list(best_fit_runs(Counter(lengths), capacity))
    placements = [
        (
            run.first_sequence + n // run.per_sequence,
            run.first_offset + n % run.per_sequence * run.length,
            run.length,
        )
        for run in runs
        for n in range(run.n_pieces)
    ]
    assert validated_sequence_lengths(placements) == reference_best_fit(
        lengths, capacity
    )
    assert sorted(
        (run.length, run.first_rank + n) for run in runs for n in range(run.n_pieces)
    ) == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )


def test_splits_only_oversized_documents_and_packs_across_partitions(spark):
    capacity = 256
    rows = (
        make_edge_case_documents()
        + [(100 + n, generate_prose(n, n)) for n in range(150)]
        + [(400 + n, "a " * 255) for n in range(90)]
    )
    rows.append((999, "a " * 256))
    packed_df = pack_documents(documents(spark, rows), capacity)
    chunks = packed_df.collect()
    expected = [
        (
            doc_id,
            start // capacity,
            start,
            len(chunk_tokens),
            token_ids_crc32(chunk_tokens),
            pack_token_ids(chunk_tokens),
        )
        for doc_id, ids in ((doc_id, token_ids(text)) for doc_id, text in rows)
        for start, chunk_tokens in (
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )
    ]
    assert sort_rows((*chunk[:5], bytes(chunk.ids)) for chunk in chunks) == sort_rows(
        expected
    )
    placements = [(chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks]
    assert validated_sequence_lengths(placements) == reference_best_fit(
        [chunk[3] for chunk in expected], capacity
    )

    for sequence in assemble_sequences(packed_df).collect():
        sequence_chunks = sorted(
            (chunk for chunk in chunks if chunk.sequence_id == sequence.sequence_id),
            key=lambda c: c.offset,
        )
        assert sequence.ids == b"".join(chunk.ids for chunk in sequence_chunks)
        assert sequence.doc_ids == [chunk.doc_id for chunk in sequence_chunks]
        assert sequence.offsets == list(
            accumulate((chunk.length for chunk in sequence_chunks[:-1]), initial=0)
        )

    repartitioned_df = pack_documents(
        documents(spark, rows[::-1], 2), capacity, with_ids=False
    )
    assert collect_sorted_rows(repartitioned_df) == sort_rows(
        chunk[:-1] for chunk in chunks
    )
