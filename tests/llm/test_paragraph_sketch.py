"""Test sketch subtraction and peeling (decoding) against exact set differences."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from blockflow.llm.paragraph_sketch import (
    N_CELLS,
    difference,
    fingerprint,
    fingerprint_difference,
    build_sketch,
)
from tests.llm.support import uses_python_udf
from tests.support import create_df


def digests(text):
    lines = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxh64_digest(line.encode(), 42), signed=True) for line in lines
    }


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph number {number}." for number in numbers)


def make_version_pairs():
    rng = random.Random(3)
    return [
        (make_paragraphs(range(3000)), make_paragraphs(range(2, 3001))),
        (make_paragraphs(range(1500)), make_paragraphs(range(700, 2500))),
        (None, None),
        (None, ""),
        (" \n\r\n\t", "one"),
        ("é\n😀\né", "😀\r\n\n  é "),
        *[
            tuple(
                make_paragraphs(rng.sample(range(60), rng.randint(0, 40))) for _ in "ab"
            )
            for _ in range(80)
        ],
    ]


@pytest.fixture(scope="module")
def compared(spark):
    sketch_cols = {
        f"{name}_sketch": build_sketch(F.col(name)) for name in ("old", "new")
    }
    old_sketch, new_sketch = map(F.col, sketch_cols)
    result_df = (
        create_df(spark, make_version_pairs(), old="string", new="string")
        .repartition(2)
        .withColumns(sketch_cols)
        .select(
            "old",
            "new",
            fingerprint(old_sketch).alias("old_print"),
            fingerprint(new_sketch).alias("new_print"),
            difference(old_sketch, new_sketch).alias("full"),
            fingerprint_difference(
                fingerprint(old_sketch), fingerprint(new_sketch)
            ).alias("stored"),
        )
    )
    assert not uses_python_udf(result_df)
    rows_by_pair = {(row.old, row.new): row for row in result_df.collect()}
    return [rows_by_pair[pair] for pair in make_version_pairs()]


def test_difference_recovers_all_added_and_removed_digests(compared):
    for row in compared:
        old, new = digests(row.old), digests(row.new)
        assert (row.full.removed, row.full.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.full.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )


def test_sketch_size_scales_with_difference_not_text_length(compared):
    small_edit, large_edit = compared[:2]
    assert (small_edit.full.attempts, small_edit.stored.complete) == (1, True)
    assert large_edit.full.attempts >= 4 and not large_edit.stored.complete
    assert {len(row.old_print.split(",")) for row in compared} == {N_CELLS}


def test_fingerprints_match_iff_paragraph_sets_match(compared):
    for row in compared:
        assert (row.old_print == row.new_print) == (
            digests(row.old) == digests(row.new)
        )


def test_fingerprint_difference_does_not_require_source_text(compared):
    for row in compared:
        assert row.stored.complete == (row.full.attempts == 1)
        assert set(row.stored.removed) <= set(row.full.removed) and set(
            row.stored.added
        ) <= set(row.full.added)
        assert row.stored.complete == (row.stored[:2] == row.full[:2])
