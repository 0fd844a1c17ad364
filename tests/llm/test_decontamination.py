"""Test the containment search against a brute-force comparison of every document and benchmark item."""

import random
import re
from fractions import Fraction

import pytest

from blockflow.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.support import (
    ITEMS_SCHEMA,
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

TEST_ITEMS = [
    (n, generate_prose(f"item {n}", n_words))
    for n, n_words in enumerate((5, 6, 9, 14, 19, 20, 35, 36, 59, 300))
]
EDGE_CASE_ITEMS = [
    (20, None),
    (21, ""),
    (22, "?!"),
    (23, "two WORDS"),
    (None, generate_prose("nameless", 12)),
    TEST_ITEMS[3],
]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def make_contaminated_corpus():
    """Build a corpus containing each item verbatim, reformatted, and truncated to lengths around the threshold."""
    rng, texts = random.Random(4), [
        generate_prose("huge", 20_000) + " " + TEST_ITEMS[0][1],
        generate_prose("nameless", 12),
    ]
    for _, item in TEST_ITEMS:
        words = item.split()
        truncated = [
            " ".join(words[: round(len(words) * fraction)])
            for fraction in (0.5, 0.6, 0.75, 0.8, 0.83, 0.86, 0.9)
        ]
        for passage in (item, "\n* ".join(words).upper(), *truncated):
            texts += [
                passage,
                f"{generate_prose(rng.random(), rng.randint(0, 400))} {passage} {generate_prose(rng.random())}",
            ]
    return (
        make_edge_case_documents()
        + [(100 + n, text) for n, text in enumerate(texts)]
        + [(None, TEST_ITEMS[4][1])] * 2
    )


def brute_force_matches(rows, items, threshold):
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in set(rows)]
    return sort_rows(
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for item_id, item_shingles in (
            (item_id, shingles(text)) for item_id, text in set(items)
        )
        for doc_id, doc_shingles in shingled_docs
        if item_shingles
        and Fraction(len(item_shingles & doc_shingles), len(item_shingles))
        >= Fraction(str(threshold))
    )


def assert_search_matches_reference(spark, threshold):
    rows = make_contaminated_corpus()
    items = TEST_ITEMS + EDGE_CASE_ITEMS
    actual = collect_sorted_rows(
        find_leaks(
            documents(spark, rows),
            with_conflicting_columns(create_df(spark, items, **ITEMS_SCHEMA)),
            threshold,
        )
    )
    assert actual == brute_force_matches(rows, items, threshold)
    assert threshold in {row[-1] for row in actual}


@pytest.mark.parametrize("threshold", [0.8, 1.0])
def test_find_leaks_matches_brute_force(spark, threshold):
    assert_search_matches_reference(spark, threshold)


def test_find_leaks_matches_brute_force_without_broadcast(spark, without_broadcasts):
    assert_search_matches_reference(spark, 0.5)


def test_finds_all_items_when_document_contains_entire_benchmark(spark):
    items = [(n, generate_prose(f"question {n}", 40)) for n in range(500)]
    rows = [
        (1, "\n".join(text for _, text in items)),
        (2, generate_prose("clean", 400)),
    ]
    leaks_df = find_leaks(
        documents(spark, rows), create_df(spark, items, **ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "containment") == [
        (1, item_id, 1.0) for item_id, _ in items
    ]


def test_finds_items_shorter_than_shingle_size(spark):
    short_items = [
        (30, "Quartz"),
        (31, "amber fjord"),
        (32, "cobalt, lynx 7"),
        (33, "jade wren\nELM yew"),
    ]
    rows, expected = [], []
    for item_id, item in short_items:
        filler = generate_prose(item_id, 300)
        for text in (
            item,
            f"{item} x",
            f"{item} {filler}",
            f"{filler} {item}",
            f"{filler} {item.upper()}! {item} x",
        ):
            expected.append((len(rows), item_id, 1, 1, 1.0))
            rows.append((len(rows), text))
    near_misses = (
        "quartzite",
        "fjord amber",
        "amberfjord",
        "cobalt lynx x 7",
        "jade wren elm",
    )
    clean_rows = [
        (100 + n, f"{generate_prose(n)} {text}") for n, text in enumerate(near_misses)
    ] + [(200, None), (201, "amber")]
    corpus_df = documents(spark, rows + clean_rows)
    assert (
        collect_sorted_rows(
            find_leaks(
                corpus_df, create_df(spark, short_items + TEST_ITEMS, **ITEMS_SCHEMA)
            )
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            drop_contaminated(corpus_df, create_df(spark, short_items, **ITEMS_SCHEMA)),
            "doc_id",
            "text",
        )
        == clean_rows
    )


def test_drops_only_contaminated_rows(spark):
    leaked_text = generate_prose("before") + " " + TEST_ITEMS[5][1]
    corpus_df = documents(
        spark,
        [
            *make_edge_case_documents(),
            (11, leaked_text),
            (None, leaked_text),
            (50, leaked_text),
            (50, leaked_text),
        ],
    )
    clean_df = drop_contaminated(
        corpus_df, create_df(spark, TEST_ITEMS, **ITEMS_SCHEMA)
    )
    assert clean_df.schema == corpus_df.schema
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        documents(spark, make_edge_case_documents())
    )
    assert (
        drop_contaminated(corpus_df, create_df(spark, [], **ITEMS_SCHEMA)).count()
        == corpus_df.count()
    )
