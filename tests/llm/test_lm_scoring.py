"""Test context-tree weighting against a recursive reference implementation that uses exact fractions."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest

from blockflow.llm.lm_scoring import CorpusModel
from blockflow.session import temporary_settings
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import create_df, collect_sorted_rows, get_shuffle_row_counts


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def extract_bit_contexts(text, depth):
    """Yield (preceding bits of the byte, preceding ``depth`` bytes in reverse order, bit) for each bit."""
    stream = b"\n" * depth + b" ".join(reference_tokenize(text))
    for position in range(depth, len(stream)):
        bits = f"{stream[position]:08b}"
        yield from (
            (bits[:n], stream[position - depth : position][::-1], bits[n])
            for n in range(8)
        )


@cache
def estimate(zeros, ones):
    numerator = math.prod(range(1, 2 * zeros, 2)) * math.prod(range(1, 2 * ones, 2))
    return Fraction(numerator, 2 ** (zeros + ones) * math.factorial(zeros + ones))


@cache
def weighted(events):
    node_estimate = estimate(
        *(sum(bit == value for _, bit in events) for value in "01")
    )
    if not events or not events[0][0]:
        return node_estimate
    children = defaultdict(tuple)
    for context, bit in events:
        children[context[0]] += ((context[1:], bit),)
    return (node_estimate + math.prod(map(weighted, children.values()))) / 2


def reference_scores(training_texts, texts, depth):
    events_by_prefix = defaultdict(tuple)
    for text in training_texts:
        for prefix, *event in extract_bit_contexts(text, depth):
            events_by_prefix[prefix] += (tuple(event),)

    @cache
    def log_probability(prefix, *event):
        return math.log10(
            weighted((*events_by_prefix[prefix], event))
            / weighted(events_by_prefix[prefix])
        )

    return [
        sum(
            log_probability(*bit_context)
            for bit_context in extract_bit_contexts(text, depth)
        )
        for text in texts
    ]


@pytest.mark.parametrize(
    ("depth", "max_broadcast_entries"), [(3, 25), (0, 0), (5, 10_000)]
)
def test_scores_match_reference_implementation(spark, depth, max_broadcast_entries):
    training_texts = [
        generate_prose(1, 40),
        generate_prose(2, 20),
        "abab ABAB\tabab",
        None,
        "é😀",
        "é😀",
    ]
    texts = [*training_texts, generate_prose(3, 15), "Never\x00seen ÿ", " "]
    model = CorpusModel.fit(documents(spark, enumerate(training_texts)), depth)
    actual = collect_sorted_rows(
        model.score(documents(spark, enumerate(texts)), max_broadcast_entries),
        "doc_id",
        "score",
    )
    assert [score for _, score in actual] == pytest.approx(
        reference_scores(training_texts, texts, depth), rel=1e-9
    )


TRAINING_ROWS = make_edge_case_documents()[:-5] + [
    (100 + n, generate_prose(n)) for n in range(50)
]


@pytest.fixture(scope="module")
def model(spark):
    return CorpusModel.fit(documents(spark, TRAINING_ROWS))


def test_unigram_baseline_handles_edge_cases(spark, model):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in reference_tokenize(text)
    )
    actual = model.score(
        documents(spark, make_edge_case_documents()), max_broadcast_entries=300
    ).collect()

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in reference_tokenize(text)]
        baseline_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            baseline_score,
        )

    for row, expected in zip(
        sort_rows(actual),
        sort_rows(build_expected_row(*row) for row in make_edge_case_documents()),
        strict=True,
    ):
        assert row[:5] == (*expected[:4], pytest.approx(expected[4], rel=1e-9))


def test_next_byte_probabilities_sum_to_one(spark, model):
    contexts = [
        int.from_bytes(context)
        for context in (b"the", b"\n\n\n", b"zzo", b"\xff\xfe\xfd")
    ]
    ngrams_df = create_df(
        spark,
        [(context << 8 | byte,) for context in contexts for byte in range(256)],
        gram="bigint",
    )
    totals = Counter()
    for ngram, log_prob in model.tree.log_probabilities(ngrams_df).collect():
        totals[ngram >> 8] += 10**log_prob
    assert totals == pytest.approx(dict.fromkeys(contexts, 1))


def test_deep_nodes_are_not_shuffled(spark, monkeypatch):
    # Synthetic text of random letters produces few shallow nodes and many deep ones.
    text = "".join(random.Random(9).choices("abcdefgh", k=20_000))
    monkeypatch.setattr("blockflow.operators.joins.MAX_BROADCAST_BYTES", 1 << 20)
    model = CorpusModel.fit(documents(spark, [(1, text)]))
    assert (
        sum(get_shuffle_row_counts(model.tree.log_probabilities(model.grams)))
        <= 3 * model.grams.count()
    )


def test_probabilities_are_independent_of_arrow_batch_size(spark, model):
    expected = dict(model.tree.log_probabilities(model.grams).collect())
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert dict(
            model.tree.log_probabilities(model.grams).collect()
        ) == pytest.approx(expected, rel=1e-12)


def test_held_out_prose_has_lower_bits_per_byte_than_shuffled_text(spark, model):
    text = generate_prose("held out")
    # Deliberately corrupt the synthetic text by shuffling its characters.
    shuffled = "".join(random.Random(8).sample(text, len(text)))
    scores_df = model.score(documents(spark, enumerate([text, shuffled])))
    (_, prose_bpb), (_, shuffled_bpb) = collect_sorted_rows(
        scores_df, "doc_id", "bits_per_byte"
    )
    assert prose_bpb < 2.2 and shuffled_bpb > 6


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = (
        CorpusModel.fit(documents(spark, []), 1)
        .score(documents(spark, [(1, "Two words")]))
        .collect()
    )
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
