"""Tests for tokenization against the reference library, and lossless range coder and token file round trips."""

import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from blockflow.llm.range_coder import (
    IDS_PER_BLOCK,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from blockflow.llm.token_files import read_token_files, write_token_files
from blockflow.llm.tokenizing import TextEncoder
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    pack_token_ids,
    generate_prose,
    token_ids,
    tokenizer_file,
)

FRAGMENTS = [
    *"aZé É'.,!<|>\t\n\x00\x1c\x85\xa0\u0301\u0338İΣß×7😀",
    "'s",
    "'LL",
    "x" * 15,
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


def make_encoder(name="word_bpe_49k.json", **options):
    return TextEncoder(Path(tokenizer_file(name)).read_text(), 1, **options)


def encode_to_lists(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    return [sequence.tolist() for sequence in np.split(ids, np.cumsum(lengths)[:-1])]


@pytest.fixture(scope="module")
def forgetful_encoder():
    """Return an encoder with a tiny cache to force frequent slot collisions and pool overflows."""
    return make_encoder(memo_bits=4)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_reference_tokenizer(forgetful_encoder, texts):
    assert encode_to_lists(forgetful_encoder, texts) == [
        token_ids(text) for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encodes_edge_cases_with_word_and_byte_bpe(name):
    encoder, texts = make_encoder(name), [
        text or "" for _, text in make_edge_case_documents()
    ]
    texts += ["y" * 16, "y" * 17, "y" * 16 + "z", "y\x00", "y"]
    for _ in range(2):
        assert encode_to_lists(encoder, texts) == [
            token_ids(text, name) for text in texts
        ]


def make_token_blocks():
    rng = np.random.default_rng(1)
    blocks = [
        np.full(IDS_PER_BLOCK, 7),
        np.arange(IDS_PER_BLOCK) * 255,
        rng.integers(0, 200_000, IDS_PER_BLOCK),
        np.resize(rng.integers(0, 50_000, 37), IDS_PER_BLOCK),
        np.where(
            rng.random(IDS_PER_BLOCK) < 0.99, 3, rng.integers(0, 999, IDS_PER_BLOCK)
        ),
        *[
            rng.zipf(1.3, size) % 49_408
            for size in (1, 2, 63, 64, 65, 2049, IDS_PER_BLOCK)
        ],
    ]
    return [block.astype(np.uint32) for block in blocks]


def test_blocks_round_trip_regardless_of_batching():
    blocks = make_token_blocks()
    encoded = [*encode_blocks(blocks), *encode_blocks(blocks[5:9])]
    assert encoded[-4:] == encoded[5:9]
    blocks += blocks[5:9]
    for indices in (range(len(blocks)), [3], [13, 11, 0, 0]):
        decoded = decode_blocks([encoded[index] for index in indices])
        assert [ids.tolist() for ids in decoded] == [
            blocks[index].tolist() for index in indices
        ]


def bits_per_id(ids):
    (encoded,) = encode_blocks([np.array(ids[:IDS_PER_BLOCK], np.uint32)])
    return 8 * len(encoded) / IDS_PER_BLOCK


def test_each_context_order_improves_compression():
    rng = random.Random(2)
    order2_ids = [0, 1]
    while len(order2_ids) < IDS_PER_BLOCK:
        order2_ids.append((order2_ids[-1] + 14 * order2_ids[-2]) % 17)
    order1_ids = [
        token_id
        for first in rng.choices(range(16), k=IDS_PER_BLOCK)
        for token_id in (first, 100 + first)
    ]
    assert bits_per_id(rng.choices(range(17), k=IDS_PER_BLOCK)) == pytest.approx(
        np.log2(17), abs=0.25
    )
    assert bits_per_id(rng.choices(range(17), [200] + [1] * 16, k=IDS_PER_BLOCK)) < 1.2
    assert bits_per_id(order1_ids) < 3.2
    assert bits_per_id(order2_ids) < 1.5


def test_detects_bit_flip_in_any_byte():
    (encoded,) = encode_blocks([np.arange(20, dtype=np.uint32)])
    for offset in range(len(encoded)):
        # Simulate corruption by flipping one bit.
        with pytest.raises(CorruptBlockError):
            list(
                decode_blocks(
                    [
                        encoded[:offset]
                        + bytes([encoded[offset] ^ 4])
                        + encoded[offset + 1 :]
                    ]
                )
            )


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("blockflow.llm.token_files._BLOCKS_SIDE_BY_SIDE", 2)
    monkeypatch.setattr("blockflow.llm.token_files._IDS_PER_BATCH", 3000)
    rows = make_edge_case_documents() + [
        (100 + n, generate_prose(n, 300)) for n in range(60)
    ]
    output_dir = str(tmp_path / "my tokens 100%")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    manifest = write_token_files(documents(session, rows), output_dir).collect()
    # Simulate a partial file left by a lost executor.
    Path(output_dir, "00000000-lost.tokens").write_bytes(b"half a file")

    actual_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert len(manifest) > 3
    assert [row.doc_id for row in actual_rows] == [
        doc_id for doc_id, _ in sort_rows(rows)
    ]
    assert [row.start for row in actual_rows] == list(
        accumulate((row.n_tokens for row in actual_rows[:-1]), initial=0)
    )
    assert sort_rows(
        (row.doc_id, bytes(row.ids), row.n_tokens) for row in actual_rows
    ) == sort_rows(
        (doc_id, pack_token_ids(token_ids(text)), len(token_ids(text)))
        for doc_id, text in rows
    )
    assert sum(entry.n_bytes for entry in manifest) < 1.2 * sum(
        entry.n_tokens for entry in manifest
    )


def test_rejects_existing_output_and_corrupt_file(spark, tmp_path):
    corpus_df = documents(spark, [(1, generate_prose(1))])
    (entry,) = write_token_files(corpus_df, str(tmp_path)).collect()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(corpus_df, str(tmp_path))
    # Simulate corruption by flipping one bit.
    content = (tmp_path / entry.file).read_bytes()
    (tmp_path / entry.file).write_bytes(
        content[:100] + bytes([content[100] ^ 1]) + content[101:]
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()
