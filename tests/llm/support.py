"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import struct
import zlib
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import arrow_table, create_df

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string"}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
ITEMS_SCHEMA = {"item_id": "bigint", "text": "string"}

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "document Fingerprint component size shard slot position length ids host path rule payload key item shingles "
    "votes quality_score keep count row gram word"
).split()

_SYLLABLES = "ba ko mi ren tal su ve dor ni pa lé gu ster on ix".split()
_FUNCTION_WORDS = "the of and to a in is it".split()


def generate_prose(seed, n_words=120, words_per_line=40):
    """Generate sentences of synthetic words, with function words, commas and line breaks to mimic real prose."""
    rng = random.Random(seed)
    text = ""
    starts_sentence = True
    for position in range(1, n_words + 1):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word
        ends_line = position % words_per_line == 0
        punctuation = (
            "."
            if ends_line or position % 10 == 0
            else "," if rng.random() < 0.06 else ""
        )
        text += (
            (word.capitalize() if starts_sentence else word)
            + punctuation
            + ("\n" if ends_line else " ")
        )
        starts_sentence = punctuation == "."
    return text.strip()


def make_edge_case_documents():
    """Return rows covering null, empty, blank, very long and duplicate texts, null and duplicate IDs, and duplicate rows."""
    return [
        (-5, generate_prose("negative")),
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, "Two  words\n"),
        (
            6,
            "ÉCOLE Straße İstanbul ΟΔΟΣ 😀 e\u0301 漢字\u00a0x\x1cy\x00z it's 3.14 \a!",
        ),
        (7, generate_prose("long", 30_000)),
        (8, generate_prose("copy")),
        (9, generate_prose("copy")),
        (10, generate_prose("twice")),
        (10, generate_prose("twice")),
        (11, generate_prose("one id")),
        (11, generate_prose("two texts")),
        (None, generate_prose("no id")),
        (None, None),
        (2**63 - 1, "A <|endoftext|> b <|ENDOFTEXT|>"),
    ]


def documents(spark, rows, n_partitions=3):
    return with_conflicting_columns(
        create_df(spark, rows, **DOCUMENTS_SCHEMA).repartition(n_partitions)
    )


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, **PAGES_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def write_corpus(data_dir, **rows_by_table):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "pages": PAGES_SCHEMA,
        "benchmark": ITEMS_SCHEMA,
    }.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def sort_rows(rows):
    """Return the rows as tuples, sorted in the same order as ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(text, name="word_bpe_49k.json"):
    """Encode the full text directly with the ``tokenizers`` library and append the EOS token ID."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def token_ids_crc32(ids):
    return zlib.crc32(pack_token_ids(ids))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return any(
        name in get_executed_plan(df) for name in ("EvalPython", "MapInArrow", "Pandas")
    )
