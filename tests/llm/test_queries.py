"""End-to-end tests for the corpus queries and pipeline."""

import inspect
import zlib

import duckdb
import pytest

import corpus_pipeline
from blockflow.crosscheck import build_sql_query
from blockflow.llm import queries
from blockflow.scratch import materialize
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    pack_token_ids,
    generate_prose,
    token_ids,
    write_corpus,
)
from tests.llm.test_quality import junk
from tests.llm.test_warc import ROWS as ODD_PAGES
from tests.support import assert_tables_equal, collect_sorted_rows

QUERIES = [
    func
    for _, func in inspect.getmembers(queries, inspect.isfunction)
    if func.__module__ == queries.__name__
]


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.archived_pages])
def test_page_queries_match_reference_sql(spark, tmp_path, sample_dir, query):
    sample_rows = (
        duckdb.read_parquet(f"{sample_dir}/pages.parquet")
        .select("page_id, url, html")
        .fetchall()
    )
    data_dir = write_corpus(
        tmp_path,
        pages=ODD_PAGES + [(1000 + page_id, *rest) for page_id, *rest in sample_rows],
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        assert_tables_equal(
            query(spark, data_dir).toArrow(),
            connection.sql(build_sql_query(query.__name__)).to_arrow_table(),
        )


def test_held_out_fold_is_excluded_from_training(spark, tmp_path):
    rows = [(doc_id, f"word{doc_id}") for doc_id in (None, *range(30))]
    held_out_by_id = {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, _ in rows
    }
    scores_df = queries.language_model_scores(
        spark, write_corpus(tmp_path, documents=rows)
    )
    n_train_tokens = 2 * sum(not is_held_out for is_held_out in held_out_by_id.values())
    assert collect_sorted_rows(
        scores_df, "doc_id", "held_out", "n_known", "train_tokens"
    ) == [
        (doc_id, is_held_out, 1 if is_held_out else 2, n_train_tokens)
        for doc_id, is_held_out in held_out_by_id.items()
    ]


def test_model_outperforms_baseline_on_predictable_held_out_text(spark, tmp_path):
    # These synthetic words differ only in their first letter, five bytes before the next word.
    words = [f"{letter}ing" for letter in "bcdfghjk"]
    rows = [
        (doc_id, " ".join(words[(doc_id + i) % 8] for i in range(60)))
        for doc_id in range(40)
    ]
    held_out_rows = (
        queries.language_model_scores(spark, write_corpus(tmp_path, documents=rows))
        .filter("held_out")
        .collect()
    )
    assert held_out_rows and all(
        row.score > row.base_score / 2 for row in held_out_rows
    )


def test_each_pipeline_stage_drops_expected_rows(spark, tmp_path):
    benchmark_item = generate_prose("item", 25)
    clean = [(100 + n, generate_prose(n, 100 + n)) for n in range(120)]
    low_quality = [(300 + n, junk(n)) for n in range(24)]
    duplicates = [
        (400 + n, text.replace("\n", "  ")) for n, (_, text) in enumerate(clean[:9])
    ]
    contaminated = [
        (500 + n, f"{generate_prose(f'leak {n}')} {benchmark_item}") for n in range(4)
    ]
    data_dir = write_corpus(tmp_path, benchmark=[(1, benchmark_item), (2, None)])
    docs_df = documents(
        spark,
        make_edge_case_documents() + clean + low_quality + duplicates + contaminated,
    )

    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [clean + duplicates + contaminated, clean + contaminated, clean],
    ):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes and set(docs_df.collect()) < set(
            input_df.collect()
        )
        assert collect_sorted_rows(
            docs_df.filter("doc_id BETWEEN 100 AND 999"), "doc_id", "text"
        ) == sort_rows(expected)

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    expected_first_chunks = [
        (doc_id, pack_token_ids(token_ids(text)[:4096]))
        for doc_id, text in collect_sorted_rows(docs_df, "doc_id", "text")
    ]
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id", "ids"
    ) == sort_rows(expected_first_chunks)
