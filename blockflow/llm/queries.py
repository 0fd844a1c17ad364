"""Queries that run each corpus operator on the tables in a data directory, using production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.llm.capture_index import build_index, find_captures
from blockflow.llm.corpus import read_corpus_table, create_local_df
from blockflow.llm.decontamination import find_leaks
from blockflow.llm.lm_scoring import CorpusModel
from blockflow.llm.packing import pack_documents
from blockflow.llm.quality import QualityClassifier, score_quality
from blockflow.llm.sharding import shard_documents
from blockflow.llm.simhash import near_duplicate_groups
from blockflow.llm.token_files import read_token_files, write_token_files
from blockflow.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from blockflow.llm.warc import read_records, write_archives
from blockflow.scratch import create_scratch_folder

# Crawl policy rules as (verdict, host, path).
CRAWL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains a benchmark item, with the item and the fraction of it that matches."""
    return find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the crawl rule applied to it, and the verdict."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        create_local_df(spark, CRAWL_RULES, RULE_SCHEMA),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, then read back each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark)
    write_token_files(read_corpus_table(spark, data_dir, "documents"), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index the pages, then look up every URL and return metadata for the matching records."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = create_scratch_folder(spark)
    index_dir = create_scratch_folder(spark)
    build_index(write_archives(pages, archive_dir), index_dir)
    return read_records(find_captures(pages, index_dir), archive_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``keep`` flag from a classifier trained on weak labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_quality(documents, QualityClassifier.fit(documents))


def language_model_scores(
    spark: SparkSession, data_dir: str, n_folds: int = 7, held_out_fold: int = 2
) -> DataFrame:
    """Return each document's probability under language models trained on the corpus with one fold held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(
        held_out_fold
    )
    scores = CorpusModel.fit(documents.filter(~is_held_out)).score(documents)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, co-locating duplicates.

    ``law`` names the balancing criterion, which is always ``rows``. Changing the shard count recomputes the layout, so
    ``grown_shard`` cannot be known in advance and is null.
    """
    return shard_documents(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return each piece's checksum, sequence and offset."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), with_ids=False
    )
