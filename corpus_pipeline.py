"""Build training sequences from raw documents: quality filtering, deduplication, decontamination and packing.

Each stage consumes the previous stage's output. Results are materialized as Parquet, so losing an executor requires
recomputing at most one stage. All stages except the last only filter rows, preserving their schema and values.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from blockflow.llm.corpus import read_corpus_table
from blockflow.llm.decontamination import drop_contaminated
from blockflow.llm.packing import pack_documents
from blockflow.llm.quality import QualityClassifier, drop_low_quality
from blockflow.llm.simhash import drop_near_duplicates
from blockflow.scratch import materialize
from blockflow.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on ``docs`` and drop low-quality, null and empty texts. Duplicate rows get the same decision."""
    return drop_low_quality(docs, QualityClassifier.fit(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id (nulls last)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Empty text yields one EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty DataFrame."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
