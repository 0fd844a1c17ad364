"""Flow-based similarity between block groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.geoid import pad_geoid
from blockflow.functions.months import Period
from blockflow.operators.flows import links
from blockflow.operators.propagation import embed_nodes
from blockflow.operators.similarity import find_top_k_similar
from blockflow.plans.dataset import STUDY_MONTHS, Dataset


def similar_catchments(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTHS, k: int = 5
) -> DataFrame:
    """Find each destination's top ``k`` matches by cosine similarity of their visitor counts per home block group.

    Only destinations that share an origin are compared, so a destination may have fewer than ``k`` rows. Both the
    search and the similarity scores are exact.
    """
    return find_top_k_similar(
        links(Dataset(spark, data_dir).flow_parts(period)), k
    ).select(
        pad_geoid(F.col("destination")).alias("poi_cbg"),
        pad_geoid(F.col("other")).alias("similar_cbg"),
        "similarity",
        F.col("rank").alias("match_rank"),
    )


def block_group_embeddings(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTHS,
    dimensions: int = 32,
) -> DataFrame:
    """Compute a unit-length embedding for each block group with flows. Dot products measure visit similarity.

    Use the embeddings as features or to find comparable neighbourhoods. They are also comparable across periods,
    because a block group's initial vector depends only on its id.
    """
    embeddings = embed_nodes(
        links(Dataset(spark, data_dir).flow_parts(period)), dimensions
    )
    return embeddings.select(pad_geoid(F.col("node")).alias("geoid"), "embedding")
