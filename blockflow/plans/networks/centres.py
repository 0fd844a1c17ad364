"""Identify the block groups that are activity centres in the study year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.geoid import pad_geoid
from blockflow.functions.months import Period
from blockflow.operators.flows import links
from blockflow.operators.graphs import resolve_roots
from blockflow.operators.metros import with_metro, filter_intra_metro_flows
from blockflow.operators.propagation import pagerank
from blockflow.plans.dataset import STUDY_MONTHS, Dataset
from blockflow.scratch import materialize, materialize_all

SIGNIFICANT_Z = 1.96


def block_group_pagerank(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTHS
) -> DataFrame:
    """Compute each block group's weighted PageRank in the national visit network.

    ``score`` is the stationary probability of a random walk that follows visits from origin to destination and
    teleports to a random node 15% of the time. Self-loops (visits within one block group) are ignored.
    """
    scores = pagerank(links(Dataset(spark, data_dir).flow_parts(period)))
    return scores.select(pad_geoid(F.col("node")).alias("geoid"), "score")


def dominant_flow_regions(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTHS
) -> DataFrame:
    """Build the hierarchy of centres within each metro from dominant flows.

    A block group's parent is its top destination by visitors, provided that destination has a higher inflow than the
    block group itself. Its centre is the root of the resulting tree.
    """
    flows = materialize(links(Dataset(spark, data_dir).metro_flow_parts(period)))
    inflows = flows.groupBy(F.col("destination").alias("node")).agg(
        F.sum("visitors").alias("inflow")
    )
    top_destinations = (
        flows.filter(F.col("origin") != F.col("destination"))
        .groupBy(F.col("origin").alias("node"))
        .agg(
            F.min_by("destination", F.struct(-F.col("visitors"), "destination")).alias(
                "favourite"
            )
        )
        .join(inflows.toDF("favourite", "favourite_inflow"), "favourite")
    )
    parent = F.when(
        F.col("favourite_inflow") > F.col("inflow"), F.col("favourite")
    ).alias("parent")
    forest = (
        inflows.join(top_destinations, "node", "full")
        .fillna(0, "inflow")
        .select("node", "inflow", parent)
    )
    return resolve_roots(forest).select(
        pad_geoid(F.col("node")).alias("geoid"),
        "inflow",
        pad_geoid(F.col("parent")).alias("parent"),
        pad_geoid(F.col("root")).alias("centre"),
        "depth",
    )


def inflow_hot_spots(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTHS
) -> DataFrame:
    """Flag neighbourhoods with significantly higher inflow than the rest of their metro, using Getis-Ord Gi*.

    A block group's neighbourhood consists of itself and the adjacent block groups in the same metro.
    """
    data = Dataset(spark, data_dir)
    lookup = data.metro_lookup()
    flows = filter_intra_metro_flows(data.flow_parts(period), lookup)
    inflows = flows.groupBy(F.col("destination").alias("geoid")).agg(
        F.sum("visitors").alias("visitors")
    )
    in_metros = with_metro(data.centres().select("geoid"), lookup, "geoid").dropna(
        subset="msa"
    )
    block_groups, neighbours = materialize_all(
        in_metros.join(inflows, "geoid", "left").fillna(0), data.neighbours()
    )

    neighbour_totals = (
        neighbours.join(
            block_groups.withColumnRenamed("geoid", "neighbour"), "neighbour"
        )
        .groupBy("geoid", "msa")
        .agg(F.count("*").alias("n_around"), F.sum("visitors").alias("visitors_around"))
    )
    metro_stats = block_groups.groupBy("msa").agg(
        F.count("*").alias("n"),
        F.avg("visitors").alias("mean"),
        F.stddev_pop("visitors").alias("spread"),
    )
    n = F.col("n")
    mean = F.col("mean")
    stddev = F.col("spread")
    k = F.col("n_around") + 1
    local_sum = F.col("visitors_around") + F.col("visitors")
    z_score = F.when(
        (stddev > 0) & (k < n),
        (local_sum - k * mean) / (stddev * F.sqrt(k * (n - k) / (n - 1))),
    )
    return (
        block_groups.join(neighbour_totals, ["geoid", "msa"], "left")
        .fillna(0, ["n_around", "visitors_around"])
        .join(metro_stats, "msa")
        .select(
            pad_geoid(F.col("geoid")).alias("geoid"),
            "msa",
            "visitors",
            k.alias("n_nearby"),
            local_sum.alias("nearby_visitors"),
            z_score.alias("z_score"),
            F.coalesce(z_score >= SIGNIFICANT_Z, F.lit(False)).alias("hot"),
        )
    )
