"""Delineate regions from the study year's flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.expressions import ratio, sum_where
from blockflow.functions.geoid import pad_geoid
from blockflow.functions.months import Period
from blockflow.operators.agglomeration import agglomerate, modularity_gain
from blockflow.operators.districts import build_districts
from blockflow.operators.flows import links
from blockflow.operators.graphs import connected_components
from blockflow.operators.joins import join_aggregates, with_group_aggregates
from blockflow.operators.metros import with_metro, filter_intra_metro_flows
from blockflow.plans.dataset import STUDY_MONTHS, Dataset
from blockflow.scratch import materialize, materialize_all


def flow_components(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTHS,
    min_percent: int = 5,
) -> DataFrame:
    """Find local markets as the connected components of strong flows, ignoring direction.

    A flow is strong if it makes up at least ``min_percent`` of both its origin's outflow and its destination's inflow.
    ``component`` is the smallest id in the market. A block group with no strong flows forms a singleton component.
    """
    flows = materialize(links(Dataset(spark, data_dir).flow_parts(period)))
    outflows = flows.groupBy("origin").agg(F.sum("visitors").alias("sent"))
    inflows = flows.groupBy("destination").agg(F.sum("visitors").alias("received"))
    is_strong = F.col("visitors") * 100 >= F.greatest("sent", "received") * min_percent
    edges = join_aggregates(
        join_aggregates(flows, inflows, ["destination"]), outflows, ["origin"]
    ).filter(is_strong)

    components = connected_components(edges.select("origin", "destination"))
    nodes = flows.select(
        F.explode(F.array("origin", "destination")).alias("node")
    ).distinct()
    return nodes.join(
        with_group_aggregates(components, ["component"], size=F.count("*")),
        "node",
        "left",
    ).select(
        pad_geoid(F.col("node")).alias("geoid"),
        pad_geoid(F.coalesce("component", "node")).alias("component"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def flow_communities(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTHS
) -> DataFrame:
    """Detect communities in each metro's visit network and report the resulting modularity.

    Starting from single block groups, communities greedily merge with their best neighbour until no merge increases
    modularity, so each is connected by its internal flows. ``community`` is the smallest member id.
    """
    flow_parts = (
        Dataset(spark, data_dir)
        .metro_flow_parts(period)
        .withColumn("contact", F.lit(0))
    )
    edges = materialize(_to_undirected_edges(flow_parts))
    members = materialize(agglomerate(edges, modularity_gain()))
    return members.join(modularity(edges, members), "graph").select(
        pad_geoid(F.col("node")).alias("geoid"),
        F.col("graph").alias("msa"),
        pad_geoid(F.col("group")).alias("community"),
        "modularity",
    )


def modularity(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the weighted ``modularity`` of each ``graph`` for the community assignments in ``members``."""
    for side in "ab":
        edges = edges.join(
            members.select(
                F.col("node").alias(side), F.col("group").alias(f"group_{side}")
            ),
            side,
        )
    weight = F.col("weight").cast("double")
    degree = F.col("degree")
    return (
        edges.withColumn("group", F.explode(F.array("group_a", "group_b")))
        .groupBy("graph", "group")
        .agg(
            F.sum(weight).alias("degree"),
            sum_where(F.col("group_a") == F.col("group_b"), weight).alias("inside"),
        )
        .groupBy("graph")
        .agg(
            (
                F.sum("inside") / F.sum(degree)
                - F.sum(degree * degree) / F.pow(F.sum(degree), 2)
            ).alias("modularity")
        )
    )


def contiguous_flow_regions(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTHS,
    max_size: int = 25,
) -> DataFrame:
    """Build contiguous planning districts of at most ``max_size`` block groups with high self-containment.

    Every block group in a metro belongs to exactly one district, labelled by its smallest id. Adjacent districts with
    the most visits per pair of members are merged until no two that share an edge fit within the size limit. Block
    groups are then reassigned across borders where that increases internal visits and preserves contiguity.
    ``containment`` is the share of residents' intra-metro visits that stay within their district.
    """
    data = Dataset(spark, data_dir)
    lookup, flows, neighbours = materialize_all(
        data.metro_lookup(), links(data.flow_parts(period)), data.neighbours()
    )
    borders = neighbours.filter("shares_edge AND geoid < neighbour").selectExpr(
        "geoid AS origin", "neighbour AS destination", "0 AS visitors", "1 AS contact"
    )
    edges = materialize(
        _to_undirected_edges(
            filter_intra_metro_flows(
                flows.withColumn("contact", F.lit(0)).union(borders), lookup
            )
        )
    )

    districts = build_districts(edges, max_size).withColumnRenamed("node", "geoid")
    in_metros = (
        with_metro(data.centres(), lookup, "geoid")
        .dropna(subset="msa")
        .join(districts, "geoid", "left")
    )
    members = materialize(
        in_metros.select("geoid", "msa", F.coalesce("group", "geoid").alias("region"))
    )
    regions = members.select("geoid", "region")
    visits = (
        filter_intra_metro_flows(flows, lookup)
        .join(regions.toDF("origin", "region"), "origin")
        .join(regions.toDF("destination", "visited"), "destination")
        .groupBy("region")
        .agg(
            sum_where(F.col("visited") == F.col("region"), F.col("visitors")).alias(
                "internal_visitors"
            ),
            F.sum("visitors").alias("resident_visitors"),
        )
    )
    sizes = regions.groupBy("region").agg(F.count("*").alias("region_size"))
    return members.join(
        sizes.join(visits, "region", "left").fillna(0), "region"
    ).select(
        pad_geoid(F.col("geoid")).alias("geoid"),
        "msa",
        pad_geoid(F.col("region")).alias("region"),
        "region_size",
        "internal_visitors",
        "resident_visitors",
        ratio(F.col("internal_visitors"), F.col("resident_visitors")).alias(
            "containment"
        ),
    )


def _to_undirected_edges(flows: DataFrame) -> DataFrame:
    endpoints = F.least("origin", "destination").alias("a"), F.greatest(
        "origin", "destination"
    ).alias("b")
    return (
        flows.filter(F.col("origin") != F.col("destination"))
        .groupBy(F.col("msa").alias("graph"), *endpoints)
        .agg(F.sum("visitors").alias("weight"), F.sum("contact").alias("contact"))
    )
