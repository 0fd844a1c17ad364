"""Accessibility and spatial clustering of places."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockflow.functions.geoid import pad_geoid
from blockflow.functions.months import Period
from blockflow.functions.taxonomy import CATEGORIES
from blockflow.operators.access import count_within_radii, find_nearest_places
from blockflow.operators.clusters import density_clusters
from blockflow.operators.coverage import greedy_cover, join_sites_within_radius
from blockflow.operators.graphs import hops_to_sources
from blockflow.operators.metros import with_metro
from blockflow.plans.dataset import STUDY_MONTHS, Dataset
from blockflow.scratch import materialize, materialize_all, staged


def places_within_reach(
    spark: SparkSession, data_dir: str, radii_km: Sequence[int] = (1, 5)
) -> DataFrame:
    """Count places per category within each radius of every block group's internal point.

    The default radii represent a walk and a short drive. Each place is counted once, at the location in its latest
    record. Distances are great-circle distances and ignore boundaries.
    """
    data = Dataset(spark, data_dir)
    radii = {f"within_{radius}km": radius for radius in radii_km}
    counts = count_within_radii(data.centres(), data.mapped_places(), radii)
    all_keys = data.centres().select(
        "geoid", F.explode(F.lit(list(CATEGORIES))).alias("category")
    )
    filled_counts = all_keys.join(counts, ["geoid", "category"], "left").fillna(
        0, list(radii)
    )
    return filled_counts.withColumn("geoid", pad_geoid(F.col("geoid")))


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every block group's nearest place of each category and its distance, which reveals underserved areas.

    There is no limit to the distance. Among places at one position, the smallest ``place_id`` wins.
    """
    data = Dataset(spark, data_dir)
    return find_nearest_places(data.centres(), data.mapped_places()).withColumn(
        "geoid", pad_geoid(F.col("geoid"))
    )


def hops_to_health_care(
    spark: SparkSession, data_dir: str, category: str = "Health"
) -> DataFrame:
    """For each block group, find the closest one with a place of ``category``, by hops in the adjacency graph.

    ``hops`` and ``served_by`` are null where none is reachable, such as on an unserved island.
    """
    data = Dataset(spark, data_dir)
    sources = data.supply().filter(F.col("category") == category).select("destination")
    reachable = hops_to_sources(data.neighbours().select("geoid", "neighbour"), sources)
    block_groups = data.centres().join(
        reachable.withColumnRenamed("node", "geoid"), "geoid", "left"
    )
    return block_groups.select(
        pad_geoid(F.col("geoid")).alias("geoid"),
        F.col("hops").cast("int"),
        pad_geoid(F.col("source")).alias("served_by"),
    )


def site_new_places(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_MONTHS,
    n_sites: int = 10,
    radius_km: float = 5.0,
) -> DataFrame:
    """Select sites for new places per metro and category by greedy maximum coverage of unserved demand.

    A block group's demand is its total visitor outflow. It is unserved if no place of the category or selected site
    lies within ``radius_km`` of its internal point. Every block group in the metro is a candidate. Sites are selected
    one at a time by demand ``gained``, with ties going to the smaller id. ``unserved`` is the demand left after each.
    """
    data = Dataset(spark, data_dir)
    market_keys = ["msa", "category"]
    centres, demand = materialize_all(
        with_metro(data.centres(), data.metro_lookup(), "geoid").dropna(subset="msa"),
        data.flow_parts(period)
        .groupBy(F.col("origin").alias("geoid"))
        .agg(F.sum("visitors").alias("demand")),
    )
    origins = centres.join(demand, "geoid")
    served = count_within_radii(
        origins, data.mapped_places(), {"in_reach": radius_km}
    ).filter("in_reach > 0")
    demand_points = origins.withColumn("category", F.explode(F.lit(list(CATEGORIES))))
    clients = materialize(
        demand_points.join(
            served, ["geoid", "category"], "left_anti"
        ).withColumnRenamed("geoid", "client")
    )
    within_radius = join_sites_within_radius(
        clients, centres.withColumnRenamed("geoid", "site"), radius_km, ["msa"]
    )
    with staged(
        within_radius.select(*market_keys, "site", "client", "demand")
    ) as candidates:
        selected_sites = greedy_cover(candidates, market_keys, n_sites)

    cumulative_gain = F.sum("gained").over(
        Window.partitionBy(*market_keys).orderBy("site_rank")
    )
    return selected_sites.join(
        clients.groupBy(*market_keys).agg(F.sum("demand").alias("demand")), market_keys
    ).select(
        *market_keys,
        "site_rank",
        pad_geoid(F.col("site")).alias("geoid"),
        "gained",
        (F.col("demand") - cumulative_gain).alias("unserved"),
    )


def place_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = 0.25, min_places: int = 4
) -> DataFrame:
    """Identify commercial districts by DBSCAN clustering of current places, ignoring census boundaries.

    A core place has at least ``min_places`` within ``radius_km``, including itself. Connected core places form a
    cluster, labelled by its smallest core id. A border place joins the cluster with the smallest label within the
    radius, and all other places are noise.
    """
    return density_clusters(
        Dataset(spark, data_dir).mapped_places(), radius_km, min_places
    )
