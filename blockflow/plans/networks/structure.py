"""Network structure: cohesion metrics for each metro's visit network, and contacts between counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.geoid import BLOCK_GROUP, COUNTY, parent_geoid, pad_geoid
from blockflow.functions.months import Period
from blockflow.operators.cohesion import compute_cohesion_metrics
from blockflow.operators.flows import HOME, metro_entries, explode_record_origins
from blockflow.operators.mixing import compute_homogeneous_contacts
from blockflow.plans.dataset import HOME_MONTHS, Dataset
from blockflow.scratch import staged

_N_IDS = 10**BLOCK_GROUP


def metro_network_structure(
    spark: SparkSession, data_dir: str, period: Period = HOME_MONTHS
) -> DataFrame:
    """Compute core-periphery metrics for each block group in its metro's monthly visit network.

    Two block groups are linked if there is any flow between them that month. ``triangles`` counts the pairs of a
    node's neighbours that are also linked, and ``clustering`` is their share of all its neighbour pairs.
    ``core_number`` is the largest k for which the node is in the k-core, a subgraph of minimum degree k.
    """
    data = Dataset(spark, data_dir)
    # Only the existence of a flow matters here, so there is no need to resolve conflicting counts.
    entries = metro_entries(data.pattern_lines(period), data.metro_lookup()).filter(
        "origin != destination"
    )
    # A node id encodes a block group in one month: the month index followed by the GEOID digits.
    month_offset = (F.year("month") * 12 + F.month("month")).cast("long") * _N_IDS
    edges = entries.select(
        "month",
        "msa",
        (month_offset + F.least("origin", "destination")).alias("a"),
        (month_offset + F.greatest("origin", "destination")).alias("b"),
    )
    with staged(
        edges.distinct().select(F.struct("month", "msa").alias("graph"), "a", "b")
    ) as distinct_edges:
        nodes = compute_cohesion_metrics(distinct_edges)
    geoid = pad_geoid(F.col("node") % _N_IDS).alias("geoid")
    return nodes.select(
        "graph.month",
        geoid,
        "graph.msa",
        "degree",
        "triangles",
        "clustering",
        "core_number",
    )


def county_contact_matrix(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Estimate yearly contacts between residents of each county pair who visit the same places, for exposure studies.

    Uses the latest record per place and month, skips uncategorised places, and assumes homogeneous mixing among
    visitors of known origin. Each pair appears once, with the smaller code as ``county``, and self-pairs are included,
    so contacts over all rows involving a county sum to its visitors. ``n_records`` counts the records in which the
    pair co-occurs.
    """
    records = (
        Dataset(spark, data_dir)
        .current_patterns("category", HOME, period=period)
        .dropna(subset="category")
    )
    visits = explode_record_origins(records).withColumns(
        {"year": F.year("month"), "group": parent_geoid(F.col("origin"), COUNTY)}
    )
    return compute_homogeneous_contacts(visits, ["place_id", "month"], ["year"]).select(
        "year",
        pad_geoid(F.col("group"), COUNTY).alias("county"),
        pad_geoid(F.col("other_group"), COUNTY).alias("other_county"),
        F.col("n_gatherings").alias("n_records"),
        "contacts",
    )
