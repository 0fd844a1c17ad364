"""Maximum coverage: select a limited number of sites that cover as much demand as possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.functions.sphere import chord, arc_to_chord_km
from blockflow.operators import tiles
from blockflow.scratch import IterationCheckpoint


def join_sites_within_radius(
    clients: DataFrame,
    sites: DataFrame,
    radius_km: float,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Join each client to every ``site`` within ``radius_km`` of its ``position`` that matches on ``join_keys``."""
    indexed_sites = tiles.with_containing_cube(
        sites.select(*join_keys, "site", F.col("position").alias("spot")),
        "spot",
        radius_km,
    )
    candidates = tiles.explode_nearby_cubes(clients, "position", radius_km).join(
        indexed_sites, [*join_keys, "cube"]
    )
    return candidates.filter(
        chord("position", "spot") <= arc_to_chord_km(radius_km)
    ).select(*clients.columns, "site")


def greedy_cover(
    candidates: DataFrame, group_keys: Sequence[str], n_sites: int
) -> DataFrame:
    """Select up to ``n_sites`` per group, returning each ``site``, its ``site_rank`` and the demand ``gained``.

    ``candidates`` must be materialized, with one row per ``group_keys``, integer ``site`` and ``client`` it covers,
    and that client's positive ``demand``. Each iteration selects the site with the most uncovered demand in each group,
    breaking ties by the smaller id. The result covers at least 1 - 1/e of the optimum.
    """
    if n_sites < 1:
        raise ValueError("n_sites must be at least 1")
    checkpoint = IterationCheckpoint()
    selected = checkpoint.replace(_select_best_sites(candidates, group_keys, 1))
    for rank in range(2, n_sites + 1):
        covered = candidates.join(selected, [*group_keys, "site"], "left_semi")
        best = _select_best_sites(
            candidates.join(covered, [*group_keys, "client"], "left_anti"),
            group_keys,
            rank,
        )
        selected, metrics = checkpoint.replace_measured(
            selected.unionByName(best), last=F.max("site_rank")
        )
        if metrics["last"] != rank:
            break
    return selected


def _select_best_sites(
    candidates: DataFrame, group_keys: Sequence[str], rank: int
) -> DataFrame:
    gains = candidates.groupBy(*group_keys, "site").agg(F.sum("demand").alias("gained"))
    best = gains.groupBy(*group_keys).agg(
        F.min(F.struct(-F.col("gained"), "site", "gained")).alias("best")
    )
    return best.select(
        *group_keys, F.lit(rank).alias("site_rank"), "best.site", "best.gained"
    )
