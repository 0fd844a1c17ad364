"""Estimate flows censored by the vendor's privacy rule, which suppresses counts of 1 and reports 2 to 4 as 4."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockflow.functions.expressions import bucket_lower_bound, ratio
from blockflow.functions.geoid import pad_geoid, parse_geoid
from blockflow.functions.months import Period
from blockflow.functions.origin_maps import PRIVACY_FLOOR
from blockflow.operators.flows import HOME
from blockflow.operators.joins import join_aggregates, with_group_aggregates
from blockflow.operators.maps import explode_distinct_entries, with_map_tokens
from blockflow.plans.dataset import HOME_MONTHS, Dataset
from blockflow.plans.travel.distances import BAND_STARTS_KM
from blockflow.scratch import materialize, materialize_all

# Smoothing pseudo-count, in reports, that shrinks each distance band's estimate towards its category's.
_PRIOR_REPORTS = 50
_EPSILON = 1e-6
_STRATUM_KEY = ["category", "band"]
_TARGET_KEY = ["month", "category", "destination"]


def estimate_censored_flows(
    spark: SparkSession, data_dir: str, period: Period = HOME_MONTHS
) -> DataFrame:
    """Return estimates of the uncensored monthly home flows alongside the counts reported in the current records.

    ``estimated_visitors`` replaces each of the ``n_floor_reports`` with its expected value and adds the expected
    suppressed visitors (``hidden_visitors``). A flow may consist entirely of suppressed visitors. Those that cannot be
    allocated to an origin are returned in one row per destination with a null origin.
    """
    dataset = Dataset(spark, data_dir)
    records = dataset.current_patterns(
        "category", "destination", "raw_visitor_counts", HOME, period=period
    )
    entries = explode_distinct_entries(
        with_map_tokens(records.dropna(subset=["category", "destination"]), HOME),
        keep_empty=True,
    )
    reports = entries.withColumn("origin", parse_geoid(F.col("key")))
    return estimate_uncensored_flows(
        dataset.with_distance(reports, keep_unknown=True)
    ).select(
        "month",
        pad_geoid(F.col("origin")).alias(HOME),
        "category",
        pad_geoid(F.col("destination")).alias("poi_cbg"),
        "reported_visitors",
        "n_floor_reports",
        "hidden_visitors",
        "estimated_visitors",
    )


def estimate_uncensored_flows(reports: DataFrame) -> DataFrame:
    """Estimate flows from one row per place, month and reported origin, with its ``km`` and ``raw_visitor_counts``.

    A null ``origin`` indicates a foreign or invalid origin, or an empty map if ``visitors`` is also null.
    """
    band = F.coalesce(bucket_lower_bound(F.col("km"), BAND_STARTS_KM), F.lit(-1)).alias(
        "band"
    )
    reports = materialize(
        reports.select(
            "place_id", *_TARGET_KEY, "origin", "visitors", "raw_visitor_counts", band
        )
    )
    is_at_floor = F.col("visitors") == PRIVACY_FLOOR
    reports = reports.join(
        _fit_small_count_model(reports), _STRATUM_KEY, "left"
    ).withColumns(
        {
            "expected": F.when(is_at_floor, F.col("floor_mean")).otherwise(
                F.col("visitors")
            ),
            "lone": F.when(is_at_floor, F.col("lone_per_floor")).otherwise(0.0),
        }
    )
    reported_flows = (
        reports.dropna(subset="origin")
        .groupBy(*_TARGET_KEY, "origin")
        .agg(
            F.count("*").alias("n_reports"),
            F.sum("visitors").alias("reported_visitors"),
            F.count_if(is_at_floor).alias("n_floor_reports"),
            F.sum("expected").alias("expected"),
            F.sum(1 / F.col("expected")).alias("weakness"),
        )
    )
    flows = _allocate_suppressed_visitors(
        *materialize_all(reported_flows, _estimate_suppressed_visitors(reports))
    )
    return flows.withColumn(
        "estimated_visitors", F.expr("expected + hidden_visitors")
    ).filter("estimated_visitors > 0")


def _fit_small_count_model(reports: DataFrame) -> DataFrame:
    """Estimate the mean true count and suppressed visitors per report at the floor, by category and distance band.

    The frequencies of small counts are assumed to be geometric. The frequency of the three counts above the privacy
    floor, divided by that of the three counts reported as the floor, gives the cube of the common ratio.
    """
    small_reports = reports.filter(
        F.col("visitors").between(PRIVACY_FLOOR, PRIVACY_FLOOR + 3)
    )
    n_above_floor = F.count_if(F.col("visitors") > PRIVACY_FLOOR)
    strata = materialize(
        small_reports.groupBy(*_STRATUM_KEY).agg(
            F.count("*").alias("n"), n_above_floor.alias("above")
        )
    )
    category_window = Window.partitionBy("category")
    prior_share = (F.sum("above").over(category_window) + 1) / (
        F.sum("n").over(category_window) + 2
    )
    share_above = (F.col("above") + _PRIOR_REPORTS * prior_share) / (
        F.col("n") + _PRIOR_REPORTS
    )
    q = F.col("factor")
    return strata.withColumn("factor", F.cbrt(share_above / (1 - share_above))).select(
        *_STRATUM_KEY,
        ((2 + 3 * q + 4 * q * q) / (1 + q + q * q)).alias("floor_mean"),
        (1 / (q + q * q + q * q * q)).alias("lone_per_floor"),
    )


def _estimate_suppressed_visitors(reports: DataFrame) -> DataFrame:
    """Estimate suppressed visitors per destination, capping each place at its residual.

    The residual is a place's total visitors minus the expected counts of its reports. The estimate is based on the
    place's reports at the floor. A place without such reports uses its category's suppressed share of the residual,
    and a place with an empty map counts its entire residual as suppressed.
    """
    places = materialize(
        reports.groupBy(*_TARGET_KEY, "place_id").agg(
            (
                F.max("raw_visitor_counts") - F.coalesce(F.sum("expected"), F.lit(0.0))
            ).alias("unexplained"),
            F.sum("lone").alias("lone"),
            F.count("visitors").alias("n_entries"),
        )
    )
    residual = F.greatest("unexplained", F.lit(0.0))
    has_floor_reports = F.col("lone") > 0
    capped_estimate = F.greatest(F.least("lone", "unexplained"), F.lit(0.0))
    calibration_places = places.filter(has_floor_reports & (residual > 0))
    category_shares = calibration_places.groupBy("category").agg(
        (F.sum(capped_estimate) / F.sum(residual)).alias("usual_share")
    )
    suppressed_share = F.coalesce(
        F.when(F.col("n_entries") > 0, F.col("usual_share")), F.lit(1.0)
    )
    suppressed = F.sum(
        F.when(has_floor_reports, capped_estimate).otherwise(
            suppressed_share * residual
        )
    ).alias("hidden")
    return (
        join_aggregates(places, category_shares, ["category"], "left")
        .groupBy(*_TARGET_KEY)
        .agg(F.expr("count(*) n_places"), suppressed)
    )


def _allocate_suppressed_visitors(
    reported_flows: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Allocate each destination's suppressed visitors across the origins reported for it in the same year.

    Origins with many small reports get the highest weight. Each origin is capped at one visitor per place that does
    not report it.
    """
    year = F.year("month").alias("year")
    propensities = reported_flows.groupBy(
        year, "category", "destination", "origin"
    ).agg(F.sum("weakness").alias("propensity"))
    n_nonreporting_places = F.greatest(F.col("n_places") - F.col("n_reports"), F.lit(0))
    candidates = materialize(
        destinations.select("*", year)
        .join(propensities, ["year", "category", "destination"])
        .join(reported_flows.drop("weakness"), [*_TARGET_KEY, "origin"], "left")
        .fillna(0)
        .withColumns(
            {
                "unlisted": n_nonreporting_places,
                "claim": n_nonreporting_places * F.col("propensity"),
            }
        )
    )
    candidates = with_group_aggregates(candidates, _TARGET_KEY, claims=F.sum("claim"))
    uncapped_allocation = F.coalesce(
        ratio(F.col("claim"), F.col("claims")), F.lit(0.0)
    ) * F.col("hidden")
    allocations = candidates.withColumn(
        "hidden_visitors", F.least(uncapped_allocation, F.col("unlisted"))
    )
    allocated_totals = allocations.groupBy(*_TARGET_KEY).agg(
        F.sum("hidden_visitors").alias("shared_out")
    )
    remainder_expr = "hidden - coalesce(shared_out, 0) AS hidden_visitors"
    unallocated = destinations.join(allocated_totals, _TARGET_KEY, "left").selectExpr(
        *_TARGET_KEY, remainder_expr
    )
    metric_columns = ["reported_visitors", "n_floor_reports", "expected"]
    with_origin = allocations.select(
        *_TARGET_KEY, "origin", *metric_columns, "hidden_visitors"
    )
    without_origin = unallocated.filter(F.col("hidden_visitors") > _EPSILON)
    return with_origin.unionByName(without_origin, allowMissingColumns=True).fillna(
        0, metric_columns
    )
