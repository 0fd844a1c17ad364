"""Spatial interaction models that explain flows by origin size, destination size and distance."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.expressions import sum_columns, ratio, sum_where
from blockflow.functions.geoid import TRACT, parent_geoid, pad_geoid
from blockflow.functions.months import Period
from blockflow.operators.flows import links
from blockflow.operators.joins import join_aggregates, with_group_aggregates
from blockflow.operators.propagation import balance_with_ipf
from blockflow.plans.dataset import BASE_YEAR, STUDY_MONTHS, STUDY_YEAR, Dataset
from blockflow.scratch import materialize
from blockflow.session import run_concurrently

_PREDICTORS = ("origin", "supply", "distance")
# Predictors are treated as collinear when the determinant of their correlation matrix is below this threshold.
_MIN_INDEPENDENCE = 1e-12


def gravity_model(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTHS
) -> DataFrame:
    """Estimate per-category elasticities of intra-metro flows to origin activity, destination supply and distance.

    Fits ``ln V = intercept + origin_coef ln O + supply_coef ln(1 + A) + distance_coef ln(1 + D)`` by least squares,
    where O is the origin's total outflow, A the destination's place count in the category, and D the distance in km.
    """
    data = Dataset(spark, data_dir)
    od_pairs = links(data.metro_flow_parts(period), "category")
    flows, supply = run_concurrently(spark, lambda: materialize(od_pairs), data.supply)
    flows = data.with_distance(
        with_group_aggregates(flows, ["origin"], sent=F.sum("visitors"))
    )
    observations = join_aggregates(flows, supply, ["destination", "category"], "left")
    return fit_least_squares(
        observations.select(
            "category",
            F.log("visitors").alias("response"),
            F.log("sent").alias("origin"),
            F.log1p(F.coalesce("n_places", F.lit(0))).alias("supply"),
            F.log1p("km").alias("distance"),
        )
    )


def fit_least_squares(observations: DataFrame) -> DataFrame:
    """Regress ``response`` on the three predictors per category by applying Cramer's rule to their covariances.

    The coefficients are null where the response is constant or the fit is not unique.
    """
    variables = (*_PREDICTORS, "response")
    moments = observations.groupBy("category").agg(
        F.count("*").alias("n_pairs"),
        *[F.avg(name).alias(name) for name in variables],
        *[
            F.covar_pop(a, b).alias(f"{a}_{b}")
            for a, b in combinations_with_replacement(variables, 2)
        ],
    )

    def covariance(*pair: str) -> Column:
        return F.col("_".join(sorted(pair, key=variables.index)))

    def determinant(solved_for: str | None = None) -> Column:
        columns = ["response" if name == solved_for else name for name in _PREDICTORS]
        row1, row2, row3 = (
            [covariance(row, column) for column in columns] for row in _PREDICTORS
        )
        return sum_columns(
            row1[i] * (row2[i - 2] * row3[i - 1] - row2[i - 1] * row3[i - 2])
            for i in range(3)
        )

    var_x1, var_x2, var_x3, var_y = (covariance(name, name) for name in variables)
    det = F.col("determinant")
    is_solvable = (
        (det > _MIN_INDEPENDENCE * var_x1 * var_x2 * var_x3)
        & (var_y > 0)
        & (F.col("n_pairs") > 3)
    )
    slopes = {
        f"{name}_coef": F.when(is_solvable, determinant(name) / det)
        for name in _PREDICTORS
    }
    intercept = F.col("response") - sum_columns(
        F.col(f"{name}_coef") * F.col(name) for name in _PREDICTORS
    )
    var_explained = sum_columns(
        F.col(f"{name}_coef") * covariance(name, "response") for name in _PREDICTORS
    )
    fitted = moments.withColumn("determinant", determinant()).withColumns(slopes)
    return fitted.select(
        "category",
        "n_pairs",
        intercept.alias("intercept"),
        *slopes,
        ratio(var_explained, var_y).alias("r_squared"),
    )


def balance_od_matrix(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    year: int = STUDY_YEAR,
    n_iterations: int = 10,
) -> DataFrame:
    """Scale the base year's tract-level OD matrix to each tract's outflow and inflow totals in ``year``.

    ``balanced`` is the flow expected from growth alone; its difference from the actual count reflects a change in
    travel patterns.
    """
    tract_columns = [
        parent_geoid(F.col(endpoint), TRACT).alias(endpoint)
        for endpoint in ("origin", "destination")
    ]
    yearly_totals = [
        sum_where(F.year("month") == flow_year, F.col("visitors")).alias(name)
        for name, flow_year in (("seed", base_year), ("actual", year))
    ]
    flow_parts = (
        Dataset(spark, data_dir)
        .flow_parts()
        .filter(F.year("month").isin(base_year, year))
    )
    matrix = materialize(flow_parts.groupBy(*tract_columns).agg(*yearly_totals))
    cells = matrix.filter("seed > 0")
    for endpoint in ("origin", "destination"):
        targets = (
            matrix.filter("actual > 0")
            .groupBy(endpoint)
            .agg(F.sum("actual").alias(f"{endpoint}_target"))
        )
        cells = join_aggregates(cells, targets, [endpoint])
    return balance_with_ipf(cells, n_iterations).select(
        *[
            pad_geoid(F.col(endpoint), TRACT).alias(f"{endpoint}_tract")
            for endpoint in ("origin", "destination")
        ],
        F.col("seed").alias(f"visitors_{base_year}"),
        F.col("actual").alias(f"visitors_{year}"),
        "balanced",
    )
