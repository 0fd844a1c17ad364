"""Delivery inventory and coverage reports to review before comparing months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockflow.functions.expressions import ratio, sum_where
from blockflow.functions.months import file_month
from blockflow.plans.dataset import DAYTIME_MONTHS, HOME_MONTHS, Dataset
from blockflow.plans.deliveries.ingest import SUBSCRIBED_MONTHS
from blockflow.scratch import materialize
from blockflow.sources.schemas import PATTERNS


def scan_files_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivered foot-traffic file with its month, row count and the jobs that select it by file name."""
    month = file_month(F.col("source_file"))
    is_selected = F.col("source_file").contains(PATTERNS.name_contains)
    job_periods = {
        "in_home_flows": HOME_MONTHS,
        "in_daytime_flows": DAYTIME_MONTHS,
        "in_subscription": SUBSCRIBED_MONTHS,
    }
    return (
        Dataset(spark, data_dir)
        .table("patterns")
        .groupBy("source_file")
        .agg(
            month.alias("month"),
            F.date_format(month, "MM").alias("month_label"),
            F.count("*").alias("n_lines"),
            is_selected.alias("selected"),
            *[
                (is_selected & month.isNotNull() & period.covers(month)).alias(job)
                for job, period in job_periods.items()
            ],
        )
    )


def place_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month churn in reporting places, and visitor growth for retained places.

    Totals shift when the vendor adds or drops places, counted in ``n_entering`` and ``n_leaving``. Both are null if the
    previous month was not delivered. ``same_place_growth`` compares only places with a positive count in both months,
    and is null if there are none. A category whose places have all churned still gets a row.
    """
    records = materialize(
        Dataset(spark, data_dir).current_patterns("category", "raw_visitor_counts")
    )
    visitors = F.col("raw_visitor_counts")
    prev_visitors = F.col("before")
    place_window = Window.partitionBy("place_id", "category").orderBy("month")
    is_consecutive = F.add_months(F.lag("month").over(place_window), 1) == F.col(
        "month"
    )
    monthly_stats = materialize(
        records.filter(F.col("category").isNotNull() & (visitors > 0))
        .withColumn(
            "before", F.when(is_consecutive, F.lag(visitors).over(place_window))
        )
        .groupBy("month", "category")
        .agg(
            F.count("*").alias("n_places"),
            F.count(prev_visitors).alias("n_staying"),
            F.sum(visitors).alias("visitors"),
            (
                ratio(
                    sum_where(prev_visitors.isNotNull(), visitors), F.sum(prev_visitors)
                )
                - 1
            ).alias("same_place_growth"),
        )
    )
    delivered_months = records.select("month").distinct()
    next_month = F.add_months("month", 1).alias("month")
    prev_counts = monthly_stats.select(
        next_month, "category", F.col("n_places").alias("n_before")
    )
    return (
        monthly_stats.join(prev_counts, ["month", "category"], "full")
        .fillna(0, ["n_places", "n_staying", "n_before", "visitors"])
        .join(delivered_months, "month", "left_semi")
        .join(
            delivered_months.select(next_month, F.lit(True).alias("comparable")),
            "month",
            "left",
        )
        .selectExpr(
            "month",
            "category",
            "n_places",
            "IF(comparable, n_places - n_staying, NULL) AS n_entering",
            "IF(comparable, n_before - n_staying, NULL) AS n_leaving",
            "visitors",
            "same_place_growth",
        )
    )
