"""Deduplicate and version records that the vendor has delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockflow.functions.geoid import parse_geoid
from blockflow.functions.missing import nan_to_null, text_or_null
from blockflow.functions.taxonomy import PUBLISHED, Taxonomy

# Columns that order records by recency, most significant first. A file without a month sorts as the oldest.
RECENCY_COLUMNS = ["month", "landed_at", "source_file", "row_seq"]
PLACE_ATTRIBUTES = ["location_name", "naics_code", "longitude", "latitude"]


def get_latest_records(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the latest record per key. Each task keeps one row per key, so hot keys cause no skew."""
    latest = F.max_by(
        F.struct(*[name for name in columns if name not in keys]),
        F.struct(*RECENCY_COLUMNS),
    )
    return df.groupBy(*keys).agg(latest.alias("winner")).select(*keys, "winner.*")


def with_missing_as_null(place_records: DataFrame) -> DataFrame:
    """Replace missing-value tokens and NaN coordinates in place records with nulls."""
    text_cols = {
        name: text_or_null(F.col(name)) for name in ("location_name", "naics_code")
    }
    coordinate_cols = {
        name: nan_to_null(F.col(name)) for name in ("longitude", "latitude")
    }
    return place_records.withColumns({**text_cols, **coordinate_cols})


def with_category_and_destination(
    pattern_records: DataFrame, taxonomy: Taxonomy = PUBLISHED
) -> DataFrame:
    """Add ``category`` and the numeric ``destination`` to foot-traffic records. Each is null if unavailable."""
    return pattern_records.withColumns(
        {
            "category": taxonomy.category(F.col("naics_code")),
            "destination": parse_geoid(F.col("poi_cbg")),
        }
    )


def build_place_versions(place_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a place's attributes were unchanged.

    Records are deduplicated by place and month before windowing. ``valid_to`` is the next version's ``valid_from``.
    """
    monthly = get_latest_records(
        with_missing_as_null(place_records.dropna(subset="month")),
        ["place_id", "month"],
        PLACE_ATTRIBUTES,
    )
    place_window = Window.partitionBy("place_id").orderBy("month")
    attributes = F.struct(*PLACE_ATTRIBUTES)
    changes = monthly.withColumn(
        "changed", ~attributes.eqNullSafe(F.lag(attributes).over(place_window))
    ).filter("changed")
    valid_to = F.lead("month").over(place_window).alias("valid_to")
    return changes.select(
        "place_id", F.col("month").alias("valid_from"), valid_to, *PLACE_ATTRIBUTES
    )
