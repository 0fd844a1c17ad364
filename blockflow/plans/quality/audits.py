"""Row-level audits of the input feeds and cross-feed consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockflow.functions.expressions import ratio, sum_where
from blockflow.functions.geoid import (
    STATE,
    TRACT,
    parent_geoid,
    is_foreign,
    is_geoid,
    pad_geoid,
)
from blockflow.functions.months import file_month
from blockflow.functions.origin_maps import PRIVACY_FLOOR, entry_count
from blockflow.functions.sphere import usable_point
from blockflow.functions.taxonomy import PUBLISHED
from blockflow.operators.duplicates import normalize_name, find_earlier_matches
from blockflow.operators.flows import HOME, is_incomplete
from blockflow.operators.maps import explode_distinct_entries, with_map_tokens
from blockflow.operators.place_counts import locate_places
from blockflow.operators.records import (
    with_category_and_destination,
    get_latest_records,
)
from blockflow.plans.dataset import Dataset
from blockflow.scratch import materialize, create_scratch_folder
from blockflow.sources.landing import filter_feed_lines
from blockflow.sources.schemas import PATTERNS, PLACES, Feed, to_ddl
from blockflow.sources.versioned import VersionedTable

QUARANTINED_PATTERNS = ("incomplete", "bad_destination", "bad_map")
QUARANTINED_PLACES = ("bad_point", "outside")
_LINE_KEY = ["source_file", "row_seq"]


def quarantine_table(spark: SparkSession, path: str, feed: Feed) -> VersionedTable:
    """Return the table of rejected rows: source file, row position, reason, and original fields as ``line``."""
    schema = {
        "source_file": "string",
        "row_seq": "bigint",
        "reason": "string",
        "line": f"struct<{to_ddl(feed.columns)}>",
    }
    return VersionedTable(spark, path, schema)


def pattern_row_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each foot-traffic file's rows by outcome: used for home flows, or the reason for exclusion.

    Invalid rows are quarantined in ``output``. ``n_repeats`` counts duplicates of an earlier row in the same file.
    """
    outcome = (
        F.when(~F.col("source_file").contains(PATTERNS.name_contains), "skipped_file")
        .when(is_incomplete(), "incomplete")
        .when(F.col("category").isNull(), "no_category")
        .when(F.col("destination").isNull(), "bad_destination")
        .when(F.col("n_entries").isNull(), "bad_map")
        .when(F.col("n_entries") == 0, "empty_map")
        .otherwise("used")
    )
    # Compare rows by hash to keep the long map strings out of the shuffle.
    row_hash = F.unhex(F.sha2(F.to_json(F.struct(*PATTERNS.columns)), 256))
    lines = with_category_and_destination(Dataset(spark, data_dir).all_pattern_lines())
    lines = with_map_tokens(lines, HOME).withColumn("n_entries", entry_count("pieces"))
    lines = lines.withColumns({"outcome": outcome, "digest": row_hash})
    audited = _quarantine_lines(lines, PATTERNS, QUARANTINED_PATTERNS, output, "digest")
    return audited.groupBy("source_file", "outcome").agg(
        file_month(F.col("source_file")).alias("month"),
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count_distinct("digest")).alias("n_repeats"),
    )


def place_row_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each place file's rows by outcome: matched to one block group, to several, or the reason for exclusion.

    Rows with invalid or unmatched coordinates are quarantined in ``output``.
    """
    dataset = Dataset(spark, data_dir)
    places = dataset.all_place_lines()
    match_counts = (
        locate_places(places, dataset.shape_index())
        .groupBy(*_LINE_KEY)
        .agg(F.count("*").alias("n_counted"))
    )
    outcome = (
        F.when(PUBLISHED.category(F.col("naics_code")).isNull(), "no_category")
        .when(~usable_point(), "bad_point")
        .when(F.col("n_counted") == 0, "outside")
        .when(F.col("n_counted") == 1, "single")
        .otherwise("shared")
    )
    lines = (
        places.join(match_counts, _LINE_KEY, "left")
        .fillna(0, "n_counted")
        .withColumn("outcome", outcome)
    )
    audited = _quarantine_lines(lines, PLACES, QUARANTINED_PLACES, output, "n_counted")
    aggregates = F.count("*").alias("n_rows"), F.sum("n_counted").alias("n_counted")
    return audited.groupBy("source_file", "outcome").agg(*aggregates)


def origin_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much reported traffic has a valid home origin, and how much is at the vendor's privacy floor.

    Aggregates each place's current record by month, state and category. ``coverage`` is the share of visitors with a
    domestic origin, and ``floor_share`` is the share of those origins with a reported count of exactly 4.
    """
    records = Dataset(spark, data_dir).current_patterns(
        "category", "destination", "raw_visitor_counts", HOME
    )
    records = records.dropna(subset=["category", "destination"]).filter(
        F.col("raw_visitor_counts") > 0
    )
    entries = explode_distinct_entries(with_map_tokens(records, HOME), keep_empty=True)
    key = F.col("key")
    visitors = F.col("visitors")
    kind = F.col("kind")
    kind_expr = (
        F.when(is_geoid(key), "domestic")
        .when(is_foreign(key), "foreign")
        .when(key.isNotNull(), "junk")
    )
    is_first_entry = F.col("nth") == 0
    is_domestic = kind == "domestic"
    raw_visitors = sum_where(is_first_entry, F.col("raw_visitor_counts"))
    return (
        entries.withColumn("kind", kind_expr)
        .groupBy(
            "month",
            parent_geoid(F.col("destination"), STATE).alias("state"),
            "category",
        )
        .agg(
            F.count_if(is_first_entry).alias("n_places"),
            raw_visitors.alias("raw_visitors"),
            *[
                sum_where(kind == name, visitors).alias(f"{name}_visitors")
                for name in ("domestic", "foreign", "junk")
            ],
            (sum_where(is_domestic, visitors) / raw_visitors).alias("coverage"),
            ratio(
                F.count_if(is_domestic & (visitors == PRIVACY_FLOOR)),
                F.count_if(is_domestic),
            ).alias("floor_share"),
        )
        .withColumn("state", pad_geoid(F.col("state"), STATE))
    )


def unknown_block_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly flow GEOIDs missing from the boundary table, with their traffic and whether their tract is known.

    These GEOIDs indicate a different census vintage or a data error, and are excluded from all distance reports.
    ``outbound`` and ``inbound`` count the visitors from and to each GEOID.
    """
    dataset = Dataset(spark, data_dir)
    endpoints = dataset.flow_parts().unpivot(
        ["month", "visitors"], ["origin", "destination"], "end", "geoid"
    )
    traffic = endpoints.groupBy("geoid").agg(
        sum_where(F.col("end") == "origin", F.col("visitors")).alias("outbound"),
        sum_where(F.col("end") == "destination", F.col("visitors")).alias("inbound"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    known_geoids = dataset.centres().select("geoid")
    tract = parent_geoid(F.col("geoid"), TRACT)
    return (
        traffic.join(known_geoids, "geoid", "left_anti")
        .join(
            known_geoids.select(tract.alias("tract")).distinct(),
            tract == F.col("tract"),
            "left",
        )
        .withColumns(
            {
                "geoid": pad_geoid(F.col("geoid")),
                "tract_known": F.col("tract").isNotNull(),
            }
        )
        .drop("tract")
    )


def poi_cbg_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each place's vendor-reported block group against the block groups that contain its coordinates.

    ``status`` is ``match``, ``mismatch``, ``unlocated`` (its latest record is outside all block groups) or ``no_place``
    (its ID is missing from the place feed). For a mismatch, ``geoid`` is the lowest GEOID that contains the point.
    """
    dataset = Dataset(spark, data_dir)
    lines = with_category_and_destination(
        filter_feed_lines(dataset.table("patterns"), PATTERNS)
    ).dropna(subset="destination")
    reported = get_latest_records(lines, ["place_id"], ["destination"]).withColumn(
        "poi_cbg", pad_geoid(F.col("destination"))
    )
    places = dataset.current_places("longitude", "latitude")
    # The collected lists stay small because a point matches at most a few block groups.
    located = (
        dataset.shape_index()
        .locate(places)
        .groupBy("place_id")
        .agg(F.collect_list("geoid").alias("geoids"))
    )
    is_match = F.array_contains("geoids", F.col("poi_cbg"))
    status = (
        F.when(F.col("listed").isNull(), "no_place")
        .when(F.col("geoids").isNull(), "unlocated")
        .when(is_match, "match")
        .otherwise("mismatch")
    )
    geoid = F.when(is_match, F.col("poi_cbg")).otherwise(F.array_min("geoids"))
    return (
        reported.join(
            places.select("place_id", F.lit(True).alias("listed")), "place_id", "left"
        )
        .join(located, "place_id", "left")
        .select("place_id", "poi_cbg", geoid.alias("geoid"), status.alias("status"))
    )


def duplicate_places(
    spark: SparkSession, data_dir: str, radius_km: float = 0.1, max_edits: int = 2
) -> DataFrame:
    """Find likely duplicate places with different IDs, which inflate the place counts. Matching is not transitive.

    Two places match if they are within ``radius_km`` and their names, ignoring case and whitespace, are within edit
    distance ``max_edits``. ``n_matches`` counts the matches with lower IDs, and ``duplicate_of`` is the lowest.
    """
    places = Dataset(spark, data_dir).current_places(
        "location_name", "longitude", "latitude"
    )
    named_places = places.withColumn(
        "name", normalize_name(F.col("location_name"))
    ).filter(F.col("name") != "")
    return find_earlier_matches(
        named_places.filter(usable_point()), radius_km, max_edits
    )


def visitor_anomalies(
    spark: SparkSession, data_dir: str, factor: float = 3.0, min_months: int = 4
) -> DataFrame:
    """Find months where a place's visitors are above its yearly ``median * factor`` or below ``median / factor``.

    ``direction`` is ``spike`` or ``drop``. Only place-years with at least ``min_months`` positive counts are checked.
    """
    records = Dataset(spark, data_dir).current_patterns("raw_visitor_counts")
    visitors = F.col("visitors")
    median = F.col("median_visitors")
    # Each window partition has at most twelve records, one per month.
    place_year_window = Window.partitionBy("place_id", F.year("month"))
    direction = F.when(visitors > median * factor, "spike").when(
        visitors * factor < median, "drop"
    )
    return (
        records.withColumnRenamed("raw_visitor_counts", "visitors")
        .filter(visitors > 0)
        .withColumn("median_visitors", F.median(visitors).over(place_year_window))
        .withColumn("n_months", F.count("*").over(place_year_window))
        .filter((F.col("n_months") >= min_months) & direction.isNotNull())
        .select(
            "place_id",
            "month",
            visitors,
            median,
            (visitors / median).alias("ratio"),
            direction.alias("direction"),
        )
    )


def _quarantine_lines(
    lines: DataFrame,
    feed: Feed,
    reasons: tuple[str, ...],
    folder: str | None,
    audit_col: str,
) -> DataFrame:
    """Quarantine the rows whose ``outcome`` is in ``reasons``, and return every row's outcome and ``audit_col``."""
    rejected_line = F.when(F.col("outcome").isin(*reasons), F.struct(*feed.columns))
    audited = materialize(
        lines.select(*_LINE_KEY, "outcome", audit_col, rejected_line.alias("line"))
    )
    quarantine = quarantine_table(
        lines.sparkSession, folder or create_scratch_folder(lines.sparkSession), feed
    )
    quarantine.update(
        audited.dropna(subset="line").withColumnRenamed("outcome", "reason")
    )
    return audited
