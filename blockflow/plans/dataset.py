"""Input tables in a data directory, and the derived views shared across queries."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.months import Period
from blockflow.functions.sphere import chord_to_arc_km, chord, to_position, usable_point
from blockflow.functions.taxonomy import PUBLISHED
from blockflow.operators import flows, metros
from blockflow.operators.flows import HOME
from blockflow.operators.joins import broadcast_if_small
from blockflow.operators.place_counts import count_places, locate_places
from blockflow.operators.records import (
    with_category_and_destination,
    get_latest_records,
    with_missing_as_null,
)
from blockflow.operators.shapes import (
    ShapeIndex,
    decode_boundaries,
    find_adjacent_pairs,
)
from blockflow.sources.landing import filter_feed_lines
from blockflow.sources.schemas import PATTERNS, PLACES
from blockflow.sources.tables import read_table, read_table_balanced

# The study compares the first five months of two years; daytime origins are published for January only.
BASE_YEAR, STUDY_YEAR = 2019, 2024
HOME_MONTHS = Period(months_of_year=(1, 2, 3, 4, 5))
DAYTIME_MONTHS = Period(months_of_year=(1,))
STUDY_MONTHS = HOME_MONTHS.in_year(STUDY_YEAR)

_CENTRE_BYTES = 64


@dataclass(frozen=True)
class Dataset:
    """Views over the tables in ``data_dir``. Block group IDs are numeric unless noted otherwise."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_table(self.spark, self.data_dir, name)

    def all_pattern_lines(self) -> DataFrame:
        """Read the foot-traffic archive, including non-feed files, with partitions balanced for decoding."""
        return read_table_balanced(
            self.spark, self.data_dir, "patterns", "source_file", "row_seq"
        )

    def pattern_lines(self, period: Period | None = None) -> DataFrame:
        """Return the rows of the foot-traffic feed, with their ``month``."""
        return filter_feed_lines(self.all_pattern_lines(), PATTERNS, period)

    def current_patterns(self, *columns: str, period: Period = Period()) -> DataFrame:
        """Return ``columns`` from the latest foot-traffic record per ``place_id`` and ``month``."""
        records = with_category_and_destination(
            filter_feed_lines(self.table("patterns"), PATTERNS, period)
        )
        return get_latest_records(records, ["place_id", "month"], columns)

    def visits(self, period: Period = HOME_MONTHS) -> DataFrame:
        """Return all domestic home-origin entries from valid rows. Summing them gives the flows under the sum rule."""
        return flows.domestic(flows.explode_map_entries(self.pattern_lines(period)))

    def flow_parts(
        self, period: Period = HOME_MONTHS, origins: str = HOME
    ) -> DataFrame:
        """Return each file's contribution to the monthly flows. Use this for reports that only sum visitors."""
        return flows.deduplicate_domestic_entries(
            flows.explode_map_entries(self.pattern_lines(period), origins)
        )

    def flows(self, period: Period = HOME_MONTHS, origins: str = HOME) -> DataFrame:
        """Return the monthly flows: ``visitors`` per ``month``, ``origin``, ``category`` and ``destination``."""
        return flows.roll_up(self.flow_parts(period, origins))

    def metro_counties(
        self,
        n_metros: int = metros.TOP_METROS,
        excluded_states: Collection[int] = metros.NON_CONTIGUOUS_STATE_FIPS,
    ) -> DataFrame:
        """Return the crosswalk rows for the largest metros."""
        lookups = (
            self.table("crosswalk"),
            self.table("msa_pop"),
            self.table("msa_boundaries"),
        )
        return metros.select_top_metro_counties(*lookups, n_metros, excluded_states)

    def metro_lookup(self) -> DataFrame:
        """Return the county-to-metro lookup for the largest metros, with one row per county."""
        return metros.build_county_lookup(self.metro_counties())

    def metro_flow_parts(self, period: Period = HOME_MONTHS) -> DataFrame:
        """Return intra-metro :meth:`flow_parts` with their ``msa``, filtering out other flows before the shuffle."""
        entries = flows.repartition_by_link(
            flows.metro_entries(self.pattern_lines(period), self.metro_lookup())
        )
        return entries.groupBy(*flows.FILE_GROUP_KEY, "key", "origin", "msa").agg(
            flows.last_count().alias("visitors")
        )

    def centres(self) -> DataFrame:
        """Return each block group's ``geoid`` and its internal point's ``longitude``, ``latitude`` and ``position``."""
        select_exprs = (
            "bigint(geoid) AS geoid",
            "intptlon AS longitude",
            "intptlat AS latitude",
        )
        return (
            self.table("block_groups")
            .selectExpr(*select_exprs)
            .withColumn("position", to_position())
        )

    def with_distance(
        self, flows_df: DataFrame, keep_unknown: bool = False
    ) -> DataFrame:
        """Add ``km``, the distance between the origin and destination internal points.

        Flows with an unknown endpoint are dropped, or kept with a null distance if ``keep_unknown`` is set.
        """
        centres = self.centres().select("geoid", "position")
        centres = broadcast_if_small(centres, centres.count() * _CENTRE_BYTES)
        join_type = "left" if keep_unknown else "inner"
        return (
            flows_df.join(centres.toDF("origin", "start"), "origin", join_type)
            .join(centres.toDF("destination", "finish"), "destination", join_type)
            .withColumn("km", chord_to_arc_km(chord("start", "finish")))
            .drop("start", "finish")
        )

    def boundaries(self) -> DataFrame:
        """Return the block groups with decoded geometries; ``geoid`` is a string."""
        return decode_boundaries(
            read_table_balanced(self.spark, self.data_dir, "block_groups", "geoid")
        )

    def neighbours(self) -> DataFrame:
        """Return ordered (``geoid``, ``neighbour``) pairs of adjacent block groups."""
        return find_adjacent_pairs(
            self.boundaries().withColumn("geoid", F.col("geoid").cast("long"))
        )

    def shape_index(self) -> ShapeIndex:
        """Build a spatial index of the boundaries for point-in-polygon joins."""
        return ShapeIndex.build(self.boundaries())

    def all_place_lines(self) -> DataFrame:
        """Read the place archive, with partitions balanced for point-in-polygon tests."""
        return read_table_balanced(
            self.spark, self.data_dir, "places", "source_file", "row_seq"
        )

    def place_lines(self) -> DataFrame:
        """Return the rows of the place feed, with their ``month``."""
        return filter_feed_lines(self.table("places"), PLACES)

    def current_places(self, *columns: str) -> DataFrame:
        """Return ``columns`` from the latest record per ``place_id``, with missing values as null."""
        return get_latest_records(
            with_missing_as_null(self.place_lines()), ["place_id"], columns
        )

    def mapped_places(self) -> DataFrame:
        """Return the current places that have a ``category`` and a valid ``longitude`` and ``latitude``."""
        places = self.current_places("naics_code", "longitude", "latitude")
        places = places.withColumn(
            "category", PUBLISHED.category(F.col("naics_code"))
        ).drop("naics_code")
        return places.filter(F.col("category").isNotNull() & usable_point())

    def place_counts(self) -> DataFrame:
        """Count place records per block group, with one column per category; ``geoid`` is a string."""
        return count_places(locate_places(self.all_place_lines(), self.shape_index()))

    def supply(self) -> DataFrame:
        """Return the nonzero :meth:`place_counts` in long format: ``n_places`` per ``destination`` and ``category``."""
        located = locate_places(self.all_place_lines(), self.shape_index())
        destination = F.col("geoid").cast("long").alias("destination")
        return located.groupBy(destination, "category").agg(
            F.count("*").alias("n_places")
        )
