"""Explicit input schemas. The library never uses schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in schema.items()
    )


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(0)
        .selectExpr(
            *[f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()]
        )
        .limit(0)
    )


@dataclass(frozen=True)
class Feed:
    """A vendor data feed, defined by its CSV schema and a substring that identifies its file names."""

    name: str
    columns: Schema
    name_contains: str = ""

    @property
    def archive_columns(self) -> Schema:
        """The archive table's schema: the feed's columns plus provenance columns."""
        return {
            **self.columns,
            "source_file": "string",
            "row_seq": "bigint",
            "landed_at": "timestamp_ntz",
        }


PATTERNS = Feed(
    "patterns",
    {
        "place_id": "bigint",
        "naics_code": "string",
        "poi_cbg": "string",
        "raw_visitor_counts": "bigint",
        "visitor_home_cbgs": "string",
        "visitor_daytime_cbgs": "string",
    },
    name_contains="Foot",
)
PLACES = Feed(
    "places",
    {
        "place_id": "bigint",
        "location_name": "string",
        "naics_code": "string",
        "longitude": "double",
        "latitude": "double",
    },
)

TABLES: Mapping[str, Schema] = {
    "patterns": PATTERNS.archive_columns,
    "places": PLACES.archive_columns,
    "block_groups": {
        "geoid": "string",
        "intptlon": "double",
        "intptlat": "double",
        "geometry": "string",
    },
    "crosswalk": {
        "row_seq": "bigint",
        "cbsacode": "string",
        "fipsstatecode": "int",
        "fipscountycode": "int",
        "metropolitanmicropolitanstatis": "string",
    },
    "msa_pop": {"msa": "string", "pop": "bigint"},
    "msa_pop_later": {"msa": "string", "pop": "bigint"},
    "msa_boundaries": {"geoid": "string"},
}
