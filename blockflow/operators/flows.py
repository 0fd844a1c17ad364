"""Transform foot-traffic lines into origin-destination flows.

The steps are ``explode_map_entries`` -> ``merge_entries`` -> ``domestic`` -> ``roll_up`` -> ``published``. Each
aggregation is keyed by both origin and destination, which avoids skew from a busy destination or a very large file.
Few entries share such a key, so they are repartitioned into partitions of bounded size before aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.counters import Counters
from blockflow.functions.geoid import (
    flow_id,
    explode_valid_geoid,
    is_foreign,
    is_geoid,
    pad_geoid,
)
from blockflow.functions.missing import is_missing
from blockflow.functions.taxonomy import PUBLISHED, Taxonomy
from blockflow.operators.maps import (
    explode_entries,
    explode_distinct_entries,
    with_map_tokens,
)
from blockflow.operators.metros import with_metro
from blockflow.operators.records import with_category_and_destination
from blockflow.scratch import materialize
from blockflow.sizing import repartition_by_size

HOME = "visitor_home_cbgs"
DAYTIME = "visitor_daytime_cbgs"
FILE_GROUP_KEY = ["source_file", "month", "category", "destination"]
FLOW_KEY = ["month", "origin", "category", "destination"]
LINK_KEY = ["origin", "destination"]

DuplicateRule = Literal["last", "sum"]


def parse_lines(
    lines: DataFrame,
    origins: str = HOME,
    taxonomy: Taxonomy = PUBLISHED,
    *,
    strict: bool = False,
    counters: Counters | None = None,
) -> DataFrame:
    """Tokenize the map column ``origins`` into ``pieces``, keeping lines with a ``category`` and a ``destination``.

    Lines with a malformed id or map are counted in ``counters``, and fail the job if ``strict``.
    """
    parsed = with_map_tokens(with_category_and_destination(lines, taxonomy), origins)
    if counters or strict:
        parsed = _validate_lines(parsed, origins, strict, counters)
    return parsed.filter(
        F.col("category").isNotNull() & F.col("destination").isNotNull()
    )


def explode_map_entries(
    lines: DataFrame,
    origins: str = HOME,
    taxonomy: Taxonomy = PUBLISHED,
    *,
    strict: bool = False,
    counters: Counters | None = None,
) -> DataFrame:
    """Explode the valid maps from :func:`parse_lines` into one row per entry, with its raw ``key`` and ``visitors``."""
    return explode_entries(
        parse_lines(lines, origins, taxonomy, strict=strict, counters=counters)
    )


def is_incomplete(origins: str = HOME) -> Column:
    """Return whether a line is missing its industry code, its block group or the map column ``origins``."""
    return (
        is_missing(F.col("naics_code"))
        | is_missing(F.col("poi_cbg"))
        | is_missing(F.col(origins))
    )


def last_count(among: Column | None = None) -> Column:
    """Return an aggregate for the last map entry's count in file order, optionally filtered by ``among``."""
    # Pack the sort key into one decimal, because a struct would force a sort-based aggregation.
    sort_key = F.col("row_seq").cast("decimal(19,0)") * (1 << 30) + F.col("at")
    return F.max_by("visitors", sort_key if among is None else F.when(among, sort_key))


def merge_entries(
    entries: DataFrame,
    on_duplicate: DuplicateRule = "last",
    placed_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate entries to one count per file, category, destination and key.

    The published tables keep only the ``"last"`` count when places in a group share an origin. ``"sum"`` adds the
    counts, is independent of line order and file boundaries, and is recommended for new work.

    If the entries are already partitioned by ``placed_by``, they are merged without another shuffle and those columns
    are retained. The columns must be constant within each set of duplicates.
    """
    rules = {"last": last_count(), "sum": F.sum("visitors")}
    if on_duplicate not in rules:
        raise ValueError(f"on_duplicate must be 'last' or 'sum', not {on_duplicate!r}")
    if not placed_by:
        entries = repartition_by_size(entries, *FILE_GROUP_KEY, "key")
    return entries.groupBy(*dict.fromkeys([*FILE_GROUP_KEY, "key", *placed_by])).agg(
        rules[on_duplicate].alias("visitors")
    )


def deduplicate_domestic_entries(entries: DataFrame) -> DataFrame:
    """Keep each file's last count per domestic entry, partitioned so that summing them needs no second shuffle."""
    return merge_entries(repartition_by_link(domestic(entries)), placed_by=LINK_KEY)


def with_empty_destinations(lines: DataFrame, origins: str = HOME) -> DataFrame:
    """Return the merged entries, plus one row with a null key for each group whose maps are all empty."""
    merged = materialize(
        merge_entries(explode_entries(parse_lines(lines, origins), keep_empty=True))
    )
    empty_groups = (
        merged.groupBy(*FILE_GROUP_KEY)
        .agg(F.count("key").alias("n_keys"))
        .filter("n_keys = 0")
        .drop("n_keys")
    )
    return merged.filter("key IS NOT NULL").unionByName(
        empty_groups, allowMissingColumns=True
    )


def metro_entries(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the domestic intra-metro home entries with their ``msa``. Maps of non-metro places are not parsed."""
    metro_lines = with_metro(
        with_category_and_destination(lines), lookup, "destination"
    ).dropna(subset="msa")
    entries = with_metro(
        domestic(explode_map_entries(metro_lines)), lookup, "origin", "origin_msa"
    )
    return entries.filter("origin_msa = msa").drop("origin_msa")


def domestic(
    entries: DataFrame, *, strict: bool = False, counters: Counters | None = None
) -> DataFrame:
    """Keep the rows whose ``key`` is a block-group id, and add it as the numeric column ``origin``."""
    key = F.col("key")
    is_invalid = ~is_geoid(key) & ~is_foreign(key)
    if counters:
        entries = counters.attach(
            entries,
            foreign_origins=F.count_if(is_foreign(key)),
            invalid_origins=F.count_if(is_invalid),
        )
    if strict:
        entries = entries.filter(
            F.assert_true(
                ~is_invalid, F.concat(F.lit("Invalid origin: "), key)
            ).isNull()
        )
    return entries.withColumn("origin", explode_valid_geoid(key))


def repartition_by_link(entries: DataFrame) -> DataFrame:
    """Repartition domestic entries by ``LINK_KEY`` into bounded partitions that downstream aggregations can reuse."""
    return repartition_by_size(entries, *LINK_KEY)


def roll_up(parts: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum each month's flows across files, places and different spellings of the origin id."""
    return parts.groupBy(*FLOW_KEY, *extra_keys).agg(
        F.sum("visitors").alias("visitors")
    )


def links(parts: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum flows by origin, destination and ``extra_keys``."""
    return parts.groupBy(*extra_keys, "origin", "destination").agg(
        F.sum("visitors").alias("visitors")
    )


def explode_record_origins(records: DataFrame) -> DataFrame:
    """Explode each record's home map into ``origin`` and ``visitors``, keeping the last value of a duplicate key."""
    return domestic(explode_distinct_entries(with_map_tokens(records, HOME)))


def published(flows: DataFrame, origins: str = HOME) -> DataFrame:
    """Add the columns of the published schema: ``id``, ``visitor_count``, ``poi_cbg`` and ``origins``."""
    origin = F.col("origin")
    destination = F.col("destination")
    return flows.withColumns(
        {
            "id": flow_id(origin, F.col("category"), destination),
            "visitor_count": F.col("visitors"),
            "poi_cbg": pad_geoid(destination),
            origins: pad_geoid(origin),
        }
    )


def _validate_lines(
    parsed: DataFrame, origins: str, strict: bool, counters: Counters | None
) -> DataFrame:
    should_validate = ~is_incomplete(origins) & F.col("category").isNotNull()
    bad_destination = should_validate & F.col("destination").isNull()
    bad_map = (
        should_validate & F.col("destination").isNotNull() & F.col("pieces").isNull()
    )
    if strict:
        error_message = F.format_string(
            "Malformed id or map in %s, line %s", "source_file", "row_seq"
        )
        validated = F.when(
            bad_destination | bad_map, F.raise_error(error_message)
        ).otherwise(F.col("destination"))
        parsed = parsed.withColumn("destination", validated)
    if counters:
        parsed = counters.attach(
            parsed,
            lines=F.count("*"),
            bad_destinations=F.count_if(bad_destination),
            bad_maps=F.count_if(bad_map),
        )
    return parsed
