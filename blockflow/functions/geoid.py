"""Census geographic identifiers (GEOIDs).

Block group GEOIDs are stored internally as ``bigint``, which is cheap to shuffle and sorts in the same order as the
zero-padded string. They are formatted back to zero-padded strings on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# GEOID prefix length for each level of the census geography.
STATE, COUNTY, TRACT, BLOCK_GROUP = 2, 5, 11, 12


def is_geoid(text: Column) -> Column:
    """Check whether the string is a block group GEOID, allowing missing leading zeros and a trailing ``.0``."""
    return text.rlike(r"\A[0-9]{1,12}+(?:\.0)?\z")


def parse_geoid(text: Column) -> Column:
    """Parse a GEOID string as a ``bigint``, returning null if it is invalid."""
    return F.when(is_geoid(text), _parse_integer_part(text))


def explode_valid_geoid(text: Column) -> Column:
    """Generator expression: emit one row with the parsed GEOID, or no rows if it is invalid.

    Filtering on :func:`parse_geoid` returns the same rows, but the optimizer would inline the entire ``text``
    expression into the filter and evaluate it three times.
    """
    return F.explode(F.when(is_geoid(text), F.array(_parse_integer_part(text))))


def is_foreign(origin_key: Column) -> Column:
    """Check whether an origin key refers to a Canadian area, which the vendor marks with ``CA``."""
    return origin_key.contains("CA")


def parent_geoid(geoid: Column, level: int, source_level: int = BLOCK_GROUP) -> Column:
    """Truncate a numeric GEOID at ``source_level`` to its parent tract, county or state."""
    return F.call_function("div", geoid, F.lit(10 ** (source_level - level)))


def pad_geoid(geoid: Column, level: int | Column = BLOCK_GROUP) -> Column:
    """Format a numeric GEOID as a string, zero-padded to the width of ``level``."""
    return F.lpad(geoid.cast("string"), level, "0")


def county_fips(state: Column, county: Column) -> Column:
    """Build the five-digit county FIPS code, or null if either part is null. Oversized parts are not truncated."""
    return F.when(
        state.isNotNull() & county.isNotNull(),
        F.format_string("%02d%03d", state, county),
    )


def flow_id(origin: Column, category: Column, destination: Column) -> Column:
    """Build the published flow key by concatenating origin, category and destination, without zero padding."""
    return F.concat(origin.cast("string"), category, destination.cast("string"))


def _parse_integer_part(text: Column) -> Column:
    return F.substring_index(text, ".", 1).cast("long")
