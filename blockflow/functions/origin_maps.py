"""Parsing of visitor maps such as ``{"040120007011":9,"CA:70010037":4}``.

A map is valid if the entire string is one JSON object (single quotes allowed) whose values are plain integers from 1
to 2147483647. ``from_json`` is too lenient (it accepts null values and trailing text) and several times slower, so
the string is validated with a regex and split on quotes into *tokens*. Keys are at odd indices, each followed by its
count wrapped in two punctuation characters: ``{``, ``040120007011``, ``:9,``, ``CA:70010037``, ``:4}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_COUNT = 2_147_483_647
# The vendor suppresses counts of 1 and reports counts from 2 up to this floor as the floor value.
PRIVACY_FLOOR = 4

_SPACE = r"[ \t\r\n]*+"
_ESCAPE = r"""\\(?:["'\\/bfnrt]|u[0-9a-fA-F]{4})"""
_KEY = rf"""(?:"((?:[^"\\\x00-\x1f]++|{_ESCAPE})*+)"|'((?:[^'\\\x00-\x1f]++|{_ESCAPE})*+)')"""
_ENTRY = rf"{_KEY}{_SPACE}:{_SPACE}([1-9][0-9]{{0,9}}+){_SPACE}"
_ANY_MAP = rf"\A{_SPACE}\{{{_SPACE}(?:{_ENTRY}(?:,{_SPACE}{_ENTRY})*+)?\}}{_SPACE}\z"

# Fast path: nearly all maps use this compact format and can be split without normalization.
_COMPACT_ENTRY = '"[0-9:A-Z]*+":[1-9][0-9]{0,8}+'
_COMPACT_MAP = rf"\A\{{{_COMPACT_ENTRY}(?:,{_COMPACT_ENTRY})*+\}}\z"
# Replaces the quotes around keys in all other maps. Their keys may contain quotes but not control characters.
_DELIMITER = "\x01"


def tokenize_map(text: Column) -> Column:
    """Split a map into tokens, returning null if it is missing or malformed."""
    counts = F.regexp_extract_all(text, F.lit(_ENTRY), 3).cast("array<bigint>")
    in_range = F.coalesce(F.array_max(counts) <= MAX_COUNT, F.lit(True))
    normalized = F.regexp_replace(
        text, f"{_ENTRY}[,}}]{_SPACE}", f"{_DELIMITER}$1$2{_DELIMITER}:$3,"
    )
    fast_path = F.when(text.rlike(_COMPACT_MAP), F.split(text, '"'))
    return fast_path.when(
        text.rlike(_ANY_MAP) & in_range, F.split(normalized, _DELIMITER)
    )


def entry_count(tokens: str) -> Column:
    """Count the map entries in the ``tokens`` column, including duplicate keys."""
    return F.expr(f"array_size({tokens}) div 2")


def all_positions(tokens: str) -> Column:
    """Return the index of every key in input order, or null if there are no keys."""
    return F.expr(_all_positions_sql(tokens))


def deduplicated_positions(tokens: str) -> Column:
    """Return the last index of each distinct key, ordered by first occurrence, or null if there are no keys."""
    plain_keys = (
        rf"filter({tokens}, (piece, at) -> at % 2 = 1 AND NOT contains(piece, '\\'))"
    )
    all_distinct = f"size(array_distinct({plain_keys})) = size({tokens}) div 2"
    sorted_entries = f"sort_array(transform({_all_positions_sql(tokens)}, at -> struct({_key_sql(tokens, 'at')} AS key, at AS at)))"
    first_entries, last_entries = (
        f"filter(run, (entry, i) -> NOT entry.key <=> get(run, i {offset}).key)"
        for offset in ("- 1", "+ 1")
    )
    spans = f"sort_array(zip_with({first_entries}, {last_entries}, (earliest, latest) -> array(earliest.at, latest.at)))"
    last_positions = f"transform(array({sorted_entries}), run -> transform({spans}, span -> span[1]))[0]"
    return F.expr(f"IF({all_distinct}, {_all_positions_sql(tokens)}, {last_positions})")


def entry_at(tokens: str, position: str) -> dict[str, Column]:
    """Return the JSON-unescaped ``key`` and its ``visitors`` count at the given position."""
    return {
        "key": F.expr(_key_sql(tokens, position)),
        "visitors": F.expr(_count_sql(tokens, position)),
    }


def entries_at(tokens: str, positions: str) -> dict[str, Column]:
    """Return arrays of the keys (``origins``) and visitor counts (``counts``) at the given positions."""
    element_exprs = {
        "origins": _key_sql(tokens, "at"),
        "counts": _count_sql(tokens, "at"),
    }
    return {
        name: F.expr(f"transform({positions}, at -> {expr})")
        for name, expr in element_exprs.items()
    }


def strip_inner_braces(text: Column) -> Column:
    """Merge comma-separated maps by removing every brace that is not the first or last character."""
    return F.regexp_replace(text, r"[{}](?<!\A.)(?!\z)", "")


def fuse_chunks(chunks: Column) -> Column:
    """Join chunks with commas and strip the inner braces.

    Only chunk boundaries are checked, so :func:`strip_inner_braces` must already have been applied to each chunk.
    """

    def trim_braces(text: Column, index: Column) -> Column:
        has_prev = index > 0
        has_next = index < F.size(chunks) - 1
        is_multichar = F.length(text) > 1
        left_trim = (
            has_prev & (has_next | is_multichar) & F.left(text, F.lit(1)).isin("{", "}")
        ).cast("int")
        right_trim = (
            has_next
            & (has_prev | is_multichar)
            & F.right(text, F.lit(1)).isin("{", "}")
        ).cast("int")
        return F.substr(text, left_trim + 1, F.length(text) - left_trim - right_trim)

    return F.array_join(F.transform(chunks, trim_braces), ",")


def _all_positions_sql(tokens: str) -> str:
    return f"IF(size({tokens}) > 1, sequence(1, size({tokens}) - 2, 2), NULL)"


def _key_sql(tokens: str, position: str) -> str:
    raw_key = f"{tokens}[{position}]"
    quotes_escaped = (
        rf"""regexp_replace({raw_key}, r'\G((?:[^"\\]|\\.)*+)"', r'$1\\"')"""
    )
    decoded_key = f"""get_json_object(concat('["', {quotes_escaped}, '"]'), '$[0]')"""
    return rf"IF(contains({raw_key}, '\\'), {decoded_key}, {raw_key})"


def _count_sql(tokens: str, position: str) -> str:
    count_token = f"{tokens}[{position} + 1]"
    return f"bigint(substring({count_token}, 2, octet_length({count_token}) - 2))"
