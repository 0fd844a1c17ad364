"""Column expressions for parsing URLs. A null URL, or one without ``://``, has an empty host and path."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockflow.llm.corpus import text_or_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_NOT_VISIBLE_ASCII = "[^!-~]"


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def host_labels(host: Column) -> Column:
    """Split a host into its dot-separated labels."""
    return F.split(host, r"\.")


def target_uri(url: Column) -> Column:
    """Percent-encode all characters outside visible ASCII. A null or empty URL becomes ``about:blank``."""

    def percent_encode(character: Column) -> Column:
        encoded = F.regexp_replace(F.hex(character), "..", "%$0")
        return F.when(character.rlike(_NOT_VISIBLE_ASCII), encoded).otherwise(character)

    url = F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))
    return F.when(
        url.rlike(_NOT_VISIBLE_ASCII),
        F.array_join(F.transform(F.split(url, ""), percent_encode), ""),
    ).otherwise(url)


def reversed_host_key(url: Column) -> Column:
    """Build a SURT-style key, e.g. ``com,example,www)/en/?page=2``, to sort a site's pages and subdomains together."""
    return F.concat(
        F.array_join(F.reverse(host_labels(url_host(url))), ","),
        F.lit(")"),
        url_path(url),
        _extract_url_part(url, 3),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group)
