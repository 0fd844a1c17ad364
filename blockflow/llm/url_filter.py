"""Apply URL allowlists and blocklists of any size using an equi-join on hash prefixes.

A rule is a host and a path. It matches URLs on that host or any subdomain whose path starts with the rule's path.
Each URL is expanded into candidate host suffixes and path prefixes, limited to the label counts, path lengths and path
endings found in the rules. Candidates are joined to rules on a 32-bit prefix of their SHA-256 digest, and each match is
then verified against the full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.llm.corpus import text_or_empty
from blockflow.llm.urls import host_labels, lower_ascii, url_host, url_path
from blockflow.operators.joins import broadcast_if_small, join_aggregates
from blockflow.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_BYTES_PER_RULE = 256


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, highest-precedence matching ``rule`` and ``verdict``.

    Matching ``rules`` (see ``RULE_SCHEMA``) are ranked by longest rule, then longest host, then block over allow.
    If none matches, as for a null URL, ``rule`` is null and the verdict is ``default``. A rule without a path covers
    its whole host. Rules without a host, or with a verdict other than allow or block, are ignored.
    """
    rules, metrics = materialize_with_metrics(
        _hash_rules(rules, prefix_bytes),
        size=F.sum(F.octet_length("precedence.rule") + _BYTES_PER_RULE),
        label_counts=F.collect_set("n_labels"),
        path_lengths=F.collect_set("path_length"),
        path_endings=F.collect_set("path_ending"),
    )
    parsed_urls = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    candidates = (
        parsed_urls.select("host", "path")
        .distinct()
        .withColumn("suffix", F.explode(_host_suffixes(metrics["label_counts"])))
        .withColumn(
            "prefix",
            F.explode(_path_prefixes(metrics["path_lengths"], metrics["path_endings"])),
        )
        .select(
            "host", "path", _digest(F.col("suffix"), F.col("prefix")).alias("digest")
        )
        .withColumn("short_hash", F.substring("digest", 1, prefix_bytes))
    )
    best_matches = (
        candidates.join(broadcast_if_small(rules, metrics["size"] or 0), "short_hash")
        .groupBy("host", "path")
        .agg(
            F.max(
                F.when(F.col("digest") == F.col("rule_digest"), F.col("precedence"))
            ).alias("winner")
        )
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    pages_with_rules = join_aggregates(
        parsed_urls, best_matches, ["host", "path"], "left"
    )
    return pages_with_rules.select("page_id", "host", "path", "winner.rule", verdict)


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = lower_ascii(F.col("host"))
    path = text_or_empty("path")
    rule = F.concat(host, path)
    digest = _digest(host, path)
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    return rules.filter((host != "") & F.col("verdict").isin(ALLOW, BLOCK)).select(
        F.substring(digest, 1, prefix_bytes).alias("short_hash"),
        digest.alias("rule_digest"),
        precedence.alias("precedence"),
        F.size(host_labels(host)).alias("n_labels"),
        F.length(path).alias("path_length"),
        F.right(path, F.lit(1)).alias("path_ending"),
    )


def _host_suffixes(label_counts: list[int]) -> Column:
    host = F.col("host")
    counts = F.filter(
        F.lit(sorted(label_counts)).cast("array<int>"),
        lambda count: count <= F.size(host_labels(host)),
    )
    return F.transform(
        counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )


def _path_prefixes(lengths: list[int], endings: list[str]) -> Column:
    """Return the path prefixes whose length is in ``lengths`` and whose last character is in ``endings``.

    If all rules end in ``/``, this yields at most one prefix per directory level.
    """
    path = F.col("path")
    last_characters = F.lit(sorted(endings)).cast("array<string>")
    valid_lengths = F.filter(
        F.lit(sorted(lengths)).cast("array<int>"),
        lambda length: length <= F.length(path),
    )
    prefixes = F.transform(valid_lengths, lambda length: F.left(path, length))
    return F.filter(
        prefixes,
        lambda prefix: F.array_contains(last_characters, F.right(prefix, F.lit(1))),
    )


def _digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 digest of ``host#path``. The delimiter is safe because a URL's host never contains ``#``."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))
