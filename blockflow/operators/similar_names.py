"""An exact edit-distance similarity join, based on Pass-Join (Li et al., 2011).

If a name is split into ``max_edits + 1`` segments, at least one survives ``max_edits`` edits unchanged and near its
original offset. Segments therefore serve as blocking keys: only names that share one are compared. In a skewed bucket,
such as "... Market", removing the shared segment and the common prefix and suffix keeps matches within the threshold.
The remainders are bucketed again, and the split is kept if it saves enough comparisons. Skewed buckets of names that
really are similar are left intact and salted across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.functions.expressions import let
from blockflow.operators.joins import join_aggregates, spread_by
from blockflow.scratch import materialize, materialize_with_metrics

# Buckets with more comparisons per row than this are treated as skewed and considered for splitting.
MAX_COMPARISONS_PER_ROW = 100
# Keep a split only if at most this fraction of the bucket's comparisons remains.
_MAX_REMAINING_FRACTION = 0.5
_ROWS_PER_SALT = 256
_MAX_SHORT_NAME_BYTES = 128


def join_similar_names(
    df_a: DataFrame,
    df_b: DataFrame,
    join_key: str,
    condition: Column,
    max_edits: int,
    max_comparisons_per_row: int = MAX_COMPARISONS_PER_ROW,
) -> DataFrame:
    """Return the distinct :func:`candidate_pairs` whose ``name_a`` and ``name_b`` are within ``max_edits``.

    The candidate count is quadratic in the names per key, so pairs are filtered in the join and only matches are
    shuffled. Long names are too expensive to replicate to every bucket, so they are joined back and compared afterwards.
    """
    may_match = F.coalesce(
        F.levenshtein("short_name_a", "short_name_b", max_edits) >= 0, F.lit(True)
    )
    candidates = candidate_pairs(
        df_a, df_b, join_key, condition & may_match, max_edits, max_comparisons_per_row
    ).distinct()
    for side, df in (("a", df_a), ("b", df_b)):
        name = f"name_{side}"
        name_id = f"name_id_{side}"
        short_name = f"short_name_{side}"
        long_names = (
            df.filter(_is_long(side))
            .withColumns(_compact_name_columns(side))
            .select(name_id, name)
            .distinct()
        )
        candidates = join_aggregates(candidates, long_names, [name_id], "left")
        candidates = candidates.withColumn(name, F.coalesce(short_name, name)).drop(
            name_id, short_name
        )
    return candidates.filter(
        _is_within_edit_distance(F.col("name_a"), F.col("name_b"), max_edits)
    )


def candidate_pairs(
    df_a: DataFrame,
    df_b: DataFrame,
    join_key: str,
    condition: Column,
    max_edits: int,
    max_comparisons_per_row: int = MAX_COMPARISONS_PER_ROW,
) -> DataFrame:
    """Return row pairs that match on ``join_key`` and satisfy ``condition``, once per shared bucket.

    Only pairs where ``name_a`` is no longer than ``name_b`` are returned. In both the result and ``condition``, each
    name is replaced by its ``length`` and ``short_name`` (``name_id`` for long names), suffixed with ``_a`` or ``_b``.
    """

    def prepare_side(df: DataFrame, side: str, length_diffs: list[int]) -> DataFrame:
        name = F.col(f"name_{side}")
        return (
            df.withColumn("surplus", F.explode(F.lit(length_diffs)))
            .withColumns(
                {
                    "rest": name,
                    f"length_{side}": F.length(name),
                    **_compact_name_columns(side),
                }
            )
            .withColumns(
                {
                    "in_a": F.lit(side == "a"),
                    "bucket": F.xxhash64(join_key, F.length(name) - F.col("surplus")),
                }
            )
            .drop(join_key, f"name_{side}")
        )

    shorter = prepare_side(df_a, "a", [0])
    longer = prepare_side(df_b, "b", list(range(max_edits + 1)))
    pending = _bucket_by_segment(
        shorter.unionByName(longer, allowMissingColumns=True), max_edits
    )
    finalized = []
    while True:
        skewed_buckets, metrics = materialize_with_metrics(
            _sizes(pending).filter(F.col("per_row") > max_comparisons_per_row)
        )
        finalized.append(
            pending.join(skewed_buckets, "bucket", "left_anti").withColumn(
                "n_shares", F.lit(1).cast("long")
            )
        )
        if not metrics["rows"]:
            return _join_within_buckets(
                reduce(DataFrame.unionByName, finalized),
                shorter.columns,
                longer.columns,
            ).filter(condition)
        skewed_rows = materialize(
            pending.join(
                skewed_buckets.select("bucket", "comparisons", "n_shares"), "bucket"
            )
        )
        rebucketed = materialize(
            _bucket_by_segment(_strip_common_affixes(skewed_rows, max_edits), max_edits)
        )
        split_costs = (
            _sizes(rebucketed, "parent")
            .groupBy("parent")
            .agg(F.sum("comparisons").alias("left"))
        )
        should_split = F.col("left") <= _MAX_REMAINING_FRACTION * F.col("comparisons")
        split_parents = materialize(
            split_costs.join(skewed_buckets, F.col("parent") == F.col("bucket"))
            .filter(should_split)
            .select("parent")
        )
        finalized.append(
            skewed_rows.join(split_parents.toDF("bucket"), "bucket", "left_anti").drop(
                "comparisons"
            )
        )
        pending = rebucketed.join(split_parents, "parent", "left_semi").select(
            *pending.columns
        )


def _is_within_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two names is at most ``max_edits``.

    Spark's edit distance is quadratic in the length, so long names have their common prefix and suffix stripped first.
    These are found by binary search on the bytes, with a margin in case the search ends inside a multibyte character.
    """

    def common_affix_length(get_affix: Callable[[Column, Column], Column]) -> Column:
        def extend_match(n_bytes: Column, stride: Column) -> Column:
            probe_bytes = F.least(
                n_bytes + stride, F.octet_length(a), F.octet_length(b)
            )
            return F.when(
                get_affix(a.cast("binary"), probe_bytes)
                == get_affix(b.cast("binary"), probe_bytes),
                probe_bytes,
            ).otherwise(n_bytes)

        n_bytes = F.aggregate(
            F.lit([1 << power for power in range(20, -1, -1)]), F.lit(0), extend_match
        )
        return F.greatest(
            F.length(get_affix(a.cast("binary"), n_bytes).cast("string")) - 3, F.lit(0)
        )

    def trimmed_distance(affix_lengths: Column) -> Column:
        prefix_len = affix_lengths[0]
        suffix_len = F.least(
            affix_lengths[1], F.least(F.length(a), F.length(b)) - affix_lengths[0]
        )
        return F.levenshtein(
            *[
                F.substr(name, prefix_len + 1, F.length(name) - prefix_len - suffix_len)
                for name in (a, b)
            ],
            max_edits,
        )

    affix_lengths = F.array(
        common_affix_length(lambda text, n: F.substr(text, F.lit(1), n)),
        common_affix_length(lambda text, n: F.substr(text, -n, n)),
    )
    return (
        F.when(
            F.octet_length(a) > _MAX_SHORT_NAME_BYTES,
            let(affix_lengths, trimmed_distance),
        ).otherwise(F.levenshtein(a, b, max_edits))
        >= 0
    )


def _is_long(side: str) -> Column:
    return F.octet_length(f"name_{side}") > _MAX_SHORT_NAME_BYTES


def _compact_name_columns(side: str) -> dict[str, Column]:
    name = F.col(f"name_{side}")
    is_long = _is_long(side)
    return {
        f"short_name_{side}": F.when(~is_long, name),
        f"name_id_{side}": F.when(is_long, F.unhex(F.md5(name))),
    }


def _bucket_by_segment(df: DataFrame, max_edits: int) -> DataFrame:
    """Emit a row per segment and feasible offset, hashing the segment into ``bucket`` and removing it from ``rest``."""
    n_segments = max_edits + 1
    shift_limit = f"IF(in_a, 0, {max_edits})"
    start, end = (
        f"int((length(rest) - surplus) * {index} div {n_segments})"
        for index in ("segment", "(segment + 1)")
    )
    # The unchanged segment can be assumed to have at most ``segment`` edits before it and the remaining edits after it.
    min_shift = f"greatest(-{shift_limit}, -segment, surplus - ({max_edits} - segment))"
    max_shift = f"least({shift_limit}, segment, surplus + ({max_edits} - segment))"
    return (
        df.withColumn("segment", F.expr(f"explode(sequence(0, {max_edits}))"))
        .withColumn(
            "offset",
            F.expr(f"explode(sequence({start} + {min_shift}, {start} + {max_shift}))"),
        )
        .withColumn("width", F.expr(f"{end} - {start}"))
        .filter("offset >= 0 AND width >= 0 AND offset + width <= length(rest)")
        .withColumn(
            "bucket",
            F.expr("xxhash64(bucket, segment, substring(rest, offset + 1, width))"),
        )
        .withColumn(
            "rest",
            F.expr("concat(left(rest, offset), substring(rest, offset + width + 1))"),
        )
        .drop("segment", "offset", "width")
    )


def _strip_common_affixes(skewed_rows: DataFrame, max_edits: int) -> DataFrame:
    """Strip each ``parent`` bucket's common prefix and suffix from ``rest``, dropping buckets left too short to segment."""

    def common_prefix_length(text: Column) -> Column:
        min_chars, max_chars = (
            F.split(agg_func(text), "") for agg_func in (F.min, F.max)
        )
        char_matches = F.zip_with(min_chars, max_chars, lambda x, y: x.eqNullSafe(y))
        return (F.array_position(F.array_append(char_matches, False), False) - 1).cast(
            "int"
        )

    remainder = F.col("rest")
    affix_lengths = skewed_rows.groupBy("bucket").agg(
        common_prefix_length(remainder).alias("head"),
        common_prefix_length(F.reverse(remainder)).alias("tail"),
        F.min(F.length(remainder)).alias("shortest"),
    )
    splittable = join_aggregates(
        skewed_rows,
        affix_lengths.filter(f"shortest - head - tail > {max_edits}"),
        ["bucket"],
    )
    trimmed = F.expr("substring(rest, head + 1, length(rest) - head - tail)")
    return splittable.withColumns({"rest": trimmed, "parent": F.col("bucket")}).select(
        *skewed_rows.columns, "parent"
    )


def _sizes(df: DataFrame, *extra_keys: str) -> DataFrame:
    count_a = F.count_if("in_a").cast("double")
    count_b = F.count_if(~F.col("in_a"))
    return df.groupBy(*extra_keys, "bucket").agg(
        (count_a * count_b).alias("comparisons"),
        (count_a * count_b / (count_a + count_b)).alias("per_row"),
        F.ceil(count_a / _ROWS_PER_SALT).alias("n_shares"),
    )


def _join_within_buckets(
    df: DataFrame, columns_a: list[str], columns_b: list[str]
) -> DataFrame:
    """Pair rows within each bucket, salting the shorter names and replicating the longer ones to every salt."""
    only_a = [name for name in columns_a if name not in columns_b]
    only_b = [n for n in columns_b if n not in columns_a]
    hashed_salt = F.pmod(F.xxhash64(*only_a), "n_shares")
    all_salts = F.expr("explode(sequence(0L, n_shares - 1))")
    shorter, longer = (
        spread_by(
            df.filter(side_filter).select("bucket", salt.alias("share"), *columns),
            "bucket",
            "share",
        )
        for side_filter, salt, columns in (
            ("in_a", hashed_salt, only_a),
            ("NOT in_a", all_salts, only_b),
        )
    )
    # Force a sort-merge join: Spark's size estimates ignore explode, so it could broadcast a side that is far too large.
    return shorter.join(longer.hint("merge"), ["bucket", "share"]).drop(
        "bucket", "share"
    )
