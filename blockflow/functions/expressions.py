"""General-purpose column expression helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_or_empty(array: Column) -> Column:
    """Replace a null array with an empty array.

    Use this when exploding an array that is expensive to compute. For a bare column the optimizer infers a size
    filter, which evaluates the array expression two more times.
    """
    return F.coalesce(array, F.array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(lambda acc, x: acc + x, columns)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(denominator > 0, numerator / denominator)


def bucket_lower_bound(value: Column, lower_bounds: Sequence[float]) -> Column:
    """Return the largest of ``lower_bounds`` that is less than or equal to ``value``."""
    bucket = F.when(F.lit(False), None)
    for bound in sorted(lower_bounds, reverse=True):
        bucket = bucket.when(value >= bound, bound)
    return bucket


def sum_where(condition: Column, value: Column) -> Column:
    """Aggregate function: sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, value).otherwise(0))


def deterministic_sum(value: Column) -> Column:
    """Aggregate function: sum doubles below one million, with bit-identical results regardless of partitioning."""
    return F.sum(value.cast("decimal(24,18)")).cast("double")


def entropy(weight: Column) -> Column:
    """Aggregate function: compute the Shannon entropy, in nats, of the normalized weights, which must be positive."""
    total = F.sum(weight)
    return F.when(
        F.count(weight) > 1, F.log(total) - F.sum(weight * F.log(weight)) / total
    ).otherwise(0.0)
