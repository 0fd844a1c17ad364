"""Metrics collected while a job writes its output, without a second pass over the input."""

from __future__ import annotations

from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation


class Counters:
    """Named aggregate metrics observed at selected points in a single query plan.

    Metrics from a job's final stage are exact. Earlier stages double-count rows when retried after an executor
    failure, so use their metrics for reporting only, never for control flow.
    """

    def __init__(self) -> None:
        self._points: list[tuple[Observation, DataFrame, list[Column]]] = []

    def attach(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Return ``df`` with ``aggregates`` attached as observed metrics. The rows are unchanged."""
        observation = Observation()
        columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        self._points.append((observation, df, columns))
        return df.observe(observation, *columns)

    def values(self) -> dict[str, Any]:
        """Return the metric values by name. Call this only after an action has executed the plan."""
        metrics: dict[str, Any] = {}
        for observation, df, columns in self._points:
            try:
                metrics.update(observation.get)
            except Py4JJavaError:
                # Spark prunes branches that turn out to be empty from the plan, along with their observations.
                metrics.update(df.agg(*columns).first().asDict())
        return metrics
