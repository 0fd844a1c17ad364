"""Spark session creation and per-job configuration."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let jobs and streams share the codegen cache, so generated code is compiled once and reused.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
ROWS_PER_TASK = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("blockflow").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside the ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def partitions_for(
    spark: SparkSession, n_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return the partition count for ``n_rows`` rows, capped at the session's number of shuffle partitions."""
    return max(
        1,
        min(
            math.ceil(n_rows / rows_per_task),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        ),
    )


def build_fixed_partition_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Create a separate session for a long chain of joins against one cached table of ``n_rows`` rows.

    With a fixed partition count, the cached table is never reshuffled and each join is a single stage. Adaptive query
    execution would replan the whole chain after every stage, and IDs in codegen class names would force the same code
    to be recompiled for each, so both are disabled. Other settings are copied from ``spark``, which is not modified.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(partitions_for(spark, n_rows)),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.constraintPropagation.enabled": "false",
    }
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently. Wait for all of them to finish before raising the first failure."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
