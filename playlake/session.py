"""Spark session setup for CLI jobs, with configuration and parallelism helpers."""

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results do not depend on these settings, so jobs can also run in an externally created session.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Song directories fan out 26 ways, which Spark's default threshold of 32 would list serially.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "24",
}

_active_context_counts: Counter = Counter()
_context_lock = threading.Lock()


def get_session(
    app_name: str = "playlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the web UI disabled by default.

    `settings` and `spark-submit --conf` take precedence over `SQL_DEFAULTS`.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(name) and name not in (settings or {}):
            spark.conf.set(name, value)
    return spark


@contextmanager
def preferring(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value unless the session already sets it explicitly.

    Contexts may overlap across threads. The value is unset when the last one exits.
    """
    key = (spark._jsparkSession, name)
    with _context_lock:
        is_managed = key in _active_context_counts or spark.conf.get(name, None) is None
        if is_managed:
            spark.conf.set(name, value)
            _active_context_counts[key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _context_lock:
                _active_context_counts[key] -= 1
                if not _active_context_counts[key]:
                    del _active_context_counts[key]
                    spark.conf.unset(name)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the cluster's default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_num_partitions(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int:
    """Estimate a partition count for rows that use far more memory than their shuffle size."""
    return max(get_shuffle_parallelism(spark), math.ceil(n_rows / rows_per_task))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so cores are not idle while one plans or commits.

    Wait for all steps to finish, then return their results or raise the first failure.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
