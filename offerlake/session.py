"""Helpers for creating Spark sessions, temporarily overriding settings and running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 4
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The JVM does not JIT-compile methods over 8,000 bytes, so very wide stages run faster without whole-stage codegen.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_STARTUP_SETTINGS = {
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and backfill steps repeat their plans, which compile to more than the default 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

_SQL_DEFAULTS = {
    **CODEGEN_SETTINGS,
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With large pages, a batch of the default 4,096 rows would exceed a gigabyte.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Each Python worker and its task hold several copies of a batch outside Spark-managed memory.
    _ARROW_BATCH_BYTES_KEY: "8m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "offerlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's SQL defaults. ``settings`` and ``spark-submit`` take precedence."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Apply the library's Arrow batch byte limit to an externally created session, unless it already sets one.

    The setting is not restored afterwards, because Spark reads it only when a plan executes.
    """
    spark.conf.set(
        _ARROW_BATCH_BYTES_KEY,
        spark.conf.get(_ARROW_BATCH_BYTES_KEY, _SQL_DEFAULTS[_ARROW_BATCH_BYTES_KEY]),
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run ``action`` on each item in a thread pool so that short stages overlap, and return the results in order.

    The jobs inherit the caller's job group. They share the session's settings, so at most one may modify them.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
