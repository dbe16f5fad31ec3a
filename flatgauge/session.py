"""SparkSession helpers and library-specific session configuration."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Maximum rows from a single group that an operator sends to one task. Larger groups are split into chunks.
ROWS_PER_TASK_KEY = "spark.flatgauge.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Maximum number of independent Spark actions, such as cross-validation fits, that run concurrently.
CONCURRENT_ACTIONS_KEY = "spark.flatgauge.concurrentActions"
DEFAULT_CONCURRENT_ACTIONS = 10

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, so wide projections run faster when Spark splits them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Jobs also run on any user-supplied session."""
    builder = SparkSession.builder.appName("flatgauge").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def cache_capacity(spark: SparkSession) -> int:
    """Return the total storage memory of the running executors, in bytes."""
    context = spark.sparkContext._jsc.sc()
    memory_status = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        context.getExecutorMemoryStatus()
    )
    driver_address = context.env().blockManager().blockManagerId().hostPort()
    return sum(
        memory._1()
        for address, memory in memory_status.items()
        if context.isLocal() or address != driver_address
    )


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit."""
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


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's job group and context. A failure cancels any actions not yet started.
    """
    pool = ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENT_ACTIONS_KEY, str(DEFAULT_CONCURRENT_ACTIONS)))
    )
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
