"""Executor cache reservations for concurrent model fits.

A fit scans its cached rows once per tree level. Rows evicted to disk by other fits must be deserialized on
every pass, which takes far longer than waiting for those fits to finish.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import SparkSession

from flatgauge.session import cache_capacity

# Leave headroom for shuffles and for uneven distribution of partitions across executors.
CACHE_FRACTION = 0.7

_memory_released = Condition()
_reservations: list[int] = []


@contextmanager
def reserved_cache(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Reserve ``n_bytes`` of cache, blocking until enough is free. A request that exceeds the limit runs alone."""
    with _memory_released:
        _memory_released.wait_for(
            lambda: not _reservations
            or sum(_reservations) + n_bytes <= CACHE_FRACTION * cache_capacity(spark)
        )
        _reservations.append(n_bytes)
    try:
        yield
    finally:
        with _memory_released:
            _reservations.remove(n_bytes)
            _memory_released.notify_all()
