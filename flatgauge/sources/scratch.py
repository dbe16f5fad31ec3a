"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from flatgauge.sources.files import OwnedDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scratch_dir: ContextVar[OwnedDirectory | None] = ContextVar(
    "scratch scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flatgauge-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, subdir: str) -> str:
    return f"{get_shared_dir(spark)}/flatgauge/{subdir}/{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate files. Inside a ``scratch_scope``, they are deleted on exit."""
    scratch_dir = _current_scratch_dir.get()
    return (
        f"{scratch_dir.path}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_shared_path(spark, "scratch")
    )


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame for reuse or to truncate its lineage.

    The data is written as Parquet, so it survives executor loss, reads benefit from column pruning,
    counts need only metadata, and the planner has accurate sizes when choosing a join strategy.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame like ``stage``, but preserve its exact partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged inside the block on exit. Write or show results before leaving the block."""
    scratch_dir = OwnedDirectory(spark, new_shared_path(spark, "scratch"))
    token = _current_scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _current_scratch_dir.reset(token)
        scratch_dir.remove()


def leaves_no_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in its own ``scratch_scope``. It must return a stored table or a small local DataFrame."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper
