"""Per-tree bootstrap sample counts for the rows of packed ``blocks``.

MLlib draws one stream of Poisson counts per partition and consumes it in row order, then tree order. Spark's
``sampleByKey`` draws the same stream, so sampling one slot per (row, tree) pair reproduces MLlib's bootstrap.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, monotonically_increasing_id

from flatgauge.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Number of ids that ``monotonically_increasing_id`` reserves per partition.
PARTITION_ID_STRIDE = 2**33


def row_positions() -> Column:
    """Return an id encoding each row's partition and offset, packed as a placeholder for its sample counts."""
    return array(monotonically_increasing_id())


def bootstrap_blocks(
    spark: SparkSession, blocks: RDD, n_trees: int, fraction: float, seed: int
) -> RDD:
    """Replace the ``row_positions`` in cached blocks with per-tree sample counts. Only the counts are shuffled."""
    task_by_partition = {}
    row_counts = Counter()
    n_tasks = blocks.getNumPartitions()
    for partition_id, task, n_rows in blocks.mapPartitionsWithIndex(
        _count_source_partition_rows
    ).collect():
        task_by_partition[partition_id] = task
        row_counts[partition_id] += n_rows
    part_slots = max(row_counts.values()) * n_trees
    sampled_df = _sample_slots(
        spark, max(row_counts) + 1, part_slots, fraction, seed
    ).coalesce(n_tasks)
    counts = sampled_df.mapInArrow(
        partial(_count_slots, part_slots), "part long, counts binary"
    ).rdd.map(tuple)
    copartitioned = counts.partitionBy(
        n_tasks, lambda partition_id: task_by_partition.get(partition_id, partition_id)
    )
    return (
        blocks.glom()
        .zip(copartitioned.glom())
        .flatMap(lambda pair: _attach_sample_counts(pair[0], dict(pair[1]), n_trees))
    )


def _count_source_partition_rows(
    task: int, blocks: Iterable[tuple]
) -> Iterator[tuple[int, int, int]]:
    for *_, (ids,) in blocks:
        for partition_id, n_rows in zip(
            *np.unique(ids // PARTITION_ID_STRIDE, return_counts=True), strict=True
        ):
            yield int(partition_id), task, int(n_rows)


def _sample_slots(
    spark: SparkSession, n_partitions: int, part_slots: int, fraction: float, seed: int
) -> DataFrame:
    jvm_spark = spark._jvm.org.apache.spark
    slots_df = spark.range(0, n_partitions * part_slots, 1, n_partitions).select(
        lit(0), "id"
    )
    encoders = jvm_spark.sql.Encoders
    keyed_rdd = getattr(slots_df._jdf, "as")(
        encoders.tuple(encoders.INT(), encoders.LONG())
    ).javaRDD()
    sampled_rdd = (
        jvm_spark.api.java.JavaPairRDD.fromJavaRDD(keyed_rdd)
        .sampleByKey(True, {0: fraction}, seed + 1)
        .values()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(sampled_rdd.rdd(), encoders.LONG()).toDF(),
        spark,
    )


def _count_slots(
    part_slots: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(part_slots, np.int8))
    for batch in filter(len, batches):
        slots = batch.column(0).to_numpy()
        for chunk in np.split(slots, np.flatnonzero(np.diff(slots // part_slots)) + 1):
            (partition_id, start), slot_counts = divmod(
                chunk.item(0), part_slots
            ), np.bincount(chunk - chunk[0])
            counts[partition_id][start : start + len(slot_counts)] += slot_counts
    for partition_id, slot_counts in counts.items():
        yield pa.record_batch(
            {"part": [partition_id], "counts": [slot_counts.tobytes()]}
        )


def _attach_sample_counts(
    blocks: Iterable[tuple], counts: dict[int, bytes], n_trees: int
) -> Iterator[tuple]:
    for *fields, (ids,) in blocks:
        (part_ids, offsets), sample_counts = np.divmod(
            ids, PARTITION_ID_STRIDE
        ), np.empty((len(ids), n_trees), np.int8)
        for part_id in np.unique(part_ids).tolist():
            sample_counts[part_ids == part_id] = np.frombuffer(
                counts[part_id], np.int8
            ).reshape(-1, n_trees)[offsets[part_ids == part_id]]
        yield *fields, np.ascontiguousarray(sample_counts.T)
