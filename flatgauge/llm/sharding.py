"""Deterministic shuffling into shards using a Feistel permutation of the global row numbers.

A balanced Feistel network permutes the integers below a power of four. Cycle walking reapplies it until the result is
a valid row number, which takes fewer than four iterations on average (Black and Rogaway, "Ciphers with arbitrary
finite domains", 2002). A row's shard and slot can be computed from its row number alone, and vice versa.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, call_function, col, lit

from flatgauge.llm.arrays import mix64
from flatgauge.llm.rows import row_hash, with_row_numbers

ROUNDS = 8


class Permutation(NamedTuple):
    """A seeded permutation of ``range(size)``."""

    size: int
    seed: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return mix64(
            mix64(np.full(ROUNDS, self.seed % 2**64, np.uint64))
            + np.arange(1, ROUNDS + 1, dtype=np.uint64)
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 42
) -> DataFrame:
    """Add ``row_no``, the row's position in ``order_by`` order, and its ``shard`` and ``slot`` after shuffling.

    Shard sizes differ by at most one row, and each shard's slots are contiguous from 0. The row number at a slot is
    ``Permutation(n_rows, seed).backward([slot * n_shards + shard])``. The result is independent of input partitioning:
    nulls sort first, ties are broken by row hash, and duplicate rows each get a slot. With fewer rows than shards, the
    last shards are empty. All columns are carried through the sort, so pass only those that are needed.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered, n_rows = with_row_numbers(df, [*order_by, row_hash(df)], "row_no")
    permutation = Permutation(n_rows, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    permuted = numbered.withColumn("slot", permute("row_no"))
    slot = call_function("div", col("slot"), lit(n_shards))
    return permuted.withColumns(
        {"shard": (col("slot") % n_shards).cast("int"), "slot": slot}
    )


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    seed: int = 42,
) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``.

    Reading a shard's files by part number yields its slots in order. Large shards are written by multiple tasks, so
    the shard count does not limit parallelism. Empty shards have no ``shard=N`` directory.
    """
    partitioned = assign_shards(df, n_shards, order_by, seed).repartitionByRange(
        "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
