"""Deterministic random train/test splits and folds with exact sizes.

Rows are randomly ordered by a seeded hash of their id. Instead of sorting all rows by hash, only the hash
values at the split boundaries are computed. Each row is then assigned to a split by comparing its hash with
those boundaries, which avoids shuffling the full dataset.
"""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from flatgauge.columns import ROW_ID
from flatgauge.frames import collect_bounded
from flatgauge.functions import stats
from flatgauge.functions.encoding import map_label
from flatgauge.operators.groups import with_running_totals

SEED = 42
FOLDS = 5
TEST_FRACTION = Fraction(1, 5)

# Strata are locations, like the one-hot columns. Their sizes and boundaries become literals in the query plan.
MAX_STRATA = 10_000
# Search margin around a boundary's expected rank, in multiples of sqrt(group size): at least 8 standard deviations.
BORDER_MARGIN = 4


def _draw(row_id: str, salt: str, seed: int) -> Column:
    """Return a seeded hash of the id. For a given seed it maps 64-bit ids one to one, so there are no collisions."""
    return xxhash64(lit(f"{salt}:{seed}"), col(row_id).cast("bigint"))


def compute_test_size(n: int, test_fraction: Fraction = TEST_FRACTION) -> int:
    return math.ceil(n * test_fraction)


def allocate_train_quotas(
    sizes: Mapping[str, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[str, int]:
    """Allocate training rows in proportion to stratum size, using the largest remainder method."""
    n = sum(sizes.values())
    n_train = n - compute_test_size(n, test_fraction)
    quotas = {stratum: size * n_train // n for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(sizes[stratum] * n_train % n), stratum)
    )
    for stratum in by_remainder[: n_train - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def stratified_split(
    rows: DataFrame,
    label: Column,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
    row_id: str = ROW_ID,
) -> DataFrame:
    """Add ``stratum`` and ``split`` ("train" or "test"). Rows with a null label are assigned to the first stratum.

    The ids and labels are scanned three times, so pass a materialised table.
    """
    label_counts = collect_bounded(
        rows.groupBy(label.alias("stratum")).count(), MAX_STRATA, "strata"
    )
    first_stratum = min(
        (name for name, _ in label_counts if name is not None), default=None
    )
    default_stratum = first_stratum or ""
    sizes = Counter()
    for name, size in label_counts:
        sizes[default_stratum if name is None else name] += size

    group = coalesce(label, lit(default_stratum))
    row_hash = _draw(row_id, "split", seed)
    ranks = {
        name: [quota]
        for name, quota in allocate_train_quotas(sizes, test_fraction).items()
    }
    boundaries = _find_order_statistics(rows, group, row_hash, sizes, ranks)
    max_train_hash = map_label(
        group, {name: boundary for (name, _), boundary in boundaries.items()}, "bigint"
    )
    split = when(row_hash <= max_train_hash, "train").otherwise("test")
    return rows.withColumns(
        {"stratum": coalesce(label, lit(first_stratum)), "split": split}
    )


def summarise_split(split: DataFrame) -> DataFrame:
    """Return each stratum's row count and percentage of the full, train and test sets."""
    is_train = col("split") == "train"
    count_exprs = {
        "all": F.count("*"),
        "train": count_if(is_train),
        "test": count_if(~is_train),
    }
    counts = split.groupBy("stratum").agg(
        *(count.alias(f"n_{name}") for name, count in count_exprs.items())
    )
    totals = with_running_totals(
        counts, [], ["stratum"], {name: col(f"n_{name}") for name in count_exprs}
    )
    pct_exprs = {
        f"{name}_pct": stats.percent(col(f"n_{name}"), col(f"{name}_total"))
        for name in count_exprs
    }
    return totals.select(*counts.columns, *stats.alias_columns(pct_exprs))


def fold_sizes(n: int, folds: int = FOLDS) -> list[int]:
    return [n // folds + (index < n % folds) for index in range(folds)]


def with_folds(
    rows: DataFrame, folds: int = FOLDS, seed: int = SEED, row_id: str = ROW_ID
) -> DataFrame:
    """Add a 1-based ``fold`` column. Fold sizes differ by at most one row, and the larger folds come first.

    The ids are scanned more than once, so pass a materialised table.
    """
    n = rows.count()
    row_hash = _draw(row_id, "fold", seed)
    end_ranks = list(accumulate(fold_sizes(n, folds)))[:-1]
    boundaries = (
        _find_order_statistics(
            rows, lit("all"), row_hash, {"all": n}, {"all": end_ranks}
        )
        if n
        else {}
    )
    return rows.withColumn(
        "fold",
        sum(((row_hash > bound).cast("int") for bound in boundaries.values()), lit(1)),
    )


def hash_fold(key: str, folds: int = FOLDS, seed: int = SEED) -> Column:
    """Assign a fold by hashing the key. Sizes are only roughly equal, but assignments are stable as rows are added."""
    return (pmod(_draw(key, "stable fold", seed), lit(folds)) + 1).cast("int")


def _order_statistic_bounds(rank: int, size: int) -> list[int]:
    """Return high-probability bounds for the hash at ``rank`` among ``size`` uniformly distributed hashes."""
    margin = BORDER_MARGIN * math.isqrt(size)
    rank_bounds = (max(rank - margin, 0), min(rank + margin, size))
    return [bound * (2**64 - 1) // size - 2**63 for bound in rank_bounds]


def _find_order_statistics(
    rows: DataFrame,
    group: Column,
    row_hash: Column,
    sizes: Mapping[str, int],
    ranks: Mapping[str, Sequence[int]],
) -> dict[tuple[str, int], int]:
    """Return the group's k-th smallest hash for each requested (group, k) with k >= 1.

    Hashes are bucketed using a narrow range around each requested rank, as in Meng, "Scalable simple random sampling
    and stratified sampling" (2013). The first scan counts the rows per bucket to locate each rank exactly. The
    second sorts only the buckets that contain a requested rank, whose size grows as sqrt(group size).
    """
    edges = {
        name: [
            edge
            for rank in ranks[name]
            for edge in _order_statistic_bounds(rank, sizes[name])
        ]
        for name in ranks
    }
    bucket_id = F.size(
        F.filter(
            map_label(group, edges, "array<bigint>"), lambda edge: edge < col("_draw")
        )
    )
    bucketed = rows.withColumn("_draw", row_hash).select(
        concat_ws(":", bucket_id, group).alias("stretch"), "_draw"
    )
    counts = dict(bucketed.groupBy("stretch").count().collect())

    targets = defaultdict(dict)
    for name in ranks:
        offsets = [
            0,
            *accumulate(
                counts.get(f"{index}:{name}", 0) for index in range(len(edges[name]))
            ),
        ]
        for rank in filter(None, ranks[name]):
            index = bisect_left(offsets, rank) - 1
            targets[f"{index}:{name}"][rank - offsets[index]] = (name, rank)

    positions = map_label(
        col("stretch"),
        {bucket: list(by_pos) for bucket, by_pos in targets.items()},
        "array<bigint>",
    )
    pos = row_number().over(Window.partitionBy("stretch").orderBy("_draw"))
    boundaries = (
        bucketed.filter(positions.isNotNull())
        .withColumn("place", pos)
        .filter(array_contains(positions, col("place")))
    )
    return {
        targets[bucket][pos]: boundary for bucket, boundary, pos in boundaries.collect()
    }
