"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

A document is split only if it exceeds the maximum sequence length (Ding et al., "Fewer truncations improve language
modeling", 2024). Bins of all sizes are open at once. Each new bin gets the capacity with the lowest cost per expected
token and is shrunk to fit its contents at the end, following Friesen and Langston, "Variable sized bin packing".
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from flatgauge.llm.arrays import lengths_to_offsets, concat_ranges
from flatgauge.llm.rows import with_row_numbers
from flatgauge.llm.tokenizing import SharedEncoder, token_count
from flatgauge.sources.schemas import to_ddl
from flatgauge.sources.scratch import stage

# Allowed sequence lengths and their cost in tokens: a fixed overhead, the padded length, and attention, which adds
# length / 24,576 per token for a model with hidden size 4,096.
DEFAULT_COSTS = {
    length: 64 + length * (1 + length / 24_576)
    for length in (512, 1024, 2048, 4096, 8192)
}
# Pieces are assigned round-robin to independently packed groups of up to this size, wasting about one bin per group.
PIECES_PER_GROUP = 20_000

_TOKEN_PIECES_SCHEMA = "doc_id long, token_start long, n_tokens long, ids array<int>"
_BIN_ASSIGNMENT_TYPES = {"bin_id": "long", "capacity": "long", "bin_offset": "long"}


def pack_documents(
    documents: DataFrame,
    vocabulary: str | None = None,
    costs: Mapping[int, float] = DEFAULT_COSTS,
) -> DataFrame:
    """Run ``pack_lengths`` on each text's token count plus one end token. Null or empty text has only the end token."""
    n_tokens = (
        token_count("text", SharedEncoder(documents.sparkSession, vocabulary)) + 1
    )
    # Stage the counts: sorting samples its input first, which would otherwise tokenize everything twice.
    return pack_lengths(
        stage(documents.select("doc_id", n_tokens.alias("n_tokens"))), costs
    )


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign the tokens of each row (doc_id, n_tokens) to bins whose capacities are keys of ``costs``.

    Returns one row per document piece: ``doc_id``, ``token_start`` and ``n_tokens`` identify its tokens, and
    ``bin_id``, ``capacity`` and ``bin_offset`` give its placement. Duplicate rows and null ids are packed normally;
    a null or zero length produces no pieces. Ties in length are broken by id, so the result does not depend on input
    partitioning. Other columns are ignored.
    """
    max_capacity = _get_max_capacity(costs)
    total_tokens = col("n_tokens").cast("long")
    starts = explode(sequence(lit(0), total_tokens - 1, lit(max_capacity))).alias(
        "token_start"
    )
    pieces = lengths.filter(total_tokens > 0).select(
        col("doc_id").cast("long"), starts, "n_tokens"
    )
    pieces = pieces.withColumn(
        "n_tokens", least(total_tokens - col("token_start"), lit(max_capacity))
    )
    return _assign_bins(pieces, dict(costs), pieces_per_group)


def build_training_sequences(
    documents: DataFrame,
    end_id: int,
    pad_id: int,
    vocabulary: str | None = None,
    costs: Mapping[int, float] = DEFAULT_COSTS,
) -> DataFrame:
    """Fill the bins of ``pack_documents`` with token ids, returning rows (bin_id, capacity, n_tokens, ids, pieces).

    ``ids`` holds ``n_tokens`` tokens, right-padded with ``pad_id`` to exactly ``capacity`` entries. ``pieces`` lists
    (bin_offset, doc_id, token_start, n_tokens) in order, so a trainer can mask cross-document attention. Every document
    ends with ``end_id``, and null or empty text produces only that token. Duplicate rows and rows with duplicate or
    null ids are all packed, each with its own tokens. Other columns are ignored, and empty input returns no rows.
    """
    encoder = SharedEncoder(documents.sparkSession, vocabulary)
    tokenize = partial(
        _tokenize_into_pieces,
        encoder=encoder,
        end_id=end_id,
        longest=_get_max_capacity(costs),
    )
    pieces = documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, _TOKEN_PIECES_SCHEMA
    )
    pieces = stage(
        pieces.withColumns(
            {"ids_hash": xxhash64("ids"), "piece_no": monotonically_increasing_id()}
        )
    )
    assigned = _assign_bins(pieces.drop("ids"), dict(costs), PIECES_PER_GROUP).join(
        pieces.select("piece_no", "ids"), "piece_no"
    )

    bin_pieces = sort_array(
        collect_list(struct("bin_offset", "doc_id", "token_start", "n_tokens", "ids"))
    )
    bins = assigned.groupBy("bin_id", "capacity").agg(
        F.sum("n_tokens").alias("n_tokens"), bin_pieces.alias("held")
    )
    padding = array_repeat(lit(pad_id), (col("capacity") - col("n_tokens")).cast("int"))
    output_columns = {
        "ids": concat(flatten("held.ids"), padding),
        "pieces": transform("held", lambda piece: piece.dropFields("ids")),
    }
    return bins.withColumns(output_columns).drop("held")


def _get_max_capacity(costs: Mapping[int, float]) -> int:
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError("Lengths and their costs must be positive")
    return max(costs)


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch], encoder: SharedEncoder, end_id: int, longest: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, ids, counts in encoder.get().encode(batch["text"]):
            terminated_ids = np.insert(ids, np.cumsum(counts), end_id)
            n_pieces = counts // longest + 1
            doc_indices = np.arange(len(counts)).repeat(n_pieces)
            starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * longest
            sizes = np.minimum(counts[doc_indices] + 1 - starts, longest)
            token_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes).astype(np.int32), terminated_ids
            )
            doc_ids = batch["doc_id"][chunk].take(doc_indices)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "token_start": starts,
                    "n_tokens": sizes,
                    "ids": token_lists,
                }
            )


def _assign_bins(
    pieces: DataFrame, costs: dict[int, float], pieces_per_group: int
) -> DataFrame:
    """Add each piece's bin, capacity and offset. Ties in length are broken by the remaining columns."""
    ranked, n_pieces = with_row_numbers(
        pieces, [desc("n_tokens"), *pieces.drop("n_tokens").columns], "rank_no"
    )
    groups = ranked.withColumn(
        "group", col("rank_no") % max(math.ceil(n_pieces / pieces_per_group), 1)
    ).groupBy("group")
    return groups.applyInArrow(
        lambda group: _pack_group(group, costs, pieces_per_group),
        to_ddl(dict(pieces.dtypes) | _BIN_ASSIGNMENT_TYPES),
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each item's bin and offset, and each bin's final capacity. ``sizes`` must be in descending order."""
    capacities_by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    remaining_tokens = sum(sizes)
    bins, offsets, loads = [], [], []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for size in sizes:
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        else:
            free_space = _choose_bin_capacity(size, remaining_tokens, costs)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            if not bins_by_free_space[free_space - size]:
                insort(free_spaces, free_space - size)
            bins_by_free_space[free_space - size].append(bin_id)
    return (
        bins,
        offsets,
        [
            next(capacity for capacity in capacities_by_cost if capacity >= load)
            for load in loads
        ],
    )


def _choose_bin_capacity(
    size: int, remaining_tokens: int, costs: Mapping[int, float]
) -> int:
    """Return the capacity with the lowest cost per expected token.

    Upcoming items are about the same size as this one, so the expected load is as many of them as fit, capped at
    ``remaining_tokens``.
    """
    candidates = (capacity for capacity in sorted(costs) if capacity >= size)
    return min(
        candidates,
        key=lambda capacity: costs[capacity]
        / min(capacity - capacity % size, remaining_tokens),
    )


def _pack_group(
    group: pa.Table, costs: Mapping[int, float], pieces_per_group: int
) -> pa.Table:
    pieces = group.sort_by("rank_no")
    bins, offsets, capacities = map(
        np.array, pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
    )
    assignments = {
        "bin_id": bins + pieces["group"][0].as_py() * pieces_per_group,
        "capacity": capacities[bins],
        "bin_offset": offsets,
    }
    return pa.table(
        {
            name: pieces[name]
            for name in pieces.column_names
            if name not in ("rank_no", "group")
        }
        | assignments
    )
