"""Streaming deduplication of captures with bounded keyed state.

Spark's watermark-based deduplication measures its horizon from a key's first row, keeps an arbitrary row per batch
and silently drops late rows. Here every capture resets the horizon, the earliest row is kept, and late rows are
emitted with a flag.

Spark calls Python once per state key, and the call overhead far exceeds the work per listing. The state key is
therefore the listing number modulo the number of groups, and each call processes all listings in its group.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flatgauge.functions.time import to_microseconds
from flatgauge.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Prime, so that listing numbers assigned with a fixed stride are still distributed across all groups.
NUM_STATE_GROUPS = 4093

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_SESSION_SCHEMA = "ilan_no bigint, received bigint, feed_seq bigint, capture string, last_seen bigint, clock bigint"


def fresh_captures(
    captures: DataFrame, horizon: timedelta, num_groups: int = NUM_STATE_GROUPS
) -> DataFrame:
    """Return captures whose listing is new or was not seen within ``horizon``, plus late rows flagged ``is_late``.

    First deliveries are expected in ``received_at`` order. A row is late if it was received more than ``horizon``
    before a row of an earlier batch. Its listing's state may have been evicted, so it cannot be deduplicated.

    ``num_groups`` must not change for the lifetime of the stream's checkpoint.
    """
    serialized = captures.select(
        "ilan_no",
        unix_micros("received_at").alias("received"),
        "feed_seq",
        to_json(struct("*"), _TIMESTAMP_OPTIONS).alias("capture"),
    )
    sessions = serialized.mapInArrow(
        partial(_sessionize_captures, horizon=to_microseconds(horizon)), _SESSION_SCHEMA
    )
    # Null listing numbers form their own group, so 0 is a safe placeholder for them within it.
    keyed = sessions.withColumn("listing", coalesce("ilan_no", lit(0))).withColumns(
        {
            "ilan_no": pmod("ilan_no", lit(num_groups)),
            "clock": timestamp_micros("clock"),
        }
    )
    deduplicated = (
        keyed.withWatermark("clock", f"{to_microseconds(horizon)} microseconds")
        .groupBy("ilan_no")
        .applyInPandasWithState(
            partial(_deduplicate_with_state, horizon=to_microseconds(horizon)),
            "capture string, is_late boolean",
            "listings array<bigint>, last_seen array<bigint>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return deduplicated.select(
        inline(array(from_json("capture", captures.schema, _TIMESTAMP_OPTIONS))),
        "is_late",
    )


def _sessionize_captures(
    batches: Iterator[pa.RecordBatch], horizon: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each session of a listing's captures to its first row and last timestamp before the shuffle.

    Spark drops rows whose ``clock`` is behind the watermark, so it is set only on a copy of the latest session.
    """
    for batch in batches:
        sorted_batch = batch.sort_by(
            [(name, "ascending") for name in ("ilan_no", "received", "feed_seq")]
        )
        listing_codes = (
            sorted_batch["ilan_no"].dictionary_encode("encode").indices.to_numpy()
        )
        timestamps = sorted_batch["received"].to_numpy()
        boundaries = np.flatnonzero(
            (np.diff(listing_codes) != 0) | (np.diff(timestamps) > horizon)
        )
        start_indices = np.append(0, boundaries + 1)
        last_seen = timestamps[np.append(boundaries, -1)]
        sessions = sorted_batch.take(start_indices).append_column(
            "last_seen", pa.array(last_seen)
        )
        yield sessions.append_column("clock", pa.nulls(len(sessions), pa.int64()))
        latest_session = sessions.slice(last_seen.argmax(), 1)
        yield latest_session.append_column("clock", latest_session["last_seen"])


def _deduplicate_with_state(
    _: tuple, parts: Iterator[pd.DataFrame], state: GroupState, horizon: int
) -> Iterator[pd.DataFrame]:
    """Deduplicate a group's sessions in order and evict expired listings. The oldest listing sets the timeout."""
    watermark = 1000 * state.getCurrentWatermarkMs()
    last_seen = dict(zip(*state.get, strict=True)) if state.exists else {}
    columns = ("received", "feed_seq", "capture", "last_seen", "listing")
    input_parts = () if state.hasTimedOut else parts
    sessions = {
        session
        for part in input_parts
        for session in zip(*(part[name].tolist() for name in columns), strict=True)
    }
    is_late_by_capture = {}
    for received, _, capture, session_end, listing in sorted(sessions):
        if watermark and received < watermark:
            is_late_by_capture[capture] = True
        elif listing not in last_seen or received - last_seen[listing] > horizon:
            is_late_by_capture[capture] = False
        last_seen[listing] = max(session_end, last_seen.get(listing, session_end))
    unexpired = {
        listing: seen_at
        for listing, seen_at in last_seen.items()
        if not watermark or seen_at >= watermark
    }
    if unexpired:
        state.update((list(unexpired), list(unexpired.values())))
        state.setTimeoutTimestamp(max(min(unexpired.values()) // 1000, 1))
    elif state.exists:
        state.remove()
    if is_late_by_capture:
        yield pd.DataFrame(
            {
                "capture": is_late_by_capture.keys(),
                "is_late": is_late_by_capture.values(),
            }
        )
