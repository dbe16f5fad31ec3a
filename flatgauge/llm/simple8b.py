"""Block-based Simple-8b word-aligned encoding (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word select how many ids are packed into its 60-bit payload. Words never span blocks, and an
index stores each block's offset, so any range of blocks can be decoded independently. Ids of ``ESCAPE`` or more, such
as padding markers, are encoded as ``ESCAPE`` and stored uncompressed after the block's code words.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from flatgauge.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    sliding_window_reduce,
)

# Ids per word and bits per id, for selectors 0 to 15.
IDS_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS_PER_ID = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_IDS = 1024
ESCAPE = (1 << 20) - 1
BLOCK_ENTRY = np.dtype(
    [("offset", "<i8"), ("n_ids", "<i4"), ("n_words", "<i2"), ("n_escapes", "<i2")]
)

_PAYLOAD_BITS = 60
_OVERFLOW_SENTINEL = 255


class Blocks(NamedTuple):
    entries: np.ndarray  # one BLOCK_ENTRY per block
    words: np.ndarray


def _get_slot_layout(selector: int) -> list[tuple[int, int]]:
    """Return (slot, bit shift) for each id in a word with this selector. Empty for zero runs, which have no payload."""
    width = int(BITS_PER_ID[selector])
    return (
        [(slot, slot * width) for slot in range(IDS_PER_WORD[selector])]
        if width
        else []
    )


def _choose_words(
    ids: np.ndarray, block_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index in ``ids`` and its selector, greedily packing as many ids per word as fit."""
    block_ends = np.cumsum(block_sizes)
    bit_widths = np.insert(
        np.frexp(ids.astype(np.float32))[1].astype(np.uint8),
        block_ends,
        _OVERFLOW_SENTINEL,
    )
    selectors = np.full(len(bit_widths), len(IDS_PER_WORD), np.uint8)
    for count, width in zip(IDS_PER_WORD.tolist(), BITS_PER_ID.tolist()):
        fits = sliding_window_reduce(np.maximum, bit_widths, count) <= width
        selectors[: len(fits)] -= fits

    is_word_start = np.zeros(len(bit_widths), bool)
    stops = block_ends + np.arange(len(block_sizes))
    cursors = stops - block_sizes
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + IDS_PER_WORD[selectors[cursors]]
        unfinished = cursors < stops
        cursors = cursors[unfinished]
        stops = stops[unfinished]
    starts = np.flatnonzero(is_word_start)
    return starts - starts // (BLOCK_IDS + 1), selectors[starts]


def encode(ids: np.ndarray) -> Blocks:
    """Encode ids in the range 0 to 2**64 - 1. All blocks but the last are full."""
    block_sizes = np.minimum(len(ids) - np.arange(0, len(ids), BLOCK_IDS), BLOCK_IDS)
    escape_indices = np.flatnonzero(ids >= ESCAPE)
    clipped_ids = np.minimum(ids, ESCAPE)
    starts, selectors = _choose_words(clipped_ids, block_sizes)
    code_words = np.empty(len(starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        id_offsets = starts[word_indices]
        packed = np.full(len(word_indices), selector << _PAYLOAD_BITS, np.uint64)
        for slot, shift in _get_slot_layout(selector):
            packed |= clipped_ids[slot:][id_offsets].astype(np.uint64) << shift
        code_words[word_indices] = packed

    entries = np.empty(len(block_sizes), BLOCK_ENTRY)
    n_words, n_escapes = (
        np.bincount(idx // BLOCK_IDS, minlength=len(block_sizes))
        for idx in (starts, escape_indices)
    )
    entries["offset"], entries["n_ids"] = (
        lengths_to_offsets(n_words + n_escapes)[:-1],
        block_sizes,
    )
    entries["n_words"], entries["n_escapes"] = n_words, n_escapes
    return Blocks(
        entries,
        np.insert(
            code_words, np.cumsum(n_words).repeat(n_escapes), ids[escape_indices]
        ),
    )


def decode(blocks: Blocks) -> np.ndarray:
    """Decode the blocks listed in ``blocks.entries``, with one pass per distinct selector."""
    entries = blocks.entries
    code_words = blocks.words[concat_ranges(entries["offset"], entries["n_words"])]
    selectors = (code_words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(IDS_PER_WORD[selectors])
    if not np.array_equal(
        starts[lengths_to_offsets(entries["n_words"])],
        lengths_to_offsets(entries["n_ids"]),
    ):
        raise ValueError("The words do not hold as many ids as the index says")
    ids = np.zeros(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        id_offsets = starts[word_indices]
        packed = code_words[word_indices]
        mask = (1 << int(BITS_PER_ID[selector])) - 1
        for slot, shift in _get_slot_layout(selector):
            ids[slot:][id_offsets] = packed >> shift & mask
    ids[ids == ESCAPE] = blocks.words[
        concat_ranges(entries["offset"] + entries["n_words"], entries["n_escapes"])
    ]
    return ids


def decode_range(blocks: Blocks, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the blocks that contain them."""
    offsets = lengths_to_offsets(blocks.entries["n_ids"])
    first = np.searchsorted(offsets, start, "right") - 1
    last = np.searchsorted(offsets, stop)
    return decode(Blocks(blocks.entries[first:last], blocks.words))[
        start - offsets[first] : stop - offsets[first]
    ]


def concat_blocks(parts: Sequence[Blocks]) -> Blocks:
    entries = np.concatenate([part.entries for part in parts])
    word_offsets = lengths_to_offsets(np.array([len(part.words) for part in parts]))[
        :-1
    ]
    entries["offset"] += word_offsets.repeat([len(part.entries) for part in parts])
    return Blocks(entries, np.concatenate([part.words for part in parts]))
