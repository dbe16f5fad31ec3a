"""NumPy and Arrow helpers that tasks use to work on many texts at once."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
# Texts are handled this many bytes at a time, which keeps the working arrays small. A longer text goes alone.
CHUNK_BYTES = 1 << 20
# The two multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, length: int, step: int = 1) -> np.ndarray:
    """One hash for every ``length`` well-mixed hashes that lie ``step`` apart."""
    count = max(len(hashes) - (length - 1) * step, 0)
    combined = hashes[:count].copy()
    for at in range(step, length * step, step):
        combined *= _MIX_MULTIPLIERS[0]
        combined += hashes[at : at + count]
    return combined


def sliding_window_reduce(
    extreme: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """The minimum or maximum of every ``width`` consecutive values, in a logarithmic number of passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = extreme(values[:-step], values[step:])
        covered = covered + step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every pair, concatenated."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the maximal runs in which no key changes."""
    border = np.ones(len(keys[0]) + 1, bool)
    border[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        border[1:-1] |= key[1:] != key[:-1]
    borders = border.nonzero()[0]
    return borders[:-1], borders[1:] - borders[:-1]


def iter_chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of items. The sizes in a slice, but for its last, add up to less than ``limit``."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    return iter_chunks(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their offsets. A null has no bytes."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copies of stretches of ``data``, which may overlap."""
    offsets = lengths_to_offsets(lengths)
    copied = np.empty(offsets[-1], np.uint8)
    for part in iter_chunks(lengths, CHUNK_BYTES):
        copied[offsets[part.start] : offsets[part.stop]] = data[
            concat_ranges(starts[part], lengths[part])
        ]
    return to_binary_array(copied, offsets)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position, the eight bytes that start there as one number. Zeros follow the last byte."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class TokenizedTexts(NamedTuple):
    """The words of several texts."""

    data: np.ndarray  # all words end to end, each followed by one space
    offsets: np.ndarray  # where each word starts in data, and where data ends
    firsts: np.ndarray  # the number of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @property
    def owners(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.arange(len(self.firsts) - 1).repeat(self.counts)

    def windows(self, length: int) -> np.ndarray:
        """The first words of all runs of ``length`` words that lie inside one text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - length + 1, 0))

    def encoded(self) -> pa.DictionaryArray:
        """The distinct words, each with its trailing space, and every word's number among them."""
        return to_binary_array(self.data, self.offsets).dictionary_encode()


def build_translation_table(separators: bytes, fold_case: bool = False) -> bytes:
    """A byte translation that turns separators into spaces and, if asked, A-Z into a-z."""
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


def split_words(texts: pa.Array, table: bytes) -> TokenizedTexts:
    """Split texts at the separators of a ``word_table``."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )
    data = np.frombuffer(data.tobytes().translate(table), np.uint8)
    inside = data != SPACE
    closing = np.zeros(len(data), bool)
    closing[1:] = inside[:-1] > inside[1:]
    packed = data[inside | closing]
    word_offsets = np.concatenate([[0], np.flatnonzero(packed == SPACE) + 1])
    return TokenizedTexts(
        packed, word_offsets, np.searchsorted(np.flatnonzero(closing), offsets)
    )
