"""Exact per-document text statistics used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from flatgauge.llm.arrays import (
    SPACE,
    WHITE_SPACE,
    TokenizedTexts,
    hash_ngrams,
    mix64,
    find_runs,
    split_words,
    iter_text_chunks,
    build_translation_table,
)

REPEAT_WINDOW = 5

_BYTE_CLASSES = {
    "word_chars": bytes(
        byte for byte in range(256) if byte != SPACE and byte & 0xC0 != 0x80
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
}
COUNT_COLUMNS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_letterless_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_TRANSLATION_TABLE = build_translation_table(WHITE_SPACE)
_IS_LETTER = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``COUNT_COLUMNS``, all 0 for null text. Words are delimited by ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_capitals`` the letters A-Z, ``n_lines`` non-blank lines,
    ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words covered by any
    5-gram that occurs more than once in the text. All non-ASCII characters count as letters.
    """

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def count_text(texts: pa.Array) -> pa.Array:
        chunk_counts = [
            compute_text_counts(texts[chunk])
            for chunk in iter_text_chunks(texts, 1 << 18)
        ]
        return pa.StructArray.from_arrays(
            [
                np.concatenate([chunk[name] for chunk in chunk_counts])
                for name in COUNT_COLUMNS
            ],
            COUNT_COLUMNS,
        )

    return count_text(text)


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts, _TRANSLATION_TABLE)
    n_texts = len(texts)
    bin_indices = (np.arange(n_texts) * 256).repeat(
        np.diff(words.offsets[words.firsts])
    ) + words.data
    histogram = np.bincount(bin_indices, minlength=n_texts * 256).reshape(n_texts, 256)
    is_letter = np.frombuffer(words.data.tobytes().translate(_IS_LETTER), bool)
    is_letterless = ~np.logical_or.reduceat(is_letter, words.offsets[:-1])
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        **{
            name: histogram[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        "n_letterless_words": np.bincount(
            words.owners[is_letterless], minlength=n_texts
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": np.bincount(
            words.owners[_in_repeated_window(words)], minlength=n_texts
        ),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = (
        pc.list_parent_indices(lines_per_text).to_numpy().astype(np.int64)[has_word]
    )
    line_keys = np.sort(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        line_keys[find_runs(line_keys)[0]] >> 32, minlength=len(texts)
    )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within its text.

    Hashes can collide, so matches are only candidates. They are verified by sorting on text index and word ids.
    """
    word_ids = words.encoded().indices.to_numpy()
    text_indices = words.owners
    starts = words.windows(REPEAT_WINDOW)
    hashes = hash_ngrams(
        mix64((text_indices << 32 | word_ids).view(np.uint64)), REPEAT_WINDOW
    )[starts]
    order = hashes.argsort()
    _, lengths = find_runs(hashes[order])
    candidates = starts[order[(lengths > 1).repeat(lengths)]]

    sort_keys = np.stack(
        [
            text_indices[candidates],
            *(word_ids[candidates + offset] for offset in range(REPEAT_WINDOW)),
        ]
    )
    order = np.lexsort(sort_keys)
    _, lengths = find_runs(*sort_keys[:, order])
    repeat_starts = candidates[order[(lengths > 1).repeat(lengths)]]
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return is_covered
