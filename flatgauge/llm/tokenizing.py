"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Callable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from flatgauge.llm.arrays import (
    SPACE,
    WHITE_SPACE,
    to_binary_array,
    flatten_bytes,
    split_words,
    iter_text_chunks,
    build_translation_table,
)
from flatgauge.llm.rows import limit_arrow_batches

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Size limit for each Python worker's cache of token ids by word.
MEMORY_BYTES = 32 << 20

_CHUNK_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_WHITE_SPACE_TABLE = build_translation_table(WHITE_SPACE)
_LOWER_CASE = np.frombuffer(build_translation_table(b"", fold_case=True), np.uint8)
# Uncached words are encoded in batches, delimited by this separator.
_SEPARATOR = "~"
# Word-by-word encoding is safe if pre-tokenizing this text gives the same result as pre-tokenizing its normalized
# words separately, and if word normalization cannot affect the tokenizer's added tokens.
_PROBE_TEXT = " One  word,\tIt's\n\n1 2\r\nof etc.\v(é)\fe.g.,! . \u0301x 語 語 "
_UNCHANGED_TOKEN_PATTERN = r"(?![A-Za-z])[^\s.,]+"


def default_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word's leading A-Z and insert a space between an ASCII letter and a following period or comma."""
    data, offsets = flatten_bytes(words)
    data, lowercased = data.copy(), _LOWER_CASE[data]
    data[offsets[:-1]] = lowercased[offsets[:-1]]
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    split_points = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
    return to_binary_array(
        np.insert(data, split_points, SPACE),
        offsets + np.searchsorted(split_points, offsets),
    )


def _encode_by_word(
    texts: pa.Array, encode_distinct_words: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    words = split_words(texts, _WHITE_SPACE_TABLE)
    encoded = words.encoded()
    ids = encode_distinct_words(encoded.dictionary).take(encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.firsts), ids.values)


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode`` does without special tokens, padding or truncation.

    If the tokenizer ignores whitespace and case and splits on punctuation, a text's token ids are the concatenated
    ids of its normalized words. Each word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        [self._divider] = self._ids_of([_SEPARATOR])
        normalized_words = (
            b" ".join(_normalize_words(pa.array(_PROBE_TEXT.split())).to_pylist())
            .decode()
            .split()
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        pretokens_match = self._pieces(_PROBE_TEXT) == list(
            chain(*map(self._pieces, normalized_words))
        )
        self.works_by_word = pretokens_match and all(
            re.fullmatch(_UNCHANGED_TOKEN_PATTERN, token) for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (slice, flattened token ids, per-text token counts) for each consecutive chunk of ``texts``."""
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            ids, counts = (
                self._encode_words if self.works_by_word else self._encode_whole
            )(texts[chunk])
            pa.default_memory_pool().release_unused()
            yield chunk, ids, counts

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _ids_of(self, texts: list[str]) -> Iterator[list[int]]:
        return (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(ids, np.int32)
            for ids in self._ids_of(texts.fill_null("").to_pylist())
        ]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = _encode_by_word(
            texts, lambda words: _encode_by_word(_normalize_words(words), self._look_up)
        )
        return ids.values.to_numpy(), np.diff(ids.offsets.to_numpy()).astype(np.int64)

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding cache misses and caching them until the cache is full."""
        match_indices = pc.index_in(self._words, distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        cached_ids = self._ids.filter(match_indices.is_valid())
        new_ids = [
            self._encode_new(words)
            for words in batched(new_words.to_pylist(), _WORDS_PER_CALL)
        ]
        if self._words.nbytes + self._ids.nbytes < MEMORY_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return pa.concat_arrays([cached_ids, *new_ids]).take(
            np.concatenate([hit_indices, miss_indices]).argsort()
        )

    def _encode_new(self, words: tuple[bytes, ...]) -> pa.ListArray:
        [ids] = self._ids_of(
            [f"{_SEPARATOR} ".encode().join([*words, b""]).decode(errors="replace")]
        )
        ids = np.array(ids, np.int32)
        separator_positions = (
            np.flatnonzero(ids == self._divider[0]) if len(self._divider) == 1 else []
        )
        if len(separator_positions) != len(words):
            return pa.array(
                self._ids_of([word.decode(errors="replace") for word in words]),
                self._ids.type,
            )
        offsets = np.concatenate([[0], separator_positions - np.arange(len(words))])
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.delete(ids, separator_positions)
        )


class SharedEncoder:
    """Broadcasts a vocabulary to the executors, where each Python worker lazily builds one ``TextEncoder`` from it."""

    def __init__(self, spark: SparkSession, vocabulary: str | None = None) -> None:
        limit_arrow_batches(spark)
        definition = Path(vocabulary or default_vocabulary_path()).read_text("utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> TextEncoder:
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = TextEncoder(worker_state["definition"])
        return worker_state["encoder"]


def token_count(text: Column | str, encoder: SharedEncoder) -> Column:
    """Return the number of tokens in ``text``, or 0 if it is null."""

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([counts for _, _, counts in encoder.get().encode(texts)])
        )

    return count_tokens(text)
