"""Encode text as token ids using a ``tokenizers`` file, caching the ids of common words.

A byte-level tokenizer pre-tokenizes text with a fixed pattern and never merges across those splits.
A text's ids are therefore the concatenation of its words' ids, and most words are cache hits.
"""

import json
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cellarflow.llm.batches import iter_text_slices

ID_BYTES = 4
_CACHE_BYTES = 2**24
_BYTES_PER_CALL = 2**11
_MAX_WHITESPACE_CODE_POINT = 0x3000


class CachingEncoder:
    """A tokenizer, built from its JSON definition, with a cache of previously encoded words."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_words = _splits_at_words(json.loads(definition))
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode each text as little-endian 32-bit ids, adding no special tokens. Nulls are treated as empty."""
        offsets, data = _get_buffers(texts.fill_null("").cast(pa.large_binary()))
        is_boundary = (
            _find_word_ends(data)
            if self._splits_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        n_cached = len(self._known_words)
        words = pa.concat_arrays(
            [self._known_words, _to_binary_array(boundaries, data)]
        ).dictionary_encode()
        new_words = words.dictionary[n_cached:]
        new_ids = (
            self._learn(new_words[rows])
            for rows in iter_text_slices(new_words, _BYTES_PER_CALL)
        )
        word_ids = pa.concat_arrays([self._known_ids, *new_ids])
        # Common words appear early, so evict the newest entries when the cache is full.
        n_retained = (
            len(word_ids)
            * _CACHE_BYTES
            // max(words.dictionary.nbytes + word_ids.nbytes, _CACHE_BYTES)
        )
        self._known_words, self._known_ids = (
            words.dictionary[:n_retained],
            word_ids[:n_retained],
        )
        id_offsets, ids = _get_buffers(word_ids.take(words.indices[n_cached:]))
        pa.default_memory_pool().release_unused()
        return _to_binary_array(id_offsets[np.searchsorted(boundaries, offsets)], ids)

    def _learn(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = ID_BYTES * np.searchsorted(
            encoding.word_ids, np.arange(len(texts) + 1)
        )
        return _to_binary_array(offsets, np.array(encoding.ids, "<u4"))


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], CachingEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their Python worker's encoder.

    Workers reuse broadcast values across tasks, so the encoder's word cache is reused as well.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> CachingEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _splits_at_words(definition: dict) -> bool:
    """Return whether the tokenizer is known to split at every word end. If not, texts are encoded whole."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
    )
    crosses_boundary = (
        token["rstrip"]
        or _find_word_ends(np.frombuffer(token["content"].encode(), np.uint8)).any()
        for token in definition["added_tokens"]
    )
    return (
        is_supported and definition["normalizer"] is None and not any(crosses_boundary)
    )


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    is_suffix = np.zeros((256, 256), bool)
    for encoded in (
        chr(code).encode()
        for code in range(_MAX_WHITESPACE_CODE_POINT + 1)
        if chr(code).isspace()
    ):
        is_suffix[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return is_suffix


_IS_WHITESPACE_SUFFIX = _build_whitespace_suffix_table()
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where whitespace begins, or a period or comma follows a letter."""
    is_end = np.zeros(len(data) + 1, bool)
    next_bytes = data[1:]
    before_space = np.flatnonzero((next_bytes == ord(" ")) | (next_bytes == ord("\n")))
    is_end[before_space + 1] = ~_IS_WHITESPACE_SUFFIX[
        data[before_space - 1], data[before_space]
    ]
    before_punctuation = np.flatnonzero(
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_end[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    return is_end


def _get_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets, rebased to 0, and the data buffer of an array without nulls."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
