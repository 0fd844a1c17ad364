"""Tokenize text inside Spark tasks using the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from blockflow.llm.batches import lengths_to_offsets

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
CACHE_BITS = 21

# Preprocessing config of lowercase word tokenizers. It is case-insensitive, and never merges letters with punctuation
# or across whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LOWERCASE_LATIN_PATTERN = re.compile("[a-zß-öø-ÿ]+")
_SPACE, _LETTER, _MARK = 1, 2, 3
_ASCII_CHAR_CLASSES = {
    _SPACE: string.whitespace,
    _LETTER: string.ascii_letters,
    _MARK: string.punctuation,
}
_BYTE_CLASS_TABLE = bytes(
    sum(
        char_class
        for char_class, chars in _ASCII_CHAR_CLASSES.items()
        if chr(byte) in chars
    )
    for byte in range(256)
)
_KEY_BYTES = 16
# Odd 64-bit constants for multiplicative hashing.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class _WordCache:
    """A fixed-size, direct-mapped cache of token ids for short words, with vectorized lookup.

    Each slot stores a word's bytes as two integers, so hits are exact, plus the offset and count of its ids in a pool.
    A hash collision evicts the existing entry, and the whole cache is cleared when the pool is full.
    """

    def __init__(self, bits: int) -> None:
        self._bits = bits
        self._slots = np.zeros(
            1 << bits,
            [("head", "u8"), ("tail", "u8"), ("place", "i4"), ("count", "i4")],
        )
        self._pool = np.empty(4 << bits, np.uint32)
        self._used = 0

    def look_up(
        self,
        text: bytes,
        starts: np.ndarray,
        ends: np.ndarray,
        encode_word: Callable[[bytes], list[int]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words ``text[start:end]`` and each word's offsets into them."""
        if self._used > 3 << self._bits:
            self._slots[:], self._used = 0, 0
        head, tail = self._keys(text, starts, ends - starts)
        slot_indices = (
            (head * _HASH_MULTIPLIERS[0] + tail * _HASH_MULTIPLIERS[1])
            >> 64 - self._bits
        ).view(np.int64)
        entries = self._slots.take(slot_indices)
        is_long = ends - starts > _KEY_BYTES
        pool_offsets = entries["place"].astype(np.int64)
        counts = entries["count"].astype(np.int64)

        misses = np.flatnonzero(
            (entries["head"] != head)
            | (entries["tail"] != tail)
            | (counts == 0)
            | is_long
        )
        words = [
            text[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        pool_offsets[misses], counts[misses] = self._add_to_pool(words, encode_word)
        inserts = misses[~is_long[misses]]
        self._slots[slot_indices[inserts]] = np.rec.fromarrays(
            [head[inserts], tail[inserts], pool_offsets[inserts], counts[inserts]],
            self._slots.dtype,
        )

        offsets = lengths_to_offsets(counts)
        return (
            self._pool.take(
                np.repeat(pool_offsets - offsets[:-1], counts) + np.arange(offsets[-1])
            ),
            offsets,
        )

    @staticmethod
    def _keys(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Return each word's first 16 bytes as two uint64 values, padded with 0xFF, which never occurs in UTF-8."""
        byte_windows = np.ndarray(
            len(text) + 9, "<u8", text + bytes(_KEY_BYTES), strides=1
        )
        padding_masks = np.array(
            [(1 << 64) - (1 << 8 * length) for length in range(9)], np.uint64
        )
        return [
            byte_windows[starts + offset]
            | padding_masks.take(lengths - offset, mode="clip")
            for offset in (0, 8)
        ]

    def _add_to_pool(
        self, words: list[bytes], encode_word: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        word_to_index: dict[bytes, int] = {}
        word_indices = np.array(
            [word_to_index.setdefault(word, len(word_to_index)) for word in words],
            np.int64,
        )
        encoded = list(map(encode_word, word_to_index))
        offsets = self._used + lengths_to_offsets(list(map(len, encoded)))
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[self._used : offsets[-1]], self._used = (
            list(chain.from_iterable(encoded)),
            offsets[-1],
        )
        return offsets[word_indices], np.diff(offsets)[word_indices]


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does, then appends ``end_id``.

    Lowercase word tokenizers encode each word independently, so their results are cached per word in
    ``2 ** memo_bits`` slots, which is many times faster. Other tokenizers, and texts that contain a special token,
    fall back to encoding the whole text.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, memo_bits: int = CACHE_BITS
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._spell_bytes = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._memo = _WordCache(memo_bits)
        config = json.loads(tokenizer_json)
        self._special_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self._by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and not any(token["normalized"] for token in config["added_tokens"])
            # Special tokens must span multiple words, or lowercasing a word could turn it into one.
            and all(len(_word_bounds(token)[0]) > 1 for token in self._special_tokens)
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of ``texts`` and the token count of each text."""
        raw_texts = texts.cast(pa.binary()).to_pylist()
        cacheable_mask = [
            self._by_word and not any(token in text for token in self._special_tokens)
            for text in raw_texts
        ]
        cacheable_texts = [
            text if is_cacheable else b""
            for text, is_cacheable in zip(raw_texts, cacheable_mask)
        ]
        joined = b" ".join(cacheable_texts).lower()
        starts, ends = _word_bounds(joined)
        ids, word_offsets = self._memo.look_up(joined, starts, ends, self._encode_word)
        offsets = word_offsets[
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in cacheable_texts])
            )
        ]
        ids_per_text = [
            text_ids if is_cacheable else np.array(self._encode_whole(text), np.uint32)
            for text_ids, text, is_cacheable in zip(
                np.split(ids, offsets[1:-1]), raw_texts, cacheable_mask
            )
        ]
        end_token = np.array([self._end_id], np.uint32)
        return (
            np.concatenate(
                [chunk for text_ids in ids_per_text for chunk in (text_ids, end_token)]
            ),
            np.array(list(map(len, ids_per_text))) + 1,
        )

    def _encode_word(self, word: bytes) -> list[int]:
        """Encode one word.

        Words made only of lowercase letters need no normalization or splitting, so they go directly to the model.
        """
        if word.isalpha():
            return [token.id for token in self._merge(word.decode())]
        if _LOWERCASE_LATIN_PATTERN.fullmatch(decoded := word.decode(errors="replace")):
            return [token.id for token in self._merge(self._spell_bytes(decoded)[0][0])]
        return self._encode_whole(word)

    def _encode_whole(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word.

    Splits on whitespace, and also where punctuation follows a letter to reduce the number of distinct words.
    """
    char_classes = np.frombuffer(
        (b" " + text + b" ").translate(_BYTE_CLASS_TABLE), np.uint8
    )
    is_space = char_classes == _SPACE
    is_split = (char_classes[:-1] == _LETTER) & (char_classes[1:] == _MARK)
    return np.flatnonzero((is_space[:-1] > is_space[1:]) | is_split), np.flatnonzero(
        (is_space[:-1] < is_space[1:]) | is_split
    )


class SharedEncoder:
    """A :class:`TextEncoder` for Spark tasks, built lazily once per worker process and reused throughout the job.

    Only the driver needs access to ``tokenizer_file``, which defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_file: str | None, end_id: int
    ) -> None:
        path = (
            Path(tokenizer_file)
            if tokenizer_file
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._sent = spark.sparkContext.broadcast(
            {"arguments": (path.read_text(encoding="utf-8"), end_id)}
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """See :meth:`TextEncoder.encode`."""
        worker_state = self._sent.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = TextEncoder(*worker_state["arguments"])
        return worker_state["encoder"].encode(texts)


def ids_as_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split ``ids`` into consecutive slices of the given ``lengths``, each packed as little-endian uint32."""
    offsets = pa.array(4 * lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    values = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, values])
