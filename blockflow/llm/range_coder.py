"""An adaptive context-mixing range coder for blocks of token ids.

Three predictions are mixed for each id. The order-0 model uses the id frequencies seen so far in the block. The order-1
and order-2 models predict the id that last followed the same one-id or two-id context. Their weights are learnt online,
separately for each combination of their run lengths and whether they agree. The decoder applies the same updates in the
same order, so no model is stored.

Every block starts from a fresh model and decodes independently. It is split into segments that share this model and
advance in lockstep, each with its own range. A task can therefore vectorize over thousands of segments, one numpy lane
each. All values are integers below 2^53, so decoding is deterministic across machines.

A block consists of a header (``_HEADER_FORMAT``), its delta-encoded distinct ids, each segment's digit count as uint16,
all digits as big-endian uint32, and a CRC-32 of the preceding bytes.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

from blockflow.llm.batches import lengths_to_offsets, positions_in_runs

IDS_PER_BLOCK = 65_536

# Little-endian uint32 fields: the id count, the byte length of the deltas, and the CRC-32 of the ids.
_HEADER_FORMAT = "<III"
_N_LANES = 128
_ORDER_2_SLOTS, _ORDER_2_MULTIPLIER = 4096, 2531
# Counts and weights are updated at increasing intervals, which has little effect on the compression ratio.
_LEARNING_STEPS = (1, 4, 16, 64, 160)
# Prior hit-to-miss odds for an order with a run length of 0 to 3, and the pseudocount of misses that scales them.
_PRIOR_ODDS = (0, 1 / 32, 1 / 4, 1)
_PRIOR_MISSES = 8
_N_STATES, _MAX_WEIGHTS = 16, 1 << 19
# The range stays between 2^20 and 2^52, where floating point is exact, and is renormalized one 32-bit digit at a time.
_RANGE_BITS, _DIGIT_BITS = 52, 32
_MIN_RANGE = 2.0 ** (_RANGE_BITS - _DIGIT_BITS)
_DIGIT_BASE = 2.0**_DIGIT_BITS


class CorruptBlockError(ValueError):
    """Raised when stored bytes or decoded ids do not match their checksum."""


class _Block(NamedTuple):
    n_ids: int
    ids_crc: int
    alphabet: np.ndarray
    n_digits: np.ndarray
    digits: np.ndarray


class _Mixer:
    """Context-mixing models for a batch of blocks. A symbol is an id's rank among the distinct ids of its block.

    Frequencies accumulate in symbol order. A symbol's frequency is its count plus the weight of each order that
    predicts it. Two-row arrays hold order 1 and order 2. ``symbols`` has one row per step and one column per lane.
    """

    def __init__(self, alphabet_sizes: np.ndarray, symbols: np.ndarray) -> None:
        n_blocks = len(alphabet_sizes)
        offsets = lengths_to_offsets(alphabet_sizes)
        self._block = np.repeat(np.arange(n_blocks), _N_LANES)
        self._symbols, self._sizes, self._first = (
            symbols,
            alphabet_sizes,
            offsets[self._block],
        )
        self._counts = np.ones(offsets[-1], np.int32)

        # Packed as symbol * 4 + run length (consecutive times the symbol has followed this context, capped at 3).
        self._successors = np.zeros(offsets[-1] + n_blocks * _ORDER_2_SLOTS, np.int32)
        self._first_pair = offsets[-1] + self._block * _ORDER_2_SLOTS
        self._context = np.stack([self._first, self._first_pair])
        self._previous = np.zeros(len(self._block), np.int32)

        # A state is the pair of run lengths. Each counts four outcomes: no hit, order 1 only, order 2 only, both.
        prior = [
            (1, order_1_odds, order_2_odds, 0)
            for order_1_odds in _PRIOR_ODDS
            for order_2_odds in _PRIOR_ODDS
        ]
        self._tallies = np.tile(np.array(prior) * _PRIOR_MISSES, (n_blocks, 1))
        self._first_state = self._block * _N_STATES
        self._outcomes = []
        self._learn(0)

    def predict(self, step: int) -> np.ndarray:
        """Predict the next symbols and return each lane's total frequency."""
        if step in _LEARNING_STEPS:
            self._learn(step)
        successor = self._successors[self._context]
        self._guess, self._run = successor >> 2, successor & 3
        self._state = self._first_state + (self._run[0] * 4 + self._run[1])
        self._weight = self._weights.take(self._state, axis=1)
        return self._total + self._weight[0] + self._weight[1]

    def symbol_at(self, cum_freq: np.ndarray) -> np.ndarray:
        """Map cumulative frequencies to symbols by removing both prediction weights and using a lookup table."""
        if self._by_unit is None:
            self._by_unit = np.repeat(
                positions_in_runs(self._sizes).astype(np.uint16), self._counts
            )
        predicted, weight = self._guess, self._weight
        offset = cum_freq - self._below[self._first + predicted]
        second_is_lower = _sign_mask(predicted[1] - predicted[0])
        offset[0] -= weight[1] & second_is_lower
        offset[1] -= weight[0] & ~second_is_lower
        weight_below = np.minimum(offset & ~_sign_mask(offset), weight)
        return self._by_unit[
            self._first_unit + (cum_freq - weight_below[0] - weight_below[1])
        ]

    def advance(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Record the symbols at ``step`` and return each one's cumulative frequency and frequency."""
        symbol = self._symbols[step].astype(np.int32)
        index = self._first + symbol
        diff = self._guess - symbol
        hit = (diff == 0).astype(np.int32)
        weight_below = self._weight & _sign_mask(diff)
        hit_weight = self._weight * hit
        if step < _LEARNING_STEPS[-1]:
            self._outcomes.append(self._state * 4 + (hit[0] + hit[1] * 2))
        # If several segments of a block share a context, the last one sets its successor.
        self._successors[self._context.ravel()] = (
            np.minimum(self._run, hit * 2) + (symbol * 4 + 1)
        ).ravel()
        self._context[0] = index
        self._context[1] = self._first_pair + (
            (self._previous * _ORDER_2_MULTIPLIER + symbol) & (_ORDER_2_SLOTS - 1)
        )
        self._previous = symbol
        return (
            self._below[index] + weight_below[0] + weight_below[1],
            self._counts[index] + hit_weight[0] + hit_weight[1],
        )

    def _learn(self, step: int) -> None:
        if step:
            recent_indices = (
                self._first + self._symbols[step - len(self._outcomes) : step]
            )
            self._counts += np.bincount(
                recent_indices.ravel(), minlength=len(self._counts)
            )
            self._tallies += np.bincount(
                np.concatenate(self._outcomes), minlength=self._tallies.size
            ).reshape(-1, 4)
        self._outcomes, self._by_unit = [], None

        cum_counts = lengths_to_offsets(self._counts)[:-1]
        totals = self._sizes + step * _N_LANES
        self._first_unit, self._total = cum_counts[self._first], totals[
            self._block
        ].astype(np.int32)
        self._below = (
            cum_counts - np.repeat(self._first_unit[::_N_LANES], self._sizes)
        ).astype(np.int32)

        misses, order_1_only, order_2_only, both_orders = self._tallies.T
        hits = np.stack([order_1_only, order_2_only]) + both_orders / 2
        weight_per_hit = np.minimum(
            np.repeat(totals, _N_STATES) / misses,
            _MAX_WEIGHTS / (hits[0] + hits[1] + 1),
        )
        self._weights = (hits * weight_per_hit).astype(np.int32)


def encode_blocks(blocks: Iterable[np.ndarray]) -> Iterator[bytes]:
    """Encode arrays of 1 to ``IDS_PER_BLOCK`` ids each. Consecutive equal-length blocks are buffered and batched."""
    for n_steps, batch in groupby(blocks, lambda ids: _count_steps(len(ids))):
        yield from _encode_block_batch(list(batch), n_steps)


def decode_blocks(blocks: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Decode any subset of blocks into uint32 id arrays. Raises :class:`CorruptBlockError` for a corrupt block."""
    for n_steps, batch in groupby(
        map(_parse_block, blocks), lambda block: _count_steps(block.n_ids)
    ):
        yield from _decode_block_batch(list(batch), n_steps)


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def with_checksum(content: bytes) -> bytes:
    """Return ``content`` with its CRC-32 appended."""
    return content + zlib.crc32(content).to_bytes(4, "little")


def verify_checksum(stored: bytes) -> bytes:
    """Verify the CRC-32 appended by :func:`with_checksum` and return the original content."""
    if with_checksum(stored[:-4]) != stored:
        raise CorruptBlockError("stored bytes do not match their checksum")
    return stored[:-4]


def _encode_block_batch(blocks: list[np.ndarray], n_steps: int) -> Iterator[bytes]:
    n_lanes, alphabets = len(blocks) * _N_LANES, []
    symbols = np.empty((n_steps, n_lanes), np.uint16)
    ranks = np.zeros(max(int(ids.max()) for ids in blocks) + 1, np.uint16)
    for ids, lanes in zip(blocks, np.hsplit(symbols, len(blocks))):
        sorted_ids = np.sort(ids)
        alphabets.append(sorted_ids[np.append(True, sorted_ids[1:] != sorted_ids[:-1])])
        ranks[alphabets[-1]] = np.arange(len(alphabets[-1]))
        lanes[:] = np.resize(ranks.take(ids), (_N_LANES, n_steps)).T

    mixer = _Mixer(np.array([len(alphabet) for alphabet in alphabets]), symbols)
    low, range_size = np.zeros(n_lanes), np.full(n_lanes, 2.0**_RANGE_BITS)
    # A symbol takes at most 21 bits, and flushing a segment takes two more digits.
    digits = np.empty((n_steps * 21 // _DIGIT_BITS + 3) * n_lanes)
    cursor = np.arange(n_lanes)

    def emit_digit(lanes: np.ndarray) -> None:
        lane_low, write_pos = low[lanes], cursor[lanes]
        digits[write_pos] = digit = np.floor(lane_low / _MIN_RANGE)
        low[lanes], cursor[lanes] = (
            lane_low - digit * _MIN_RANGE
        ) * _DIGIT_BASE, write_pos + n_lanes
        range_size[lanes] *= _DIGIT_BASE

    for step in range(n_steps):
        scale = np.floor(range_size / mixer.predict(step))
        cum_freq, freq = mixer.advance(step)
        low += scale * cum_freq
        range_size = scale * freq
        emit_digit(np.flatnonzero(range_size < _MIN_RANGE))
    for _ in range(2):
        emit_digit(np.arange(n_lanes))

    by_block = np.hsplit(digits.reshape(-1, n_lanes), len(blocks)), np.split(
        cursor // n_lanes, len(blocks)
    )
    for ids, alphabet, block_digits, n_digits in zip(blocks, alphabets, *by_block):
        deltas = _delta_encode(alphabet)
        payload = _digits_to_bytes(
            block_digits.T[np.arange(len(block_digits)) < n_digits[:, None]].astype(
                np.int64
            )
        )
        header = struct.pack(_HEADER_FORMAT, len(ids), len(deltas), ids_crc32(ids))
        yield with_checksum(
            header + deltas + n_digits.astype("<u2").tobytes() + payload
        )


def _decode_block_batch(blocks: list[_Block], n_steps: int) -> Iterator[np.ndarray]:
    symbols = np.empty((n_steps, len(blocks) * _N_LANES), np.uint16)
    mixer = _Mixer(np.array([len(block.alphabet) for block in blocks]), symbols)
    digits = np.concatenate([block.digits for block in blocks], dtype=np.uint32)
    cursor = (
        lengths_to_offsets(np.concatenate([block.n_digits for block in blocks]))[:-1]
        + 2
    )
    code = digits[cursor - 2] * _DIGIT_BASE + digits[cursor - 1]
    range_size = np.full(len(cursor), 2.0**_RANGE_BITS)
    for step in range(n_steps):
        scale = np.floor(range_size / mixer.predict(step))
        symbols[step] = mixer.symbol_at((code / scale).astype(np.int32))
        cum_freq, freq = mixer.advance(step)
        code -= scale * cum_freq
        range_size = scale * freq
        refill_lanes = np.flatnonzero(range_size < _MIN_RANGE)
        read_pos = cursor[refill_lanes]
        code[refill_lanes], cursor[refill_lanes] = (
            code[refill_lanes] * _DIGIT_BASE + digits[read_pos],
            read_pos + 1,
        )
        range_size[refill_lanes] *= _DIGIT_BASE

    for block, lanes in zip(blocks, np.hsplit(symbols, len(blocks))):
        ids = block.alphabet.take(lanes.T.ravel()[: block.n_ids])
        if ids_crc32(ids) != block.ids_crc:
            raise CorruptBlockError("a block decodes to other ids than were written")
        yield ids


def _count_steps(n_ids: int) -> int:
    return -(-n_ids // _N_LANES)


def _sign_mask(values: np.ndarray) -> np.ndarray:
    return values >> 31


def _digits_to_bytes(digits: np.ndarray) -> bytes:
    """Serialize digits, propagating any carries from their 33rd bits with a single big-integer addition.

    Each segment ends in 12 unused bits. Moving them to its start makes its first two digits the decoder's initial code.
    """
    values, carries = (
        int.from_bytes(part.astype(">u4").tobytes())
        for part in (digits, digits >> _DIGIT_BITS)
    )
    return (
        (values + (carries << _DIGIT_BITS)) >> (2 * _DIGIT_BITS - _RANGE_BITS)
    ).to_bytes(4 * len(digits))


def _delta_encode(alphabet: np.ndarray) -> bytes:
    """Delta-encode sorted ids. Each delta is a sum of bytes: 255 continues it and any other value ends it."""
    deltas = alphabet.copy()
    deltas[1:] -= alphabet[:-1]
    n_continuations = deltas // 255
    ends = (n_continuations + 1).cumsum(dtype=np.int64)
    encoded = np.full(ends[-1], 255, np.uint8)
    encoded[ends - 1] = deltas - 255 * n_continuations
    return encoded.tobytes()


def _parse_block(stored: bytes) -> _Block:
    content = verify_checksum(stored)
    header_size = struct.calcsize(_HEADER_FORMAT)
    n_ids, n_delta_bytes, ids_crc = struct.unpack_from(_HEADER_FORMAT, content)
    deltas = np.frombuffer(content, np.uint8, n_delta_bytes, header_size)
    n_digits = np.frombuffer(content, "<u2", _N_LANES, header_size + n_delta_bytes)
    digits = np.frombuffer(
        content, ">u4", offset=header_size + n_delta_bytes + n_digits.nbytes
    )
    return _Block(
        n_ids,
        ids_crc,
        np.cumsum(deltas, dtype=np.uint32)[deltas != 255],
        n_digits,
        digits,
    )
