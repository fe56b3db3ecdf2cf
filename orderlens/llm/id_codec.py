"""Compressed form of token-id sequences: a context-mixing range coder.

Ids are cut into blocks that are coded independently, each with fresh statistics and a
checksum.  For every id, the one that last followed the same two ids (order 2) and the
one that last followed the same single id (order 1) are predicted, next to an adaptive
distribution over id magnitudes (order 0).  The three are mixed by their success so far,
and the mixture drives a range coder.  All blocks of a sequence advance in step, so each
operation works on one id of every block at once.

Layout, little-endian: ``IDS1``, id count (u64), ids per block (u32), magnitude classes
(u32); per block the number of 16-bit digits (u32) and the crc32 of its ids as u32 values
(u32); then the digits of all blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDS1"
BLOCK = 2048
#: Probabilities are shares of 2**15; magnitudes keep at least 2**12 of them.
_TOTAL_BITS, _CLASS_BITS = 15, 12
_PREDICTED = (1 << _TOTAL_BITS) - (1 << _CLASS_BITS)
_TABLE_BITS = 10
_REFRESH = 32
_LOW32, _ALL = np.int64((1 << 32) - 1), np.int64(-1)


class _Mixture:
    """What has been learned about each block so far, and the mixture it gives for the next id.

    Arrays over ``2 x blocks`` hold order 2 in their first half and order 1 in their second.
    """

    def __init__(self, blocks: int, classes: int):
        self.blocks, self.classes = blocks, classes
        self.lane = np.arange(blocks)
        self.table_base, self.trust_base = np.arange(2 * blocks) << _TABLE_BITS, np.arange(2 * blocks) << 2
        self.table = np.zeros(2 * blocks << _TABLE_BITS, dtype=np.int32)
        self.success = np.full(2 * blocks * 4, 1024, dtype=np.int32)
        self.counts = np.ones(blocks * classes, dtype=np.int64)

    def refresh(self) -> None:
        """Derive the shares of the magnitude classes from their counts, due every ``_REFRESH`` ids."""
        sums = np.cumsum(self.counts.reshape(self.classes, -1), axis=0)
        room = (1 << _CLASS_BITS) - self.classes
        self.bounds = np.zeros((self.classes + 1, self.blocks), dtype=np.int16)
        self.bounds[1:] = sums * room // sums[-1] + np.arange(1, self.classes + 1)[:, None]

    def count(self, magnitudes: np.ndarray) -> None:
        """Add the magnitudes (below ``classes``) of the ids since the last refresh."""
        self.counts += 24 * np.bincount((magnitudes * self.blocks + self.lane).reshape(-1), minlength=len(self.counts))

    def look_up(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids that both orders predict, and how far each is trusted."""
        self.slots, self.entries = slots, self.table.take(slots)
        self.sure = self.entries & 3
        self.trust = self.trust_base + self.sure
        self.chance = self.success.take(self.trust)
        self.guess = self.entries >> 2
        return self.guess, self.chance

    def learn(self, ids: np.ndarray) -> None:
        """Compare the last predictions with the ids that came, given once for each order."""
        hit = self.guess == ids
        self.success[self.trust] = self.chance + ((hit * np.int32(4064) - self.chance) >> 4)
        self.table[self.slots] = np.where(hit, self.entries + (self.sure < 3), ids << 2)

    def range_of(self, magnitude: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each block's magnitude class within ``rest``, the share of order 0."""
        place = magnitude * self.blocks + self.lane
        start = self.bounds.take(place) * rest >> _CLASS_BITS
        return start, (self.bounds.take(place + self.blocks) * rest >> _CLASS_BITS) - start

    def class_at(self, target: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """The magnitude class whose range holds a target within the share of order 0."""
        most = (((target + 1 << _CLASS_BITS) - 1) / rest).astype(np.int16)
        return np.add.reduce((self.bounds[1:-1] <= most).view(np.uint8), axis=0, dtype=np.uint8).astype(np.int64)


def _slots(before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table places of the last two ids and of the last one (u32, which wrap around)."""
    both = before * np.uint32(40503) + last * np.uint32(7919) + np.uint32(1)
    shift = np.uint32(32 - _TABLE_BITS)
    return both * np.uint32(2654435761) >> shift, last * np.uint32(2246822519) >> shift


def _shares(guess: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share of order 2, and that of both orders together."""
    half = guess.shape[-1] // 2
    second = 1 + ((_PREDICTED - 2) * chance[..., :half] >> 12)
    first = 1 + ((_PREDICTED - 1 - second) * chance[..., half:] >> 12)
    # Equal guesses need only one share.
    return second, second + np.where(guess[..., :half] == guess[..., half:], np.int32(1), first)


def _magnitudes(ids: np.ndarray) -> np.ndarray:
    """The position of the highest bit of id + 1."""
    return ((ids + 1).astype(np.float64).view(np.int64) >> 52) - 1023


def encode(ids: np.ndarray) -> bytes:
    """The compressed form of a sequence of ids below 2**29; :func:`decode` restores it."""
    ids = np.asarray(ids)
    blocks = -(-len(ids) // BLOCK)
    length = min(BLOCK, len(ids))
    padded = np.zeros(blocks * BLOCK, dtype=np.int32)
    padded[:len(ids)] = ids
    classes = int(_magnitudes(ids.max(initial=0, keepdims=True).astype(np.int64))[0]) + 1
    header = MAGIC + struct.pack("<QII", len(ids), BLOCK, classes)
    if not blocks:
        return header
    # Two steps of zeros come before the first ids.
    steps = np.zeros((BLOCK + 2, blocks), dtype=np.int32)
    steps[2:] = padded.reshape(blocks, BLOCK).T
    mixture = _Mixture(blocks, classes)
    low, span = np.zeros(blocks, dtype=np.int64), np.full(blocks, 1 << 48, dtype=np.int64)
    digits = np.zeros((2 * length + 3, blocks), dtype=np.int32)
    sent = np.zeros((2 * length + 3, blocks), dtype=bool)

    def shift_out(row: int) -> None:
        nonlocal low, span
        short = np.less(span, 1 << 32, out=sent[row])
        digits[row] = low >> 32
        bits = short * np.int64(16)
        low = (low & np.where(short, _LOW32, _ALL)) << bits
        span = span << bits

    # Only the tables and the coder go id by id; what lies between takes all steps up to the next refresh at once.
    for begin in range(0, length, _REFRESH):
        mixture.refresh()
        end = min(begin + _REFRESH, length)
        now = steps[begin + 2:end + 2]
        slots = np.concatenate(_slots(steps[begin:end].view(np.uint32), steps[begin + 1:end + 1].view(np.uint32)), axis=1) + mixture.table_base
        if not begin:
            slots[0] = mixture.table_base
        twice = np.concatenate((now, now), axis=1)
        guess, chance = np.empty_like(twice), np.empty_like(twice)
        for step in range(end - begin):
            guess[step], chance[step] = mixture.look_up(slots[step])
            mixture.learn(twice[step])
        size = _magnitudes(now)
        second, both = _shares(guess, chance)
        start, width = mixture.range_of(size, (1 << _TOTAL_BITS) - both)
        is_second, is_first = now == guess[:, :blocks], now == guess[:, blocks:]
        start = np.where(is_second, 0, np.where(is_first, second, both + start)).astype(np.int64)
        width = np.where(is_second, second, np.where(is_first, both - second, width)).astype(np.int64)
        guessed = is_second | is_first
        bits, offset = np.where(guessed, 0, size), np.where(guessed, 0, now + 1 - (1 << size))
        for step in range(end - begin):
            unit = span >> _TOTAL_BITS
            low, span = low + start[step] * unit, width[step] * unit
            shift_out(2 * (begin + step))
            span = span >> bits[step]
            low = low + offset[step] * span
            shift_out(2 * (begin + step) + 1)
        mixture.count(size)
    for row in range(2 * length, 2 * length + 3):
        digits[row], sent[row] = low >> 32, True
        low = (low & _LOW32) << 16
    del steps, mixture
    flat = digits.T[sent.T]
    del digits
    while (over := flat >> 16).any():  # a sum that outgrew its digit raises the digit before it
        flat &= 0xFFFF
        flat[:-1] += over[1:]
    del over
    whole = padded.astype("<u4").reshape(blocks, BLOCK)
    sums = [zlib.crc32(whole[block, :min(BLOCK, len(ids) - block * BLOCK)].tobytes()) for block in range(blocks)]
    table = np.stack([sent.sum(axis=0), np.array(sums)], axis=1).astype("<u4")
    return header + table.tobytes() + flat.astype("<u2").tobytes()


def decode(data: bytes) -> np.ndarray:
    """The ids (u32) of an encoded sequence; a damaged block raises ``ValueError``."""
    if data[:4] != MAGIC:
        raise ValueError("not a token-id sequence")
    count, size, classes = struct.unpack_from("<QII", data, 4)
    blocks = -(-count // size)
    if not blocks:
        return np.zeros(0, dtype=np.uint32)
    table = np.frombuffer(data, "<u4", 2 * blocks, 20).reshape(blocks, 2).astype(np.int64)
    digits = np.frombuffer(data, "<u2", offset=20 + 8 * blocks).astype(np.int64)
    if len(digits) != table[:, 0].sum():
        raise ValueError("token-id sequence is cut short")
    digits = np.concatenate((digits, [0, 0]))
    ends = np.cumsum(table[:, 0])
    at = ends - table[:, 0]
    code = (digits[at] << 32) | (digits[at + 1] << 16) | digits[at + 2]
    at = at + 3
    span = np.full(blocks, 1 << 48, dtype=np.int64)
    mixture = _Mixture(blocks, classes)
    out = np.zeros((min(size, count) + 2, blocks), dtype=np.int32)
    known, twice, slots = out.view(np.uint32), np.empty(2 * blocks, dtype=np.int32), mixture.table_base

    def shift_in() -> None:
        nonlocal code, span, at
        short = span < (1 << 32)
        bits = short * np.int64(16)
        code = (code << bits) | np.where(short, digits.take(at, mode="clip"), 0)
        span = span << bits
        at = at + short

    # Quotients of integers below 2**53 are exact in floating point once cut to integers, and faster.
    for step in range(len(out) - 2):
        if step % _REFRESH == 0:
            if step:
                mixture.count(np.minimum(_magnitudes(out[step + 2 - _REFRESH:step + 2]), classes - 1))
            mixture.refresh()
        guess, chance = mixture.look_up(slots)
        second, both = _shares(guess, chance)
        rest = (1 << _TOTAL_BITS) - both
        unit = span >> _TOTAL_BITS
        target = np.minimum(code / unit, (1 << _TOTAL_BITS) - 1).astype(np.int32)
        magnitude = mixture.class_at(np.maximum(target - both, 0), rest)
        lower, width = mixture.range_of(magnitude, rest)
        is_second, guessed = target < second, target < both
        start = np.where(is_second, 0, np.where(guessed, second, both + lower))
        width = np.where(is_second, second, np.where(guessed, both - second, width))
        code, span = code - start * unit, width * unit
        shift_in()
        bits = magnitude * ~guessed
        span = span >> bits
        offset = (code / span).astype(np.int64) * ~guessed
        code = code - offset * span
        shift_in()
        ids = out[step + 2]
        ids[:] = np.where(guessed, np.where(is_second, guess[:blocks], guess[blocks:]), offset + (1 << bits) - 1)
        twice[:blocks] = twice[blocks:] = ids
        mixture.learn(twice)
        slots = np.concatenate(_slots(known[step + 1], known[step + 2])) + mixture.table_base
    whole = np.zeros((blocks, size), dtype="<u4")
    whole[:, :len(out) - 2] = out[2:].T
    for block in range(blocks):
        if zlib.crc32(whole[block, :min(size, count - block * size)].tobytes()) != table[block, 1]:
            raise ValueError(f"block {block} of a token-id sequence is damaged")
    return whole.reshape(-1)[:count]
