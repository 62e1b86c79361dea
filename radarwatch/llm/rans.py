"""Asymmetric numeral coding of integer sequences under a static frequency table.

A range coder of the rANS family with 64-bit states and 32-bit output words. A block interleaves
many states that share one stream of words: symbol i belongs to state i modulo the number of
states, so numpy codes one symbol of every state at a time.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BITS = 20  # frequencies sum to 2**BITS
LOW = np.uint64(1 << 31)  # states stay in [LOW, LOW * 2**32)
SYMBOLS_PER_STATE = 128
MAX_STATES = 2048


@dataclass
class Table:
    """Frequencies of the symbols that occur, scaled to sum to 2**BITS."""

    symbols: np.ndarray  # ascending
    freq: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Table:
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
        if len(symbols) > 1 << BITS:
            raise ValueError(f"more than {1 << BITS} different symbols")
        room = (1 << BITS) - len(symbols)
        freq = 1 + counts * room // max(1, counts.sum())
        if len(freq):
            freq[counts.argmax()] += (1 << BITS) - freq.sum()
        return cls(symbols.astype(np.uint32), freq.astype(np.uint64))

    def pack(self) -> bytes:
        gaps = np.diff(self.symbols, prepend=np.uint32(0))
        return zlib.compress(np.stack([gaps, self.freq.astype(np.uint32)]).astype("<u4").tobytes(), 6)

    @classmethod
    def unpack(cls, packed: bytes) -> Table:
        gaps, freq = np.frombuffer(zlib.decompress(packed), "<u4").reshape(2, -1)
        return cls(np.cumsum(gaps).astype(np.uint32), freq.astype(np.uint64))

    def __post_init__(self):
        self.start = np.cumsum(self.freq) - self.freq

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Where each id stands among the symbols."""
        lookup = np.zeros(int(self.symbols[-1]) + 1 if len(self.symbols) else 1, np.int32)
        lookup[self.symbols] = np.arange(len(self.symbols))
        return lookup[ids]


def encode_block(ids: np.ndarray, table: Table) -> tuple[np.ndarray, np.ndarray]:
    """The states to start decoding from, and the words they read."""
    count = min(MAX_STATES, max(1, len(ids) // SYMBOLS_PER_STATE))
    places = table.places(ids)
    freq, start = table.freq[places], table.start[places]
    limit = freq << np.uint64(63 - BITS)
    states, words = np.full(count, LOW), []
    for at in range((len(ids) - 1) // count * count, -1, -count):
        f = freq[at:at + count]
        x = states[:len(f)]
        full = x >= limit[at:at + count]
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // f
        states[:len(f)] = (whole << np.uint64(BITS)) + (x - whole * f) + start[at:at + count]
    return states, np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)


class Decoder:
    """Decodes blocks that share a table."""

    def __init__(self, table: Table):
        self.table = table
        self.slots = np.repeat(np.arange(len(table.symbols), dtype=np.int32), table.freq.astype(np.int64))

    def block(self, n: int, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The `n` symbols of a block; raises ValueError if the stream doesn't end where it should."""
        t, mask = self.table, np.uint64((1 << BITS) - 1)
        states, words = states.astype(np.uint64), words.astype(np.uint64)
        places, read = np.empty(n, np.int32), 0
        for at in range(0, n, len(states)):
            x = states[:n - at]
            slot = x & mask
            s = places[at:at + len(x)] = self.slots[slot]
            x = t.freq[s] * (x >> np.uint64(BITS)) + slot - t.start[s]
            empty = np.flatnonzero(x < LOW)
            x[empty] = (x[empty] << np.uint64(32)) | words[read:read + len(empty)]
            read += len(empty)
            states[:len(x)] = x
        if read != len(words) or (states != LOW).any():
            raise ValueError("damaged block")
        return t.symbols[places]
