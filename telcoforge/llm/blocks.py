"""Whole texts as byte blocks, so that tasks work on arrays instead of on single words.

A block holds the UTF-8 bytes of several whole documents one after another. Words
and other pieces are found as (start, end) byte offsets and known by a 64-bit hash;
a null text is a text without bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that a task works on at once; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: A-Z in lower case, all other bytes as they are.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: White space: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))

_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15 * 8 + 5 & (2**64 - 1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash step to the powers 0..n-1, and their inverses modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, BLOCK_BYTES + 65536)
        made = []
        for step in (_STEP, pow(_STEP, -1, 2**64)):
            steps = np.full(n, step, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = made[0], made[1]
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@dataclass
class Block:
    """rows: the documents' other columns; data: all bytes; offsets: where each document begins, and the end."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def pieces(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes where ``inside`` holds; no run crosses documents."""
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edge = np.empty(len(inside) + 1, bool)
        edge[0] = edge[-1] = True
        np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
        edge[self.offsets] = True
        at = np.flatnonzero(edge)
        kept = inside[at[:-1]]
        return at[:-1][kept], at[1:][kept]

    def first(self, starts: np.ndarray) -> np.ndarray:
        """For each document, the index of its first piece, and the number of pieces."""
        return np.searchsorted(starts, self.offsets).astype(np.int64)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each piece of ``data``: equal bytes give equal values."""
        powers, inverses = _powers_to(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverses[starts])


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks of whole documents; a batch without rows gives none."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        rows = batch.drop_columns([text])
        if column.null_count:
            column = column.fill_null("")
        if pa.types.is_large_string(column.type):
            width = np.int64
        else:
            column, width = column.cast(pa.string()), np.int32
        _, places, content = column.buffers()
        if not len(column):
            continue
        places = np.frombuffer(places, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        content = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(places, places[at] + block_bytes, "right")) - 1)
            to = min(to, len(column))
            yield Block(rows.slice(at, to - at), content[places[at] : places[to]], places[at : to + 1] - places[at])
            at = to


def spread(offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices offsets[0].. (lengths[0] of them), offsets[1].., one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(offsets - before, lengths) + np.arange(int(lengths.sum()), dtype=np.int64)


class KeyTable:
    """A hash table from 64-bit keys other than 0 to row numbers, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray | None = None):
        self.bits, self.size = 16, 0
        self.keys, self.row = np.zeros(1 << self.bits, np.uint64), np.zeros(1 << self.bits, np.int32)
        if keys is not None:
            self.add(keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def add(self, keys: np.ndarray) -> None:
        """Give the next row numbers to distinct keys that the table doesn't hold."""
        rows = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        if 2 * self.size > len(self.keys):
            held = self.keys != 0
            keys, rows = np.concatenate([self.keys[held], keys]), np.concatenate([self.row[held], rows])
            self.bits = (2 * self.size).bit_length()
            self.keys, self.row = np.zeros(1 << self.bits, np.uint64), np.zeros(1 << self.bits, np.int32)
        slot, mask = self._slots(keys), (1 << self.bits) - 1
        while len(keys):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[free]
            placed = free & (self.keys[slot] == keys)
            self.row[slot[placed]] = rows[placed]
            keys, rows, slot = keys[~placed], rows[~placed], (slot[~placed] + 1) & mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row number of each key, -1 for those that the table doesn't hold."""
        slot, mask = self._slots(keys), (1 << self.bits) - 1
        found = self.keys[slot]
        same = found == keys
        row = np.where(same, self.row[slot], np.int32(-1))
        left = np.flatnonzero(~same & (found != 0))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & mask
            found = self.keys[slot]
            same = found == keys[left]
            row[left[same]] = self.row[slot[same]]
            more = ~same & (found != 0)
            left, slot = left[more], slot[more]
        return row


class PieceValues:
    """Integers that ``compute`` finds for a piece of text, worked out once for each distinct piece.

    A worker process keeps them from one task to the next, up to ``limit``
    pieces; then it starts anew. ``compute`` takes a list of strings and gives all
    their integers in a row, and how many each has.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_500_000):
        self.compute, self.limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        self.table, self.used = KeyTable(), 0
        self.offsets, self.values = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def find(self, block: Block, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offset and length, in ``values``, of each piece's integers."""
        keys = np.maximum(block.hashes(data, starts, ends), np.uint64(1))
        if self.table.size > self.limit:
            self._clear()
        row = self.table.find(keys)
        new = np.flatnonzero(row < 0)
        if len(new):
            fresh, where = np.unique(keys[new], return_index=True)
            where, raw = new[where], data.tobytes()
            flat, lengths = self.compute([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[where].tolist(), ends[where].tolist())])
            if self.used + len(flat) > len(self.values):
                self.values = np.concatenate([self.values[: self.used], np.zeros(max(len(flat), self.used, 1 << 20), np.int32)])
            self.values[self.used : self.used + len(flat)] = flat
            self.offsets = np.concatenate([self.offsets, self.used + np.cumsum(lengths)])
            self.used += len(flat)
            self.table.add(fresh)
            row[new] = self.table.find(keys[new])
        offsets = self.offsets[row]
        return offsets, self.offsets[row + 1] - offsets


_kept: dict[str, object] = {}


def once_per_process(name: str, make: Callable[[], object]) -> object:
    """What ``make`` gives, made once per worker process under ``name``."""
    if name not in _kept:
        _kept[name] = make()
    return _kept[name]
