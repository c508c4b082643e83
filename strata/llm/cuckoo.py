"""Cuckoo filters over 64-bit keys, as plain bytes that travel in a table column."""

from __future__ import annotations

import numpy as np

SLOTS = 4
BUCKETS = 1 << 12
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MAX_KICKS = 500


class CuckooFilter:
    """A stack of fixed-size tables of 16-bit fingerprints with insertion and deletion.

    A key has two buckets in each table, each found from the other and the
    fingerprint.  When no table has room a new one is added, so the filter
    grows with its keys and never answers "absent" for a key it holds.
    """

    def __init__(self, data: bytes = b""):
        self.tables = np.frombuffer(data, np.uint16).reshape(-1, BUCKETS, SLOTS).copy()

    def to_bytes(self) -> bytes:
        return self.tables.tobytes()

    @staticmethod
    def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64) * _SPREAD
        marks = ((keys >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        first = ((keys >> np.uint64(20)) % np.uint64(BUCKETS)).astype(np.int64)
        return marks, first, first ^ CuckooFilter._shift(marks)

    @staticmethod
    def _shift(marks):
        return (marks.astype(np.int64) * 0x5BD1) % BUCKETS

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            found |= (table[first] == marks[:, None]).any(1) | (table[second] == marks[:, None]).any(1)
        return found

    def insert(self, keys: np.ndarray) -> None:
        for mark, first, second in zip(*self._places(keys)):
            for table in self.tables[::-1]:
                if self._put(table, mark, first, second):
                    break
            else:
                self.tables = np.concatenate([self.tables, np.zeros((1, BUCKETS, SLOTS), np.uint16)])
                self._put(self.tables[-1], mark, first, second)

    def _put(self, table: np.ndarray, mark: np.uint16, first: int, second: int) -> bool:
        for bucket in (first, second):
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = mark
                return True
        moves, bucket = [], second
        for kick in range(_MAX_KICKS):
            slot = kick % SLOTS
            moves.append((bucket, slot, table[bucket, slot]))
            table[bucket, slot], mark = mark, table[bucket, slot]
            bucket ^= int(self._shift(mark))
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = mark
                return True
        for bucket, slot, old in reversed(moves):  # full: leave the table as it was
            table[bucket, slot] = old
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Remove one fingerprint of each key; the keys must have been inserted."""
        for mark, first, second in zip(*self._places(keys)):
            for table, bucket in ((t, b) for t in self.tables for b in (first, second)):
                slot = np.flatnonzero(table[bucket] == mark)
                if len(slot):
                    table[bucket, slot[0]] = 0
                    break
