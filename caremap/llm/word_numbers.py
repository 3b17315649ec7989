"""Numbers and keys for the words of many texts, inside a task."""

from __future__ import annotations

import numpy as np

#: Bytes split at a time.
BLOCK_BYTES = 1 << 20
#: A byte that UTF-8 never uses. A table may put it where words on either side are not neighbours.
BREAK = b"\xff"


class WordNumbers(dict):
    """Numbers of words in order of appearance.

    table is a 256-byte translation that folds letters and turns separators into spaces or breaks. A
    break counts as a word of its own and has number 0.
    """

    def __init__(self, table: bytes):
        super().__init__({BREAK: 0})
        self.table, self.words = table, [BREAK]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number

    def read(self, text: bytes) -> np.ndarray:
        """Numbers of the text's words, split a bounded number of bytes at a time."""
        text, parts, start = text.translate(self.table).replace(BREAK, b" \xff "), [], 0
        while start < len(text):
            stop = text.find(b" ", start + BLOCK_BYTES)
            words = text[start : stop if stop >= 0 else len(text)].split()
            parts.append(np.fromiter(map(self.__getitem__, words), dtype=np.int32, count=len(words)))
            start = stop if stop >= 0 else len(text)
        return np.concatenate([np.zeros(0, dtype=np.int32), *parts])


def xxhash64(values: np.ndarray, seed: np.ndarray | int = 0) -> np.ndarray:
    """The xxhash64 of every 8-byte value."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turn = lambda x, n: x << np.uint64(n) | x >> np.uint64(64 - n)
    h = turn(values * p2, 31) * p1 ^ (np.asarray(seed, dtype=np.uint64).reshape(-1) + np.uint64(int(p5) + 8))
    h = turn(h, 27) * p1 + p4
    h = (h ^ h >> np.uint64(33)) * p2
    h = (h ^ h >> np.uint64(29)) * p3
    return h ^ h >> np.uint64(32)
