"""Number the distinct words of large texts, so that work is done once per word.

Tokenizers and word-level models do the same work each time a word recurs.
Here a batch of texts is split into words with whole-array operations and each
word is looked up by its 64-bit hash; only words not met before reach Python.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable

import numpy as np

SPACE, LETTER, NUMBER, SYMBOL, UNASSIGNED = range(5)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@functools.lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Space, letter, number, symbol or unassigned, for every Unicode code point.

    Characters newer than Python's tables are unassigned.
    """
    classes = np.full(0x110000, SYMBOL, np.uint8)
    categories = [unicodedata.category(chr(c)) for c in range(0x110000)]
    kinds = np.array([ord(category[0]) for category in categories], np.uint8)
    classes[[c for c, category in enumerate(categories) if category == "Cn"]] = UNASSIGNED
    classes[kinds == ord("L")] = LETTER
    classes[kinds == ord("N")] = NUMBER
    classes[kinds == ord("Z")] = SPACE
    classes[[*range(0x09, 0x0E), 0x85]] = SPACE
    return classes


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts, a line feed after each, and where each text starts."""
    joined = "\n".join(texts) + "\n"
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(text) + 1 for text in texts], out=starts[1:])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), starts


class WordIndex:
    """Rows of distinct words, numbered from 0 in the order they are first met.

    ``add`` is called with each list of new words.  Beyond ``max_words`` the
    index starts again from row 0 and calls ``reset`` first, which bounds
    memory whatever the vocabulary of the corpus is.
    """

    def __init__(self, add: Callable[[list[str]], None], reset: Callable[[], None], max_words: int = 1 << 19):
        self.add, self.reset, self.max_words = add, reset, max_words
        self._clear()

    def _clear(self) -> None:
        self.known: dict[int, int] = {}
        slots = 1 << 21
        self.keys, self.rows = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)

    def look_up(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The row of the word of ``lengths[i]`` characters at ``codes[starts[i]]``."""
        if not len(starts):
            return np.zeros(0, np.int32)
        hashes = self._hashes(codes, starts, lengths)
        slots = (hashes >> np.uint64(43)).astype(np.int64)
        rows, missing = self.rows[slots], self.keys[slots] != hashes
        if missing.any():
            distinct, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = np.flatnonzero(missing)[first]
            unknown = [i for i, h in enumerate(distinct.tolist()) if h not in self.known]
            if unknown and len(self.known) + len(unknown) > self.max_words and self.known:
                self._clear()
                self.reset()
                return self.look_up(codes, starts, lengths)
            text = codes.tobytes()
            words = [text[4 * s:4 * (s + n)].decode("utf-32-le", "surrogatepass")
                     for s, n in zip(starts[at[unknown]].tolist(), lengths[at[unknown]].tolist(), strict=True)]
            if words:
                base = len(self.known)
                self.known.update(zip(distinct[unknown].tolist(), range(base, base + len(words)), strict=True))
                self.add(words)
            found = np.array([self.known[h] for h in distinct.tolist()], np.int32)
            self.keys[slots[at]], self.rows[slots[at]] = distinct, found
            rows[missing] = found[inverse]
        return rows

    @staticmethod
    def _hashes(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        ends = np.cumsum(lengths)
        place = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _FACTOR))
        values = (codes[np.repeat(starts, lengths) + place].astype(np.uint64) + np.uint64(1)) * powers[place]
        hashes = np.add.reduceat(values, ends - lengths)
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) | np.uint64(1)
