"""Hash every word of a batch of texts with whole-array operations.

Python loops over single words cost more than the work done on them, so the
operators that look at word sequences (near-duplicate joins, license scans)
hash all words of an Arrow batch at once from its UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; the working arrays take about 40 times as much.
WINDOW_BYTES = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]

#: Bytes that separate words written with any visible character: the six
#: ASCII white-space characters.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes that separate words of ASCII letters, digits and all non-ASCII text.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[ord("0"):ord("9") + 1] = False
PUNCTUATION[ord("A"):ord("Z") + 1] = False
PUNCTUATION[ord("a"):ord("z") + 1] = False
PUNCTUATION[0x80:] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts and ends.

    A null text counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word, ASCII case ignored; ``bounds[i]:bounds[i + 1]`` are text i's words."""
    data, bounds = text_bytes(texts)
    hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(at + WINDOW_BYTES, len(data))
        if end < len(data):
            # End the window between two words, or after one long word.
            gaps = np.flatnonzero(separators[data[at:end]])
            while not len(gaps) and end < len(data):
                begin, end = end, min(end + WINDOW_BYTES, len(data))
                gaps = np.flatnonzero(separators[data[begin:end]]) + begin - at
            if len(gaps):
                end = at + int(gaps[-1]) + 1
        found, where = _window_hashes(data[at:end], bounds[np.searchsorted(bounds, at):] - at, separators)
        hashes.append(found)
        starts.append(where + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def _window_hashes(data: np.ndarray, text_starts: np.ndarray, separators: np.ndarray):
    gap = separators[data]
    first = ~gap
    first[1:] &= gap[:-1]
    text_starts = text_starts[text_starts < len(data)]
    first[text_starts] = ~gap[text_starts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    # Separators hash to zero, so summing from one start to the next covers one word.
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    place[gap[starts[0]:]] = 0
    powers = np.cumprod(np.full(int(place.max()) + 1, _FACTOR))
    values = _BYTE_VALUES[data[starts[0]:]] * powers[place]
    values[gap[starts[0]:]] = 0
    return mix(np.add.reduceat(values, starts - starts[0])), starts


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of ``size`` consecutive words; the last ``size - 1`` have none."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _FACTOR + words[i:i + n]
    return mix(total)
