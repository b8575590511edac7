"""Word and shingle hashes of whole texts, computed on the bytes of an Arrow column at once.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are taken in slices of about this many bytes, which bounds the working arrays (about 40
# bytes for each byte of text). A longer text is a slice of its own.
SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices: the first row, the bytes, and where each text starts in
    them (one more entry than texts). NULL counts as empty."""
    if len(column) == 0:
        return
    column = column.fill_null("").cast(pa.large_string()).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + SLICE_BYTES, "right")) - 1)
        to = min(to, len(column))
        yield at, data[edges[at] : edges[to]], edges[at : to + 1] - edges[at]
        at = to


def _letters() -> np.ndarray:
    """Which bytes are ASCII letters or digits, or part of other characters."""
    code = np.arange(256)
    return (code >= 128) | np.isin(code, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))


NOT_SPACE = ~np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))
LETTERS = _letters()


def word_hashes(data: np.ndarray, edges: np.ndarray, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words; where each text's words start among them; each word's first byte.
    ``inside`` tells which of the 256 bytes words are made of."""
    n = len(data)
    if n == 0:
        return np.empty(0, np.uint64), np.zeros(len(edges), np.int64), np.empty(0, np.int64)
    solid = inside[data]
    first = np.zeros(n + 1, bool)
    first[edges] = True
    before, after = np.concatenate(([False], solid[:-1])), np.concatenate((solid[1:], [False]))
    starts = np.flatnonzero(solid & (first[:-1] | ~before))
    ends = np.flatnonzero(solid & (first[1:] | ~after)) + 1
    codes = data.astype(np.uint64) + np.uint64(1)
    codes[(data >= 65) & (data <= 90)] += np.uint64(32)
    total = np.zeros(n + 1, np.uint64)
    np.add.accumulate(codes * power(BASE, n), out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * power(INVERSE, n)[starts])
    return hashes, np.searchsorted(starts, edges), starts


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last ``size - 1`` have none."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, size):
        out = mixed(out * np.uint64(BASE) + words[i : i + n])
    return out


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Like ``shingle_hashes``, in the same time for every ``size``; the hashes are others."""
    n = len(words)
    if n < size:
        return np.empty(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.add.accumulate(words * power(BASE, n), out=total[1:])
    return mixed((total[size:] - total[:-size]) * power(INVERSE, n)[: n - size + 1])


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text. A text of fewer than ``size``
    words has its whole sequence as one shingle; one without words has an empty set."""
    for row, data, edges in text_slices(column):
        words, at, _ = word_hashes(data, edges)
        every = shingle_hashes(words, size)
        for i in range(len(edges) - 1):
            a, b = at[i], at[i + 1]
            if b - a >= size:
                yield row + i, distinct(every[a : b - size + 1])
            else:
                yield row + i, shingle_hashes(words[a:b], b - a) if b > a else words[a:a]
