"""Texts of an Arrow batch as one byte array, with their words and hashes.

The helpers work on whole arrays, so that a task spends no Python time on
single characters or words.  A word is a run of bytes other than ASCII white
space; white space never occurs inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\r\x0b\x0c"
#: Text bytes that one step of an operator holds as arrays; a longer text is one step.
STEP_BYTES = 1 << 20

_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def byte_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes without gaps and the offset of each text (one
    more than there are texts); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def steps(offsets: np.ndarray, most: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have at most ``most`` bytes together."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end
        row = end


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit values; each seed gives another order."""
    z = values + np.uint64((seed * 0xD1342543DE82EF95 + _BASE) % (1 << 64))
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, STEP_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= STEP_BYTES + 1:
            _POWERS[base] = known
    return known[:n]


def rolling(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`hash_of` takes the hash of any slice."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return sums


def hash_of(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the slices [start, end); equal bytes have equal hashes."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])


def window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each place on, from :func:`rolling`'s sums."""
    n = max(0, len(sums) - size)
    h = (sums[size:] - sums[:n]) * powers(_INVERSE, n)
    h ^= h >> np.uint64(32)
    return h * np.uint64(0xBF58476D1CE4E5B9)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word
    (one more than there are texts)."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _IS_SPACE[data]
    word = ~space[1:-1]
    opens, closes = word & space[:-2], word & space[2:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = word[inner]
    closes[inner - 1] = word[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return start, end, np.searchsorted(start, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words,
    A-Z in lower case; a text with fewer words is one run, without words none."""
    data = lower_ascii(data)
    start, end, first = words(data, offsets)
    own = hash_of(rolling(data), start, end)
    padded = np.concatenate([own, np.zeros(size, np.uint64)])
    runs = np.zeros(len(own), np.uint64)
    for k in range(size):
        runs += mix(padded[k:k + len(own)], k + 1)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            short = np.zeros(size, np.uint64)
            short[:b - a] = own[a:b]
            out.append(sum(mix(short[k:k + 1], k + 1) for k in range(size)))
        else:
            out.append(runs[:0])
    return out


def ragged(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column with one array per row."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64) if flat.dtype == np.uint64 else flat, kind))
