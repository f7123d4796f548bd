"""Vectorised text primitives over Arrow string columns.

Words are runs of ``[^\\x20\\x09-\\x0D]``. All functions work on the UTF-8 bytes of several rows at once; a null
text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 18

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_POWERS_STEP = 1 << 18
_powers: dict[int, np.ndarray] = {}


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``limit`` bytes: number of the first row, bytes, and the rows' bounds in them."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the number of words before it (with the total last)."""
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread over all of its bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(-(-count // _POWERS_STEP) * _POWERS_STEP, base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:count]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, the same wherever the word stands."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE_BASE, len(data) + 1)[starts])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; rows are not told apart, and the last ``size`` - 1 have none."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for factor, at in zip(_powers_of(_BASE, size + 1)[1:], range(size)):
        total += words[at : at + count] * factor
    return mixed(total)


def shingles(words: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every row's runs of ``size`` words and the rows' bounds in them.

    A row of fewer words has its whole sequence as one shingle, a row without words has none.
    """
    counts = np.diff(first)
    short = (counts > 0) & (counts < size)
    bounds = np.concatenate([[0], np.cumsum(np.where(short, 1, np.maximum(counts - size + 1, 0)))]).astype(np.int64)
    out = np.empty(bounds[-1], dtype=np.uint64)
    is_short = np.zeros(len(out), dtype=bool)
    is_short[bounds[:-1][short]] = True
    inside = np.arange(len(words)) + size <= np.repeat(first[1:], counts)
    out[~is_short] = run_hashes(words, size)[inside[: max(0, len(words) - size + 1)]]
    if short.any():
        total = counts[short].astype(np.uint64)
        for factor, at in zip(_powers_of(_BASE, size + 1)[1:], range(size - 1)):
            has = counts[short] > at
            total[has] += words[first[:-1][short][has] + at] * factor
        out[is_short] = mixed(total)
    return out, bounds


def shingle_rows(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of a text column: its first row, the hashes of its rows' shingles, and the rows' bounds."""
    for row, data, bounds in slices(column):
        data = lower_ascii(data)
        starts, ends, first = word_bounds(data, bounds)
        yield row, *shingles(word_hashes(data, starts, ends), first)


def minwise(hashes: np.ndarray, bounds: np.ndarray, functions: int) -> np.ndarray:
    """For each row the least shingle under each of ``functions`` orders; rows without shingles must be left out."""
    factors = np.random.default_rng(7).integers(1 << 63, size=(functions, 2), dtype=np.uint64) | np.uint64(1)
    least = np.empty((len(bounds) - 1, functions), dtype=np.uint64)
    for at, (flip, factor) in enumerate(factors):
        least[:, at] = np.minimum.reduceat((hashes ^ flip) * factor, bounds[:-1])
    return least


def alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two distinct-shingle arrays share at least ``percent`` per cent of their union."""
    if not len(left) or not len(right) or 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= percent * (len(left) + len(right) - common)
