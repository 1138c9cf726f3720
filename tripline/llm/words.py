"""Words of whole texts, and hashes of runs of them, worked out on arrays of bytes.

A word is a run of characters other than a blank and the control characters 9 to 13. Hashes
are 64 bits wide; equal runs of words have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text worked on together; a longer text is worked on alone.
GROUP_BYTES = 2 << 20
SLICE_BYTES = 1 << 20
#: Odd numbers with well-spread bits, for multiplying hashes.
LETTER, MIX1, MIX2, PAIR = (
    np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)
)
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * MIX1
    x = (x ^ (x >> np.uint64(27))) * MIX2
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd number, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 4096), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


class Words(NamedTuple):
    """Words of some rows of a column, in order."""

    rows: slice
    data: np.ndarray  #: the rows' UTF-8 bytes, one text after the other
    first: np.ndarray  #: each row's first word, and the number of words at the end
    starts: np.ndarray  #: where each word starts in data
    ends: np.ndarray
    hashes: np.ndarray


def _words(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words in data; offsets are where texts start."""
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        to = min(len(data), at + SLICE_BYTES)
        while to < len(data):  # cut where no word is cut
            gaps = np.flatnonzero(is_space(data[to : to + 4096]))
            text = offsets[np.searchsorted(offsets, to)]
            to = min(to + (int(gaps[0]) if len(gaps) else 4096), int(text))
            if len(gaps) or to == text:
                break
        part = data[at:to]
        if lower:
            part = np.where((part >= 65) & (part <= 90), part + np.uint8(32), part)
        space = is_space(part)
        new = np.zeros(len(part) + 1, bool)
        new[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to, "right")] - at] = True
        new[0] = new[-1] = True
        before = np.concatenate([[True], space[:-1]]) | new[:-1]
        after = np.concatenate([space[1:], [True]]) | new[1:]
        start, end = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers(int(LETTER), len(part)), out=sums[1:])
        back = powers(pow(int(LETTER), -1, 1 << 64), len(part) + 1)
        hashes.append(mixed((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64) * PAIR))
        starts.append(start + at)
        ends.append(end + at)
        at = to
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def words_of(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of a text column, a group of rows at a time; null texts have none.

    ``lower`` makes A to Z lower-case before hashing.
    """
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, "right")) - 1)
        own = offsets[row : to + 1] - offsets[row]
        part = data[offsets[row] : offsets[to]]
        starts, ends, hashes = _words(part, own, lower)
        yield Words(slice(row, to), part, np.searchsorted(starts, own), starts, ends, hashes)
        row = to


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, by doubling: a run is two shorter ones."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    hashes, have = words, 1
    while have < length:
        step = min(have, length - have)
        hashes = mixed(hashes[: len(hashes) - step] * PAIR + hashes[step:])
        have += step
    return hashes
