"""Places on a Hilbert curve: points that are near on it are near in space."""

from __future__ import annotations

import numpy as np


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Where the curve through a grid of 2**bits cells a side passes each cell.

    ``cells`` has a row of whole coordinates per point; rows times bits must be below 64.
    The coordinates are turned and mirrored, from the largest subcube down to the smallest,
    until their interleaved bits are a Gray code of the place.
    """
    turned = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(turned)):
            upper = (turned[axis] >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (turned[0] ^ turned[axis]) & below)
            turned[0] ^= np.where(upper, below, swapped)
            if axis:
                turned[axis] ^= swapped
    place = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(turned)):
            place = place << 1 | (turned[axis] >> bit & 1)
    for shift in (1, 2, 4, 8, 16, 32):  # from the Gray code to the number
        place ^= place >> shift
    return place
