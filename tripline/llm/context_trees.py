"""Context-tree weighting over bytes: how likely is each byte after those before it?

A byte is eight binary decisions, from its highest bit down. For every context, the last d
bytes with d from 0 to DEPTH, and every beginning of the next byte, a node counts what bits
followed. A node's own estimate is that of Krichevsky and Trofimov. It is mixed with those of
its longer contexts, weighted by how well each has described the text so far.

A run of DEPTH + 1 bytes is a number: the byte next to the predicted one in the highest
place, then those before it, and the predicted byte itself in the lowest place. Runs that
share a context then lie side by side.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH = 5
HALF = float(np.log(0.5))


def runs_of(data: np.ndarray) -> np.ndarray:
    """The run that ends at each byte, from the byte after the first DEPTH on."""
    n = len(data) - DEPTH
    runs = np.zeros(max(0, n), np.int64)
    for back in range(1, DEPTH + 1):
        runs = runs << 8 | data[DEPTH - back : DEPTH - back + n]
    return runs << 8 | data[DEPTH:]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """By Stirling's series, eight places further up, where it is exact enough."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3)) - np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the probability that a node's own estimates give to its bits."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _nodes(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of each key's node, and each node's first key: those with equal context and first bits."""
    node = keys >> (8 - bits)
    new = np.concatenate([[True], node[1:] != node[:-1]])[: len(node)]
    return np.cumsum(new) - 1, np.flatnonzero(new)


class Mixture(NamedTuple):
    """Estimates of some depths, for each run and bit: taken + left * (estimate of deeper contexts).

    ``keys``, ``counts`` and ``sums`` describe the next shorter contexts: runs, how often they
    occur, and for each bit and node the logarithms that its longer contexts add up to.
    """

    taken: np.ndarray
    left: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    sums: list[np.ndarray]


def mix_depths(keys: np.ndarray, counts: np.ndarray, depths: int, sums: list[np.ndarray] | None = None) -> Mixture:
    """Mixes the estimates of ``depths`` context lengths, from that of the given runs down.

    ``keys`` are sorted and different. Without ``sums``, theirs are the longest contexts.
    """
    taken, left = np.zeros((8, len(keys))), np.ones((8, len(keys)))
    at = np.arange(len(keys))
    for _ in range(depths):
        weights, firsts = [], []
        for bit in range(8):
            node, first = _nodes(keys, bit)
            longer, _ = _nodes(keys, bit + 1)
            own = np.bincount(longer, counts)[longer]
            all_bits = np.bincount(node, counts)
            ones = np.bincount(node, counts * (keys >> (7 - bit) & 1))
            weight = estimate = _log_estimate(all_bits - ones, ones)
            stop = np.ones(len(first))
            if sums is not None:
                weight = HALF + np.logaddexp(estimate, sums[bit])
                stop = np.exp(HALF + estimate - weight)
            stop = stop[node]
            taken[bit] = (stop * (own + 0.5) / (all_bits[node] + 1))[at] + (1 - stop)[at] * taken[bit]
            left[bit] *= (1 - stop)[at]
            weights.append(weight)
            firsts.append(first)
        shorter, up = np.unique(keys >> 16 << 8 | keys & 255, return_inverse=True)
        sums = [np.bincount(_nodes(shorter, bit)[0][up[firsts[bit]]], weights[bit]) for bit in range(8)]
        counts = np.bincount(up, counts)
        keys, at = shorter, up[at]
    return Mixture(taken, left, keys, counts, sums)
