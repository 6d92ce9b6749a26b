"""Locality-sensitive hashing (LSH) for edit distance (Chakraborty, Goldenberg and Koucký, 2016).

A random walk scans a sequence from left to right. At each step it emits the current symbol, then
advances or stays based on a random bit determined by the step and the symbol. Walks over similar
sequences lose alignment at each edit but soon realign, so their outputs are close in Hamming
distance. Sampling a few output positions gives an LSH key that they are likely to share.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

KEYS_PER_WALK = 4
SAMPLES_PER_KEY = 3
CALIBRATION_TRIALS = 1000


@dataclass(frozen=True)
class WalkFamily:
    """Independent random walks over windows of ``width`` symbols, with their sampled positions.

    Symbols are 64-bit hashes. A walk advances if the product of the symbol and the step's
    multiplier in ``coins`` has its top bit set.
    """

    width: int
    coins: np.ndarray
    positions: np.ndarray
    weights: np.ndarray

    @classmethod
    def random(cls, width: int, num_walks: int, rng: np.random.Generator) -> WalkFamily:
        """Create walks that span the window. Each key samples one position per walk segment."""
        stride = max(2 * width // SAMPLES_PER_KEY, 1)
        shape = (num_walks, KEYS_PER_WALK, SAMPLES_PER_KEY)
        positions = rng.integers(stride, size=shape) + stride * np.arange(
            SAMPLES_PER_KEY
        )
        multipliers = _random_odd_integers(rng, (stride * SAMPLES_PER_KEY, num_walks))
        return cls(width, multipliers, positions, _random_odd_integers(rng, shape))

    @classmethod
    def calibrated(cls, width: int, edits: int, recall: float, seed: int) -> WalkFamily:
        """Add walks until windows with ``edits`` random edits share a key at rate ``recall``."""
        rng = np.random.default_rng([seed, width])
        originals = _random_odd_integers(rng, (CALIBRATION_TRIALS, width))
        edited = _apply_random_edits(originals, edits, rng)
        num_walks = 2
        while True:
            family = cls.random(width, num_walks, rng)
            if (family.keys(originals) == family.keys(edited)).any(
                axis=1
            ).mean() >= recall:
                return family
            num_walks += num_walks // 2

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys per window. Past the end, a walk stays put and emits zeros."""
        padded = np.pad(windows, [(0, 0), (0, 1)]).ravel()
        pointers = np.tile(
            np.arange(len(windows)) * (self.width + 1), (len(self.positions), 1)
        )
        keys = np.repeat(self.weights[:, :, :1], len(windows), axis=2)
        for step, multipliers in enumerate(self.coins):
            symbols = padded[pointers]
            walk, key, sample = np.nonzero(self.positions == step)
            keys[walk, key] += symbols[walk] * self.weights[walk, key, sample, None]
            pointers += (symbols * multipliers[:, None]).view(np.int64) < 0
        return keys.reshape(-1, len(windows)).T


def infix_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers, 1999).

    Each dynamic programming column is stored as two bit vectors: its positive and negative
    vertical deltas.
    """
    symbol_masks: dict[int, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_mask) - bool(h_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero
    return min_distance


def _random_odd_integers(
    rng: np.random.Generator, shape: tuple[int, ...]
) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | np.uint64(1)


def _apply_random_edits(
    rows: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Insert, replace or delete a symbol ``edits`` times in each row, preserving the row width."""
    num_rows, width = rows.shape
    columns = np.arange(width)
    for _ in range(edits):
        position = rng.integers(width, size=(num_rows, 1))
        shift = rng.integers(-1, 2, size=(num_rows, 1))
        source = np.where(columns < position, columns, columns + shift)
        source[(columns == position) & (shift < 1)] = width
        rows = np.take_along_axis(
            np.hstack([rows, _random_odd_integers(rng, (num_rows, 1))]), source, 1
        )
    return rows
