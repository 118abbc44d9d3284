"""SetSketch (Ertl, 2021): byte registers with HyperLogLog-style merging and MinHash-style LSH."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_POINTS_PER_BATCH = 1 << 14
_GRID = np.linspace(0.0, 1.0, 41)


def hash_shingles(text: str | None, n_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles of `n_words` words.

    Only ASCII letters are lowercased. A shorter text has one shingle, or none if it has no words.
    """
    words = (text or "").encode().lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = min(n_words, len(words))
    n_shingles = len(words) - width + 1
    shingles = word_hashes[:n_shingles]
    for offset in range(1, width):
        shingles = _mix_bits(shingles) + word_hashes[offset : offset + n_shingles]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the exact Jaccard similarity of two sorted, non-empty sets."""
    n_shared = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return n_shared / (len(left) + len(right) - n_shared)


@dataclass(frozen=True)
class SetSketch:
    """A sketch whose registers hold minima of exponential variates, log-quantized with `base`."""

    n_registers: int
    base: float = 1.1
    rate: float = 20.0

    def registers(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of registers for each set of 64-bit elements.

        Each element seeds an increasing sequence of exponentially spaced points, each assigned to a
        random register. The sequence stops once it cannot lower any minimum, so a large set costs
        one point per element.
        """
        n_registers = self.n_registers
        minima = np.full((len(sets), n_registers), np.inf)
        set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
        seeds = np.concatenate(sets)
        last_points = np.zeros(len(set_ids))
        while len(seeds):
            n_points = min(max(_POINTS_PER_BATCH // len(seeds), 1), 2 * n_registers)
            states = (
                seeds
                + _INCREMENT * np.arange(1, n_points + 1, dtype=np.uint64)[:, None]
            )
            bits = (_mix_bits(states) >> 1).astype(np.int64)
            gaps = -np.log(((bits >> 23) + 0.5) / 2**40)
            gaps[0] += last_points
            points = gaps.cumsum(axis=0) if n_points > 1 else gaps
            flat_indices = set_ids * n_registers + (
                (bits & (2**23 - 1)) * n_registers >> 23
            )
            np.minimum.at(minima.reshape(-1), flat_indices.ravel(), points.ravel())
            active = points[-1] < minima.max(axis=1)[set_ids]
            seeds = states[-1][active]
            last_points = points[-1][active]
            set_ids = set_ids[active]
        levels = 1 - np.log(minima / (self.rate * n_registers)) / np.log(self.base)
        return np.clip(levels, 0, 255).astype(np.uint8)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the registers of two sets into the registers of their union."""
        return np.maximum(left, right)

    def compare(
        self,
        query: np.ndarray,
        query_size: int,
        others: np.ndarray,
        other_sizes: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate one set's Jaccard similarity to other sets by joint maximum likelihood.

        Returns the estimates and their log-likelihood ratios: the log likelihood lost by assuming a
        similarity of at least `threshold`. The ratio is infinite if set sizes alone rule that out.
        """
        n_higher = np.count_nonzero(query > others, axis=1)[:, None]
        n_lower = np.count_nonzero(query < others, axis=1)[:, None]
        upper_bound = np.minimum(query_size, other_sizes) / np.maximum(
            query_size, other_sizes
        )
        grid = np.column_stack(
            [upper_bound[:, None] * _GRID, np.minimum(threshold, upper_bound)]
        )
        size_fraction = (query_size / (query_size + other_sizes))[:, None]
        p_higher = self._chance_of_excess(size_fraction - (1 - size_fraction) * grid)
        p_lower = self._chance_of_excess(1 - size_fraction - size_fraction * grid)
        log_likelihoods = (
            n_higher * np.log(p_higher)
            + n_lower * np.log(p_lower)
            + (self.n_registers - n_higher - n_lower) * np.log1p(-p_higher - p_lower)
        )
        estimates = grid[np.arange(len(grid)), log_likelihoods.argmax(axis=1)]
        log_ratios = np.where(
            estimates < threshold,
            log_likelihoods.max(axis=1) - log_likelihoods[:, -1],
            0.0,
        )
        return estimates, np.where(upper_bound < threshold, np.inf, log_ratios)

    def _chance_of_excess(self, exclusive_fraction: np.ndarray) -> np.ndarray:
        """Return the probability that a set's register exceeds the other set's.

        `exclusive_fraction` is the fraction of the union that belongs only to this set.
        """
        probability = -np.log1p(-exclusive_fraction * (1 - 1 / self.base)) / np.log(
            self.base
        )
        return np.maximum(probability, 1e-15)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)
