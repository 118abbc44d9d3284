"""Task-local text comparison for `near_dedup`.

A tile is a bounded list of texts whose registers match in one LSH band. Each member has a `node`,
its `n_shingles` and `registers`, its known connected `component`, and a `probes` flag: whether it
searches for matches or is only a candidate for other members.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from molinete.llm.setsketch import SetSketch, jaccard, hash_shingles

# For a pair at the threshold, the drop in log-likelihood exceeds this with probability below 1e-6.
_MAX_SKETCH_DEVIANCE = 12.0


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is about 3e-6 for a pair exactly at a threshold
    of 0.8, and below 1e-8 for a pair at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 40
    band_registers: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.band_registers <= 8:
            raise ValueError("a band has from 1 to 8 registers")

    @property
    def sketch(self) -> SetSketch:
        """A sketch with enough registers for all bands."""
        return SetSketch(self.n_bands * self.band_registers)


def screen(tile: list[dict], similarity: SimilarityConfig) -> list[dict]:
    """Return the members whose registers indicate a possible near-duplicate in the tile."""
    members = _sort_members(tile)
    is_candidate = np.zeros(len(members), bool)
    for probe, candidates in _find_candidate_matches(
        members, _get_component_ids(members), similarity
    ):
        is_candidate[probe] = is_candidate[candidates] = True
    return [members[i] for i in np.flatnonzero(is_candidate)]


def verify(tile: list[dict], similarity: SimilarityConfig) -> Iterator[dict]:
    """Yield edges spanning the tile's near-duplicates, verified on full shingle sets of `text`."""
    members = _sort_members(tile)
    components = _get_component_ids(members)
    get_shingles = cache(
        lambda i: hash_shingles(members[i]["text"], similarity.shingle_words)
    )
    for probe, candidates in _find_candidate_matches(members, components, similarity):
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if (
                jaccard(get_shingles(probe), get_shingles(int(candidate)))
                >= similarity.threshold
            ):
                components[components == components[probe]] = components[candidate]
                candidates = candidates[components[candidates] != components[probe]]
                yield {
                    "node": members[probe]["node"],
                    "other": members[candidate]["node"],
                }


def _sort_members(tile: list[dict]) -> list[dict]:
    return sorted(tile, key=lambda member: (member["probes"], member["node"]))


def _get_component_ids(members: list[dict]) -> np.ndarray:
    return np.array([member["component"] for member in members])


def _find_candidate_matches(
    members: list[dict], components: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with its candidate matches, most similar first.

    Candidates are earlier members from other components. A pair that also matches in an earlier
    band is skipped, since that band handles it.
    """
    register_bytes = b"".join(member["registers"] for member in members)
    registers = np.frombuffer(register_bytes, np.uint8).reshape(len(members), -1)
    bands = registers.reshape(len(members), similarity.n_bands, -1)[
        :, : members[0]["tile"]["band"]
    ]
    earlier_bands = bands @ 256 ** np.arange(similarity.band_registers, dtype=np.uint64)
    sizes = np.array([member["n_shingles"] for member in members])
    for probe in range(1, len(members)):
        if not members[probe]["probes"]:
            continue
        shares_earlier_band = (earlier_bands[:probe] == earlier_bands[probe]).any(
            axis=1
        )
        candidates = np.flatnonzero(
            ~shares_earlier_band & (components[:probe] != components[probe])
        )
        if not len(candidates):
            continue
        estimates, deviances = similarity.sketch.compare(
            registers[probe],
            sizes[probe],
            registers[candidates],
            sizes[candidates],
            similarity.threshold,
        )
        is_plausible = deviances <= _MAX_SKETCH_DEVIANCE
        if is_plausible.any():
            yield probe, candidates[is_plausible][
                np.argsort(-estimates[is_plausible], kind="stable")
            ]
