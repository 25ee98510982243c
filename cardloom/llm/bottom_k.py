"""Bottom-k sketches of shingle sets, and near-duplicate detection on a bounded tile of documents in one task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from cardloom.llm.text import HASH_RANGE, SHINGLE_WORDS, shingle_hashes, shingles

SKETCH_SCHEMA = "n_shingles bigint, digest binary, sketch array<bigint>"
LINK_SCHEMA = "hub bigint, node bigint, root bigint, stray boolean"
_PADDING_HASH = HASH_RANGE - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity between shingle sets, applied as an exact fraction.
        width: Number of words per shingle.
        sketch_size: Number of smallest shingle hashes retained per document.
        miss_chance: Maximum false negative probability for a pair exactly at the threshold. The
            probability drops sharply above it, and is zero for a pair whose union fits in one sketch.
    """

    threshold: float = 0.8
    width: int = SHINGLE_WORDS
    sketch_size: int = 64
    miss_chance: float = 1e-8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word."
            )
        if self.least_overlap() < 1:
            raise ValueError(
                "The sketch is too small to keep to the miss chance at this threshold."
            )

    def fraction(self) -> tuple[int, int]:
        """Return the threshold as ``(numerator, denominator)``."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self) -> int:
        """Return the overlap required in a full union sketch, keeping false negatives within ``miss_chance``."""
        k = self.sketch_size
        p = self.threshold
        cumulative_prob = 0.0
        for overlap in range(k):
            cumulative_prob += (
                math.comb(k, overlap) * p**overlap * (1 - p) ** (k - overlap)
            )
            if cumulative_prob > self.miss_chance:
                return overlap
        return k

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray]:
        """Return the :data:`SKETCH_SCHEMA` fields: shingle set size, digest of the full set and bottom-k hashes."""
        hashes = shingle_hashes(text, self.width)
        return (
            len(hashes),
            xxh3_128_digest(hashes.tobytes()),
            hashes[: self.sketch_size].copy(),
        )


def find_tile_components(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Find a tile's connected components of near-duplicates, using each one's smallest ``node`` as ``root``.

    If any rows are marked ``passive``, only active-passive pairs are compared; otherwise all pairs
    are. Pairs that are already connected are skipped, so a cluster of near-duplicates costs about
    one comparison per member. ``stray`` flags nodes that are not connected to the tile's ``hub``.
    """
    nodes = tile["node"].to_numpy()
    is_passive = tile["passive"].to_numpy()
    order = np.lexsort((nodes, nodes != tile["hub"].to_numpy(), is_passive))
    comparator = _TileComparator(tile.take(order), config)
    num_active = len(tile) - is_passive.sum()
    roots = np.arange(len(tile))
    for index in range(num_active):
        candidates = np.arange(num_active if is_passive.any() else index + 1, len(tile))
        candidates = candidates[roots[candidates] != roots[index]]
        for predicate in (
            comparator.sizes_allow,
            comparator.sketches_allow,
            comparator.sets_confirm,
        ):
            if len(candidates):
                candidates = candidates[predicate(index, candidates)]
        if len(candidates):
            roots_to_merge = roots[np.append(candidates, index)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    min_nodes = nodes[order]
    np.minimum.at(min_nodes, roots, nodes[order])
    return pa.table(
        {
            "hub": tile["hub"],
            "node": nodes[order],
            "root": min_nodes[roots],
            "stray": roots > 0,
        }
    )


class _TileComparator:
    """Similarity filters of increasing cost that compare one document in a tile with multiple candidates."""

    def __init__(self, tile: pa.Table, config: SimilarityConfig) -> None:
        self.texts = tile["text"]
        self.sizes = tile["n_shingles"].to_numpy()
        self.width = config.width
        self.k = config.sketch_size
        self.least_overlap = config.least_overlap()
        self.above, self.below = config.fraction()
        self.sketches = np.full((len(tile), self.k), _PADDING_HASH)
        self.sketches[np.arange(self.k) < self.sizes[:, None]] = (
            tile["sketch"].combine_chunks().flatten()
        )
        self.numbers: dict[bytes, int] = {}
        self.fresh_numbers = count()
        self.sets: dict[int, np.ndarray] = {}

    def sizes_allow(self, index: int, candidates: np.ndarray) -> np.ndarray:
        query_size = self.sizes[index]
        candidate_sizes = self.sizes[candidates]
        return self._reaches(
            np.minimum(query_size, candidate_sizes),
            np.maximum(query_size, candidate_sizes),
        )

    def sketches_allow(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Check for enough overlap among the k smallest hashes of two sketches, a uniform sample of the union."""
        merged = np.sort(
            np.hstack(
                [
                    np.tile(self.sketches[index], (len(candidates), 1)),
                    self.sketches[candidates],
                ]
            ),
            axis=1,
        )
        is_shared = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != _PADDING_HASH)
        rank_in_union = np.arange(1, 2 * self.k) - is_shared.cumsum(axis=1)
        overlap = (is_shared & (rank_in_union < self.k)).sum(axis=1)
        union_size = (merged != _PADDING_HASH).sum(axis=1) - is_shared.sum(axis=1)
        return np.where(
            union_size < self.k,
            self._reaches(overlap, union_size),
            overlap >= self.least_overlap,
        )

    def sets_confirm(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Verify candidates by exact Jaccard similarity, using the shingles rather than their hashes."""
        query_set = self._set(index)
        candidate_sets = [self._set(candidate) for candidate in candidates.tolist()]
        sizes = np.array([len(shingle_ids) for shingle_ids in candidate_sets])
        overlap = np.add.reduceat(
            np.isin(np.concatenate(candidate_sets), query_set, kind="table"),
            sizes.cumsum() - sizes,
            dtype=int,
        )
        return self._reaches(overlap, len(query_set) + sizes - overlap)

    def _set(self, index: int) -> np.ndarray:
        if index not in self.sets:
            shingle_set = set(shingles(self.texts[index].as_py(), self.width))
            self.sets[index] = np.fromiter(
                map(self.numbers.setdefault, shingle_set, self.fresh_numbers), np.int32
            )
        return self.sets[index]

    def _reaches(self, overlap: np.ndarray, union_size: np.ndarray) -> np.ndarray:
        return self.below * overlap >= self.above * union_size
