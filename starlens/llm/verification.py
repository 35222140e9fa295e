"""Task-local verification of near-duplicate candidate pairs within each tile."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from starlens.llm.arrays import (
    RaggedArray,
    distinct,
    lengths_to_offsets,
    is_run_start,
    to_utf8_bytes,
)
from starlens.llm.tasks import iter_slices

# Skip pairs whose estimated similarity is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5
_PAIRS_PER_BATCH = 4096


@dataclass(frozen=True)
class Sketcher(ABC):
    """Base class that defines shingling, signatures of 16-bit registers, and LSH match criteria.

    Two texts are candidates if all ``band_rows`` registers match in at least one band. They are
    linked if the Jaccard similarity of their full shingle sets is at least ``threshold``.
    """

    threshold: float
    shingle_size: int
    registers: int
    band_rows: int

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self.shingle_size < 1 or not 1 <= self.band_rows <= self.registers:
            raise ValueError(
                "shingles and bands must not be empty, nor bands exceed the registers"
            )

    @abstractmethod
    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return the 64-bit shingle hashes of each text."""

    @property
    def bands(self) -> int:
        return self.registers // self.band_rows

    def band_slices(self, signatures: np.ndarray) -> list[np.ndarray]:
        """Split signatures into slices, where slice i holds the i-th register of every band."""
        n_used = self.bands * self.band_rows
        return [
            signatures[:, offset : n_used : self.band_rows]
            for offset in range(self.band_rows)
        ]

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity become a candidate pair."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands

    def estimate(
        self, match_rate: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Estimate pairwise similarity from set sizes and the fraction of matching registers."""
        return match_rate


def link_tiles(
    batches: Iterator[pa.RecordBatch], sketcher: Sketcher
) -> Iterator[pa.RecordBatch]:
    """Yield edges between the ``label`` values of near-duplicates. Input must be sorted by ``tile``.

    Only edges that merge two components are emitted, so a tile yields fewer edges than it has rows.
    """
    for batch in _rebatch_by_tile(batches):
        nodes, roots = (
            np.array(list(_verify_candidates(batch, sketcher)), np.int64)
            .reshape(-1, 2)
            .T
        )
        yield pa.record_batch({"node": nodes, "root": roots})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into small batches aligned to tile boundaries."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            rows = batch[row_slice]
            last_tile_start = np.flatnonzero(is_run_start(rows["tile"].to_numpy()))[-1]
            if last_tile_start:
                yield pa.concat_batches([*buffered, rows[:last_tile_start]])
                buffered = []
            buffered.append(rows[last_tile_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _verify_candidates(
    batch: pa.RecordBatch, sketcher: Sketcher
) -> Iterator[tuple[int, int]]:
    """Verify pairs by exact Jaccard similarity, best estimate first, skipping those already connected."""
    texts = batch["text"]
    labels = batch["label"].to_numpy().copy()
    shingles = [
        distinct(hashes)
        for rows in iter_slices(texts)
        for hashes in sketcher.shingles(texts[rows])
    ]
    sizes = [len(hashes) for hashes in shingles]
    for row, candidates in _iter_candidates(batch, labels, np.array(sizes), sketcher):
        limit = 2
        while len(candidates := candidates[labels[candidates] != labels[row]]):
            chunk, candidates, limit = (
                candidates[:limit].tolist(),
                candidates[limit:],
                limit * 16,
            )
            for other, overlap in zip(
                chunk, _intersection_sizes(shingles[row], [shingles[i] for i in chunk])
            ):
                is_similar = (
                    overlap / (sizes[row] + sizes[other] - overlap)
                    >= sketcher.threshold
                )
                if is_similar and labels[other] != labels[row]:
                    yield labels[row], labels[other]
                    labels[labels == labels[other]] = labels[row]


def _iter_candidates(
    batch: pa.RecordBatch, labels: np.ndarray, sizes: np.ndarray, sketcher: Sketcher
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row with its likely LSH matches among earlier rows in the tile, best estimate first."""
    signatures = (
        to_utf8_bytes(batch["signature"]).values.view("<u2").reshape(len(batch), -1)
    )
    standard_error = math.sqrt(
        sketcher.threshold * (1 - sketcher.threshold) / sketcher.registers
    )
    for pairs in _iter_tile_pairs(batch["tile"].to_numpy()):
        later, earlier = pairs[:, labels[pairs[0]] != labels[pairs[1]]]
        register_matches = signatures[later] == signatures[earlier]
        match_rate = register_matches.sum(1, dtype=np.uint16) / sketcher.registers
        estimates = sketcher.estimate(match_rate, sizes[later], sizes[earlier])
        pair_idx = np.flatnonzero(
            estimates >= sketcher.threshold - _STANDARD_ERRORS * standard_error
        )
        pair_idx = pair_idx[
            np.logical_and.reduce(sketcher.band_slices(register_matches[pair_idx])).any(
                1
            )
        ]
        pair_idx = pair_idx[np.lexsort((-estimates[pair_idx], later[pair_idx]))]
        group_starts = np.flatnonzero(is_run_start(later[pair_idx]))
        candidates = RaggedArray(
            earlier[pair_idx], np.append(group_starts, len(pair_idx))
        )
        yield from zip(later[pair_idx[group_starts]].tolist(), candidates)


def _iter_tile_pairs(tiles: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all (later, earlier) row index pairs within each tile, in batches of a few thousand."""
    indices = np.arange(len(tiles))
    n_earlier = indices - np.maximum.accumulate(indices * is_run_start(tiles))
    batch_starts = np.flatnonzero(is_run_start(n_earlier.cumsum() // _PAIRS_PER_BATCH))
    for batch_indices in np.split(indices, batch_starts[1:]):
        counts = n_earlier[batch_indices]
        later = np.repeat(batch_indices, counts)
        distances = (
            np.arange(len(later))
            - np.repeat(lengths_to_offsets(counts)[:-1], counts)
            + 1
        )
        yield np.stack([later, later - distances])


def _intersection_sizes(
    sorted_set: np.ndarray, other_sets: list[np.ndarray]
) -> list[int]:
    """Return the intersection size of ``sorted_set`` with each other set. No set may be empty."""
    values = np.concatenate(other_sets)
    starts = list(accumulate(map(len, other_sets[:-1]), initial=0))
    is_shared = sorted_set.take(sorted_set.searchsorted(values), mode="clip") == values
    return np.add.reduceat(is_shared, starts).tolist()
