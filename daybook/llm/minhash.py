"""Shingling, b-bit MinHash sketches (Li and König, 2010), and near-duplicate matching within a batch of texts."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from daybook.llm import text
from daybook.llm.arrays import MULTIPLIER, Ragged, mix64
from daybook.llm.tasks import slice_bounds

# A candidate is pruned only if its estimated similarity is this many standard errors below the threshold.
_SAFETY_MARGIN = 5.0
_SHINGLES_PER_CHUNK = 512


class Sketches(NamedTuple):
    """One row per shingle set: its LSH band keys, and the low bits of its min-hashes packed into 64-bit words."""

    bands: np.ndarray
    signatures: np.ndarray


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A to Z lowercased.
    A shorter text yields one shingle, and a text without words yields none. With the defaults, the false
    negative rate is about five in a million for pairs exactly at the threshold, and far lower above it.
    Pairs below the threshold never match.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_minima: int = 256
    band_rows: int = 6
    bits: int = 2

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.n_minima * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature must fill whole 64-bit words"
            )
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and 0 < self.band_rows <= self.n_minima
        ):
            raise ValueError("threshold, shingle_words or band_rows is out of range")

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Return the distinct shingle hashes of each full text, in ascending order."""
        words = text.words(text.to_code_points(texts), text.all_but_spaces())
        return text.ngrams(words.hashes, self.shingle_words).tallied()[0]

    def sketch(self, shingle_sets: Ragged) -> Sketches:
        """Compute LSH band keys from the full min-hashes, and signatures from their low bits."""
        min_hashes = np.full(
            (len(shingle_sets), self.n_minima), np.iinfo(np.uint32).max, np.uint32
        )
        hashes32 = Ragged(
            shingle_sets.values.astype(np.uint32) | np.uint32(1), shingle_sets.offsets
        )
        for row, row_min_hashes in enumerate(min_hashes):
            shingles = hashes32[row]
            for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
                permuted = np.multiply.outer(
                    shingles[start : start + _SHINGLES_PER_CHUNK], self._multipliers
                )
                np.minimum(row_min_hashes, permuted.min(axis=0), out=row_min_hashes)
        # The low bits of a product barely depend on the permutation, so mix the min-hashes first.
        min_hashes = mix64(min_hashes.astype(np.uint64))

        n_bands = self.n_minima // self.band_rows
        bands = np.tile(np.arange(n_bands, dtype=np.uint64), (len(shingle_sets), 1))
        for row in range(self.band_rows):
            bands = (
                bands * MULTIPLIER + min_hashes[:, row * n_bands : (row + 1) * n_bands]
            )
        low_bits = (min_hashes & np.uint64((1 << self.bits) - 1)).reshape(
            len(shingle_sets), -1, 64 // self.bits
        )
        return Sketches(
            bands,
            np.bitwise_or.reduce(
                low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
            ),
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for random collisions in the low bits."""
        diff_bits = left ^ right
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> np.uint64(1 << step)
        low_bit_mask = np.uint64(((1 << 64) - 1) // ((1 << self.bits) - 1))
        match_rate = (
            1 - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1) / self.n_minima
        )
        return (match_rate - self._chance) / (1 - self._chance)

    @cached_property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity at which a candidate pair is verified."""
        match_rate = self._chance + (1 - self._chance) * self.threshold
        return self.threshold - _SAFETY_MARGIN * math.sqrt(
            match_rate * (1 - match_rate) / self.n_minima
        ) / (1 - self._chance)

    def likely_roots(self, buckets: np.ndarray, signatures: np.ndarray) -> np.ndarray:
        """Cluster each bucket by estimated similarity and return the lowest row index in each row's cluster.

        Rows must be sorted by bucket.
        """
        roots = np.arange(len(buckets))
        rows = np.arange(len(buckets))
        offset = 0
        while len(rows):
            offset += 1
            rows = rows[rows + offset < len(buckets)]
            rows = rows[buckets[rows] == buckets[rows + offset]]
            unmerged = rows[roots[rows] != roots[rows + offset]]
            candidates = unmerged[
                self.estimate(signatures[unmerged], signatures[unmerged + offset])
                >= self.lowest_estimate
            ]
            roots = _union_pairs(roots, candidates, candidates + offset)
        return roots

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix filter length for each set size.

        Under any global ordering of shingles, the prefixes of two matching sets share at least one shingle.
        """
        return np.minimum(
            sizes + (-sizes * self._ratio.numerator) // self._ratio.denominator + 1,
            sizes,
        )

    def reach(self, sizes: np.ndarray, max_overlap: np.ndarray) -> np.ndarray:
        """Return the size of the largest set each set can match, given at most ``max_overlap`` shared shingles."""
        return (
            max_overlap
            * (self._ratio.numerator + self._ratio.denominator)
            // self._ratio.numerator
            - sizes
        )

    def merge_labels(
        self,
        texts: pa.ChunkedArray,
        labels: np.ndarray,
        sides: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the smallest label in each text's connected component of matches.

        If ``sides`` is given, only texts on different sides are compared. Pairs that already share a label are
        skipped, so a cluster of near duplicates costs about one verification per member. Texts with too many
        shingles that occur nowhere else in the batch are also skipped.
        """
        shingle_sets = Ragged.joined(
            [self.sets(texts[start:end]) for start, end in slice_bounds(texts)]
        )
        bands, signatures = self.sketch(shingle_sets)
        codes, uniques = pd.factorize(shingle_sets.values)
        shingle_sets = Ragged(codes, shingle_sets.offsets)
        in_current_set = np.zeros(len(uniques), np.int32)
        labels = labels.copy()
        sides = np.arange(len(shingle_sets)) if sides is None else sides
        sizes = shingle_sets.lengths
        max_match_sizes = self.reach(
            sizes,
            shingle_sets.reduce((np.bincount(codes) > 1).astype(np.int64).take(codes)),
        )

        for row in range(1, len(shingle_sets)):
            size_mask = (sizes[:row] <= max_match_sizes[row]) & (
                sizes[row] <= max_match_sizes[:row]
            )
            candidates = np.flatnonzero(
                size_mask & (labels[:row] != labels[row]) & (sides[:row] != sides[row])
            )
            if not len(candidates):
                continue
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            estimates = self.estimate(signatures[candidates], signatures[row])
            candidates = candidates[
                np.argsort(-estimates)[
                    : np.count_nonzero(estimates >= self.lowest_estimate)
                ]
            ]
            in_current_set[shingle_sets[row]], batch_size = 1, 1
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = batch_size * 16
                batch_sets = shingle_sets.take(batch)
                overlap = batch_sets.reduce(
                    in_current_set.take(batch_sets.values)
                ).astype(np.int64)
                union_sizes = shingle_sets.lengths[row] + batch_sets.lengths - overlap
                matches = batch[
                    overlap * self._ratio.denominator
                    >= np.maximum(union_sizes, 1) * self._ratio.numerator
                ]
                if len(matches):
                    labels_to_merge = np.append(labels[matches], labels[row])
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                    candidates = candidates[labels[candidates] != labels[row]]
            in_current_set[shingle_sets[row]] = 0
        return labels

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return mix64(
            np.arange(1, self.n_minima + 1, dtype=np.uint64) * MULTIPLIER
        ).astype(np.uint32) | np.uint32(1)

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def _chance(self) -> float:
        return 0.5**self.bits


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each pair.

    Paths are fully compressed on input and output: every node points directly at the lowest node in its tree.
    """
    while (is_unmerged := roots[left] != roots[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        roots[np.maximum(roots[left], roots[right])] = np.minimum(
            roots[left], roots[right]
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
