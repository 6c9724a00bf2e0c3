"""Numerical routines for weighted near-duplicate detection on a single text or a bounded tile of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from chartmill.llm.python_steps import tokenize_words

# Sample shingles in batches so the working arrays fit in the CPU cache regardless of text length.
_SHINGLES_PER_STEP = 256
# Weights are stored in single precision, and a similarity exactly at the threshold must still match.
_ROUNDING_TOLERANCE = 1e-6


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, using its published constants."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@dataclass(frozen=True)
class WeightedMinHash:
    """Similarity measure and locality-sensitive hashing (LSH) scheme for near-duplicate detection.

    A text is represented as a vector over its shingles of ``shingle_words`` words; a shorter text is one shingle.
    A shingle that occurs ``tf`` times in the text and appears in ``df`` of the ``n`` distinct texts has weight
    ``tf * (idf_smoothing + ln(n / df))``. Two texts are near-duplicates if their weighted Jaccard similarity (the
    sum of element-wise minima over the sum of maxima) is at least ``threshold``. The default smoothing is higher
    than the usual 1, which would give a text duplicated thousands of times so little weight relative to each copy's
    few edits that the largest duplicate clusters would fragment.

    Two texts are candidates if all ``band_samples`` samples match in at least one of the ``bands``. With the
    defaults, the false negative rate is 1 in 14,000 at the threshold and 1 in two billion at a similarity of 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    idf_smoothing: float = 10.0
    bands: int = 24
    band_samples: int = 5
    seed: int = 0

    def __post_init__(self):
        min_param = min(
            self.shingle_words,
            self.threshold,
            self.idf_smoothing,
            self.bands,
            self.band_samples,
        )
        if min_param <= 0 or self.threshold > 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and sizes and smoothing must be positive"
            )

    def shingles(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of the text's distinct shingles and their term frequencies."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, tokenize_words(text)), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes * 0x9E3779B97F4A7C15 + word_hashes[offset : offset + len(hashes)]
            )
        return np.unique(hashes, return_counts=True)

    def weights(self, tf: np.ndarray, df: np.ndarray, n_texts: int) -> np.ndarray:
        """Return the TF-IDF weight of each shingle."""
        return (tf * (self.idf_smoothing + np.log(n_texts / df))).astype(np.float32)

    def alike(
        self, overlap: np.ndarray | float, combined_weight: np.ndarray | float
    ) -> np.ndarray | bool:
        """Check whether two vectors are near-duplicates, given their weighted intersection and combined weight."""
        return overlap >= (self.threshold - _ROUNDING_TOLERANCE) * (
            combined_weight - overlap
        )

    @cached_property
    def _random_constants(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        salts = rng.integers(2**64, size=(5, 1), dtype=np.uint64)
        multipliers = rng.integers(
            2**32, size=(5, self.bands * self.band_samples, 1), dtype=np.uint32
        )
        return salts, multipliers | 1

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the signature by improved consistent weighted sampling (Ioffe, 2010), using the paper's notation.

        Two vectors match on a sample with probability equal to their weighted Jaccard similarity. The five uniform
        variates per shingle and sample are derived by hashing, which avoids a table that grows with the corpus.
        """
        salts, multipliers = self._random_constants
        sample_idx = np.arange(multipliers.shape[1])
        min_log_a = np.full(len(sample_idx), np.inf, np.float32)
        samples = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            batch = slice(start, start + _SHINGLES_PER_STEP)
            hashes = (_splitmix64_finalize(shingles[batch] + salts) >> 32).astype(
                np.uint32
            )
            uniform = (
                ((hashes[:, None, :] * multipliers) >> 8 | 1)
                .view(np.int32)
                .astype(np.float32)
            )
            uniform *= 2.0**-24
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            t = np.floor(np.log(weights[batch]) / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)

            min_idx = log_a.argmin(axis=1)
            batch_samples = shingles[batch][min_idx] + t[sample_idx, min_idx].astype(
                np.int64
            ).view(np.uint64)
            samples = np.where(
                log_a[sample_idx, min_idx] < min_log_a, batch_samples, samples
            )
            min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
        return samples

    def buckets(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band, hashed from the band's index and samples."""
        hashes = _splitmix64_finalize(np.arange(self.bands, dtype=np.uint64))
        for samples in self.samples(shingles, weights).reshape(
            self.band_samples, self.bands
        ):
            hashes = _splitmix64_finalize(hashes + samples)
        return hashes.view(np.int64)


class Tile:
    """Concatenated sparse vectors for a batch of texts. Shingles unique to one text contribute only to ``totals``."""

    def __init__(
        self,
        lengths: np.ndarray,
        shingles: np.ndarray,
        weights: np.ndarray,
        totals: np.ndarray,
        buckets: np.ndarray,
    ):
        self._lengths = lengths
        self._weights = weights
        self._totals = totals
        self._buckets = buckets
        self._starts = lengths.cumsum() - lengths
        self._shared = np.add.reduceat(weights, self._starts, dtype=np.float64)
        vocabulary, self._columns = np.unique(shingles, return_inverse=True)
        self._dense = np.zeros(len(vocabulary), np.float32)

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_slice = slice(
            self._starts[probe], self._starts[probe] + self._lengths[probe]
        )
        lengths = self._lengths[candidates]
        starts = lengths.cumsum() - lengths
        entry_idx = np.arange(lengths.sum()) + np.repeat(
            self._starts[candidates] - starts, lengths
        )
        self._dense[self._columns[probe_slice]] = self._weights[probe_slice]
        min_weights = np.minimum(
            self._dense[self._columns[entry_idx]], self._weights[entry_idx]
        )
        self._dense[self._columns[probe_slice]] = 0
        return np.add.reduceat(min_weights, starts, dtype=np.float64)

    def links(
        self,
        minhash: WeightedMinHash,
        is_probe: np.ndarray,
        is_target: np.ndarray,
        labels: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield a minimal set of verified row pairs connecting each probe to all its near-duplicates among the targets.

        Texts with the same label are already in one connected component and are not compared. Pairs are also skipped
        if they share no bucket or their weight sums alone show that they cannot reach the threshold.
        """
        labels = labels.copy()
        for probe in np.flatnonzero(is_probe):
            combined_weights = self._totals + self._totals[probe]
            can_match = minhash.alike(
                np.minimum(self._shared, self._shared[probe]), combined_weights
            )
            candidates = np.flatnonzero(
                is_target & can_match & (labels != labels[probe])
            )
            candidates = candidates[
                (self._buckets[candidates] == self._buckets[probe]).any(axis=1)
            ]
            if candidates.size:
                duplicates = candidates[
                    minhash.alike(
                        self._overlaps(probe, candidates), combined_weights[candidates]
                    )
                ]
                matched_labels, first_idx = np.unique(
                    labels[duplicates], return_index=True
                )
                labels[np.isin(labels, matched_labels)] = labels[probe]
                yield from ((probe, duplicate) for duplicate in duplicates[first_idx])
