"""Shingle sets, MinHash signatures and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash sample. Samples shared by two documents cancel in the XOR of
their sketches, so its population count reflects only the samples that differ. Two bits per sample
are therefore enough to estimate high similarities almost as accurately as the full signatures.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelake.llm import arrays, equal_sets, frames
from carelake.llm.words import Words, window_hashes

SKETCH_SCHEMA = f"{equal_sets.DIGEST_SCHEMA}, sketch binary, bands array<long>"

_SHINGLES_PER_CHUNK = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate threshold and the LSH settings for candidate generation.

    Two documents are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``percent``. With the defaults, LSH banding misses a pair exactly at the threshold with
    probability 2e-6, and ``margin`` is five standard deviations of the sketch estimate.
    """

    percent: int = 75
    shingle_words: int = 5
    samples: int = 512
    bands: int = 48
    band_rows: int = 5
    sketch_bits: int = 1024
    margin: float = 0.12

    def __post_init__(self):
        if self.bands * self.band_rows > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "Bands must fit the samples, and sketch bits be a multiple of 64"
            )

    @property
    def floor(self) -> float:
        """The minimum estimated similarity at which a pair's full shingle sets are compared."""
        return self.percent / 100 - self.margin


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    return [
        (
            arrays.distinct(shingles[start : stop - width + 1])
            if stop - start >= width
            else window_hashes(hashes[start:stop], max(stop - start, 1))
        )
        for start, stop in pairwise(words.bounds.tolist())
    ]


def _min_hashes(sets: list[np.ndarray], n_samples: int) -> np.ndarray:
    """Return each set's MinHash signature, hashing each minimum with its permutation's seed."""
    seeds = arrays.mix64(
        np.arange(1, n_samples + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
    )
    multipliers = seeds.astype(np.uint32) | 1
    min_values = np.full((len(sets), n_samples), np.iinfo(np.uint32).max, np.uint32)
    for row, shingles in zip(min_values, sets):
        values = shingles.astype(np.uint32) | 1
        for start in range(0, len(values), _SHINGLES_PER_CHUNK):
            permuted = values[start : start + _SHINGLES_PER_CHUNK, None] * multipliers
            np.minimum(row, permuted.min(axis=0), out=row)
    return arrays.mix64(min_values + seeds)


def parity_bitmaps(sets: list[np.ndarray], n_bits: int) -> np.ndarray:
    """Return a packed bitmap for each set of hashes, in which every hash flips one bit."""
    set_idx = arrays.segment_ids([len(hashes) for hashes in sets])
    bit_idx = (np.concatenate(sets) % n_bits).astype(np.int64) + n_bits * set_idx
    flip_counts = np.bincount(bit_idx, minlength=n_bits * len(sets))
    return np.packbits(flip_counts.astype(np.uint8) & 1).reshape(len(sets), n_bits // 8)


def hamming_distances(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the pairwise Hamming distance matrix for two columns of bitmaps."""
    distances = np.zeros((len(left), len(right)), np.int32)
    left_words, right_words = (
        arrays.binary_to_matrix(side, np.uint64).T.copy() for side in (left, right)
    )
    for left_word, right_word in zip(left_words, right_words):
        distances += np.bitwise_count(left_word[:, None] ^ right_word)
    return distances


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> frames.Columns:
    """Compute the size, 128-bit digest, odd sketch and LSH band keys of each text's shingle set."""
    sets = shingle_sets(texts, similarity.shingle_words)
    signatures = _min_hashes(sets, similarity.samples)
    band_samples = signatures[:, : similarity.bands * similarity.band_rows]
    band_keys = (
        band_samples.reshape(-1, similarity.band_rows).sum(axis=1).view(np.int64)
    )
    return {
        **equal_sets.compute_digests(sets),
        "sketch": arrays.matrix_to_binary(
            parity_bitmaps(list(signatures), similarity.sketch_bits)
        ),
        "bands": pa.FixedSizeListArray.from_arrays(band_keys, similarity.bands),
    }


def _jaccard_from_odd_bits(
    odd_bits: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    n_bits = similarity.sketch_bits
    symmetric_diff_size = (
        -n_bits / 2 * np.log(np.maximum(1 - 2 * odd_bits / n_bits, 1e-9))
    )
    return np.maximum(1 - symmetric_diff_size / (2 * similarity.samples), 0)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Estimate Jaccard similarity from pairs of odd sketches, given as rows of 64-bit words."""
    return _jaccard_from_odd_bits(
        np.bitwise_count(left ^ right).sum(axis=-1), similarity
    )


def close_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, similarity: SimilarityConfig
) -> np.ndarray:
    """Return a mask of the cross-batch pairs whose ``sketch`` estimate is at least ``similarity.floor``."""
    is_candidate = (
        _jaccard_from_odd_bits(np.arange(similarity.sketch_bits + 1), similarity)
        >= similarity.floor
    )
    return is_candidate[hamming_distances(left["sketch"], right["sketch"])]
