"""Word shingle sets, and their MinHash signatures and parity sketches."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillmark.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64
from tillmark.llm.tasks import slice_by_weight
from tillmark.llm.words import fold_case, split_words

_SHINGLES_PER_BATCH = 1 << 16
_SKETCH_BITS_PER_SHINGLE = 4
_MAX_SKETCH_BITS = 1 << 17


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` lowercased words, as sorted 64-bit hashes.

    A shorter text produces a single shingle, and a text without words produces none.
    """
    words, word_counts = split_words(fold_case(texts))
    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    offsets = lengths_to_offsets(word_counts + shingle_size)
    padded_hashes = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], word_counts)] = words.hashes()
    hashes = padded_hashes[: offsets[-1]]
    for shift in range(1, shingle_size):
        hashes = splitmix64(hashes) + padded_hashes[shift : shift + offsets[-1]]
    shingle_counts = np.where(
        word_counts > 0, np.maximum(1, word_counts - shingle_size + 1), 0
    )
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(offsets.tolist(), shingle_counts.tolist())
    ]


def compute_minhashes(
    shingle_sets: list[np.ndarray], num_hashes: int, seed: int
) -> np.ndarray:
    """Compute a MinHash signature of length ``num_hashes`` for each set. All sets must be non-empty."""
    multipliers, increments = (
        np.random.default_rng(seed).integers(0, 1 << 32, (2, num_hashes), np.uint32) | 1
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    signatures = np.empty((len(shingle_sets), num_hashes), np.uint32)
    for rows in slice_by_weight(sizes, _SHINGLES_PER_BATCH):
        shingles, starts = (np.concatenate(shingle_sets[rows]) >> 32).astype(
            np.uint32
        ), lengths_to_offsets(sizes[rows])[:-1]
        permuted = np.empty_like(shingles)
        for hash_index in range(num_hashes):
            np.multiply(shingles, multipliers[hash_index], out=permuted)
            permuted += increments[hash_index]
            signatures[rows, hash_index] = np.minimum.reduceat(permuted, starts)
    return signatures


def meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold_pct: int
) -> bool:
    """Return whether the Jaccard similarity of two sets is at least ``threshold_pct`` percent."""
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * intersection_size >= threshold_pct * (
        len(left) + len(right) - intersection_size
    )


def build_parity_sketch(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of their sets' symmetric difference.
    """
    num_bits = min(
        _MAX_SKETCH_BITS,
        max(64, 1 << (_SKETCH_BITS_PER_SHINGLE * len(shingles)).bit_length()),
    )
    return np.packbits(
        np.bincount((shingles & (num_bits - 1)).view(np.int64), minlength=num_bits) & 1
    ).tobytes()


class SketchIndex:
    """An index of parity sketches, queried one sketch at a time. Inputs must be sorted by set size."""

    def __init__(self, sketches: list[bytes], sizes: np.ndarray):
        self._sizes = sizes
        widths = np.array([len(sketch) for sketch in sketches])
        self._blocks = [
            (
                start,
                np.frombuffer(b"".join(sketches[start:end]), np.uint64).reshape(
                    end - start, -1
                ),
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(widths, prepend=0)), len(widths)]
            )
        ]

    def not_ruled_out(self, sketch: bytes, size: int, threshold_pct: int) -> np.ndarray:
        """Return the indices of all sets that may meet the Jaccard threshold with the query, best candidates first."""
        query = np.frombuffer(sketch, np.uint64)
        low, high = np.searchsorted(
            self._sizes,
            [-(-size * threshold_pct // 100), size * 100 // threshold_pct + 1],
        )
        hamming_distances = np.empty(high - low, np.int64)
        for offset, block in self._blocks:
            start = max(low, offset)
            end = min(high, offset + len(block))
            if start < end:
                num_words = min(len(query), block.shape[1])
                diff_bits = _xor_fold(
                    block[start - offset : end - offset], num_words
                ) ^ _xor_fold(query[None], num_words)
                hamming_distances[start - low : end - low] = np.bitwise_count(
                    diff_bits
                ).sum(axis=1, dtype=np.int32)
        slack = (size + self._sizes[low:high]) * (
            100 - threshold_pct
        ) - hamming_distances * (100 + threshold_pct)
        candidates = np.flatnonzero(slack >= 0)
        return low + candidates[np.argsort(-slack[candidates], kind="stable")]


def _xor_fold(sketches: np.ndarray, num_words: int) -> np.ndarray:
    if sketches.shape[1] == num_words:
        return sketches
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, num_words), axis=1)


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    return sorted_hashes[is_first]
