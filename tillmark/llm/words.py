"""Vectorized word splitting, word hashing and character n-gram hashing.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.llm.arrays import lengths_to_offsets, factorize, concat_ranges, splitmix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = 0x20
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words stored as spans of a shared UTF-8 buffer with eight bytes of trailing padding."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def take(self, indices: np.ndarray) -> "Words":
        """Return the words at ``indices``."""
        return Words(self.data, self.starts[indices], self.lengths[indices])

    def prefixes(self, size: int) -> "Words":
        """Return the first ``size`` bytes of each word."""
        return Words(self.data, self.starts, np.minimum(self.lengths, size))

    def without_closing_marks(self) -> "Words":
        """Strip up to eight trailing ASCII punctuation characters from each word, always keeping its first byte."""
        lengths = self.lengths.copy()
        to_trim = np.arange(len(self))
        for _ in range(8):
            to_trim = to_trim[
                _IS_PUNCTUATION[self.data[self.starts[to_trim] + lengths[to_trim] - 1]]
                & (lengths[to_trim] > 1)
            ]
            lengths[to_trim] -= 1
        return Words(self.data, self.starts, lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = splitmix64(
            _load_uint64_prefixes(self.data, self.starts, self.lengths)
            + self.lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        long_indices = np.flatnonzero(self.lengths > 8)
        block_counts = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, block_counts)
        offsets = 8 * concat_ranges(1, block_counts)
        tail_blocks = _load_uint64_prefixes(
            self.data,
            self.starts[word_indices] + offsets,
            self.lengths[word_indices] - offsets,
        )
        tail_blocks = splitmix64(
            splitmix64(tail_blocks) + offsets.astype(np.uint64) * _HASH_MULTIPLIER
        )
        hashes[long_indices] = splitmix64(
            hashes[long_indices]
            + np.add.reduceat(tail_blocks, lengths_to_offsets(block_counts)[:-1])
        )
        return hashes

    def distinct(self) -> tuple["Words", np.ndarray, np.ndarray]:
        """Deduplicate by hash, returning the unique words, their hashes and each input word's index among them."""
        hashes, inverse_indices = factorize(self.hashes())
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[inverse_indices] = np.arange(len(inverse_indices))
        return self.take(unique_indices), hashes, inverse_indices

    def ngram_buckets(self, size: int, bits: int) -> np.ndarray:
        """Hash the n-grams of each space-padded word to ``bits`` bits, producing one bucket per byte of the word."""
        offsets = lengths_to_offsets(self.lengths + 1)
        padded = np.full(offsets[-1] + 8, _SPACE, np.uint8)
        byte_indices = concat_ranges(0, self.lengths)
        positions = np.repeat(offsets[:-1], self.lengths) + byte_indices
        padded[positions + 1] = self.data[
            np.repeat(self.starts, self.lengths) + byte_indices
        ]
        ngrams = _load_uint64_prefixes(
            padded,
            positions,
            np.minimum(size, np.repeat(self.lengths + 2, self.lengths) - byte_indices),
        )
        return (splitmix64(ngrams) >> (64 - bits)).astype(np.int32)

    def strings(self) -> list[str]:
        """Decode the words to strings."""
        data = self.data.data
        spans = zip(
            self.starts.tolist(), (self.starts + self.lengths).tolist(), strict=True
        )
        return [str(data[start:end], "utf-8", "replace") for start, end in spans]


def fold_case(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and replace nulls with empty strings."""
    return pc.ascii_lower(texts.fill_null(""))


def split_words(texts: pa.Array, punctuation: str = "") -> tuple[Words, np.ndarray]:
    """Return the words of all texts in order and the word count of each text. Null texts have no words.

    Words are also split wherever one of the ASCII characters in ``punctuation`` follows an ASCII letter.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    in_word = (data != _SPACE) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    if punctuation:
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        after_letter = np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & in_word[1:]) + 1
        continues_word[
            after_letter[np.isin(data[after_letter], list(punctuation.encode()))]
        ] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = Words(np.concatenate([data, np.zeros(8, np.uint8)]), starts, ends - starts)
    return words, np.diff(np.searchsorted(starts, offsets))


def _load_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Load up to the first eight bytes of each span as a little-endian uint64."""
    unaligned_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return unaligned_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
