"""Tokenize texts into bigrams and partition the bigrams into cells of bounded size.

A symbol is the integer id of a lowercased word. Frequent words get small ids, which serialize to one or two bytes; all
other words use their hash. Symbol 0 is the boundary marker, which both ends a text and is its first word's context.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.arrays import lengths_to_offsets, factorize, splitmix64
from tillmark.llm.saving import save
from tillmark.llm.tasks import Batches, split_batches_by_bytes, map_batches
from tillmark.llm.words import fold_case, split_words

BOUNDARY_SYMBOL = 0
NUMBERED_WORDS = 1 << 18

_MAX_RANKED_WORDS = 1 << 23
_SPREAD_CELLS = 64
_MIN_CELL_TOKENS = 100_000


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts: each token's index into ``symbols``, and the token count of each text."""

    symbols: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def hashed(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts using word hashes as symbols, appending the boundary symbol to each text."""
        words, counts = split_words(fold_case(texts))
        hashes = np.maximum(words.hashes() >> 1, NUMBERED_WORDS + 1).view(np.int64)
        return cls(
            *factorize(
                np.insert(hashes, lengths_to_offsets(counts)[1:], BOUNDARY_SYMBOL)
            ),
            counts + 1,
        )

    @property
    def contexts(self) -> np.ndarray:
        """The token preceding each token."""
        return np.roll(self.words, 1)


@dataclass(frozen=True)
class CellLayout:
    """Partitions bigrams into cells by context. Skewed contexts are split across several cells by word.

    Attributes:
        hashes: sorted hashes of the frequent words; ``numbers`` holds the corresponding symbols.
        parts: number of cells per frequent context symbol, with a trailing 1 that applies to all other symbols.
    """

    cells: int
    hashes: np.ndarray
    numbers: np.ndarray
    parts: np.ndarray

    @classmethod
    def plan(cls, texts_df: DataFrame, tokens_per_cell: int) -> "CellLayout":
        """Count words and assign ids to the most frequent. The layout affects only partitioning, never the counts."""

        def count_words(batches: Batches) -> Batches:
            for chunk in split_batches_by_bytes(batches, "text"):
                tokens = Tokens.hashed(chunk["text"])
                yield pa.record_batch(
                    {"hash": tokens.symbols, "tokens": np.bincount(tokens.words)}
                )

        partial_counts_df = map_batches(
            texts_df.select("text"), count_words, "hash long, tokens long"
        )
        word_counts = save(
            partial_counts_df.groupBy("hash").agg(F.sum("tokens").alias("tokens")),
            total=F.sum("tokens"),
        )
        total = word_counts.stats["total"] or 1
        is_word = F.col("hash") != BOUNDARY_SYMBOL
        # The frequency threshold bounds the number of candidate words, so a single task can rank them.
        frequent_df = word_counts.frame.filter(
            ~is_word | (F.col("tokens") >= total / _MAX_RANKED_WORDS)
        )
        top = (
            frequent_df.orderBy(is_word, F.desc("tokens"), "hash")
            .limit(NUMBERED_WORDS)
            .toArrow()
        )
        hashes, counts = (
            column.to_numpy() if len(top) else np.zeros(1, np.int64)
            for column in top.columns
        )

        num_cells = max(
            math.ceil(total / tokens_per_cell),
            min(_SPREAD_CELLS, math.ceil(total / _MIN_CELL_TOKENS)),
        )
        split_counts = np.clip(
            np.ceil(counts / (total / num_cells / 8)), 1, num_cells
        ).astype(np.int64)
        symbols = np.argsort(hashes)
        return cls(num_cells, hashes[symbols], symbols, np.append(split_counts, 1))

    def tokens(self, texts: pa.Array) -> Tokens:
        """Tokenize texts using this layout's symbols."""
        tokens = Tokens.hashed(texts)
        indices = np.minimum(
            np.searchsorted(self.hashes, tokens.symbols), len(self.hashes) - 1
        )
        symbols = np.where(
            self.hashes[indices] == tokens.symbols,
            self.numbers[indices],
            tokens.symbols,
        )
        return Tokens(symbols, tokens.words, tokens.counts)

    def deal(
        self, symbols: np.ndarray, contexts: np.ndarray, words: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the sorted indices of its bigrams. ``contexts`` and ``words`` index ``symbols``."""
        hashes = (symbol_hash(symbols) >> 32).astype(np.uint32)
        splits = self.parts.take(symbols, mode="clip").astype(np.uint32)
        return group_by_destination(
            ((hashes % self.cells)[contexts] + hashes[words] % splits[contexts])
            % self.cells
        )

    def split_contexts(self, cell: int) -> np.ndarray:
        """Return the skewed contexts that have a split assigned to ``cell``."""
        skewed_contexts = np.flatnonzero(self.parts > 1)
        return skewed_contexts[
            (cell - (symbol_hash(skewed_contexts) >> 32)) % self.cells
            < self.parts[skewed_contexts]
        ]


def symbol_hash(symbols: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each symbol."""
    return (splitmix64(symbols.view(np.uint64)) >> 1).view(np.int64)


def group_by_destination(destinations: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct destination with the sorted indices at which it occurs."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    for indices in np.split(order, np.flatnonzero(np.diff(destinations[order])) + 1):
        if len(indices):
            yield int(destinations[indices[0]]), indices
