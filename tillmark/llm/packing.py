"""Pack documents into training sequences using sum-of-squares bin packing.

Let ``N(g)`` be the number of open sequences with a gap (remaining capacity) of ``g`` tokens. Each piece is placed to
minimize the sum of ``N(g) ** 2``. This keeps many different gap sizes available, so later pieces tend to fit exactly.
See Csirik et al. (2006), "On the Sum-of-Squares Algorithm for Bin Packing".
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.arrays import to_binary_array, concat_ranges
from tillmark.llm.saving import save
from tillmark.llm.tasks import Batches, split_batches_by_bytes, map_batches, map_groups
from tillmark.llm.tokens import make_document_encoder

_SEQUENCE_BITS = 32
_NO_GAP_SENTINEL = 1 << 30


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split rows longer than ``capacity`` into full pieces and a remainder.

    A null or empty text yields only ``end_id``. Rows are processed independently, even if their id is null or
    duplicated, so a document sampled twice in a data mix is packed twice. Other columns are ignored.

    Returns:
        One row per piece with ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
        ``length`` and ``ids`` (little-endian uint32).
    """
    encode = make_document_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(batches: Batches) -> Batches:
        for chunk in split_batches_by_bytes(batches, "text"):
            token_ids, doc_offsets = encode(chunk["text"])
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            row_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            piece_offsets = np.append(
                doc_offsets[row_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int, pieces_per_pool: int = 10_000, seed: int = 0
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece.

    Rows must have ``doc_id``, ``piece`` and a ``length`` of at most ``capacity``. Other columns pass through, so omit
    ``ids`` to compute only the packing plan.

    Pieces are randomly partitioned into pools that are packed in parallel; each pool wastes about one sequence. Within
    a pool, pieces are ordered by descending power-of-two length bucket and randomly within each bucket. A strict sort
    would produce long runs of equal lengths, which make the algorithm open unnecessary sequences.
    """
    saved = save(pieces.drop("sequence_id", "offset"))
    num_pools = max(1, math.ceil(saved.rows / pieces_per_pool))
    piece_hash = F.xxhash64(F.lit(seed), "row.doc_id", "row.piece", "row.length")
    # Otherwise identical pieces with a null id can only be distinguished by their position in the saved table.
    pool_key = F.when(
        F.col("row.doc_id").isNull(), F.monotonically_increasing_id()
    ).otherwise(piece_hash)
    pooled = saved.frame.select(F.struct("*").alias("row")).withColumn(
        "pool", F.pmod(pool_key, F.lit(num_pools))
    )

    def pack_pool(pool_id: int, batches: Batches) -> Batches:
        packer = SumOfSquaresPacker(capacity)
        for batch in batches:
            sequences, offsets = np.array(
                [
                    packer.place(size)
                    for size in batch["row"].field("length").to_pylist()
                ]
            ).T
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "sequence_id": pool_id << _SEQUENCE_BITS | sequences,
                    "offset": offsets,
                }
            )

    schema = pooled.selectExpr("row", "pool AS sequence_id", "pool AS offset").schema
    sort_keys = [F.floor(F.log2("row.length")).desc(), piece_hash]
    return map_groups(
        pooled, "pool", pack_pool, schema, order=sort_keys, groups=num_pools
    ).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, listing the pieces' ``doc_ids`` and ``lengths`` in order for masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


class SumOfSquaresPacker:
    """Online sum-of-squares bin packer. Ties go to the tightest fit, with a new sequence as the last choice."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self._open: dict[int, list[int]] = defaultdict(list)
        # Change in the objective when a sequence leaves or enters each gap size. New and full sequences are excluded.
        self._leaving = np.full(capacity + 1, _NO_GAP_SENTINEL, np.int32)
        self._entering = np.ones(capacity + 1, np.int32)
        self._leaving[capacity] = self._entering[0] = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a sequence and return the sequence id and the item's offset within it."""
        if not 0 < size <= self.capacity:
            raise ValueError(
                f"a piece of {size} tokens does not suit sequences of {self.capacity}"
            )
        remaining_gap = int((self._leaving[size:] + self._entering[:-size]).argmin())
        gap = remaining_gap + size
        if gap == self.capacity:
            sequence_id, self.sequences = self.sequences, self.sequences + 1
        else:
            sequence_id = self._open[gap].pop()
            self._recount(gap)
        if remaining_gap:
            self._open[remaining_gap].append(sequence_id)
            self._recount(remaining_gap)
        return sequence_id, self.capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._open[gap])
        self._leaving[gap] = 1 - 2 * count if count else _NO_GAP_SENTINEL
        self._entering[gap] = 1 + 2 * count
