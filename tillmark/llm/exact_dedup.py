"""Exact deduplication using an exchange of Golomb-coded fingerprints.

Each partition truncates its text digests to short fingerprints, sorts them and range-partitions them across owners,
at a few bytes per fingerprint. Owners respond with one bit per fingerprint, set if another sender also sent it. Only
documents with a repeated fingerprint are duplicate candidates, and only their texts are shuffled and compared bytewise.
See Sanders, Schlag and Müller (2013), "Communication Efficient Algorithms for Fundamental Big Data Problems".
"""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.arrays import to_binary_array, lengths_to_offsets, to_list_array
from tillmark.llm.golomb import decode_sorted, encode_sorted
from tillmark.llm.saving import save
from tillmark.llm.selection import select_texts_with_id
from tillmark.llm.tasks import (
    Batches,
    split_batches_by_bytes,
    map_batches,
    map_groups,
    make_batched_text_udf,
)
from tillmark.llm.words import fold_case
from tillmark.operators.joins import (
    bloom_split,
    lookup_join,
    bloom_prefilter,
    compute_salt_counts,
)

_DIGEST_BYTES = 32
_ROWS_PER_SENDER = 1 << 17
_ROWS_PER_OWNER = 1 << 21


def find_exact_duplicate_groups(
    docs_df: DataFrame, *, precision_bits: int = 10
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing, keeping the largest id in each group.

    Null texts are treated as empty. Rows with a null id are excluded, and other columns are ignored. Each remaining
    row is a separate document, even if its id is duplicated; exactly one row per group is kept.

    Args:
        precision_bits: about one unique text in ``2 ** precision_bits`` is a false positive. Does not affect results.

    Returns:
        Per row, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (digest of the lowercased text).
    """
    texts_df = select_texts_with_id(docs_df)
    flagged_df = save(flag_duplicate_candidates(texts_df, precision_bits)).frame
    unique_df = flagged_df.filter("NOT suspect").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest"
    )
    groups_df = unique_df.unionByName(
        _group_candidates_by_bytes(texts_df, flagged_df.filter("suspect"))
    )
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        _as_hex(F.col("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs_df: DataFrame, *, precision_bits: int = 10) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicate_groups``, plus those with a null id, preserving all columns."""
    duplicates_df = find_exact_duplicate_groups(
        docs_df, precision_bits=precision_bits
    ).filter("group_size > 1")
    keep_flags_df = save(
        duplicates_df.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"))
    ).frame
    candidates_df, unmatched_df = bloom_split(docs_df, keep_flags_df, ["doc_id"])
    digest = make_batched_text_udf(
        docs_df.sparkSession, lambda arr: _sha256_digests(fold_case(arr)), "binary"
    )("text")
    keyed_df = candidates_df.select(
        "doc_id", _as_hex(digest).alias("text_sha256"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text_sha256").orderBy(F.xxhash64("row.text"))
    )
    flagged_df = keyed_df.join(
        keep_flags_df, ["doc_id", "text_sha256"], "left"
    ).withColumn("repeat", row_number)
    return unmatched_df.union(
        flagged_df.filter("kept IS NULL OR (kept AND repeat = 1)").select("row.*")
    )


def flag_duplicate_candidates(texts_df: DataFrame, precision_bits: int) -> DataFrame:
    """Run the exchange and return ``doc_id``, ``digest`` and ``suspect`` (another row has the same fingerprint)."""
    blocks_df = map_batches(
        texts_df, _digest_blocks, "doc_ids array<long>, digests binary"
    )
    senders = save(
        blocks_df.withColumn("sender", F.monotonically_increasing_id()),
        documents=F.sum(F.size("doc_ids")),
    )
    num_docs = senders.stats["documents"] or 1
    owners = max(
        texts_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_docs / _ROWS_PER_OWNER),
    )
    exchange = _FingerprintExchange(
        owners, span=-(-min(num_docs << precision_bits, 1 << 62) // owners)
    )

    request_df = map_batches(
        senders.frame.drop("doc_ids"),
        exchange.send,
        "owner long, sender long, code binary",
    )
    reply_df = map_groups(
        request_df,
        "owner",
        exchange.answer,
        "sender long, owner long, bitmap binary",
        groups=owners,
    )
    bitmaps_df = reply_df.groupBy("sender").agg(
        F.sort_array(F.collect_list(F.struct("owner", "bitmap")))["bitmap"].alias(
            "bitmaps"
        )
    )
    joined_df = senders.frame.join(bitmaps_df, "sender")
    return map_batches(
        joined_df, exchange.receive, "doc_id long, digest binary, suspect boolean"
    )


@dataclass(frozen=True)
class _FingerprintExchange:
    """The three-phase exchange protocol. Owner ``i`` handles the fingerprints in ``[i * span, (i + 1) * span)``."""

    owners: int
    span: int

    def send(self, blocks: Batches) -> Batches:
        for batch in blocks:
            for sender, digests in zip(
                batch["sender"].to_pylist(), batch["digests"], strict=True
            ):
                distinct = np.unique(self._fingerprints(digests))
                owners, partitions = self._by_owner(distinct)
                encoded = [
                    encode_sorted(partition % self.span) for partition in partitions
                ]
                yield pa.record_batch(
                    {"owner": owners, "sender": [sender] * len(owners), "code": encoded}
                )

    def answer(self, owner: int, batches: Batches) -> Batches:
        requests = pa.concat_batches(list(batches))
        decoded = [decode_sorted(encoded) for encoded in requests["code"].to_pylist()]
        _, indices, sender_counts = np.unique(
            np.concatenate(decoded), return_inverse=True, return_counts=True
        )
        is_duplicate = (sender_counts > 1)[indices]
        spans = pairwise(lengths_to_offsets([len(values) for values in decoded]))
        bitmaps = [
            np.packbits(is_duplicate[start:end]).tobytes() for start, end in spans
        ]
        yield pa.record_batch(
            {
                "sender": requests["sender"],
                "owner": [owner] * len(requests),
                "bitmap": bitmaps,
            }
        )

    def receive(self, blocks: Batches) -> Batches:
        for batch in blocks:
            for doc_ids, digests, bitmaps in zip(
                batch["doc_ids"], batch["digests"], batch["bitmaps"], strict=True
            ):
                fingerprints = self._fingerprints(digests)
                distinct, indices, local_counts = np.unique(
                    fingerprints, return_inverse=True, return_counts=True
                )
                replies = zip(bitmaps.as_py(), self._by_owner(distinct)[1], strict=True)
                remote_hits = [
                    np.unpackbits(np.frombuffer(bits, np.uint8), count=len(sent))
                    for bits, sent in replies
                ]
                is_candidate = (local_counts + np.concatenate(remote_hits) > 1)[indices]
                doc_digests = to_binary_array(
                    np.frombuffer(digests.as_py(), np.uint8),
                    np.arange(len(doc_ids) + 1) * _DIGEST_BYTES,
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "digest": doc_digests,
                        "suspect": is_candidate,
                    }
                )

    def _fingerprints(self, digests: pa.BinaryScalar) -> np.ndarray:
        prefixes = np.frombuffer(digests.as_py(), "<u8")[:: _DIGEST_BYTES // 8]
        return (prefixes % (self.owners * self.span)).astype(np.int64)

    def _by_owner(
        self, sorted_fingerprints: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        owners, starts = np.unique(sorted_fingerprints // self.span, return_index=True)
        return owners, np.split(sorted_fingerprints, starts[1:])


def _digest_blocks(batches: Batches) -> Batches:
    """Pack a partition's document ids and digests into blocks of bounded size, yielding one row per sender."""
    doc_ids, digests = [], []

    def build_block() -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_ids": to_list_array(np.array(doc_ids), [0, len(doc_ids)]),
                "digests": [b"".join(digests)],
            }
        )

    for chunk in _lowercase_and_hash(batches):
        doc_ids += chunk["doc_id"].to_pylist()
        digests += chunk["digest"].to_pylist()
        if len(doc_ids) >= _ROWS_PER_SENDER:
            yield build_block()
            doc_ids, digests = [], []
    if doc_ids:
        yield build_block()


def _group_candidates_by_bytes(texts_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Group the candidates in ``keys_df`` by text. Hot keys are salted, then merged via each subgroup's leader row."""
    prefiltered_df = bloom_prefilter(texts_df, keys_df, ["doc_id"])
    hashed_df = map_batches(
        prefiltered_df, _lowercase_and_hash, "doc_id long, digest binary, folded binary"
    )
    df = hashed_df.join(keys_df, ["doc_id", "digest"], "left_semi")
    salts = compute_salt_counts(keys_df, ["digest"])
    salted_df = df.withColumn("salts", F.lit(1) if salts is None else salts)

    salt = F.pmod(F.xxhash64("doc_id"), F.col("salts"))
    window = Window.partitionBy("digest", "folded", salt).orderBy(F.desc("doc_id"))
    is_leader = F.row_number().over(window) == 1
    members_df = salted_df.select(
        "doc_id",
        "digest",
        is_leader.alias("leads"),
        F.first("doc_id").over(window).alias("leader"),
        F.count("*")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("part_size"),
        F.when(is_leader & (F.col("salts") > 1), F.col("folded")).alias("folded"),
    )
    saved = save(members_df, split_parts=F.count("folded"))

    by_text = Window.partitionBy("folded")
    merged_groups_df = saved.frame.filter(F.col("folded").isNotNull()).select(
        "leader",
        "digest",
        F.max("leader").over(by_text).alias("last"),
        F.sum("part_size").over(by_text).alias("size"),
    )
    resolved_df = lookup_join(
        saved.frame,
        merged_groups_df,
        ["leader", "digest"],
        "left",
        rows=saved.stats["split_parts"],
        row_key=["doc_id"],
    )
    keep_id = F.coalesce("last", "leader")
    return resolved_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", "part_size").alias("group_size"),
        (F.col("leads") & (F.col("doc_id") == keep_id)).alias("kept"),
        "digest",
    )


def _lowercase_and_hash(batches: Batches) -> Batches:
    for chunk in split_batches_by_bytes(batches, "text"):
        lowercased = fold_case(chunk["text"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "digest": _sha256_digests(lowercased),
                "folded": lowercased.cast(pa.binary()),
            }
        )


def _sha256_digests(texts: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(text).digest() for text in texts.cast(pa.binary()).to_pylist()],
        pa.binary(),
    )


def _as_hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))
