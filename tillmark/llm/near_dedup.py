"""Near-duplicate detection using MinHash LSH with tensored banding.

Each document gets ``m`` half keys, each derived from a small collection of minhashes, and every pair of half keys is
the bucket key for one LSH table. For example, 24 collections of 3 yield 276 tables of 6 minhashes from only 72
minhashes, where standard banding would need 1,656. The false negative rate is then 1 in 28,000 for a pair with
similarity 0.75, and 1 in a million at 0.8.
See Andoni and Indyk (2006), "Efficient Algorithms for Substring Near Neighbor Problem".

The full set of pairs in a bucket is never materialized. Each document is first verified against a single leader, which
resolves groups of any size in linear time. Documents that still share a bucket with another component are then compared
with it in bounded tiles, using a sketch with no false negatives. Every edge is verified on the full shingle sets.
"""

import hashlib
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.arrays import lengths_to_offsets, to_list_array, splitmix64
from tillmark.llm.components import ConnectedComponents
from tillmark.llm.saving import save, store
from tillmark.llm.selection import select_texts_with_id
from tillmark.llm.shingles import (
    SketchIndex,
    meets_jaccard_threshold,
    compute_minhashes,
    build_parity_sketch,
    compute_shingle_sets,
)
from tillmark.llm.tasks import Batches, split_batches_by_bytes, map_batches, map_groups
from tillmark.operators.joins import (
    bloom_split,
    semi_join,
    lookup_join,
    bloom_prefilter,
    salted_join,
    compute_salt_counts,
)

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity, as a percentage, for two documents to be linked.
        tile_rows: Number of documents on each side of a comparison tile.
        partners: Initial limit on candidates per document per tile. If any are truncated, the search is retried with a
            higher limit on the documents that are still unconnected, so this setting does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    collections: int = 24
    hashes_per_collection: int = 3
    tile_rows: int = 4_096
    partners: int = 32
    seed: int = 0

    def __post_init__(self):
        sizes = (
            self.shingle_words,
            self.collections - 1,
            self.hashes_per_collection,
            self.tile_rows,
            self.partners,
        )
        if min(sizes) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "banding needs positive sizes, two collections or more, and a percent from 1 to 100"
            )


def find_near_duplicate_groups(
    docs: DataFrame, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Group documents into connected components by word shingle similarity, marking the smallest id in each as kept.

    ASCII letters are lowercased. A text shorter than one shingle counts as a single shingle; a text that is null or
    has no words has no shingles and is never linked. Rows with a null id are dropped, and other columns are ignored.
    Rows with the same id are treated as one document, using the text with the highest hash.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and
        ``kept``.
    """
    components_df = _find_components(docs, banding)
    return components_df.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``find_near_duplicate_groups`` component.

    All columns are preserved, and rows with a null id pass through unchanged.
    """
    duplicates = _find_components(docs, banding).filter(
        "doc_id <> component_id OR repeats > 1"
    )
    keep_flags = save(
        duplicates.selectExpr("doc_id", "doc_id = component_id AS kept")
    ).frame
    candidates, passthrough = bloom_split(docs, keep_flags, ["doc_id"])
    flagged = candidates.select("doc_id", F.struct("*").alias("row")).join(
        keep_flags, "doc_id", "left"
    )
    version_window = Window.partitionBy("doc_id").orderBy(
        F.xxhash64(F.coalesce("row.text", F.lit(""))).desc()
    )
    ranked = flagged.withColumn("repeat", F.row_number().over(version_window))
    return passthrough.union(
        ranked.filter("kept IS NULL OR (kept AND repeat = 1)").select("row.*")
    )


def _find_components(docs: DataFrame, banding: LshConfig) -> DataFrame:
    texts = select_texts_with_id(docs).withColumn("version", F.xxhash64("text"))
    schema = (
        "doc_id long, version long, n_shingles long, digest binary, halves array<long>"
    )
    raw_signatures = map_batches(texts, partial(_compute_signatures, banding), schema)
    max_version_row = F.max(
        F.struct("version", "n_shingles", "digest", "halves")
    ).alias("row")
    deduplicated = raw_signatures.groupBy("doc_id").agg(
        max_version_row, F.count("*").alias("repeats")
    )
    signatures = store(deduplicated.select("doc_id", "repeats", "row.*"), "signatures")

    # Deduplicate identical shingle sets so that each is searched only once.
    first_doc = F.min(F.struct("doc_id", "version", "halves")).alias("first")
    distinct_sets = store(
        signatures.frame.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc)
        .select("digest", "first.*"),
        "sets",
    )
    shared_keys = save(_filter_by_shared_half_keys(distinct_sets.frame)).frame
    matched_texts = bloom_prefilter(texts, shared_keys, ["doc_id"]).join(
        shared_keys, ["doc_id", "version"], "left_semi"
    )
    candidates = store(
        matched_texts.dropDuplicates(["doc_id", "version"]).drop("version"),
        "candidates",
    )

    components = ConnectedComponents(docs.sparkSession)
    components.add_links(
        _verify_candidate_pairs(
            save(_pair_with_bucket_leaders(shared_keys)).frame,
            candidates.frame,
            banding,
        )
    )
    members = _assign_lsh_buckets(
        components.label(shared_keys, "doc_id", "component", "version")
    )
    partners = banding.partners
    while (pools := _pool_unresolved_buckets(members)) is not None:
        pairs = save(
            _compare_in_tiles(pools, candidates.frame, banding, partners),
            cut_off=F.max("cut_off"),
        )
        if pairs.rows:
            components.add_links(
                _verify_candidate_pairs(pairs.frame, candidates.frame, banding)
            )
        if not pairs.stats["cut_off"]:
            break
        truncated_docs = pools.join(
            pairs.frame.filter("cut_off"), F.col("doc_id") == F.col("left"), "left_semi"
        )
        retry_pools = semi_join(
            pools, truncated_docs, ["pool"], ["doc_id"]
        ).withColumnRenamed("pool", "bucket")
        members = components.label(retry_pools, "doc_id", "component", "bucket")
        partners = partners * 16
    candidates.discard()

    labels = components.label(
        distinct_sets.frame, "doc_id", "component_id", "digest"
    ).select("digest", "component_id")
    salt_counts = compute_salt_counts(signatures.frame, ["digest"])
    labelled = salted_join(
        signatures.frame.drop("halves"),
        labels,
        ["digest"],
        salt_counts,
        F.xxhash64("doc_id"),
        "left",
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _compute_signatures(banding: LshConfig, batches: Batches) -> Batches:
    """Compute the size, 128-bit digest and half keys of each document's shingle set."""
    for chunk in split_batches_by_bytes(batches, "text", size=_CHUNK_BYTES):
        shingle_sets = compute_shingle_sets(chunk["text"], banding.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        num_hashes = banding.collections * banding.hashes_per_collection
        minhashes = compute_minhashes(
            [shingles for shingles in shingle_sets if len(shingles)],
            num_hashes,
            banding.seed,
        )
        half_keys = splitmix64(np.arange(1, banding.collections + 1, dtype=np.uint64))
        for hash_block in np.split(minhashes, banding.hashes_per_collection, axis=1):
            half_keys = splitmix64(half_keys + hash_block)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "version": chunk["version"],
                "n_shingles": sizes,
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "halves": to_list_array(
                    half_keys.ravel().view(np.int64),
                    lengths_to_offsets(banding.collections * (sizes > 0)),
                ),
            }
        )


def _filter_by_shared_half_keys(signatures: DataFrame) -> DataFrame:
    """Return documents with at least two shared half keys, with those keys and their summed counts as ``centrality``.

    A half key that is unique to one document cannot be part of a shared bucket key. Dropping unique keys up front
    leaves the shared buckets unchanged and avoids generating any bucket keys for most documents.
    """
    half_keys = signatures.select(
        "doc_id", "version", F.explode("halves").alias("half")
    )
    shared_keys = save(
        half_keys.groupBy("half").agg(F.count("*").alias("size")).filter("size > 1")
    ).frame
    by_doc = _salted_join_groups(half_keys, shared_keys, "half").groupBy(
        "doc_id", "version"
    )
    doc_keys = by_doc.agg(
        F.sort_array(F.collect_list("half")).alias("halves"),
        F.sum("size").alias("centrality"),
    )
    return doc_keys.filter(F.size("halves") > 1)


def _assign_lsh_buckets(doc_keys: DataFrame) -> DataFrame:
    """Explode each document into one row per pair of half keys, hashing the pair to get its LSH ``bucket``."""
    first_keys = doc_keys.select("*", F.posexplode("halves").alias("place", "first"))
    key_pairs = first_keys.withColumn(
        "second", F.explode(F.slice("halves", F.col("place") + 2, F.size("halves")))
    )
    return key_pairs.withColumn("bucket", F.xxhash64("first", "second")).drop(
        "halves", "place", "first", "second"
    )


def _salted_join_groups(df: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    """Inner join ``df`` to ``groups`` on ``join_key``, salting each group according to its precomputed ``size``."""
    salt_counts = compute_salt_counts(groups, [join_key], "size")
    return salted_join(
        bloom_prefilter(df, groups, [join_key]),
        groups,
        [join_key],
        salt_counts,
        F.xxhash64("doc_id"),
    )


def _pair_with_bucket_leaders(doc_keys: DataFrame) -> DataFrame:
    """Pair each document with its most frequent bucket leader across the LSH tables.

    A bucket's leader is the member with the most common half keys, which tends to be central to its group.
    """
    members = _assign_lsh_buckets(doc_keys)
    # Break ties with a fraction derived from the id so that this remains a hash aggregation.
    score = F.col("centrality") + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (
        1 << 30
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.max_by("doc_id", score).alias("leader")
    )
    with_leader = _salted_join_groups(
        members, save(buckets.filter("size > 1")).frame, "bucket"
    ).filter("doc_id <> leader")
    collision_counts = with_leader.groupBy(
        F.col("doc_id").alias("left"), "leader"
    ).count()
    return collision_counts.groupBy("left").agg(
        F.max(F.struct("count", "leader"))["leader"].alias("right")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, banding: LshConfig
) -> DataFrame:
    """Return the (``left``, ``right``) pairs whose full shingle sets meet the Jaccard threshold.

    A single ``right`` id can appear in any number of pairs, so that join is salted to handle skew.
    """

    def select_side_texts(side: str) -> DataFrame:
        return bloom_prefilter(texts.toDF(side, f"{side}_text"), pairs, [side])

    def filter_similar_pairs(batches: Batches) -> Batches:
        for chunk in split_batches_by_bytes(
            batches, "left_text", "right_text", size=_CHUNK_BYTES
        ):
            shingle_sets = (
                compute_shingle_sets(chunk[name], banding.shingle_words)
                for name in ("left_text", "right_text")
            )
            is_similar = [
                meets_jaccard_threshold(left, right, banding.percent)
                for left, right in zip(*shingle_sets, strict=True)
            ]
            yield chunk.select(["left", "right"]).filter(is_similar)

    with_left_text = pairs.select("left", "right").join(
        select_side_texts("left"), "left"
    )
    with_both_texts = salted_join(
        with_left_text,
        select_side_texts("right"),
        ["right"],
        compute_salt_counts(pairs, ["right"]),
        F.xxhash64("left"),
    )
    return map_batches(with_both_texts, filter_similar_pairs, "left long, right long")


def _pool_unresolved_buckets(members: DataFrame) -> DataFrame | None:
    """Pool the buckets that still span multiple components, or return ``None`` if there are none.

    Buckets are pooled by their largest component so that it is shuffled once rather than once per LSH table. Members
    of that component need not be compared with each other; all other documents in a pool are later flagged ``stray``.
    """
    counts_by_bucket = members.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = counts_by_bucket.agg(
        F.sum("count").alias("size"),
        F.max(F.struct("count", "component")).alias("largest"),
    )
    unresolved = save(
        buckets.filter("size > largest.count").selectExpr(
            "bucket", "size", "largest.component AS pool"
        )
    )
    if not unresolved.rows:
        return None
    return save(
        _salted_join_groups(members, unresolved.frame, "bucket")
        .select("pool", "doc_id", "component")
        .distinct()
    ).frame


def _compare_in_tiles(
    pools: DataFrame, texts: DataFrame, banding: LshConfig, partners: int
) -> DataFrame:
    """Return the cross-component candidate pairs in each pool that pass the sketch filter.

    The ``left`` document of a pair is always outside its pool's main component.
    """

    def compute_sketches(batches: Batches) -> Batches:
        for chunk in split_batches_by_bytes(batches, "text", size=_CHUNK_BYTES):
            shingle_sets = compute_shingle_sets(chunk["text"], banding.shingle_words)
            sizes = [len(shingles) for shingles in shingle_sets]
            sketches = [build_parity_sketch(shingles) for shingles in shingle_sets]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "size": sizes, "sketch": sketches}
            )

    outside_main = F.col("component") != F.col("pool")
    height = F.ceil(F.count_if(outside_main) / banding.tile_rows)
    width = F.ceil(F.count("*") / banding.tile_rows)
    grids = save(
        pools.groupBy("pool").agg(height.alias("height"), width.alias("width"))
    )
    sketches = map_batches(
        bloom_prefilter(texts, pools, ["doc_id"]),
        compute_sketches,
        "doc_id long, size long, sketch binary",
    )
    with_sketches = lookup_join(
        pools, grids.frame, ["pool"], rows=grids.rows, row_key=["doc_id"]
    ).join(sketches, "doc_id")

    # Replicate documents outside the main component along their grid row as queries, and all documents down their
    # grid column to be indexed.
    row = F.pmod(F.xxhash64("doc_id"), F.col("height"))
    column = F.pmod(F.xxhash64("doc_id"), F.col("width"))
    row_cells = F.sequence(row * F.col("width"), (row + 1) * F.col("width") - 1)
    column_cells = F.sequence(
        column, F.col("height") * F.col("width") - 1, F.col("width")
    )
    cells = with_sketches.withColumn(
        "cell",
        F.explode(
            F.when(outside_main, F.array_union(row_cells, column_cells)).otherwise(
                column_cells
            )
        ),
    )
    tiles = cells.select(
        F.xxhash64("pool", "cell").alias("tile"),
        outside_main.alias("stray"),
        (outside_main & (F.expr("cell div width") == row)).alias("asks"),
        (F.col("cell") % F.col("width") == column).alias("answers"),
        *("doc_id", "component", "size", "sketch"),
    )
    compare = partial(_compare_tile, banding.percent, partners)
    pairs = map_groups(
        tiles,
        "tile",
        compare,
        "left long, right long, cut_off boolean",
        order=["size", "doc_id"],
    )
    return pairs.groupBy("left", "right").agg(F.max("cut_off").alias("cut_off"))


def _compare_tile(percent: int, partners: int, _: int, batches: Batches) -> Batches:
    tile = pa.concat_batches(list(batches))
    query_docs = tile.filter(tile["asks"])
    indexed_docs = tile.filter(tile["answers"])
    doc_ids, components, sizes = (
        indexed_docs[name].to_numpy() for name in ("doc_id", "component", "size")
    )
    in_main = ~indexed_docs["stray"].to_numpy(zero_copy_only=False)
    sketch_index = SketchIndex(indexed_docs["sketch"].to_pylist(), sizes)

    def generate_pairs():
        for query in query_docs.select(
            ["doc_id", "component", "size", "sketch"]
        ).to_pylist():
            hits = sketch_index.not_ruled_out(query["sketch"], query["size"], percent)
            hits = hits[
                (components[hits] != query["component"])
                & (in_main[hits] | (doc_ids[hits] < query["doc_id"]))
            ]
            for candidate_id in doc_ids[hits[:partners]].tolist():
                yield {
                    "left": query["doc_id"],
                    "right": candidate_id,
                    "cut_off": len(hits) > partners,
                }

    for pair_batch in batched(generate_pairs(), 10_000):
        yield pa.RecordBatch.from_pylist(list(pair_batch))
