"""Skew-aware joins, for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import nested_literal
from tillmark.runtime import checkpoint, is_small_table, get_shuffle_partitions

# The maximum number of keys salted in one join, and the minimum target row count per salt bucket.
_MAX_HOT_KEYS = 1_000
_ROWS_PER_SALT = 256

# Enough hash buckets per shuffle partition to keep a bucket of non-skewed keys well below the hot key threshold.
_BUCKETS_PER_PARTITION = 64

# The maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_WORDS_SETTING = "spark.tillmark.bloomFilterWords"
DEFAULT_BLOOM_WORDS = 1 << 20


def broadcast_if_small(df: DataFrame, rows: int | None) -> DataFrame:
    """Mark ``df`` for broadcast only if its row count is known and under the session's limit."""
    return F.broadcast(df) if is_small_table(df.sparkSession, rows) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    rows: int | None = None,
    row_key: Sequence[str] = (),
    balanced: bool = False,
) -> DataFrame:
    """Join ``lookup_df``, which has a few narrow rows per key, onto the possibly skewed ``df``.

    A small lookup table is broadcast. For a large one, the join keys of ``df`` are counted first. If there are
    no hot keys, this is a plain join; otherwise the hot keys are salted.

    Args:
        how: ``inner`` or one of the left joins.
        rows: an upper bound on the row count of ``lookup_df``. If omitted, it is checkpointed and counted.
        row_key: columns of ``df`` that distinguish rows with the same join key, hashed to assign the salt.
            If omitted, a ``df`` with hot keys is checkpointed so that its rows can be salted by position.
        balanced: assume that ``df`` has no hot keys, skipping the extra pass that counts them.
    """
    spark, keys = df.sparkSession, list(keys)
    if rows is None:
        checkpointed = checkpoint(lookup_df)
        lookup_df = checkpointed.frame
        rows = checkpointed.rows
    if is_small_table(spark, rows):
        return df.join(F.broadcast(lookup_df), keys, how)
    salt_count = (
        None
        if balanced
        else compute_salt_counts(df, _cast_join_keys(df, lookup_df, keys))
    )
    if salt_count is None or row_key:
        return salted_join(
            df, lookup_df, keys, salt_count, F.xxhash64(*row_key or keys), how
        )
    return salted_join(
        checkpoint(df).frame,
        lookup_df,
        keys,
        salt_count,
        F.monotonically_increasing_id(),
        how,
    )


def compute_salt_counts(
    df: DataFrame, keys: Sequence[Column | str], weight: str | None = None
) -> Column | None:
    """Return an expression for the number of salt buckets for each row's key, or ``None`` if no key is hot.

    A bucket holds at most a quarter of an average partition's rows. Only the key columns are read. If the keys
    have already been counted, pass that DataFrame and name its count column as ``weight``.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = df.groupBy(key_hash.alias("key")).agg(
        (F.sum(weight) if weight else F.count("*")).alias("rows")
    )
    target_rows = F.sum("rows") / (4 * get_shuffle_partitions(df.sparkSession))
    bucket_size = key_counts.agg(
        F.greatest(target_rows, F.lit(_ROWS_PER_SALT))
    ).scalar()
    salt_counts = key_counts.select(
        "key", F.ceil(F.col("rows") / bucket_size).alias("salts")
    ).filter("salts > 1")
    hot_keys = dict(
        salt_counts.orderBy(F.desc("salts"), "key").limit(_MAX_HOT_KEYS).collect()
    )
    if not hot_keys:
        return None
    pos = F.array_position(
        nested_literal(list(hot_keys), "array<bigint>"), key_hash
    ).cast("int")
    return F.when(
        key_hash.isin(list(hot_keys)),
        F.get(nested_literal(list(hot_keys.values()), "array<int>"), pos - 1),
    ).otherwise(1)


def is_balanced(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``df`` is guaranteed to have no hot keys. Counts by hash bucket to minimize the shuffle."""
    bucket_count = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return (
        compute_salt_counts(df, [F.pmod(F.xxhash64(*keys), F.lit(bucket_count))])
        is None
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_count: Column | None,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join with each row of ``df`` salted by ``salt_by`` modulo ``salt_count``.

    Only hot key rows of ``lookup_df`` are replicated, once per salt. ``salt_by`` must be deterministic across retries.
    """
    if salt_count is None:
        return df.join(lookup_df, list(keys), how)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    salted_df = df.withColumn("_salt", F.pmod(salt_by, salt_count).cast("int"))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def semi_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_key: Sequence[str] = (),
    *,
    unique: bool = False,
) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``lookup_df``. Duplicates are kept, and null keys never match.

    Set ``unique`` if ``lookup_df`` is already materialized and has unique keys. It is then only counted,
    skipping the deduplication shuffle and checkpoint. The result is the same either way.
    """
    keys_df = lookup_df.select(*keys)
    distinct_keys, row_count = (
        (keys_df, keys_df.count()) if unique else (keys_df.distinct(), None)
    )
    return lookup_join(
        df, distinct_keys, keys, "left_semi", rows=row_count, row_key=row_key
    ).select(df.columns)


def bloom_split(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may occur in ``lookup_df`` and rows whose keys definitely do not.

    Uses a broadcast Bloom filter of bounded size, so neither output is shuffled. Follow it with an exact join
    on the first output. The false positive rate is about 1% at five keys per filter word, and a third at 25;
    false positives add shuffle cost but do not affect the result.
    """
    key_hash = F.xxhash64(*_cast_join_keys(df, lookup_df, keys))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 48, 56)
    )
    word_count = int(
        df.sparkSession.conf.get(BLOOM_WORDS_SETTING, str(DEFAULT_BLOOM_WORDS))
    )
    word_index = F.pmod(key_hash, F.lit(word_count))
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom = lookup_df.groupBy(word_index.alias("_bloom_word")).agg(
        F.bit_or(bitmask).alias("_bloom_bits")
    )
    may_match = (word_index == bloom["_bloom_word"]) & (
        bloom["_bloom_bits"].bitwiseAND(bitmask) == bitmask
    )
    # Null keys share one hash, so a single false positive would send all of them to the same task.
    for key in keys:
        may_match &= F.col(key).isNotNull()
    return df.join(F.broadcast(bloom), may_match, "left_semi"), df.join(
        F.broadcast(bloom), may_match, "left_anti"
    )


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``lookup_df``, plus some false positives, without shuffling ``df``."""
    return bloom_split(df, lookup_df, keys)[0]


def left_join_scores(
    customers: DataFrame, scores: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Left join per-customer ``scores`` onto ``customers``; unmatched customers get nulls."""
    return customers.join(scores, key, "left")


def _cast_join_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys to their common types, so that both sides hash them identically."""
    return [
        F.col(field.name).cast(field.dataType)
        for field in df.select(*keys).union(lookup_df.select(*keys)).schema
    ]
