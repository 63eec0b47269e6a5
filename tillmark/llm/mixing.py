"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, with one pass per allowed repeat. A document's virtual finish
time is its source's cumulative word count up to and including it, divided by the source's weight. Sorting all documents
by finish time interleaves the sources in proportion to their weights, so the mix is the prefix of that order that fits
the budget. Once a source is exhausted, its unused share is redistributed among the others by weight.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import as_number
from tillmark.llm.saving import save
from tillmark.llm.totals import with_prefix_sums
from tillmark.llm.words import WORD_PATTERN
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import number_rows


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, null last."""
    numbered = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place", start=0
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return numbered.select(
        "source", weights[(F.col("place") % len(cycle)).cast("int")].alias("weight")
    )


def build_fair_schedule(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0
) -> DataFrame:
    """Schedule every repeat of every document by weighted fair queueing, and flag those selected for the mix.

    Size is measured in words; null and empty texts have size 0. A null source or id is treated as a regular value. Rows
    with the same id and source form one document with their summed size. A source without a positive weight is never
    selected. Finish time ties are broken by source, repeat and id, so the result depends only on the rows and ``seed``.

    Args:
        weights: a DataFrame with ``source`` and ``weight`` columns.
        budget: the maximum number of words to select, as a multiple of the corpus size.

    Returns:
        ``doc_id``, ``source``, ``repeat`` (zero-based), ``size``, ``source_size``, ``target`` (the source's fair share
        in words), ``finish_time``, ``start`` (the number of words scheduled before this row) and ``in_mix``.
    """
    if max_repeats < 1 or budget < 0:
        raise ValueError(
            "max_repeats must be at least 1, and budget must not be negative"
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    doc_sizes = save(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size")),
        total=F.sum("size"),
    )
    max_words = budget * (doc_sizes.stats["total"] or 0)

    repeats = doc_sizes.frame.withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    )
    sort_keys = [
        "source",
        "repeat",
        F.xxhash64(F.lit(seed), "repeat", "doc_id"),
        "doc_id",
    ]
    # Wrap the source in a struct to make the join key null-safe.
    queued = with_prefix_sums(repeats, sort_keys, ahead="size").withColumn(
        "queue", F.struct("source")
    )
    queue_stats = save(
        _with_targets(_summarize_queues(queued, weights), max_words, max_repeats)
    )

    finish_time = F.try_divide(
        F.col("ahead") + F.col("size") - F.col("first"), "weight"
    )
    finish_times = lookup_join(
        queued, queue_stats.frame, ["queue"], rows=queue_stats.rows, row_key=["doc_id"]
    ).select(
        "doc_id",
        "source",
        "repeat",
        "size",
        "source_size",
        "target",
        finish_time.alias("finish_time"),
    )
    schedule = with_prefix_sums(
        finish_times,
        [F.asc_nulls_last("finish_time"), "source", "repeat", "doc_id"],
        start="size",
    )
    return schedule.withColumn(
        "in_mix",
        F.col("finish_time").isNotNull()
        & (F.col("start") + F.col("size") <= max_words),
    )


def count_selected_words(schedule: DataFrame) -> DataFrame:
    """Count the words selected from each document, including repeats.

    Returns:
        ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (the selected word count) and ``source``.
    """
    selected_words = F.sum(F.when(F.col("in_mix"), F.col("size")).otherwise(0)).alias(
        "taken"
    )
    doc_cols = ["doc_id", "size", "source_size", "target"]
    return (
        schedule.groupBy(*doc_cols, "source")
        .agg(selected_words)
        .select(*doc_cols, "taken", "source")
    )


def select_mixed_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with all their columns, once per selected repeat, in no particular order."""
    selected = schedule.filter("in_mix").select(
        F.struct("doc_id", "source").alias("_taken")
    )
    return docs.join(
        selected, F.struct(docs["doc_id"], docs["source"]) == selected["_taken"]
    ).drop(selected["_taken"])


def _summarize_queues(queued: DataFrame, weights: DataFrame) -> DataFrame:
    first_pass_size = F.when(F.col("repeat") == 0, F.col("size"))
    queue_stats = queued.groupBy("queue").agg(
        F.min("ahead").alias("first"), F.sum(first_pass_size).alias("source_size")
    )
    queue_weights = weights.groupBy(F.struct("source").alias("queue")).agg(
        F.max(as_number("weight")).alias("weight")
    )
    return queue_stats.join(queue_weights, "queue", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )


def _with_targets(
    queue_stats: DataFrame, max_words: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` by water-filling: each source's weight times a common level, capped at its supply.

    Sources are exhausted in order of supply per unit weight. Each source gives a candidate level, assuming that exactly
    the sources before it are exhausted. No candidate exceeds the true level and one equals it, so the maximum is exact.
    """
    with_supply = save(
        queue_stats.withColumn("supply", F.col("source_size") * max_repeats)
    ).frame
    exhaustion_order = [F.col("supply") / F.col("weight"), F.col("queue")]
    active_queues = save(with_supply.filter("weight > 0"), supply=F.sum("supply"))
    suffix_sums = with_prefix_sums(
        active_queues.frame,
        [key.desc() for key in exhaustion_order],
        later_supply="supply",
        later_weight="weight",
    )
    exhausted_supply = (
        (active_queues.stats["supply"] or 0) - F.col("supply") - F.col("later_supply")
    )
    level = (
        suffix_sums.agg(
            F.max(
                (max_words - exhausted_supply)
                / (F.col("weight") + F.col("later_weight"))
            )
        ).first()[0]
        or 0.0
    )
    return with_supply.withColumn(
        "target", F.least(F.col("supply").cast("double"), F.col("weight") * level)
    )
