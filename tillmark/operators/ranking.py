"""Exact ranks and order statistics, without sorting a table or a large group in a single task.

A window function shuffles a whole group to one task. These operators range-partition large inputs
instead, sort each partition independently, and derive offsets from the cumulative partition sizes.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.columns import none_missing, nested_literal
from tillmark.operators.joins import broadcast_if_small, lookup_join
from tillmark.runtime import checkpoint, is_small_table, get_small_table_threshold

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID above them.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``output_col``. ``order_by`` should have no ties."""
    sorted_df = df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    partition_id = F.shiftright("_id", _POSITION_BITS)
    checkpointed = checkpoint(sorted_df, last_block=F.max(partition_id))
    max_partition_id = checkpointed.stats["last_block"] or 0
    partition_sizes = (
        dict(checkpointed.frame.groupBy(partition_id).count().collect())
        if max_partition_id
        else {}
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max_partition_id)), initial=start
        )
    )
    row_index = F.col("_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    offset = nested_literal(offsets, "array<bigint>")[partition_id.cast("int")]
    return checkpointed.frame.withColumn(output_col, offset + row_index).drop("_id")


def rank_first(
    df: DataFrame, column: str, tie_break: str, output_col: str
) -> DataFrame:
    """Add ranks 1..n by ascending ``column``, then ``tie_break``. Missing values get a null rank."""
    has_value = none_missing(df, [column])
    ranked = number_rows(df, [F.asc_nulls_last(column), tie_break], output_col)
    return ranked.withColumn(output_col, F.when(has_value, F.col(output_col)))


def top_k(
    df: DataFrame, k: int, value: Column | str, tie_break: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` rows with the highest value per ``by`` group, with a 1-based rank in ``place``.

    Nulls sort last. Each task keeps only its local top ``k`` rows per group before the shuffle.
    """
    order_by = [F.desc_nulls_last(value), F.asc_nulls_last(tie_break)]
    if by:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        other_cols = [name for name in df.columns if name not in by]
        return df.select(*by, rank.alias("place"), *other_cols).filter(
            F.col("place") <= k
        )
    top_rows = df.orderBy(*order_by).limit(k)
    entries = top_rows.select(
        F.struct(F.monotonically_increasing_id(), F.struct("*").alias("row")).alias(
            "entry"
        )
    )
    collected = entries.agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    return collected.select(F.posexplode("entries.row")).selectExpr(
        "pos + 1 AS place", "col.*"
    )


def compute_order_statistics(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    positions: Sequence[str],
    *,
    weight: str | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Return exact order statistics per group: its ``total`` and the array ``picked``, one struct per position.

    Args:
        positions: 0-based SQL expressions over ``total``, such as ``(total - 1) div 2``.
        weight: a frequency weight column, giving the number of rows each row represents.
        rows: an upper bound on the row count of any group. Unless it is small, the input is pre-aggregated
            to a count per distinct value.
    """
    if is_small_table(df.sparkSession, rows) and not weight:
        runs = _index_runs_by_group(
            df.select(*by, *order_by, F.expr("1L AS length")), by, order_by
        )
    else:
        runs = compute_sorted_runs(df, by, order_by, weight=weight, positions=positions)
    positions_expr = f"posexplode(array({', '.join(positions)})) AS (slot, position)"
    matches = runs.selectExpr("*", positions_expr).filter(
        "start <= position AND position < start + length"
    )
    statistics = F.sort_array(
        F.collect_list(F.struct("slot", F.struct(*order_by).alias("values")))
    )
    return matches.groupBy(*by).agg(
        F.max("total").alias("total"), statistics["values"].alias("picked")
    )


def compute_sorted_runs(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    *,
    weight: str | None = None,
    positions: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Sort each ``by`` group, of any size, by ascending ``order_by`` and run-length encode it.

    In addition to ``by`` and ``order_by``, each run has its ``length``, its 0-based ``start`` in the group, the
    group's ``total`` length, and ``previous``, a struct of the preceding run's ``order_by`` columns. If
    ``positions`` is given, as in ``compute_order_statistics``, runs that cover none of them may be pruned.

    ``rows`` is an upper bound on the row count of any group. If it is small, a single sort finds the runs: nothing
    is checkpointed, and ``df`` is not shuffled if it is already partitioned by group.
    """
    spark = df.sparkSession
    length = F.sum(weight) if weight else F.count("*")
    if is_small_table(spark, rows) and not weight:
        return _build_runs_from_rows(df, by, order_by)
    runs = checkpoint(df.groupBy(*by, *order_by).agg(length.alias("length")))
    if is_small_table(spark, runs.rows):
        return _index_runs_by_group(runs.frame, by, order_by)
    # Range-partition only the groups that are too large for one task. Joining on a hash also matches null keys.
    hashed = runs.frame.withColumn("_group", F.xxhash64(F.lit(0), *by))
    hot_keys = checkpoint(
        hashed.groupBy("_group")
        .count()
        .filter(F.col("count") > get_small_table_threshold(spark)),
        runs=F.sum("count"),
    )
    if not hot_keys.rows:
        return _index_runs_by_group(runs.frame, by, order_by)
    if hot_keys.stats["runs"] == runs.rows:
        return _index_runs_by_block(runs.frame, by, order_by, positions)
    regular, skewed = (
        lookup_join(
            hashed,
            hot_keys.frame,
            ["_group"],
            how,
            rows=hot_keys.rows,
            row_key=order_by,
        ).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return _index_runs_by_group(regular, by, order_by).unionByName(
        _index_runs_by_block(skewed, by, order_by, positions)
    )


def get_max_group_size(df: DataFrame, by: Sequence[str]) -> int:
    """Return the row count of the largest ``by`` group."""
    group_sizes = df.groupBy(*by).agg(F.expr("count(1) AS _size"))
    return group_sizes.agg(F.max("_size")).first()[0] or 0


def _index_runs_by_group(
    runs: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return runs.withColumns(
        {
            "start": F.sum("length").over(running_window) - F.col("length"),
            "total": F.sum("length").over(full_window),
            "previous": F.lag(F.struct(*order_by)).over(window),
        }
    )


def _build_runs_from_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Sort the rows without pre-aggregating and keep the first row of each run of equal values."""
    indexed = _index_runs_by_group(
        df.select(*by, *order_by, F.expr("1L AS length")), by, order_by
    )
    range_window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    runs = indexed.withColumn(
        "length", F.count("*").over(range_window) - F.col("start")
    )
    return runs.filter(~F.col("previous").eqNullSafe(F.struct(*order_by)))


def _index_runs_by_block(
    runs: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    positions: Sequence[str],
) -> DataFrame:
    # Range partitioning samples its boundaries, so checkpoint the blocks before computing their sizes.
    partitioned = checkpoint(
        runs.repartitionByRange(*by, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    ).frame
    sizes = partitioned.groupBy(*by, "_block").agg(
        F.sum("length").alias("length"), F.max(F.struct(*order_by)).alias("last")
    )
    previous_block_max = F.lag("last").over(Window.partitionBy(*by).orderBy("_block"))
    blocks = _index_runs_by_group(sizes, by, ["_block"]).withColumn(
        "previous", previous_block_max
    )
    if positions:
        blocks = blocks.filter(
            f"exists(array({', '.join(positions)}), p -> start <= p AND p < start + length)"
        )
    # A struct join key preserves groups whose key is null.
    join_key = F.struct(*by, "_block").alias("_cell")
    offsets = checkpoint(
        blocks.select(join_key, F.struct("start", "total", "previous").alias("_outer"))
    )
    joined = partitioned.select("*", join_key).join(
        broadcast_if_small(offsets.frame, offsets.rows), "_cell"
    )
    return _index_runs_by_group(joined, [*by, "_block"], order_by).select(
        *by,
        *order_by,
        "length",
        F.expr("_outer.start + start AS start"),
        "_outer.total",
        F.expr("coalesce(previous, _outer.previous) AS previous"),
    )
