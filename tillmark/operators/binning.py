"""Quantile binning for quintile scores and quartile tiers.

Given n values ranked from 1 and k bins, a rank falls in bin ``max(1, ceil(k * (rank - 1) / (n - 1)))``. This
differs from ``ntile``: seven values map to bins 1, 1, 2, 3, 4, 5, 5. Equivalently, edge j is the value at the
0-based sorted position ``floor(j * (n - 1) / k)``, and a value's bin is 1 plus the number of edges below it.
Only the k - 1 edges need to be computed; the rows themselves are then binned without a shuffle.

Computing the edges avoids a full sort of large tables. Each edge is bracketed using a sample; rows between brackets
are only counted, and just the few percent inside them are sorted. If an edge falls outside its bracket, the search
is retried with wider brackets.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillmark.functions.columns import as_number, quoted
from tillmark.functions.labels import TIERS, tier_label
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import get_max_group_size, compute_order_statistics
from tillmark.operators.sketches import build_quantile_sketch
from tillmark.quality import report_quality_issue
from tillmark.runtime import checkpoint, is_small_table, get_small_table_threshold

# Initial bracket half-width, in multiples of sqrt(sample size). This is at least four standard errors.
_MARGIN = 2.0


@dataclass(frozen=True)
class Measure:
    """A numeric column or expression to bin.

    Attributes:
        tie_break: a unique column that orders equal values. Without one, equal values share a bin.
    """

    value: Column | str
    tie_break: str | None = None


class Edge(NamedTuple):
    """The inclusive upper bound of a bin: a value and, when ties are split, a tie-break value."""

    value: Any
    tie: Any = None


Measures = Mapping[str, Measure]
Edges = dict[str, list[Edge]]


def assign_quantile_bins(
    frame: DataFrame,
    measures: Measures,
    num_bins: int,
    *,
    by: Sequence[str] = (),
    rows: int | None = None,
    approximate: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add a column of 1-based bin numbers for each measure. Missing values get a null bin.

    Args:
        by: grouping columns. Each group is binned against its own edges.
        rows: an upper bound on the row count of ``frame``, or of each group, for callers that have already
            materialized it. If omitted, the frame is checkpointed here because it is read more than once.
        approximate: estimate the edges from a quantile sketch to avoid a sort. Not supported with ``by``.
        strict: raise instead of warning when ties produce duplicate exact edges.
    """
    if num_bins < 2:
        raise ValueError("there must be at least two bins")
    if approximate and by:
        raise ValueError("approximate edges are not available per group")
    if rows is None:
        checkpointed = checkpoint(frame)
        frame = checkpointed.frame
        rows = checkpointed.rows
    if by:
        return _bin_groups(frame, measures, num_bins, by, rows, strict)
    if approximate:
        return apply_edges(
            frame, measures, compute_approx_edges(frame, measures, num_bins)
        )
    return apply_edges(
        frame,
        measures,
        compute_exact_edges(frame, measures, num_bins, rows=rows, strict=strict),
    )


def assign_value_tiers(
    frame: DataFrame,
    value: Column | str,
    *,
    name: str = "segment",
    tiers: Sequence[str] = TIERS,
    rows: int | None = None,
    approximate: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add the quantile tier of ``value`` as column ``name``. ``tiers`` lists the labels from lowest to highest."""
    binned = assign_quantile_bins(
        frame,
        {name: Measure(value)},
        len(tiers),
        rows=rows,
        approximate=approximate,
        strict=strict,
    )
    return binned.withColumn(name, tier_label(F.col(name), tiers))


def apply_edges(frame: DataFrame, measures: Measures, edges: Edges) -> DataFrame:
    """Bin each measure using the given edges. A measure without edges gets null bins."""
    return frame.withColumns(
        {name: _bin_number(m, edges.get(name, [])) for name, m in measures.items()}
    )


def compute_exact_edges(
    frame: DataFrame,
    measures: Measures,
    num_bins: int,
    *,
    rows: int | None = None,
    strict: bool = False,
) -> Edges:
    """Compute the ``num_bins - 1`` exact edges for each measure that has non-null values."""
    for candidates in _iter_edge_candidates(
        frame, measures, num_bins, (), frame.count() if rows is None else rows
    ):
        edge_rows = candidates.collect()
        if not any(row.missed for row in edge_rows):
            break
    if tied_measures := sorted(row.measure for row in edge_rows if row.repeated):
        report_quality_issue(
            f"tied values give repeated bin edges for {', '.join(tied_measures)}",
            strict=strict,
        )
    return {
        row.measure: [Edge(edge.value, edge.tie) for edge in row.edges]
        for row in edge_rows
    }


def compute_approx_edges(frame: DataFrame, measures: Measures, num_bins: int) -> Edges:
    """Estimate edges from mergeable quantile sketches, within 0.2% rank error. Tie-break columns must be integers."""
    position_exprs = [f"{j} * (total - 1) div {num_bins}" for j in range(1, num_bins)]
    edges = {}
    for name, total, quantiles in _approx_order_statistics(
        _unpivot_measures(frame, measures, ()), "measure", position_exprs
    ):
        edges[name] = [Edge(quantile.value) for quantile in quantiles]
        if measures[name].tie_break:
            positions = [j * (total - 1) // num_bins for j in range(1, num_bins)]
            edges[name] = _split_ties(frame, measures[name], edges[name], positions)
    return edges


def _bin_number(measure: Measure, edges: Sequence[Edge]) -> Column:
    if not edges:
        return F.lit(None).cast("int")
    value = as_number(measure.value)
    bin_expr = F.when(value.isNull(), None)
    for bin_no, edge in enumerate(edges, start=1):
        if measure.tie_break:
            in_bin = (value < edge.value) | (
                (value == edge.value) & (F.col(measure.tie_break) <= edge.tie)
            )
        else:
            in_bin = value <= edge.value
        bin_expr = bin_expr.when(in_bin, bin_no)
    return bin_expr.otherwise(len(edges) + 1)


def _get_tie_break_column(measures: Measures) -> str | None:
    names = {measure.tie_break for measure in measures.values()} - {None}
    if len(names) > 1:
        raise ValueError(
            "measures that are binned together must share their tie-break column"
        )
    return next(iter(names), None)


def _iter_edge_candidates(
    frame: DataFrame, measures: Measures, num_bins: int, by: Sequence[str], rows: int
) -> Iterator[DataFrame]:
    """Yield candidate edges using progressively wider brackets. Each result has, per group and measure, an ``edges``
    array and flags for a zero-width bin (``repeated``) and an edge outside its bracket (``missed``).
    """
    lower_positions = [f"{j} * (total - 1) div {num_bins}" for j in range(num_bins)]
    upper_positions = [
        f"({j + 1} * (total - 1) + {num_bins - 1}) div {num_bins}"
        for j in range(num_bins)
    ]
    has_duplicate_edges = " OR ".join(
        f"picked[{j}] = picked[{num_bins + j}]" for j in range(num_bins)
    )
    keys = [*by, "measure"]
    for attempt in count():
        bracketed = _collapse_bin_interiors(
            frame, measures, by, num_bins, rows, _MARGIN * 4**attempt
        )
        yield compute_order_statistics(
            bracketed,
            keys,
            ["value", "tie", "skipped"],
            lower_positions + upper_positions,
            rows=rows,
        ).select(
            *keys,
            F.expr(f"slice(picked, 2, {num_bins - 1}) AS edges"),
            F.expr(f"{has_duplicate_edges} AS repeated"),
            F.expr("array_max(picked.skipped) AS missed"),
        )


def _collapse_bin_interiors(
    frame: DataFrame,
    measures: Measures,
    by: Sequence[str],
    num_bins: int,
    rows: int,
    margin: float,
) -> DataFrame:
    """Flag values well inside a bin as ``skipped`` and replace them with one placeholder, so they count as one run."""
    spark = frame.sparkSession
    unpivoted = _unpivot_measures(frame, measures, by)
    keys = [*by, "measure"]
    if is_small_table(spark, rows):
        return unpivoted.withColumn("skipped", F.lit(False))
    half_width = f"{margin} * sqrt(total)"
    bounds = {
        f"_{side}_{j}": f"least(total - 1, greatest(0, bigint({j + offset} * total / {num_bins} {sign} {half_width})))"
        for j in range(num_bins)
        for side, offset, sign in (("from", 0, "+"), ("to", 1, "-"))
    }
    # The outer bounds need no margin: the true min and max cannot lie strictly inside the sample's range.
    bounds |= {"_from_0": "0", f"_to_{num_bins - 1}": "total - 1"}
    sample = _unpivot_measures(
        frame.sample(0.9 * get_small_table_threshold(spark) / rows, seed=0),
        measures,
        by,
    )
    quantiles = compute_order_statistics(
        sample,
        keys,
        ["value", "tie"],
        list(bounds.values()),
        rows=get_small_table_threshold(spark),
    )
    brackets = quantiles.select(
        *keys,
        *(F.col("picked")[index].alias(name) for index, name in enumerate(bounds)),
    )

    def compare_to_bound(bound: str, op: str) -> str:
        return f"(value {op} {bound}.value OR (value = {bound}.value AND struct(value, tie) {op} {bound}))"

    cases = " ".join(
        f"WHEN {compare_to_bound(f'_from_{j}', '>')} AND {compare_to_bound(f'_to_{j}', '<')} THEN _from_{j}"
        for j in range(num_bins)
    )
    joined = lookup_join(
        unpivoted,
        brackets,
        keys,
        "left",
        rows=None if by else len(measures),
        row_key=["value", "tie"],
    )
    return joined.withColumn("_stand_in", F.expr(f"CASE {cases} END")).select(
        *keys,
        *(
            F.expr(f"nvl2(_stand_in, _stand_in.{name}, {name}) AS {name}")
            for name in ("value", "tie")
        ),
        F.expr("_stand_in IS NOT NULL AS skipped"),
    )


def _unpivot_measures(
    frame: DataFrame, measures: Measures, by: Sequence[str]
) -> DataFrame:
    """Unpivot the measures into rows of ``measure``, ``value`` and ``tie``, dropping null values."""
    tie_column = _get_tie_break_column(measures)
    null_tie = F.lit(None).cast(
        frame.schema[tie_column].dataType if tie_column else "int"
    )
    entries = [
        F.struct(
            F.lit(name).alias("measure"),
            as_number(measure.value).alias("value"),
            (F.col(tie_column) if measure.tie_break else null_tie).alias("tie"),
        )
        for name, measure in measures.items()
    ]
    return frame.select(*by, F.inline(F.array(*entries))).filter("value IS NOT NULL")


def _bin_groups(
    frame: DataFrame,
    measures: Measures,
    num_bins: int,
    by: Sequence[str],
    rows: int,
    strict: bool,
) -> DataFrame:
    """Bin each group by its own edges. The group count is unbounded, so edges are joined back rather than collected."""
    max_group_size = (
        rows
        if is_small_table(frame.sparkSession, rows)
        else get_max_group_size(frame, by)
    )
    edge_aggs = [
        F.first(F.when(F.col("measure") == name, F.col("edges")), True).alias(name)
        for name in measures
    ]
    edge_aliases = {
        name: [Edge(f"_{name}_{j}", f"_{name}_{j}_tie") for j in range(num_bins - 1)]
        for name in measures
    }
    edge_exprs = [
        f"{quoted(name)}[{j}].{field} AS {quoted(column)}"
        for name, aliases in edge_aliases.items()
        for j, alias in enumerate(aliases)
        for field, column in alias._asdict().items()
    ]
    flags = [F.bool_or(name).alias(f"_{name}") for name in ("repeated", "missed")]
    for candidates in _iter_edge_candidates(
        frame, measures, num_bins, by, max_group_size
    ):
        group_edges = (
            candidates.groupBy(*by)
            .agg(*flags, *edge_aggs)
            .selectExpr(*map(quoted, by), "_repeated", "_missed", *edge_exprs)
        )
        checkpointed = checkpoint(
            group_edges, repeated=F.count_if("_repeated"), missed=F.count_if("_missed")
        )
        if not checkpointed.stats["missed"]:
            break
    if num_tied_groups := checkpointed.stats["repeated"]:
        report_quality_issue(
            f"tied values give repeated bin edges in {num_tied_groups} groups of {', '.join(by)}",
            strict=strict,
        )
    joined = lookup_join(frame, checkpointed.frame, by, "left", rows=checkpointed.rows)
    edges = {
        name: [Edge(*map(F.col, alias)) for alias in aliases]
        for name, aliases in edge_aliases.items()
    }
    return apply_edges(joined, measures, edges).select(
        *map(quoted, dict.fromkeys([*frame.columns, *measures]))
    )


def _approx_order_statistics(
    frame: DataFrame, key: str, positions: Sequence[str]
) -> list[Row]:
    """Estimate and collect order statistics from sketches of ``value``. ``key`` must have low cardinality."""
    return compute_order_statistics(
        build_quantile_sketch(frame, [key]),
        [key],
        ["value"],
        positions,
        weight="weight",
    ).collect()


def _split_ties(
    frame: DataFrame, measure: Measure, edges: list[Edge], positions: list[int]
) -> list[Edge]:
    """Estimate each edge's tie-break value, using one additional sketch per run of tied values."""
    value = as_number(measure.value)
    tie = F.col(measure.tie_break)
    edge_values = [edge.value for edge in edges]
    min_tie, max_tie, *run_starts = frame.agg(
        F.min(tie), F.max(tie), *(F.count_if(value < v) for v in edge_values)
    ).first()
    # Sketches store doubles, so use offsets from the minimum id to avoid losing precision on large ids.
    offset = (tie.cast("decimal(20,0)") - min_tie).cast("double")
    tied = frame.filter(value.isin(edge_values)).select(
        value.alias("run"), offset.alias("value")
    )
    run_positions = [
        f"least(total - 1, {max(0, pos - start)})"
        for pos, start in zip(positions, run_starts, strict=True)
    ]
    offsets_by_value = {
        v: quantiles
        for v, _, quantiles in _approx_order_statistics(tied, "run", run_positions)
    }
    return [
        Edge(v, min(max_tie, min_tie + int(offsets_by_value[v][index].value)))
        for index, v in enumerate(edge_values)
    ]
