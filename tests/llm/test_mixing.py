"""Tests that fair queueing gives each source its weighted share and redistributes any unfilled quota."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows
from tillmark.llm.mixing import (
    assign_cyclic_weights,
    build_fair_schedule,
    select_mixed_documents,
    count_selected_words,
)
from tillmark.llm.queries import build_mix_schedule
from tillmark.sources.tables import create_literal_table

SOURCE_SIZES = {"B": 400, "a": 12, "b": 150, "é": 150, None: 60}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    texts = EDGE_CASE_TEXTS + [prose(rng, rng.randint(5, 40)) for _ in sources]
    return [(doc_id, texts[doc_id], source) for doc_id, source in enumerate(sources)]


@pytest.fixture(scope="module")
def schedule(spark, rows):
    return build_mix_schedule(with_conflicting_columns(documents(spark, rows)))


def compute_redistributed_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        unit_share = (budget - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source: 2 * size
            for source, size in sizes.items()
            if unit_share * weights[source] > 2 * size
        }
        if over_cap.keys() <= capped.keys():
            return {
                source: capped.get(source, unit_share * weights[source])
                for source in sizes
            }
        capped |= over_cap


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark, rows):
    weights = dict(assign_cyclic_weights(documents(spark, rows), (3, 1, 2)).collect())
    assert weights == {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}


def test_each_source_is_within_two_documents_of_target(rows, schedule):
    sizes = Counter()
    selected_words = Counter()
    result = count_selected_words(schedule).collect()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    targets = compute_redistributed_targets(
        sizes,
        dict(zip(SOURCE_SIZES, (3, 1, 2, 3, 1), strict=True)),
        1.5 * sizes.total(),
    )
    assert targets["a"] == 2 * sizes["a"] and targets["B"] < 2 * sizes["B"]
    assert len(result) == len(rows)
    for row in result:
        assert (row.size, row.source_size) == (
            len(split_on_whitespace(rows[row.doc_id][1])),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        selected_words[row.source] += row.taken
    assert all(
        abs(selected_words[source] - target) <= 80 for source, target in targets.items()
    )
    assert 0 <= 1.5 * sizes.total() - selected_words.total() < 40


def test_mix_is_contiguous_prefix_in_finish_time_order(schedule):
    scheduled_rows = sorted(
        schedule.filter("size > 0").collect(), key=lambda row: row.start
    )
    for earlier, later in zip(scheduled_rows, scheduled_rows[1:], strict=False):
        assert later.start == earlier.start + earlier.size
        assert later.finish_time >= earlier.finish_time
        assert later.in_mix <= earlier.in_mix


def test_schedule_is_independent_of_partitioning_and_row_order(
    spark, rows, schedule, large_tables
):
    assert collect_sorted_rows(
        build_mix_schedule(documents(spark, rows[::-1], partitions=7))
    ) == collect_sorted_rows(schedule)


def test_documents_appear_once_per_selection(spark, rows, schedule):
    mixed_df = select_mixed_documents(
        with_conflicting_columns(documents(spark, rows)), schedule
    )
    assert mixed_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(mixed_df, "doc_id") == collect_sorted_rows(
        schedule.filter("in_mix"), "doc_id"
    )


def test_handles_duplicate_or_null_ids_and_zero_or_missing_weights(spark):
    docs = documents(
        spark,
        [
            (1, "a b", "x"),
            (1, "a b", "x"),
            (None, "c", "x"),
            (2, "d", "y"),
            (3, "e", "z"),
        ],
    )
    weights = create_literal_table(
        spark, [("x", 1.0), ("y", 0.0)], "source string, weight double"
    )
    actual = collect_sorted_rows(
        count_selected_words(build_fair_schedule(docs, weights)),
        "doc_id",
        "size",
        "target",
        "taken",
    )
    assert actual == [(None, 1, 5.0, 1), (1, 4, 5.0, 4), (2, 1, 0.0, 0), (3, 1, 0.0, 0)]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_words(spark, texts):
    word_counts_df = count_selected_words(build_mix_schedule(documents(spark, texts)))
    assert collect_sorted_rows(word_counts_df, "target", "taken") == [(0.0, 0)] * len(
        texts
    )
