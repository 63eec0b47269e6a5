"""Tests that fingerprint-based exact deduplication finds the same groups as brute-force text comparison."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    folded,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillmark.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    flag_duplicate_candidates,
)
from tillmark.llm.golomb import decode_sorted, encode_sorted


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 20)))
def test_golomb_codes_round_trip(values):
    assert decode_sorted(
        encode_sorted(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_encoded_bits_per_fingerprint_are_close_to_precision():
    fingerprints = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(encode_sorted(fingerprints)) / len(fingerprints) < 12


@pytest.mark.parametrize("precision_bits", [0, 10])
def test_groups_match_brute_force_despite_fingerprint_collisions(
    spark, any_size, precision_bits
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "one ",
        *["Hot text", "hot TEXT"] * 600,
    ]
    texts += [prose(rng, 3, vocabulary=20) for _ in range(900)]
    rng.shuffle(texts)
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[folded(text)].append(doc_id)
    expected = sorted(
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )
    assert (
        collect_sorted_rows(
            find_exact_duplicate_groups(
                documents(spark, texts, 5), precision_bits=precision_bits
            )
        )
        == expected
    )


def test_duplicate_candidates_have_few_false_positives(spark):
    docs = documents(
        spark, [f"text {doc_id}" for doc_id in range(3_000)] + ["text 0"], 6
    ).drop("source")
    candidates = collect_sorted_rows(
        flag_duplicate_candidates(docs, 10).filter("suspect"), "doc_id"
    )
    assert {(0,), (3_000,)} <= set(candidates)
    assert len(candidates) < 20


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (1, "other"), (None, "a"), (3, None), (4, "")]
    deduped_df = drop_exact_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert deduped_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "a"),
        (1, "other"),
        (2, "A"),
        (4, ""),
    ]
    assert set(collect_sorted_rows(deduped_df, *CONFLICTING_COLUMNS)) == {
        ("theirs",) * len(CONFLICTING_COLUMNS)
    }


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).count() == 0
