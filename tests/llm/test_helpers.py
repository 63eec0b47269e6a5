"""Tests for word splitting, array serialization, prefix sums and scratch tables."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, split_on_whitespace
from tests.support import collect_sorted_rows
from tillmark.llm.parcels import pack, unpack
from tillmark.llm.saving import store
from tillmark.llm.tasks import slice_by_weight
from tillmark.llm.totals import with_prefix_sums
from tillmark.llm.words import split_words


@settings(max_examples=200)
@given(
    st.lists(
        st.none()
        | st.text("ab é\t\n\x00 ", max_size=40)
        | st.sampled_from(EDGE_CASE_TEXTS)
    )
)
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    words, counts = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.strings() == expected
    assert counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(expected, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * index + "y" + "x" * (99 - index) for index in range(100)]
    assert len(set(split_words(pa.array(variants))[0].hashes())) == 100


def test_ngrams_do_not_cross_word_boundaries():
    buckets = (
        split_words(pa.array(["abc xabc", "abc"]))[0].ngram_buckets(3, 30).tolist()
    )
    ngrams = [" ab", "abc", "bc ", " xa", "xab", "abc", "bc ", " ab", "abc", "bc "]
    assert (
        len(set(buckets))
        == len(set(ngrams))
        == len(set(zip(ngrams, buckets, strict=True)))
    )


@settings(max_examples=100)
@given(
    st.lists(
        st.lists(
            st.integers(-(2**63), 2**63 - 1) | st.sampled_from([0, 2**32 - 1, 2**32])
        ),
        min_size=1,
    )
)
def test_pack_unpack_round_trip(arrays):
    assert [
        values.tolist()
        for values in unpack(pack(*(np.array(values, np.int64) for values in arrays)))
    ] == arrays


def test_slice_by_weight_isolates_oversized_item():
    assert list(slice_by_weight(np.array([2, 2, 9, 0, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_prefix_sums_accumulate_across_partitions(spark, large_tables):
    numbers_df = spark.range(500, numPartitions=5).selectExpr("id", "id / 2 AS half")
    totals_df = with_prefix_sums(numbers_df, [F.desc("id")], ids="id", halves="half")
    expected = [sum(range(i + 1, 500)) for i in range(500)]
    assert collect_sorted_rows(totals_df, "id", "ids", "halves") == [
        (i, total, total / 2) for i, total in enumerate(expected)
    ]


def test_scratch_table_discard_deletes_only_its_own_directory(spark):
    retained = store(spark.range(3), "numbers", top=F.max("id"))
    discarded = store(spark.range(3), "numbers")
    data_file = Path(discarded.frame.inputFiles()[0].removeprefix("file://"))
    discarded.discard()
    assert not data_file.parent.exists()
    assert (retained.rows, retained.stats, retained.frame.count()) == (3, {"top": 2}, 3)
