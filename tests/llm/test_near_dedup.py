"""Tests that tensored LSH banding finds the same connected components as brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    folded,
    prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows
from tillmark.llm.components import ConnectedComponents
from tillmark.llm.near_dedup import (
    LshConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillmark.llm.shingles import (
    SketchIndex,
    meets_jaccard_threshold,
    compute_minhashes,
    build_parity_sketch,
    compute_shingle_sets,
)
from tillmark.sources.tables import create_literal_table


def get_shingles(text: str | None) -> set[tuple]:
    words = split_on_whitespace(folded(text))
    return {
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {()}


def brute_force_duplicate_groups(texts: list) -> list[tuple]:
    sets, labels = [get_shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            sets[a]
            and labels[a] != labels[b]
            and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
        ):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list:
    """Generate edited copies, a long overlap chain, shared boilerplate, and pairs at and just below the threshold."""
    rng = random.Random(2)
    base = prose(rng, 90)
    boilerplate = prose(rng, 60)
    chain_words = prose(rng, 500).split()
    edited_copies = [
        apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(150)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    boilerplate_texts = [f"{boilerplate} {prose(rng, 25)}" for _ in range(80)]
    word_lists = [prose(rng, 44).split() for _ in range(30)]
    borderline = [
        " ".join(words[:end])
        for n, words in enumerate(word_lists)
        for end in (44, 34 - n % 2)
    ]
    result = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edited_copies,
        *chain,
        *boilerplate_texts,
        *borderline,
        *[base.upper()] * 40,
        prose(rng, 30_000),
    ]
    rng.shuffle(result)
    return result


def test_components_match_brute_force(spark, texts):
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, texts))
    ) == brute_force_duplicate_groups(texts)


def test_components_match_brute_force_with_low_tile_and_partner_limits(
    spark, texts, large_tables
):
    groups = find_near_duplicate_groups(
        documents(spark, texts), LshConfig(tile_rows=16, partners=1, seed=5)
    )
    assert collect_sorted_rows(groups) == brute_force_duplicate_groups(texts)


def test_minhash_match_rate_estimates_jaccard_similarity():
    words = prose(random.Random(0), 404, vocabulary=10**6).split()
    first, second = compute_minhashes(
        compute_shingle_sets(pa.array([" ".join(words), " ".join(words[:304])]), 5),
        4_000,
        seed=0,
    )
    assert np.mean(first == second) == pytest.approx(0.75, abs=0.025)


def test_sketch_filter_has_no_false_negatives_and_few_false_positives(texts):
    sets = sorted(
        (
            shingles
            for shingles in compute_shingle_sets(pa.array(texts), 5)
            if len(shingles)
        ),
        key=len,
    )
    sketches = [build_parity_sketch(shingles) for shingles in sets]
    num_candidates = 0
    num_matches = 0
    sketch_index = SketchIndex(sketches, np.array([len(shingles) for shingles in sets]))
    for shingles, sketch in zip(sets[::3], sketches[::3], strict=True):
        candidates = set(sketch_index.not_ruled_out(sketch, len(shingles), 75))
        matches = {
            index
            for index, other in enumerate(sets)
            if meets_jaccard_threshold(shingles, other, 75)
        }
        assert matches <= candidates
        num_candidates = num_candidates + len(candidates)
        num_matches = num_matches + len(matches)
    assert num_candidates < 1.5 * num_matches


def test_shuffled_chain_added_in_two_batches_forms_one_component(spark):
    nodes = random.Random(0).sample(range(1, 300), 200)
    edges = list(zip(nodes, nodes[1:], strict=False))
    components = ConnectedComponents(spark)
    for batch in (edges[::2], edges[1::2]):
        components.add_links(
            create_literal_table(spark, batch, "left long, right long")
        )
    labels = dict(
        collect_sorted_rows(components.label(spark.range(300), "id", "component", "id"))
    )
    assert labels == {
        node: min(nodes) if node in nodes else node for node in range(300)
    }


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    text = prose(random.Random(0), 60)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (None, text),
        (3, None),
        (4, ""),
        (5, "alone"),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert deduped_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_corpus_without_words(spark, texts):
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, texts))
    ) == brute_force_duplicate_groups(texts)
