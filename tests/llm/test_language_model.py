"""Tests for the Pitman-Yor language model against sequential Gibbs sampling and count-based reference scores."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    folded,
    invented_word,
    prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillmark.llm.language_model import SamplerConfig, fit_language_model
from tillmark.llm.seating import (
    MAX_EXACT_CUSTOMERS,
    PitmanYorPrior,
    sample_table_counts,
)

END = " "


def tokens_of(text: str | None) -> list[str]:
    return [*split_on_whitespace(folded(text)), END]


def generate_markov_text(rng: random.Random, num_words: int) -> str:
    """Generate text from a Markov chain in which each word has one dominant successor."""
    word_ids = [rng.randrange(200)]
    while len(word_ids) < num_words:
        word_ids.append(
            (7 * word_ids[-1] + 1) % 200 if rng.random() < 0.7 else rng.randrange(200)
        )
    return " ".join(map(invented_word, word_ids))


@pytest.fixture(scope="module")
def training() -> list:
    rng = random.Random(0)
    return [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(rng, 60) for _ in range(200)),
        *["hot " * 300] * 20,
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(documents(spark, training), tokens_per_cell=2_000)


def test_sweeps_match_sequential_gibbs_sampling():
    prior = PitmanYorPrior(0.6, 1.5)
    customers = np.array([9, 4, 1])
    parent = np.array([0.5, 0.1, 0.2])
    rng = random.Random(0)
    seating = [[count] for count in customers]
    reference_counts = []
    for _ in range(60_000):
        dish = rng.choices(range(3), customers)[0]
        tables = seating[dish]
        tables[rng.choices(range(len(tables)), tables)[0]] -= 1
        tables[:] = filter(None, tables)
        new_table_weight = (
            prior.strength + prior.discount * sum(map(len, seating))
        ) * parent[dish]
        chosen = rng.choices(
            range(len(tables) + 1),
            [*(size - prior.discount for size in tables), new_table_weight],
        )[0]
        tables[chosen : chosen + 1] = [sum(tables[chosen : chosen + 1]) + 1]
        reference_counts.append(list(map(len, seating)))

    np_rng = np.random.default_rng(0)
    counts = np.ones((4_000, 3), np.int64)
    for _ in range(10):
        weights = prior.draw_openness(counts.sum(axis=1), np_rng)[:, None] * parent
        counts = sample_table_counts(
            np.tile(customers, 4_000), weights.ravel(), prior.discount, np_rng
        ).reshape(-1, 3)
    assert counts.mean(axis=0) == pytest.approx(
        np.mean(reference_counts, axis=0), rel=0.04
    )


@pytest.mark.parametrize("discount", [0.3, 0.85])
@pytest.mark.parametrize("weight", [0.001, 1.0, 5.0, 500.0])
def test_approximate_table_counts_match_exact_sampling_at_threshold(discount, weight):
    rng = np.random.default_rng(0)
    weights = np.full(20_000, weight)
    exact, approximate = (
        sample_table_counts(
            np.full(20_000, MAX_EXACT_CUSTOMERS + offset), weights, discount, rng
        )
        for offset in (0, 1)
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.03, abs=1)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.5)


def test_initial_scores_match_interpolated_kneser_ney(spark, training, large_tables):
    sampler = SamplerConfig(exchanges=0)
    texts = [
        *training[:30],
        "hot " * 50,
        prose(random.Random(1), 20_000),
        "hot new hot",
    ]
    counts = Counter(token for text in training for token in tokens_of(text))
    bigrams = Counter(
        bigram for text in training for bigram in pairwise([END, *tokens_of(text)])
    )
    num_successors = Counter(context for context, _ in bigrams)
    num_contexts = Counter(word for _, word in bigrams)

    def interpolate(
        prior: PitmanYorPrior,
        count: int,
        total_count: int,
        total_tables: int,
        parent: float,
    ) -> float:
        mass = (
            max(0, count - prior.discount)
            + (prior.strength + prior.discount * total_tables) * parent
        )
        return mass / (prior.strength + total_count)

    def compute_probability(context: str, word: str) -> float:
        parent = interpolate(
            sampler.parent,
            num_contexts[word],
            len(bigrams),
            len(counts),
            1 / (len(counts) + 1),
        )
        return interpolate(
            sampler.contexts,
            bigrams[context, word],
            counts[context],
            num_successors[context],
            parent,
        )

    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
            sum(
                math.log10(compute_probability(*bigram))
                for bigram in pairwise([END, *tokens])
            ),
        )
        for doc_id, tokens in enumerate(map(tokens_of, texts))
    ]
    model = fit_language_model(
        with_conflicting_columns(documents(spark, training)),
        sampler,
        tokens_per_cell=2_000,
    )
    assert model.tokens == counts.total()
    assert_same_rows(
        collect_sorted_rows(
            model.score(with_conflicting_columns(documents(spark, texts))).drop(
                "perplexity"
            )
        ),
        expected,
    )


def test_probabilities_of_all_possible_texts_sum_to_one(spark, training, model):
    """Derive the Markov chain from texts of up to two words, then sum over longer texts as a geometric series."""
    words = [
        *sorted({token for text in training for token in tokens_of(text)} - {END}),
        "unknown",
    ]
    texts = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    scored_rows = collect_sorted_rows(
        model.score(documents(spark, texts)), "doc_id", "score"
    )
    (p_empty,), p_one_word, p_two_words = np.split(
        10 ** np.array(scored_rows)[:, 1], [1, 1 + len(words)]
    )
    transitions = p_two_words.reshape(len(words), -1) / p_one_word[:, None]
    assert p_empty + (
        p_one_word @ np.linalg.inv(np.eye(len(words)) - transitions)
    ).sum() == pytest.approx(1, abs=1e-9)
    assert model.parent.tables > model.sampler.sweeps * model.parent.words


def test_held_out_perplexity_is_well_below_unigram_and_reordered_baselines(
    spark, model
):
    words = generate_markov_text(random.Random(9), 500).split()
    scored_df = model.score(
        documents(spark, [" ".join(words), " ".join(sorted(words))])
    ).orderBy("doc_id")
    original, reordered = scored_df.collect()
    assert original.base_score == pytest.approx(reordered.base_score)
    assert original.perplexity < 10 ** (-original.base_score / original.n_tokens) / 5
    assert original.perplexity < reordered.perplexity / 5


def test_fit_is_independent_of_partitioning_and_row_order(spark, training, model):
    refitted = fit_language_model(
        documents(spark, training[::-1], partitions=7), tokens_per_cell=2_000
    )
    docs = documents(spark, training[:40])
    assert_same_rows(
        collect_sorted_rows(refitted.score(docs)),
        collect_sorted_rows(model.score(docs)),
    )


def test_handles_empty_input_and_duplicate_null_or_negative_ids(spark, model):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "c"), (-5, None)])
    untrained = fit_language_model(documents(spark, []))
    assert_same_rows(
        collect_sorted_rows(untrained.score(docs)),
        [(-5, 1, 0, 0.0, 0.0, 1.0), (1, 6, 0, 0.0, 0.0, 1.0)],
    )
    assert model.score(documents(spark, [])).count() == 0
