"""Tests for the toxicity and quality classifiers: gradients, held-out accuracy and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    invented_word,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillmark.llm.gru import AttentiveGru
from tillmark.llm.labelled import LabelledSample, classifier_score, fit_on_sample
from tillmark.llm.quality import fit_quality
from tillmark.llm.toxicity import drop_toxic, fit_toxicity
from tillmark.sources.tables import create_literal_table


def insulting(chance: random.Random, text: str, forms: range = range(30)) -> str:
    """Insert one synthetic toxic word at a random position. All such words share the stem "zorx"."""
    words = text.split()
    words.insert(
        chance.randint(0, len(words)), "zorx" + invented_word(chance.choice(forms))
    )
    return " ".join(words)


def spoilt(chance: random.Random, text: str) -> str:
    """Corrupt the text with uppercase exclamations, pipe separators or repeated words, chosen at random."""
    words = text.split()
    repeated_words = [word for word in words[::8] for _ in range(8)]
    return chance.choice(
        ["!! ".join(words).upper(), " | ".join(words), " ".join(repeated_words)]
    )


def sample(seed: int, transform, transformed_label: int) -> LabelledSample:
    rng = random.Random(seed)
    labels = np.arange(300) % 2
    texts = [prose(rng, rng.randint(10, 150)) for _ in labels]
    sample_texts = [
        transform(rng, text) if label == transformed_label else text
        for text, label in zip(texts, labels, strict=True)
    ]
    return LabelledSample(pa.array(sample_texts), labels)


def collect_labelled_sample(*args, **kwargs) -> LabelledSample:
    """Return the training sample that ``fit_on_sample`` passes to its fit function."""
    return fit_on_sample(lambda training_sample: training_sample, *args, **kwargs)


@pytest.fixture(scope="module")
def toxicity():
    return fit_toxicity(sample(0, insulting, 1))


@pytest.fixture(scope="module")
def quality():
    return fit_quality(sample(0, spoilt, 0))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentiveGru.random(3, 2, rng, np.float64)
    inputs = rng.normal(size=(5, 4, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1, 0]
    labels = np.array([1, 0, 1, 0])

    def compute_loss() -> float:
        logits = network.logits(inputs, mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradients, d_inputs = network.gradients(inputs, mask, labels)
    for values, gradient in zip(
        [*network.parameters, inputs], [*gradients, d_inputs], strict=True
    ):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            )
            values[index] -= 1e-7


def test_toxicity_classifier_generalizes_to_unseen_word_forms(toxicity):
    held_out = sample(1, lambda chance, text: insulting(chance, text, range(30, 90)), 1)
    assert (
        np.mean((toxicity.probabilities(held_out.texts) >= 0.5) == held_out.labels)
        > 0.97
    )


def test_detects_single_toxic_word_at_any_position(toxicity):
    for length, step in ((200, 1), (20_000, 4_000)):
        words = prose(random.Random(4), length).split()
        texts = [
            " ".join([*words[:index], "ZORXba", *words[index:]])
            for index in range(0, length + 1, step)
        ]
        clean_score, *toxic_scores = toxicity.probabilities(
            pa.array([" ".join(words), *texts])
        )
        assert clean_score < 0.5 <= min(toxic_scores)


def test_quality_classifier_is_accurate_on_held_out_texts(quality):
    held_out = sample(1, spoilt, 0)
    assert (
        np.mean((quality.probabilities(held_out.texts) >= 0.5) == held_out.labels)
        > 0.97
    )


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_scores_are_independent_of_batching(spark, request, name):
    model = request.getfixturevalue(name)
    unbatched_scores = [
        model.probabilities(pa.array([text], pa.string()))[0]
        for text in EDGE_CASE_TEXTS
    ]
    scored_df = documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", classifier_score(spark, model)
    )
    assert [score for _, score in collect_sorted_rows(scored_df)] == pytest.approx(
        unbatched_scores, abs=1e-5
    )
    assert all(0 <= score <= 1 for score in unbatched_scores)
    assert unbatched_scores[0] == unbatched_scores[1] == unbatched_scores[2]


def test_drop_toxic_preserves_all_columns(spark, toxicity):
    rows = [
        (1, "de fi zorxde go"),
        (2, "de fi go"),
        (2, "de fi go"),
        (None, "hu"),
        (3, None),
    ]
    filtered_df = drop_toxic(with_conflicting_columns(documents(spark, rows)), toxicity)
    assert filtered_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(filtered_df, "doc_id") == [(None,), (2,), (2,), (3,)]
    assert drop_toxic(documents(spark, []), toxicity).count() == 0


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    texts = [f"text {doc_id:03}" for doc_id in range(200)]
    label_rows = [(doc_id, int(doc_id < 10)) for doc_id in range(300)] + [
        (0, 0),
        (None, 1),
        (20, None),
        (21, 7),
    ]
    labels = create_literal_table(spark, label_rows, "doc_id long, toxic int")
    first, second = (
        collect_labelled_sample(
            documents(spark, texts, n), labels, "toxic", rows_per_class=20
        )
        for n in (1, 5)
    )
    assert (first.texts, np.bincount(first.labels).tolist()) == (second.texts, [20, 10])
    assert first.prior_shift == pytest.approx(np.log(21 / 191))
    assert (
        len(
            collect_labelled_sample(
                documents(spark, texts), labels, "toxic", bytes_per_class=24
            ).labels
        )
        == 6
    )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_fit_handles_empty_single_class_and_conflicting_samples(spark, fit):
    empty = collect_labelled_sample(
        documents(spark, []),
        create_literal_table(spark, [], "doc_id long, label int"),
        "label",
    )
    texts = pa.array(["", None])
    assert fit(empty).probabilities(texts).tolist() == [0, 0]
    assert fit(LabelledSample(texts, np.array([1, 1]))).probabilities(
        texts
    ).tolist() == [1, 1]
    conflicting_labels_model = fit(
        LabelledSample(pa.array(["", None, "same", "same"]), np.array([0, 1, 0, 1]))
    )
    assert conflicting_labels_model.probabilities(pa.array(["same"])) == pytest.approx(
        [0.5], abs=0.2
    )
