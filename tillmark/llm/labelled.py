"""Shared text classifier utilities: train on a bounded sample and score a column with a fitted model."""

import math
import pickle
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm.saving import save
from tillmark.llm.selection import select_texts_with_id
from tillmark.llm.tasks import Batches, map_batches, make_batched_text_udf


@dataclass(frozen=True)
class LabelledSample:
    """Texts with binary labels. Add ``prior_shift`` to log-odds fitted on them to correct for class balancing."""

    texts: pa.Array
    labels: np.ndarray
    prior_shift: float = 0.0


class TextClassifier(Protocol):
    """A fitted model of bounded size whose only input is the text."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""


@dataclass(frozen=True)
class ConstantClassifier:
    """A fallback classifier for samples that do not contain both classes."""

    probability: float

    @classmethod
    def of(cls, sample: LabelledSample) -> "ConstantClassifier":
        """Create a classifier that predicts the sample's only label, or 0 if the sample is empty."""
        return cls(float(sample.labels.max(initial=0)))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the same probability for each text."""
        return np.full(len(texts), self.probability)


def in_held_out_fold(doc_id: Column | str, num_folds: int) -> Column:
    """Return whether a document is held out of training, i.e. the CRC-32 of its id is divisible by ``num_folds``."""
    return (
        F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"))
        % num_folds
        == 0
    )


def fit_on_sample[Model](
    fit: Callable[[LabelledSample], Model],
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    *,
    rows_per_class: int = 3_000,
    bytes_per_class: int = 8 << 20,
    bytes_per_text: int = 256 << 10,
    seed: int = 0,
) -> Model:
    """Run ``fit`` on a random sample of full texts, with at most ``rows_per_class`` and ``bytes_per_class`` per label.

    Training runs in a single task, so the texts are never collected to the driver. Texts larger than ``bytes_per_text``
    are skipped so that a few cannot exhaust the byte budget. Labels other than 0 and 1, and those with no matching
    document, are ignored. Duplicate labels resolve to the maximum. The sample depends only on the rows and ``seed``.
    """
    texts = select_texts_with_id(docs)
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    matched = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    hashed = save(
        matched.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")),
        ones=F.count_if(F.col("label") == 1),
    )
    negatives, positives = (
        hashed.frame.filter(F.col("label") == label)
        .orderBy("draw")
        .limit(rows_per_class)
        for label in (0, 1)
    )
    candidates = save(
        texts.join(F.broadcast(negatives.union(positives)), "doc_id")
    ).frame

    sizes = candidates.groupBy("draw", "label").agg(
        F.count("*"), F.sum(F.octet_length("text"))
    )
    remaining_budget = np.array([[rows_per_class, bytes_per_class]] * 2)
    selected_keys = []
    for sample_key, label, *size in sorted(sizes.collect()):
        if size[1] <= bytes_per_text and (size <= remaining_budget[label]).all():
            remaining_budget[label] -= size
            selected_keys.append(sample_key)
    if not selected_keys:
        return fit(LabelledSample(pa.array([], pa.string()), np.zeros(0, np.int32)))
    prior = _log_odds(hashed.stats["ones"], hashed.rows)

    def train(batches: Batches) -> Batches:
        rows = pa.concat_batches(list(batches))
        targets = rows["label"].to_numpy()
        model = fit(
            LabelledSample(
                rows["text"], targets, prior - _log_odds(targets.sum(), len(targets))
            )
        )
        yield pa.record_batch({"model": [zlib.compress(pickle.dumps(model), 1)]})

    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    sample = (
        candidates.join(F.broadcast(keys_df), "draw")
        .repartition(1)
        .sortWithinPartitions("draw", "text")
    )
    [(model_bytes,)] = map_batches(sample, train, "model binary").collect()
    return pickle.loads(zlib.decompress(model_bytes))


def classifier_score(
    spark: SparkSession, model: TextClassifier, text: Column | str = "text"
) -> Column:
    """Return the model's probability of label 1 for each full text, treating null as empty. Requires no shuffle."""
    model_bc = spark.sparkContext.broadcast(model)
    return make_batched_text_udf(
        spark,
        lambda texts: pa.array(model_bc.value.probabilities(texts), pa.float64()),
        "double",
    )(text)


def _log_odds(num_positives: int, num_rows: int) -> float:
    return math.log((num_positives + 1) / (num_rows - num_positives + 1))
