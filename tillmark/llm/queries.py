"""Predefined corpus queries over a folder of tables: ``documents``, ``labels``, ``embeddings`` and ``pages``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm.exact_dedup import find_exact_duplicate_groups
from tillmark.llm.graph_search import search_graph
from tillmark.llm.labelled import (
    LabelledSample,
    TextClassifier,
    classifier_score,
    fit_on_sample,
    in_held_out_fold,
)
from tillmark.llm.language_model import fit_language_model
from tillmark.llm.mixing import (
    assign_cyclic_weights,
    build_fair_schedule,
    count_selected_words,
)
from tillmark.llm.near_dedup import find_near_duplicate_groups
from tillmark.llm.nn_descent import build_graph
from tillmark.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tillmark.llm.page_diff import extract_main_text
from tillmark.llm.quality import fit_quality
from tillmark.llm.token_store import read_token_store, write_token_store
from tillmark.llm.tokens import resolve_tokenizer_path
from tillmark.llm.toxicity import fit_toxicity
from tillmark.runtime import make_run_path
from tillmark.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
QUERY_ID_STRIDE = 20
NUM_NEIGHBOURS = 20
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4_096


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words selected per document for a mix of 150% of the corpus, with cyclic source weights 3, 1, 2."""
    return count_selected_words(
        build_mix_schedule(read_table(spark, folder, "documents"))
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return find_exact_duplicate_groups(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, with one of five folds held out from training."""
    docs = read_table(spark, folder, "documents")
    return _predict_labels(
        docs, train_classifier(fit_toxicity, docs, folder, "toxic"), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, with one of five folds held out from training."""
    docs = read_table(spark, folder, "documents")
    return _predict_labels(
        docs, train_classifier(fit_quality, docs, folder, "quality"), QUALITY_THRESHOLD
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every vector whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return search_graph(
        build_graph(embeddings),
        embeddings.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0),
        NUM_NEIGHBOURS,
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document.

    Two texts are near duplicates if their five-word shingle sets have a Jaccard similarity of at least 75%.
    """
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a new token store, then read back each document's offset, token count and checksum."""
    store_path = make_run_path(spark, "token-store")
    write_token_store(
        read_table(spark, folder, "documents"),
        store_path,
        resolve_tokenizer_path(TOKENIZER),
        end_id=END_ID,
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's probability and perplexity, with one of ten folds held out from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_held_out_fold("doc_id", LANGUAGE_MODEL_FOLDS)
    model = fit_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token training sequences."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def train_classifier(
    fit: Callable[[LabelledSample], TextClassifier],
    docs: DataFrame,
    folder: str,
    label: str,
) -> TextClassifier:
    """Train a classifier for ``label`` in the folder's ``labels`` table, excluding the held-out fold."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return fit_on_sample(
        fit, docs, labels.filter(~in_held_out_fold("doc_id", CLASSIFIER_FOLDS)), label
    )


def build_mix_schedule(docs: DataFrame) -> DataFrame:
    """Build the fair schedule using this module's source weights and budget."""
    return build_fair_schedule(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget=MIX_BUDGET,
        max_repeats=MAX_REPEATS,
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack document pieces, replacing their token ids with a checksum to avoid shuffling the ids."""
    return pack_pieces(
        _tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity=SEQUENCE_TOKENS,
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Assemble the sequences described by ``build_packing_plan``, each with its token ids and source documents."""
    return assemble_sequences(
        pack_pieces(_tokenize_documents(docs), capacity=SEQUENCE_TOKENS)
    )


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    return tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), capacity=SEQUENCE_TOKENS, end_id=END_ID
    )


def _predict_labels(
    docs: DataFrame, model: TextClassifier, threshold: float
) -> DataFrame:
    is_held_out = in_held_out_fold("doc_id", CLASSIFIER_FOLDS)
    score = classifier_score(docs.sparkSession, model)
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
