"""Build packed training sequences from raw documents: filter toxic texts, deduplicate, mix sources, and pack."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.llm import queries
from tillmark.llm.exact_dedup import drop_exact_duplicates
from tillmark.llm.mixing import select_mixed_documents
from tillmark.llm.near_dedup import drop_near_duplicates
from tillmark.llm.saving import store
from tillmark.llm.stages import resume_stages
from tillmark.llm.toxicity import drop_toxic, fit_toxicity
from tillmark.session import build_session
from tillmark.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(
        docs,
        queries.train_classifier(fit_toxicity, docs, sf_dir, "toxic"),
        queries.TOXICITY_THRESHOLD,
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, selecting each document zero, one or two times. Null is a separate source."""
    return select_mixed_documents(docs, queries.build_mix_schedule(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences. A document selected twice is packed twice."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        stage_output = store(stage(spark, docs, sf_dir), name)
        if previous_output:
            previous_output.discard()
        docs = stage_output.frame
        previous_output = stage_output
    return docs


def prepare_corpus(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, str]:
    """Run the pipeline as a resumable job whose final stage, ``sequences``, writes the packed token ids.

    Returns a mapping from each stage name to its result directory under ``output_dir``.
    """
    sequences_stage = (
        "sequences",
        lambda spark, docs, sf_dir: queries.build_training_sequences(docs),
    )
    return resume_stages(spark, [*STAGES[:-1], sequences_stage], input_dir, output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run ``prepare_corpus`` and print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with the Parquet tables documents and labels"
    )
    parser.add_argument(
        "output", help="a new folder, or that of a stopped run to go on with"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    for name, stage_dir in prepare_corpus(spark, args.tables, args.output).items():
        print(
            f"{name:<12} {spark.read.parquet(stage_dir).count():>15,} rows  {stage_dir}"
        )


if __name__ == "__main__":
    main()
