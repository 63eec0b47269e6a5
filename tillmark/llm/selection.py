"""Select the document columns used by the operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` with nulls replaced by empty strings, dropping rows with a null id."""
    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts_df.filter(F.col("doc_id").isNotNull())
