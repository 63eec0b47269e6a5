"""Persist fitted models and score bin edges so that scoring jobs can load them."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from tillmark.models.fitting import Fit
from tillmark.models.scoring import Model
from tillmark.operators.binning import Edge, Edges
from tillmark.sources.sinks import write_table
from tillmark.sources.tables import create_literal_table

_EDGE_SCHEMA = "measure string, edge_no int, value double"


def save_fit(
    spark: SparkSession, model_cls: type[Model], fit: Fit | None, path: str
) -> DataFrame:
    """Write and return one row of ``customer_count``, parameters and ``objective``, or no rows if ``fit`` is None."""
    rows = [(fit.customer_count, *astuple(fit.model), fit.objective)] if fit else []
    fit_df = create_literal_table(
        spark, rows, f"customer_count bigint, {model_cls.schema()}, objective double"
    )
    return write_table(fit_df, path)


def load_model[M: Model](spark: SparkSession, model_cls: type[M], path: str) -> M:
    """Load a model written by ``save_fit``."""
    row = spark.read.schema(model_cls.schema()).parquet(path).first()
    if row is None or None in tuple(row):
        raise LookupError(f"{path} holds no fitted {model_cls.__name__}")
    return model_cls(*row)


def save_edges(spark: SparkSession, edges: Edges, path: str) -> None:
    """Write bin edge values. Tie-breakers are omitted because they identify customers from a specific period."""
    rows = [
        (name, edge_no, edge.value)
        for name, bin_edges in edges.items()
        for edge_no, edge in enumerate(bin_edges, 1)
    ]
    write_table(create_literal_table(spark, rows, _EDGE_SCHEMA), path)


def load_edges(spark: SparkSession, path: str) -> Edges:
    """Load the bin edges written by ``save_edges``."""
    edges: Edges = {}
    for name, _, value in sorted(
        spark.read.schema(_EDGE_SCHEMA).parquet(path).collect()
    ):
        edges.setdefault(name, []).append(Edge(value))
    return edges
