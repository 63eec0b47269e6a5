"""Connected components via hooking and pointer jumping, using only joins and aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm.saving import ScratchTable, store
from tillmark.operators.joins import lookup_join


class ConnectedComponents:
    """Tracks connected components as edges are added in batches. A component's id is its smallest node id."""

    def __init__(self, spark: SparkSession):
        self._roots = store(
            spark.range(0).selectExpr("id AS _node", "id AS _root"), "roots"
        )

    def label(
        self, df: DataFrame, node_col: str, output_col: str, row_key: str
    ) -> DataFrame:
        """Set ``output_col`` to the component id of ``node_col``. ``row_key`` distinguishes rows of the same node."""
        keyed_df = df.withColumn("_node", F.col(node_col))
        joined_df = lookup_join(
            keyed_df,
            self._roots.frame,
            ["_node"],
            "left",
            rows=self._roots.rows,
            row_key=[row_key],
        )
        return joined_df.withColumn(output_col, F.coalesce("_root", "_node")).drop(
            "_node", "_root"
        )

    def add_links(self, edges_df: DataFrame) -> None:
        """Merge the components of ``left`` and ``right`` for every edge.

        Each component hooks onto its smallest neighbour, and intra-component edges are dropped. A component merges
        at least every other iteration, so the iteration count is logarithmic regardless of graph diameter.
        """
        pending_edges = store(edges_df.select("left", "right"), "links")
        while (pending_edges := self._between_components(pending_edges)).rows:
            parents_df = pending_edges.frame.groupBy(F.col("left").alias("_node")).agg(
                F.min("right").alias("_root")
            )
            self._replace_roots(store(self._roots.frame.union(parents_df), "roots"))
            while self._jump():
                pass
        pending_edges.discard()

    def _between_components(self, edges: ScratchTable) -> ScratchTable:
        df = self.label(
            self.label(edges.frame, "left", "first", "right"), "right", "second", "left"
        )
        oriented_df = df.select(
            F.greatest("first", "second").alias("left"),
            F.least("first", "second").alias("right"),
        )
        remaining_edges = store(
            oriented_df.filter(F.col("left") != F.col("right")).distinct(), "links"
        )
        edges.discard()
        return remaining_edges

    def _jump(self) -> int:
        """Point every node at its grandparent and return the number of nodes updated."""
        grandparents_df = self.label(
            self._roots.frame.toDF("node", "parent"), "parent", "root", "node"
        )
        flagged_df = grandparents_df.selectExpr(
            "node AS _node", "root AS _root", "root <> parent AS moved"
        )
        roots = store(flagged_df, "roots", moved=F.count_if("moved"))
        self._replace_roots(roots.without("moved"))
        return roots.stats["moved"]

    def _replace_roots(self, roots: ScratchTable) -> None:
        self._roots.discard()
        self._roots = roots
