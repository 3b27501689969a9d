"""Distributed connected components. The graph is never collected to the driver."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tenura.sources.scratch import materialize, staged


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `input_edges` has two columns of non-null node ids. In each iteration a node takes its smallest neighbour as its
    parent; the edge to the parent is redirected to the grandparent, and all other edges to the parents of their
    endpoints (Liu and Tarjan, 2019). Paths shrink geometrically and the edge count never grows. Parents are aggregated
    and materialized before the join, so adaptive query execution can split partitions skewed by high-degree nodes.
    Only the latest iteration is kept on disk.
    """
    endpoints = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoints).alias("node"),
        least(*endpoints).alias("root"),
        lit(True).alias("moved"),
    )
    with ExitStack() as staged_tables:
        edges = staged_tables.enter_context(
            staged(edges.filter(col("node") != col("root")), "links")
        )
        while not edges.filter("moved").isEmpty():
            min_neighbours = edges.groupBy("node").agg(F.min("root").alias("parent"))
            with staged_tables.pop_all(), staged(min_neighbours, "parents") as parents:
                edges = staged_tables.enter_context(
                    staged(_contract_edges(edges, parents), "links")
                )
        return materialize(edges.select("node", "root").distinct(), "components")


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    joined = edges.join(parents, "node").join(
        parents.toDF("root", "above"), "root", "left"
    )
    src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    dst = coalesce("above", "root")
    has_changed = (col("root") != col("parent")) | col("above").isNotNull()
    return joined.filter(src != dst).select(
        greatest(src, dst).alias("node"),
        least(src, dst).alias("root"),
        has_changed.alias("moved"),
    )
