"""Connected components of a graph stored as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from paytally.llm.support.tables import SaveFn
from paytally.operators.joins import join_lookup

_FILES_PER_CORE = 4


def _orient_edge(src: Column | str, dst: Column | str) -> list[Column]:
    return [greatest(src, dst).alias("node"), least(src, dst).alias("root")]


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return each non-root, non-leaf ``node`` with its smallest neighbour as ``parent``."""
    endpoints = edges.unionByName(
        edges.select(col("root").alias("node")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("root").alias("parent"), count("*").alias("links")
    )
    return nodes.filter(col("parent").isNotNull() & (col("links") > 1)).drop("links")


def roots(input_edges: DataFrame, save: SaveFn) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    In each iteration, a node takes its smallest neighbour as its parent and shortcuts to its
    grandparent, while its other edges move to the parents of their endpoints (Liu and Tarjan,
    "Simple concurrent labeling algorithms for connected components", 2019). The edge count never
    grows, and a chain converges in a polylogarithmic number of iterations. Leaves and roots need no
    lookup, so the lookup table shrinks quickly. ``input_edges`` must be a materialized two-column
    table.
    """
    node, root = col("node"), col("root")
    parent = coalesce("parent", root)
    root_parent = coalesce("above", root)
    edges = input_edges.select(*_orient_edge(*input_edges.columns)).filter(node != root)
    # The partition count is tuned for text data and would produce small files for narrow edge rows.
    num_files = (
        _FILES_PER_CORE * input_edges.sparkSession.sparkContext.defaultParallelism
    )
    while not (
        parents := save(_find_unconverged_nodes(edges).coalesce(num_files))
    ).isEmpty():
        with_parents = join_lookup(edges, parents, ["node"], "left")
        with_parents = join_lookup(
            with_parents, parents.toDF("root", "above"), ["root"], "left"
        )
        updated_edges = with_parents.select(
            *_orient_edge(when(root == parent, node).otherwise(parent), root_parent)
        )
        edges = save(updated_edges.filter(node != root).distinct().coalesce(num_files))
    return edges
