"""Distributed union-find on DataFrames.

A forest is a DataFrame that maps each ``node`` to its ``root``, the smallest node in its component.
Roots have no row of their own. Minima are aggregated map-side before each shuffle and components
are never collected, so a single component can be as large as the whole dataset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from freshet.llm.staging import prepare_for_skew_join, materialize_compact


def with_root(
    df: DataFrame, forest: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Find step: add the root of each row's ``node_col`` as ``output_col``."""
    joined = df.join(
        forest.toDF("_node", "_root"), col(node_col) == col("_node"), "left"
    )
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop(
        "_node", "_root"
    )


def _relabel_links_to_roots(edges: DataFrame, forest: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their roots and drop edges within a single tree."""
    relabelled = with_root(
        with_root(edges, forest, "left", "left"), forest, "right", "right"
    )
    return materialize_compact(relabelled.filter(col("left") != col("right")))


def _hook_and_compress(edges: DataFrame) -> DataFrame:
    """Union step: attach each node to its smallest lower-id neighbour, then compress all paths.

    Each pointer-jumping pass points a node at its great-grandparent, so a chain of n nodes takes
    O(log n) passes.
    """
    edges_by_node = edges.groupBy(greatest("left", "right").alias("node"))
    forest = prepare_for_skew_join(
        edges_by_node.agg(F.min(least("left", "right")).alias("root"))
    )
    while True:
        grandparents = with_root(forest, forest, "root", "via")
        compressed = materialize_compact(with_root(grandparents, forest, "via", "root"))
        forest = compressed.select("node", "root")
        if compressed.filter(col("via") != col("root")).isEmpty():
            return forest


def connected_components(
    edges: DataFrame, forest: DataFrame | None = None
) -> DataFrame:
    """Build the forest for ``left``-``right`` edges, extending an existing ``forest`` if given.

    Every two hooking passes at least halve the number of trees that still have edges. Each pass is
    materialized in the shared folder. Self-loops and edges with a null endpoint are ignored.
    """
    edges = edges.select("left", "right").filter(col("left") != col("right"))
    if forest is None:
        edges = materialize_compact(edges)
        forest = edges.toDF("node", "root").limit(0)
    else:
        edges = _relabel_links_to_roots(edges, forest)
    merged_forest = forest
    while not edges.isEmpty():
        new_roots = _hook_and_compress(edges)
        merged_forest = with_root(merged_forest, new_roots, "root", "root").unionByName(
            new_roots
        )
        edges = _relabel_links_to_roots(edges, new_roots)
    return forest if merged_forest is forest else materialize_compact(merged_forest)
