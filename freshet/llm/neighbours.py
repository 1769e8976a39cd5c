"""Euclidean nearest neighbour search, using one vantage-point tree per shard of the vectors.

Each node splits its vectors at their median distance from a vantage point. By the triangle
inequality, a query's distance to that sphere is a lower bound on its distance to any vector on the
other side, so that subtree is pruned once the query has enough closer neighbours.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from freshet.functions.values import null_to_zero
from freshet.operators.ranking import top_n_per_group
from freshet.operators.tables import get_task_count

_NO_ID = np.iinfo(np.int64).max
# Relative tolerance subtracted from lower bounds, so that rounding errors cannot prune a tie.
_EPSILON = 1e-12


def _euclidean_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = points - others
    return np.sqrt(np.einsum("...i,...i->...", differences, differences))


class VantageTree(NamedTuple):
    """A balanced, array-backed tree. Node n has children 2n (inside its sphere) and 2n + 1 (outside).

    The root is node 1 and covers all rows; each child covers half of its parent's rows.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        """Build the tree, choosing an outlying vantage point in each node for a better split."""
        n_leaves = 1 << max(math.ceil(math.log2(len(ids) / leaf_size)), 0)
        order = np.argsort(ids, kind="stable")
        vantages = np.zeros((n_leaves, vectors.shape[1]))
        radii = np.zeros(n_leaves)

        def split_node(node: int, rows: np.ndarray) -> None:
            if node < n_leaves:
                points, middle = vectors[rows], len(rows) // 2
                vantages[node] = points[
                    _euclidean_distances(points, points[0]).argmax()
                ]
                distances = _euclidean_distances(points, vantages[node])
                by_distance = np.argsort(distances, kind="stable")
                rows[:], radii[node] = rows[by_distance], distances[by_distance[middle]]
                split_node(2 * node, rows[:middle])
                split_node(2 * node + 1, rows[middle:])

        split_node(1, order)
        return cls(ids[order], vectors[order], vantages, radii)


class TreeSearch:
    """A vectorized search of one tree that tracks the ``k`` nearest for each query in a block."""

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
    ) -> None:
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._factor = factor
        self.ids = np.full((len(queries), k), _NO_ID)
        self.scores = np.full((len(queries), k), np.inf)
        self.n_compared = 0
        # The first pass scans only the leaf containing each query, to get an initial pruning radius.
        all_queries = np.arange(len(queries))
        for first_pass in (True, False):
            lower_bounds = np.zeros(len(queries))
            in_node = np.ones(len(queries), bool)
            self._visit(
                1, 0, len(tree.ids), all_queries, lower_bounds, in_node, first_pass
            )

    def _visit(
        self,
        node: int,
        start: int,
        stop: int,
        query_idx: np.ndarray,
        lower_bounds: np.ndarray,
        in_node: np.ndarray,
        first_pass: bool,
    ) -> None:
        """Search a node for the queries at ``query_idx``, each at least ``lower_bounds`` from it."""
        active = (
            in_node
            if first_pass
            else lower_bounds * self._factor <= self.scores[query_idx, -1]
        )
        query_idx = query_idx[active]
        lower_bounds = lower_bounds[active]
        in_node = in_node[active]
        if not len(query_idx):
            return
        if node >= len(self._tree.radii):
            self._scan(slice(start, stop), query_idx[in_node == first_pass])
            return
        radius = self._tree.radii[node]
        middle = (start + stop) // 2
        distances = _euclidean_distances(
            self._queries[query_idx], self._tree.vantages[node]
        )
        tolerance = _EPSILON * (distances + radius)
        inside = distances < radius
        inner_bounds = np.maximum(lower_bounds, distances - radius - tolerance)
        outer_bounds = np.maximum(lower_bounds, radius - distances - tolerance)
        self._visit(
            2 * node,
            start,
            middle,
            query_idx,
            inner_bounds,
            in_node & inside,
            first_pass,
        )
        self._visit(
            2 * node + 1,
            middle,
            stop,
            query_idx,
            outer_bounds,
            in_node & ~inside,
            first_pass,
        )

    def _scan(self, leaf: slice, query_idx: np.ndarray) -> None:
        ids = self._tree.ids[leaf]
        scores = _euclidean_distances(
            self._queries[query_idx, None], self._tree.vectors[leaf]
        )
        scores[self._query_ids[query_idx, None] == ids] = np.inf
        self.n_compared += scores.size
        has_candidate = (scores <= self.scores[query_idx, -1:]).any(axis=1)
        query_idx = query_idx[has_candidate]
        scores = scores[has_candidate]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((ids, scores))[:, : self.ids.shape[1]]
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector, cast to double precision."""
    vector = col("embedding").cast("array<double>")
    # Spark sorts NaN above infinity, so one comparison catches both.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = get(sort_array(vector), 0).isNotNull()
    is_valid = (
        col("vec_id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    return vectors.filter(is_valid).select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        size(vector).alias("dimension"),
    )


def _assign_hash_buckets(
    vectors: DataFrame, bucket_col: str, bucket_components: int
) -> tuple[DataFrame, int]:
    """Hash valid vectors into buckets of about ``bucket_components``; also return the bucket count."""
    total_components = vectors.agg(
        null_to_zero(F.sum(array_size("embedding")))
    ).first()[0]
    n_buckets = total_components // bucket_components + 1
    bucket = pmod(xxhash64("vec_id", "vector"), lit(n_buckets))
    return _filter_valid_vectors(vectors).withColumn(bucket_col, bucket), n_buckets


def _serialize_array(values: np.ndarray) -> list[bytes]:
    return [values.tobytes()]


def _deserialize_array(serialized: pa.Scalar, dtype: type, *shape: int) -> np.ndarray:
    return np.frombuffer(serialized.as_py(), dtype).reshape(-1, *shape)


class VectorIndex(NamedTuple):
    """A table with one row per tree, which can be persisted and reused, and the shard count."""

    trees: DataFrame
    n_shards: int


def build_index(
    vectors: DataFrame, shard_components: int = 1 << 18, leaf_size: int = 32
) -> VectorIndex:
    """Index each ``embedding`` by ``vec_id``, in shards of about ``shard_components`` components.

    Shards are assigned by hashing id and vector, so even a vector shared by a third of all rows
    causes no skew. Rows with a null id, or a null, zero or non-finite vector, are skipped.
    """
    if leaf_size < 2:
        raise ValueError("a leaf must have room for two vectors")

    def build_tree(rows: pa.Table) -> pa.Table:
        points = pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
        tree = VantageTree.build(rows["vec_id"].to_numpy(), points, leaf_size)
        arrays = {
            name: _serialize_array(values) for name, values in tree._asdict().items()
        }
        return pa.table(
            {"shard": rows["shard"][:1], "dimension": rows["dimension"][:1], **arrays}
        )

    shards, n_shards = _assign_hash_buckets(vectors, "shard", shard_components)
    schema = "shard long, dimension int, ids binary, vectors binary, vantages binary, radii binary"
    trees = (
        shards.distinct().groupBy("shard", "dimension").applyInArrow(build_tree, schema)
    )
    return VectorIndex(trees, n_shards)


def _explode_shard_ids(index: VectorIndex) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(index.n_shards - 1)))


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    factor: float = 1.0,
    block_components: int = 1 << 15,
) -> DataFrame:
    """Return each query's ``k`` nearest: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    A subtree is pruned if ``factor`` times its distance lower bound exceeds the query's current
    k-th distance. A factor of 1 is exact; a larger one compares fewer vectors, and each result is
    at most ``factor`` times as far as the true neighbour of that rank. Scores are always exact.

    Ties are broken by the smaller id. A query is compared with vectors of the same dimension and a
    different id, and gets all of them if there are fewer than ``k``. Duplicate rows count once, and
    invalid queries produce no rows. Query blocks are shuffled to the trees; nothing is broadcast.
    """
    if factor < 1 or k < 1:
        raise ValueError("factor and k must be at least 1")

    def serialize_block(rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "dimension": rows["dimension"][:1],
                "query_ids": _serialize_array(rows["vec_id"].to_numpy()),
                "queries": _serialize_array(pc.list_flatten(rows["vector"]).to_numpy()),
            }
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            dimension = row["dimension"].as_py()
            tree = VantageTree(
                _deserialize_array(row["ids"], np.int64),
                _deserialize_array(row["vectors"], np.float64, dimension),
                _deserialize_array(row["vantages"], np.float64, dimension),
                _deserialize_array(row["radii"], np.float64),
            )
            query_ids = _deserialize_array(row["query_ids"], np.int64)
            query_vectors = _deserialize_array(row["queries"], np.float64, dimension)
            result = TreeSearch(tree, query_ids, query_vectors, k, factor)
            found = np.isfinite(result.scores)
            columns = [
                np.repeat(query_ids, found.sum(axis=1)),
                result.ids[found],
                result.scores[found],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    bucketed_queries = _assign_hash_buckets(queries, "block", block_components)[
        0
    ].distinct()
    blocks = bucketed_queries.groupBy("block", "dimension").applyInArrow(
        serialize_block, "dimension int, query_ids binary, queries binary"
    )
    join_keys = ["shard", "dimension"]
    n_partitions = get_task_count(queries)
    replicated_blocks = blocks.withColumn(
        "shard", _explode_shard_ids(index)
    ).repartition(n_partitions, *join_keys)
    block_tree_pairs = replicated_blocks.join(
        index.trees.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )
    candidates = block_tree_pairs.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    top_k = top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")
