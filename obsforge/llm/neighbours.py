"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and broadcast, then every row is assigned to a leaf. Each
query visits leaves in best-bin-first order. The number of visits is calibrated by running an exact
search for a sample of the queries, then increasing the visits until the target recall is reached.

Adjacent leaves are grouped into buckets (the `shelf` column), and a query is replicated once per
bucket that it visits. Buckets with too many rows or queries are split into tiles to bound the
memory used by each task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    expr,
    forall,
    lit,
    pmod,
    xxhash64,
)

from obsforge.llm import arrays
from obsforge.llm.cluster import materialize, ship_package, work_tables
from obsforge.llm.corpus import deduplicate_by_id
from obsforge.llm.kmeans_tree import KMeansTree
from obsforge.operators.ordering import top_per_group

log = logging.getLogger(__name__)

# Approximate upper bounds on the number of rows and queries per tile.
TILE_ROWS = 4096
TILE_QUERIES = 1024
# Approximate cap on the total components sampled, so high-dimensional vectors get a smaller sample.
MAX_SAMPLE_COMPONENTS = 2**24

# A node with at most this many sampled vectors is never split, however many rows it represents.
_MIN_LEAF_SAMPLES = 8
# Larger components risk overflow when squared.
_MAX_COMPONENT = 1e150
_CANDIDATE_SCHEMA = "query_id long, vec_id long, leaf int, score double"


class SearchResult(NamedTuple):
    """The `neighbours`, the number of leaves visited per query, and recall on sampled queries."""

    neighbours: DataFrame
    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree and a table of indexed vectors (`vec_id`, `vector`) with their `leaf`.

    Vectors are dropped if they are null, empty or all zero, have a component that is null,
    non-finite or too large to square (over 1e150), or do not have the most common length. Rows with
    a null id are dropped, and rows are deduplicated by id, keeping the greatest vector. Other
    columns are ignored.
    """

    tree: KMeansTree
    rows: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_size: int = 100_000,
        branching: int = 16,
        leaf_size: int = 128,
    ) -> VectorIndex:
        """Index the `embedding` of every `vec_id`, fitting the tree on about `sample_size` rows.

        `leaf_size` counts indexed rows, so tree depth grows with the table, limited by sample size.
        """
        spark = embeddings.sparkSession
        ship_package(spark)
        with work_tables(spark, "vector-index") as persist_result:
            vectors = materialize(_filter_valid_vectors(embeddings), "vectors")
            length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
            dimensions, count = length_counts.orderBy(
                desc("count"), "length"
            ).first() or (1, 0)
            vectors = vectors.filter(F.size("vector") == dimensions)
            sample_size = min(sample_size, MAX_SAMPLE_COMPONENTS // dimensions)
            sample = _to_matrix(_sample(vectors, sample_size), dimensions)
            samples_per_leaf = max(
                leaf_size * len(sample) // max(count, 1), _MIN_LEAF_SAMPLES
            )
            tree = spark.sparkContext.broadcast(
                KMeansTree.fit(sample, branching, samples_per_leaf)
            )

            def assign_leaves(batches):
                for batch in batches:
                    leaves = tree.value.leaves_of(_to_matrix(batch, dimensions))
                    yield batch.append_column("leaf", leaves)

            schema = "vec_id long, vector array<double>, leaf int"
            return cls(
                tree.value, persist_result(vectors.mapInArrow(assign_leaves, schema))
            )

    @property
    def dimensions(self) -> int:
        return self.tree.centres.shape[1]

    def search(
        self, queries: DataFrame, k: int = 10, recall: float = 0.97, probes: int = 256
    ) -> SearchResult:
        """Find the approximate `k` nearest neighbours of each query, excluding its own id.

        `queries` has the same schema and validation rules as the embeddings. About `probes` queries
        are sampled to calibrate the search. Neighbours have `query_id`, `rank` (1-based, ties
        broken by smaller id), `vec_id` and `score` (the exact distance). A query gets fewer than
        `k` only if the index has too few rows. The result is empty if `queries` or the index is.
        """
        if k < 1 or probes < 1 or not 0 < recall <= 1:
            raise ValueError(
                "k and probes must be positive, and recall above 0 and at most 1"
            )
        with work_tables(queries.sparkSession, "neighbours") as persist_result:
            valid_queries = _filter_valid_vectors(queries).filter(
                F.size("vector") == self.dimensions
            )
            valid_queries = materialize(valid_queries, "queries")
            # Ties are broken by smaller id, so duplicates beyond the first k + 1 are never returned.
            rows = top_per_group(
                self.rows, ["vector"], ["vec_id"], k + 1, "copy", "vec_id"
            )
            rows = materialize(rows.drop("copy"), "candidates")
            visits, sample_recall = self._calibrate(
                rows, _sample(valid_queries, probes), k, recall
            )
            log.info(
                "Visiting %d leaves per query gives a recall of %.3f",
                visits,
                sample_recall,
            )
            neighbours = _top_k_neighbours(
                self._visit(rows, valid_queries, k, visits), k
            )
            columns = ["query_id", col("rank").cast("int"), "vec_id", "score"]
            return SearchResult(
                persist_result(neighbours.select(*columns)), visits, sample_recall
            )

    def _calibrate(
        self, rows: DataFrame, probes: pa.Table, k: int, recall: float
    ) -> tuple[int, float]:
        """Run an exact search for `probes`, then increase leaf visits until `recall` is reached."""
        dimensions = self.dimensions
        probe_ids = probes["vec_id"].to_numpy()
        broadcast_probes = rows.sparkSession.sparkContext.broadcast(
            (probe_ids, _to_matrix(probes, dimensions))
        )

        def scan_partition(batches):
            for batch in batches:
                for start in range(0, len(batch), TILE_ROWS):
                    yield _nearest(
                        *broadcast_probes.value, batch.slice(start, TILE_ROWS), k
                    )

        ground_truth = _top_k_neighbours(
            rows.mapInArrow(scan_partition, _CANDIDATE_SCHEMA), k
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        required_visits = np.zeros(len(ground_truth))
        for probe_id, vector in zip(*broadcast_probes.value):
            leaf_ranks = np.argsort(list(self.tree.best_bins(vector))) + 1
            required_visits[query_ids == probe_id] = leaf_ranks[
                leaves[query_ids == probe_id]
            ]
        visits = 1
        while (hits := np.count_nonzero(required_visits <= visits)) < recall * len(
            required_visits
        ):
            visits = math.ceil(1.05 * visits)
        return visits, hits / len(required_visits) if len(required_visits) else 1.0

    def _visit(
        self, rows: DataFrame, queries: DataFrame, k: int, visits: int
    ) -> DataFrame:
        """Return each query's `k` nearest rows from every tile containing a leaf that it visits."""
        spark = rows.sparkSession
        dimensions = self.dimensions
        row_counts = dict(rows.groupBy("leaf").count().collect())
        leaf_sizes = np.array(
            [row_counts.get(leaf, 0) for leaf in range(len(self.tree.leaf_numbers))]
        )
        buckets = arrays.lengths_to_offsets(leaf_sizes)[:-1] // (TILE_ROWS // 2)
        broadcast_routing = spark.sparkContext.broadcast(
            (self.tree, leaf_sizes, buckets)
        )

        def route_queries(batches):
            for batch in batches:
                for i, vector in enumerate(_to_matrix(batch, dimensions)):
                    yield _route_query(
                        batch.slice(i, 1), vector, *broadcast_routing.value, visits, k
                    )

        def search_tile(tile_rows, tile_queries):
            candidates = pa.Table.from_batches(
                _search_leaves(tile_rows, tile_queries, dimensions, k)
            )
            columns = (
                candidates[name].to_numpy() for name in ("query_id", "vec_id", "score")
            )
            return candidates.take(_top_k_indices(*columns, k))

        schema = "vec_id long, vector array<double>, shelf long, leaves array<int>"
        routed_queries = materialize(
            queries.mapInArrow(route_queries, schema), "visits"
        )
        query_counts = dict(routed_queries.groupBy("shelf").count().collect())
        layout = {
            "leaf": np.arange(len(leaf_sizes), dtype=np.int32),
            "shelf": buckets,
            "row_parts": np.bincount(buckets, leaf_sizes).astype(np.int64)[buckets]
            // TILE_ROWS
            + 1,
            "query_parts": [
                query_counts.get(bucket, 0) // TILE_QUERIES + 1 for bucket in buckets
            ],
        }
        # Small enough to broadcast: one row per leaf, bounded by the sample size.
        leaf_layout = spark.createDataFrame(pa.table(layout))
        bucket_layout = spark.createDataFrame(pa.table(layout).drop("leaf")).distinct()
        tiled_rows = _assign_tiles(
            rows.join(broadcast(leaf_layout), "leaf"), "row", "query"
        )
        routed_queries = _assign_tiles(
            routed_queries.join(broadcast(bucket_layout), "shelf"), "query", "row"
        )
        tile_keys = ("shelf", "row_part", "query_part")
        return (
            tiled_rows.groupBy(*tile_keys)
            .cogroup(routed_queries.groupBy(*tile_keys))
            .applyInArrow(search_tile, _CANDIDATE_SCHEMA)
        )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda component: F.abs(component) <= _MAX_COMPONENT)
    is_nonzero = exists("vector", lambda component: component != 0)
    return deduplicate_by_id(vectors.filter(is_finite & is_nonzero), "vec_id", "vector")


def _sample(vectors: DataFrame, size: int) -> pa.Table:
    """Sample about `size` rows by id hash, capped at twice that number."""
    is_sampled = pmod(xxhash64("vec_id"), lit(max(vectors.count(), 1))) < size
    return vectors.filter(is_sampled).orderBy("vec_id").limit(2 * size).toArrow()


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(-1, dimensions)


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        candidates, ["query_id"], ["score", "vec_id"], k, "rank", "vec_id"
    )


def _assign_tiles(df: DataFrame, own: str, other: str) -> DataFrame:
    """Hash-partition rows on the `own` side and replicate them to every partition of `other`."""
    own_part = pmod(xxhash64("vec_id"), f"{own}_parts")
    other_parts = expr(f"explode(sequence(0, {other}_parts - 1))")
    return df.withColumn(f"{own}_part", own_part).withColumn(
        f"{other}_part", other_parts
    )


def _route_query(
    query: pa.RecordBatch,
    vector: np.ndarray,
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    buckets: np.ndarray,
    visits: int,
    k: int,
) -> pa.RecordBatch:
    """Replicate the query once per bucket, with the leaves to search in that bucket.

    Selects more than `visits` leaves if needed to cover `k` rows other than the query itself.
    """
    leaves, row_count = [], 0
    for leaf in tree.best_bins(vector):
        leaves.append(leaf)
        if (row_count := row_count + leaf_sizes[leaf]) > k and len(leaves) >= visits:
            break
    leaves = np.sort(leaves).astype(np.int32)
    starts, counts = arrays.run_starts_and_lengths(
        arrays.run_start_mask(buckets[leaves])
    )
    leaf_lists = pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(counts).astype(np.int32), leaves
    )
    replicas = query.take(np.zeros(len(starts), int))
    return replicas.append_column("shelf", buckets[leaves[starts]]).append_column(
        "leaves", leaf_lists
    )


def _search_leaves(
    rows: pa.Table, queries: pa.Table, dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """For each leaf in a tile, yield the `k` nearest rows for every query routed to it."""
    query_ids = queries["vec_id"].to_numpy()
    vectors = _to_matrix(queries, dimensions)
    query_leaves = pc.list_flatten(queries["leaves"]).to_numpy()
    query_indices = arrays.lengths_to_segment_ids(
        pc.list_value_length(queries["leaves"]).to_numpy()
    )
    row_leaves = rows["leaf"].to_numpy()
    for leaf in np.unique(row_leaves).tolist() or [0]:
        selected = query_indices[query_leaves == leaf]
        yield _nearest(
            query_ids[selected], vectors[selected], rows.filter(row_leaves == leaf), k
        )


def _nearest(
    query_ids: np.ndarray, queries: np.ndarray, rows: pa.Table | pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return each query's `k` nearest rows. Candidates are pruned with a matrix product, allowing
    for rounding error, then reranked by exact distances computed from the vector differences.
    """
    vec_ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows, queries.shape[1])
    sq_norms = (queries * queries).sum(axis=1)[:, None] + (vectors * vectors).sum(
        axis=1
    )
    sq_dists = sq_norms - 2 * queries @ vectors.T
    tolerances = sq_norms * (4 * queries.shape[1] * np.finfo(float).eps)
    is_not_self = query_ids[:, None] != vec_ids
    cutoffs = np.inf
    if len(vec_ids) > k:
        cutoffs = np.partition(
            np.where(is_not_self, sq_dists + tolerances, np.inf), k - 1
        )[:, [k - 1]]
    query_indices, row_indices = np.nonzero(
        is_not_self & (sq_dists - tolerances <= cutoffs)
    )
    scores = np.empty(len(row_indices))
    for chunk in arrays.chunk_by_weight(np.ones(len(row_indices), int), TILE_ROWS):
        scores[chunk] = np.linalg.norm(
            queries[query_indices[chunk]] - vectors[row_indices[chunk]], axis=1
        )
    candidates = {
        "query_id": query_ids[query_indices],
        "vec_id": vec_ids[row_indices],
        "leaf": rows["leaf"].to_numpy()[row_indices],
        "score": scores,
    }
    top_indices = _top_k_indices(
        query_ids[query_indices], vec_ids[row_indices], scores, k
    )
    return pa.record_batch(candidates).take(top_indices)


def _top_k_indices(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    order = np.lexsort((vec_ids, scores, query_ids))
    starts, counts = arrays.run_starts_and_lengths(
        arrays.run_start_mask(query_ids[order])
    )
    return order[arrays.concat_ranges(starts, np.minimum(counts, k))]
