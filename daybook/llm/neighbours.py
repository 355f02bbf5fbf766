"""Approximate nearest neighbour search by cosine similarity, over balanced posting lists (Chen et al., 2021).

Only the centroids and their graph are held in memory. Every vector is stored in the posting list of its
nearest centroid, and boundary vectors are replicated to several lists. A query probes the lists whose centroids
are within a distance ratio of its nearest one; that ratio is calibrated against brute-force search. Lists are
partitioned into equal-sized shards, so an oversized list is searched by several tasks, and a query is routed
once to each shard it needs.

Rows are ignored if their id is null, or if their vector is null, is zero, contains a null or non-finite
component, or differs from the most common dimension. Rows that share an id are deduplicated to one vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    col,
    desc,
    greatest,
    mode,
    row_number,
    size,
    xxhash64,
)

from daybook.llm.arrays import Ragged, ShardLayout, indices_within_runs, run_offsets
from daybook.llm.centroids import MAX_CELLS, CentroidGraph, fit_balanced_centroids
from daybook.llm.tasks import Columns, map_batches, map_slices, slice_batches
from daybook.runtime.session import shuffle_partitions
from daybook.runtime.workspace import new_folder, stored

# A query probes at least this many lists, regardless of their distance.
MIN_LISTS = 8
_PRUNING_RATIOS = (*(1 + 0.02 * 1.15**step for step in range(48)), math.inf)
_SLICE_BYTES = 1 << 20
_MAX_SHARD_BYTES = 32 << 20
# Floating-point rounding in a matrix product varies by position, but by less than this.
_ROUNDING_TOLERANCE = 1e-12
_PAIRS_SCHEMA = "query_id long, vec_id long, score double"


class Calibration(NamedTuple):
    """A pruning ratio, its recall against brute-force search, and the average fraction of lists probed per query."""

    ratio: float
    recall: float
    list_share: float


@dataclass(frozen=True)
class PostingIndex:
    """An index of stored unit ``vectors`` and their ``postings``, with the centroid graph and shard layout."""

    vectors: DataFrame
    postings: DataFrame
    graph: Broadcast
    layout: ShardLayout
    dimension: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        list_size: int = 256,
        max_replicas: int = 8,
        replica_ratio: float = 1.15,
        max_sample_bytes: int = 64 << 20,
    ) -> "PostingIndex":
        """Index each ``embedding`` by ``vec_id``, fitting the centroids on a sample of up to ``max_sample_bytes``."""
        spark = embeddings.sparkSession
        folder = new_folder(spark, "index")
        dimension = (
            _filter_valid_embeddings(embeddings)
            .agg(mode(size("embedding"), deterministic=True))
            .first()[0]
            or 1
        )
        vectors = stored(_unit_vectors(embeddings, dimension), f"{folder}/vectors")
        n_vectors = vectors.count()
        sample = _to_matrix(
            _sample(vectors, n_vectors, max(max_sample_bytes // (8 * dimension), 1))[
                "unit"
            ],
            dimension,
        )
        n_lists = max(
            min(max(n_vectors // list_size, math.isqrt(n_vectors)), len(sample) // 8), 1
        )
        graph = spark.sparkContext.broadcast(
            CentroidGraph.of(fit_balanced_centroids(sample.astype(np.float32), n_lists))
        )

        def assign_lists(batch: pa.RecordBatch) -> Columns:
            assignments = graph.value.assign(
                _to_matrix(batch["unit"], dimension), max_replicas, replica_ratio
            )
            return batch.take(assignments.rows).append_column("list", assignments.nodes)

        assigned = map_slices(
            vectors,
            "unit",
            assign_lists,
            "list long, vec_id long, unit binary",
            _SLICE_BYTES,
        )
        postings = stored(assigned, f"{folder}/postings")
        list_counts = postings.groupBy("list").count().toArrow()
        sizes = np.zeros(len(graph.value.centroids), np.int64)
        sizes[list_counts["list"].to_numpy()] = list_counts["count"].to_numpy()
        target_shard_size = max(
            int(sizes.sum()) // (4 * shuffle_partitions(spark)), list_size
        )
        layout = ShardLayout.of(
            sizes, min(target_shard_size, _MAX_SHARD_BYTES // (8 * dimension) + 1)
        )
        return cls(vectors, postings, graph, layout, dimension)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.98,
        max_queries: int = 256,
    ) -> Calibration:
        """Find the lowest pruning ratio that reaches ``target_recall`` on a sample of up to ``max_queries`` queries.

        The ground truth is a brute-force search over all indexed vectors.
        """
        unit_queries = _unit_vectors(queries, self.dimension)
        sample = _sample(unit_queries, queries.count(), max_queries)
        query_ids = sample["vec_id"].to_numpy()
        query_vectors = _to_matrix(sample["unit"], self.dimension)
        dimension = self.dimension

        def search_brute_force(batch: pa.RecordBatch) -> Columns:
            batch = _drop_excess_duplicates(
                batch.append_column("list", np.zeros(len(batch), np.int64)), k
            )
            return _select_top_k(
                _top_k_candidates(
                    query_ids,
                    query_vectors,
                    batch["vec_id"].to_numpy(),
                    _to_matrix(batch["unit"], dimension),
                    k,
                ),
                k,
            )

        ground_truth = _rank_top_k(
            map_slices(
                self.vectors, "unit", search_brute_force, _PAIRS_SCHEMA, _SLICE_BYTES
            ),
            k,
        )
        true_postings = (
            self.postings.join(broadcast(ground_truth), "vec_id")
            .select("query_id", "rank", "list")
            .toArrow()
        )
        if not len(true_postings):
            return Calibration(math.inf, 1.0, 1.0)
        rows = np.searchsorted(query_ids, true_postings["query_id"].to_numpy())
        n_lists = len(self.graph.value.centroids)
        neighbour_keys = rows * k + true_postings["rank"].to_numpy()
        probe_keys = rows * n_lists + true_postings["list"].to_numpy()
        for ratio in _PRUNING_RATIOS:
            probes = self.graph.value.search(
                query_vectors, max(MIN_LISTS, k + 1), ratio
            )
            retrieved = neighbour_keys[
                np.isin(probe_keys, probes.rows * n_lists + probes.nodes)
            ]
            recall = len(np.unique(retrieved)) / len(np.unique(neighbour_keys))
            if recall >= target_recall:
                break
        return Calibration(ratio, recall, len(probes.rows) / (len(query_ids) * n_lists))

    def search(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query, excluding its own id.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the cosine similarity in double precision.
        Ties are broken by the smaller ``vec_id``.
        """
        graph = self.graph
        layout = self.layout
        dimension = self.dimension

        def assign_shards(batch: pa.RecordBatch) -> Columns:
            return batch.append_column(
                "shard",
                layout.place(batch["list"].to_numpy(), batch["draw"].to_numpy()),
            )

        def route_queries(batch: pa.RecordBatch) -> Columns:
            probes = graph.value.search(
                _to_matrix(batch["unit"], dimension), max(MIN_LISTS, k + 1), ratio
            )
            shards = layout.shards(probes.nodes)
            routing_keys = probes.rows[shards.owners] << 32 | shards.values
            order = np.argsort(routing_keys)
            probe_lists = Ragged(
                probes.nodes[shards.owners][order], run_offsets(routing_keys[order])
            )
            routing_keys = routing_keys[order][probe_lists.offsets[:-1]]
            routed = batch.take(routing_keys >> 32).append_column(
                "shard", routing_keys & 0xFFFFFFFF
            )
            return routed.append_column("lists", probe_lists.to_binary())

        hashed = self.postings.withColumn("draw", xxhash64("vec_id"))
        postings = map_slices(
            hashed,
            "unit",
            assign_shards,
            "shard long, vec_id long, unit binary, list long",
            _SLICE_BYTES,
        )
        unit_queries = _unit_vectors(queries, dimension)
        routed_queries = map_slices(
            unit_queries,
            "unit",
            route_queries,
            "shard long, vec_id long, unit binary, lists binary",
            1 << 15,
        )
        combined = postings.unionByName(routed_queries, allowMissingColumns=True)
        sort_key = (2 * col("shard") + col("lists").isNotNull().cast("long")).alias(
            "run"
        )
        ordered = (
            combined.select("*", sort_key)
            .repartition("shard")
            .sortWithinPartitions("run")
        )
        pairs = map_batches(
            ordered,
            lambda batches: _search_shards(batches, dimension, k),
            _PAIRS_SCHEMA,
        )
        return _rank_top_k(pairs.distinct(), k)


class _Shard:
    """The postings of one shard, sorted by posting list."""

    def __init__(self, postings: pa.RecordBatch, dimension: int, k: int) -> None:
        postings = _drop_excess_duplicates(postings, k)
        self._lists = postings["list"].to_numpy()
        self._ids = postings["vec_id"].to_numpy()
        self._vectors = _to_matrix(postings["unit"], dimension)
        self._k = k

    def search(self, query_batch: pa.RecordBatch) -> Columns:
        """Return the top ``k`` candidates for each query from the posting lists it probes."""
        query_ids = query_batch["vec_id"].to_numpy()
        queries = _to_matrix(query_batch["unit"], self._vectors.shape[1])
        probe_lists = Ragged.from_binary(query_batch["lists"], np.int64)
        order, pairs = np.argsort(probe_lists.values), []
        for start, end in pairwise(run_offsets(probe_lists.values[order])):
            list_id = probe_lists.values[order[start]]
            query_rows = probe_lists.owners[order[start:end]]
            list_slice = slice(*np.searchsorted(self._lists, [list_id, list_id + 1]))
            pairs += _top_k_candidates(
                query_ids[query_rows],
                queries[query_rows],
                self._ids[list_slice],
                self._vectors[list_slice],
                self._k,
            )
        return _select_top_k(pairs, self._k)


def _search_shards(
    batches: Iterator[pa.RecordBatch], dimension: int, k: int
) -> Iterator[Columns]:
    """Search one shard at a time: load its postings (an even ``run``), then stream its queries (the next ``run``)."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch["run"].to_numpy()))
    )
    shard_by_run = {}
    for run, run_batches in groupby(slices, lambda batch: batch["run"][0].as_py()):
        if run % 2 == 0:
            shard_by_run = {
                run + 1: _Shard(pa.concat_batches(list(run_batches)), dimension, k)
            }
        elif run in shard_by_run:
            yield from map(
                shard_by_run[run].search,
                slice_batches(run_batches, "unit", _SLICE_BYTES),
            )


def _top_k_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> list[tuple]:
    """Return (query ids, ids, scores) covering each query's top ``k``. Identical vectors get identical scores."""
    pairs = []
    chunk_size = max(MAX_CELLS // max(len(ids), 1), 1)
    for start in range(0, len(queries) if len(ids) else 0, chunk_size):
        chunk_ids = query_ids[start : start + chunk_size]
        chunk = queries[start : start + chunk_size]
        cosines = chunk @ vectors.T
        cutoff_index = max(len(ids) - k - 1, 0)
        rows, columns = np.nonzero(
            cosines
            >= np.partition(cosines, cutoff_index)[:, cutoff_index, None]
            - _ROUNDING_TOLERANCE
        )
        is_not_self = chunk_ids[rows] != ids[columns]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
        pairs.append(
            (
                chunk_ids[rows],
                ids[columns],
                (chunk[rows] * vectors[columns]).sum(axis=1),
            )
        )
    return pairs


def _select_top_k(pairs: list[tuple], k: int) -> Columns:
    empty_columns = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    query_ids, ids, scores = map(
        np.concatenate, zip(empty_columns, *pairs, strict=True)
    )
    order = np.lexsort((ids, -scores, query_ids))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(query_ids[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[is_first]
    order = order[indices_within_runs(query_ids[order]) < k]
    return {"query_id": query_ids[order], "vec_id": ids[order], "score": scores[order]}


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    return pairs.select("query_id", rank, "vec_id", "score").where(col("rank") <= k)


def _drop_excess_duplicates(postings: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Sort by posting list, keeping the ``k + 1`` smallest ids among identical vectors in each list.

    Only the ``k`` smallest can be returned; the extra row allows for excluding the query's own id.
    """
    group_keys = (
        postings["list"].to_numpy() << 32
        | postings["unit"].dictionary_encode().indices.to_numpy()
    )
    order = np.lexsort((postings["vec_id"].to_numpy(), group_keys))
    return postings.take(order[indices_within_runs(group_keys[order]) <= k])


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding")
    typed = embeddings.select(
        col("vec_id").cast("long"), vector.cast("array<double>")
    ).toDF("vec_id", "embedding")
    # Spark orders NaN above infinity, so the upper bound on max_abs also rejects NaN.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = size(array_compact(vector)) == size(vector)
    return typed.where(
        col("vec_id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


def _unit_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    def normalise(batch: pa.RecordBatch) -> Columns:
        vectors = batch["embedding"].flatten().to_numpy().reshape(-1, dimension)
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        normalised = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).ravel()
        return {
            "vec_id": batch["vec_id"],
            "unit": Ragged(
                normalised, np.arange(len(batch) + 1) * dimension
            ).to_binary(),
        }

    valid_embeddings = _filter_valid_embeddings(embeddings).where(
        size("embedding") == dimension
    )
    deduped = valid_embeddings.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return map_batches(
        deduped, lambda batches: map(normalise, batches), "vec_id long, unit binary"
    )


def _sample(vectors: DataFrame, max_input_rows: int, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` rows deterministically by id hash, and return them sorted by id."""
    id_hash = xxhash64("vec_id")
    sampled = vectors.where(
        id_hash / 2.0**64 + 0.5 <= 1.2 * sample_size / max(max_input_rows, 1)
    )
    return sampled.orderBy(id_hash).limit(sample_size).toArrow().sort_by("vec_id")


def _to_matrix(
    binary_vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    return Ragged.from_binary(binary_vectors, np.float64).values.reshape(-1, dimension)
