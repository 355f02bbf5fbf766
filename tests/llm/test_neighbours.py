import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from daybook.llm import jobs
from daybook.llm.centroids import CentroidGraph, fit_balanced_centroids
from daybook.llm.neighbours import PostingIndex
from tests.support import make_df, collect_sorted_tuples


def embeddings(spark, rows):
    df = make_df(spark, rows, "vec_id long, embedding array<double>").repartition(3)
    return df.withColumns(
        {name: lit("mine") for name in ("unit", "list", "shard", "rank", "score")}
    )


def brute_force_knn(vectors, query_id, k=5):
    cosines = (
        (vectors * vectors[query_id]).sum(axis=1)
        / np.linalg.norm(vectors, axis=1)
        / np.linalg.norm(vectors[query_id])
    )
    nearest = sorted(
        set(range(len(vectors))) - {query_id},
        key=lambda vec_id: (-cosines[vec_id], vec_id),
    )[:k]
    return {(query_id, vec_id): cosines[vec_id] for vec_id in nearest}


def recall(neighbours, vectors, query_ids):
    ground_truth = {
        pair: score
        for query_id in query_ids
        for pair, score in brute_force_knn(vectors, query_id).items()
    }
    assert len(neighbours) == len(ground_truth)
    hits = [
        (score, ground_truth[query_id, vec_id])
        for query_id, _, vec_id, score in neighbours
        if (query_id, vec_id) in ground_truth
    ]
    assert all(math.isclose(*scores, abs_tol=1e-14) for scores in hits)
    return len(hits) / len(ground_truth)


def make_clustered_vectors(n, seed=0):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(40, 24))[rng.integers(40, size=n)] + 0.5 * rng.normal(
        size=(n, 24)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_graph_finds_nearest_centroid_and_posting_lists_are_balanced():
    vectors = make_clustered_vectors(8_000).astype(np.float32)
    graph = CentroidGraph.of(fit_balanced_centroids(vectors, 300))
    nearest = graph.search(vectors, 8).nodes[::8]
    assert (nearest == (vectors @ graph.centroids.T).argmax(axis=1)).mean() > 0.97
    assert np.bincount(nearest).max() < 3 * 8_000 / 300
    assert len(graph.search(vectors[:3], 1, math.inf).nodes) == 3 * 300


def test_search_probes_few_lists_when_a_third_of_vectors_are_duplicates(spark):
    vectors = make_clustered_vectors(3_000)
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = PostingIndex.build(embeddings_df, list_size=20)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    assert (
        index.postings.select("vec_id").distinct().count()
        == 3_000
        < index.postings.count()
    )
    assert index.layout.shard_size < 200

    calibration = index.calibrate(queries_df, 5, max_queries=60)
    neighbours = collect_sorted_tuples(index.search(queries_df, 5, calibration.ratio))
    assert calibration.list_share < 0.2
    assert recall(neighbours, vectors, range(0, 3_000, 20)) >= 0.95
    assert [row[1:3] for row in neighbours if row[0] == 60] == [
        (1, 0),
        (2, 3),
        (3, 6),
        (4, 9),
        (5, 12),
    ]
    assert [row[2] for row in neighbours if row[0] == 0] == [3, 6, 9, 12, 15]


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (3, [0.0, -1e-300]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = embeddings(
        spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = PostingIndex.build(embeddings_df).search(embeddings_df, 5, 1.0)
    assert collect_sorted_tuples(neighbours_df) == [
        *[(1, 1, 2, 1.0), (1, 2, 3, 0.0)],
        *[(2, 1, 1, 1.0), (2, 2, 3, 0.0)],
        *[(3, 1, 1, 0.0), (3, 2, 2, 0.0)],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = embeddings(spark, rows)
    index = PostingIndex.build(embeddings_df)
    assert (
        index.search(embeddings_df, 5, index.calibrate(embeddings_df, 5).ratio).count()
        == 0
    )


def test_job_meets_recall_target(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    neighbours = collect_sorted_tuples(
        jobs.nearest_embeddings(spark, str(data_dir / "sf0.1")),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    assert (
        recall(
            neighbours,
            np.array(table["embedding"].to_pylist()),
            range(0, len(table), 50),
        )
        >= 0.95
    )
