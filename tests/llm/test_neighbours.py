"""Test approximate nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dbvitals.llm import jobs
from dbvitals.llm.neighbours import (
    CollisionIndex,
    CollisionSettings,
    nearest_neighbours,
)
from tests.llm.corpora import create_df_with_conflicting_columns
from tests.rows import values


def embeddings(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float32()))
    return create_df_with_conflicting_columns(spark, vec_id=ids, embedding=vectors)


def compute_recall(results, vectors):
    """Compute recall@10 for (query_id, vec_id, distance) rows whose IDs index into `vectors`."""
    hits = []
    for query_id in {row[0] for row in results}:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        retrieved = {row[1]: row[2] for row in results if row[0] == query_id}
        assert len(retrieved) == 10
        assert list(retrieved.values()) == pytest.approx(
            distances[list(retrieved)], abs=1e-12
        )
        hits += [
            vec_id in retrieved for vec_id in np.argsort(distances, kind="stable")[:10]
        ]
    return np.mean(hits)


def test_index_prunes_most_distance_computations():
    vectors = np.random.default_rng(1).standard_normal((8000, 32))
    index = CollisionIndex(np.arange(8000), vectors, CollisionSettings())
    assert (
        compute_recall(index.search(np.arange(50), vectors[:50], 10), vectors) >= 0.97
    )
    assert index.verified < 0.15 * 50 * 8000


def test_recall_on_sample_dataset(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    result_df = jobs.nearest_embeddings(spark, str(data_root / "sf0.1"))
    rows = values(result_df, "query_id", "vec_id", "score")
    assert {row[0] for row in rows} == set(range(0, len(table), 100))
    assert compute_recall(rows, np.array(table["embedding"].to_pylist())) >= 0.97


def test_merges_blocks_with_mixed_scales_and_duplicate_vectors(cluster):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((900, 8)) * 10.0 ** rng.integers(-9, 9, (900, 1))
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = embeddings(cluster, list(enumerate(vectors.tolist())))
    queries_df = vectors_df.filter("vec_id < 250")
    result_df = nearest_neighbours(
        vectors_df, queries_df, 10, CollisionSettings(block_rows=100)
    )
    assert (
        compute_recall(values(result_df, "query_id", "vec_id", "distance"), vectors)
        >= 0.97
    )
    assert values(result_df.filter("query_id = 3"), "vec_id", by="rank") == [
        0,
        *range(6, 31, 3),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    rows = [
        (1, [1, 0]),
        (2, [1, 3]),
        (2, [1, 3]),
        (3, [1, -3]),
        (4, [1, 0, 0]),
        (None, [1, 0]),
    ]
    vectors_df = embeddings(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)")
    )
    assert values(result_df, *result_df.columns) == [(1, 1, 2, 3.0), (1, 2, 3, 3.0)]
    assert nearest_neighbours(embeddings(spark, []), vectors_df).isEmpty()
    assert nearest_neighbours(vectors_df, embeddings(spark, [])).isEmpty()
