"""Approximate nearest neighbour search by collision counting in query-centred windows.

Implements query-aware LSH (QALSH; Huang et al., 2015). Each hash function is one random
projection, stored as a sorted array. A vector collides with a query if it lies in a window around
the query's projection. Widening the windows replaces rehashing with a larger radius, and distances
are only computed for vectors that reach the collision threshold.

Vectors and queries are hash-partitioned into blocks by id, so duplicate vectors cause no skew. Each
task searches one block of vectors for one block of queries, and Spark merges the results.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.operators.ordering import top_k_per_group

_TILE_KEY = ("dimensions", "vector_block", "query_block")
# Minimum relative window size, since projections of equal vectors can differ by rounding error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CollisionSettings:
    """Parameters for building and searching the index.

    A window's half-width is `window` times the search radius, which grows by a factor of `growth`.
    `miss_rate` is an approximate upper bound on the probability of missing a true neighbour.
    """

    projections: int = 192
    window: float = 1.4
    growth: float = 1.25
    miss_rate: float = 0.02
    block_rows: int = 8192
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The collision count a vector within the radius reaches with probability ~`1 - miss_rate`."""
        normal = NormalDist()
        collision_prob = 2 * normal.cdf(self.window) - 1
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return max(
            1,
            int(
                self.projections * collision_prob
                + normal.inv_cdf(self.miss_rate) * stddev
            ),
        )


class CollisionIndex:
    """An index of sorted random projections over one block of vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: CollisionSettings
    ):
        self.ids = ids
        self.vectors = vectors
        self.settings = settings
        shape = settings.projections, vectors.shape[1]
        self.directions = np.random.default_rng(settings.seed).standard_normal(shape)
        projected = self.directions @ vectors.T
        self.order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)
        self.places = np.argsort(self.order, axis=1).astype(
            np.min_scalar_type(len(ids))
        )
        self.verified = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
        """Return (query id, vector id, distance) for each query's `k` nearest, excluding itself."""
        centres = self.directions @ queries.T
        radius_bounds = self._sufficient_radii(queries, centres[0], k)
        radii = radius_bounds / 2
        results, pending = [], np.arange(len(queries))
        while len(pending):
            starts, widths = self._windows(centres[:, pending], radii[pending])
            next_pending = []
            for query_idx, start, width in zip(pending, starts, widths, strict=True):
                candidate_mask = (
                    self._collisions(start, width) >= self.settings.threshold
                )
                ids, distances = self._nearest(
                    candidate_mask, query_ids[query_idx], queries[query_idx], k
                )
                expected_count = min(
                    k, np.count_nonzero(self.ids != query_ids[query_idx])
                )
                max_distance = (
                    distances.max(initial=0) if len(ids) == expected_count else np.inf
                )
                if max_distance <= radii[query_idx]:
                    results += zip(
                        [query_ids[query_idx]] * len(ids), ids, distances, strict=True
                    )
                else:
                    next_radius = max(
                        radii[query_idx] * self.settings.growth, np.finfo(float).tiny
                    )
                    radii[query_idx] = min(next_radius, max_distance)
                    next_pending.append(query_idx)
            pending = np.array(next_pending, np.int64)
        return results

    def _sufficient_radii(
        self, queries: np.ndarray, centres: np.ndarray, k: int
    ) -> np.ndarray:
        """Bound each query's search radius using the vectors adjacent to it in the first projection."""
        count = min(k + 1, len(self.ids))
        starts = np.searchsorted(self.sorted[0], centres) - count // 2
        starts = np.clip(starts, 0, len(self.ids) - count)
        adjacent = (
            self.vectors[self.order[0, starts + offset]] for offset in range(count)
        )
        return np.max(
            [np.linalg.norm(vectors - queries, axis=1) for vectors in adjacent], axis=0
        )

    def _windows(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window's start index and length for each query and projection."""
        half_width = self.settings.window * radii + _ROUNDING_TOLERANCE * np.abs(
            centres
        ).max(axis=0)
        projections = list(zip(self.sorted, centres, strict=True))
        starts = np.array(
            [
                values.searchsorted(centre - half_width, "left")
                for values, centre in projections
            ]
        )
        ends = np.array(
            [
                values.searchsorted(centre + half_width, "right")
                for values, centre in projections
            ]
        )
        return starts.T.astype(self.places.dtype), (ends - starts).T.astype(
            self.places.dtype
        )

    def _collisions(self, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        # Positions are unsigned, so those before the window start wrap around and also fail the check.
        in_window = self.places - starts[:, None] < widths[:, None]
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(starts))
        )

    def _nearest(
        self, candidate_mask: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(candidate_mask & (self.ids != query_id))
        self.verified += len(indices)
        distances = np.linalg.norm(self.vectors[indices] - query, axis=1)
        top_k = np.lexsort((self.ids[indices], distances))[:k]
        return self.ids[indices[top_k]], distances[top_k]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: CollisionSettings = CollisionSettings(),
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, `rank`, `vec_id` and `distance`. Both inputs need `vec_id` and `embedding`;
    other columns are ignored. Distances are exact, Euclidean and in double precision, and ties go
    to the smaller id. A query never matches its own id or a vector of a different dimension, and
    gets all candidates if there are fewer than `k`.

    A row is dropped if its id is null, or if its vector is null, empty, all zeros or contains a
    null or non-finite value. Duplicate ids are deduplicated by keeping the smallest vector.
    """
    vectors, queries = _select_valid_vectors(vectors), _select_valid_vectors(queries)
    num_vector_blocks, num_query_blocks = (
        df.count() // settings.block_rows + 1 for df in (vectors, queries)
    )

    def search_tile(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        results = []
        if len(vector_table) and len(query_table):
            results = CollisionIndex(*_to_numpy_arrays(vector_table), settings).search(
                *_to_numpy_arrays(query_table), k
            )
        fields = {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "distance": pa.float64(),
        }
        return pa.Table.from_struct_array(pa.array(results, pa.struct(fields)))

    tiled_vectors = _replicate_to_tiles(
        vectors, "vector_block", num_vector_blocks, "query_block", num_query_blocks
    )
    tiled_queries = _replicate_to_tiles(
        queries, "query_block", num_query_blocks, "vector_block", num_vector_blocks
    )
    tiles = tiled_vectors.groupBy(*_TILE_KEY).cogroup(tiled_queries.groupBy(*_TILE_KEY))
    candidates = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, distance double"
    )
    ranked = top_k_per_group(candidates, k, ["distance", "vec_id"], by=["query_id"])
    return ranked.select("query_id", "rank", "vec_id", "distance")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists(vector, lambda value: value != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.groupBy(F.col("vec_id").cast("bigint").alias("id")).agg(
        F.min(vector).alias("vector")
    )


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row to a block and replicate it once per block of the other table."""
    return df.select(
        "id",
        "vector",
        F.size("vector").alias("dimensions"),
        F.pmod(F.hash("id"), F.lit(num_blocks)).alias(block_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
            other_block_col
        ),
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)
