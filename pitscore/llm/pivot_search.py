"""Exact top-k inner-product search over integer vectors, using a pivot-distance index.

The index is iDistance (Jagadish et al., TODS 2005): each vector x is keyed by its nearest pivot p
and its distance to that pivot. For a query q, the triangle inequality gives
d(q, x) >= |d(q, p) - d(x, p)|. Since 2 <q, x> = |q|^2 + |x|^2 - d(q, x)^2, this yields an upper
bound on the score of every vector in an annulus.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pitscore.llm.frames import checkpoint_and_free_shuffles
from pitscore.llm.words import sizes_to_run_ids, concat_ranges
from pitscore.runtime import materialize_with_metrics

_NO_MIN_SCORE = -(2**63)
_MAX_PIVOTS = 1024
_ANNULUS_ROWS = 256
_QUERY_BATCH_ROWS = 512
_QUERY_BATCH_SCHEMA = (
    "pivot long, pack array<struct<vec_id long, vector array<long>, floor long>>"
)
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if non-finite or too large to score."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**32, floor(x)))


class PivotIndex:
    """An index over all valid rows of ``vec_id`` and ``vector`` (an integer array).

    Only the pivots are fitted on a sample, of at most ``sample_rows`` rows; they affect performance
    but never results. Each pivot's vectors are split into shards of about ``shard_rows`` rows,
    sorted by distance, so skew from many identical vectors is spread across tasks.

    A candidate or query row is dropped if its id, vector or any component is null, or if its scores
    could overflow 64 bits. Shorter vectors are zero-padded. Rows with the same id are deduplicated
    by keeping the smallest vector. Other columns are ignored, and an empty vector or query table
    produces empty output.
    """

    def __init__(
        self, vectors: DataFrame, sample_rows: int = 10_000, shard_rows: int = 4096
    ):
        valid_df, metrics = materialize_with_metrics(
            _get_valid_vectors(vectors), rows=F.count("*")
        )
        sample = (
            valid_df.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()["vector"]
        )
        num_pivots = min(math.isqrt(metrics["rows"]) // 8 + 1, _MAX_PIVOTS)
        pivots = _fit_k_means(_to_matrix(sample.combine_chunks()), num_pivots)

        assigned_df = checkpoint_and_free_shuffles(
            valid_df.mapInArrow(
                partial(_assign_nearest_pivot, pivots),
                "vec_id long, vector array<long>, pivot long, distance double, square double",
            )
        )
        aggregates = F.count("*"), F.min("distance"), F.max("distance"), F.max("square")
        cell_stats = np.zeros((len(pivots), len(aggregates)))
        for pivot, *stats in assigned_df.groupBy("pivot").agg(*aggregates).collect():
            cell_stats[pivot] = stats
        self._cells = _CellStats(pivots, *cell_stats.T)
        shard_counts = np.ceil(cell_stats[:, 0] / shard_rows).astype(int).tolist()
        self._shard_count = lit(shard_counts)[col("pivot").cast("int")]
        members = sort_array(collect_list(struct("distance", "vec_id", "vector")))
        shard = pmod(xxhash64("vec_id"), self._shard_count).cast("int").alias("shard")
        self._shards = checkpoint_and_free_shuffles(
            assigned_df.groupBy("pivot", shard).agg(members.alias("members"))
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties are broken by the smaller id, and the vector with the query's own id is excluded. A
        first pass scans one shard of the nearest pivot to get a lower bound on each query's k-th
        score. A second pass prunes the pivots and annuli that cannot reach that bound.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        valid_queries_df = checkpoint_and_free_shuffles(_get_valid_vectors(queries))
        unbounded = lit(_NO_MIN_SCORE)
        lower_bounds_df = (
            self._visit(
                valid_queries_df.withColumn("floor", unbounded), k, nearest_only=True
            )
            .groupBy(col("query_id").alias("vec_id"))
            .agg(when(F.count("*") == k, F.min("score")).alias("floor"))
        )
        lower_bound = coalesce("floor", unbounded)
        bounded_queries_df = valid_queries_df.join(
            lower_bounds_df, "vec_id", "left"
        ).withColumn("floor", lower_bound)
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            self._visit(bounded_queries_df, k, nearest_only=False)
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )

    def _visit(self, queries: DataFrame, k: int, nearest_only: bool) -> DataFrame:
        """Route query batches to shards and return each query's top ``k`` hits per shard."""
        single_shard = pmod(F.hash("pack.vec_id"), self._shard_count)
        all_shards = explode(sequence(lit(0), self._shard_count - 1))
        return (
            queries.mapInArrow(
                partial(_route_queries, self._cells, nearest_only), _QUERY_BATCH_SCHEMA
            )
            .withColumn("shard", single_shard if nearest_only else all_shards)
            .join(self._shards, ["pivot", "shard"])
            .mapInArrow(partial(_scan_shards, self._cells, k), _HIT_SCHEMA)
        )


@dataclass(frozen=True)
class _CellStats:
    """Per-pivot statistics: vector count, min and max distance, and max squared norm."""

    pivots: np.ndarray
    rows: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    square: np.ndarray


def score_upper_bound(
    query_sq_norm, distance, inner_radius, outer_radius, max_sq_norm, pivot_sq_norm
):
    """Return an upper bound on scores in an annulus, for a query at ``distance`` from its pivot."""
    gap = np.maximum(np.maximum(inner_radius - distance, distance - outer_radius), 0)
    tolerance = 1e-6 * (query_sq_norm + max_sq_norm + pivot_sq_norm)
    return (query_sq_norm + max_sq_norm - gap**2) / 2 + tolerance


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    valid_df = typed_df.filter(col("vec_id").isNotNull() & (sq_norm < 9e18))
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), dtype=np.int64)
    matrix[sizes_to_run_ids(sizes), concat_ranges(0, sizes)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=float).sum(axis=1)


def _products(left: np.ndarray, right: np.ndarray, dtype: type = float) -> np.ndarray:
    width = min(left.shape[1], right.shape[1])
    return left[:, :width].astype(dtype) @ right[:, :width].astype(dtype).T


def _pivot_distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        _squared_norms(matrix)[:, None]
        + _squared_norms(pivots)
        - 2 * _products(matrix, pivots)
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _fit_k_means(sample: np.ndarray, count: int, num_iterations: int = 5) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, 0))
    pivots = sample[:count].astype(float)
    for _ in range(num_iterations):
        nearest = _pivot_distances(sample, pivots).argmin(axis=1)
        pivots = np.stack(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start : start + _QUERY_BATCH_ROWS]
            for start in range(0, len(batch), _QUERY_BATCH_ROWS)
        )


def _assign_nearest_pivot(
    pivots: np.ndarray, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(rows):
        matrix = _to_matrix(batch["vector"])
        distances = _pivot_distances(matrix, pivots)
        yield (
            batch.append_column("pivot", pa.array(distances.argmin(axis=1)))
            .append_column("distance", pa.array(distances.min(axis=1)))
            .append_column("square", pa.array(_squared_norms(matrix)))
        )


def _route_queries(
    cells: _CellStats, nearest_only: bool, queries: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, for each pivot, batches of the queries that must probe it."""
    cell_bounds = cells.inner, cells.outer, cells.square, _squared_norms(cells.pivots)
    for batch in _split_batches(queries):
        matrix = _to_matrix(batch["vector"])
        distances = _pivot_distances(matrix, cells.pivots)
        if nearest_only:
            probe_mask = distances.argmin(axis=1)[:, None] == np.arange(
                len(cells.pivots)
            )
        else:
            upper_bounds = score_upper_bound(
                _squared_norms(matrix)[:, None], distances, *cell_bounds
            )
            probe_mask = upper_bounds >= batch["floor"].to_numpy()[:, None]
        for pivot in np.flatnonzero(probe_mask.any(axis=0) & (cells.rows > 0)):
            query_batch = batch.filter(probe_mask[:, pivot]).to_struct_array()
            query_batches = pa.ListArray.from_arrays([0, len(query_batch)], query_batch)
            yield pa.record_batch({"pivot": [pivot], "pack": query_batches})


def _scan_shards(
    cells: _CellStats, k: int, visits: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in visits:
        for pivot, query_batch, members in zip(
            batch["pivot"], batch["pack"], batch["members"]
        ):
            yield search_shard(
                cells.pivots[[pivot.as_py()]], query_batch.values, members.values, k
            )


def search_shard(
    pivot: np.ndarray, pack: pa.StructArray, members: pa.StructArray, k: int
) -> pa.RecordBatch:
    """Return each query's top k hits in a shard.

    Annuli are scanned outwards and then inwards, starting at the query's distance from the pivot.
    """
    query_ids, member_ids = (
        structs.field("vec_id").to_numpy() for structs in (pack, members)
    )
    queries, vectors = (
        _to_matrix(structs.field("vector")) for structs in (pack, members)
    )
    query_sq_norms = _squared_norms(queries)
    sq_norms = _squared_norms(vectors)
    radii = members.field("distance").to_numpy()
    distances = _pivot_distances(queries, pivot)[:, 0]
    # Doubles are faster, and exact as long as no sum exceeds 2**53.
    dtype = float if query_sq_norms.max() * sq_norms.max() < 2.0**104 else np.int64

    starts = np.arange(0, len(member_ids), _ANNULUS_ROWS)
    query_positions = np.minimum(np.searchsorted(radii, distances), len(member_ids) - 1)
    outward_scan = [
        (start, query_positions < start + _ANNULUS_ROWS) for start in starts
    ]
    inward_scan = [(start, ~scanned) for start, scanned in reversed(outward_scan)]
    top_scores = np.repeat(pack.field("floor").to_numpy()[:, None], k, axis=1)
    candidates = []
    for start, query_mask in outward_scan + inward_scan:
        annulus = slice(start, start + _ANNULUS_ROWS)
        bounds = (
            radii[start],
            radii[annulus][-1],
            sq_norms[annulus].max(),
            _squared_norms(pivot),
        )
        active = np.flatnonzero(
            query_mask
            & (
                score_upper_bound(query_sq_norms, distances, *bounds)
                >= top_scores[:, 0]
            )
        )
        scores = _products(queries[active], vectors[annulus], dtype).astype(np.int64)
        not_self = query_ids[active, None] != member_ids[annulus]
        merged_scores = np.hstack(
            [top_scores[active], np.where(not_self, scores, _NO_MIN_SCORE)]
        )
        top_scores[active] = np.partition(merged_scores, -k, axis=1)[:, -k:]
        rows, columns = np.nonzero(not_self & (scores >= top_scores[active, :1]))
        candidates.append(
            np.stack(
                [active[rows], member_ids[annulus][columns], scores[rows, columns]]
            )
        )

    query_index, vec_id, score = np.hstack(candidates)
    order = np.lexsort((vec_id, -score, query_index))
    top_k = order[concat_ranges(0, np.bincount(query_index)) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[query_index[top_k]],
            "vec_id": vec_id[top_k],
            "score": score[top_k],
        }
    )
