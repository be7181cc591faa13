"""Exact top-k inner-product search, pruned by segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into segments of w components. Given segment means m and standard deviations s,
their squared distance is at least the sum of w((m - m')² + (s - s')²). The inner product is
half of (the sum of squared norms minus the squared distance), so this gives an upper bound on it.
Bounds are applied from coarse to fine, and only candidates that could still reach the top k are
scored exactly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, forall, row_number, transform, when

from stressledger.session import get_shuffle_partitions
from stressledger.sources.scratch import materialize

_MATCH_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))
_INT64_INFO = np.iinfo(np.int64)
_REFINEMENT_FACTOR = 4
_QUERY_BATCH_SIZE = 128
_MAX_CHUNK_SIZE = 1_024

# Above this fraction of unpruned pairs in a chunk, a dense matrix product is faster than gathering.
_DENSE_THRESHOLD = 1 / 32


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or return null if any is not finite."""
    all_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment means and standard deviations at each resolution, coarse to fine.

    Each row is scaled to preserve its vector's norm. The distance between two rows is then a lower
    bound on the vectors' distance, and their inner product an upper bound on that of the vectors.
    """
    levels, width = [], 2
    while width < _REFINEMENT_FACTOR * vectors.shape[1]:
        padded = np.pad(
            vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % width))
        )
        segments = padded.reshape(len(vectors), -1, width)
        levels.insert(
            0, np.sqrt(width) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        )
        if segments.shape[1] <= 2:
            break
        width *= _REFINEMENT_FACTOR
    return levels


def _masked_inner_products(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return a matrix of pairwise inner products, guaranteed valid only where `mask` is true."""
    if np.count_nonzero(mask) > _DENSE_THRESHOLD * mask.size:
        return left @ right.T
    products, (rows, columns) = np.zeros(mask.shape, left.dtype), _mask_to_indices(mask)
    products[rows, columns] = np.einsum("ij,ij->i", left[rows], right[columns])
    return products


def _mask_to_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _compute_exact_scores(
    queries: np.ndarray, vectors: np.ndarray, mask: np.ndarray, max_magnitude: float
) -> np.ndarray:
    """Compute inner products in the fastest dtype that is exact for sums up to `max_magnitude`."""
    dtype = (
        np.float64
        if max_magnitude < 2**52
        else np.int64 if max_magnitude < 2**62 else object
    )
    scores = _masked_inner_products(queries.astype(dtype), vectors.astype(dtype), mask)
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max) if dtype is object else scores
    ).astype(np.int64)


class SegmentIndex:
    """Index over one block of candidates in ascending id order. `n_scored` counts unpruned pairs."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._levels = segment_statistics(vectors)
        self._largest_norm = np.linalg.norm(self._levels[0], axis=1).max()
        self.n_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Return the top k matches for each query, in descending score order.

        Chunks start small and grow, since the first ones establish the pruning thresholds.
        """
        query_levels = segment_statistics(queries)
        magnitudes = self._largest_norm * np.linalg.norm(
            query_levels[0], axis=1, keepdims=True
        )
        query_idx = ids = scores = np.empty(0, np.int64)
        thresholds = np.full((len(queries), 1), _INT64_INFO.min)
        end = 0
        while end < len(self._ids):
            start = end
            end = end + min(end + 4 * k, _MAX_CHUNK_SIZE)
            mask = query_ids[:, None] != self._ids[start:end]
            no_threshold = thresholds == _INT64_INFO.min
            relaxed_thresholds = np.where(
                no_threshold, -np.inf, thresholds - 1e-9 * magnitudes
            )
            for query_level, candidate_level in zip(query_levels, self._levels):
                mask &= (
                    _masked_inner_products(
                        query_level, candidate_level[start:end], mask
                    )
                    >= relaxed_thresholds
                )
            self.n_scored += np.count_nonzero(mask)
            exact_scores = _compute_exact_scores(
                queries, self._vectors[start:end], mask, magnitudes.max()
            )
            # A candidate that ties with the threshold has a larger id, so it loses the tie-break.
            rows, columns = _mask_to_indices(
                mask & ((exact_scores > thresholds) | no_threshold)
            )
            query_idx = np.append(query_idx, rows)
            ids = np.append(ids, self._ids[start + columns])
            scores = np.append(scores, exact_scores[rows, columns])
            order = np.lexsort((ids, ~scores, query_idx))
            ranks = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            top_k = order[ranks < k]
            kth = order[ranks == k - 1]
            thresholds[query_idx[kth], 0] = scores[kth]
            query_idx = query_idx[top_k]
            ids = ids[top_k]
            scores = scores[top_k]
        return pa.table([query_ids[query_idx], ids, scores], schema=_MATCH_SCHEMA)


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Return each table's vectors as a matrix, zero-padded to a common width."""
    columns = [table["vector"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(1, *map(np.max, lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[np.arange(width) < length[:, None]] = column.flatten()
    return matrices


def _dedup_by_id(table: pa.Table, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order, each with its lexicographically smallest vector."""
    ids, indices, counts = np.unique(table["id"], return_index=True, return_counts=True)
    if len(ids) < len(table):
        indices = np.lexsort((*vectors.T[::-1], table["id"].to_numpy()))[
            counts.cumsum() - counts
        ]
    return ids, vectors[indices]


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _MATCH_SCHEMA.empty_table()
    (query_ids, query_vectors), block = map(
        _dedup_by_id, (queries, candidates), _to_padded_matrices(queries, candidates)
    )
    index = SegmentIndex(*block)
    split_points = range(_QUERY_BATCH_SIZE, len(query_ids), _QUERY_BATCH_SIZE)
    batches = zip(
        np.split(query_ids, split_points), np.split(query_vectors, split_points)
    )
    return pa.concat_tables(index.search(*batch, k) for batch in batches)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(vector AS array<long>) AS vector"
    )
    return typed_df.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def top_k_search(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    query_block: int = 16_384,
    candidate_block: int = 65_536,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` of each query's k highest inner products.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. A query never
    matches its own id, and ties go to the smaller id. Rows with a null id, vector or component are
    dropped, and duplicate ids keep the lexicographically smallest vector. Shorter vectors are
    zero-padded, and scores are clamped to the int64 range. If either input is empty, so is the
    result.

    Each pair of a query block and a candidate block forms a tile, and tiles are assigned to tasks
    round-robin. Each side is shuffled once, and the block sizes bound memory use.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates_df.sparkSession
    n_query_blocks = queries_df.count() // query_block + 1
    min_candidate_blocks = -(-spark.sparkContext.defaultParallelism // n_query_blocks)
    n_candidate_blocks = max(
        candidates_df.count() // candidate_block + 1, min_candidate_blocks
    )
    n_tasks = min(n_query_blocks * n_candidate_blocks, get_shuffle_partitions(spark))

    def group_by_tile(
        df: DataFrame, first_tile_expr: str, n_tiles: int, step: int
    ) -> DataFrame:
        tiles_expr = f"sequence({first_tile_expr}, {first_tile_expr} + {(n_tiles - 1) * step}, {step}L)"
        tiled_df = _filter_valid_vectors(df).selectExpr(
            "*", f"explode({tiles_expr}) AS tile"
        )
        tiled_df = tiled_df.withColumn("task", (col("tile") % n_tasks).cast("int"))
        return tiled_df.repartitionById(n_tasks, "task").groupBy("task", "tile")

    grouped_queries = group_by_tile(
        queries_df,
        f"pmod(xxhash64(id), {n_query_blocks}) * {n_candidate_blocks}",
        n_candidate_blocks,
        1,
    )
    grouped_candidates = group_by_tile(
        candidates_df,
        f"pmod(xxhash64(id), {n_candidate_blocks})",
        n_query_blocks,
        n_candidate_blocks,
    )
    matches_df = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = matches_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.where(col("rank") <= k)
