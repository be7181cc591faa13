from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from stressledger.llm import jobs
from stressledger.llm.vector_search import (
    SegmentIndex,
    segment_statistics,
    top_k_search,
)
from stressledger.sources.tables import create_local_dataframe
from tests.llm.corpus import read_table_rows, write_corpus


def brute_force_knn(queries: dict, candidates: dict, k: int) -> list[tuple]:
    neighbors = []
    for query_id, query in sorted(queries.items()):
        scores = {
            i: sum(a * b for a, b in zip(query, vector))
            for i, vector in candidates.items()
        }
        scores = {
            i: min(max(score, -(2**63)), 2**63 - 1) for i, score in scores.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        neighbors += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)
        ]
    return neighbors


@pytest.mark.parametrize("n_components", [1, 3, 64, 100])
def test_lower_bounds_tighten_per_level_and_never_exceed_true_distance(n_components):
    vectors = np.random.default_rng(1).integers(-500, 500, (200, n_components))
    levels = [*segment_statistics(vectors), vectors]
    distances = [np.linalg.norm(level - level[0], axis=1) for level in levels]
    assert (np.diff(distances, axis=0) > -1e-6).all()


def test_prunes_most_candidates_before_scoring():
    vectors = (
        np.random.default_rng(2)
        .normal(0, 30, (20_000, 64))
        .cumsum(axis=1)
        .astype(np.int64)
    )
    index = SegmentIndex(np.arange(len(vectors)), vectors)
    ids = index.search(np.array([0]), vectors[:1], 10)["vec_id"]
    assert (
        ids.to_pylist() == (1 + np.argsort(-(vectors[1:] @ vectors[0]))[:10]).tolist()
    )
    assert index.n_scored < len(vectors) / 50


@pytest.mark.parametrize("scale", [1, 2**21, 2**25])
def test_scores_are_exact_beyond_float_precision(scale):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-9, 10, (40, 16)).cumsum(axis=1).repeat(50, axis=0) * scale
    vectors = rng.permutation(vectors + rng.integers(0, 2, vectors.shape))
    actual = SegmentIndex(np.arange(len(vectors)), vectors).search(
        np.arange(20), vectors[:20], 5
    )
    vectors_by_id = dict(enumerate(vectors.tolist()))
    expected = brute_force_knn(
        {i: vectors_by_id[i] for i in range(20)}, vectors_by_id, 5
    )
    assert list(zip(*actual.to_pydict().values())) == [
        (q, i, score) for q, _, i, score in expected
    ]


def test_job_matches_brute_force(spark, sample_dir, tmp_path):
    rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    rows += [(-100, [0.5] * 64), (-200, None), (-300, [nan] * 64), (-1, [inf] * 64)]
    rows += [(-2, [1, None])]
    rows += [
        (-400, [0.0] * 64),
        (None, [1.0] * 64),
        *((-i, rows[0][1]) for i in range(3, 30)),
    ]
    vectors = {
        vec_id: [floor(1_024 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and isfinite(x) for x in vector)
    }
    queries = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 100 == 0
    }
    actual = jobs.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=rows)
    ).collect()
    assert sorted(actual) == brute_force_knn(queries, vectors, 10)


def test_small_blocks_with_ties_match_brute_force(spark):
    vectors = dict(
        enumerate(np.random.default_rng(3).integers(-1, 2, (600, 5)).tolist())
    )
    rows = [(vec_id, vector, "x", "y") for vec_id, vector in vectors.items()]
    df = create_local_dataframe(
        spark, rows, "vec_id long, vector array<int>, score string, id string"
    )
    actual_df = top_k_search(
        df.where("vec_id < 40"), df, 3, query_block=7, candidate_block=90
    )
    assert sorted(actual_df.collect()) == brute_force_knn(
        {i: vectors[i] for i in range(40)}, vectors, 3
    )


def test_handles_duplicate_ids_ragged_vectors_and_score_overflow(spark):
    vectors = {1: [1, 2], 2: [3], 3: [], 4: [2**62, 2**62, 1], 5: [-(2**62), 7]}
    rows = [*vectors.items(), (1, [1, 2]), (1, [9, 9])]
    df = create_local_dataframe(spark, rows, "vec_id long, vector array<long>")
    assert sorted(top_k_search(df, df, 10).collect()) == brute_force_knn(
        vectors, vectors, 10
    )
