import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from stressledger.llm import jaccard, jobs
from stressledger.llm.jaccard import JaccardJoin, drop_near_duplicates
from stressledger.llm.shingles import SimilarityConfig
from stressledger.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    SCHEMAS,
    make_edge_case_documents,
    generate_text,
    replace_random_words,
    read_table_rows,
    write_corpus,
)


def make_shingle_set(text: str | None, n: int) -> frozenset:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - n + 1, 1) if words else 0)
    return frozenset(" ".join(words[start : start + n]) for start in starts)


def brute_force_components(docs, n: int, percent: int):
    """Return each row's shingle set, the edges between similar rows, and each row's connected component."""
    shingle_sets = [make_shingle_set(text, n) for _, text in docs]
    components = [{row} for row in range(len(docs))]
    edges = []
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        if first and 100 * min(len(first), len(second)) >= percent * max(
            len(first), len(second)
        ):
            overlap = len(first & second)
            if 100 * overlap >= percent * (len(first) + len(second) - overlap):
                edges.append((a, b))
                merged = components[a] | components[b]
                for row in merged:
                    components[row] = merged
    return shingle_sets, edges, components


def compute_expected_components(docs, n: int, percent: int) -> Counter:
    shingle_sets, _, components = brute_force_components(docs, n, percent)
    ids = [
        [docs[row][0] for row in component if docs[row][0] is not None]
        for component in components
    ]
    return Counter(
        (doc_id, len(shingles), min(member_ids, default=None), len(component))
        for (doc_id, _), shingles, member_ids, component in zip(
            docs, shingle_sets, ids, components
        )
    )


def make_near_duplicates() -> list[tuple[int, str]]:
    """Return clusters with and without their base text, a chain of successive edits, and short texts."""
    texts = [
        replace_random_words(generate_text(1, 150), seed % 6, seed)
        for seed in range(120)
    ]
    texts += [
        replace_random_words(generate_text(2, 150), 1 + seed % 3, seed)
        for seed in range(120, 220)
    ]
    texts.append(generate_text(3, 150))
    for seed in range(300, 360):
        texts.append(replace_random_words(texts[-1], 2, seed))
    texts += [
        f"{generate_text(seed, seed % 40)} {generate_text(4, 100)}"
        for seed in range(400, 480)
    ]
    texts += ["a b", "A\tB", "a b c", "É", "é", "a\xa0b", "x x x x x", "x x x x x x x"]
    Random(1).shuffle(texts)
    return list(enumerate(texts, 10_000))


def test_similar_documents_matches_brute_force(spark, sample_dir, tmp_path):
    docs = (
        make_edge_case_documents()
        + make_near_duplicates()
        + read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    actual = jobs.similar_documents(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    assert Counter(map(tuple, actual)) == compute_expected_components(docs, 4, 85)


def test_finds_all_edges_when_every_bucket_is_oversized(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CROWDED_BUCKET_NODES", 1)
    rng = Random(2)
    docs = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 12))))
        for doc_id in range(300)
    ]
    join = JaccardJoin(
        create_local_dataframe(spark, docs, SCHEMAS["documents"]),
        SimilarityConfig(1, 70),
        4,
        10,
    )
    assert Counter(
        map(tuple, join.components().collect())
    ) == compute_expected_components(docs, 1, 70)

    shingle_sets, edges, _ = brute_force_components(docs, 1, 70)
    rep_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    assert dict(join.representatives().collect()) == dict(enumerate(rep_ids))
    expected_edges = {
        tuple(sorted((rep_ids[a], rep_ids[b])))
        for a, b in edges
        if rep_ids[a] != rep_ids[b]
    }
    assert sorted(map(tuple, join.links().collect())) == sorted(expected_edges)


def test_large_near_duplicate_cluster_yields_few_candidate_pairs_per_document(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.distinct().count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    docs = [
        (seed, replace_random_words(generate_text(1, 200), min(seed, 1), seed))
        for seed in range(1_000)
    ]
    components = JaccardJoin(
        create_local_dataframe(spark, docs, SCHEMAS["documents"])
    ).components()
    assert components.select("component_id", "component_size").distinct().collect() == [
        (0, 1_000)
    ]
    assert sum(candidate_counts) < 4 * len(docs)


def test_pair_at_threshold_passes_prefix_filter_for_every_ordering():
    similarity = SimilarityConfig(1, 85)
    levels = np.arange(256, dtype=np.uint8) % 3
    for seed in range(200):
        words = [f"{seed}-{word}".encode() for word in range(20)]
        full_text, at_threshold, below_threshold = (
            b" ".join(words[:n]) for n in (20, 17, 16)
        )
        assert similarity.links(*map(similarity.shingles, (full_text, at_threshold)))
        assert not similarity.links(
            *map(similarity.shingles, (full_text, below_threshold))
        )
        prefixes = (
            similarity.prefixes(similarity.hashes(t), levels, 3)
            for t in (full_text, at_threshold)
        )
        assert all(set(first) & set(second) for first, second in zip(*prefixes))


def test_additional_orderings_prune_most_false_positive_candidates():
    similarity = SimilarityConfig(4, 85)
    levels = np.zeros(1, np.uint8)
    candidate_counts = Counter()
    for seed in range(0, 900, 3):
        texts = (
            f"{generate_text(seed + side, 100)} {generate_text(seed, 5)}".encode()
            for side in (1, 2)
        )
        prefixes = (
            similarity.prefixes(similarity.hashes(text), levels, 3) for text in texts
        )
        overlaps = [bool(set(first) & set(second)) for first, second in zip(*prefixes)]
        candidate_counts.update(first_order=overlaps[0], all_orders=all(overlaps))
    assert candidate_counts["all_orders"] < candidate_counts["first_order"] / 5


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    docs = [
        (7, text),
        (3, replace_random_words(text, 1, 1)),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
    ]
    docs += [
        (None, "no id"),
        (None, "no id"),
        (10, None),
        (10, None),
        (11, ""),
        (12, generate_text(2, 9)),
    ]
    schema = "doc_id long, text string, text_key string, source string"
    df = create_local_dataframe(spark, [(*doc, "mine", "web") for doc in docs], schema)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected_docs = [docs[1], docs[4], *docs[6:]]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*doc, "mine", "web") for doc in expected_docs
    )


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
