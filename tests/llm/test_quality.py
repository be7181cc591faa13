from random import Random
from zlib import crc32

import numpy as np
import pytest

from stressledger.llm import jobs
from stressledger.llm.quality import (
    _minimize_risk,
    estimate_prior,
    fit_quality_model,
    score_quality,
)
from stressledger.llm.training import sample_by_hash, sigmoid
from stressledger.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    write_corpus,
)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir):
    return {row.doc_id: row for row in jobs.quality_scores(spark, sample_dir).collect()}


def test_classifies_held_out_documents_accurately(sample_dir, sample_scores):
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in sample_scores.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in sample_scores.values())
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    for quality in (0, 1):
        ids = [
            doc_id
            for doc_id, label in labels
            if label == quality and is_held_out(doc_id)
        ]
        assert (
            np.mean([sample_scores[doc_id].predicted == quality for doc_id in ids])
            > 0.95
        )


def test_held_out_and_negative_labels_do_not_affect_scores(
    spark, sample_dir, sample_scores, tmp_path
):
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    labels = [(i, 1 - q) if is_held_out(i) else (i, q or None) for i, q in labels]
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")[::-1]
    rescored_df = jobs.quality_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    )
    assert {row.doc_id: row for row in rescored_df.collect()} == sample_scores


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_estimates_positive_class_prior(prior):
    rng = np.random.default_rng(1)
    positives, unlabeled = rng.normal(size=(2, 4_000, 10))
    unlabeled[rng.random(4_000) > prior, :3] += 3
    assert estimate_prior(positives, unlabeled) == pytest.approx(prior, abs=0.04)


def test_labeled_examples_define_positive_class(spark):
    def generate_topic_text(seed: int, topic: int) -> str:
        return " ".join(Random(seed).choices(generate_text(topic, 60).split(), k=80))

    def make_topic_df(topics, first_seed):
        rows = [
            (generate_topic_text(seed, topic), topic)
            for seed, topic in enumerate(topics, first_seed)
        ]
        return create_local_dataframe(spark, rows, "text string, topic int")

    model = fit_quality_model(
        make_topic_df([1] * 200, 0), make_topic_df([1, 2, 3] * 200, 1_000)
    )
    assert model.prior == pytest.approx(1 / 3, abs=0.07)
    scored = score_quality(make_topic_df([1, 2, 3] * 20, 5_000), model).collect()
    assert all((row.score >= 0.3) == (row.topic == 1) for row in scored)


def test_positive_sample_limit_does_not_drop_unlabeled_texts(spark):
    def generate_topic_text(seed: int, topic: int) -> str:
        return " ".join(Random(seed).choices(generate_text(topic, 60).split(), k=80))

    def train_model(texts: dict[int, str], max_texts: int):
        docs_df = create_local_dataframe(
            spark, list(texts.items()), "doc_id long, text string"
        )
        return jobs.train_quality_model(docs_df, labels_df, max_texts)

    texts = {
        i: generate_topic_text(i, 3 if i % 100 == 99 else 1 + i % 2)
        for i in range(3_000)
    }
    labels_df = create_local_dataframe(
        spark, [(i, 1) for i in range(0, 400, 2)], "doc_id long, quality int"
    )
    model = train_model(texts, 200)
    reversed_model = train_model(dict(reversed(texts.items())), 200)
    assert (model.prior, *model.weights) == (
        reversed_model.prior,
        *reversed_model.weights,
    )
    new_id = next(i for i in range(3_000, 3_100) if not is_held_out(i))
    model_with_extra_doc = train_model(
        texts | {new_id: generate_topic_text(new_id, 2)}, 200
    )
    n_texts = sum(not is_held_out(i) for i in texts)
    assert model_with_extra_doc.prior == pytest.approx(
        model.prior * n_texts / (n_texts + 1)
    )


def test_learns_negative_pattern_missing_from_sample():
    rng = np.random.default_rng(1)
    positives, unlabeled = rng.normal(scale=0.1, size=(2, 4_000, 10))
    unlabeled[::4, 0] += 1
    unlabeled[-200:, 1] += 1

    def compute_risk(weights: np.ndarray) -> float:
        positive_mean, unlabeled_mean = sigmoid(
            np.stack([positives, unlabeled]) @ weights[:-1] + weights[-1]
        ).mean(1)
        penalty = (
            0.02 / np.sqrt(4_000) * weights[:-1] @ weights[:-1]
            + 1e-4 * weights[-1] ** 2
        )
        return (
            0.7 * (1 - positive_mean)
            + max(unlabeled_mean - 0.7 * positive_mean, 0)
            + penalty / 2
        )

    sample_weights, full_weights = (
        _minimize_risk(positives, unlabeled[:n], 0.7) for n in (400, 4_000)
    )
    refined_weights = _minimize_risk(
        positives, unlabeled[:400], 0.7, lambda agg_fn: agg_fn(unlabeled, None)
    )
    assert (
        compute_risk(refined_weights)
        <= compute_risk(full_weights)
        < compute_risk(sample_weights)
    )
    assert refined_weights[1] < -3 < sample_weights[1]


@pytest.mark.parametrize(
    "labels", [[], [(5, 1), (5, 0), (None, 1), (4, 1), (77, 1), (8, None)]]
)
def test_scores_all_edge_case_documents(spark, tmp_path, labels):
    corpus_dir = write_corpus(
        tmp_path, documents=make_edge_case_documents(), labels=labels
    )
    rows = jobs.quality_scores(spark, corpus_dir).collect()
    assert [row[:2] for row in rows] == [
        (i, is_held_out(i)) for i, _ in make_edge_case_documents()
    ]
    assert all(0 <= row.score <= 1 for row in rows) and rows[0].score == rows[1].score
    assert labels or {row.score for row in rows} == {0.5}


def test_hash_sample_is_bounded_and_ignores_row_order_and_duplicates(spark):
    original_df = spark.range(50_000)
    shuffled_df = original_df.union(original_df.where("id < 9000")).repartition(5)
    original_sample, shuffled_sample = (
        sample_by_hash(df, 300).collect() for df in (original_df, shuffled_df)
    )
    assert original_sample == shuffled_sample and len(set(original_sample)) == 300
