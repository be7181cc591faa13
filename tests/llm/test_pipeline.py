import pytest

import corpus_pipeline
from stressledger.llm import jobs
from stressledger.sources.scratch import materialize
from stressledger.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    replace_random_words,
    write_corpus,
)

JOBS = [
    jobs.token_round_trip,
    jobs.similar_documents,
    jobs.page_texts,
    jobs.nearest_embeddings,
    jobs.sequence_packing,
    jobs.quality_scores,
    jobs.archive_round_trip,
    jobs.license_scan,
    jobs.personal_data_spans,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(spark, library_tokenizer, tmp_path):
    # The email address is fictional.
    clean_docs = {doc_id: generate_text(doc_id, 100 + doc_id) for doc_id in range(200)}
    pii_docs = {
        200: f"{generate_text(200, 60)} Write to jo@example.org. {generate_text(201, 60)}"
    }
    duplicate_docs = {
        300: clean_docs[3],
        301: replace_random_words(clean_docs[150], 2, 1),
    }
    low_quality_docs = {
        doc_id: generate_text(doc_id, 100).upper().replace(" ", "!! ")
        for doc_id in range(400, 440)
    }
    texts = clean_docs | pii_docs | duplicate_docs | low_quality_docs
    corpus_dir = write_corpus(
        tmp_path, labels=[(doc_id, 1) for doc_id in range(0, 200, 2)]
    )
    schema = "doc_id long, text string, n_chars long, score string, spans string, length string"
    rows = [(doc_id, text, len(text), "a", "b", "c") for doc_id, text in texts.items()]

    outputs = [create_local_dataframe(spark, rows, schema)]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], corpus_dir)))
    _, filtered, deduplicated, redacted, packed = (
        sorted(df.collect()) for df in outputs
    )

    assert filtered == rows[: -len(low_quality_docs)]
    assert deduplicated == rows[:201]
    redacted_text = pii_docs[200].replace("jo@example.org", "<EMAIL>")
    assert redacted == [
        *rows[:200],
        (200, redacted_text, len(redacted_text), "a", "b", "c"),
    ]
    expected_lengths = [
        (row.doc_id, len(library_tokenizer.encode(row.text).ids) + 1)
        for row in redacted
    ]
    assert [(row.doc_id, row.length) for row in packed] == expected_lengths


def test_keeps_edge_case_documents_and_removes_duplicate(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=make_edge_case_documents())
    )
    assert packed_df.where("piece = 0").count() == len(make_edge_case_documents()) - 1


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
