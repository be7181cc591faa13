"""Prepare training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus table directory, and
processes the full output of the previous stage. All but the last preserve their input columns,
including extra ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, when

from stressledger.llm.jaccard import drop_near_duplicates
from stressledger.llm.jobs import (
    MIN_QUALITY_SCORE,
    train_quality_model,
    pack_documents,
    read_corpus_table,
)
from stressledger.llm.pii import default_detector, redact_pii
from stressledger.llm.quality import score_quality
from stressledger.llm.shingles import SimilarityConfig
from stressledger.llm.tasks import temp_column_name
from stressledger.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null text is scored as empty text.

    Identical texts are kept or dropped together. If there are no trusted documents to train on,
    all rows are kept.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    score_col = temp_column_name()
    return (
        score_quality(docs, model, score_col)
        .where(col(score_col) >= MIN_QUALITY_SCORE)
        .drop(score_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Repeated rows
    count as duplicates too, and texts with no words are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for changed texts. Keeps all rows."""
    original_text_col = temp_column_name()
    redacted = redact_pii(
        docs.withColumn(original_text_col, col("text")), default_detector()
    )
    if "n_chars" in docs.columns:
        updated_length = when(
            col("text") != col(original_text_col), char_length("text")
        )
        redacted = redacted.withColumn(
            "n_chars", updated_length.otherwise(col("n_chars"))
        )
    return redacted.drop(original_text_col)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's packed position. Null text yields only an end-of-document id."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each result to the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
