"""Jobs that run the operators with production settings on a directory of corpus tables.

Each job takes `(spark, data_dir)` and reports on every row of its input table. Large outputs, such
as token ids, are returned as digests so that runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, expr

from stressledger.llm.bpe import (
    BytePairTokenizer,
    NativeBytePairTokenizer,
    round_trip_texts,
)
from stressledger.llm.html_extraction import default_extractor, extract_main_text
from stressledger.llm.jaccard import JaccardJoin
from stressledger.llm.licenses import scan_licenses
from stressledger.llm.packing import tokenize_and_split, pack_pieces
from stressledger.llm.pii import default_detector, find_pii
from stressledger.llm.pii_candidates import RULE_BASED_KINDS
from stressledger.llm.quality import QualityModel, fit_quality_model, score_quality
from stressledger.llm.shingles import SimilarityConfig
from stressledger.llm.training import sample_by_hash
from stressledger.llm.vector_search import quantize, top_k_search
from stressledger.llm.warc import (
    PAGE_ID_HEADER,
    read_archives,
    resolve_revisits,
    write_archives,
)
from stressledger.sources.scratch import materialize, new_scratch_path

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT_ID = 1
MIN_QUALITY_SCORE = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings` from a directory of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _get_vocabulary_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document; return its token count and digests of both results."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return round_trip_texts(
        docs, BytePairTokenizer(_get_vocabulary_path(tokenizer_dir))
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 85%."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(docs, SimilarityConfig(shingle_words=4, percent=85)).components()


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences; return each piece's position and token checksum."""
    tokenizer = NativeBytePairTokenizer(_get_vocabulary_path(tokenizer_dir))
    pieces = tokenize_and_split(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    checksummed = pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
    )
    return pack_pieces(checksummed, SEQUENCE_TOKENS)


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few 4,096-token sequences as the packing heuristic can find."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def _is_holdout() -> Column:
    return expr("crc32(CAST(doc_id AS string)) % 5 <=> 0")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_texts: int = 10_000
) -> QualityModel:
    """Fit the quality model, holding out 20% of the ids for evaluation.

    Documents with quality 1 are the positive examples, and all documents form the unlabelled set;
    no other label is used. Training uses at most `max_texts` positive ids and all unlabelled ones.
    """
    train_docs = docs.where(~_is_holdout()).select("doc_id", "text")
    positive_labels = labels.where("quality = 1").where(~_is_holdout())
    positive_ids = sample_by_hash(positive_labels.select("doc_id"), max_texts)
    positive_docs = materialize(
        train_docs.join(broadcast(positive_ids), "doc_id", "semi")
    )
    return fit_quality_model(positive_docs, train_docs, max_texts)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, and flag whether it meets the threshold and whether it was held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    meets_threshold = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(docs, train_quality_model(docs, labels)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        meets_threshold.alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based spans."""

    def serialize_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    detections = find_pii(
        read_corpus_table(spark, data_dir, "documents"), default_detector()
    )
    detections = detections.selectExpr(
        "doc_id", "spans", "filter(spans, s -> s.chance IS NULL) AS certain"
    )
    return detections.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(certain, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in RULE_BASED_KINDS
        ),
        f"sha2({serialize_spans('certain')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), default_extractor()
    )
    return pages.selectExpr(
        "page_id", "url", "text", "bigint(char_length(text)) AS n_chars"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1_024).alias("vector")
    )
    return top_k_search(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every page to WARC files, read them back, and return each payload's size and digest."""
    pages = read_corpus_table(spark, data_dir, "pages")
    records = read_archives(
        write_archives(pages, out_dir or new_scratch_path(spark))
    ).selectExpr(
        f"bigint(headers['{PAGE_ID_HEADER}']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    resolved = resolve_revisits(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    )
    return resolved.selectExpr(
        "page_id",
        "if(refers_to IS NULL, payload_bytes, original.payload_bytes) AS payload_bytes",
        "if(refers_to IS NULL, payload_digest, original.payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching `license`, its `dice` score, and all matched `licenses`.

    `license` and `dice` are null when nothing matches.
    """
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    best_match_expr = (
        "array_min(transform(matches, it -> struct(-it.dice, it.license, it.dice)))"
    )
    return scanned.selectExpr(
        "doc_id",
        f"{best_match_expr}.license AS license",
        f"{best_match_expr}.dice AS dice",
        "array_join(array_sort(array_distinct(matches.license)), ',') AS licenses",
    )
