"""Queries that run each operator on a full Parquet table in a data directory and return one row per input row."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfold.llm.decontamination import flag_contaminated
from reelfold.llm.embedding_dedup import find_embedding_near_duplicates
from reelfold.llm.jaccard_join import jaccard_join
from reelfold.llm.language import identify_language, learn_dictionaries
from reelfold.llm.lm_scoring import score_documents, train_language_model
from reelfold.llm.pieces import PieceModel, encode_pieces
from reelfold.llm.pseudonyms import pseudonymize
from reelfold.llm.quality import score_quality, train_quality_model
from reelfold.llm.sharding import shard_by_bytes, text_sort_key

PSEUDONYM_SECRET_CONF = "spark.reelfold.pseudonym.secret"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
NUM_SHARDS = 24
QUALITY_THRESHOLD = 0.3

# DuckDB equivalent of the counts and base score in language_model_scores. Expects documents with a held_out column.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT row, doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (SELECT *, row_number() OVER () AS row FROM documents_with_folds)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c + 1), 0) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY row, doc_id, held_out
"""

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Flag rows in the held-out fold, assigned by the CRC-32 of ``doc_id``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymisation secret. The public fallback is deterministic, but anyone can reverse it."""
    if secret := spark.conf.get(PSEUDONYM_SECRET_CONF, None):
        return secret
    _log.warning(
        "%s is not set, so pseudonyms are made with a public demonstration secret",
        PSEUDONYM_SECRET_CONF,
    )
    return "demonstration"


def with_detected_language(documents: DataFrame) -> DataFrame:
    """Add language predictions to ``documents``, using dictionaries trained on two thirds of them."""
    return identify_language(
        documents, learn_dictionaries(documents.filter(~held_out(3, 1)))
    )


def compute_tokenization_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning token ids, their spans, and checksums of the ids and decoded text."""
    model = PieceModel(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE
        )
    )
    return encode_pieces(
        documents.select("doc_id", "text"), model, decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(element_at(ends, -1) - starts[0]) AS covered_bytes",
        "ids",
        "starts",
        "ends",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its confidence margin, and whether it was rejected as too low."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return with_detected_language(documents).select(
        "doc_id", held_out(3, 1), "lang_pred", "score", "rejected"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding with its same-label near-duplicate edges and its connected component's representative."""
    return find_embedding_near_duplicates(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and unigram baseline, training on six sevenths of the documents."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(7, 2)
    model = train_language_model(documents.filter(~is_held_out))
    train_tokens = F.lit(model.total).cast("bigint").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def sentencepiece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and checksums of its token ids and decoded text."""
    return compute_tokenization_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids", "starts", "ends")


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, its edge count, and whether it is the cluster representative."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on four fifths of the labels with binned ``n_chars`` as metadata."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    model = train_quality_model(
        documents, labels, metadata=[F.floor(F.log2("n_chars"))]
    )
    predicted = F.expr(f"int(score >= {QUALITY_THRESHOLD}) AS predicted")
    return score_quality(documents, model).select(
        "doc_id", is_held_out, "score", predicted
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of benchmark items each document contains and the item with the highest containment."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, plus the replacement count and PII types."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = pseudonymize(documents, get_pseudonym_secret(spark))
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(pii_kinds)) AS n_replaced", "pii_kinds"
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Record size is the text's byte length plus an 8-byte header."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.expr("bigint(ifnull(octet_length(text), 0) + 8) AS size"),
        F.expr("crc32(ifnull(text, '')) AS text_crc32"),
        text_sort_key().alias("key"),
    )
    return shard_by_bytes(manifest, F.col("key"), F.col("size"), NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
