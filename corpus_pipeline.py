"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, pseudonymization, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but the last preserve
the input columns. ``sf_dir`` is a directory containing ``documents.parquet`` and ``benchmark.parquet``.

In every stage, empty input yields empty output, texts are never truncated, and extra columns pass through unchanged
regardless of their names. Rows are never dropped because of a null in a column other than ``text``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelfold.llm.decontamination import drop_contaminated
from reelfold.llm.frames import apply_preserving_columns
from reelfold.llm.jaccard_join import drop_near_duplicates
from reelfold.llm.pseudonyms import pseudonymize
from reelfold.llm.queries import (
    compute_tokenization_checksums,
    get_pseudonym_secret,
    read_table,
    with_detected_language,
)
from reelfold.session import build_session
from reelfold.workspace import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are ambiguous under compression-based language detection.

    The detector is trained on the input's ``lang`` labels, so no language is identified if all labels are missing.
    """
    return apply_preserving_columns(
        docs,
        ["doc_id", "text", "lang"],
        lambda df: with_detected_language(df).filter("NOT rejected"),
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates. Identical rows are kept once."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with same-length pseudonyms so that ``n_chars`` remains valid. Nulls are preserved."""
    return apply_preserving_columns(
        docs, ["text"], lambda df: pseudonymize(df, get_pseudonym_secret(spark))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids``, token count and checksums. Null text is treated as empty."""
    return compute_tokenization_checksums(docs).drop("starts", "ends")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("result", help="new folder for the encoded documents")
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    args = parser.parse_args()
    run(build_session(args.local), args.source).write.parquet(args.result)


if __name__ == "__main__":
    main()
