"""Tests for the containment search against a brute-force comparison of documents and benchmark items."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from reelfold.llm import decontamination, frames
from reelfold.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from reelfold.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    create_documents_df,
    table,
    add_conflicting_columns,
)


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def brute_force_contaminated_pairs(docs, items):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(5))))

    item_shingles = {item_id: get_shingles(text) for item_id, text in items}
    doc_shingles = {doc_id: get_shingles(text) for doc_id, text in docs}
    containment = {
        (doc_id, item_id): len(doc_shingles[doc_id] & shingles) / len(shingles)
        for doc_id in doc_shingles
        for item_id, shingles in item_shingles.items()
        if shingles
    }
    return {pair: score for pair, score in containment.items() if score >= 0.5}


@pytest.mark.parametrize("block_bytes", [8 << 20, 20_000])
def test_exact_edited_truncated_and_split_items_match_brute_force(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [generate_text(size, size) for size in [*range(5, 40), 70, 150, 400, 1500]]
    texts = [f"{generate_text(9000, 60_000)} {items[0]}", " ".join(items)]
    for seed, item in enumerate(items):
        words = item.split()
        prefix = " ".join(words[: len(words) * 2 // 5])
        suffix = " ".join(words[len(words) * 2 // 5 :])
        reformatted = f"“{item.upper().replace(' ', ', ')}”"
        for passage in (
            item,
            reformatted,
            edited(item, seed, 1),
            prefix,
            suffix,
            f"{suffix} {generate_text(7000, 300)} {prefix}",
        ):
            texts.append(
                f"{generate_text(2000 + len(texts), 200)} {passage} {generate_text(5000 + len(texts), seed)}"
            )
    leaks = find_leaks(
        documents(spark, texts), create_benchmark_df(spark, [*enumerate(items)])
    ).collect()
    assert {
        row[:2]: row.containment for row in leaks
    } == brute_force_contaminated_pairs(enumerate(texts), enumerate(items))


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    expected_leaks = brute_force_contaminated_pairs(
        docs, [tuple(row.values()) for row in table(sample_dir, "benchmark")]
    )
    rows = benchmark_contamination(spark, sample_dir).collect()
    assert (
        len(rows) == len(docs)
        and sum(row.n_items for row in rows) == len(expected_leaks) > 0
    )
    assert {row.doc_id for row in rows if row.contaminated} == {
        doc_id for doc_id, _ in expected_leaks
    }


def test_handles_edge_case_rows(spark):
    leaked_text = generate_text(1, 20)
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "x"),
            (None, "ab " * 9),
            (6, leaked_text),
            (5, leaked_text),
            (5, leaked_text),
        ],
    )
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, None)]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*clean_rows, (50, leaked_text), (50, leaked_text)]),
        "item_id containment",
    )
    rows = flag_contaminated(
        docs_df, add_conflicting_columns(benchmark_df, "doc_id")
    ).collect()
    assert [tuple(row) for row in rows if row.contaminated] == [(50, True, 2, 5, 1)] * 2
    assert [row[1:] for row in rows if not row.contaminated] == [
        (False, 0, None, 0)
    ] * len(clean_rows)
    assert [
        row[:2] for row in drop_contaminated(docs_df, benchmark_df).collect()
    ] == clean_rows


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_rows_with_duplicate_or_null_ids_are_flagged_independently(
    spark, monkeypatch, configure, broadcast_ids
):
    monkeypatch.setattr(frames, "BROADCAST_IDS", broadcast_ids)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    leaked_text = generate_text(1, 20)
    clean_text = generate_text(2, 20)
    docs_df = add_conflicting_columns(
        create_documents_df(
            spark,
            [
                (1, leaked_text),
                (1, clean_text),
                (None, leaked_text),
                (None, clean_text),
            ],
        ),
        "key leaks",
    )
    benchmark_df = create_benchmark_df(spark, [(7, leaked_text)])
    rows = (
        flag_contaminated(docs_df, benchmark_df).select("doc_id", "item_id").collect()
    )
    assert Counter(map(tuple, rows)) == Counter(
        [(1, 7), (1, None), (None, 7), (None, None)]
    )
    assert Counter(
        row[:2] for row in drop_contaminated(docs_df, benchmark_df).collect()
    ) == Counter([(1, clean_text), (None, clean_text)])


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert (
        drop_contaminated(
            documents(spark, ["a b c d e"]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert flag_contaminated(
        documents(spark, []), create_benchmark_df(spark, [(1, "a b c d e")])
    ).isEmpty()
