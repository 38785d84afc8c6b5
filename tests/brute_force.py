"""Brute-force reference implementations of logic that is hard to express in SQL."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import cache

import regex

from reelfold.functions.stemming import stem
from tests.support import read_table


def tokens(text: str | None) -> list[str]:
    return regex.findall(
        r"[\p{L}\p{N}_]+(?:['’.][\p{L}\p{N}_]+)*", (text or "").lower()
    )


def make_tokenizer(data_dir: str) -> Callable[[str | None], list[str]]:
    """Return a tokenizer that removes the stop words stored in ``data_dir``."""
    stop_words = {row["word"] for row in read_table(data_dir, "stop_words")}
    return lambda text: [token for token in tokens(text) if token not in stop_words]


def make_analyzer(data_dir: str) -> Callable[[str | None], list[str]]:
    tokenize = make_tokenizer(data_dir)
    cached_stem = cache(stem)
    return lambda text: [cached_stem(word) for word in tokenize(text)]


def edit_distance(left: str, right: str) -> int:
    """Compute the optimal string alignment distance using the full dynamic programming matrix."""
    dp = [
        [row + column for column in range(len(right) + 1)]
        for row in range(len(left) + 1)
    ]
    for i, left_char in enumerate(left, 1):
        for j, right_char in enumerate(right, 1):
            dp[i][j] = min(
                dp[i - 1][j] + 1,
                dp[i][j - 1] + 1,
                dp[i - 1][j - 1] + (left_char != right_char),
            )
            if (
                i > 1
                and j > 1
                and left_char == right[j - 2]
                and right_char == left[i - 2]
            ):
                dp[i][j] = min(dp[i][j], dp[i - 2][j - 2] + 1)
    return dp[-1][-1]


def find_within_edit_distance(word: str, vocabulary: Iterable[str]) -> dict[str, int]:
    """Map each vocabulary term within the maximum edit distance for ``word`` to its distance."""
    max_edits = (len(word) > 2) + (len(word) > 5)
    letters = set(word)
    candidates = (
        term
        for term in vocabulary
        if abs(len(term) - len(word)) <= max_edits >= len(letters.difference(term))
    )
    return {
        term: distance
        for term in candidates
        if (distance := edit_distance(word, term)) <= max_edits
    }


def expand_fuzzy_term(word: str, vocabulary: Iterable[str]) -> list[dict]:
    expansions = [
        {
            "query_term": word,
            "term": term,
            "edits": distance,
            "weight": 1 - distance / min(len(word), len(term)),
        }
        for term, distance in find_within_edit_distance(word, vocabulary).items()
    ]
    return sorted(expansions, key=lambda row: (-row["weight"], row["term"]))[:50]


def idf(num_docs: int, doc_freq: int) -> float:
    return math.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))


def bm25(documents: Mapping[str, list[str]]) -> dict[str, dict[str, float]]:
    """Return each term's BM25 score in every document that contains it."""
    doc_lengths = {doc_id: len(terms) for doc_id, terms in documents.items() if terms}
    mean_length = sum(doc_lengths.values()) / max(len(doc_lengths), 1)
    doc_freqs = Counter(term for terms in documents.values() for term in set(terms))
    scores = defaultdict(dict)
    for doc_id, terms in documents.items():
        for term, tf in Counter(terms).items():
            length_norm = 1.2 * (0.25 + 0.75 * doc_lengths[doc_id] / mean_length)
            scores[term][doc_id] = (
                idf(len(doc_lengths), doc_freqs[term]) * 2.2 * tf / (tf + length_norm)
            )
    return dict(scores)


def load_names_and_casts(
    data_dir: str,
) -> tuple[dict[str, str | None], dict[str, set[str]]]:
    """Load names by person ID and person IDs by existing film, excluding people with placeholder names."""
    names = {
        row["id"]: row["full_name"]
        for row in read_table(data_dir, "person")
        if row["full_name"] != "N/A"
    }
    cast_by_film = {row["id"]: set() for row in read_table(data_dir, "film_work")}
    for credit in read_table(data_dir, "person_film_work"):
        if credit["film_work_id"] in cast_by_film and credit["person_id"] in names:
            cast_by_film[credit["film_work_id"]].add(credit["person_id"])
    return names, cast_by_film
