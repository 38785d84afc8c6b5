"""Fuzzy matching of strings within an edit distance of one or two, using equi-joins instead of a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.functions.distance import MAX_EDITS, edit_distance
from reelfold.operators.merging import union_all
from reelfold.operators.skew import repartition_for_fan_out, skew_join

# Words up to this length are matched by their deletion variants, of which there are about length**2 / 2.
MAX_SHORT_WORD_LENGTH = 24

# Broadcast the probe keys up to this size to avoid shuffling the much larger vocabulary.
MAX_BROADCAST_BYTES = 32 << 20


def find_fuzzy_matches(
    words: DataFrame,
    vocabulary: DataFrame,
    max_edits: int = MAX_EDITS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return ``word, match, edits`` for every vocabulary entry within a word's allowed edits. No pair is missed.

    ``words`` has a distinct ``word`` and its ``allowed`` edits, at most ``max_edits``; ``vocabulary`` has a
    distinct ``match``. The ``within`` columns are additional join keys, and both inputs are then distinct per
    value of those columns. Edit distance is computed only for pairs that share a blocking key:

    * Deletion keys: strings within k edits become equal once at most k characters are deleted from each.
    * Segment keys: a long word is split into k + 1 segments separated by one character, so that k edits,
      including transpositions, leave one segment intact and shifted by at most k positions.
    """
    words = repartition_for_fan_out(words.select(*within, "word", "allowed"))
    long_words = words.filter(f"length(word) > {MAX_SHORT_WORD_LENGTH}").selectExpr(
        "*", "length(word) AS size", "0 AS shift"
    )
    short_words = words.filter(f"length(word) <= {MAX_SHORT_WORD_LENGTH}")
    probes = union_all(
        [
            _generate_deletion_keys(short_words, "word", "allowed"),
            _generate_segment_keys(long_words, "word", max_edits),
        ]
    )

    vocabulary = repartition_for_fan_out(vocabulary.select(*within, "match"))
    alignments = (
        vocabulary.filter(f"length(match) > {MAX_SHORT_WORD_LENGTH - max_edits}")
        .selectExpr(
            "*",
            f"explode(sequence(length(match) - {max_edits}, length(match) + {max_edits})) AS size",
        )
        .selectExpr(
            "*",
            f"explode(sequence(-{max_edits}, {max_edits})) AS shift",
            "0 AS deleted",
        )
    )
    vocabulary_keys = [
        _generate_deletion_keys(
            vocabulary.filter(f"length(match) <= {MAX_SHORT_WORD_LENGTH + max_edits}"),
            "match",
            str(max_edits),
        ),
        _generate_segment_keys(alignments, "match", max_edits),
    ]

    candidates = (
        skew_join(
            union_all(vocabulary_keys),
            _apply_join_strategy(probes.select(*within, "word", "allowed", "key")),
            [*within, "key"],
        )
        .filter("greatest(deleted, abs(length(word) - length(match))) <= allowed")
        .select(*within, "word", "match", "allowed")
        .distinct()
    )
    # explode blocks predicate pushdown: as a plain column, the distance would be computed before the distinct.
    with_distance = candidates.select(
        "*", F.explode(F.array(edit_distance("word", "match"))).alias("edits")
    )
    return with_distance.filter("edits <= allowed").drop("allowed")


def _apply_join_strategy(probes: DataFrame) -> DataFrame:
    """Hint a broadcast or sort-merge join based on measured size, since Spark's estimate ignores the explode."""
    size_bytes = probes.selectExpr(
        "ifnull(sum(octet_length(concat_ws('', * EXCEPT (key))) + 40), 0)"
    ).first()[0]
    return (
        F.broadcast(probes)
        if size_bytes <= MAX_BROADCAST_BYTES
        else probes.hint("merge")
    )


def _generate_deletion_keys(
    df: DataFrame, text_col: str, max_deletions: str
) -> DataFrame:
    """Return one row per variant with up to ``max_deletions`` deletions, with its ``deleted`` count and hash.

    The deleted positions are ``first`` and a later ``second``; a position past the end of the text deletes nothing.
    """
    end = f"length({text_col}) + 1"
    remaining_parts = f"left({text_col}, first - 1), substr({text_col}, first + 1, second - first - 1), substr({text_col}, second + 1)"
    return (
        df.selectExpr(
            "*",
            f"explode(sequence(if({max_deletions} >= 1, 1, {end}), {end})) AS first",
        )
        .selectExpr(
            "*",
            f"explode(sequence(if({max_deletions} >= 2, least(first + 1, {end}), {end}), {end})) AS second",
        )
        .selectExpr(
            "*",
            f"int(first < {end}) + int(second < {end}) AS deleted",
            f"xxhash64(concat({remaining_parts})) AS key",
        )
    )


def _generate_segment_keys(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Return one row per segment of a word of length ``size``, hashing that span of ``text_col`` offset by ``shift``."""
    stride = f"int(size DIV {max_edits + 1})"
    segment_text = (
        f"substr({text_col}, greatest(piece * {stride} + 1 + shift, 1), {stride} - 1)"
    )
    segments = df.selectExpr("*", f"explode(sequence(0, {max_edits})) AS piece")
    return segments.selectExpr("*", f"xxhash64(size, piece, {segment_text}) AS key")
