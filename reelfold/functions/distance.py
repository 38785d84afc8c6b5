"""Optimal string alignment distance: an edit distance that counts an adjacent transposition as one edit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelfold.functions.sql_text import let

MAX_EDITS = 2


def allowed_edits(word: str) -> Column:
    """Return the maximum edit distance allowed for a word: 0 up to two characters, 1 up to five, otherwise 2."""
    return F.expr(
        f"CASE WHEN length({word}) <= 2 THEN 0 WHEN length({word}) <= 5 THEN 1 ELSE 2 END"
    )


def edit_distance(left: str, right: str) -> Column:
    """Return the edit distance in code points between two string columns, or null if it exceeds two.

    Spark's ``levenshtein`` counts a transposition as two edits. Within two edits, a transposition can only occur
    at the first or last mismatch, so it is enough to try undoing either or both and take the minimum distance.
    """

    def trimmed_distance_sql(prefix_len: str, suffix_len: str) -> str:
        """Build SQL for the Levenshtein distance after trimming both words by the given lengths; null if above one."""
        substrings = (
            f"substr({word}, {prefix_len} + 1, length({word}) - {prefix_len} - {suffix_len})"
            for word in (left, right)
        )
        return f"nullif(levenshtein({', '.join(substrings)}, 1), -1)"

    no_overlap = f"front + back <= least(length({left}), length({right}))"
    one_swap_distance = f"1 + least({trimmed_distance_sql('front', '0')}, {trimmed_distance_sql('0', 'back')})"
    min_distance = f"least(plain, {one_swap_distance}, if({no_overlap}, 2 + {trimmed_distance_sql('front', 'back')}, NULL))"
    min_distance = let(
        "front",
        _transposition_end_sql(left, right),
        let(
            "back",
            _transposition_end_sql(f"reverse({left})", f"reverse({right})"),
            min_distance,
        ),
    )
    distance = let(
        "plain",
        f"levenshtein({left}, {right}, {2 * MAX_EDITS})",
        f"if(plain < 2, plain, {min_distance})",
    )
    return F.expr(
        let("edits", distance, f"if(edits BETWEEN 0 AND {MAX_EDITS}, edits, NULL)")
    )


def _transposition_end_sql(left: str, right: str) -> str:
    """Build SQL for the end position of a transposition at the first mismatch; null if it is not a transposition."""
    first_mismatch = f"int(array_position(zip_with(split({left}, ''), split({right}, ''), (x, y) -> x <=> y), false))"
    is_transposition = f"length({left}) > place AND substr({left}, place, 2) = reverse(substr({right}, place, 2))"
    return let("place", first_mismatch, f"if({is_transposition}, place + 1, NULL)")
