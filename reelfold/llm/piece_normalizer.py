"""SentencePiece text normalization with byte-level alignment to the original text."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

_SPACE = ord(" ")
SPACE_SYMBOL = "\u2581"


class CharacterMap:
    """Precompiled normalization rules, stored as the trie size, a double-array trie and NUL-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._replacements = charsmap[4 + trie_size :]
        # Unpack each unit's bit fields: the incoming edge label, the end-of-rule flag and the child offset.
        self._label = units & 0x800000FF
        self._ends_rule = (units & 0x100) > 0
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._value = units & 0x7FFFFFFF

    def longest_matches(self, data: np.ndarray) -> dict[int, tuple[int, bytes]]:
        """Map each start offset to the ``(end, replacement)`` of its longest match, using a vectorized trie traversal."""
        if not len(self._label):
            return {}
        matches: dict[int, tuple[int, bytes]] = {}
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._children[0])
        depth = 0
        # 0xFF never occurs in UTF-8, so it serves as a sentinel that ends every traversal.
        data = np.append(data, 0xFF)
        while len(starts):
            byte = data[starts + depth]
            nodes, depth = nodes ^ byte, depth + 1
            is_active = (self._label[nodes] == byte) & (byte != 0xFF)
            starts = starts[is_active]
            nodes = nodes[is_active]
            is_terminal = self._ends_rule[nodes]
            nodes = self._children[nodes]
            for start, offset in zip(
                starts[is_terminal].tolist(),
                self._value[nodes[is_terminal]].tolist(),
                strict=True,
            ):
                matches[start] = (
                    start + depth,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return matches


class Normalizer:
    """Applies a model's normalization rules. ``user_symbols`` are matched whole and left unchanged."""

    def __init__(
        self,
        charsmap: bytes,
        dummy_prefix: bool,
        squeeze_spaces: bool,
        user_symbols: Iterable[str] = (),
    ):
        self._map = CharacterMap(charsmap)
        self._dummy_prefix = dummy_prefix
        self._squeeze_spaces = squeeze_spaces
        longest_first = sorted(
            (symbol.encode() for symbol in user_symbols), key=len, reverse=True
        )
        self._protected = longest_first and re.compile(
            b"(?=(%s))" % b"|".join(map(re.escape, longest_first))
        )

    def normalize(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized bytes and their alignment: each byte's offset in ``text``, plus the end offset.

        Whitespace is output as plain spaces. So is U+2581, which the model cannot distinguish from a space.
        """
        matches = self._map.longest_matches(np.frombuffer(text, np.uint8))
        if self._protected:
            matches |= {
                match.start(): (match.end(1), match[1])
                for match in self._protected.finditer(text)
            }
        data, alignment = _apply_matches(text, matches)
        start, end = 0, len(text)
        if self._squeeze_spaces:
            while (prefix := matches.get(start, (start + 1, text[start : start + 1])))[
                1
            ] == b" ":
                start = prefix[0]
            # After a space, drop only a replacement's leading spaces and keep its internal ones.
            last_non_space = np.maximum.accumulate(
                np.where(data != _SPACE, np.arange(len(data)), -1)
            )
            run_start = alignment[np.minimum(last_non_space + 1, len(data) - 1)]
            keep_mask = (data != _SPACE) | (
                (last_non_space >= 0) & (alignment == run_start)
            )
            data, alignment = data[keep_mask], alignment[keep_mask]
        if self._dummy_prefix and start < end:
            data, alignment = np.append(np.uint8(_SPACE), data), np.append(
                np.int32(start), alignment
            )
        if symbol_offsets := [
            match.start()
            for match in re.finditer(SPACE_SYMBOL.encode(), data.tobytes())
        ]:
            data, continuation_offsets = (
                data.copy(),
                np.add.outer(symbol_offsets, [1, 2]).ravel(),
            )
            data[symbol_offsets] = _SPACE
            data, alignment = np.delete(data, continuation_offsets), np.delete(
                alignment, continuation_offsets
            )
        if self._squeeze_spaces and (length := len(data.tobytes().rstrip(b" "))) < len(
            data
        ):
            data, alignment, end = data[:length], alignment[:length], alignment[length]
        return data, np.append(alignment, np.int32(end))


def _apply_matches(
    text: bytes, matches: dict[int, tuple[int, bytes]]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply matches from left to right, and align each output byte to the start of its source character or match."""
    alignment = np.arange(len(text), dtype=np.int32)
    continuation_offsets = np.flatnonzero(
        (np.frombuffer(text, np.uint8) & 0xC0) == 0x80
    )
    for _ in range(3):
        alignment[continuation_offsets] = alignment[continuation_offsets - 1]
    chunks, alignments, pos = [], [], 0
    for start, (stop, replacement) in sorted(matches.items()):
        if start >= pos:
            chunks += [text[pos:start], replacement]
            alignments += [
                alignment[pos:start],
                np.full(len(replacement), start, np.int32),
            ]
            pos = stop
    return np.frombuffer(b"".join([*chunks, text[pos:]]), np.uint8), np.concatenate(
        [*alignments, alignment[pos:]]
    )
