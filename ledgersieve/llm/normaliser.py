"""SentencePiece text normalisation that tracks the source offset of each normalised byte."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

SPACE = ord(" ")
SPACE_SYMBOL = "▁".encode()

# Maps a start offset in the source to the end offset and replacement of the longest rule that matches there.
Matches = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A model's precompiled rewrite rules: a double-array trie of source strings, followed by their replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        self._label = units & 0x800000FF
        self._ends_rule = (units & 0x100) != 0
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._value = units & 0x7FFFFFFF
        self._replacements = compiled[4 + trie_bytes :]

    def longest_matches(self, source: bytes) -> Matches:
        """Find the longest match at each character with a vectorised trie traversal, one byte per step."""
        data = np.frombuffer(source, np.uint8)
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        nodes = np.full(len(starts), self._children[0])
        matches, depth = {}, 0
        while (in_bounds := starts + depth < len(data)).any():
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
            byte = data[starts + depth]
            units = nodes ^ byte
            in_trie = self._label[units] == byte
            starts = starts[in_trie]
            units = units[in_trie]
            depth = depth + 1
            nodes = self._children[units]
            is_terminal = self._ends_rule[units]
            for start, value in zip(
                starts[is_terminal].tolist(), self._value[nodes[is_terminal]].tolist()
            ):
                matches[start] = (
                    start + depth,
                    self._replacements[value : self._replacements.index(0, value)],
                )
        return matches


@dataclass
class Normaliser:
    """Applies longest-prefix-match replacements from left to right, then the model's whitespace rules.

    ``verbatim`` holds the model's user-defined symbols, which are never rewritten.
    """

    character_map: CharacterMap | None
    verbatim: Sequence[bytes]
    collapse_spaces: bool
    mark_spaces: bool
    leading_space: bool
    trailing_space: bool

    def __call__(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Normalise valid UTF-8. Return the text and the source offset of each of its bytes, plus the end offset."""
        matches = self._matches(source)
        begin = 0
        end = len(source)
        while (
            self.collapse_spaces
            and (match := matches.get(begin, (begin + 1, source[begin : begin + 1])))[1]
            == b" "
        ):
            begin = match[0]
        if begin == end:
            return b"", np.array([end], np.int32)
        text, offsets = _apply_replacements(source, matches)
        if self.collapse_spaces:
            data = np.frombuffer(text, np.uint8)
            keep_mask = (data != SPACE) | (np.append(SPACE, data)[:-1] != SPACE)
            text = data[keep_mask].tobytes()
            offsets = offsets[keep_mask]
        if self.leading_space:
            text = b" " + text
            offsets = np.append(np.int32(begin), offsets)
        space = SPACE_SYMBOL if self.mark_spaces else b" "
        widths = np.where(np.frombuffer(text, np.uint8) == SPACE, len(space), 1)
        text = text.replace(b" ", space)
        offsets = np.repeat(offsets, widths)
        length = len(text)
        while self.collapse_spaces and text.endswith(space, 0, length):
            length -= len(space)
            end = offsets[length]
        suffix = space if self.trailing_space else b""
        return text[:length] + suffix, np.append(
            offsets[:length], np.full(len(suffix) + 1, end, np.int32)
        )

    def _matches(self, source: bytes) -> Matches:
        matches = (
            self.character_map.longest_matches(source) if self.character_map else {}
        )
        if matches and self.verbatim:
            matches |= {
                match.start(): (match.end(1), match[1])
                for match in self._verbatim_pattern.finditer(source)
            }
        return matches

    @cached_property
    def _verbatim_pattern(self) -> re.Pattern[bytes]:
        longest_first = sorted(self.verbatim, key=len, reverse=True)
        return re.compile(b"(?=(%b))" % b"|".join(map(re.escape, longest_first)))


def _apply_replacements(source: bytes, matches: Matches) -> tuple[bytes, np.ndarray]:
    """Apply non-overlapping matches, and return the text with the source offset of each byte.

    A copied byte maps to the start of its character, and a replacement byte to the start of its match.
    """
    is_char_start = (np.frombuffer(source, np.uint8) & 0xC0) != 0x80
    char_offsets = np.maximum.accumulate(
        np.arange(len(source), dtype=np.int32) * is_char_start
    )
    parts, offsets, cursor = [], [], 0
    for start, (end, replacement) in sorted(matches.items()):
        if start >= cursor:
            parts += [source[cursor:start], replacement]
            offsets += [
                char_offsets[cursor:start],
                np.full(len(replacement), start, np.int32),
            ]
            cursor = end
    return b"".join([*parts, source[cursor:]]), np.concatenate(
        [*offsets, char_offsets[cursor:]]
    )
