r"""Vectorized pre-tokenization of text batches for a byte-level BPE tokenizer.

The splits match those of the regex
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``,
but are computed by comparing the classes of adjacent characters.
"""

import re
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from freshet.llm.batches import (
    strings_to_buffers,
    to_code_points,
    lengths_to_offsets,
    buffers_to_strings,
)

_UNSEEN, _LETTER, _NUMBER, _BLANK, _OTHER = range(5)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _BLANK: r"\s"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokenizer:
    """Splits texts into pre-tokens. Special tokens are kept intact and act as hard boundaries."""

    def __init__(self, special_tokens: Iterable[str] = ()) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._known_classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def _classes(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points using the tokenizers library, to match its Unicode version."""
        classes = self._known_classes[code_points]
        uncached = np.unique(code_points[classes == _UNSEEN])
        if not len(uncached):
            return classes
        self._known_classes[uncached] = _OTHER
        text = "".join(map(chr, uncached))
        for char_class, pattern in _CLASS_PATTERNS.items():
            matcher = tokenizers.pre_tokenizers.Split(
                tokenizers.Regex(pattern), "removed", True
            )
            self._known_classes[
                [ord(char) for char, _ in matcher.pre_tokenize_str(text)]
            ] = char_class
        return self._known_classes[code_points]

    def _starts(self, text: str, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts in the concatenated texts, plus an entry for the end."""
        code_points = to_code_points(text)
        classes = self._classes(code_points)
        special_spans = [match.span() for match in self._special.finditer(text)]
        is_boundary = np.zeros(len(text) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[[position for span in special_spans for position in span]] = True

        # Split off the last whitespace character before non-whitespace; a space joins what follows.
        is_last_whitespace = (
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_boundary[1:-1]
        )
        is_prefix_space = is_last_whitespace & (code_points[:-1] == ord(" "))
        starts = is_boundary.copy()
        starts[1:-1] |= (classes[:-1] != classes[1:]) & ~is_prefix_space
        starts[:-2] |= is_last_whitespace

        apostrophes = np.flatnonzero(starts[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
        for start, stop in special_spans:
            starts[start + 1 : stop] = False
        return starts

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts as bytes, and each text's offset into that array."""
        utf8_bytes, _ = strings_to_buffers(texts)
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        starts = self._starts(str(utf8_bytes, "utf-8"), text_offsets)
        is_char_start = np.append((utf8_bytes & 0xC0) != 0x80, True)
        is_pre_token_start = np.zeros(len(is_char_start), bool)
        is_pre_token_start[is_char_start] = starts
        pre_tokens = buffers_to_strings(utf8_bytes, np.flatnonzero(is_pre_token_start))
        return pre_tokens, np.searchsorted(np.flatnonzero(starts), text_offsets)
