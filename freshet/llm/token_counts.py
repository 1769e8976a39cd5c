"""Token counting with a unigram model, using memoized Viterbi segmentation.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
its distinct pre-tokens into a trie, computes a node's forward score once on creation, and caches
the token count of each complete pre-token.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from freshet.llm.batches import apply_arrow_kernel, record, segment_sums
from freshet.llm.corpus import sanitized_text, with_struct_fields

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0

# A score packs the negative log-probability (in units of 1e-9) into an integer's high bits and the
# token count into its low bits. This keeps sums exact and breaks ties in favour of fewer tokens.
_UNITS_PER_NAT = 10**9
_COUNT_BITS = 32


def _pack_score(log_probability: float, n_tokens: int) -> int:
    return (round(-log_probability * _UNITS_PER_NAT) << _COUNT_BITS) + n_tokens


def read_pieces(path: str) -> dict[str, float]:
    """Read the text pieces and their log-probabilities from a SentencePiece model file.

    Unigram models store log-probabilities directly. BPE models store integer scores that only give
    the order in which pieces were learned; those ranks are converted using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_piece_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_piece_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


class PrefixTrie:
    """A trie of pre-tokens in which each node caches the best segmentation score of its prefix.

    The trie is cleared on reaching ``max_nodes`` nodes, which affects performance but not results.
    """

    def __init__(self, pieces: Mapping[str, float], max_nodes: int = 500_000) -> None:
        # Suffixes that are not pieces themselves map to None, so the backward search continues.
        self._endings = {
            piece[start:]: None for piece in pieces for start in range(len(piece))
        }
        self._endings |= {
            piece: _pack_score(log_prob, 1) for piece, log_prob in pieces.items()
        }
        self._unknown = _pack_score(
            min(pieces.values(), default=0) - UNKNOWN_PENALTY, 0
        )
        self._max_nodes = max_nodes
        self._clear()

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._forward = [0]
        self._terminals: dict[str, tuple[int, int]] = {}

    @property
    def n_nodes(self) -> int:
        """The number of cached prefixes."""
        return len(self._children)

    def _insert(self, word: str) -> tuple[int, int]:
        if self.n_nodes >= self._max_nodes:
            self._clear()
        children = self._children
        forward_scores = self._forward
        suffix_scores = self._endings
        text = WORD_BOUNDARY_MARKER + word
        node = 0
        path_scores = [0]
        for stop, char in enumerate(text, 1):
            edge_key = node << 21 | ord(char)
            node = children.get(edge_key)
            if node is None:
                char_score = suffix_scores.get(char) or self._unknown + len(
                    char.encode()
                )
                best_score = path_scores[-1] + char_score
                start = stop - 2
                while start >= 0 and (suffix := text[start:stop]) in suffix_scores:
                    if (score := suffix_scores[suffix]) and path_scores[
                        start
                    ] + score < best_score:
                        best_score = path_scores[start] + score
                    start -= 1
                node = children[edge_key] = len(forward_scores)
                forward_scores.append(best_score)
            path_scores.append(forward_scores[node])
        cost_and_count = self._terminals[word] = divmod(
            path_scores[-1], 1 << _COUNT_BITS
        )
        return cost_and_count

    def measure(self, texts: pa.Array) -> pa.Array:
        """Return the pre-token count, token count and log-probability of each text."""
        words = pc.split_pattern(texts, " ")
        encoded = words.flatten().dictionary_encode()
        offsets = words.offsets.to_numpy()
        distinct_word_stats = [
            self._terminals.get(word) or self._insert(word)
            for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        word_stats = np.array(distinct_word_stats, np.int64).reshape(-1, 2)[
            encoded.indices.to_numpy()
        ]
        has_text = pc.binary_length(texts).to_numpy() > 0
        cost, n_tokens = segment_sums(word_stats, offsets).T * has_text
        return record(
            n_pre_tokens=np.diff(offsets).astype(np.int64) * has_text,
            n_tokens=n_tokens,
            log_probability=-cost / _UNITS_PER_NAT,
        )


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Add ``n_pre_tokens``, and the ``n_tokens`` and ``log_probability`` of the best segmentation.

    As in SentencePiece, a pre-token begins at the start of the text and at every space, and is
    prefixed with the word boundary marker. Out-of-vocabulary characters fall back to one token per
    UTF-8 byte. Ties are broken in favour of fewer tokens. Null or empty text has zero tokens.
    No shuffle is required.
    """
    result_schema = "n_pre_tokens long, n_tokens long, log_probability double"
    return with_struct_fields(
        docs,
        apply_arrow_kernel(
            lambda: PrefixTrie(pieces).measure, result_schema, sanitized_text()
        ),
    )
