"""Byte-level BPE tokenizer: loads the vocabulary and merge rules and applies them exactly."""

import heapq
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from freshet.llm.batches import (
    strings_to_buffers,
    lengths_to_offsets,
    offsets_to_segment_ids,
    buffers_to_strings,
)

# Words up to this length are merged in vectorized sweeps. Longer ones could need thousands of them.
_SWEEP_BYTES = 128


def _byte_alphabet() -> dict[str, int]:
    """Map each character of the tokenizer file's byte-level alphabet to its byte value."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


def _validate_byte_level_config(config: dict) -> None:
    """Reject tokenizer settings that would produce different ids from this implementation."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class BytePairTokenizer:
    """A byte-level BPE tokenizer loaded from a JSON file in the tokenizers library's format."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config)
        vocabulary = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        id_to_bytes = {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(
                    alphabet[character] for character in token
                )
        self._size = max(id_to_bytes) + 1
        # The extra, empty entry is the fallback for out-of-vocabulary ids.
        self._contents = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self._size + 1)]
        )
        self._byte_ids = np.array(
            [vocabulary[key] for key in sorted(alphabet, key=alphabet.get)]
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [
                vocabulary[left] * self._size + vocabulary[right]
                for left, right in merges
            ],
            np.int64,
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of merges if the pair has no merge rule."""
        ranks = self._pairs.get_indexer(left_ids * self._size + right_ids)
        return np.where(ranks < 0, len(self._merged), ranks)

    def _merge_by_sweeps(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Merge words in sweeps, each applying every word's lowest-rank merge at all matches."""
        data, offsets = strings_to_buffers(words)
        ids = self._byte_ids[data]
        word_indices = offsets_to_segment_ids(offsets)
        final_ids = [ids[:0]]
        final_word_indices = [word_indices[:0]]
        no_merge = len(self._merged)
        while len(ids):
            ends = np.append(
                np.flatnonzero(word_indices[1:] != word_indices[:-1]), len(ids) - 1
            )
            lengths = np.diff(ends, prepend=-1)
            ranks = self._ranks(ids, np.roll(ids, -1))
            ranks[ends] = no_merge
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, ends - lengths + 1), lengths
            )
            is_active = min_ranks < no_merge
            final_ids.append(ids[~is_active])
            final_word_indices.append(word_indices[~is_active])

            positions = np.flatnonzero(is_active & (ranks == min_ranks))
            # Where pairs overlap, as in "aaa", merge every other pair, starting from the left.
            run_starts = np.maximum.accumulate(
                positions * (np.diff(positions, prepend=-2) > 1)
            )
            positions = positions[(positions - run_starts) % 2 == 0]
            ids[positions], is_active[positions + 1] = (
                self._merged[ranks[positions]],
                False,
            )
            ids = ids[is_active]
            word_indices = word_indices[is_active]
        return np.concatenate(final_ids), np.concatenate(final_word_indices)

    def _merge_by_heap(self, word: bytes) -> list[int]:
        """Merge one word in O(n log n) time, using a heap and a doubly linked list of tokens."""
        ids = [-1, *self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), -1]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            left, right = ids[pos], ids[next_pos[pos]]
            if (
                min(left, right) >= 0
                and (pair := left * self._size + right) in self._pairs
            ):
                heapq.heappush(heap, (self._pairs.get_loc(pair), pos, left, right))

        for pos in range(1, len(word)):
            push_candidate(pos)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if ids[pos] == left and ids[right_pos := next_pos[pos]] == right:
                ids[pos], ids[right_pos] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token_id for token_id in ids if token_id >= 0]

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to pre-tokens, returning the token ids and the word index of each id.

        Ids are ordered within each word, but the words are not in input order.
        """
        is_long = pc.binary_length(words).to_numpy() > _SWEEP_BYTES
        short_indices = np.flatnonzero(~is_long)
        short_ids, positions = self._merge_by_sweeps(words.take(short_indices))
        ids = [short_ids]
        word_indices = [short_indices[positions]]
        for word_index in np.flatnonzero(is_long):
            ids.append(self._merge_by_heap(words[word_index].as_py()))
            word_indices.append(np.full(len(ids[-1]), word_index))
        return np.concatenate(ids), np.concatenate(word_indices)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._contents.take(
            np.where((ids >= 0) & (ids < self._size), ids, self._size)
        )
        data, offsets = strings_to_buffers(tokens)
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = buffers_to_strings(
            data, offsets[lengths_to_offsets(lengths)]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
