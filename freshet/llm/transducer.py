"""A word-to-token-id lexicon stored as a memory-mapped minimal acyclic finite-state transducer.

Ids are emitted on the earliest arc that determines them, so words share states for both common
prefixes and common suffixes. All Python workers on a machine share one copy of the file's pages.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from freshet.llm.batches import strings_to_buffers, lengths_to_offsets, concat_ranges

MAX_WORD_BYTES = 64

# An arc label is either a byte value or the end-of-word marker.
_END_LABEL = 256
_NUM_LABELS = 257

_Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_lexicon(word_to_ids: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal transducer that maps exactly these words to their token ids.

    The output is a sequence of 64-bit integers: the start state, the arc count, the arc keys (state
    and label) in ascending order, the target states, the output offsets, and the outputs.
    """
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
        """Return the state id for a shared prefix, reusing any state with identical arcs."""
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            branch = list(group)
            common_ids = commonprefix([ids for _, ids in branch])
            target = (
                0
                if label == _END_LABEL
                else build_state(branch, depth + 1, len(common_ids))
            )
            arcs.append((label, target, common_ids[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    if any(len(word) > MAX_WORD_BYTES for word in word_to_ids):
        raise ValueError(f"a word of the lexicon has more than {MAX_WORD_BYTES} bytes")
    start_state = build_state(
        sorted(((*word, _END_LABEL), tuple(ids)) for word, ids in word_to_ids.items()),
        0,
        0,
    )
    keys, targets, lengths, outputs = [], [], [], []
    for arcs, state in states.items():
        for label, target, output in arcs:
            keys.append(state * _NUM_LABELS + label)
            targets.append(target)
            lengths.append(len(output))
            outputs.extend(output)
    data = [
        start_state,
        len(keys),
        *keys,
        *targets,
        *lengths_to_offsets(lengths),
        *outputs,
    ]
    return np.array(data, "<i8").tobytes()


class Lexicon:
    """A compiled lexicon backed by a read-only memory-mapped file."""

    def __init__(self, path: str) -> None:
        data = np.asarray(np.memmap(path, "<i8", "r"))
        self._start, self.n_arcs = data[:2]
        self._keys, self._targets, self._offsets, self._outputs = np.split(
            data[2:], np.cumsum([self.n_arcs, self.n_arcs, self.n_arcs + 1])
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up a batch of words in one vectorized traversal of the transducer.

        Returns a boolean mask of known words, the token ids of those words, and the word index of
        each id. A word's ids are in order but not necessarily contiguous.
        """
        data, offsets = strings_to_buffers(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_LABEL)
        is_known = np.zeros(len(words), bool)
        active = np.arange(len(words) if self.n_arcs else 0)
        positions = offsets[active] + active
        states = np.full(len(active), self._start)
        emitting_words = [active[:0]]
        emitting_arcs = [active[:0]]
        while len(active):
            lookup_keys = states * _NUM_LABELS + labels[positions]
            arcs = np.minimum(np.searchsorted(self._keys, lookup_keys), self.n_arcs - 1)
            has_arc = self._keys[arcs] == lookup_keys
            at_end = labels[positions] == _END_LABEL
            has_output = has_arc & (self._offsets[arcs + 1] > self._offsets[arcs])
            emitting_words.append(active[has_output])
            emitting_arcs.append(arcs[has_output])
            is_known[active[has_arc & at_end]] = True
            still_active = has_arc & ~at_end
            active = active[still_active]
            positions = positions[still_active] + 1
            states = self._targets[arcs[still_active]]

        word_indices = np.concatenate(emitting_words)
        arcs = np.concatenate(emitting_arcs)
        word_indices, arcs = (
            word_indices[is_known[word_indices]],
            arcs[is_known[word_indices]],
        )
        lengths = self._offsets[arcs + 1] - self._offsets[arcs]
        ids = self._outputs[concat_ranges(self._offsets[arcs], lengths)]
        return is_known, ids, np.repeat(word_indices, lengths)
