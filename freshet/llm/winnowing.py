"""Winnowing: select anchor n-grams so that identical word windows always share an anchor."""

import numpy as np
import pyarrow as pa

from freshet.llm.batches import SpanHasher, concat_ranges, record, split_words

SEEDS_TYPE = (
    "array<struct<anchor: long, context: long, lead: short, length: short,"
    " start: int, stop: int, copies: int>>"
)


def sliding_window_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, in O(log width) passes."""
    indices, current_width = np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        right_is_smaller = values[step:] < values[:-step]
        indices = np.where(right_is_smaller, indices[step:], indices[:-step])
        values = np.minimum(values[step:], values[:-step])
        current_width = current_width + step
    return indices


def find_seeds(texts: pa.Array, window_words: int, anchor_words: int) -> pa.Array:
    """Return the list of seeds for each text.

    A window's ``anchor`` is its minimum-hash n-gram of ``anchor_words`` words. Adjacent windows
    with the same anchor form one seed, whose ``context`` is the hash of all their words: ``length``
    words from ``start``, of which ``lead`` precede the anchor. In periodic text, consecutive
    identical seeds are merged into one, with a ``copies`` count and the ``stop`` of the last copy.
    """
    words = split_words(texts)
    hash_spans = SpanHasher(words)
    ngram_starts = np.arange(max(len(words.indices) - anchor_words + 1, 0))
    ngram_hashes = hash_spans(ngram_starts, ngram_starts + anchor_words)
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - window_words + 1, 0)
    )
    window_anchors = sliding_window_argmin(
        ngram_hashes, window_words - anchor_words + 1
    )[window_starts]

    anchor_changes = np.flatnonzero(np.diff(window_anchors, prepend=-1))
    anchor_positions = window_anchors[anchor_changes]
    starts = window_starts[anchor_changes]
    lengths = np.diff(anchor_changes, append=len(window_anchors)) + window_words - 1
    context_hashes = hash_spans(starts, starts + lengths)
    row_indices = np.searchsorted(words.offsets, starts, side="right") - 1

    run_starts = np.flatnonzero(
        np.diff(row_indices, prepend=-1) | np.diff(context_hashes, prepend=0)
    )
    copies = np.diff(run_starts, append=len(starts))
    text_offsets = words.offsets[row_indices[run_starts]]
    seeds = record(
        anchor=ngram_hashes[anchor_positions[run_starts]],
        context=context_hashes[run_starts],
        lead=(anchor_positions - starts)[run_starts].astype(np.int16),
        length=lengths[run_starts].astype(np.int16),
        start=(starts[run_starts] - text_offsets).astype(np.int32),
        stop=((starts + lengths)[run_starts + copies - 1] - text_offsets).astype(
            np.int32
        ),
        copies=copies.astype(np.int32),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices[run_starts], np.arange(len(texts) + 1)), seeds
    )
