"""An adaptive match model that predicts bytes from earlier occurrences in the same text.

The model maps the hash of each three-word context to the word that most recently followed it, and
predicts that word's bytes up to the first mismatch. Its confidence *level* rises with the number of
consecutive correctly predicted words. State is reset for each text, so texts are independent.
"""

from __future__ import annotations

import numpy as np

from carelake.llm import arrays, words

CONTEXT_WORDS = 3
# Minimum number of consecutive correctly predicted words for each confidence level.
STREAK_THRESHOLDS = (0, 1, 4, 16)


def _find_previous_occurrences(
    hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of words whose context occurred earlier in the text, and of its last successor."""
    context_starts = np.flatnonzero(
        text_idx[CONTEXT_WORDS:] == text_idx[:-CONTEXT_WORDS]
    )
    keys = words.window_hashes(hashes, CONTEXT_WORDS)[context_starts] + text_idx[
        context_starts
    ].view(np.uint64)
    order = np.argsort(keys, kind="stable")
    repeat_idx = np.flatnonzero(~arrays.run_start_mask(keys[order]))
    next_idx = context_starts[order] + CONTEXT_WORDS
    return next_idx[repeat_idx], next_idx[repeat_idx - 1]


def expectations(stream: np.ndarray) -> np.ndarray:
    """Return ``256 * predicted_byte + level`` for each byte, or 0 where there is no prediction.

    In ``stream``, each word is terminated by a space and each text by a line feed.
    """
    word_ends = np.flatnonzero((stream == words.SPACE) | (stream == words.LINE_FEED))
    lengths = np.diff(word_ends, prepend=-1)
    is_text_end = stream[word_ends] == words.LINE_FEED
    starts = word_ends - lengths + 1
    hashes = words.span_hashes(stream, starts, lengths)
    word_idx, source_idx = _find_previous_occurrences(
        hashes, np.cumsum(is_text_end) - is_text_end
    )

    miss_idx = np.arange(len(hashes))
    miss_idx[word_idx[hashes[word_idx] == hashes[source_idx]]] = 0
    streak = word_idx - 1 - np.maximum.accumulate(miss_idx)[word_idx - 1]
    level = np.searchsorted(STREAK_THRESHOLDS, streak, side="right")

    sizes = np.minimum(lengths[word_idx], lengths[source_idx])
    pos = arrays.concat_ranges(starts[word_idx], sizes)
    expected = stream[arrays.concat_ranges(starts[source_idx], sizes)]
    cumulative_errors = arrays.lengths_to_offsets(stream[pos] != expected)
    prefix_matches = cumulative_errors[:-1] == np.repeat(
        cumulative_errors[arrays.lengths_to_offsets(sizes)[:-1]], sizes
    )
    predictions = np.zeros(len(stream), np.uint16)
    predictions[pos[prefix_matches]] = (
        256 * expected.astype(np.uint16) + np.repeat(level, sizes)
    )[prefix_matches]
    return predictions
