"""Quality filtering by content share, with lines classified by a sequence model.

Two heuristic rules apply first: a document needs at least ten words, with at most 20% of them in
repeated windows. A conditional random field (CRF) then labels each non-blank line as content or
boilerplate, based on its surface features and the labels of adjacent lines. The features are
language-agnostic.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import arrays, frames
from carelake.llm.line_crf import LineCrf
from carelake.llm.words import LINE_FEED, Words, span_hashes, window_hashes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

LINE_FEATURES = (
    "bias",
    "log_words",
    "log_word_length",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "ends_sentence",
    "starts_small",
    "stutter_share",
    "repeat_share",
    "is_duplicate",
)

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_VERDICT_SCHEMA = "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
_RUN_LINES = 6
_CHAIN_LINES = 24


def _char_mask(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes that match any of the given ASCII characters."""
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _repeated_word_mask(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in its text."""
    starts = words.window_starts(REPEAT_WINDOW)
    text_idx = arrays.segment_ids(
        np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    ).astype(np.uint64)
    keys = window_hashes(hashes, REPEAT_WINDOW)[starts] + text_idx
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~arrays.run_start_mask(keys[order]))
    repeat_starts = starts[order[np.concatenate([duplicate_idx - 1, duplicate_idx])]]
    return arrays.interval_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)
    )


@dataclass(frozen=True)
class _Lines:
    """The non-blank lines in a batch of texts; ``bounds`` holds each text's line offsets."""

    bounds: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def _extract_line_features(texts: pa.Array) -> _Lines:
    words = Words(texts)
    data, hashes = words.data, words.hashes()
    all_starts = np.append(0, np.flatnonzero(data == LINE_FEED) + 1)
    non_blank_idx = np.flatnonzero(np.diff(np.searchsorted(words.starts, all_starts)))
    starts = all_starts[non_blank_idx]
    sizes = np.diff(all_starts)[non_blank_idx] - 1
    byte_bounds = np.append(starts, len(data))
    word_bounds = np.searchsorted(words.starts, byte_bounds)
    bounds = np.searchsorted(starts, words.text_bounds)
    text_idx = arrays.segment_ids(np.diff(bounds))

    def count_per_line(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), byte_bounds))

    line_keys = span_hashes(data, starts, sizes) + text_idx.astype(np.uint64)
    is_duplicate = np.ones(len(starts), np.int64)
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = 0
    repeats_previous_word = ~arrays.run_start_mask(hashes)
    repeats_previous_word[word_bounds[:-1]] = False
    n_words = np.diff(word_bounds)
    n_chars = arrays.segment_sums(
        words.stops - words.starts, word_bounds
    ) - count_per_line(data & 0xC0 == 0x80)
    counts = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": count_per_line(_char_mask(data, SYMBOLS)),
        "n_dup_lines": is_duplicate,
        "n_repeat_words": arrays.segment_sums(
            _repeated_word_mask(words, hashes), word_bounds
        ),
    }
    # Smooth the denominator so that very short lines do not produce extreme ratios.
    smoothed_length = n_chars + 8
    features = {
        "bias": np.ones(len(starts)),
        "log_words": np.log(n_words),
        "log_word_length": np.log1p(n_chars / n_words),
        "capital_share": count_per_line(_char_mask(data, string.ascii_uppercase))
        / smoothed_length,
        "digit_share": count_per_line(_char_mask(data, string.digits))
        / smoothed_length,
        "punctuation_share": count_per_line(_char_mask(data, string.punctuation))
        / smoothed_length,
        "symbol_share": np.sqrt(counts["n_symbols"] / smoothed_length),
        "ends_sentence": _char_mask(data[words.stops[word_bounds[1:] - 1] - 1], ".?"),
        "starts_small": _char_mask(
            data[words.starts[word_bounds[:-1]]], string.ascii_lowercase
        ),
        "stutter_share": arrays.segment_sums(repeats_previous_word, word_bounds)
        / n_words,
        "repeat_share": counts["n_repeat_words"] / n_words,
        "is_duplicate": is_duplicate,
    }
    line_numbers = (
        non_blank_idx - np.searchsorted(all_starts, words.text_bounds)[text_idx]
    )
    return _Lines(
        bounds,
        line_numbers,
        counts,
        np.column_stack([features[name] for name in LINE_FEATURES]),
    )


def _split_line_runs(batch: pa.RecordBatch) -> frames.Columns:
    """Split each example's line features into short runs, each with a hash for random ordering."""
    lines = _extract_line_features(batch["text"])
    run_counts = -(-np.diff(lines.bounds) // _RUN_LINES)
    example_idx = arrays.segment_ids(run_counts)
    run_idx = arrays.concat_ranges(0, run_counts)
    bounds = np.append(
        lines.bounds[example_idx] + _RUN_LINES * run_idx, len(lines.features)
    )
    return {
        "shuffle": arrays.mix64(
            (batch["text_hash"].to_numpy()[example_idx] + run_idx).view(np.uint64)
        ),
        "is_content": batch["is_content"].take(example_idx),
        "features": arrays.segments_to_binary(
            lines.features.ravel(), bounds * len(LINE_FEATURES)
        ),
    }


def build_training_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int = 5000
) -> DataFrame:
    """Build examples for :func:`train` from up to ``max_documents`` documents with a ``quality`` label.

    Lines of high-quality documents are treated as content, and lines of low-quality documents as
    boilerplate.
    """
    sampled_labels = F.broadcast(frames.sample_labels(labels, "quality", max_documents))
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return examples.select("text", F.col("label").alias("is_content"))


def train(examples: DataFrame, max_runs: int = 8000) -> LineCrf:
    """Train the line CRF on rows of ``text`` and ``is_content``, a label applied to every line.

    Texts are split into runs of a few lines. Up to ``max_runs`` runs are sampled by hash and
    concatenated into sequences that mix content and boilerplate, as a real page does. If either
    class is missing from the sample, the returned model labels every line as content.
    """
    examples = examples.select(
        "text", "is_content", F.xxhash64("text").alias("text_hash")
    )
    schema = "shuffle long, is_content boolean, features binary"
    runs = frames.map_batches(examples.dropna(), _split_line_runs, schema)
    runs = runs.orderBy("shuffle", "is_content").limit(max_runs).toArrow()
    data, bounds = arrays.get_bytes_and_offsets(runs["features"].combine_chunks())
    features = data.view(np.float64).reshape(-1, len(LINE_FEATURES))
    lines_per_run = np.diff(bounds) // (features.itemsize * len(LINE_FEATURES))
    states = np.repeat(frames.numbers(runs, "is_content")[0], lines_per_run).astype(
        np.int64
    )
    if len(set(states)) < 2:
        return LineCrf.of(np.zeros(len(LINE_FEATURES) + 4))
    chain_idx = np.resize(
        np.arange(len(states)), (-(-len(states) // _CHAIN_LINES), _CHAIN_LINES)
    )
    return LineCrf.fit(features[chain_idx], states[chain_idx])


def _assess_batch(
    texts: pa.Array, model: LineCrf, min_content_share: float
) -> frames.Columns:
    lines = _extract_line_features(texts)
    counts = {
        name: arrays.segment_sums(values, lines.bounds)
        for name, values in lines.counts.items()
    }
    n_words = counts["n_words"]
    is_content = model.decode(lines.features, lines.bounds)
    content_share = arrays.segment_sums(
        lines.counts["n_words"] * is_content, lines.bounds
    ) / np.maximum(n_words, 1)
    base_failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    boilerplate_idx = np.flatnonzero(~is_content)
    return counts | {
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "boilerplate_lines": pa.LargeListArray.from_arrays(
            np.searchsorted(boilerplate_idx, lines.bounds),
            lines.numbers[boilerplate_idx],
        ),
    }


def assess(
    docs: DataFrame, model: LineCrf, min_content_share: float = 0.5
) -> DataFrame:
    """Add quality statistics and the filter result to each row, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and symbols.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in five-word windows that repeat within the text.
    - ``base_failed``: whether the text fails either heuristic rule.
    - ``boilerplate_lines``: the zero-based line numbers classified as boilerplate.
    - ``content_share``: the fraction of words outside boilerplate lines.
    - ``kept``: whether both rules pass and ``content_share`` is at least ``min_content_share``.

    Null or empty texts get zero counts and are rejected. Rows are evaluated independently,
    regardless of their IDs, and all other columns are preserved.
    """
    assess_fn = partial(_assess_batch, model=model, min_content_share=min_content_share)
    return frames.with_computed_columns(
        docs, assess_fn, f"{_COUNTS_SCHEMA}, {_VERDICT_SCHEMA}", "text"
    )
