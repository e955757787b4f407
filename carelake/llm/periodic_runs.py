"""Find and collapse periodic runs: spans in which a text repeats the same words consecutively.

Such runs come from looping generators, broken templates and keyword stuffing. Every run ends in a
branching square (tandem repeat), which is found with a suffix array. Rotating that square as far
left as possible gives the run's start, and squares that cover the same span are merged into one run
with the smallest period. There is no limit on the period, and no shuffle is needed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm import arrays, frames
from carelake.llm.substring_dedup import cut_out
from carelake.llm.suffix_array import SuffixArray
from carelake.llm.words import Words, is_space

MIN_WORDS = 24
MIN_REPEATS = 3

_RUNS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long"


def _words_to_symbols(words: Words) -> np.ndarray:
    """Encode words as integers shared only by equal words in the same text, and append a sentinel."""
    word_bytes = words.data[~is_space(words.data)]
    word_array = arrays.segments_to_binary(
        word_bytes, arrays.lengths_to_offsets(words.stops - words.starts)
    )
    word_ids = pc.dictionary_encode(word_array).indices.to_numpy()
    return np.append(arrays.segment_ids(words.counts) * len(words) + word_ids, -1)


def find_runs(symbols: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Return the starts, stops and periods of the runs in a sequence, sorted by start, then period."""
    suffix_array = SuffixArray(symbols)
    square_start, period = suffix_array.branching_squares()
    start = square_start - suffix_array.equal_before(
        square_start, square_start + period
    )
    stop = square_start + 2 * period
    long_enough = stop - start >= np.maximum(min_words, min_repeats * period)
    spans = np.array([start, stop, period])[:, long_enough]
    spans = spans[:, np.lexsort(spans[::-1])]
    runs = spans[:, arrays.run_start_mask(*spans[:2])]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _collapse_runs_batch(
    texts: pa.Array, min_words: int, min_repeats: int, shortened: str
) -> frames.Columns:
    words = Words(texts)
    start, stop, period = find_runs(_words_to_symbols(words), min_words, min_repeats)
    offsets = np.searchsorted(start, words.bounds)
    length = stop - start
    start = start - words.bounds[words.text_of(start)]

    def group_by_text(**fields: np.ndarray) -> pa.Array:
        records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.LargeListArray.from_arrays(offsets, records)

    has_runs = np.diff(offsets) > 0
    repeat_spans = group_by_text(start=start + period, stop=start + length)
    collapsed = cut_out(texts.filter(has_runs), repeat_spans.filter(has_runs))
    n_dropped = np.zeros(len(texts), np.int64)
    n_dropped[has_runs] = collapsed["n_removed"]
    return {
        "n_words": words.counts,
        "runs": group_by_text(start=start, length=length, period=period),
        "n_dropped": n_dropped,
        shortened: collapsed["text"].take(
            pa.array(np.cumsum(has_runs) - 1, mask=~has_runs)
        ),
    }


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Find the periodic runs in each ``text`` and collapse each run to its first period.

    A run is a maximal periodic span of words, reported with its smallest ``period``. It must have
    at least ``min_words`` words and ``min_repeats`` full periods. Adds ``n_words`` (the input word
    count), ``runs`` (``start`` word, ``length`` and ``period``, sorted by start, then period) and
    ``n_dropped``. Runs may overlap and nest: a word is dropped if it falls after the first period
    of any run. Its trailing whitespace is dropped too, and the rest of the text is unchanged. Words
    are compared exactly, not by hash.

    A null text stays null; null and empty texts have no runs. Rows are processed independently of
    each other and of their ids, so duplicate rows are retained. Other columns are preserved.
    """
    if min_repeats < 2:
        raise ValueError("A run must hold its period at least twice")
    shortened = frames.unique_column_name(docs, "shortened")
    collapse_fn = partial(
        _collapse_runs_batch,
        min_words=min_words,
        min_repeats=min_repeats,
        shortened=shortened,
    )
    with_runs = frames.with_computed_columns(
        docs, collapse_fn, f"{_RUNS_SCHEMA}, {shortened} string", "text"
    )
    return with_runs.withColumn("text", F.coalesce(shortened, "text")).drop(shortened)


def most_repeated_run(runs: Column | str) -> Column:
    """Return the first run with the highest length-to-period ratio, or null if there are no runs."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)
