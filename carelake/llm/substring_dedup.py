"""Exact substring deduplication using seed-and-extend.

1. *Seed.* For each window of ``min_words`` words, select the ``anchor_words``-word n-gram with the
   lowest hash as its anchor (winnowing; Schleimer, Wilkerson and Aiken, 2003). The choice depends
   only on the window, so identical windows have the same anchor at the same offset. Consecutive
   windows that share an anchor form a *span*.
2. *Extend.* Join each span to the earliest span with the same anchor, and extend the match word by
   word in both directions. A passage that occurs in n documents therefore costs n comparisons.
3. *Reseed.* Windows left unmatched may still be duplicates of each other. Use each whole window as
   its own anchor, which makes the result exact.
4. *Chain.* Merge overlapping matches with the same source and alignment into maximal repeats.

An exact duplicate of an earlier text is treated as a single repeat and skips seeding.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from carelake.llm import arrays, frames
from carelake.llm.words import WORD_PATTERN, Words, window_hashes
from carelake.operators.joins import lookup
from carelake.session import union_by_name

MIN_WORDS = 20
ANCHOR_WORDS = 8

_SPAN_SCHEMA = "anchor long, doc_id long, place long"
_MATCH_SCHEMA = "doc_id long, start long, stop long, source_id long, source_start long, content long"
_POSITION_MASK = np.uint64(0xFFFFFFFF)
# Spans account for most of the shuffled rows, so each span's location is packed into one integer
# (``place``): its start position, anchor offset and length, all in words.
_LOCATION_FIELD_SIZES = (2**30, 2**16, 2**16)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``, with a single shuffle that downstream steps reuse."""
    sortable_cols = [
        F.col(f"`{field.name.replace('`', '``')}`")
        for field in docs.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    rank_col = frames.unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(
        F.asc_nulls_last("text"), *sortable_cols
    )
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    return (
        docs_with_id.withColumn(rank_col, F.row_number().over(window))
        .where(f"{rank_col} = 1")
        .drop(rank_col)
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, taking the leftmost on ties."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_MASK).astype(np.int64)


def _first_occurrence_indices(
    keys: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """For each row of a batch, return the index of the first row with the same key in corpus order."""
    order = np.lexsort((starts, doc_ids, keys))
    bounds = arrays.run_offsets(keys[order])
    first_idx = np.empty(len(keys), np.int64)
    first_idx[order] = np.repeat(order[bounds[:-1]], np.diff(bounds))
    return first_idx


def _corpus_order_window(key_col: str, position_col: str, settled: str) -> WindowSpec:
    """Return a window over each key in corpus order, salting ``settled`` rows with their ``doc_id``.

    Each batch resolves all but one row per key locally. Salting the resolved rows avoids hot keys.
    """
    salt = F.when(F.expr(settled), F.col("doc_id"))
    return Window.partitionBy(key_col, salt).orderBy("doc_id", position_col)


def _winnow(batch: pa.RecordBatch, min_words: int, anchor_words: int) -> frames.Columns:
    """Return the spans in a batch of documents.

    ``stands_for`` holds the batch's span count for an anchor on its first span, and 0 on the rest.
    """
    words = Words(batch["text"])
    ngram_hashes = window_hashes(words.hashes(), anchor_words)
    windows = words.window_starts(min_words)
    window_anchors = _sliding_argmin(ngram_hashes, min_words - anchor_words + 1)[
        windows
    ]
    bounds = arrays.run_offsets(window_anchors)
    span_pos = windows[bounds[:-1]]
    anchor_pos = window_anchors[bounds[:-1]]
    doc_idx = words.text_of(span_pos)
    doc_id = batch["doc_id"].to_numpy()[doc_idx]
    start = span_pos - words.bounds[doc_idx]
    first_idx = _first_occurrence_indices(ngram_hashes[anchor_pos], doc_id, start)
    return {
        "anchor": ngram_hashes[anchor_pos],
        "doc_id": doc_id,
        "place": np.ravel_multi_index(
            (start, anchor_pos - span_pos, np.diff(bounds) + min_words - 1),
            _LOCATION_FIELD_SIZES,
        ),
        "stands_for": np.bincount(first_idx, minlength=len(anchor_pos)),
    }


def _find_seeds(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Collect each document's spans with a non-unique anchor, flagging each anchor's earliest span."""
    spans = frames.map_batches(
        docs,
        partial(_winnow, min_words=min_words, anchor_words=anchor_words),
        f"{_SPAN_SCHEMA}, stands_for int",
    )
    anchor_window = _corpus_order_window("anchor", "place", settled="stands_for = 0")
    flagged_spans = spans.withColumns(
        {
            "earliest": (F.col("stands_for") > 0)
            & (F.row_number().over(anchor_window) == 1),
            "followed": (F.col("stands_for") > 1)
            | F.lead("doc_id").over(anchor_window).isNotNull(),
        }
    )
    seed = F.struct("anchor", "place", "earliest")
    seed_spans = flagged_spans.where(
        ~F.col("earliest") | F.col("followed")
    ).repartition("doc_id")
    return seed_spans.groupBy("doc_id").agg(F.collect_list(seed).alias("seeds"))


def _extract_seed_text(batch: pa.RecordBatch) -> frames.Columns:
    """Explode a batch of documents into one row per seed, with the text of its span."""
    words = Words(batch["text"])
    doc_idx = arrays.segment_ids(batch["seeds"].value_lengths().to_numpy())
    seeds = pa.RecordBatch.from_struct_array(batch["seeds"].flatten())
    start, _, length = np.unravel_index(
        seeds["place"].to_numpy(), _LOCATION_FIELD_SIZES
    )
    span_pos = words.bounds[doc_idx] + start
    n_bytes = words.stops[span_pos + length - 1] - words.starts[span_pos]
    span_bytes = words.data[arrays.concat_ranges(words.starts[span_pos], n_bytes)]
    return {
        "anchor": seeds["anchor"],
        "place": seeds["place"],
        "doc_id": batch["doc_id"].take(doc_idx),
        "quote": arrays.segments_to_binary(
            span_bytes, arrays.lengths_to_offsets(n_bytes)
        ),
    }


def _with_seed_text(seeded_docs: DataFrame, earliest: bool) -> DataFrame:
    selected_seeds = F.filter("seeds", lambda seed: seed["earliest"] == earliest)
    selected_docs = seeded_docs.withColumn("seeds", selected_seeds).where(
        F.size("seeds") > 0
    )
    return frames.map_batches(
        selected_docs, _extract_seed_text, f"{_SPAN_SCHEMA}, quote binary"
    )


def _count_matching_words(
    hashes: np.ndarray,
    pos: np.ndarray,
    source_hashes: np.ndarray,
    source_pos: np.ndarray,
    max_lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive matching words from each position pair in ``direction``, up to ``max_lengths``."""
    n_matched = np.zeros(len(pos), np.int64)
    active_idx = np.flatnonzero(max_lengths > 0)
    while len(active_idx):
        offset = direction * n_matched[active_idx]
        active_idx = active_idx[
            hashes[pos[active_idx] + offset]
            == source_hashes[source_pos[active_idx] + offset]
        ]
        n_matched[active_idx] += 1
        active_idx = active_idx[n_matched[active_idx] < max_lengths[active_idx]]
    return n_matched


def _extend_seeds_batch(batch: pa.RecordBatch, min_words: int) -> frames.Columns:
    """Return the matches between spans and their sources, followed by the unmatched windows."""
    doc_id, source_id = frames.numbers(batch, "doc_id", "source_id")
    start, anchor_offset, _ = np.unravel_index(
        batch["place"].to_numpy(), _LOCATION_FIELD_SIZES
    )
    source_start, source_offset, _ = np.unravel_index(
        batch["source_place"].to_numpy(), _LOCATION_FIELD_SIZES
    )
    words = Words(batch["quote"])
    source_words = Words(batch["source_quote"])
    hashes = words.hashes()
    source_hashes = source_words.hashes()
    pos = words.bounds[:-1] + anchor_offset
    source_pos = source_words.bounds[:-1] + source_offset
    max_right = np.minimum(
        words.counts - anchor_offset, source_words.counts - source_offset
    )
    n_right = _count_matching_words(
        hashes, pos, source_hashes, source_pos, max_right, +1
    )
    n_left = _count_matching_words(
        hashes,
        pos - 1,
        source_hashes,
        source_pos - 1,
        np.minimum(anchor_offset, source_offset),
        -1,
    )
    match_idx = np.flatnonzero(n_left + n_right >= min_words)

    windows = words.window_starts(min_words)
    seed_idx = arrays.segment_ids(words.counts - min_words + 1)
    is_unmatched = (windows < (pos - n_left)[seed_idx]) | (
        windows + min_words > (pos + n_right)[seed_idx]
    )
    windows = windows[is_unmatched]
    seed_idx = seed_idx[is_unmatched]
    content_hashes = window_hashes(hashes, min_words)[windows].view(np.int64)
    window_start = start[seed_idx] + windows - words.bounds[seed_idx]
    first_idx = _first_occurrence_indices(
        content_hashes, doc_id[seed_idx], window_start
    )

    def build_column(match_values: np.ndarray, window_values: np.ndarray) -> np.ndarray:
        return np.concatenate([match_values[match_idx], window_values])

    is_unresolved = build_column(
        np.zeros(len(pos), bool), first_idx == np.arange(len(seed_idx))
    )
    return {
        "doc_id": build_column(doc_id, doc_id[seed_idx]),
        "start": build_column(start + anchor_offset - n_left, window_start),
        "stop": build_column(start + anchor_offset + n_right, window_start + min_words),
        "source_id": pa.array(
            build_column(source_id, doc_id[seed_idx[first_idx]]), mask=is_unresolved
        ),
        "source_start": build_column(
            source_start + source_offset - n_left, window_start[first_idx]
        ),
        "content": build_column(np.zeros(len(pos), np.int64), content_hashes),
    }


def _extend_seeds(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    seeded_docs = docs.join(_find_seeds(docs, min_words, anchor_words), "doc_id")
    sources = _with_seed_text(seeded_docs, earliest=True)
    sources = sources.toDF("anchor", "source_id", "source_place", "source_quote")
    pairs = (
        _with_seed_text(seeded_docs, earliest=False)
        .join(sources, "anchor")
        .drop("anchor")
    )
    candidates = frames.map_batches(
        pairs, partial(_extend_seeds_batch, min_words=min_words), _MATCH_SCHEMA
    )

    location = F.struct(
        F.col("doc_id").alias("source_id"), F.col("start").alias("source_start")
    )
    content_window = _corpus_order_window(
        "content", "start", settled="source_id IS NOT NULL"
    )
    source = F.nvl2(
        "source_id",
        F.struct("source_id", "source_start"),
        F.first(location).over(content_window),
    )
    resolved = candidates.select("doc_id", "start", "stop", source.alias("source"))
    return resolved.where(F.col("source") != location).select(
        "doc_id", "start", "stop", "source.*"
    )


def _find_matches(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Find passages of at least ``min_words`` words, each paired with an earlier occurrence."""
    if not 1 <= anchor_words <= min_words <= _LOCATION_FIELD_SIZES[-1] // 2:
        raise ValueError(
            "An anchor must fit a window, and a window have at most 32,768 words"
        )
    docs = docs.select("doc_id", "text")
    digests = docs.select("doc_id", F.unhex(F.md5("text")).alias("digest"))
    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("source_id"))
    duplicates = (
        lookup(digests, first_ids, "digest", "inner")
        .where("doc_id > source_id")
        .drop("digest")
    )
    docs = docs.join(duplicates, "doc_id", "left")
    full_matches = docs.where("source_id IS NOT NULL").withColumns(
        {
            "start": F.lit(0),
            "stop": F.nvl2(
                "source_id", F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)
            ),
            "source_start": F.lit(0),
        }
    )
    partial_matches = _extend_seeds(
        docs.where("source_id IS NULL").drop("source_id"), min_words, anchor_words
    )
    return partial_matches.unionByName(
        full_matches.where(F.col("stop") >= min_words).drop("text")
    )


def _chain_matches(matches: DataFrame) -> DataFrame:
    alignment_keys = ("doc_id", "source_id", "shift")
    window = Window.partitionBy(*alignment_keys).orderBy("start")
    after_gap = F.col("start") > F.lag("stop").over(window)
    return (
        matches.withColumn("shift", F.col("source_start") - F.col("start"))
        .repartition("doc_id")
        .withColumn("after_gap", after_gap)
        .withColumn("chain", F.count_if("after_gap").over(window))
        .groupBy(*alignment_keys, "chain")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .selectExpr(
            "doc_id", "start", "stop", "source_id", "start + shift AS source_start"
        )
    )


def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Return the passages that :func:`remove_repeats` removes, each with its source location.

    Words ``[start, stop)`` of ``doc_id`` match the words of ``source_id`` beginning at
    ``source_start``. Repeats from different sources may overlap.
    """
    return _chain_matches(
        _find_matches(_deduplicate_by_id(docs), min_words, anchor_words)
    )


def cut_out(texts: pa.Array, repeats: pa.Array) -> frames.Columns:
    """Remove the words in each ``[start, stop)`` range from the texts, with their trailing whitespace."""
    words = Words(texts)
    doc_offsets = np.repeat(
        words.bounds[:-1], repeats.value_lengths().fill_null(0).to_numpy()
    )
    start, stop = (
        doc_offsets + repeats.flatten().field(name).to_numpy()
        for name in ("start", "stop")
    )
    removed_idx = np.flatnonzero(arrays.interval_mask(start, stop, len(words)))
    doc_idx = words.text_of(removed_idx)
    text_ends = words.text_bounds[1:] - 1
    removed_stops = np.minimum(
        np.append(words.starts, len(words.data))[removed_idx + 1], text_ends[doc_idx]
    )
    removed_sizes = removed_stops - words.starts[removed_idx]
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[arrays.concat_ranges(words.starts[removed_idx], removed_sizes)] = (
        keep_mask[text_ends]
    ) = False
    removed_bounds = np.searchsorted(removed_idx, words.bounds)
    output_sizes = (
        np.diff(words.text_bounds)
        - 1
        - arrays.segment_sums(removed_sizes, removed_bounds)
    )
    output_texts = arrays.segments_to_binary(
        words.data[keep_mask], arrays.lengths_to_offsets(output_sizes)
    ).view(pa.large_string())
    return {
        "text": pc.if_else(texts.is_valid(), output_texts, None),
        "n_words": words.counts,
        "n_removed": np.diff(removed_bounds),
    }


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that occurred earlier.

    "Earlier" means in a document with a lower ID or at a lower position in the same document. All
    windows are evaluated against the original input. Each word is removed with its trailing
    whitespace, and the rest of ``text`` is unchanged. Adds ``n_words`` (the input word count) and
    ``n_removed``, and preserves all other columns. ``anchor_words`` only affects performance: longer
    anchors produce more spans but fewer chance matches.

    Null texts stay null. Rows that share an ID are deduplicated, keeping the first when sorted by
    text. Rows with a null ID cannot be ordered, so their text is left unchanged and is never used
    as a match source.
    """
    unique_docs = _deduplicate_by_id(docs)
    repeats_col = frames.unique_column_name(docs, "repeats")
    repeats = _chain_matches(_find_matches(unique_docs, min_words, anchor_words))
    repeats = repeats.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias(repeats_col)
    )
    docs_with_repeats = union_by_name(
        [
            docs.where(F.col("doc_id").isNull()),
            unique_docs.join(repeats, "doc_id", "left"),
        ]
    )
    schema = "text string, n_words long, n_removed long"
    return frames.with_computed_columns(
        docs_with_repeats, cut_out, schema, "text", repeats_col
    ).drop(repeats_col)
