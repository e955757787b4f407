"""Detect training documents that contain benchmark test items.

Items are stored in a BM25 index of word bigrams. Each passage of each document is a query that
retrieves all items scoring above their threshold. Candidates are then verified by their overlap
with the item's question and answer. Matching ignores case and punctuation. The index is broadcast
to avoid shuffling the corpus. If there are too many items to broadcast at once, they are searched
one shard at a time using global statistics, so sharding does not affect the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import null_to_empty
from carelake.llm import arrays, bm25, frames
from carelake.llm.words import Words, normalized_words, window_hashes
from carelake.operators.joins import lookup
from carelake.session import union_by_name
from carelake.sources.workspace import materialize

TERM_WORDS = 2
OVERLAP_WORDS = 3
SHARD_BYTES = 8 << 20

# Treat each Chinese or Japanese character as a word, and full-width punctuation as a separator.
_CJK_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
)
_ITEM_SCHEMA = "item_id long, question string, answer string"
_MATCH_TYPE = "struct<item_id: long, question_overlap: double, answer_overlap: double>"


@dataclass(frozen=True)
class LeakConfig:
    """Thresholds and window sizes for leak detection.

    An item has leaked if a text contains ``run_words`` consecutive words of it, or if a single
    *frame* (verification window) covers at least the fraction ``min_overlap`` of both its question
    and its answer. Coverage is measured with word trigrams; shorter parts must match in full.

    Passages are sliding windows of ``passage_words`` words with a stride of half that. Frames start
    at the same offsets and are at least as long, extended by whole strides until any span of 1.5
    times the item's word count fits in one frame.
    """

    run_words: int = 13
    min_overlap: float = 0.7
    passage_words: int = 128

    def __post_init__(self):
        if not OVERLAP_WORDS <= self.run_words <= self.stride:
            raise ValueError(
                "A run must have at least three words, and fit half a passage"
            )
        if not 0 < self.min_overlap <= 1:
            raise ValueError("The overlap must be a share above 0")

    @property
    def stride(self) -> int:
        """The number of words between the starts of consecutive passages."""
        return self.passage_words // 2

    def strides_per_frame(self, item_words: np.ndarray) -> np.ndarray:
        """Return the frame length, in strides, for items with the given word counts."""
        return 1 - (-3 * item_words // (2 * self.stride))


def _tokenize(texts: pa.Array) -> Words:
    return normalized_words(pc.replace_substring_regex(texts, _CJK_PATTERN, r" \1 "))


class _TokenizedItems:
    """The words, terms, and question and answer lengths (``parts``) of a batch of items.

    A term is a word bigram, or a unigram for a single-word part. Its position is that of its first
    word.
    """

    def __init__(self, items: pa.RecordBatch):
        self.words = _tokenize(
            pc.binary_join_element_wise(items["question"], items["answer"], " ")
        )
        self.hashes = self.words.hashes()
        question_words = _tokenize(items["question"]).counts
        self.parts = np.column_stack(
            [question_words, self.words.counts - question_words]
        ).ravel()
        bigram_idx = self.words.window_starts(TERM_WORDS)
        unigram_idx = arrays.lengths_to_offsets(self.parts)[:-1][self.parts == 1]
        terms = np.append(
            window_hashes(self.hashes, TERM_WORDS)[bigram_idx], self.hashes[unigram_idx]
        )
        starts = np.append(bigram_idx, unigram_idx)
        ends = np.append(bigram_idx + 1, unigram_idx)
        order = np.argsort(starts, kind="stable")
        self.terms = terms[order]
        self.starts = starts[order]
        self._lasts = ends[order]

    def weakest_runs(self, weights: np.ndarray, run_words: int) -> np.ndarray:
        """Return each item's minimum score over its ``run_words``-grams, or infinity if it has none."""
        bigram_weights = np.bincount(
            self.starts, weights * (self._lasts > self.starts), len(self.words)
        )
        prefix_sums = np.append(0, np.cumsum(bigram_weights))
        run_starts = self.words.window_starts(run_words)
        min_scores = np.full(len(self.words.counts), np.inf)
        scores = prefix_sums[run_starts + run_words - 1] - prefix_sums[run_starts]
        np.minimum.at(min_scores, self.words.text_of(run_starts), scores)
        return min_scores

    def weakest_overlaps(self, weights: np.ndarray, min_overlap: float) -> np.ndarray:
        """Return each item's lower bound on the score of a text meeting ``min_overlap`` on both parts.

        Covered words occur in runs of three or more, so at least two bigrams match for every three
        covered words. The bound assumes these are the part's lowest-weighted bigrams.
        """
        word_part_ids = arrays.segment_ids(self.parts)
        within_part = word_part_ids[self.starts] == word_part_ids[self._lasts]
        part_ids = word_part_ids[self.starts[within_part]]
        weights = weights[within_part]
        sorted_weights = weights[np.lexsort((weights, part_ids))]
        min_terms = np.ceil(2 * np.ceil(min_overlap * self.parts - 1e-9) / 3)
        is_included = (
            arrays.concat_ranges(0, np.bincount(part_ids)) < min_terms[part_ids]
        )
        return np.bincount(
            part_ids // 2, sorted_weights * is_included, len(self.words.counts)
        )


def _extract_item_terms(batch: pa.RecordBatch) -> frames.Columns:
    """Add a ``terms`` column with each item's term hashes."""
    items = _TokenizedItems(batch)
    bounds = np.searchsorted(items.starts, items.words.bounds)
    terms = pa.LargeListArray.from_arrays(bounds, items.terms.view(np.int64))
    return dict(zip(batch.schema.names, batch.columns)) | {"terms": terms}


def _find_shared_windows(
    item: np.ndarray, region: np.ndarray, width: int
) -> np.ndarray:
    """Return the start positions of the item's n-grams that also occur in the region."""
    return arrays.find_in_sorted(
        np.sort(window_hashes(region, width)), window_hashes(item, width)
    )[0]


def _overlap_ratio(part: np.ndarray, region: np.ndarray) -> float:
    if not len(part):
        return 1.0
    width = min(OVERLAP_WORDS, len(part))
    match_starts = _find_shared_windows(part, region, width)
    return arrays.interval_mask(match_starts, match_starts + width, len(part)).mean()


class BenchmarkIndex:
    """A batch of tokenized benchmark items and their inverted index.

    Each item's threshold is a score that at least one passage must reach if the item has leaked.
    Retrieval therefore only prunes candidates and introduces no false negatives.
    """

    def __init__(
        self, batch: pa.RecordBatch, statistics: bm25.CollectionStats, leak: LeakConfig
    ):
        items = _TokenizedItems(batch)
        self.leak = leak
        self.item_ids = batch["item_id"].to_pylist()
        self.hashes = items.hashes
        self.bounds = items.words.bounds
        self.question_words = items.parts[0::2]
        self.strides = leak.strides_per_frame(items.words.counts)

        item_idx = items.words.text_of(items.starts)
        weights = statistics.weights(items.terms, item_idx)
        passages_per_frame = (self.strides + 1) // 2
        self.thresholds = np.minimum(
            items.weakest_runs(weights, leak.run_words),
            items.weakest_overlaps(weights, leak.min_overlap) / passages_per_frame,
        )
        self.index = bm25.InvertedIndex(
            items.terms, item_idx, weights / self.thresholds[item_idx], len(batch)
        )

    def _overlaps(self, item: int, region: np.ndarray) -> tuple[float, float] | None:
        """Return the question and answer overlap ratios if the region leaks the item, else None."""
        words = self.hashes[self.bounds[item] : self.bounds[item + 1]]
        parts = np.split(words, [self.question_words[item]])
        question_overlap, answer_overlap = (
            _overlap_ratio(part, region) for part in parts
        )
        meets_min_overlap = (
            min(question_overlap, answer_overlap) >= self.leak.min_overlap
        )
        if meets_min_overlap or len(
            _find_shared_windows(words, region, self.leak.run_words)
        ):
            return question_overlap, answer_overlap
        return None

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the id, question overlap and answer overlap of every leaked item, per text."""
        words, stride = _tokenize(texts), self.leak.stride
        hashes = words.hashes()
        term_hits = map(self.index.look_up, (window_hashes(hashes, TERM_WORDS), hashes))
        positions, term_ids = map(np.concatenate, zip(*term_hits))
        # Passages are keyed by start offset. Each term is in two passages, except at a text's start.
        text_starts = words.bounds[words.text_of(positions)]
        passage_starts = positions - (positions - text_starts) % stride
        passages = np.concatenate(
            [passage_starts, np.maximum(passage_starts - stride, text_starts)]
        )
        retrieved = self.index.retrieve(passages, np.tile(term_ids, 2))

        candidates = {
            (text, item, start)
            for (passage, item), text in zip(
                retrieved.tolist(), words.text_of(retrieved[:, 0])
            )
            for shift in range(1 - self.strides[item], 2)
            if (start := passage + shift * stride) >= words.bounds[text]
        }
        best: list[dict[int, tuple[float, float]]] = [{} for _ in range(len(texts))]
        for text, item, start in candidates:
            stop = min(start + self.strides[item] * stride, words.bounds[text + 1])
            if overlaps := self._overlaps(item, hashes[start:stop]):
                best[text][item] = max(overlaps, best[text].get(item, overlaps))
        return [
            [(self.item_ids[item], *by_item[item]) for item in by_item]
            for by_item in best
        ]


def _build_shards(
    items: DataFrame, leak: LeakConfig, shard_bytes: int
) -> tuple[int, Iterator[BenchmarkIndex]]:
    """Deduplicate and shard the items, returning the shard count and a lazy iterator of indexes."""
    text_cols = (
        F.make_valid_utf8(null_to_empty(name)).alias(name)
        for name in ("question", "answer")
    )
    items = items.select("item_id", *text_cols).distinct()
    items = materialize(
        frames.map_batches(
            items, _extract_item_terms, f"{_ITEM_SCHEMA}, terms array<long>"
        )
    )
    n_items, total_terms, total_bytes = items.agg(
        F.count("*"),
        F.zeroifnull(F.sum(F.size("terms"))),
        F.zeroifnull(F.sum(F.octet_length(F.concat_ws(" ", "question", "answer")))),
    ).first()
    doc_freqs = items.select(F.explode(F.array_distinct("terms")).alias("term"))
    doc_freqs = doc_freqs.groupBy("term").count()
    n_shards = max(-(-total_bytes // shard_bytes), 1)

    def build_shard(shard_id: int) -> BenchmarkIndex:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "question", "answer"), n_shards) == shard_id
        )
        shard_terms = shard_items.select(F.explode("terms").alias("term")).distinct()
        shard_doc_freqs = doc_freqs.join(shard_terms, "term").toArrow()
        terms, counts = frames.numbers(shard_doc_freqs, "term", "count")
        terms, counts = arrays.sum_by_key(terms.view(np.uint64), counts)
        rows = shard_items.drop("terms").toArrow()
        rows = pa.record_batch(
            [column.combine_chunks() for column in rows.columns], rows.schema
        )
        return BenchmarkIndex(
            rows, bm25.CollectionStats(n_items, total_terms, terms, counts), leak
        )

    return n_shards, map(build_shard, range(n_shards))


def _search_broadcast(docs: DataFrame, shard: BenchmarkIndex) -> DataFrame:
    """Add a ``matches`` column by searching an index that is small enough to broadcast."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(shard)
    return frames.with_computed_columns(
        docs,
        lambda texts: {"matches": broadcast_index.value.matches(texts)},
        f"matches array<{_MATCH_TYPE}>",
        F.make_valid_utf8("text"),
    )


def _search_sharded(docs: DataFrame, shards: Iterator[BenchmarkIndex]) -> DataFrame:
    """Scan the texts once per shard, then join the small set of matches back on the text hash."""
    digest_col = frames.unique_column_name(docs, "digest")

    def search_shard(shard: BenchmarkIndex) -> DataFrame:
        hits = _search_broadcast(docs.select("text"), shard)
        hits = hits.where(F.size("matches") > 0).select(
            F.md5("text").alias(digest_col), "matches"
        )
        return materialize(hits.select(digest_col, F.explode("matches").alias("match")))

    matches_by_digest = union_by_name(map(search_shard, shards)).groupBy(digest_col)
    matches_by_digest = matches_by_digest.agg(F.collect_set("match").alias("matches"))
    joined = lookup(
        docs.drop("matches").withColumn(digest_col, F.md5("text")),
        matches_by_digest,
        digest_col,
    )
    return joined.withColumn("matches", F.nvl("matches", F.array())).drop(digest_col)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    leak: LeakConfig = LeakConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``: each leaked ``item_id`` with its overlap ratios.

    ``items`` has an integer ``item_id``, a ``question`` and an ``answer``. Items are indexed in
    shards of about ``shard_bytes`` of text, which bounds memory without affecting the result.

    A null text, question or answer is treated as empty, and an empty question or answer counts as
    fully covered. Items with no words never match, and duplicate items are reported once. If there
    are no items, no row is contaminated. Rows are evaluated independently, regardless of their ids,
    and their other columns are preserved.
    """
    n_shards, shards = _build_shards(items, leak, shard_bytes)
    docs = (
        _search_sharded(docs, shards)
        if n_shards > 1
        else _search_broadcast(docs, next(shards))
    )
    docs = docs.withColumn("matches", F.sort_array(F.array_distinct("matches")))
    return docs.withColumn("contaminated", F.size("matches") > 0)
