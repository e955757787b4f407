"""A byte-level language model based on logistic context mixing (Mahoney, 2005).

Each byte is predicted bit by bit. Several contexts (the last few bytes and the current word) look
up how often a 0 and a 1 followed them in training. An adaptive match model also predicts whatever
followed the same words earlier in the text (see ``recall``). A mixer sums their log-odds using
weights selected by a gate, which depends on the bit position, the evidence for the longest context
and the match model's confidence. An adaptive probability map (APM) refines the result.

A byte and its context are packed into a 64-bit *gram*, with the byte in the high bits. Spark counts
the grams of all training texts exactly and aggregates them by a collision-free context key. A
bounded number of frequent contexts is broadcast, and counts for the rest are fetched with a join.
The mixer and APM are then trained online in a single pass over the grams. That pass is sharded
across tasks, whose results are summed. Every text is scored from the trained state, so its score
is independent of other scored texts and of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import arrays, context_counts, frames, recall, words
from carelake.llm.context_counts import MAX_FREQUENT_FOLLOWERS, InMemoryCounts
from carelake.sources.workspace import materialize

_BITS = np.arange(8)
_EVIDENCE_THRESHOLDS = (1, 3, 10, 50, 500)
_GATES_PER_EVIDENCE = len(_BITS) + len(recall.STREAK_THRESHOLDS)
_NUM_GATES = _GATES_PER_EVIDENCE * (len(_EVIDENCE_THRESHOLDS) + 1)
_LOG_ODDS_PER_LEVEL = 3
_MAP_MAX_LEVEL = 12
_MAP_CELLS = 256 * 2 * _MAP_MAX_LEVEL
_PRIOR_COUNT = 0.4
_PRIOR_PRECISION = 10.0

_BYTES_AT_ONCE = 2 << 20
_GRAMS_PER_CHUNK = 4096
_GRAMS_PER_STEP = 512
_GRAMS_PER_LEARNER = 50_000
_MEAN_COUNTS_PER_CHUNK = 4
_CACHE_BITS = 21


@dataclass(frozen=True)
class ContextConfig:
    """The context order (number of preceding bytes) of each predictor.

    An additional predictor uses the current word, truncated to the longest order. All predictors
    except the longest order also condition on the text's most recent non-ASCII byte, at any
    distance, as a language hint.
    """

    orders: tuple[int, ...] = (1, 2, 3, 4)

    def __post_init__(self):
        if (
            not self.orders
            or list(self.orders) != sorted(self.orders)
            or self.orders[-1] > 4
        ):
            raise ValueError("Orders must ascend, up to 4 at most")

    @property
    def counted(self) -> int:
        """The number of predictors based on training counts."""
        return len(self.orders) + 1

    @property
    def predictors(self) -> int:
        """The number of mixer inputs: the count-based predictors plus the match model."""
        return self.counted + 1

    def grams(self, stream: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one gram per byte, in chunks. Each text must end with its only line feed."""
        max_order = self.orders[-1]
        match_preds = recall.expectations(stream)
        stream = np.concatenate([np.full(7, words.LINE_FEED, np.uint8), stream])
        hint_positions = np.flatnonzero((stream >= 0x80) | (stream == words.LINE_FEED))
        lang_hints = np.repeat(
            stream[hint_positions], np.diff(hint_positions, append=len(stream))
        )[6:]
        for start in range(0, len(stream) - 7, _BYTES_AT_ONCE):
            chunk = stream[start : start + _BYTES_AT_ONCE + 7]
            grams = words.uint64_windows(chunk)[: len(chunk) - 7] & _high_bytes_mask(
                max_order + 1
            )
            text_starts = np.flatnonzero(chunk == words.LINE_FEED) - 6
            for offset in range(max_order):
                valid_starts = text_starts[
                    (text_starts >= -offset) & (text_starts + offset < len(grams))
                ]
                grams[valid_starts + offset] &= _high_bytes_mask(offset + 1)
            chunk_slice = slice(start, start + len(grams))
            yield grams | (
                match_preds[chunk_slice].astype(np.uint32) << 8
                | lang_hints[chunk_slice]
            )

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """Return context keys indexed by (gram, predictor), with the longest order last.

        Each key encodes the context's bytes and its predictor, so keys never collide.
        """
        history, word = grams << 8, np.zeros_like(grams)
        in_word = np.ones(len(grams), bool)
        for order in range(1, self.orders[-1] + 1):
            in_word &= (history >> (64 - 8 * order)) & 0xFF != words.SPACE
            word = np.where(in_word, history & _high_bytes_mask(order), word)
        contexts = np.column_stack(
            [word, *(history & _high_bytes_mask(order) for order in self.orders)]
        )
        contexts[:, :-1] |= (grams[:, None] & 0xFF) << 8
        return contexts.view(np.int64) + np.arange(1, self.counted + 1)


def _high_bytes_mask(count: int) -> np.uint64:
    return np.uint64(2**64 - 2 ** (64 - 8 * count))


def _bytes(grams: np.ndarray) -> np.ndarray:
    return (grams >> 56).astype(np.int64)


def _target_bits(grams: np.ndarray) -> np.ndarray:
    """Return the bits of each gram's target byte, most significant first."""
    return (_bytes(grams)[:, None] >> (7 - _BITS)) & 1


def _bit_prefixes(grams: np.ndarray) -> np.ndarray:
    """For each bit of each target byte, return the preceding bits with a leading sentinel 1."""
    return (_bytes(grams)[:, None] | 256) >> (8 - _BITS)


def _predict_log_odds(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predictors' log-odds and the mixer's gate, given the counts of zeros and ones.

    The match model contributes zero for the rest of a byte once it has mispredicted a bit.
    """
    expected = grams << 40
    confidence = (grams >> 8 & 0xFF).view(np.int64)
    confidence = confidence[:, None] * (_bit_prefixes(expected) == _bit_prefixes(grams))
    match_log_odds = _LOG_ODDS_PER_LEVEL * confidence * (2 * _target_bits(expected) - 1)
    log_counts = np.log(counts.astype(np.float32) + _PRIOR_COUNT)
    log_odds = np.dstack(
        [log_counts[..., 1] - log_counts[..., 0], match_log_odds.astype(np.float32)]
    )
    max_order_count = counts[:, :, -1, 0] + counts[:, :, -1, 1]
    evidence = np.searchsorted(_EVIDENCE_THRESHOLDS, max_order_count, side="right")
    return log_odds, evidence * _GATES_PER_EVIDENCE + np.where(
        confidence, _BITS[-1] + confidence, _BITS
    )


def _map_cell_indices(grams: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    level = np.clip(np.floor(log_odds), -_MAP_MAX_LEVEL, _MAP_MAX_LEVEL - 1).astype(
        np.int64
    )
    return _bit_prefixes(grams) * 2 * _MAP_MAX_LEVEL + _MAP_MAX_LEVEL + level


def _error_and_curvature(
    log_odds: np.ndarray, bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the error and the curvature, floored at the squared error to prevent overshooting."""
    prob = 0.5 + 0.5 * np.tanh(log_odds / 2)
    return bits - prob, np.maximum(prob * (1 - prob), (bits - prob) ** 2)


def to_byte_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as ASCII-lowercased, space-terminated words, with a line feed after each text."""
    return words.Words(pc.ascii_lower(texts)).spaced()


@dataclass
class MixingModel:
    """The in-memory part of a model; ``complete`` is true if ``frequent`` holds every context.

    The costs of recent grams are cached, since most grams repeat.
    """

    contexts: ContextConfig
    frequent: InMemoryCounts
    complete: bool
    weights: np.ndarray
    corrections: np.ndarray
    _recent: np.ndarray | None = field(default=None, repr=False)

    def counts(
        self, grams: np.ndarray, rare_counts: InMemoryCounts | None = None
    ) -> np.ndarray:
        """Return the 0 and 1 counts by (gram, bit, predictor). Unseen contexts have zero counts."""
        keys = self.contexts.keys(grams)
        counts = np.zeros((len(grams), len(_BITS), self.contexts.counted, 2), np.int64)
        self.frequent.fill(counts, keys, _bytes(grams))
        if rare_counts is not None:
            rare_counts.fill(counts, keys, _bytes(grams))
        return counts

    def gram_bits(
        self, grams: np.ndarray, rare_counts: InMemoryCounts | None = None
    ) -> np.ndarray:
        """Return the negative log-likelihood, in bits, of each gram's byte given its context.

        If ``rare_counts`` is omitted, the result is NaN for grams that may have a rare context.
        """
        inputs, gates = _predict_log_odds(grams, self.counts(grams, rare_counts))
        log_odds = np.einsum("gbp,gbp->gb", inputs, self.weights.take(gates, axis=0))
        log_odds += self.corrections[_map_cell_indices(grams, log_odds)]
        neg_margin = np.where(_target_bits(grams), -log_odds, log_odds)
        bits = np.logaddexp(0, neg_margin).sum(axis=1, dtype=np.float64) / np.log(2)
        if rare_counts is None and not self.complete:
            bits[self.frequent.lacks(self.contexts.keys(grams)).any(axis=1)] = np.nan
        return bits

    def _remembered_bits(self, grams: np.ndarray) -> np.ndarray:
        if self._recent is None:
            self._recent = np.zeros(1 << _CACHE_BITS, [("gram", "u8"), ("bits", "f8")])
            self._recent["bits"] = self.gram_bits(np.zeros(1, np.uint64))

        def hash_to_slots(grams: np.ndarray) -> np.ndarray:
            return (grams.byteswap() * arrays.GOLDEN_GAMMA >> (64 - _CACHE_BITS)).view(
                np.int64
            )

        entries = self._recent.take(hash_to_slots(grams))
        misses = np.flatnonzero(entries["gram"] != grams)
        uncached, inverse = np.unique(grams[misses], return_inverse=True)
        chunks = np.array_split(uncached, len(uncached) // _GRAMS_PER_CHUNK + 1)
        bits = np.concatenate([self.gram_bits(chunk) for chunk in chunks])
        self._recent[hash_to_slots(uncached)] = np.rec.fromarrays(
            [uncached, bits], self._recent.dtype
        )
        entries["bits"][misses] = bits[inverse]
        return entries["bits"]

    def text_bits(
        self, stream: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the total bits and the unscored grams of each text from :func:`to_byte_stream`.

        The unscored grams are excluded from the totals; score them with :func:`compute_gram_bits`.
        """
        chunk_bits, rare_grams = [], []
        for grams in self.contexts.grams(stream):
            chunk_bits.append(self._remembered_bits(grams).copy())
            rare_grams.append(grams[np.isnan(chunk_bits[-1])].view(np.int64))
        bits = np.concatenate(chunk_bits)
        rare_idx = np.flatnonzero(np.isnan(bits))
        bits[rare_idx] = 0
        return arrays.segment_sums(bits, bounds), pa.LargeListArray.from_arrays(
            np.searchsorted(rare_idx, bounds), np.concatenate(rare_grams)
        )


def _count_context_bytes(
    batch: pa.RecordBatch, contexts: ContextConfig
) -> frames.Columns:
    keys, counts = frames.numbers(batch, "key", "count")
    grams = keys.view(np.uint64)
    return {
        "context": contexts.keys(grams).ravel(),
        "byte": np.repeat(_bytes(grams), contexts.counted),
        "count": np.repeat(counts, contexts.counted),
    }


def _join_rare_contexts(
    grams: DataFrame, model: Broadcast[MixingModel], rare_contexts: DataFrame
) -> DataFrame:
    """Add a ``rare`` column with each distinct gram's rare context rows, at most one per predictor."""

    def find_missing_contexts(batch: pa.RecordBatch) -> frames.Columns:
        (keys,) = frames.numbers(batch, "key")
        contexts = model.value.contexts.keys(keys.view(np.uint64))
        gram_idx, predictor_idx = np.nonzero(model.value.frequent.lacks(contexts))
        return {"key": keys[gram_idx], "context": contexts[gram_idx, predictor_idx]}

    rare_by_gram = (
        frames.map_batches(
            grams.select("key"), find_missing_contexts, "key long, context long"
        )
        .join(rare_contexts, "context")
        .groupBy("key")
        .agg(F.collect_list(F.struct("context", "followers")).alias("rare"))
    )
    return grams.join(rare_by_gram, "key", "left")


def _load_joined_counts(rows: pa.RecordBatch | pa.Table) -> InMemoryCounts:
    rare_rows = pc.list_flatten(rows["rare"])
    return InMemoryCounts(pa.table(rare_rows.flatten(), ["context", "followers"]))


def compute_gram_bits(
    grams: DataFrame, model: Broadcast[MixingModel], rare_contexts: DataFrame
) -> DataFrame:
    """Compute ``bits`` for each distinct gram ``key``, with frequent, rare or unseen contexts."""

    def score_batch(batch: pa.RecordBatch) -> frames.Columns:
        (keys,), rare_counts = frames.numbers(batch, "key"), _load_joined_counts(batch)
        chunks = np.array_split(keys.view(np.uint64), len(keys) // _GRAMS_PER_CHUNK + 1)
        bits = [model.value.gram_bits(chunk, rare_counts) for chunk in chunks]
        return {"key": keys, "bits": np.concatenate(bits)}

    distinct_grams = materialize(grams.select("key").distinct())
    joined = _join_rare_contexts(distinct_grams, model, rare_contexts)
    return frames.map_batches(joined, score_batch, "key long, bits double")


def _train_mixer(shard: pa.Table, model: MixingModel) -> pa.Table:
    """Train the mixer and APM on one shard in a single online pass of mini-batch Newton steps.

    Counts are leave-one-out (a gram's own occurrence is subtracted), so the mixer learns how well
    each context generalizes to new text. Returns statistics that can be summed across learners:
    for each gate and each APM cell, the precision and the precision-weighted change from the
    initial weights.
    """
    keys, counts = frames.numbers(shard, "key", "count")
    # Spread each frequent gram across the pass, as a single large update would destabilize the mixer.
    n_splits = np.ceil(counts / (_MEAN_COUNTS_PER_CHUNK * counts.mean())).astype(
        np.int64
    )
    gram_idx = arrays.segment_ids(n_splits)
    counts = counts / n_splits
    seeds = arrays.mix64(keys.view(np.uint64))[gram_idx] + arrays.concat_ranges(
        0, n_splits
    ).view(np.uint64)
    order = gram_idx[np.argsort(arrays.mix64(seeds))]
    rare_counts = None if model.complete else _load_joined_counts(shard)
    n_inputs = model.contexts.predictors
    prior = _PRIOR_PRECISION * np.eye(n_inputs)
    precision = np.zeros((_NUM_GATES, n_inputs, n_inputs))
    weight_delta = np.zeros((_NUM_GATES, n_inputs))
    map_precision = np.zeros(_MAP_CELLS)
    corrections = np.zeros(_MAP_CELLS)
    for batch_idx in np.array_split(order, -(-len(order) // _GRAMS_PER_STEP)):
        grams = keys[batch_idx].view(np.uint64)
        sample_weights = counts[batch_idx, None]
        bits = _target_bits(grams)
        self_counts = np.stack([1 - bits, bits], axis=-1)[:, :, None, :]
        inputs, gates = _predict_log_odds(
            grams, model.counts(grams, rare_counts) - self_counts
        )
        log_odds = np.einsum("gbp,gbp->gb", inputs, 1 / n_inputs + weight_delta[gates])

        error, curvature = _error_and_curvature(log_odds, bits)
        weighted_gate_mask = np.equal.outer(
            np.arange(_NUM_GATES), gates
        ) * sample_weights.astype(float)
        hessians = np.einsum("gb,gbp,gbq->gbpq", curvature, inputs, inputs)
        precision += np.tensordot(weighted_gate_mask, hessians)
        gradient = np.tensordot(weighted_gate_mask, error[:, :, None] * inputs)
        weight_delta += np.linalg.solve(precision + prior, gradient[:, :, None])[
            :, :, 0
        ]

        cells = _map_cell_indices(grams, log_odds)
        error, curvature = _error_and_curvature(log_odds + corrections[cells], bits)
        map_precision += np.bincount(
            cells.ravel(), (sample_weights * curvature).ravel(), _MAP_CELLS
        )
        gradient = np.bincount(
            cells.ravel(), (sample_weights * error).ravel(), _MAP_CELLS
        )
        corrections += gradient / (map_precision + _PRIOR_PRECISION)
    stats = (
        precision,
        (precision + prior) @ weight_delta[:, :, None],
        map_precision,
        (map_precision + _PRIOR_PRECISION) * corrections,
    )
    values = np.concatenate([stat.ravel() for stat in stats])
    return pa.table({"place": np.flatnonzero(values), "value": values[values != 0]})


def train(
    docs: DataFrame,
    contexts: ContextConfig = ContextConfig(),
    frequent_followers: int = MAX_FREQUENT_FOLLOWERS,
) -> tuple[MixingModel, DataFrame | None]:
    """Train a model on the ``text`` column. Empty input gives a uniform distribution over bytes.

    Returns the in-memory model and a DataFrame of rare contexts, or None if the model is complete.
    """

    def extract_grams(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(list(contexts.grams(to_byte_stream(batch["text"])[0])))

    grams = materialize(frames.count_keys(docs.select("text"), extract_grams))
    byte_counts = frames.map_batches(
        grams,
        partial(_count_context_bytes, contexts=contexts),
        "context long, byte int, count long",
    )
    frequent, rare = context_counts.split(
        context_counts.build_count_table(byte_counts), frequent_followers
    )
    n_inputs = contexts.predictors
    initial_model = MixingModel(
        contexts,
        frequent,
        rare is None,
        np.full((_NUM_GATES, n_inputs), 1 / n_inputs),
        np.zeros(_MAP_CELLS),
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(initial_model)
    n_learners = grams.count() // _GRAMS_PER_LEARNER + 1
    if rare is not None:
        grams = _join_rare_contexts(grams, broadcast_model, rare)
    sharded_grams = grams.withColumn(
        "learner", F.pmod(F.xxhash64("key"), F.lit(n_learners))
    )
    n_partitions = min(n_learners, docs.sparkSession.sparkContext.defaultParallelism)
    learner_stats = (
        sharded_grams.repartition(n_partitions, "learner")
        .groupBy("learner")
        .applyInArrow(
            lambda shard: _train_mixer(shard, broadcast_model.value),
            "place long, value double",
        )
    )
    total_stats = (
        learner_stats.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    )
    broadcast_model.unpersist()

    offsets = np.cumsum(
        [
            _NUM_GATES * n_inputs * n_inputs,
            _NUM_GATES * n_inputs,
            _MAP_CELLS,
            _MAP_CELLS,
        ]
    )
    values = np.bincount(*frames.numbers(total_stats, "place", "value"), offsets[-1])
    precision, scaled_delta, map_precision, map_scaled_delta = np.split(
        values, offsets[:-1]
    )
    precision = precision.reshape(
        _NUM_GATES, n_inputs, n_inputs
    ) + _PRIOR_PRECISION * np.eye(n_inputs)
    weights = (
        1 / n_inputs
        + np.linalg.solve(precision, scaled_delta.reshape(_NUM_GATES, n_inputs, 1))[
            :, :, 0
        ]
    )
    corrections = map_scaled_delta / (map_precision + _PRIOR_PRECISION)
    weights = weights.astype(np.float32)
    corrections = corrections.astype(np.float32)
    return replace(initial_model, weights=weights, corrections=corrections), rare
