"""A semi-supervised document classifier based on co-training (Blum and Mitchell, 1998).

One classifier uses the text view: words, stems, byte frequencies and repetition rates. The other
uses only the metadata view: source, language, size and layout. In each round, each classifier
pseudo-labels its most confident unlabelled documents as training data for the other. A held-out
labelled set determines which view may pseudo-label which class, and is used to reject updates that
worsen the loss. Finally, it is used to calibrate both views and fit their pooling weights, so that
evidence shared by both is not double-counted.

The texts are read once, into a table of hashed features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.conditional import first_match
from carelake.llm import arrays, fitting, frames
from carelake.llm.fitting import LogisticModel, CsrMatrix
from carelake.llm.words import (
    LINE_FEED,
    Words,
    normalized_words,
    span_hashes,
    window_hashes,
)
from carelake.operators.ranking import top_n_per_group
from carelake.sources.workspace import materialize

TEXT, METADATA = VIEWS = ("text", "metadata")

# Views are stored sparsely: each entry packs a column index with a low-byte value in steps of 1/255.
_ENTRY_DTYPE = np.dtype("<u4")
_NUM_FEATURES = 2**20
_STEM_BYTES = 6
_REPEAT_WIDTHS = (1, 2, 3)
# A text has many words, so each word feature is scaled down.
_WORD_VALUE = 0.08
_PENALTIES = {TEXT: 0.03, METADATA: 1.0}
_SIGNIFICANCE_Z_SCORE = 3
_BINS_PER_DOUBLING = 3
_CALIBRATION_FOLDS = 4
_CANDIDATE_SALTS = 256
_CHANCE_LEVEL = 0.1
_LOSS_TOLERANCE = 0.02

Classifiers = Mapping[str, LogisticModel]
# The maximum number of pseudo-labels for each view and each class that it may label.
PseudoLabelQuotas = Mapping[str, Mapping[bool, int]]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Hyperparameters for co-training.

    The classifiers are fitted on at most ``max_labelled`` labelled documents, sampled by hash. Each
    of the ``exchanges`` rounds scores all other documents and raises a view's pseudo-label quota by
    an average of ``per_exchange`` per class, split in proportion to the class frequencies. A
    pseudo-label requires a probability of at least ``confidence``, and the view's held-out
    predictions at that confidence must be significantly better than chance.
    """

    max_labelled: int = 8000
    exchanges: int = 3
    per_exchange: int = 200
    confidence: float = 0.9


@dataclass(frozen=True)
class CoTrainedModel:
    """The calibrated per-view classifiers for one label, and the pooling model that combines them."""

    label: str
    views: Classifiers
    pooling: LogisticModel


def _stored(
    dense: np.ndarray, doc_idx: np.ndarray, hashes: np.ndarray, value: float
) -> pa.Array:
    """Encode each document as a sparse row: its dense features, then ``value`` in each hashed column."""
    num_docs, num_dense = dense.shape
    dense_indices = np.ravel_multi_index(np.nonzero(dense), (num_docs, _NUM_FEATURES))
    hashed_indices = (
        doc_idx * _NUM_FEATURES
        + num_dense
        + (hashes % (_NUM_FEATURES - num_dense)).view(np.int64)
    )
    row, column = np.divmod(
        arrays.distinct(np.concatenate([dense_indices, hashed_indices])), _NUM_FEATURES
    )
    values = np.full(len(row), value, float)
    values[column < num_dense] = dense[dense != 0]
    entries = (256 * column + np.rint(255 * values)).astype(_ENTRY_DTYPE)
    return arrays.segments_to_binary(
        entries, np.searchsorted(row, np.arange(num_docs + 1))
    )


def _count_repeats(
    doc_idx: np.ndarray, hashes: np.ndarray, num_docs: int, in_a_row: bool = False
) -> np.ndarray:
    """Count duplicate hashes per document, or only consecutive duplicates if ``in_a_row`` is set."""
    keys = (doc_idx << 40) | (hashes >> 24).view(np.int64)
    keys = keys if in_a_row else np.sort(keys)
    return np.bincount(keys[~arrays.run_start_mask(keys)] >> 40, minlength=num_docs)


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of each word and stem. Stems cover unseen word forms."""
    doc_idx = arrays.segment_ids(words.counts)
    has_stem = words.stops - words.starts > _STEM_BYTES
    stem_hashes = span_hashes(
        words.data, words.starts[has_stem], np.full(has_stem.sum(), _STEM_BYTES)
    )
    return np.concatenate([doc_idx, doc_idx[has_stem]]), np.concatenate(
        [words.hashes(), stem_hashes]
    )


def _build_text_view(words: Words, normalized: Words) -> pa.Array:
    """Build the text features: square-rooted byte frequencies, repetition rates and term indicators."""
    num_docs = len(words.counts)
    hashes = words.hashes()
    doc_idx = arrays.segment_ids(words.counts)
    sizes = np.diff(words.text_bounds)
    byte_counts = np.bincount(
        256 * arrays.segment_ids(sizes) + words.data, minlength=256 * num_docs
    )
    byte_freqs = byte_counts.reshape(num_docs, 256) / sizes[:, None]
    repeat_counts = [_count_repeats(doc_idx, hashes, num_docs, in_a_row=True)]
    for width in _REPEAT_WIDTHS:
        starts = words.window_starts(width)
        repeat_counts.append(
            _count_repeats(
                doc_idx[starts], window_hashes(hashes, width)[starts], num_docs
            )
        )
    repeat_rates = np.column_stack(repeat_counts) / np.maximum(words.counts, 1)[:, None]
    return _stored(
        np.hstack([np.sqrt(byte_freqs), repeat_rates]),
        *_hash_terms(normalized),
        _WORD_VALUE,
    )


def _build_metadata_view(words: Words, categories: np.ndarray) -> pa.Array:
    """Build indicator features for the categories and for log-scale bins of size and layout."""
    sizes = np.diff(words.text_bounds)
    line_counts = np.diff(
        np.searchsorted(np.flatnonzero(words.data == LINE_FEED), words.text_bounds)
    )
    layout = np.column_stack(
        [sizes, line_counts, sizes / line_counts, sizes / (words.counts + 1)]
    )
    bins = np.floor(_BINS_PER_DOUBLING * np.log2(layout)).astype(np.int64)
    keys = np.hstack([bins * layout.shape[1] + np.arange(layout.shape[1]), categories])
    doc_idx = np.indices(keys.shape)[0].ravel()
    hashes = arrays.mix64(keys.ravel().view(np.uint64))
    return _stored(np.empty((len(sizes), 0)), doc_idx, hashes, 1)


def _extract_features(texts: pa.Array, categories: pa.Array) -> frames.Columns:
    words = Words(texts)
    categories = categories.flatten().to_numpy().reshape(len(texts), -1)
    text_view = _build_text_view(words, normalized_words(texts))
    return {TEXT: text_view, METADATA: _build_metadata_view(words, categories)}


def _to_sparse_matrix(view: pa.Array | pa.ChunkedArray) -> CsrMatrix:
    data, offsets = arrays.get_bytes_and_offsets(
        view if isinstance(view, pa.Array) else view.combine_chunks()
    )
    entries = data.view(_ENTRY_DTYPE)
    offsets = offsets // _ENTRY_DTYPE.itemsize
    return CsrMatrix(
        (entries >> 8).astype(np.intp), (entries & 255) / 255, offsets, _NUM_FEATURES
    )


def _fit_view(view: str, *examples: pa.Table) -> LogisticModel:
    """Fit a logistic regression with weaker regularization on features correlated with the label.

    Otherwise the few predictive words would be outweighed by the many uninformative ones. A feature
    that occurs in only one example would just memorize it, so it gets zero weight.
    """
    tables = (table.select([view, "label"]) for table in examples)
    rows = pa.concat_tables(tables, promote_options="default")
    features, (labels,) = _to_sparse_matrix(rows[view]), frames.numbers(rows, "label")
    pa.default_memory_pool().release_unused()
    base_rate = labels.sum() / max(len(labels), 1)
    variance = (
        base_rate
        * (1 - base_rate)
        * np.bincount(features.columns, features.values**2, _NUM_FEATURES)
    )
    z_scores = np.abs((labels - base_rate) @ features) / np.sqrt(variance + 1e-12)
    is_active = np.bincount(features.columns, minlength=_NUM_FEATURES) > 1
    scale = is_active * np.maximum(z_scores - _SIGNIFICANCE_Z_SCORE, 1)
    column_map = np.cumsum(is_active)
    np.multiply(features.values, scale[features.columns], out=features.values)
    features = CsrMatrix(
        column_map[features.columns],
        features.values,
        features.bounds,
        column_map[-1] + 1,
    )
    model = LogisticModel.fit(features, labels, _PENALTIES[view])
    return LogisticModel(model.weights[column_map] * scale, model.bias)


def _collect_examples(features: DataFrame, selected: DataFrame) -> pa.Table:
    """Collect the ``selected`` rows to the driver, each with the views of one matching document.

    ``selected`` must be of bounded size. For a row with a ``teacher``, that view is set to null
    because only the other view trains on the row.
    """
    examples = features.join(F.broadcast(selected), "doc_id")
    if "teacher" in selected.columns:
        examples = examples.withColumns(
            {v: F.when(F.col("teacher") != v, F.col(v)) for v in VIEWS}
        )
    examples = examples.groupBy(*selected.columns)
    examples = examples.agg(F.min(F.struct(*VIEWS)).alias("views")).select(
        *selected.columns, "views.*"
    )
    return examples.toArrow().sort_by([("label", "ascending"), ("doc_id", "ascending")])


def _select_candidates(
    batches: frames.Batches,
    classifiers: Classifiers,
    quotas: PseudoLabelQuotas,
    confidence: float,
) -> Iterator[frames.Columns]:
    """Yield a partition's most confidently classified document ids for each view and class."""
    top_candidates: dict[tuple[str, bool], pa.RecordBatch] = {}
    for batch in batches:
        for view, class_quotas in quotas.items():
            log_odds = (
                classifiers[view].log_odds(_to_sparse_matrix(batch[view])).round(9)
            )
            for label, quota in class_quotas.items():
                margin = log_odds if label else -log_odds
                confident = pa.record_batch(
                    {"doc_id": batch["doc_id"], "margin": margin}
                )
                confident = confident.filter(fitting.probability(margin) >= confidence)
                merged = pa.concat_batches(
                    [top_candidates.get((view, label), confident[:0]), confident]
                )
                sort_keys = [("margin", "descending"), ("doc_id", "ascending")]
                top_candidates[view, label] = merged.sort_by(sort_keys)[:quota]
    for (view, label), rows in top_candidates.items():
        key_columns = {"teacher": [view] * len(rows), "label": [label] * len(rows)}
        yield dict(zip(rows.schema.names, rows.columns)) | key_columns


def _select_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: Classifiers,
    quotas: PseudoLabelQuotas,
    confidence: float,
) -> pa.Table:
    """Return the pseudo-labelled documents, each with its ``teacher`` view and its ``label``.

    Only ids are ranked, first within salted groups, so the final ranking has a bounded number of
    rows regardless of the partition count. Features are then joined to the selected ids.
    """
    candidates = frames.map_partitions(
        unlabelled.select("doc_id", *quotas),
        lambda batches: _select_candidates(batches, classifiers, quotas, confidence),
        "doc_id long, margin double, teacher string, label boolean",
    ).withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "margin"), F.lit(_CANDIDATE_SALTS))
    )
    quota_cases = [
        ((F.col("teacher") == view) & (F.col("label") == label), quota)
        for view in quotas
        for label, quota in quotas[view].items()
    ]
    order_by = [F.desc("margin"), "doc_id"]
    max_quota = max(quota for _, quota in quota_cases)
    for group_cols in (["teacher", "label", "salt"], ["teacher", "label"]):
        candidates = top_n_per_group(candidates, group_cols, order_by, max_quota)
        candidates = candidates.where(
            F.col("position") <= first_match(quota_cases)
        ).drop("position")
    return _collect_examples(
        unlabelled, materialize(candidates.select("doc_id", "teacher", "label"))
    )


def _is_better_than_chance(is_class: np.ndarray, is_selected: np.ndarray) -> bool:
    """Return whether the selection is enriched for the class, by a one-sided hypergeometric test."""
    total = len(is_class)
    class_size = int(is_class.sum())
    num_selected = int(is_selected.sum())
    upper_tail = range(
        int(is_class[is_selected].sum()), min(class_size, num_selected) + 1
    )
    tail_count = sum(
        math.comb(class_size, n) * math.comb(total - class_size, num_selected - n)
        for n in upper_tail
    )
    return tail_count / math.comb(total, num_selected) < _CHANCE_LEVEL


def _allocate_quotas(
    classifiers: Classifiers, held_out: pa.Table, budget: int, confidence: float
) -> PseudoLabelQuotas:
    """Return the classes that each view may pseudo-label, with their shares of ``budget`` documents.

    Confidence alone is not enough: even an uninformative view is confident about a very common class.
    """
    (labels,), quotas = frames.numbers(held_out, "label"), {}
    for view, log_odds in zip(VIEWS, _predict_view_log_odds(classifiers, held_out).T):
        for label, margin in ((True, log_odds), (False, -log_odds)):
            if _is_better_than_chance(
                labels == label, fitting.probability(margin) >= confidence
            ):
                quotas.setdefault(view, {})[label] = math.ceil(
                    budget * np.mean(labels == label)
                )
    return quotas


def _combine_views(
    classifiers: Classifiers, held_out: pa.Table
) -> tuple[Classifiers, LogisticModel, float]:
    """Return the calibrated classifiers, their pooling model and its held-out logistic loss."""
    classifiers = {
        view: _calibrate(classifiers[view], view, held_out) for view in VIEWS
    }
    view_log_odds, (labels,) = _predict_view_log_odds(
        classifiers, held_out
    ), frames.numbers(held_out, "label")
    pooling = LogisticModel.fit(view_log_odds, labels)
    log_odds = pooling.log_odds(view_log_odds)
    return classifiers, pooling, np.sum(np.logaddexp(0, log_odds) - labels * log_odds)


def _co_train(
    train_set: pa.Table,
    held_out: pa.Table,
    unlabelled: DataFrame,
    config: CoTrainingConfig,
) -> Classifiers:
    classifiers = {view: _fit_view(view, train_set) for view in VIEWS}
    *_, loss = _combine_views(classifiers, held_out)
    for iteration in range(1, config.exchanges + 1):
        budget = 2 * iteration * config.per_exchange
        if not (
            quotas := _allocate_quotas(classifiers, held_out, budget, config.confidence)
        ):
            break
        pseudo_labelled = _select_pseudo_labels(
            unlabelled, classifiers, quotas, config.confidence
        )
        (teacher,) = frames.numbers(pseudo_labelled, "teacher")
        for student in (view for view in reversed(VIEWS) if quotas.keys() - {view}):
            refitted = classifiers | {
                student: _fit_view(
                    student, train_set, pseudo_labelled.filter(teacher != student)
                )
            }
            *_, new_loss = _combine_views(refitted, held_out)
            if new_loss <= loss + _LOSS_TOLERANCE:
                classifiers, loss = refitted, new_loss
    return classifiers


def _calibrate(
    classifier: LogisticModel, view: str, held_out: pa.Table
) -> LogisticModel:
    """Apply Platt scaling, folded into the classifier's weights and bias."""
    log_odds = classifier.log_odds(_to_sparse_matrix(held_out[view]))
    scaling = LogisticModel.fit(log_odds[:, None], frames.numbers(held_out, "label")[0])
    (slope,) = scaling.weights
    return LogisticModel(
        slope * classifier.weights, slope * classifier.bias + scaling.bias
    )


def _predict_view_log_odds(
    classifiers: Classifiers, rows: pa.Table | frames.Columns
) -> np.ndarray:
    """Return a matrix of log-odds with one row per input row and one column per view."""
    view_log_odds = [
        classifiers[view].log_odds(_to_sparse_matrix(rows[view])) for view in VIEWS
    ]
    return np.column_stack(view_log_odds)


def featurize(
    docs: DataFrame, metadata_cols: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Materialize each row's ``doc_id`` and two feature views, for reuse across any number of labels.

    A null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and null metadata is its
    own category. Other columns are ignored.
    """
    categories = F.array(*(F.xxhash64(F.lit(name), name) for name in metadata_cols))
    text = F.make_valid_utf8("text").alias(TEXT)
    df = docs.select("doc_id", text, categories.cast("array<long>").alias(METADATA))
    df = frames.with_computed_columns(
        df, _extract_features, "text binary, metadata binary", *VIEWS
    )
    return materialize(df, compression="zstd")


def train(
    features: DataFrame,
    labels: DataFrame,
    label_col: str,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> CoTrainedModel:
    """Train a model to predict the 0/1 column ``label_col`` of ``labels``, joined on ``doc_id``.

    Null labels are ignored, and conflicting labels resolve to the lower value. Ties in confidence
    are broken by the lower id, and rows with a null id are not used for training. With no labels,
    every probability is 0.5; with only one class, all predictions lean towards that class.
    """
    sampled_labels = materialize(
        frames.sample_labels(labels, label_col, config.max_labelled)
    )
    examples = _collect_examples(features, sampled_labels)
    is_held_out = np.arange(len(examples)) % _CALIBRATION_FOLDS == 1
    train_set = examples.filter(~is_held_out)
    held_out = examples.filter(is_held_out)

    unlabelled = features.dropna(subset="doc_id").join(
        F.broadcast(sampled_labels), "doc_id", "left_anti"
    )
    classifiers, pooling, _ = _combine_views(
        _co_train(train_set, held_out, unlabelled, config), held_out
    )
    return CoTrainedModel(label_col, classifiers, pooling)


def score(features: DataFrame, *models: CoTrainedModel) -> DataFrame:
    """Score every row, including duplicates and rows with a null id.

    Returns ``doc_id`` and, for a label such as ``quality``, the calibrated ``quality_by_text`` and
    ``quality_by_metadata``, and their combination ``quality_probability``.
    """
    suffixes = [*(f"by_{view}" for view in VIEWS), "probability"]
    output_cols = [f"{model.label}_{suffix}" for model in models for suffix in suffixes]

    def predict_batch(*columns: pa.Array) -> frames.Columns:
        log_odds = []
        for model in models:
            view_log_odds = _predict_view_log_odds(
                model.views, dict(zip(VIEWS, columns))
            )
            log_odds += [*view_log_odds.T, model.pooling.log_odds(view_log_odds)]
        return dict(zip(output_cols, map(fitting.probability, log_odds)))

    schema = ", ".join(f"`{name}` double" for name in output_cols)
    return frames.with_computed_columns(features, predict_batch, schema, *VIEWS).drop(
        *VIEWS
    )
