"""Score texts with a context-mixing language model and a unigram baseline.

The baseline uses the exact count of every training word. The vocabulary grows with the corpus, so
only a bounded number of the most frequent words is broadcast. The remaining counts are looked up
with a join, where adaptive query execution handles skew from words that are frequent only in the
scored texts. The mixing model's contexts also grow with the corpus and are split the same way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import arrays, context_mixing, frames
from carelake.llm.context_counts import MAX_FREQUENT_FOLLOWERS
from carelake.llm.context_mixing import ContextConfig, MixingModel
from carelake.llm.words import Words
from carelake.sources.workspace import materialize

MAX_FREQUENT_WORDS = 500_000

# End-of-text sentinel appended to each text's word hashes.
_END_TOKEN = 0
_SMOOTHING = 0.5
_PARTIAL_SCORE_SCHEMA = (
    "n_bytes long, bits double, rare_grams array<long>, "
    "n_tokens long, n_known long, log_counts double, rare array<long>"
)


@dataclass(frozen=True)
class LanguageModel:
    """The mixing model, its rare contexts, and a vocabulary of token hash ``key`` and ``count``."""

    mixing: MixingModel
    rare_contexts: DataFrame | None
    vocabulary: DataFrame


def _hash_tokens(words: Words) -> np.ndarray:
    return np.insert(words.hashes(), words.bounds[1:], _END_TOKEN).view(np.int64)


def train(
    docs: DataFrame,
    contexts: ContextConfig = ContextConfig(),
    max_frequent_followers: int = MAX_FREQUENT_FOLLOWERS,
) -> LanguageModel:
    """Train on the ASCII-lowercased ``text`` column, without deduplicating rows.

    ``max_frequent_followers`` limits the number of (context, next byte) pairs that are broadcast
    and does not affect the scores.
    """
    vocabulary = frames.count_keys(
        docs.select("text"),
        lambda batch: _hash_tokens(Words(pc.ascii_lower(batch["text"]))),
    )
    mixing, rare_contexts = context_mixing.train(docs, contexts, max_frequent_followers)
    return LanguageModel(mixing, rare_contexts, materialize(vocabulary))


def _read(
    texts: pa.Array,
    model: MixingModel,
    frequent_keys: np.ndarray,
    frequent_counts: np.ndarray,
) -> frames.Columns:
    """Compute partial scores from frequent n-grams and tokens, and list the rest for a later join."""
    words = Words(pc.ascii_lower(texts))
    byte_stream, byte_offsets = words.spaced()
    tokens = _hash_tokens(words)
    token_offsets = arrays.lengths_to_offsets(words.counts + 1)
    encoded = pc.dictionary_encode(pa.array(tokens))
    hits, positions = arrays.find_in_sorted(
        frequent_keys, encoded.dictionary.to_numpy()
    )
    log_counts = np.zeros(len(encoded.dictionary))
    log_counts[hits] = np.log10(frequent_counts[positions] + _SMOOTHING)
    log_counts = log_counts[encoded.indices.to_numpy()]
    rare_indices = np.flatnonzero(log_counts == 0)
    rare_offsets = np.searchsorted(rare_indices, token_offsets)
    bits, rare_grams = model.text_bits(byte_stream, byte_offsets)
    return {
        "n_bytes": np.diff(byte_offsets),
        "bits": bits,
        "rare_grams": rare_grams,
        "n_tokens": np.diff(token_offsets),
        "n_known": np.diff(token_offsets - rare_offsets),
        "log_counts": arrays.segment_sums(log_counts, token_offsets),
        "rare": pa.LargeListArray.from_arrays(rare_offsets, tokens[rare_indices]),
    }


def score(
    docs: DataFrame, model: LanguageModel, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Score each text, tokenized as ASCII-lowercased words followed by an end token.

    Each output row has ``doc_id``, the mixing model's ``score`` (log10 probability of the text) and
    ``bits_per_byte``, and the baseline's ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and ``base_score``. The baseline assigns a token with count c the probability
    (c + 0.5) / (N + 0.5 (V + 1)), for N training tokens of which V are distinct.
    ``max_frequent_words`` limits the broadcast size and does not affect the result.

    A null or empty text consists of only the end token. Each row is scored independently, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    # The histogram is safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    histogram = (
        model.vocabulary.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    )
    counts, n_words = frames.numbers(
        histogram.sort_by([("count", "descending")]), "count", "words"
    )
    train_tokens = int(counts @ n_words)
    vocab_size = int(n_words.sum())
    max_rare_count = int(counts[np.cumsum(n_words) > max_frequent_words].max(initial=0))
    frequent_vocab = (
        model.vocabulary.where(F.col("count") > max_rare_count).toArrow().sort_by("key")
    )
    vocab_bc = docs.sparkSession.sparkContext.broadcast(
        frames.numbers(frequent_vocab, "key", "count")
    )
    mixing_bc = docs.sparkSession.sparkContext.broadcast(model.mixing)

    rows = docs.select("doc_id", "text")
    partial_scores = frames.with_computed_columns(
        rows,
        lambda texts: _read(texts, mixing_bc.value, *vocab_bc.value),
        _PARTIAL_SCORE_SCHEMA,
        "text",
    )
    partial_scores = materialize(
        partial_scores.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    rare_token_stats = (
        partial_scores.select("row", F.explode("rare").alias("key"))
        .join(model.vocabulary.where(F.col("count") <= max_rare_count), "key")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + _SMOOTHING)).alias("rare_log_counts"),
        )
    )
    bits = F.col("bits")
    if model.rare_contexts is not None:
        rare_grams = partial_scores.select("row", F.explode("rare_grams").alias("key"))
        gram_bits = context_mixing.compute_gram_bits(
            rare_grams, mixing_bc, model.rare_contexts
        )
        rare_bits = (
            rare_grams.join(gram_bits, "key")
            .groupBy("row")
            .agg(F.sum("bits").alias("rare_bits"))
        )
        partial_scores = partial_scores.join(rare_bits, "row", "left")
        bits = bits + F.zeroifnull("rare_bits")
    n_known = F.col("n_known") + F.zeroifnull("rare_known")
    base_score = (
        F.col("log_counts")
        + F.zeroifnull("rare_log_counts")
        + (F.col("n_tokens") - n_known) * math.log10(_SMOOTHING)
        - F.col("n_tokens") * math.log10(train_tokens + _SMOOTHING * (vocab_size + 1))
    )
    return partial_scores.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (-bits * math.log10(2)).alias("score"),
        (bits / F.col("n_bytes")).alias("bits_per_byte"),
    )
