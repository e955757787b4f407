"""Queries that run the operators with production settings on the tables in a folder.

The folder contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Where an operator
returns full texts or token IDs, its query returns digests instead, so that runs can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import null_to_empty
from carelake.llm import (
    chat_format,
    decontamination,
    filter_audit,
    frames,
    lm_scoring,
    near_dedup,
    packing,
    periodic_runs,
    quality_classifier,
    quality_rules,
    substring_dedup,
)
from carelake.llm.jaccard_join import SimilarityJoin
from carelake.llm.line_crf import LineCrf

_FOLDS, _HELD_OUT_FOLD = 5, 1
_LAST_SENTENCE_PATTERN = r"(?s)^(.*[.?!])\s+(\S.*)$"
_DIGEST_COLUMN_TYPES = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Load the benchmark items, using the last sentence of a multi-sentence ``text`` as the answer."""
    question, answer = (
        F.regexp_extract("text", _LAST_SENTENCE_PATTERN, group) for group in (1, 2)
    )
    question = F.when(answer == "", F.col("text")).otherwise(question)
    items = table(spark, folder, "benchmark")
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def line_model(spark: SparkSession, folder: str) -> LineCrf:
    """Train the line CRF on the folder's labelled documents."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels")
    return quality_rules.train(quality_rules.build_training_examples(docs, labels))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    return packing.pack(table(spark, folder, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _words_digest(text_col: str) -> Column:
    """Return the SHA-256 of a text's words, joined by single spaces."""
    return F.sha2(
        F.trim(F.regexp_replace(null_to_empty(text_col), r"[ \t-\r]{2,}|[\t-\r]", " ")),
        256,
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 20-word windows and return word counts and a digest of each remaining text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", _words_digest("text").alias("kept_sha256")
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(_HELD_OUT_FOLD)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with language models trained on an 80% split."""
    docs = table(spark, folder, "documents")
    scores = lm_scoring.score(docs, lm_scoring.train(docs.where(~_is_held_out())))
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), *scores.columns[1:]
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality and toxicity probabilities, flagging good, non-toxic documents as ``kept``."""
    features = quality_classifier.featurize(table(spark, folder, "documents"))
    labels = table(spark, folder, "labels")
    models = (
        quality_classifier.train(features, labels, label)
        for label in ("quality", "toxic")
    )
    is_good = F.col("quality_probability") >= 0.5
    is_toxic = F.col("toxic_probability") > 0.5
    scores = quality_classifier.score(features, *models)
    return scores.withColumns(
        {"good": is_good, "toxic": is_toxic, "kept": is_good & ~is_toxic}
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality statistics, boilerplate lines and filter result."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.assess(docs, line_model(spark, folder)).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the first in that group."""
    return near_dedup.find_near_duplicates(table(spark, folder, "documents")).drop(
        "text_hash"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it matches."""
    docs = table(spark, folder, "documents")
    leaks = decontamination.find_leaks(docs, benchmark_items(spark, folder))
    return leaks.select("doc_id", "contaminated", "matches")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-language counts for each step of every ordering of the five text filters (A to E)."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    labels = table(spark, folder, "labels").groupBy("doc_id")
    labels = labels.agg(
        *(F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic"))
    )
    return filter_audit.audit_filters(
        filter_audit.flag_text_failures(docs).join(labels, "doc_id", "left"),
        failures=dict(zip("ABCDE", filter_audit.TEXT_FILTERS, strict=True)),
        part="lang",
        losses={"good_lost": "quality", "toxic_lost": "toxic"},
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's most repeated run, with digests of all runs and of the collapsed text."""

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    collapsed = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    return collapsed.withColumn("top", periodic_runs.most_repeated_run("runs")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        _words_digest("text").alias("collapsed_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, using an exact Jaccard join at threshold 0.8."""
    return SimilarityJoin(table(spark, folder, "documents")).components()


def _iter_conversation_digests(
    batches: frames.Batches, template: chat_format.ChatTemplate
) -> Iterator[tuple]:
    for conv_id, chunks in groupby(frames.iter_rows(batches), itemgetter(0)):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for _, rendered, spans in chunks:
            for role, text in template.parse(rendered):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in spans:
                loss_text = template.unescape(rendered[span["start"] : span["stop"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            formatted_chars += len(rendered)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def conversation_digests(
    formatted: DataFrame,
    template: chat_format.ChatTemplate = chat_format.ChatTemplate(),
) -> DataFrame:
    """Parse formatted conversations and return digests of their turns and loss-span text.

    Each conversation must be hashed in order, but is streamed one chunk at a time.
    """

    def digest_partition(batches: frames.Batches) -> Iterator[frames.Columns]:
        rows = _iter_conversation_digests(batches, template)
        while batch_rows := list(islice(rows, 4096)):
            yield dict(zip(_DIGEST_COLUMN_TYPES, zip(*batch_rows)))

    sort_keys = ("conv_id", F.asc_nulls_last("section"), "piece")
    chunks = formatted.repartition("conv_id").sortWithinPartitions(*sort_keys)
    schema = ", ".join(map(" ".join, _DIGEST_COLUMN_TYPES.items()))
    return frames.map_partitions(
        chunks.select("conv_id", "text", "loss_spans"), digest_partition, schema
    )
