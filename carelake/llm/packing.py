"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the packing plan is built from a histogram of piece
lengths, which has at most one entry per length up to the capacity. Spark then ranks the pieces of
each length, and a piece's rank determines its slot in the plan.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.llm import arrays, frames
from carelake.llm.tokenization import Encoder, shared_encoder
from carelake.session import create_literal_df
from carelake.sources.workspace import materialize

CAPACITY = 2048
ID_BYTES = 4

_PIECES_PER_BUCKET = 256
# A single task sums the bucket sizes for each length, so cap the count and let buckets grow instead.
_MAX_BUCKETS = 2**20
_SLOT_SCHEMA = "length long, first_rank long, stop_rank long, copies long, origin long, stride long"


@dataclass(frozen=True)
class PackingPattern:
    """The number of pieces of each length in a sequence, and how many sequences use this layout."""

    copies: Mapping[int, int]
    sequences: int

    @property
    def tokens(self) -> int:
        """The number of tokens in one sequence with this pattern."""
        return sum(length * copies for length, copies in self.copies.items())


def find_best_fill(
    length_counts: Iterable[tuple[int, int]], free_space: int
) -> Counter[int]:
    """Return the multiset of lengths with the largest sum that does not exceed ``free_space``.

    ``length_counts`` holds (length, count) pairs in order of preference. This solves bounded subset
    sum with a bitset, where bit ``n`` is set if a sum of ``n`` is reachable. Copies are added in
    chunks of 1, 2, 4, ... and the solution is backtracked from the bitsets saved before each chunk.
    """
    reachable = 1
    mask = (2 << free_space) - 1
    steps = []
    for length, available in length_counts:
        if reachable >> free_space:
            break
        remaining = min(available, free_space // length)
        chunk_size = 1
        while remaining:
            chunk_size = min(chunk_size, remaining)
            steps.append((length, chunk_size, reachable))
            reachable |= (reachable << length * chunk_size) & mask
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, chunk_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += chunk_size
            total -= length * chunk_size
    return selected


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns greedily: take the longest remaining piece, add the best fill, and repeat."""
    remaining = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        candidate_lengths = reversed(
            lengths[: bisect_right(lengths, capacity - longest)]
        )
        available = (
            (length, remaining[length] - (length == longest))
            for length in candidate_lengths
        )
        copies = Counter([longest]) + find_best_fill(available, capacity - longest)
        num_sequences = min(
            remaining[length] // count for length, count in copies.items()
        )
        for length, count in copies.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                lengths.remove(length)
        yield PackingPattern(copies, num_sequences)


def _assign_slots(
    patterns: Iterable[PackingPattern], capacity: int, max_slack: int
) -> Iterator[tuple]:
    """Assign the patterns offsets in one global token stream, with ``capacity`` tokens per sequence.

    Patterns with more than ``max_slack`` unused tokens are placed last and without padding, so
    their pieces may cross a sequence boundary.
    """
    next_rank, pattern_offset = Counter(), 0
    for pattern in sorted(patterns, key=lambda pattern: -pattern.tokens):
        stride = capacity if capacity - pattern.tokens <= max_slack else pattern.tokens
        slot_offset = pattern_offset
        for length, copies in pattern.copies.items():
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.sequences
            yield length, first_rank, next_rank[length], copies, slot_offset, stride
            slot_offset += length * copies
        pattern_offset += stride * pattern.sequences


def _encode_and_split(
    batch: pa.RecordBatch, encoder: Encoder, capacity: int, end_id: int
) -> frames.Columns:
    """Tokenize documents and split each into full-length pieces and a remainder."""
    encoded = encoder.encode(batch["text"])
    token_ids = np.insert(encoded.ids, encoded.ids_of_texts[1:], end_id)
    doc_tokens = np.diff(encoded.ids_of_texts) + 1
    piece_counts = -(-doc_tokens // capacity)
    doc_idx = arrays.segment_ids(piece_counts)
    start = capacity * arrays.concat_ranges(0, piece_counts)
    length = np.minimum(doc_tokens[doc_idx] - start, capacity)
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_idx],
        "ids": arrays.segments_to_binary(token_ids, arrays.lengths_to_offsets(length)),
    }


def _rank_pieces(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0, using hash buckets so that no length is a hot key."""
    num_buckets = (
        (length, min(-(-count // _PIECES_PER_BUCKET), _MAX_BUCKETS))
        for length, count in histogram.items()
    )
    num_buckets = create_literal_df(
        pieces.sparkSession, num_buckets, StructType.fromDDL("length long, of long")
    )
    bucketed = pieces.join(F.broadcast(num_buckets), "length").withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "start"), "of")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy("length", "bucket").count().withColumn("before", bucket_offset)
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        "doc_id", "start", "doc_tokens", "ids"
    )
    numbered = bucketed.withColumn("place", F.row_number().over(bucket_window) - 1)
    rank = (F.col("before") + F.col("place")).alias("rank")
    return numbered.join(offsets, ["length", "bucket"]).select(*pieces.columns, rank)


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = 1,
    max_padding: float = 0.02,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id`` (consecutive from 0), ``offset`` in the sequence and ``ids``
    (little-endian 32-bit integers). The result does not depend on partitioning.

    A document that fits in one sequence is not split, unless even the best fill would leave more
    than the fraction ``max_padding`` of that sequence empty. Such documents are split at sequence
    boundaries. Set ``max_padding=1`` to disable this.

    A null or empty text yields only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Every row
    is packed, including duplicates and rows with a null id; ties are broken by id, then content.
    Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    spark = docs.sparkSession
    encoder = shared_encoder(spark, tokenizer_file)
    pieces = frames.map_batches(
        docs.select("doc_id", F.make_valid_utf8("text").alias("text")),
        lambda batch: _encode_and_split(batch, encoder.value, capacity, end_id),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    pieces = materialize(pieces, compression="zstd")
    histogram = dict(pieces.groupBy("length").count().collect())
    # Each pattern at least halves some length's remaining count, so the capacity bounds the slot count.
    slots = _assign_slots(
        plan_patterns(histogram, capacity), capacity, int(max_padding * capacity)
    )
    slots = F.broadcast(
        create_literal_df(spark, slots, StructType.fromDDL(_SLOT_SCHEMA))
    )

    slot_rank = F.col("rank") - F.col("first_rank")
    length = F.col("length")
    global_offset = F.col("at")
    slot_offset = F.col("origin") + _int_div(slot_rank, F.col("copies")) * F.col(
        "stride"
    )
    sequence_ids = F.sequence(
        _int_div(global_offset, capacity),
        _int_div(global_offset + length - 1, capacity),
    )
    assigned = (
        _rank_pieces(pieces, histogram)
        .join(slots, "length")
        .where((slot_rank >= 0) & (F.col("rank") < F.col("stop_rank")))
        .withColumn("at", slot_offset + slot_rank % F.col("copies") * length)
        .withColumn("sequence_id", F.explode(sequence_ids))
    )
    relative_offset = global_offset - F.col("sequence_id") * capacity
    slice_start = F.greatest(-relative_offset, F.lit(0))
    slice_length = F.least(length, capacity - relative_offset) - slice_start
    first_byte = (ID_BYTES * slice_start + 1).cast("int")
    num_bytes = (ID_BYTES * slice_length).cast("int")
    return assigned.select(
        "doc_id",
        (F.col("start") + slice_start).alias("start"),
        slice_length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (relative_offset + slice_start).alias("offset"),
        F.substring("ids", first_byte, num_bytes).alias("ids"),
    )


def sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into one row per sequence, ready for training.

    ``input_ids`` is padded to ``capacity``. ``doc_ids`` and ``lengths`` describe the pieces in
    order, for building masks that prevent cross-document attention.
    """

    def pad_sequences(ids: pa.Array) -> frames.Columns:
        data, offsets = arrays.get_bytes_and_offsets(ids.flatten())
        token_counts = (
            np.diff(offsets[arrays.lengths_to_offsets(ids.value_lengths().to_numpy())])
            // ID_BYTES
        )
        matrix = np.full((len(ids), capacity), pad_id, np.int32)
        matrix[np.arange(capacity) < token_counts[:, None]] = data.view("<u4")
        return {
            "input_ids": pa.FixedSizeListArray.from_arrays(matrix.ravel(), capacity)
        }

    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
        sorted_pieces["ids"].alias("input_ids"),
    )
    return frames.with_computed_columns(
        grouped, pad_sequences, "input_ids array<int>", "input_ids"
    )
