"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree whose leaves are runs of whole pre-tokens and whose nodes store
the character and token counts of their subtree. An edit locates the affected leaves by character
count. Only those leaves are re-encoded, and only their ancestors are updated. The trees form a
regular table that can be persisted between batches of edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import arrays, frames
from carelake.llm.tokenization import CHUNK_BOUNDARY, Encoder, shared_encoder
from carelake.session import union_by_name

LEAF_WORDS = 32

_SUMS_SCHEMA = "n_tokens long, char_sums binary, token_sums binary"
_EDITED_SCHEMA = (
    f"doc_id long, text string, {_SUMS_SCHEMA}, n_edits long, reencoded_chars long"
)
_NODE_DTYPE = np.dtype("<i4")


class SumTree:
    """Array-backed segment tree of sums. Node 1 is the root; node n has children 2n and 2n + 1."""

    def __init__(self, nodes: list[int]):
        self.nodes, self.width = nodes, len(nodes) // 2

    @classmethod
    def over(cls, leaves: list[int]) -> SumTree:
        """Build a tree from leaf values, zero-padding the leaf count to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [0] * width + leaves + [0] * (width - len(leaves))
        for node in range(width - 1, 0, -1):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> SumTree:
        """Deserialize a tree from the output of ``bytes(tree)``."""
        return cls(np.frombuffer(data, _NODE_DTYPE).tolist())

    def __bytes__(self) -> bytes:
        return np.array(self.nodes, _NODE_DTYPE).tobytes()

    @property
    def total(self) -> int:
        """The sum of all leaves."""
        return self.nodes[1]

    @property
    def leaves(self) -> list[int]:
        """The value of each leaf."""
        return self.nodes[self.width :]

    def set(self, leaf: int, value: int) -> None:
        """Set a leaf's value and update its ancestors."""
        node = self.width + leaf
        delta = value - self.nodes[node]
        while node:
            self.nodes[node] += delta
            node //= 2

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing (or nearest to) a position and the prefix sum before it."""
        position = min(position, self.total - 1)
        node = 1
        prefix_sum = 0
        while node < self.width:
            node *= 2
            if position >= prefix_sum + self.nodes[node]:
                prefix_sum += self.nodes[node]
                node += 1
        return node - self.width, prefix_sum


class _EditableDocument:
    """Mutable document state. ``stale`` tracks leaves modified since their last token count."""

    def __init__(
        self, doc_id: int, text: str | None, char_sums: bytes, token_sums: bytes
    ):
        self.doc_id, self.n_edits = doc_id, 0
        self.chars = SumTree.from_bytes(char_sums)
        self.tokens = SumTree.from_bytes(token_sums)
        offsets = accumulate(self.chars.leaves, initial=0)
        self.leaves = [(text or "")[start:stop] for start, stop in pairwise(offsets)]
        self.stale: set[int] = set()

    def edit(self, start: int, n_removed: int, inserted_text: str) -> None:
        """Replace a character range, rewriting the leaves that cover it or an adjacent character.

        One character of context on each side keeps the outer edges of the rewritten leaves on
        pre-token boundaries.
        """
        start = min(max(start, 0), self.chars.total)
        stop = min(start + max(n_removed, 0), self.chars.total)
        (first_leaf, offset), (last_leaf, _) = self.chars.locate(
            start - 1
        ), self.chars.locate(stop)
        region = "".join(self.leaves[first_leaf : last_leaf + 1])
        words = CHUNK_BOUNDARY.split(
            region[: start - offset] + inserted_text + region[stop - offset :]
        )
        n_leaves = last_leaf + 1 - first_leaf
        if len(words) > 2 * LEAF_WORDS * n_leaves:
            self._add_leaves(last_leaf, len(words) // LEAF_WORDS - n_leaves)
            n_leaves = len(words) // LEAF_WORDS
        words_per_leaf = -(-len(words) // n_leaves)
        for i, leaf in enumerate(range(first_leaf, first_leaf + n_leaves)):
            self.leaves[leaf] = "".join(
                words[i * words_per_leaf : (i + 1) * words_per_leaf]
            )
            self.chars.set(leaf, len(self.leaves[leaf]))
            self.stale.add(leaf)
        self.n_edits += 1

    def _add_leaves(self, after: int, count: int) -> None:
        """Add empty leaves for a long insertion and rebuild the trees without re-encoding."""
        n_used = max(after, self.chars.locate(self.chars.total)[0]) + 1
        leaves = self.leaves[:n_used]
        token_counts = self.tokens.leaves[:n_used]
        leaves[after + 1 : after + 1], token_counts[after + 1 : after + 1] = [
            ""
        ] * count, [0] * count
        self.chars, self.tokens = SumTree.over(list(map(len, leaves))), SumTree.over(
            token_counts
        )
        self.leaves = leaves + [""] * (self.chars.width - len(leaves))
        self.stale = {
            leaf + count * (leaf > after) for leaf in self.stale if leaf < n_used
        }


# Share one broadcast between count and edit tasks. They alternate on a worker, so separate
# broadcasts would make it rebuild the tokenizer on every switch.
_get_cached_encoder = lru_cache(maxsize=1)(shared_encoder)


def _build_sum_trees(texts: pa.Array, encoder: Encoder) -> frames.Columns:
    encoded = encoder.encode(texts)
    leaf_counts = -(-np.diff(encoded.chunks_of_texts) // LEAF_WORDS)
    leaf_starts = np.repeat(
        encoded.chunks_of_texts[:-1], leaf_counts
    ) + LEAF_WORDS * arrays.concat_ranges(0, leaf_counts)
    leaf_offsets = np.append(leaf_starts, len(encoded.chunks))
    chunk_lengths = pc.utf8_length(encoded.chunks.view(pa.large_string())).to_numpy()
    char_counts = arrays.segment_sums(chunk_lengths, leaf_offsets).tolist()
    token_counts = np.diff(encoded.ids_of_chunks[leaf_offsets]).tolist()
    spans = list(pairwise(arrays.lengths_to_offsets(leaf_counts).tolist()))
    return {
        "n_tokens": np.diff(encoded.ids_of_texts),
        "char_sums": [
            bytes(SumTree.over(char_counts[start:stop])) for start, stop in spans
        ],
        "token_sums": [
            bytes(SumTree.over(token_counts[start:stop])) for start, stop in spans
        ],
    }


def count_tokens(docs_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and the serialized segment trees ``char_sums`` and ``token_sums``.

    Null or empty text has zero tokens. Invalid UTF-8 is replaced with U+FFFD, including in the
    returned text. Rows are counted independently regardless of ID, and other columns are preserved.
    """
    encoder = _get_cached_encoder(docs_df.sparkSession, tokenizer_file)
    docs_df = docs_df.withColumn("text", F.make_valid_utf8("text"))
    return frames.with_computed_columns(
        docs_df,
        lambda texts: _build_sum_trees(texts, encoder.value),
        _SUMS_SCHEMA,
        "text",
    )


def _recount_stale_leaves(
    documents: list[_EditableDocument], encoder: Encoder
) -> frames.Columns:
    """Re-encode the documents' stale leaves in a single batch and update their token counts."""
    stale_leaves = [
        (document, leaf) for document in documents for leaf in document.stale
    ]
    texts = pa.array(
        [document.leaves[leaf] for document, leaf in stale_leaves], pa.string()
    )
    for (document, leaf), count in zip(
        stale_leaves, np.diff(encoder.encode(texts).ids_of_texts).tolist()
    ):
        document.tokens.set(leaf, count)
    return {
        "doc_id": [doc.doc_id for doc in documents],
        "text": ["".join(doc.leaves) for doc in documents],
        "n_tokens": [doc.tokens.total for doc in documents],
        "char_sums": [bytes(doc.chars) for doc in documents],
        "token_sums": [bytes(doc.tokens) for doc in documents],
        "n_edits": [doc.n_edits for doc in documents],
        "reencoded_chars": [
            sum(len(doc.leaves[leaf]) for leaf in doc.stale) for doc in documents
        ],
    }


def _replay_edits(
    batches: frames.Batches, encoder: Encoder
) -> Iterator[frames.Columns]:
    """Apply edits from a sorted stream in which each document row precedes its edit rows."""
    buffered_docs, buffer_size = [], 0
    for doc_id, rows in groupby(frames.iter_rows(batches), itemgetter(0)):
        document, previous_edit = None, None
        for _, text, char_sums, token_sums, *edit in rows:
            if char_sums is not None:
                document = document or _EditableDocument(
                    doc_id, text, char_sums, token_sums
                )
            elif document and edit != previous_edit:
                document.edit(*edit[1:])
                previous_edit = edit
        if document:
            buffered_docs.append(document)
            buffer_size += document.chars.total + 1024
        if buffer_size > frames.BATCH_BYTES:
            yield _recount_stale_leaves(buffered_docs, encoder)
            buffered_docs, buffer_size = [], 0
    if buffered_docs:
        yield _recount_stale_leaves(buffered_docs, encoder)


def apply_edits(
    trees_df: DataFrame, edits_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Apply edits to the output of :func:`count_tokens` or of a previous call to this function.

    Each edit has ``doc_id``, ``edit_no``, ``start``, ``removed`` and ``inserted``. It replaces
    ``removed`` code points at ``start``, relative to the text after all preceding edits. Edits are
    streamed, so memory use depends on the size of the text rather than the number of edits.

    Returns one row per document with ``doc_id``, the updated ``text``, ``n_tokens`` and trees,
    ``n_edits`` and ``reencoded_chars``. Other columns are dropped.

    Positions are clamped to the text. A null ``start`` appends; a null ``removed`` or ``inserted``
    removes or inserts nothing. Edits are ordered by ``edit_no``, nulls first, with ties broken by
    content. Duplicate edits are applied once, and edits for unknown documents are ignored.
    Documents are deduplicated by ID, keeping the first in text order; those with a null ID pass
    through unchanged.
    """
    encoder = _get_cached_encoder(trees_df.sparkSession, tokenizer_file)
    state_cols = ("doc_id", "text", "char_sums", "token_sums")
    normalized_edits_df = edits_df.select(
        "doc_id",
        "edit_no",
        F.coalesce("start", F.lit(np.iinfo(_NODE_DTYPE).max)).alias("start"),
        F.coalesce("removed", F.lit(0)).alias("removed"),
        F.coalesce(F.make_valid_utf8("inserted"), F.lit("")).alias("inserted"),
    )
    edit_log_df = (
        union_by_name([trees_df.select(*state_cols), normalized_edits_df])
        .where(F.col("doc_id").isNotNull())
        .repartition("doc_id")
        .sortWithinPartitions(
            "doc_id", F.isnull("char_sums"), *normalized_edits_df.columns[1:], "text"
        )
    )
    edited_df = frames.map_partitions(
        edit_log_df,
        lambda batches: _replay_edits(batches, encoder.value),
        _EDITED_SCHEMA,
    )
    null_id_df = trees_df.where(F.col("doc_id").isNull()).select(
        *state_cols, "n_tokens"
    )
    return union_by_name([edited_df, null_id_df]).fillna(
        {"text": "", "n_edits": 0, "reencoded_chars": 0}
    )
