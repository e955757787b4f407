"""Batch byte-level BPE encoding with a cache, so each distinct word is tokenized only once.

The tokenizer splits text into pre-tokens and encodes each independently. No pre-token spans the
boundary between a non-whitespace character and the whitespace after it, so splitting there does
not change the token IDs. The resulting *chunks* are words with their leading whitespace. They
repeat often enough that caching their token IDs saves about 90% of the work.
"""

from __future__ import annotations

import ctypes
import json
import os
import re
import sys
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from carelake.llm import arrays, words

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Every character classified as whitespace in any Unicode version.
_WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "\u180e"
]
CHUNK_BOUNDARY = re.compile(f"(?<=[^{''.join(_WHITESPACE_CHARS)}])(?=[ \t-\r])")

_REMEMBERED_BYTES = 40 << 20
_CHUNKS_PER_STRING = 64


@dataclass(frozen=True)
class EncodedBatch:
    """Concatenated token IDs for a batch of texts, with chunk and text offsets."""

    ids: np.ndarray
    chunks: pa.Array
    ids_of_chunks: np.ndarray
    chunks_of_texts: np.ndarray

    @property
    def ids_of_texts(self) -> np.ndarray:
        """The offsets of the texts in ``ids``."""
        return self.ids_of_chunks[self.chunks_of_texts]


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for char_bytes in map(str.encode, _WHITESPACE_CHARS):
        table[
            char_bytes[-2] if len(char_bytes) > 1 else slice(None), char_bytes[-1]
        ] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


def _chunk_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a ``len(data) + 1`` mask of the offsets where whitespace follows non-whitespace."""
    space_positions = np.flatnonzero(words.is_space(data[1:])) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions] = ~_WHITESPACE_SUFFIX_TABLE[
        data[space_positions - 2], data[space_positions - 1]
    ]
    return is_boundary


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the texts' chunks and the offsets of the texts in that array."""
    data, text_offsets = arrays.get_bytes_and_offsets(texts.fill_null(""))
    is_boundary = _chunk_boundary_mask(data)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return arrays.segments_to_binary(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _release_memory() -> None:
    """Return memory freed by earlier encoders to the OS, as reused Python workers retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


class _BinaryBuffer:
    """Append-only buffer of binary values that grows in place to avoid holding a second copy."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = bytearray(np.zeros(1, np.int64))

    def __len__(self) -> int:
        return len(self._bounds) // 8 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._bounds)

    def extend(self, values: pa.Array) -> None:
        data, offsets = arrays.get_bytes_and_offsets(values)
        self._bounds += (offsets[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()

    def take(self, rows: np.ndarray) -> pa.Array:
        data = np.frombuffer(self._data, np.uint8)
        offsets = np.frombuffer(self._bounds, np.int64)
        return arrays.segments_to_binary(data, offsets).take(rows)


class Encoder:
    """Caching encoder that matches the tokenizer's output with ``add_special_tokens=False``.

    The cache of chunks and token IDs has a size limit in bytes and is cleared when full.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard_byte_level = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        has_whitespace_tokens = any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
        if (
            not is_standard_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or has_whitespace_tokens
        ):
            raise ValueError(
                "Only byte-level tokenizers that leave the text as it is will do"
            )
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)
        self._forget()

    def _forget(self) -> None:
        self._known_chunks, self._known_ids = _BinaryBuffer(), _BinaryBuffer()
        self._hashes, self._rows = np.empty(0, np.uint64), np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode a batch of texts. Null texts produce no tokens."""
        chunks, text_offsets = _split_into_chunks(texts)
        dict_encoded = pc.dictionary_encode(chunks)
        data, offsets = arrays.get_bytes_and_offsets(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return EncodedBatch(data.view("<u4"), chunks, offsets // 4, text_offsets)

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return one binary value of token IDs per distinct chunk, tokenizing cache misses."""
        if self._known_chunks.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        if not len(self._hashes):
            _release_memory()
        data, offsets = arrays.get_bytes_and_offsets(chunks)
        hashes = words.span_hashes(data, offsets[:-1], np.diff(offsets))
        hits, positions = arrays.find_in_sorted(self._hashes, hashes)
        is_match = pc.equal(
            chunks.take(hits), self._known_chunks.take(self._rows[positions])
        )
        rows = np.full(len(chunks), -1)
        rows[hits] = np.where(
            is_match.to_numpy(zero_copy_only=False), self._rows[positions], -1
        )

        misses = np.flatnonzero(rows < 0)
        misses = misses[np.argsort(hashes[misses])]
        rows[misses] = len(self._known_chunks) + np.arange(len(misses))
        positions = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._rows = np.insert(self._rows, positions, rows[misses])
        self._known_ids.extend(self._tokenize(chunks.take(misses)))
        self._known_chunks.extend(chunks.take(misses))
        return self._known_ids.take(rows)

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        """Tokenize chunks as concatenated strings for speed, then split the IDs by byte offset."""
        data, offsets = arrays.get_bytes_and_offsets(chunks)
        is_break = ~_chunk_boundary_mask(data)[offsets]
        is_break[::_CHUNKS_PER_STRING] = True
        texts = (
            arrays.segments_to_binary(data, offsets[is_break])
            .view(pa.large_string())
            .to_pylist()
        )
        # Each Spark task has one core, so disable the tokenizer's thread pool.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.segments_to_binary(ids, np.searchsorted(token_offsets, offsets))


def shared_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast[Encoder]:
    """Broadcast an encoder to the executors, where each worker reuses its cache across tasks.

    ``tokenizer_file`` defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(Encoder(path.read_text(encoding="utf-8")))
