"""Parallel reader for large CSV files whose quoted values may contain line breaks.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside quotes. The quote state can almost always be inferred, though, as only one
state puts every quote in the split on a field boundary (Ge et al., "Speculative Distributed CSV
Data Parsing", 2019). Each task therefore parses its split speculatively, and a cumulative quote
count across splits validates the inferred states. Only the first and last record of each split are
shuffled, to be stitched together with their fragments from neighboring splits.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from carelake.functions.text import non_empty
from carelake.session import add_library_to_worker_path, run_concurrently
from carelake.sources import files
from carelake.sources.workspace import materialize

# (hash of the file path, byte offset of the split within the file)
SplitId = tuple[int, int]

_MAX_SKEW_FACTOR = 2
_BLOCK_BYTES = 2 << 20
_QUOTE, _CR, _LF = b'"\r\n'

_SUMMARY_TYPE = pa.struct(
    {
        "file": pa.int64(),
        "split": pa.int64(),
        "quotes": pa.int64(),
        "guessed_inside": pa.bool_(),
        "fits_inside": pa.bool_(),
        "fits_outside": pa.bool_(),
        "head": pa.string(),
        "tail": pa.string(),
    }
)


def _get_split_bytes(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    number, unit = re.fullmatch(r"(\d+)\s*([kmgtp]?)b?", setting.strip()).groups()
    return int(number) << 10 * ("", *"kmgtp").index(unit)


def should_split(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds the split size and is large enough to cause a straggler task.

    Splitting materializes the parsed records, so files that already use all cores are read whole.
    """
    total_bytes = files.get_total_bytes(spark, path)
    threshold = max(
        _get_split_bytes(spark),
        _MAX_SKEW_FACTOR * total_bytes // spark.sparkContext.defaultParallelism,
    )
    if total_bytes <= threshold:
        return False
    file_sizes_df = spark.read.format("binaryFile").load(path).select("length")
    return not file_sizes_df.where(F.col("length") > threshold).isEmpty()


class _Split:
    """The lines of one input split, padded with a leading and a trailing newline."""

    def __init__(self, chunks: Iterable[bytes]):
        self.text = b"\n".join([b"", *chunks, b""])
        self._bytes = np.frombuffer(self.text, np.uint8)
        self.quotes = np.flatnonzero(self._bytes == _QUOTE)

    def fits(self, inside: bool) -> bool:
        """Return whether all quotes enclose whole fields, given the initial state ``inside``."""
        opening = self.quotes[inside::2]
        closing = self.quotes[1 - inside :: 2]
        before = self._bytes[opening - 1]
        after = self._bytes[closing + 1]
        delimiters = [*b'",\n']
        ends_line = (after == _CR) & (self._bytes.take(closing + 2, mode="clip") == _LF)
        return bool(
            np.isin(before, delimiters).all()
            and (np.isin(after, delimiters) | ends_line).all()
        )

    def unquoted(self, byte: int, inside: bool) -> np.ndarray:
        """Return the offsets at which ``byte`` occurs outside quotes."""
        offsets = np.flatnonzero(self._bytes[1:] == byte) + 1
        return offsets[np.searchsorted(self.quotes, offsets) % 2 == inside]

    def bare_returns(self, inside: bool) -> np.ndarray:
        """Return the offsets of unquoted carriage returns that are not part of a CRLF."""
        offsets = self.unquoted(_CR, inside)
        return offsets[self._bytes[offsets + 1] != _LF]


def _iter_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[SplitId, _Split]]:
    """Group a task's lines, which arrive in order, and yield one split at a time."""

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple[SplitId, bytes]]:
        file_ids = batch["file"].to_numpy()
        offsets = batch["split"].to_numpy()
        lines = batch["line"]
        starts = np.flatnonzero(np.append(True, np.diff(file_ids) | np.diff(offsets)))
        lines_by_split = pa.ListArray.from_arrays([*starts, len(batch)], lines)
        chunks = pc.binary_join(lines_by_split, pa.scalar(b"\n", lines.type))
        return zip(
            zip(file_ids[starts].tolist(), offsets[starts].tolist()), chunks.to_pylist()
        )

    for split_id, group in groupby(
        chain.from_iterable(map(iter_chunks, batches)), itemgetter(0)
    ):
        yield split_id, _Split(chunk for _, chunk in group)


def _parse_columns(block: bytes, names: Sequence[str]) -> dict[str, pa.Array] | None:
    """Parse complete records into columns, or return None if any has the wrong field count."""
    read_options = csv.ReadOptions(
        column_names=names, block_size=len(block) + 1, use_threads=False
    )
    parse_options = csv.ParseOptions(newlines_in_values=True)
    types = dict.fromkeys(names, pa.string())
    convert_options = csv.ConvertOptions(
        column_types=types, null_values=[""], strings_can_be_null=True
    )
    try:
        table = csv.read_csv(
            pa.BufferReader(block), read_options, parse_options, convert_options
        )
    except pa.ArrowInvalid:
        return None
    return {name: table[name].combine_chunks() for name in names}


def _parse_split(
    place: SplitId,
    split: _Split,
    names: Sequence[str],
    known_inside: Collection[SplitId],
) -> Iterator[dict[str, pa.Array]]:
    """Yield a split's ``summary``, followed by its interior records.

    Well-formed blocks are parsed into columns; other blocks yield each record as a raw ``value``.
    ``head`` is the text before the first record terminator and ``tail`` is the text after the last.
    A split with no record terminator has no tail.
    """
    fits_inside = split.fits(True)
    fits_outside = split.fits(False)
    inside = place in known_inside or not fits_outside
    text, record_ends, bare_crs = (
        split.text,
        split.unquoted(_LF, inside),
        split.bare_returns(inside),
    )
    # Blank lines may precede the header.
    head_start = re.match(rb"(?:\r?\n)+", text).end() if place[1] == 0 else 1
    record_ends = record_ends[record_ends >= head_start]
    head = text[head_start : record_ends[0]] if len(record_ends) else text[head_start:]
    tail = text[record_ends[-1] + 1 :] if len(record_ends) else None
    summary = (*place, len(split.quotes), inside, fits_inside, fits_outside, head, tail)
    yield {"summary": pa.array([summary], _SUMMARY_TYPE)}
    if not (fits_inside or fits_outside):
        return

    block_starts = np.flatnonzero(np.diff(record_ends // _BLOCK_BYTES, prepend=-1))
    for low, high in pairwise(np.union1d(block_starts, [len(record_ends) - 1])):
        start, stop = record_ends[low], record_ends[high]
        has_no_bare_cr = np.searchsorted(bare_crs, start) == np.searchsorted(
            bare_crs, stop
        )
        if has_no_bare_cr and (
            columns := _parse_columns(text[start : stop + 1], names)
        ):
            yield columns
        else:
            values = [
                text[prev_end + 1 : end]
                for prev_end, end in pairwise(record_ends[low : high + 1])
            ]
            yield {"value": pa.array(values, pa.string())}


def _parsed(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    known_inside: Collection[SplitId],
) -> DataFrame:
    """Apply :func:`_parse_split` to every split in a single scan and materialize the result."""
    schema = pa.schema(
        {"summary": _SUMMARY_TYPE} | dict.fromkeys(["value", *names], pa.string())
    )

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_id, split in _iter_splits(batches):
            for arrays in _parse_split(split_id, split, names, known_inside):
                make_nulls = partial(pa.nulls, len(next(iter(arrays.values()))))
                columns = [
                    arrays[f.name] if f.name in arrays else make_nulls(f.type)
                    for f in schema
                ]
                yield pa.record_batch(columns, schema)

    add_library_to_worker_path(spark)
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.make_valid_utf8("value").cast("binary").alias("line"),
    )
    return materialize(lines_df.mapInArrow(parse_partition, from_arrow_schema(schema)))


def _resolve_quote_state(parsed_df: DataFrame) -> DataFrame:
    """Return each split's summary with its actual quote state.

    ``inside`` is whether the split starts inside quotes, ``closed`` is whether the file's quotes
    are balanced, and ``seam`` is the index of the boundary record that the split's head belongs to.
    """
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    state_columns = {
        "inside": F.zeroifnull(F.sum("quotes").over(preceding_window)) % 2 == 1,
        "closed": F.sum("quotes").over(file_window) % 2 == 0,
        "seam": F.count("tail").over(preceding_window),
    }
    return (
        parsed_df.where(F.col("summary.file").isNotNull())
        .select("summary.*")
        .withColumns(state_columns)
    )


def _find_invalid_splits(splits: DataFrame) -> list[tuple[int, int, bool]]:
    """Return ``(file, split, is_stray)`` for splits with a wrong inferred state or stray quotes.

    Collecting is safe: there is at most one row per split, and the driver already lists all splits.
    """
    has_valid_quotes = F.when(F.col("inside"), F.col("fits_inside")).otherwise(
        F.col("fits_outside")
    )
    flagged_df = splits.withColumn("is_stray", ~(has_valid_quotes & F.col("closed")))
    invalid_df = flagged_df.where("is_stray OR inside <> guessed_inside")
    return invalid_df.select("file", "split", "is_stray").collect()


def _stitch_boundary_records(splits: DataFrame) -> DataFrame:
    """Reassemble the ``value`` of each record at a split boundary. ``seam`` 0 is the header."""
    fragments = F.stack(F.lit(2), "seam", "head", F.col("seam") + 1, "tail").alias(
        "seam", "part"
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("split", "part")))
    grouped = splits.select("file", "split", fragments).groupBy("file", "seam")
    return grouped.agg(F.array_join(sorted_fragments["part"], "").alias("value"))


def _fields(
    records: DataFrame, names: Sequence[str], dialect: Mapping[str, object]
) -> DataFrame:
    """Parse each non-blank ``value`` as CSV. Missing fields are null; extra fields are dropped."""
    value = F.regexp_replace("value", r"\r\z", "")
    fields = F.from_csv(
        value, ", ".join(f"{name} string" for name in names), dict(dialect)
    )
    parsed_df = records.where(value != "").select(fields.alias("fields"))
    return parsed_df.select(
        *(non_empty(F.col("fields")[name]).alias(name) for name in names)
    )


def read(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    dialect: Mapping[str, object],
) -> DataFrame | None:
    """Read CSV files with headers as string columns, or return None if quoting violates RFC 4180.

    Records may end in LF or CRLF, and blank lines are skipped. Raises ``ValueError`` if a file's
    header does not match ``columns``. Files are scanned once, and rescanned only if a quote state
    was inferred incorrectly, for example when a value is longer than a split. Each task needs a
    few times the split size in memory.
    """
    names = [f"c{index}" for index in range(len(columns))]
    known_inside = set()
    while True:
        parsed_df = _parsed(spark, path, names, known_inside)
        splits_df = _resolve_quote_state(parsed_df)
        boundary_df = _stitch_boundary_records(splits_df)
        headers = _fields(boundary_df.where("seam = 0"), names, dialect).distinct()
        invalid_splits, headers = run_concurrently(
            spark, partial(_find_invalid_splits, splits_df), partial(headers.take, 2)
        )
        if any(has_stray_quotes for _, _, has_stray_quotes in invalid_splits):
            return None
        if not invalid_splits:
            break
        known_inside ^= {(file_id, offset) for file_id, offset, _ in invalid_splits}

    for header in headers:
        if any(name not in (None, column) for name, column in zip(header, columns)):
            raise ValueError(f"A file in {path} has the header {tuple(header)}")
    unparsed_df = (
        parsed_df.select("value")
        .dropna()
        .union(boundary_df.where("seam > 0").select("value"))
    )
    well_formed_df = parsed_df.where("summary.file IS NULL AND value IS NULL").select(
        *names
    )
    return well_formed_df.union(_fields(unparsed_df, names, dialect)).toDF(*columns)
