"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the folder containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last return exactly the
``DOCUMENT_COLUMNS``: missing columns are filled with nulls and extra columns are dropped,
regardless of name. Every stage processes full texts and returns empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    decontamination,
    near_dedup,
    packing,
    quality_rules,
    queries,
    substring_dedup,
)
from carelake.session import create_empty_df, session_builder, union_by_name
from carelake.sources.schemas import STRING, LONG, struct_type
from carelake.sources.workspace import materialize

DOCUMENT_SCHEMA = struct_type(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
DOCUMENT_COLUMNS = tuple(DOCUMENT_SCHEMA.names)


def _conform_to_document_schema(df: DataFrame) -> DataFrame:
    """Select the document columns, filling missing ones with nulls and dropping any extras."""
    return union_by_name(
        [df, create_empty_df(df.sparkSession, DOCUMENT_SCHEMA)]
    ).select(*DOCUMENT_COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules.

    Null or empty text fails. Rows are evaluated independently, so duplicate rows and rows with a
    null ID are kept if their text passes.
    """
    assessed = quality_rules.assess(
        _conform_to_document_schema(docs), queries.line_model(spark, sf_dir)
    )
    return _conform_to_document_schema(assessed.where("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates.

    Rows with null or empty text or a null ID are never treated as near duplicates. Rows that share
    an ID are deduplicated to one.
    """
    return near_dedup.drop_near_duplicates(_conform_to_document_schema(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified text. Input rows with null or empty text or a null ID
    pass through unchanged. Rows that share an ID are deduplicated to one.
    """
    deduplicated = substring_dedup.remove_repeats(_conform_to_document_schema(docs))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    remaining_docs = deduplicated.where(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return _conform_to_document_schema(remaining_docs.withColumn("n_chars", n_chars))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Null or empty text is never contaminated. Rows are evaluated independently, so duplicate rows
    and rows with a null ID are kept if their text is uncontaminated.
    """
    leaks = decontamination.find_leaks(
        _conform_to_document_schema(docs), queries.benchmark_items(spark, sf_dir)
    )
    return _conform_to_document_schema(leaks.where(~F.col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs and positions in the packed sequences.

    Null or empty text yields only the end token. Every row is packed, including duplicates and rows
    with a null ID.
    """
    return packing.pack(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each output as Parquet in the shared folder."""
    df = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def main() -> None:
    """Run the pipeline on a folder, and write the padded sequences to a new one."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("folder")
    parser.add_argument("output")
    args = parser.parse_args()
    chunks = run(session_builder().getOrCreate(), args.folder)
    packing.sequences(chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
