"""Tests that Spark queries return the same rows as their SQL specifications run in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carelake.llm import queries, sql_specs
from tests.helpers import assert_same_rows, records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_periodic_texts


def run_digests(spark, folder):
    return queries.run_digests(queries.table(spark, folder, "documents"))


STATEMENTS = {
    queries.repeated_passages: sql_specs.REPEATED_PASSAGES,
    queries.near_duplicate_groups: sql_specs.NEAR_DUPLICATE_GROUPS,
    queries.filter_interactions: sql_specs.FILTER_INTERACTIONS,
    queries.similar_documents: sql_specs.SIMILAR_DOCUMENTS,
    run_digests: sql_specs.RUN_DIGESTS,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql_spec(spark, tmp_path, sample, sample_texts, query):
    texts = [*EDGE_CASE_TEXTS, *sample_texts, *EDGE_CASE_TEXTS, *make_periodic_texts()]
    lang_codes = ["en", "", None]
    rows = [
        {"doc_id": i, "text": text, "lang": lang_codes[i % 3]}
        for i, text in enumerate(texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(f"{sample}/labels.parquet")
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(f"{tmp_path}/{name}.parquet").create_view(name)
        relation = connection.sql(STATEMENTS[query])
        expected = [dict(zip(relation.columns, row)) for row in relation.fetchall()]
    assert_same_rows(records(query(spark, str(tmp_path))), expected)
