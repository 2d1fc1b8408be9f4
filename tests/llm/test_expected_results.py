"""Check queries that have a SQL equivalent against that SQL, using the sample tables plus edge-case rows."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright.llm import expected_sql, queries
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import to_multiset, run_sql

# All of these rows are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://NET/",
    "http://a.net",
    "http://a.net?x=/en/",
    "http://internet/x",
    "http://EXAMPLE.net/en/#/x",
    "http://example.net/EN/",
    "http://notexample.net/en/1",
    "http://example.net:80/en/",
    "http://É.example.com/de/\nü?u=http://x.org/fr/",
    "x?y=ftp://.org/fr/",
    "http://example.com/de",
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.5],
    [0.5, None],
    [math.nan] * 64,
    [-math.inf] * 64,
    [0.0] * 64,
    [-1e-9] * 64,
    [0.5],
]
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -1 - n, "text": text}
        for n, text in enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "WORD"])
    ],
    "benchmark": [
        {"item_id": 1_000 + n, "text": text}
        for n, text in enumerate([*EDGE_CASE_TEXTS, "Of THE", "the"])
    ],
    "pages": [{"page_id": -1 - n, "url": url} for n, url in enumerate(EDGE_CASE_URLS)],
    "embeddings": [
        {"vec_id": -100 * (n + 1), "embedding": vector}
        for n, vector in enumerate(EDGE_CASE_VECTORS)
    ],
}
COLUMN_TYPES = {
    "benchmark_leaks": "bigint bigint bigint bigint string boolean",
    "near_duplicate_documents": "bigint bigint bigint boolean",
    "page_verdicts": "bigint string string string string",
    "nearest_embeddings": "bigint int bigint bigint",
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory, sample_dir):
    output_dir = tmp_path_factory.mktemp("odd_corpus")
    for table_name, rows in EDGE_CASE_ROWS.items():
        sample_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [sample_table, pa.Table.from_pylist(rows, sample_table.schema)]
            ),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("name", COLUMN_TYPES)
def test_query_matches_reference_sql(spark, odd_dir, name):
    result_df = getattr(queries, name)(spark, odd_dir)
    expected_columns, expected_rows = run_sql(
        odd_dir, getattr(expected_sql, name.upper())
    )

    assert result_df.dtypes == list(zip(expected_columns, COLUMN_TYPES[name].split()))
    assert to_multiset(result_df) == to_multiset(expected_rows)
