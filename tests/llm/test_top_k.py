import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tablewright.llm import top_k
from tablewright.llm.top_k import top_k_search
from tablewright.operators.frames import inline_table
from tests.support import to_multiset


def create_vectors_df(spark, rows):
    records = [
        (key, terms and [{"term": term, "weight": weight} for term, weight in terms])
        for key, terms in rows
    ]
    return inline_table(
        spark, records, "id bigint, terms array<struct<term: bigint, weight: bigint>>"
    )


@pytest.mark.parametrize(
    ("vocabulary", "lowest_weight", "k"), [(300, 1, 5), (24, -30, 10), (5, -2, 40)]
)
def test_results_match_brute_force(spark, vocabulary, lowest_weight, k):
    rng = random.Random(vocabulary)

    def generate_vector():
        terms = rng.sample(range(vocabulary), rng.randint(0, min(vocabulary, 24)))
        return {
            term: rng.randint(lowest_weight, abs(lowest_weight) + term)
            for term in terms
        }

    rows = dict(
        enumerate([generate_vector() for _ in range(400)] + [generate_vector()] * 200)
    )
    queries = {key: rows[key] for key in range(0, 600, 7)}

    def brute_force_top_k(query_id, query):
        scores = {
            key: sum(weight * row.get(term, 0) for term, weight in query.items())
            for key, row in rows.items()
        }
        top_keys = sorted(
            scores.keys() - {query_id}, key=lambda key: (-scores[key], key)
        )[:k]
        return [
            (query_id, rank, key, scores[key]) for rank, key in enumerate(top_keys, 1)
        ]

    input_dfs = (
        create_vectors_df(
            spark, [(key, list(row.items())) for key, row in vectors.items()]
        )
        for vectors in (queries, rows)
    )
    result_df = top_k_search(
        *input_dfs, k, skip_own=True, shard_rows=150, block_queries=30
    )

    assert to_multiset(result_df) == to_multiset(
        row for query in queries.items() for row in brute_force_top_k(*query)
    )


def test_low_weight_frequent_term_is_probed_only_for_top_k_candidates(monkeypatch):
    terms = [[{"term": 0, "weight": 1 + row % 3}] for row in range(5_000)]
    for row in range(0, 5_000, 100):
        terms[row].append({"term": 1, "weight": 10 + row})
    probe_sizes = []
    original_probe = top_k._IndexShard._probe
    monkeypatch.setattr(
        top_k._IndexShard,
        "_probe",
        lambda *args: probe_sizes.append(len(args[-1])) or original_probe(*args),
    )

    rows, _ = top_k._IndexShard(pa.table({"terms": terms}), 3).search(
        np.array([0, 1]), np.array([1, 1]), np.arange(5_000)
    )

    assert (rows.tolist(), probe_sizes) == ([4_900, 4_800, 4_700], [3, 3])


def test_handles_edge_case_rows(spark):
    long_vector = [(term, 1) for term in range(50_000)]
    rows = [
        (1, [(0, -2)]),
        (1, [(0, -2)]),
        (2, []),
        (3, None),
        (None, [(0, 9)]),
        (4, [(0, None)]),
        (5, [(0, 1), (0, 2)]),
    ]
    corpus_df = create_vectors_df(spark, [*rows, (6, long_vector)]).withColumns(
        {"score": lit("old"), "shard": lit("old")}
    )

    result_df = top_k_search(
        create_vectors_df(spark, [(1, [(0, 1)]), (1, [(0, 1)]), (2, []), (3, None)]),
        corpus_df,
        shard_rows=1,
    )

    assert to_multiset(result_df) == to_multiset(
        [(1, 1, 5, 3), (1, 2, 6, 1), (1, 3, 2, 0), (1, 4, 1, -2)]
        + [(2, 1, 1, 0), (2, 2, 2, 0), (2, 3, 5, 0), (2, 4, 6, 0)]
    )


def test_empty_tables(spark):
    df = create_vectors_df(spark, [(1, [(0, 1)])])

    assert (
        top_k_search(df.limit(0), df).collect()
        == top_k_search(df, df.limit(0)).collect()
        == []
    )


def test_raises_on_score_overflow(spark):
    large_weight_df = create_vectors_df(spark, [(1, [(0, 2**40)])])

    with pytest.raises(PythonException, match="exceed 64 bits"):
        top_k_search(large_weight_df, large_weight_df).collect()
