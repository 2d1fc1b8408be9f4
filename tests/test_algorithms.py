"""Compare the distributed algorithms with brute-force results on random input spanning many partitions."""

import random
from fractions import Fraction
from itertools import combinations, groupby

import pytest

from tablewright.operators.frames import inline_table
from tablewright.operators.graphs import connected_components, resolve_chains
from tablewright.operators.key_search import find_approximate_keys
from tablewright.operators.sequences import asof_join, build_scd2_history
from tablewright.operators.similarity import jaccard_similarity_join
from tests.support import to_multiset

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def pick():
    return random.Random(7)


def test_asof_join_matches_across_partitions_of_skewed_key(spark, pick):
    def generate_rows(count):
        return [
            (pick.choice([1, 1, 1, 1, 2, 3, None]), pick.choice([*range(60), None]), n)
            for n in range(count)
        ]

    def find_latest_match(key, time):
        candidates = [
            (t, n)
            for k, t, n in history
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(candidates)[1] if candidates else None

    events = generate_rows(900)
    history = [
        *generate_rows(6),
        (1, 5, 100),
        (1, 5, 101),
        (None, 0, 102),
        (2, None, 103),
    ]
    input_dfs = (
        inline_table(spark, rows, "key int, time int, n int")
        for rows in (events, history)
    )
    joined_df = asof_join(*input_dfs, "key", "time", "n", "match")

    assert to_multiset(joined_df.select("n", "match.n")) == to_multiset(
        (n, find_latest_match(key, time)) for key, time, n in events
    )


def test_scd2_history_merges_runs_across_partition_boundaries(spark, pick):
    stable_rows = [(1, "a" if time < 300 else "b", time) for time in range(400)]
    volatile_rows = [
        (pick.choice([2, 2, 2, 3]), pick.choice("aaab"), pick.randrange(50))
        for _ in range(500)
    ]
    rows = [(*row, n) for n, row in enumerate(stable_rows + volatile_rows)]

    expected = []
    for key, key_rows in groupby(
        sorted(rows, key=lambda row: (row[0], *row[2:])), lambda row: row[0]
    ):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[1])]
        end_times = [run[0][2] for run in runs[1:]] + [None]
        expected += [
            (key, n, *run[0][1:3], end, len(run))
            for n, (run, end) in enumerate(zip(runs, end_times), 1)
        ]

    df = inline_table(spark, rows, "key int, value string, time int, n int")
    assert to_multiset(
        build_scd2_history(df, "key", "value", "time", "n")
    ) == to_multiset(expected)


def test_resolve_chains(spark, pick):
    edges = {node: node + 1 for node in range(1000, 1070)}
    edges |= {node: 2000 + (node + 1) % 8 for node in range(2000, 2012)}
    edges |= {node: pick.randrange(330) for node in range(300)}

    def find_terminal_node(node):
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None, None

    resolved_df = resolve_chains(
        inline_table(spark, edges.items(), "source int, target int")
    )
    assert to_multiset(resolved_df) == to_multiset(
        (node, *find_terminal_node(node)) for node in edges
    )


def test_connected_components(spark, pick):
    path = pick.sample(range(1000, 2000), 40)
    edges = [*zip(path, path[1:]), *((5000, leaf) for leaf in range(4900, 5100))]
    edges += [(pick.randrange(200), pick.randrange(200)) for _ in range(110)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    roots_df = connected_components(inline_table(spark, edges, "a int, b int"))
    assert to_multiset(roots_df) == to_multiset(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_jaccard_similarity_join_finds_all_pairs(spark, pick, threshold):
    base_sets = [pick.sample(range(40), pick.randint(2, 20)) for _ in range(40)]
    sets = [
        {
            *pick.choice(base_sets)[pick.randint(0, 2) :],
            *pick.sample(range(60), pick.randint(0, 2)),
        }
        for _ in range(250)
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if min(len(sets[a]), len(sets[b])) >= 4
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]

    rows = [(item, member) for item, members in enumerate(sets) for member in members]
    assert to_multiset(
        jaccard_similarity_join(
            inline_table(spark, rows * 2, "item int, member int"), threshold, 4
        )
    ) == to_multiset(expected)


def test_find_approximate_keys_returns_exactly_the_minimal_keys(spark, pick):
    cardinalities = {"a": 2, "b": 5, "c": 9, "d": 14, "e": 30, "f": 400}
    rows = [
        {
            name: pick.choice([None, *range(size)])
            for name, size in cardinalities.items()
        }
        for _ in range(300)
    ]

    distinct_counts = {
        frozenset(columns): len({tuple(row[name] for name in columns) for row in rows})
        for size in range(1, len(cardinalities) + 1)
        for columns in combinations(cardinalities, size)
    }
    superkeys = {
        columns: count for columns, count in distinct_counts.items() if count >= 270
    }
    minimal_keys = {
        key: count
        for key, count in superkeys.items()
        if not any(other < key for other in superkeys)
    }

    df = inline_table(
        spark,
        [list(row.values()) for row in rows],
        ", ".join(f"{name} int" for name in cardinalities),
    )
    assert len({len(columns) for columns in minimal_keys}) > 1
    assert (
        find_approximate_keys(df, list(cardinalities), Fraction(9, 10)) == minimal_keys
    )
