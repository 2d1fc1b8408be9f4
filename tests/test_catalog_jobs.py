"""Test the side effects of the catalog jobs on their stores and output directories."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from tablewright.operators.integrity import verify_constraints
from tablewright.plans.catalog import edits
from tablewright.plans.catalog.duplicates import person_name_variants
from tablewright.plans.catalog.flat_file import catalog_filtered_read
from tablewright.plans.catalog.flat_view import flatten_catalog
from tablewright.plans.catalog.links import LINK_LOG, insert_links
from tablewright.plans.catalog.schema import CATALOG
from tablewright.plans.catalog.updates import (
    build_current_catalog,
    append_new_people,
    upsert_titles,
)
from tablewright.sources.store import open_store
from tablewright.workspace import materialize_all
from tests import odd_rows
from tests.support import (
    to_multiset,
    to_table_multisets,
    create_input_df,
    get_physical_plan,
    read_rows,
)


def odd(spark, table_name):
    return create_input_df(spark, table_name, odd_rows.TABLES[table_name])


@pytest.fixture(scope="module")
def tables(spark):
    return materialize_all(spark, build_current_catalog(odd(spark, "raw_titles")))


@pytest.fixture(scope="module")
def before(tables):
    return to_table_multisets(tables)


@pytest.fixture
def store(spark, tables, tmp_path):
    return open_store(spark, tmp_path).commit(replace=tables)


def collect_flattened_catalog(tables):
    return {row.show_id: row for row in flatten_catalog(tables).collect()}


def test_duplicate_titles_keep_last_record_and_merge_lists(tables):
    title = collect_flattened_catalog(tables)["x1"]

    assert (title.id_titulo, title.title, title.cast, title.country) == (
        2,
        "Sin título",
        "A, B, C, D",
        "X, Y, Z",
    )


def test_insert_links_is_append_only_and_idempotent(spark, store, before):
    links_df = odd(spark, "title_links")
    after = to_table_multisets(
        insert_links(insert_links(store, links_df.filter("link_no < 0")), links_df)
    )

    assert {
        name: (after[name] - before[name]).total()
        for name in before
        if after[name] != before[name]
    } == {
        "titulo_directores": 1,
        "titulo_actores": 1,
        "titulo_paises": 1,
    }
    assert all(before[name] <= after[name] for name in before)
    assert (after[LINK_LOG.name].total(), after[LINK_LOG.refused].total()) == (8, 5)


def test_delete_preserves_ids_and_unreferenced_dimension_rows(spark, store, before):
    after = to_table_multisets(edits.delete_members(store, odd(spark, "catalog_edits")))

    assert all(after[name] <= before[name] for name in CATALOG)
    deleted = {
        name: [row[1] for row in before[name] - after[name]]
        for name in ("titulos", "personas", "cat_paises")
    }
    assert deleted == {"titulos": ["x1"], "personas": ["Q"], "cat_paises": []}


def test_only_unused_codes_are_deleted(spark, store, before):
    after = edits.delete_unused_codes(store, odd(spark, "catalog_edits"))

    assert before["cat_tipos_contenido"] - to_multiset(
        after["cat_tipos_contenido"]
    ) == to_multiset([(2, " Padded", "Serie de TV")])
    assert to_multiset(after["cat_clasificaciones"]) == before["cat_clasificaciones"]


def test_rekey_changes_only_ids(spark, store):
    after = edits.rekey_members(store, odd(spark, "catalog_edits"))

    old_titles = collect_flattened_catalog(store)
    new_titles = collect_flattened_catalog(after)
    assert (new_titles["x1"].id_titulo, new_titles["x7"].id_titulo) == (-5, 1)
    assert {key: row[1:] for key, row in new_titles.items()} == {
        key: row[1:] for key, row in old_titles.items()
    }
    assert to_multiset(after[edits.REJECTED_REKEYS].select("old_name")) == to_multiset(
        [("x8",), ("B",), ("C",)]
    )


def test_upsert_replaces_bridge_rows_extends_dimensions_and_skips_stale_updates(
    spark, store, before
):
    updates_df = odd(spark, "title_updates")
    merged = upsert_titles(store, updates_df)

    verify_constraints(spark, merged, CATALOG, keys_only=True)
    titles = collect_flattened_catalog(merged)
    after = to_table_multisets(merged)
    assert (titles["x1"].id_titulo, titles["x1"].cast, titles["x1"].country) == (
        2,
        "C, New Face",
        None,
    )
    assert (titles["z2"].id_titulo, titles["z2"].director) == (15, None)
    assert (titles["z1"].id_titulo, titles["z1"].type, titles["z1"].listed_in) == (
        16,
        "Short",
        "a, b",
    )
    assert all(
        before[name] <= after[name]
        for name, table in CATALOG.items()
        if not table.foreign_keys
    )

    replayed_and_stale_df = updates_df.filter(
        "exported_at < TIMESTAMP_NTZ '2025-03-01'"
    )
    assert to_table_multisets(upsert_titles(merged, replayed_and_stale_df)) == after


def test_append_new_people_is_idempotent(spark, store, before):
    updates_df = odd(spark, "title_updates")
    people = to_multiset(
        append_new_people(append_new_people(store, updates_df), updates_df)["personas"]
    )

    max_id = before["personas"].total()
    assert people - before["personas"] == to_multiset(
        [(max_id + 1, "Never Credited"), (max_id + 2, "New Face")]
    )


def test_filtered_read_uses_partition_pruning(spark, sample_dir):
    assert re.search(
        r"PartitionFilters: \[[^]]*type_folder",
        get_physical_plan(catalog_filtered_read(spark, sample_dir)),
    )


def test_name_variants_match_python_unicode_normalization(spark, dirty_dir):
    credit_counts = Counter(
        " ".join(raw_name.split())
        for record in read_rows(dirty_dir, "raw_titles")
        if record["show_id"] is not None
        for raw_name in f"{record['director'] or ''},{record['cast_names'] or ''}".split(
            ","
        )
        if raw_name.strip()
    )
    groups = defaultdict(list)
    for name in sorted(credit_counts, key=lambda name: (-credit_counts[name], name)):
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", name)
            if not 0x300 <= ord(c) <= 0x36F
        )
        groups[unaccented.lower()].append(name)

    assert groups["jose"] == ["JOSE", odd_rows.DECOMPOSED, odd_rows.COMPOSED]
    assert to_multiset(person_name_variants(spark, dirty_dir)) == to_multiset(
        (name, names[0], credit_counts[name], len(names))
        for names in groups.values()
        if len(names) > 1
        for name in names
    )
