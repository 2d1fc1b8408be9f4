"""Tests for loading CSV tables into a store. The invalid input files are synthetic."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from tablewright.errors import InputError, IntegrityError, PublishError
from tablewright.schema import Field, declare, define_serial_table
from tablewright.sources.csv_tables import export_tables
from tablewright.sources.loading import load_csv_tables
from tablewright.sources.spark_catalog import create_catalog_tables, registered
from tablewright.sources.store import open_store
from tests.support import to_multiset, to_table_multisets

ZOO_SCHEMA = declare(
    define_serial_table(
        "keepers", "Who feeds them.", "keeper_id", Field("name", comment="It's a name.")
    ),
    define_serial_table(
        "animals",
        "Animals.",
        "animal_id",
        Field("keeper_id", "bigint", parent="keepers"),
        Field("fed", "boolean", default="FALSE"),
    ),
)


def write_part_files(folder, **tables):
    for name, content in tables.items():
        (folder / name).mkdir(parents=True)
        (folder / name / "part-0.csv").write_bytes(content)
    return str(folder)


@pytest.fixture
def store(spark, tmp_path):
    folder = write_part_files(
        tmp_path / "first",
        keepers=b'\xef\xbb\xbfname\nNA\n""\n',
        animals=b"fed,keeper_id\n,2\n",
    )
    return load_csv_tables(open_store(spark, tmp_path / "store"), folder, ZOO_SCHEMA)


EXPECTED_LOADED_TABLES = to_table_multisets(
    {"keepers": [(1, "NA"), (2, None)], "animals": [(1, 2, None)]}
)


def test_columns_are_matched_by_header_and_explicit_null_overrides_default(store):
    assert to_table_multisets(store) == EXPECTED_LOADED_TABLES


def test_append_continues_id_sequence_fills_defaults_and_skips_missing_file(
    store, tmp_path, caplog
):
    (tmp_path / "animals.csv").write_bytes(b"\xef\xbb\xbfkeeper_id\r\n2\r\n1\r\n")
    appended = load_csv_tables(store, str(tmp_path), ZOO_SCHEMA, append=True)

    assert to_multiset(appended["animals"]) == to_multiset(
        [(1, 2, None), (2, 2, False), (3, 1, False)]
    )
    assert to_multiset(appended["keepers"]) == EXPECTED_LOADED_TABLES["keepers"]
    assert "no CSV for table keepers" in caplog.text


@pytest.mark.parametrize(
    ("animals", "error", "complaint"),
    [
        (b"keeper_id\n7\n", IntegrityError, "keeper_id in keepers"),
        (b"animal_id\n1\n1\n", IntegrityError, "animal_id unique"),
        (b"legs\n4\n", InputError, "no columns named legs"),
        (
            b"keeper_id\nbob\n",
            PySparkException,
            "animals.keeper_id is not a bigint: bob",
        ),
    ],
)
def test_failed_load_leaves_target_unchanged(
    spark, store, tmp_path, animals, error, complaint
):
    with pytest.raises(error, match=complaint):
        load_csv_tables(
            store,
            write_part_files(
                tmp_path / "second", keepers=b"name\nnew\n", animals=animals
            ),
            ZOO_SCHEMA,
        )

    assert to_table_multisets(open_store(spark, store.root)) == EXPECTED_LOADED_TABLES


def test_load_rejects_missing_folder_and_incomplete_export(spark, tmp_path):
    store = open_store(spark, tmp_path / "store")
    folder = str(tmp_path / "csv")
    with pytest.raises(InputError, match="not found"):
        load_csv_tables(store, folder, ZOO_SCHEMA)

    with pytest.raises(PySparkException):
        export_tables(
            spark,
            {
                "keepers": spark.range(1).selectExpr(
                    "string(raise_error('lost')) AS name"
                )
            },
            folder,
        )
    with pytest.raises(InputError, match="not finished"):
        load_csv_tables(store, folder, ZOO_SCHEMA)


def test_catalog_tables_are_recreated_with_comments(spark, store):
    create_catalog_tables(store, ZOO_SCHEMA, "zoo")
    appended = store.commit(
        append={"keepers": spark.sql("SELECT 3L AS keeper_id, 'Cy' AS name")}
    )
    create_catalog_tables(appended, ZOO_SCHEMA, "zoo")

    assert spark.table("zoo.keepers").count() == 3
    assert spark.catalog.getTable("zoo.keepers").description == "Who feeds them."
    assert (
        spark.table("zoo.keepers").schema["name"].metadata["comment"] == "It's a name."
    )
    assert to_table_multisets(store) == EXPECTED_LOADED_TABLES


def test_managed_table_is_never_dropped(spark, store):
    spark.sql("CREATE DATABASE aquarium")
    spark.range(1).write.saveAsTable("aquarium.animals")

    with pytest.raises(PublishError, match="refusing to drop"):
        create_catalog_tables(store, ZOO_SCHEMA, "aquarium")
    assert spark.table("aquarium.animals").count() == 1


@pytest.mark.parametrize("failure", ["halfway", "when publishing"])
def test_failed_registration_rolls_back_tables_and_views(spark, store, failure):
    database = f"zoo_{failure.split()[0]}"
    with registered(
        store, ZOO_SCHEMA, database, {"names": f"SELECT name FROM {database}.keepers"}
    ) as tables:
        before = to_table_multisets(tables)
    new_schema = ZOO_SCHEMA | {
        "animals": replace(ZOO_SCHEMA["animals"], comment="Redefined."),
        "pens": ZOO_SCHEMA["keepers"],
    }
    staged = store.stage(
        replace={name: store[table.name].limit(0) for name, table in new_schema.items()}
    )
    views = {
        "names": "SELECT 1 AS one",
        **({"broken": "SELECT nothing"} if failure == "halfway" else {}),
    }
    concurrent_snapshot = store.publish()

    with pytest.raises((PySparkException, PublishError)), registered(
        staged, new_schema, database, views
    ):
        staged.publish()

    names = [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ]
    assert (
        to_table_multisets({name: spark.table(f"{database}.{name}") for name in names})
        == before
    )
    assert spark.catalog.getTable(f"{database}.animals").description == "Animals."
    assert open_store(spark, store.root).version == concurrent_snapshot.version
