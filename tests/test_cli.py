"""End-to-end CLI tests, from CSV input to output tables."""

import duckdb
import pytest

from tablewright.cli import main
from tablewright.plans.all_sources import COMPLETION_MARKER, REDUNDANCY_REPORT
from tablewright.plans.catalog.schema import CATALOG_FORMAT
from tablewright.plans.hospital.schema import CORE_COLUMNS
from tablewright.sources import jdbc
from tablewright.sources.store import open_store
from tests.odd_rows import DST_GAP_TIMESTAMP
from tests.support import to_multiset, adapt_ddl_for_duckdb, parse_csv, write_csv_file


def run(*args):
    return main(list(map(str, args)))


def read_latest_export(table_path):
    """Return the sorted records from the latest export of a table, given as ``<output_dir>/<table_name>``."""
    part_files = (max(table_path.parent.glob("export-*")) / table_path.name).glob(
        "part-*"
    )
    return sorted(
        record
        for part_file in part_files
        for record in parse_csv(part_file.read_bytes())[1:]
    )


@pytest.fixture
def sales_file(spark, tmp_path):
    invoice_lines = [
        ["1", "K", "£ KITE ", "6.0", "3/10/2024 2:30", "2.5", "7.0", "Peru"],
        ["1", "K", "N/A", "1", "3/10/2024 2:31", "x", "7", "Peru"],
        ["2", "L", "LAMP", "1", "3/10/2024 2:31", "1", "", "Chad"],
    ]
    return write_csv_file(tmp_path / "sales.csv", "ABCDEFGH", invoice_lines, "latin-1")


def test_normalize_catalog_with_limit_then_load(spark, tmp_path):
    record = [
        "Movie",
        'Say "hi",\nthen go',
        "A",
        "B, A",
        "NA",
        "Mar 7, 2021",
        "2020.0",
        "G",
        "90 min",
        "Drama",
        "",
    ]
    records = [["s1", *record], ["", *record], ["s3", *record]]
    catalog_file = write_csv_file(
        tmp_path / "catalog.csv", CATALOG_FORMAT.all_headers.values(), records
    )

    assert (
        run("normalize", "catalog", catalog_file, tmp_path / "out", "--limit", 2) == 0
    )
    assert read_latest_export(tmp_path / "out" / "titulos") == [
        [
            "1",
            "s1",
            "1",
            "1",
            'Say "hi",\nthen go',
            "2021-03-07",
            "2020",
            "90",
            "min",
            "",
        ]
    ]
    assert run("load", "catalog", tmp_path / "out", tmp_path / "store") == 0
    assert to_multiset(
        open_store(spark, tmp_path / "store")["titulo_actores"]
    ) == to_multiset([(1, 2, 1), (1, 1, 2)])


def test_failed_run_resumes_and_skips_completed_datasets(sales_file, tmp_path, capsys):
    output_dir = tmp_path / "out"
    hospital_file = tmp_path / "hospital.csv"
    command = [
        "normalize-all",
        output_dir,
        "--sales",
        sales_file,
        "--hospital",
        hospital_file,
        "--run-time",
        "2030-01-31",
    ]

    assert run(*command) == 1
    assert "hospital input not found" in capsys.readouterr().err
    assert [
        marker.parent.name for marker in output_dir.glob(f"*/{COMPLETION_MARKER}")
    ] == ["sales"]
    sales_output_paths = sorted((output_dir / "sales").rglob("*"))

    write_csv_file(
        hospital_file,
        [*CORE_COLUMNS, "extra"],
        [[1, 2, 3, "", "F", "", "", "", 0.5, "ignored"]],
    )
    assert run(*command) == 0
    assert sorted((output_dir / "sales").rglob("*")) == sales_output_paths
    assert read_latest_export(output_dir / "sales" / "products") == [["K", "£ KITE"]]
    assert read_latest_export(output_dir / "sales" / "invoices") == [
        ["1", "7", "2024-03-10 02:30:00"]
    ]
    assert read_latest_export(output_dir / "hospital" / "recetas_medicas") == [
        ["1", "1", "2030-01-01"]
    ]
    report = read_latest_export(output_dir / "report" / REDUNDANCY_REPORT)
    assert [row[:4] for row in report] == [
        ["hospital", "11", "9", "68"],
        ["sales", "5", "24", "19"],
    ]


def test_rerun_leaves_no_stale_or_duplicate_rows(spark, sales_file, tmp_path):
    assert run("normalize", "sales", sales_file, tmp_path / "out") == 0
    assert run("normalize", "sales", sales_file, tmp_path / "out", "--limit", 1) == 0

    assert read_latest_export(tmp_path / "out" / "invoice_items") == [
        ["1", "1", "K", "6", "2.5"]
    ]
    assert {
        df.count() for df in open_store(spark, tmp_path / "out" / "store").values()
    } == {1}


def test_publish_sales_quarantines_unparseable_price(spark, sales_file, tmp_path):
    assert run("publish-sales", sales_file, tmp_path / "store") == 0

    assert to_multiset(
        open_store(spark, tmp_path / "store")["quarantine"].drop("row")
    ) == to_multiset([("invoice_items", "2", "own")])


def test_exports_sales_and_arbitrary_store_to_database(spark, sales_file, tmp_path):
    database = jdbc.create_embedded_database(spark)
    open_store(spark, tmp_path / "store").commit(replace={"numbers": spark.range(2)})

    assert run("sales-to-database", sales_file, database.url) == 0
    assert run("store-to-database", tmp_path / "store", database.url) == 0
    assert to_multiset(
        jdbc.read_query(spark, database, "SELECT * FROM products")
    ) == to_multiset([("K", "£ KITE")])
    assert to_multiset(
        jdbc.read_query(spark, database, "SELECT * FROM invoices")
    ) == to_multiset([("1", 7, DST_GAP_TIMESTAMP)])
    assert to_multiset(
        jdbc.read_query(spark, database, "SELECT * FROM numbers")
    ) == to_multiset([(0,), (1,)])


def test_exported_sql_script_runs_against_printed_ddl(sales_file, tmp_path, capsys):
    assert run("schema", "sales") == 0
    ddl = capsys.readouterr().out
    assert run("sales-to-script", sales_file, tmp_path / "sql", "--limit", 1) == 0

    with duckdb.connect() as connection:
        connection.execute(adapt_ddl_for_duckdb(ddl))
        for script_path in sorted(tmp_path.glob("sql/*/*/part-*")):
            connection.execute(script_path.read_text(encoding="utf-8"))
        assert to_multiset(
            connection.execute("FROM invoices").fetchall()
        ) == to_multiset([("1", 7, DST_GAP_TIMESTAMP)])


def test_ingest_infers_column_types(spark, sales_file, tmp_path):
    assert run("ingest", sales_file, tmp_path / "store", "--encoding", "latin-1") == 0

    dtypes = dict(open_store(spark, tmp_path / "store")["records"].dtypes)
    assert (dtypes["A"], dtypes["D"], dtypes["F"]) == ("bigint", "double", "string")


def test_profile_prints_one_row_per_string_column(spark, sample_dir, capsys):
    assert run("profile", f"{sample_dir}/formulary.parquet") == 0

    assert "presentation" in capsys.readouterr().out


def test_split_decomposes_table_by_declared_functional_dependencies(
    spark, sample_dir, tmp_path
):
    assert (
        run(
            "split",
            f"{sample_dir}/raw_encounters.parquet",
            tmp_path,
            "hospital_id,icu_id:gender,age",
        )
        == 0
    )

    assert open_store(spark, tmp_path)["facts_hospital_id_icu_id"].columns == [
        "hospital_id",
        "icu_id",
        "age",
        "gender",
    ]
