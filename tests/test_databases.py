"""Tests for PostgreSQL script export, appends to tables with constraints, and JDBC connections."""

import re
import shutil
import subprocess
import sys
import zipfile
from pathlib import Path

import duckdb
import pytest

import tablewright
from tablewright.errors import PublishError
from tablewright.operators.frames import inline_table
from tablewright.plans.scripts import database_script_export
from tablewright.schema import Field
from tablewright.sources import jdbc
from tablewright.sources.tables import read_table
from tests.support import adapt_ddl_for_duckdb

_SQL_LITERAL_PATTERN = re.compile(r"(E?)'((?:[^']|'')*)'")


def _to_standard_sql_literal(found):
    escapes = {"n": "\n", "r": "\r", "\\": "\\"}
    return "'{}'".format(
        re.sub(r"\\(.)", lambda escape: escapes[escape[1]], found[2])
        if found[1]
        else found[2]
    )


def run_scripts(script_dir):
    """Run the scripts in DuckDB, omitting unsupported PostgreSQL clauses, and return the connection."""
    connection = duckdb.connect()
    connection.execute(
        adapt_ddl_for_duckdb((script_dir / "schema.sql").read_text(encoding="utf-8"))
    )
    for part_file in re.findall(
        r"^\\ir '(.*)'$", (script_dir / "data.sql").read_text(), re.MULTILINE
    ):
        connection.execute(
            _SQL_LITERAL_PATTERN.sub(
                _to_standard_sql_literal, (script_dir / part_file).read_bytes().decode()
            )
        )
    return connection


def test_script_export_reports_schemas_of_all_three_databases(spark, empty_dir):
    definitions = {
        row.object_name: row[2:]
        for row in database_script_export(spark, empty_dir).collect()
    }

    assert len(definitions) == 27
    assert definitions["v_titulos_planos"] == (None,) * 5
    assert definitions["titulos"] == (
        "id_titulo",
        True,
        "cat_clasificaciones,cat_tipos_contenido",
        "update",
        0,
    )
    assert definitions["titulo_actores"] == (
        "id_titulo,id_persona",
        False,
        "personas,titulos",
        "update,delete",
        0,
    )
    assert definitions["countries"] == ("country_id", False, "", "", 0)
    assert definitions["invoice_items"] == ("item_id", True, "invoices,products", "", 0)
    assert definitions["cat_medicamentos"] == ("id_medicamento", True, "", "", 4)


# Stub JDBC driver that fails every connection attempt and reports the call count in the error message.
_STUB_SOURCE = """
import java.sql.*;
import java.util.Properties;

public class Stub implements Driver {
    private static int calls;
    public boolean acceptsURL(String url) { return url.startsWith("jdbc:stub:"); }
    public Connection connect(String url, Properties info) throws SQLException {
        if (acceptsURL(url)) throw new SQLException("still starting at call " + ++calls);
        return null;
    }
    public DriverPropertyInfo[] getPropertyInfo(String url, Properties info) { return null; }
    public int getMajorVersion() { return 1; }
    public int getMinorVersion() { return 0; }
    public boolean jdbcCompliant() { return false; }
    public java.util.logging.Logger getParentLogger() { return null; }
}
"""
_STUB_SESSION = """
import sys
from tablewright.errors import PublishError
from tablewright.session import build_session
from tablewright.sources import jdbc

spark = build_session("local[1]", {"spark.jars": sys.argv[1]})
for properties in ({}, {"driver": "Stub"}):
    try:
        jdbc.replace_tables(spark, jdbc.Database("jdbc:stub:x", properties, attempts=3, pause_seconds=0), {})
    except PublishError as error:
        print(error)
"""


@pytest.mark.skipif(not shutil.which("javac"), reason="needs a Java compiler")
def test_loads_jdbc_driver_from_spark_jars_and_retries_connection(tmp_path):
    (tmp_path / "Stub.java").write_text(_STUB_SOURCE)
    subprocess.run(["javac", tmp_path / "Stub.java"], check=True, timeout=120)
    with zipfile.ZipFile(tmp_path / "stub.jar", "w") as jar:
        jar.write(tmp_path / "Stub.class", "Stub.class")
        jar.writestr("META-INF/services/java.sql.Driver", "Stub")

    command = [sys.executable, "-c", _STUB_SESSION, tmp_path / "stub.jar"]
    process = subprocess.run(
        command,
        cwd=Path(tablewright.__file__).parents[1],
        capture_output=True,
        timeout=300,
    )

    assert re.findall(rb"still starting at call (\d+)", process.stdout) == [
        b"3",
        b"6",
    ], process.stderr[-2000:]
