import io
import os
import re
from contextlib import ExitStack, redirect_stdout
from pathlib import Path

import pytest

from tablewright.session import build_session
from tests import odd_rows, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "3",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # Fail the test if any intermediate or final query contains an implicit Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Return the directory of a sample dataset large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory, sample_dir):
    """Return a directory containing the smallest sample dataset plus hand-written edge-case rows."""
    return support.write_inputs(
        tmp_path_factory.mktemp("dirty"), odd_rows.TABLES, on_top_of=sample_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every standard input table is empty."""
    return support.write_inputs(
        tmp_path_factory.mktemp("empty"), {name: [] for name in odd_rows.TABLES}
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    with ExitStack() as stack:

        def apply_settings(settings):
            for name, value in settings.items():
                stack.callback(spark.conf.set, name, spark.conf.get(name))
                spark.conf.set(name, value)

        yield apply_settings


@pytest.fixture
def as_if_large(configure):
    """Force large-table query plans on small inputs by using more partitions and disabling auto broadcast joins."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture
def shuffled_rows(spark, monkeypatch):
    """Return a function that counts the rows shuffled by the test's ``collect()`` calls so far."""
    dataframe_cls = type(spark.range(0))
    explain_output = io.StringIO()
    original_collect = dataframe_cls.collect

    def collect_and_explain(df):
        rows = original_collect(df)
        with redirect_stdout(explain_output):
            df.explain("formatted")
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", collect_and_explain)
    return lambda: sum(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage .*rowCount=([\d.E+]+)", explain_output.getvalue()
            ),
        )
    )
