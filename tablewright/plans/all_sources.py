"""Resumable entry point for running any or all of the three normalization jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.errors import InputError
from tablewright.operators.counting import reduction_pct
from tablewright.operators.frames import inline_table
from tablewright.plans.catalog.normalize import export_catalog
from tablewright.plans.catalog.schema import CATALOG, CATALOG_FORMAT, LOADED_CATALOG
from tablewright.plans.hospital.normalize import DEFAULT_RUN_TIME, export_hospital
from tablewright.plans.hospital.schema import HOSPITAL, HOSPITAL_FORMAT
from tablewright.plans.sales.publish import export_sales
from tablewright.plans.sales.schema import SALES, SALES_FORMAT
from tablewright.schema import Schema
from tablewright.sources.csv_tables import export_tables
from tablewright.sources.filesystem import Location
from tablewright.sources.flat import FlatFormat, Source
from tablewright.sources.tables import read_table
from tablewright.workspace import run_concurrently, new_scratch_path

COMPLETION_MARKER = "_complete.json"
REDUNDANCY_REPORT = "redundancy_report"


@dataclass(frozen=True)
class Dataset:
    """Configuration of a flat source: standard input table, format, export and load schemas, and export function."""

    input_table: str
    layout: FlatFormat
    schema: Schema
    loaded_schema: Schema
    export: Callable[..., DataFrame]


DATASETS = {
    "catalog": Dataset(
        "raw_titles", CATALOG_FORMAT, CATALOG, LOADED_CATALOG, export_catalog
    ),
    "sales": Dataset("raw_invoice_lines", SALES_FORMAT, SALES, SALES, export_sales),
    "hospital": Dataset(
        "raw_encounters", HOSPITAL_FORMAT, HOSPITAL, HOSPITAL, export_hospital
    ),
}


def _normalize_if_incomplete(
    spark: SparkSession, name: str, source: Source, folder: str, run_time: datetime
) -> dict[str, int]:
    """Normalize a dataset unless its completion marker exists, and return the cell counts stored in the marker."""
    marker = Location(spark, f"{folder}/{COMPLETION_MARKER}")
    if not marker.exists():
        dataset = DATASETS[name]
        raw_df = dataset.layout.read(spark, source)
        options = {"run_time": run_time} if dataset.schema is HOSPITAL else {}
        row_counts = dict(
            dataset.export(spark, raw_df, folder, **options)
            .select("table_name", "row_count")
            .collect()
        )
        marker.create_json(
            {
                "source_cells": raw_df.count() * len(dataset.layout.types),
                "normalized_cells": sum(
                    row_counts[table.name] * len(table.fields)
                    for table in dataset.schema.values()
                ),
            }
        )
    return marker.read_json()


def normalize_sources(
    spark: SparkSession,
    sources: Mapping[str, Source],
    output: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Normalize each named source into ``<output>/<name>``, then write and return the redundancy report.

    A dataset is marked complete only after all its tables are written. Rerunning with the same ``output``
    skips completed datasets and reprocesses incomplete ones, so new data requires a new output directory.
    """
    if unknown := sources.keys() - DATASETS.keys():
        raise InputError(
            f"unknown datasets {', '.join(sorted(unknown))}; choose from {', '.join(DATASETS)}"
        )
    jobs = {
        name: partial(
            _normalize_if_incomplete,
            spark,
            name,
            source,
            f"{output}/{name}",
            run_time or datetime.now(),
        )
        for name, source in sources.items()
    }
    sizes = [
        (
            name,
            len(DATASETS[name].schema),
            cell_counts["source_cells"],
            cell_counts["normalized_cells"],
        )
        for name, cell_counts in run_concurrently(spark, jobs).items()
    ]
    report = inline_table(
        spark,
        sizes,
        "dataset string, table_count int, source_cells bigint, normalized_cells bigint",
    )
    report = report.select(
        "*", reduction_pct(col("source_cells"), col("normalized_cells"))
    )
    export_tables(spark, {REDUNDANCY_REPORT: report}, f"{output}/report")
    return report


def normalize_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the catalog, sales and hospital datasets, and compare cell counts before and after."""
    sources = {
        name: read_table(spark, data_dir, dataset.input_table)
        for name, dataset in DATASETS.items()
    }
    return normalize_sources(
        spark, sources, new_scratch_path(spark, "all-sources"), DEFAULT_RUN_TIME
    )
