"""Data quality audits that find source rows that would violate the constraints of the normalized tables."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from tablewright.functions.text import trim_whitespace
from tablewright.operators.cleaning import nan_to_null
from tablewright.operators.dependencies import find_dependency_violations
from tablewright.operators.frames import inline_table, union_all, union_with_label
from tablewright.operators.grouping import first_per_key
from tablewright.operators.integrity import (
    exceeds_type_limit,
    find_orphan_keys,
    find_duplicate_keys,
    find_rule_violations,
)
from tablewright.operators.joins import lookup_join
from tablewright.operators.profiling import profile_candidate_keys
from tablewright.plans.catalog.load import oversized_members
from tablewright.plans.catalog.normalize import filter_keyed_records, title_attributes
from tablewright.plans.catalog.schema import TITLES
from tablewright.plans.sales.normalize import parse_customer_lines
from tablewright.plans.sales.schema import (
    COUNTRIES,
    CUSTOMERS,
    INVOICES,
    ITEMS,
    PRODUCTS,
)
from tablewright.schema import Tables
from tablewright.sources.store import Snapshot, create_scratch_store
from tablewright.sources.tables import InputTables

VIOLATIONS = "violations"
SUMMARY = "summary"

# Foreign keys between input tables, as (child table, child column, parent table, parent column).
INPUT_FOREIGN_KEYS = (
    ("ward_stays", "patient_id", "raw_encounters", "patient_id"),
    ("raw_encounters", "icu_id", "ward_rooms", "icu_id"),
    ("medication_orders", "stay_id", "ward_stays", "stay_id"),
    ("medication_orders", "brand_name", "formulary", "brand_name"),
    ("title_links", "show_id", "raw_titles", "show_id"),
)

# Functional dependencies assumed by the normalization plans.
SALES_DEPENDENCIES = {
    "stock_code": ("description",),
    "invoice_no": ("customer_id", "invoice_date", "country"),
    "customer_id": ("country",),
}
HOSPITAL_DEPENDENCIES = {
    "patient_id": ("age", "gender", "icu_admit_source"),
    "hospital_id": ("apache_3j_bodysystem",),
}


class Audit(NamedTuple):
    """An audit result: the violations found and all rules checked. The two join on the ``rules`` columns."""

    violations: DataFrame
    rules: DataFrame

    def publish(self, store: Snapshot) -> Snapshot:
        """Commit ``violations`` and a ``summary`` of violation counts per rule, including zero counts."""
        staged = store.stage(replace={VIOLATIONS: self.violations})
        counts = (
            staged[VIOLATIONS]
            .groupBy(*self.rules.columns)
            .agg(count("*").alias("violations"))
        )
        return staged.commit(
            replace={
                SUMMARY: self.rules.join(counts, self.rules.columns, "left").fillna(0)
            }
        )


def _build_rule_audit(violations: DataFrame, rule_names: Iterable[str]) -> Audit:
    return Audit(
        violations,
        inline_table(
            violations.sparkSession,
            [(name,) for name in rule_names],
            "rule_name string",
        ),
    )


def _build_column_audit(
    violations: DataFrame, columns: Iterable[tuple[str, str]]
) -> Audit:
    return Audit(
        violations,
        inline_table(
            violations.sparkSession, columns, "table_name string, column_name string"
        ),
    )


def _run_row_checks(
    checks: Mapping[str, tuple[DataFrame, Mapping[str, Column]]],
) -> Audit:
    """Run row-level checks, given a DataFrame and per-column violation conditions for each table."""
    violation_dfs = {
        table: find_rule_violations(df, rules, ["row_no"], "column_name")
        for table, (df, rules) in checks.items()
    }
    columns = [
        (table, column) for table, (_, rules) in checks.items() for column in rules
    ]
    return _build_column_audit(union_with_label(violation_dfs, "table_name"), columns)


def _candidate_key_inputs(inputs: Tables) -> dict[str, tuple[DataFrame, list[str]]]:
    return {
        "catalog": (filter_keyed_records(inputs["raw_titles"]), ["show_id"]),
        "sales": (
            parse_customer_lines(inputs["raw_invoice_lines"]),
            ["invoice_no", "stock_code"],
        ),
        "hospital": (inputs["raw_encounters"], ["encounter_id"]),
    }


def find_repeated_keys(inputs: Tables) -> Audit:
    """Find duplicate candidate key values in the three sources."""
    rule_names = {
        "catalog": "show_id",
        "sales": "invoice_product",
        "hospital": "encounter_id",
    }
    violation_dfs = {}
    for dataset, (df, key_columns) in _candidate_key_inputs(inputs).items():
        first_key, second_key, *_ = *key_columns, "NULL"
        violation_dfs[rule_names[dataset]] = find_duplicate_keys(
            df, key_columns, "row_no"
        ).selectExpr(
            "first_row_no",
            f"string({first_key}) AS key_1",
            f"string({second_key}) AS key_2",
            "copies",
        )
    return _build_rule_audit(
        union_with_label(violation_dfs, "rule_name"), violation_dfs
    )


def find_missing_values(inputs: Tables) -> Audit:
    """Find source rows that would violate a NOT NULL constraint in the normalized tables."""
    records = filter_keyed_records(inputs["raw_titles"])
    lines = parse_customer_lines(inputs["raw_invoice_lines"])
    known_types = records.selectExpr("show_type", "true AS type_known").distinct()
    trimmed_titles = records.select(
        "row_no", "release_year", trim_whitespace("show_type").alias("show_type")
    )
    titles = lookup_join(trimmed_titles, known_types, "show_type")
    invoices = first_per_key(
        lines.select("invoice_no", "invoice_date", "row_no"), "invoice_no", "row_no"
    )
    country_flags = lines.selectExpr(
        "customer_id", "country IS NULL AS no_country", "row_no"
    )
    return _run_row_checks(
        {
            TITLES.name: (
                titles,
                {
                    "id_tipo": isnull("type_known"),
                    "anio_estreno": isnull("release_year"),
                },
            ),
            ITEMS.name: (
                lines,
                {
                    field.name: isnull(field.name)
                    for field in ITEMS.fields
                    if field.required
                },
            ),
            INVOICES.name: (
                invoices,
                {name: isnull(name) for name in ("invoice_no", "invoice_date")},
            ),
            CUSTOMERS.name: (
                first_per_key(country_flags, "customer_id", "row_no"),
                {"country_id": col("no_country")},
            ),
        }
    )


def find_orphans(inputs: Tables) -> Audit:
    """Find foreign key values with no matching parent row. Only ``raw_titles.show_id`` is trimmed before matching."""
    violation_dfs = []
    for child, column, parent, parent_column in INPUT_FOREIGN_KEYS:
        parent_df = (
            filter_keyed_records(inputs[parent])
            if parent == "raw_titles"
            else inputs[parent]
        )
        violation_dfs.append(
            find_orphan_keys(
                inputs[child], column, parent_df, parent_column
            ).selectExpr(
                f"'{child}' AS table_name",
                f"'{column}' AS column_name",
                f"string({column}) AS missing_key",
                "child_rows",
            )
        )
    return _build_column_audit(
        union_all(violation_dfs),
        [foreign_key[:2] for foreign_key in INPUT_FOREIGN_KEYS],
    )


def find_check_violations(inputs: Tables) -> Audit:
    """Find titles whose release year, duration or duration unit violates its CHECK constraint. Nulls pass."""
    checked_fields = [field for field in TITLES.fields if field.check]
    stack_args = ", ".join(
        f"'{field.name}', IF(NOT ({field.check}), string({field.name}), NULL)"
        for field in checked_fields
    )
    violations = (
        filter_keyed_records(inputs["raw_titles"])
        .withColumns(title_attributes())
        .selectExpr(
            "row_no",
            "show_id",
            f"stack({len(checked_fields)}, {stack_args}) AS (rule_name, bad_value)",
        )
        .filter("bad_value IS NOT NULL")
        .select("row_no", "rule_name", "show_id", "bad_value")
    )
    return _build_rule_audit(violations, [field.name for field in checked_fields])


def find_oversized_values(inputs: Tables) -> Audit:
    """Find source values that exceed the length or numeric range of their target column."""

    def exceeds_title_column_limit(name: str) -> Column:
        return exceeds_type_limit(name, TITLES[name].fits)

    title_rules = {
        "show_id": exceeds_title_column_limit("show_id"),
        "title": exceeds_title_column_limit("titulo"),
        "release_year": exceeds_title_column_limit("anio_estreno"),
        "duration": exceeds_title_column_limit("duracion_valor")
        | exceeds_title_column_limit("duracion_unidad"),
        **oversized_members(),
    }
    line_targets = {
        field.name: field
        for table in (CUSTOMERS, PRODUCTS, ITEMS)
        for field in table.fields
        if field.fits
    }
    line_targets["country"] = COUNTRIES["country_name"]
    line_rules = {
        name: exceeds_type_limit(name, field.fits)
        for name, field in line_targets.items()
    }
    return _run_row_checks(
        {
            "raw_titles": (
                filter_keyed_records(inputs["raw_titles"]).withColumns(
                    title_attributes()
                ),
                title_rules,
            ),
            "raw_invoice_lines": (
                parse_customer_lines(inputs["raw_invoice_lines"]),
                line_rules,
            ),
        }
    )


def find_broken_dependencies(inputs: Tables) -> DataFrame:
    """Find keys whose rows violate an assumed functional dependency."""
    sources = (
        (parse_customer_lines(inputs["raw_invoice_lines"]), SALES_DEPENDENCIES),
        (nan_to_null(inputs["raw_encounters"]), HOSPITAL_DEPENDENCIES),
    )
    violation_dfs = {
        key: find_dependency_violations(df, key, dependents).selectExpr(
            f"string({key}) AS key_value", "variants", "row_count", "minority_rows"
        )
        for df, dependencies in sources
        for key, dependents in dependencies.items()
    }
    return union_with_label(violation_dfs, "determinant")


def _publish_violations(audit: Audit) -> DataFrame:
    return audit.publish(create_scratch_store(audit.rules.sparkSession, "audit"))[
        VIOLATIONS
    ]


def audit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate values of keys that should be unique."""
    return _publish_violations(find_repeated_keys(InputTables(spark, data_dir)))


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source rows that would violate a NOT NULL constraint."""
    return _publish_violations(
        find_missing_values(InputTables(spark, data_dir))
    ).select("table_name", "column_name", "row_no")


def audit_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign key values in the hospital and catalog inputs."""
    return _publish_violations(find_orphans(InputTables(spark, data_dir)))


def audit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report titles with an invalid release year, duration or duration unit."""
    return _publish_violations(find_check_violations(InputTables(spark, data_dir)))


def audit_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source values that exceed the limits of the declared column types."""
    return _publish_violations(find_oversized_values(InputTables(spark, data_dir)))


def audit_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report functional dependency violations that cause normalization to silently discard values."""
    return find_broken_dependencies(InputTables(spark, data_dir))


def distinct_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source's candidate primary key is unique, using an exact distinct count."""
    key_dfs = {
        name: df.select(*key_columns)
        for name, (df, key_columns) in _candidate_key_inputs(
            InputTables(spark, data_dir)
        ).items()
    }
    return profile_candidate_keys(key_dfs, "dataset")
