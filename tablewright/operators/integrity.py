"""Find rows that violate unique, foreign key, not-null, check and type size constraints."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from tablewright.errors import IntegrityError
from tablewright.functions.text import identifier
from tablewright.operators.cleaning import drop_null_keys
from tablewright.operators.frames import as_list, inline_table, union_all
from tablewright.operators.joins import lookup_join
from tablewright.schema import Schema, Table, Tables, group_by_dependency_level
from tablewright.workspace import materialize_all

_INTEGER_BITS = {"smallint": 16, "int": 32}
# Placeholders are non-null because null grouping keys prevent Spark from using its fast hash map.
_KEY_PART_PLACEHOLDERS = {"bigint": "0", "string": "''"}


def exceeds_type_limit_sql(value_sql: str, sql_type: str) -> str:
    """Build a SQL predicate that is true if ``value_sql`` is too long or large for ``sql_type``, and null for null."""
    base_type, *type_params = re.findall(r"\w+", sql_type.lower())
    if base_type == "varchar":
        return f"length({value_sql}) > {type_params[0]}"
    if base_type in _INTEGER_BITS:
        limit = 1 << (_INTEGER_BITS[base_type] - 1)
        return f"{value_sql} NOT BETWEEN {-limit} AND {limit - 1}"
    if base_type == "decimal":
        precision, scale = map(int, type_params)
        overflow_threshold = 10 ** (precision - scale) - Decimal("0.5").scaleb(-scale)
        return f"abs({value_sql}) >= {overflow_threshold}"
    raise ValueError(f"no bound is known for type {sql_type}")


def exceeds_type_limit(column: str, sql_type: str) -> Column:
    """Return a condition that is true if the value is too long or large for ``sql_type``, and null for null."""
    return expr(exceeds_type_limit_sql(identifier(column), sql_type))


def row_rules(table: Table, columns: Iterable[str] | None = None) -> dict[str, str]:
    """Return the row-level constraints on ``columns`` (default: all) as SQL predicates that are true on violation."""
    rules = {}
    for field in table.fields if columns is None else (table[name] for name in columns):
        column_sql = identifier(field.name)
        if field.required or field.name in table.key:
            rules[f"{field.name} not null"] = f"{column_sql} IS NULL"
        if field.fits:
            rules[f"{field.name} fits {field.fits}"] = exceeds_type_limit_sql(
                column_sql, field.fits
            )
        if field.check:
            rules[f"{field.name} check"] = f"NOT ({field.check})"
    return rules


def violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array column with the names of the rules whose violation condition is true."""
    rule_names = array(
        *(when(is_violated, name).otherwise("") for name, is_violated in rules.items())
    )
    return array_remove(rule_names, "")


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], keep_cols: Sequence[str], rule_col: str
) -> DataFrame:
    """Return one row per input row and violated rule, with ``keep_cols`` and the rule name in ``rule_col``."""
    return df.select(*keep_cols, explode(violated_rules(rules)).alias(rule_col))


def find_duplicate_keys(
    df: DataFrame, key: str | Sequence[str], position_col: str
) -> DataFrame:
    """Return duplicate keys with their ``copies`` and ``first_<position_col>``. Keys containing a null are ignored."""
    grouped = drop_null_keys(df, key).groupBy(*as_list(key))
    return grouped.agg(
        F.min(position_col).alias(f"first_{position_col}"), count("*").alias("copies")
    ).filter("copies > 1")


def find_orphan_keys(
    child_df: DataFrame, child_col: str, parent_df: DataFrame, parent_col: str
) -> DataFrame:
    """Return the non-null child keys that have no matching parent, with their ``child_rows`` count.

    Both sides are reduced to one row per key before the join, so skewed keys add no cost.
    """
    key_counts_df = (
        drop_null_keys(child_df, child_col)
        .groupBy(child_col)
        .agg(count("*").alias("child_rows"))
    )
    return key_counts_df.join(
        parent_df.select(col(parent_col).alias(child_col)).distinct(),
        child_col,
        "left_anti",
    )


class _ConstraintCheck(NamedTuple):
    """A constraint modelled as rows that either define or reference the values of a key.

    A unique key's rows define its values (``holds`` is true) and a foreign key's rows reference them. A row
    that violates a row-level rule is modelled as a reference to a key with no defined values.
    """

    table: str
    rule: str
    key: tuple[str, ...]
    holds: bool
    columns: Sequence[str]
    applies: str


def _build_checks(
    table: Table, schema: Schema, keys_only: bool
) -> Iterator[_ConstraintCheck]:
    def not_null_sql(columns: Sequence[str]) -> str:
        return " AND ".join(f"{identifier(name)} IS NOT NULL" for name in columns)

    table_name = table.name
    natural_keys = (
        [] if keys_only else [(field.name,) for field in table.fields if field.unique]
    )
    for key in [table.key, *natural_keys]:
        yield _ConstraintCheck(
            table_name,
            f"{', '.join(key)} unique",
            (table_name, *key),
            True,
            key,
            not_null_sql(key),
        )
    references = [(field.parent, (field.name,)) for field in table.foreign_keys]
    for parent, fk_cols in references + [
        (parent, schema[parent].key) for parent in table.joint_parents
    ]:
        yield _ConstraintCheck(
            table_name,
            f"{', '.join(fk_cols)} in {parent}",
            (parent, *schema[parent].key),
            False,
            fk_cols,
            not_null_sql(fk_cols),
        )
    if not keys_only:
        for rule, violation_sql in row_rules(table).items():
            yield _ConstraintCheck(
                table_name, rule, (table_name, rule), False, [], violation_sql
            )


def _key_parts(check: _ConstraintCheck, schema: Schema) -> dict[tuple[str, int], str]:
    """Map shared ``(type, index)`` grouping columns to a check's columns: bigint for integers, string for the rest."""
    key_table, *key_cols = check.key
    parts: dict[tuple[str, int], str] = {}
    for column, key_col in zip(check.columns, key_cols):
        shared_type = (
            "bigint"
            if schema[key_table][key_col].type in ("bigint", "int")
            else "string"
        )
        parts[shared_type, sum(dtype == shared_type for dtype, _ in parts)] = (
            identifier(column)
        )
    return parts


def _count_violations(
    spark: SparkSession,
    tables: Tables,
    schema: Schema,
    checks: Sequence[_ConstraintCheck],
) -> DataFrame:
    # Each key has numbered slots: 0 for its uniqueness check, then one for each check that references it.
    slots_by_key: dict[tuple[str, ...], list[_ConstraintCheck | None]] = {}
    for check in checks:
        slots_by_key.setdefault(check.key, [] if check.holds else [None]).append(check)
    indexed_checks = [
        (key_no, slot, check)
        for key_no, key_checks in enumerate(slots_by_key.values())
        for slot, check in enumerate(key_checks)
        if check
    ]
    shared_cols = sorted(
        {shared_col for check in checks for shared_col in _key_parts(check, schema)}
    )

    def key_values_sql(check: _ConstraintCheck) -> str:
        parts = _key_parts(check, schema)
        return ", ".join(
            f"{dtype}({parts.get((dtype, n), _KEY_PART_PLACEHOLDERS[dtype])}) AS {dtype}_{n}"
            for dtype, n in shared_cols
        )

    def explode_checks(table_name: str) -> DataFrame:
        structs_sql = ", ".join(
            f"struct({key_no} AS key_no, {slot} AS slot, {check.applies} AS applies, {key_values_sql(check)})"
            for key_no, slot, check in indexed_checks
            if check.table == table_name
        )
        return (
            tables[table_name]
            .selectExpr(f"inline(array({structs_sql}))")
            .filter("applies")
        )

    max_slots = max(map(len, slots_by_key.values()))
    key_counts_df = (
        union_all(map(explode_checks, dict.fromkeys(check.table for check in checks)))
        .groupBy("key_no", *(f"{dtype}_{n}" for dtype, n in shared_cols))
        .agg(
            *(
                expr(f"count_if(slot = {slot}) AS rows_{slot}")
                for slot in range(max_slots)
            )
        )
    )
    violation_exprs = [
        "sum(greatest(rows_0 - 1, 0))",
        *(f"sum(IF(rows_0 = 0, rows_{n}, 0))" for n in range(1, max_slots)),
    ]
    violations_df = (
        key_counts_df.groupBy("key_no")
        .agg(expr(f"array({', '.join(violation_exprs)}) AS totals"))
        .selectExpr("key_no", "posexplode(totals) AS (slot, violations)")
    )
    rules_df = inline_table(
        spark,
        [
            (key_no, slot, check.table, check.rule)
            for key_no, slot, check in indexed_checks
        ],
        "key_no int, slot int, table_name string, rule_name string",
    )
    return rules_df.join(violations_df, ["key_no", "slot"], "left").selectExpr(
        "table_name", "rule_name", "coalesce(violations, 0) AS violations"
    )


def violation_counts(
    spark: SparkSession, tables: Tables, schema: Schema, keys_only: bool = False
) -> DataFrame:
    """Return ``(table_name, rule_name, violations)`` for every constraint, or for primary and foreign keys only.

    All constraints share one scan of each table and one pre-aggregated shuffle, which groups the rows that
    define a key value with the rows that reference it. A key that occurs n times counts as n - 1 violations.
    """
    checks = [
        check
        for table in schema.values()
        for check in _build_checks(table, schema, keys_only)
    ]
    return _count_violations(spark, tables, schema, checks)


def _raise_on_violations(counts_df: DataFrame) -> None:
    if failed_checks := counts_df.filter("violations > 0").collect():
        raise IntegrityError(
            {(table, rule): violations for table, rule, violations in failed_checks}
        )


def verify_constraints(
    spark: SparkSession, tables: Tables, schema: Schema, keys_only: bool = False
) -> None:
    """Raise ``IntegrityError`` on any constraint violation. ``keys_only`` checks only primary and foreign keys."""
    _raise_on_violations(violation_counts(spark, tables, schema, keys_only))


def verify_references(
    spark: SparkSession, tables: Tables, schema: Schema, parents: Iterable[Table]
) -> None:
    """Like ``verify_constraints``, but check only the primary keys of ``parents`` and the foreign keys to them."""
    parent_keys = {(parent.name, *parent.key) for parent in parents}
    checks = [
        check
        for table in schema.values()
        for check in _build_checks(table, schema, True)
        if check.key in parent_keys
    ]
    _raise_on_violations(_count_violations(spark, tables, schema, checks))


def _with_rejection_reason(
    table: Table, df: DataFrame, schema: Schema, validated_tables: Tables
) -> DataFrame:
    flag_cols = []
    for field in table.foreign_keys:
        flag_col = f"_lost_{len(flag_cols)}"
        rejected_parents_df = validated_tables[field.parent].filter(
            "reason IS NOT NULL"
        )
        rejected_keys_df = rejected_parents_df.select(
            col(schema[field.parent].id).alias(field.name), lit(True).alias(flag_col)
        )
        df = lookup_join(df, rejected_keys_df, field.name)
        flag_cols.append(flag_col)
    rule_violated_sql = " OR ".join(
        f"({violation_sql})" for violation_sql in row_rules(table).values()
    )
    parent_rejected_sql = " OR ".join(flag_cols) or "false"
    reason = expr(
        f"CASE WHEN {rule_violated_sql} THEN 'own' WHEN {parent_rejected_sql} THEN 'parent' END AS reason"
    )
    return df.select(*table.columns, reason)


def mark_rejected_rows(
    spark: SparkSession, tables: Tables, schema: Schema
) -> dict[str, DataFrame]:
    """Add a rejection ``reason`` column to each table, null for rows that can be loaded. Keys must be unique.

    The reason is ``own`` if the row violates a row-level rule, otherwise ``parent`` if it references a rejected row.
    """
    validated_tables: dict[str, DataFrame] = {}
    for level in group_by_dependency_level(schema):
        marked_tables = {
            table.name: _with_rejection_reason(
                table, tables[table.name], schema, validated_tables
            )
            for table in level
        }
        validated_tables.update(materialize_all(spark, marked_tables))
    return {name: validated_tables[name] for name in schema}
