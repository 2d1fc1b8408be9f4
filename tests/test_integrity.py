import duckdb
import pytest

from tablewright.errors import IntegrityError
from tablewright.operators.frames import inline_table
from tablewright.operators.integrity import (
    mark_rejected_rows,
    row_rules,
    verify_constraints,
    violation_counts,
)
from tablewright.plans.catalog.normalize import normalized_tables
from tablewright.plans.catalog.schema import CATALOG
from tablewright.plans.hospital.schema import HOSPITAL
from tablewright.plans.quality.normal_forms import constraint_report
from tablewright.plans.sales.normalize import normalize_sales, read_customer_lines
from tablewright.plans.sales.schema import SALES
from tablewright.schema import (
    Field,
    Table,
    declare,
    group_by_dependency_level,
    define_serial_table,
)
from tests.support import to_table_multisets

SHOP_SCHEMA = declare(
    define_serial_table(
        "towns",
        "Towns.",
        "town_id",
        Field("name", fits="varchar(3)", required=True, unique=True),
    ),
    define_serial_table(
        "shops", "Shops.", "shop_id", Field("town_id", "bigint", parent="towns")
    ),
    define_serial_table(
        "shelves",
        "Shelves.",
        "shelf_id",
        Field("shop_id", "bigint", parent="shops", cascade=True),
        Field("width", "int", fits="smallint", check="width > 0"),
    ),
    Table(
        "stock",
        "Stock.",
        ("shelf_id", "item"),
        (Field("shelf_id", "bigint", parent="shelves", cascade=True), Field("item")),
    ),
)

VALID_ROWS = {
    "towns": [(1, "Ayr"), (2, "Ely")],
    "shops": [(1, 1), (2, None)],
    "shelves": [(1, 1, 5), (2, 2, None)],
    "stock": [(1, "a"), (1, "b"), (2, "a")],
}


def create_shop_tables(spark, **extra_rows):
    return {
        name: inline_table(
            spark, rows + extra_rows.get(name, []), SHOP_SCHEMA[name].ddl
        )
        for name, rows in VALID_ROWS.items()
    }


def test_parent_tables_must_be_declared_first():
    with pytest.raises(ValueError, match="before its parent"):
        declare(SHOP_SCHEMA["shops"], SHOP_SCHEMA["towns"])
    assert [len(level) for level in group_by_dependency_level(HOSPITAL)] == [
        4,
        2,
        3,
        1,
        1,
    ]


def test_valid_tables_report_zero_violations(spark):
    counts = violation_counts(spark, create_shop_tables(spark), SHOP_SCHEMA).collect()

    assert len(counts) == 17
    assert {row.violations for row in counts} == {0}


def test_counts_violations_for_every_constraint_type(spark):
    tables = create_shop_tables(
        spark,
        towns=[(1, "Ayr"), (1, None), (None, None), (3, "York")],
        shops=[(3, 9), (4, 9)],
        shelves=[(3, 1, 0), (4, 1, 32768)],
        stock=[(1, "a"), (2, None), (2, None)],
    )
    key_violations = {
        ("towns", "town_id unique"): 2,
        ("shops", "town_id in towns"): 2,
        ("stock", "shelf_id, item unique"): 1,
    }
    with pytest.raises(IntegrityError) as keys_only_error:
        verify_constraints(spark, tables, SHOP_SCHEMA, keys_only=True)
    with pytest.raises(IntegrityError) as all_constraints_error:
        verify_constraints(spark, tables, SHOP_SCHEMA)

    assert keys_only_error.value.violations == key_violations
    assert all_constraints_error.value.violations == {
        **key_violations,
        ("towns", "town_id not null"): 1,
        ("towns", "name unique"): 1,
        ("towns", "name not null"): 2,
        ("towns", "name fits varchar(3)"): 1,
        ("shelves", "width check"): 1,
        ("shelves", "width fits smallint"): 1,
        ("stock", "item not null"): 2,
    }


def test_constraint_report_matches_per_constraint_queries(spark, dirty_dir):
    tables = {
        **normalized_tables(spark, dirty_dir),
        **normalize_sales(read_customer_lines(spark, dirty_dir)),
    }
    expected = {}
    with duckdb.connect() as connection:
        for name, table in {**CATALOG, **SALES}.items():
            connection.register(name, tables[name].toArrow())
            violation_conditions = {
                rule: condition.replace("`", "")
                for rule, condition in row_rules(table).items()
            }
            for key in [
                table.key,
                *([field.name] for field in table.fields if field.unique),
            ]:
                is_duplicate = f"row_number() OVER (PARTITION BY {', '.join(key)}) > 1"
                violation_conditions[f"{', '.join(key)} unique"] = (
                    f"{' || '.join(key)} IS NOT NULL QUALIFY {is_duplicate}"
                )
            for field in table.foreign_keys:
                parent_keys_sql = f"SELECT {field.name} FROM {field.parent} WHERE {field.name} IS NOT NULL"
                violation_conditions[f"{field.name} in {field.parent}"] = (
                    f"{field.name} NOT IN ({parent_keys_sql})"
                )
            for rule, condition in violation_conditions.items():
                expected[name, rule] = len(
                    connection.execute(f"FROM {name} WHERE {condition}").fetchall()
                )

    assert expected["titulos", "show_id unique"] > 0
    assert {
        row[:2]: row.violations for row in constraint_report(spark, dirty_dir).collect()
    } == expected


def test_rejection_cascades_to_all_descendants(spark):
    tables = create_shop_tables(
        spark,
        towns=[(3, "York")],
        shops=[(3, 3)],
        shelves=[(3, 3, 1), (4, 3, 0)],
        stock=[(3, "c")],
    )
    marked_tables = mark_rejected_rows(spark, tables, SHOP_SCHEMA)

    assert to_table_multisets(
        {name: df.filter("reason IS NOT NULL") for name, df in marked_tables.items()}
    ) == to_table_multisets(
        {
            "towns": [(3, "York", "own")],
            "shops": [(3, 3, "parent")],
            "shelves": [(3, 3, 1, "parent"), (4, 3, 0, "own")],
            "stock": [(3, "c", "parent")],
        }
    )
