import random
import struct
import sys
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tablewright.functions import dates, formatting, labels, parsing, text
from tests.odd_rows import ASTRAL, COMPOSED, DECOMPOSED, NAN, NBSP, DST_GAP_TIMESTAMP
from tests.support import create_single_column_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper asserting that an expression on column ``value`` maps each input in ``cases`` to its expected output."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(expression, cases, data_type="string"):
        results = (
            create_single_column_df(spark, cases, data_type)
            .repartition(1)
            .select("position", expression)
            .collect()
        )
        assert dict(zip(cases, (result for _, result in sorted(results)))) == cases

    return assert_cases


def test_whitespace_characters_match_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


def test_trim_whitespace(check):
    cases = {f"{space}a{space}b{space}": f"a{space}b" for space in text.WHITE_SPACE}
    unchanged = ["é", "~", "\x00a\x00", "\N{ZERO WIDTH SPACE}a", "à", ASTRAL, "", None]
    check(
        text.trim_whitespace("value"),
        {**cases, f"a{NBSP}": "a", " \t": "", **dict(zip(unchanged, unchanged))},
    )


def test_collapses_whitespace(check):
    check(
        text.collapsed("value"),
        {f"{space}a{space} b{space}": "a b" for space in text.WHITE_SPACE},
    )


def test_tokens_preserve_order_and_duplicates(check):
    cases = {
        ", A,,B , A": ["A", "B", "A"],
        f"a{NBSP} b ,\t, c": ["a b", "c"],
        " ": [],
        None: [],
    }
    check(text.tokens("value"), cases)


def test_folds_case_and_accents(check):
    check(
        text.folded("value"),
        {
            COMPOSED: "jose",
            DECOMPOSED: "jose",
            "ØİI": "øii",
            "ΟΔΌΣ": "οδος",
            None: None,
        },
    )


def test_parses_numbers(check):
    valid_cases = {
        "6": 6.0,
        " .75": 0.75,
        "6.": 6.0,
        "+1E2": 100.0,
        f"-2.5{NBSP}": -2.5,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "1d",
        "1,200",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        ".",
        "e5",
        "1e",
        "١",
        "",
        None,
    ]
    check(parsing.number("value"), {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_parse_bigint_truncates_without_precision_loss(check):
    valid_cases = {
        "40017.9": 40017,
        "-1.5": -1,
        "-.9": 0,
        "+7\n": 7,
        "1e2": 100,
        "12.99e-1": 1,
        "0e99999999999": 0,
        ".99999999999999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
    }
    invalid_inputs = ["9223372036854775808", "1e99999999999", "1d", "3,50", " ", None]
    check(
        parsing.parse_bigint("value"), {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_money_rounds_with_exact_decimal_precision(check):
    cases = {
        "2.675": "2.68",
        "2.67499999999999999999": "2.67",
        "-0.005": "-0.01",
        " 5e-1": "0.5",
        "1e-999": "0",
    }
    invalid_cases = dict.fromkeys(["99999999.995", "1e30", "x"])
    check(
        parsing.money("value"),
        {**{raw: Decimal(price) for raw, price in cases.items()}, **invalid_cases},
    )


def test_parses_dates(check):
    valid_inputs = [
        " September  5, 2021",
        "SEP 5, 2021",
        "sep 05, 2021",
        "2021-9-5",
        "2021-09-05",
    ]
    invalid_inputs = [
        "February 30, 2021",
        "Sept 5, 2021",
        "05/09/2021",
        "2021",
        "0000-01-01",
        "May 5,2021",
        None,
    ]
    check(
        parsing.date("value"),
        {
            **dict.fromkeys(valid_inputs, date(2021, 9, 5)),
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_parses_timestamps(check):
    valid_inputs = ["2024-03-10 02:30", " 3/10/2024 2:30", "2024-3-10 2:30:00"]
    invalid_inputs = [
        "2024-03-10",
        "13/3/2024 2:30",
        "2024-03-10 24:00",
        "2024-03-10 2:3",
        "2024-03-10 02:30:60",
    ]
    check(
        parsing.timestamp("value"),
        {
            **dict.fromkeys(valid_inputs, DST_GAP_TIMESTAMP),
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_parses_quantity_amount_and_unit(check):
    cases = {
        "90 Minutes": (90, "min"),
        "1\tseason": (1, "Season"),
        "3 SEASONS extra": (3, "Seasons"),
        "-5 HALF-HOURS": (-5, "Half-hours"),
        "2 ÉPISODES": (2, "Épisodes"),
        **dict.fromkeys(
            ["90min", "90", "1.5 hours", "2147483648 min", None], (None, None)
        ),
    }
    check(
        parsing.parse_quantity_amount("value"),
        {raw: amount for raw, (amount, _) in cases.items()},
    )
    check(
        parsing.parse_quantity_unit("value"),
        {raw: unit for raw, (_, unit) in cases.items()},
    )


def test_format_plain_decimal_uses_shortest_form_without_exponent(check):
    rng = random.Random(1)
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(300)]
    prices = [
        float(f"{rng.uniform(0, 10 ** rng.randint(0, 12)):.2f}") for _ in range(300)
    ]
    edge_cases = [
        3.0,
        0.75,
        290000041.7,
        1e-5,
        -1e7,
        2e23,
        0.0,
        5e-324,
        0.1 + 0.2,
        2.82879384806159e17,
    ]
    values = [
        value for value in [*edge_cases, *prices, *random_doubles] if np.isfinite(value)
    ]
    cases = {value: np.format_float_positional(value, trim="0") for value in values}
    check(formatting.format_plain_decimal("value"), {**cases, None: None}, "double")


def test_to_sql_literal(check):
    check(
        formatting.to_sql_literal("value", "string"),
        {"it's \\": "'it''s \\'", "": "''", None: "NULL"},
    )
    check(
        formatting.to_sql_literal("value", "timestamp_ntz"),
        {DST_GAP_TIMESTAMP: "'2024-03-10 02:30:00'"},
        "timestamp_ntz",
    )


def test_template_propagates_null(check):
    check(
        formatting.template("it's {}\\", "value"), {7: "it's 7\\", None: None}, "bigint"
    )


def test_bucket_label_rounds_half_to_even(check):
    cases = {0.2: "a", 0.25: "a", 0.3: "b", 0.75: "c", 7.0: "c", None: "c"}
    check(labels.bucket_label("value", ["a", "b", "c"]), cases, "double")


def test_birth_date(check):
    cases = {
        68.9: date(1958, 1, 1),
        -0.9: date(2026, 1, 1),
        2025.9: date(1, 1, 1),
        -7973.9: date(9999, 1, 1),
    }
    check(
        dates.birth_date("value", 2026),
        {**cases, **dict.fromkeys([2026.0, -7974.0, 1e30, NAN])},
        "double",
    )
