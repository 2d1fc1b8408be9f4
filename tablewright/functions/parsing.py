"""Parse numbers, dates, timestamps and quantities from strings. Invalid input yields null, never an error.

Every cast is guarded by a regex, because Spark's casts are too lenient (``1d``, ``NaN``, a bare year as a
timestamp) and are slow when they fail. The first branch is a fast path that skips trimming for clean input.
Nothing here depends on the session's time zone, locale or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tablewright.functions.text import (
    WHITE_SPACE_PATTERN,
    collapse_whitespace_sql,
    identifier,
    trim_sql,
)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_INTEGER = r"^[+-]?\d+\z"
_PLAIN_NUMBER = r"^-?\d{1,18}(?:\.\d*)?\z"
# Capture groups: sign, integer digits, fractional digits, exponent sign, exponent digits.
_NUMBER = rf"^{WHITE_SPACE_PATTERN}*+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?)(\d++))?{WHITE_SPACE_PATTERN}*+\z"

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"^{_YEAR}-\d\d?-\d\d?\z"
_TIME_OF_DAY = r"\d\d?:\d\d(?::\d\d)?"
_ISO_TIME = rf"^{_YEAR}-\d\d?-\d\d? {_TIME_OF_DAY}\z"
_FULL_ISO_TIME = rf"^{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MONTH_FIRST_TIME = rf"^\d\d?/\d\d?/{_YEAR} {_TIME_OF_DAY}\z"


def _finite_number_sql(raw: str) -> str:
    value = f"try_cast({trim_sql(raw)} AS DOUBLE)"
    return f"CASE WHEN {raw} RLIKE r'{_NUMBER}' AND abs({value}) < double('inf') THEN {value} END"


def integer(column: str) -> Column:
    """Parse ASCII digits with an optional sign as a ``bigint``. Returns null on overflow."""
    text = trim_sql(identifier(column))
    return expr(
        f"CASE WHEN {text} RLIKE r'{_INTEGER}' THEN try_cast({text} AS BIGINT) END"
    )


def number(column: str) -> Column:
    """Parse a finite decimal number such as ``6``, ``.75``, ``6.`` or ``1e2`` as a ``double``."""
    raw = identifier(column)
    return expr(
        f"IF({raw} RLIKE r'{_PLAIN_NUMBER}', try_cast({raw} AS DOUBLE), {_finite_number_sql(raw)})"
    )


def parse_bigint(column: str) -> Column:
    """Parse a number as a ``bigint``, truncating toward zero (``40017.9`` becomes 40017). Returns null on overflow.

    Truncation is done on the string, so IDs too long for a ``double`` do not lose precision.
    """
    raw = identifier(column)

    def replace_sql(replacement: str) -> str:
        return f"regexp_replace({raw}, r'{_NUMBER}', r'{replacement}')"

    # Truncate or pad the digits to the decimal point position given by the exponent. Two leading zeros handle
    # magnitudes below one, and padding is capped at a length where any nonzero value has already overflowed.
    digits, integer_part, exponent = map(
        replace_sql, (r"$1\0\0$2$3", r"$1\0\0$2", r"$4\0$5")
    )
    point_pos = f"greatest(2, least(length({integer_part}) + double({exponent}), length({raw}) + 22))"
    return expr(f"""
        CASE WHEN {raw} RLIKE r'{_PLAIN_NUMBER}' THEN try_cast(substring_index({raw}, '.', 1) AS BIGINT)
             WHEN {raw} RLIKE r'{_NUMBER}' THEN try_cast(rpad({digits}, int({point_pos}), '0') AS BIGINT)
        END""")


def money(column: str) -> Column:
    """Parse a number directly as ``decimal(10,2)``, rounding half away from zero. Returns null on overflow."""
    raw = identifier(column)
    text = trim_sql(raw)
    magnitude = f"abs({_finite_number_sql(raw)})"
    return expr(f"""
        CASE WHEN {raw} RLIKE r'{_PLAIN_NUMBER}' THEN try_cast({raw} AS DECIMAL(10, 2))
             WHEN {magnitude} < 0.001 THEN CAST(0 AS DECIMAL(10, 2))
             WHEN {magnitude} < 1e8 THEN try_cast({text} AS DECIMAL(10, 2))
        END""")


def boolean(column: str) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    text = identifier(column)
    return expr(
        rf"CASE WHEN {text} RLIKE r'(?i)^(?:true|false)\z' THEN try_cast({text} AS BOOLEAN) END"
    )


def date(column: str) -> Column:
    """Parse a valid date formatted as ``March 7, 2021``, ``Mar 7, 2021`` (case-insensitive) or ``2021-03-07``."""
    text = collapse_whitespace_sql(identifier(column))
    month_pattern = "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES)
    abbreviations = ",".join(name[:3].lower() for name in MONTH_NAMES)
    month = f"find_in_set(lower(left({text}, 3)), '{abbreviations}')"
    day = rf"regexp_extract({text}, r' (\d+),')"
    return expr(rf"""
        try_cast(
            CASE WHEN {text} RLIKE r'{_ISO_DATE}' THEN {text}
                 WHEN {text} RLIKE r'(?i)^(?:{month_pattern}) \d\d?, {_YEAR}\z'
                 THEN concat(right({text}, 4), '-', string({month}), '-', {day})
            END AS DATE)""")


def timestamp(column: str) -> Column:
    """Parse a valid timestamp such as ``2024-03-07 08:05`` or ``3/7/2024 8:05`` (month first), seconds optional."""
    raw = identifier(column)

    def when_clauses_sql(text: str) -> str:
        month_and_day = (
            f"concat('-', replace(substring_index({text}, '/', 2), '/', '-'))"
        )
        year_first = f"overlay(substring_index({text}, '/', -1), {month_and_day}, 5, 0)"
        return f"""
            WHEN {text} RLIKE r'{_ISO_TIME}' THEN {text}
            WHEN {text} RLIKE r'{_MONTH_FIRST_TIME}' THEN {year_first}"""

    return expr(
        f"try_cast(CASE {when_clauses_sql(raw)} {when_clauses_sql(trim_sql(raw))} END AS TIMESTAMP_NTZ)"
    )


def strict_timestamp(column: str) -> Column:
    """Parse a valid timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``."""
    text = identifier(column)
    return expr(
        f"CASE WHEN {text} RLIKE r'{_FULL_ISO_TIME}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    )


def _amount_sql(text: str) -> str:
    return rf"CASE WHEN {text} RLIKE r'^[+-]?\d+ ' THEN try_cast(substring_index({text}, ' ', 1) AS INT) END"


def parse_quantity_amount(column: str) -> Column:
    """Extract the amount from a quantity like ``90 min``: the first of two or more words, if a 32-bit integer."""
    return expr(_amount_sql(collapse_whitespace_sql(identifier(column))))


def parse_quantity_unit(column: str) -> Column:
    """Extract the unit after the amount. Units starting with ``min`` become ``min``; others are capitalized."""
    text = collapse_whitespace_sql(identifier(column))
    unit = f"split_part({text}, ' ', 2)"
    return expr(f"""
        CASE WHEN {_amount_sql(text)} IS NULL THEN NULL
             WHEN startswith(lower({unit}), 'min') THEN 'min'
             ELSE initcap(lower({unit}))
        END""")
