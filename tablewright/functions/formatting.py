"""Column expressions that format values as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit, replace, when

from tablewright.functions.text import identifier, string_literal

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def template(pattern: str, column: str) -> Column:
    """Substitute the value for ``{}`` in ``pattern``. Returns null if the value is null."""
    prefix, suffix = map(string_literal, pattern.split("{}"))
    return expr(f"concat({prefix}, string({identifier(column)}), {suffix})")


def format_quantity(amount_column: str, unit_column: str) -> Column:
    """Format an amount and its unit, e.g. ``90 min``. Returns null if either is null."""
    return expr(
        f"concat(string({identifier(amount_column)}), ' ', {identifier(unit_column)})"
    )


def time_text(column: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``.

    Avoids ``date_format``, which applies the session time zone and shifts timestamps in a daylight saving gap.
    """
    return expr(f"substring_index(string({identifier(column)}), '.', 1)")


def format_plain_decimal(column: str) -> Column:
    """Format a double as the shortest decimal that round-trips, without an exponent: ``3.0``, ``0.00001``."""
    value = identifier(column)
    # Java uses scientific notation outside 0.001 to 10,000,000, and sometimes prints more digits than needed.
    candidates = f"transform(sequence(0, 16), _n -> format_string(concat('%.', _n, 'e'), abs({value})))"
    shortest = (
        f"slice(filter({candidates}, _text -> double(_text) = abs({value})), 1, 1)"
    )
    digits = "replace(substring_index(_text, 'e', 1), '.')"
    point_pos = "(int(substring_index(_text, 'e', -1)) + 1)"
    plain_notation = f"""
        CASE WHEN {point_pos} <= 0 THEN concat('0.', repeat('0', -{point_pos}), {digits})
             WHEN {point_pos} >= length({digits}) THEN concat(rpad({digits}, {point_pos}, '0'), '.0')
             ELSE concat(left({digits}, {point_pos}), '.', substring({digits}, {point_pos} + 1))
        END"""
    return expr(f"""
        IF(length(string({value})) > 16 OR contains(string({value}), 'E'),
           concat(IF({value} < 0, '-', ''), get(transform({shortest}, _text -> {plain_notation}), 0)),
           string({value}))""")


def to_sql_literal(column: str, data_type: str) -> Column:
    """Format a value as a standard SQL literal: single-quoted regardless of type, or an unquoted ``NULL``."""
    if data_type == "double":
        text = format_plain_decimal(column)
    elif data_type.startswith("timestamp"):
        text = time_text(column)
    else:
        text = expr(f"string({identifier(column)})")
    quote = lit("'")
    return coalesce(concat(quote, replace(text, quote, lit("''")), quote), lit("NULL"))


def to_single_line_sql_literal(column: str, data_type: str) -> Column:
    """Like ``to_sql_literal``, but use a PostgreSQL escape string (``E'a\\nb'``) for line breaks and backslashes."""
    literal = escaped = to_sql_literal(column, data_type)
    if data_type != "string":
        return literal
    for character, escape in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        escaped = replace(escaped, lit(character), lit(escape))
    return when(
        col(identifier(column)).rlike(r"[\\\n\r]"), concat(lit("E"), escaped)
    ).otherwise(literal)
