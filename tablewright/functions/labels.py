"""Column expressions that map codes and fractions to labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tablewright.functions.text import identifier, string_literal


def decode_label(column: str, labels: Mapping[str, str], default: str) -> Column:
    """Look up the label for a code, falling back to ``default`` for unknown or null codes."""
    entries = ", ".join(
        string_literal(text) for entry in labels.items() for text in entry
    )
    return coalesce(
        expr(f"try_element_at(map({entries}), {identifier(column)})"), lit(default)
    )


def restrict_domain(column: str, allowed: Sequence[str], default: str) -> Column:
    """Return the value if it exactly matches one of ``allowed``, otherwise ``default``."""
    value = col(identifier(column))
    return when(value.isin(*allowed), value).otherwise(default)


def bucket_label(fraction_column: str, labels: Sequence[str]) -> Column:
    """Map a fraction to the nearest label, with the labels spaced evenly from 0 to 1.

    Ties round to the even index. Nulls and fractions that round to an out-of-range index get the last label.
    """
    *leading, last = map(string_literal, labels)
    cases = " ".join(
        f"WHEN {index} THEN {label}" for index, label in enumerate(leading)
    )
    return expr(
        f"CASE rint({identifier(fraction_column)} * {len(leading)}) {cases} ELSE {last} END"
    )
