"""Column expressions for trimming, normalizing and splitting strings.

Whitespace means every Unicode White_Space character and the separators U+001C to U+001F. Spark's built-in
``trim`` only removes the ASCII space.

Expressions are built as SQL strings, which takes one JVM call instead of one per operation.
The ``*_sql`` helpers take and return SQL fragments for use inside larger expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
WHITE_SPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_WHITE_SPACE_ESCAPED = "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE)
_COMBINING_ACCENTS = r"[\x{0300}-\x{036f}]"


def identifier(name: str) -> str:
    """Quote a column or table name for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_sql(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace from ``text``."""
    return f"btrim({text}, '{_WHITE_SPACE_ESCAPED}')"


def collapse_whitespace_sql(text: str) -> str:
    """Return SQL that trims ``text`` and collapses each run of whitespace to a single space."""
    return f"trim(regexp_replace({text}, r'{WHITE_SPACE_PATTERN}+', ' '))"


def tokens_sql(*list_exprs: str) -> str:
    """Return SQL that splits one or more comma-separated lists into an array of tokens."""
    joined = f"concat_ws(',', {', '.join(list_exprs)})"
    return f"array_remove(split(replace(replace({collapse_whitespace_sql(joined)}, ', ', ','), ' ,', ','), ','), '')"


def trim_whitespace(column: str) -> Column:
    """Strip leading and trailing whitespace. Blank strings become empty, not null."""
    text = identifier(column)
    # Fast path: most values start and end with visible ASCII, which is several times cheaper to check than to trim.
    is_trimmed = (
        f"{text} >= '!' AND {text} < '~' "
        f"AND substring(CAST({text} AS BINARY), -1) BETWEEN X'21' AND X'7E'"
    )
    return expr(f"IF({is_trimmed}, {text}, {trim_sql(text)})")


def collapsed(column: str) -> Column:
    """Trim the string and collapse each run of whitespace to a single space, preserving case and accents."""
    return expr(collapse_whitespace_sql(identifier(column)))


def tokens(*columns: str) -> Column:
    """Split comma-separated lists into non-empty tokens with collapsed whitespace.

    Order and duplicates are preserved. Null yields no tokens.
    """
    return expr(tokens_sql(*map(identifier, columns)))


def folded(column: str) -> Column:
    """Normalize the string to NFD, strip accents and lowercase it, regardless of the system locale."""
    text = identifier(column)
    # Spark has no Unicode normalization function, but bundles the ICU library for its collations.
    decomposed = f"reflect('com.ibm.icu.text.Normalizer', 'decompose', {text}, false)"
    stripped = f"regexp_replace({decomposed}, r'{_COMBINING_ACCENTS}', '')"
    unaccented = f"IF(length({text}) < octet_length({text}), {stripped}, {text})"
    return expr(f"collate(lower(collate({unaccented}, 'UNICODE')), 'UTF8_BINARY')")
