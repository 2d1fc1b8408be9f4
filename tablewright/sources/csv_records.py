"""Parse CSV files into a DataFrame of numbered records, each with the header of its source file.

Spark's CSV reader assumes one header for all files, does not expose a record's position or field count, and
reads each file in a single task when quoted fields may contain newlines. Ingesting external files requires
avoiding all of these limitations, so this module parses them with regular expressions inside the JVM.

The dialect is comma-delimited with LF or CRLF line endings, double quotes around fields that need them, embedded
quotes doubled, and no backslash escapes. A quote inside an unquoted field, as in ``9" PLATE``, is a literal
character. A byte-order mark (BOM) and empty lines are ignored. Both readers return these columns:

``file_no``    the source file number.
``record_no``  0 for the header; data records start at 1.
``header``     the file's header names.
``fields``     the record's fields, unquoted but otherwise unchanged.
``defect``     ``encoding`` for invalid bytes, ``quoting`` for an improperly terminated quoted field, else null.
"""

import codecs
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lit, min_by

from tablewright.errors import InputError
from tablewright.functions.text import string_literal
from tablewright.operators.frames import with_optimizer_barrier
from tablewright.operators.joins import lookup_join
from tablewright.operators.numbering import (
    with_file_row_number,
    with_row_number,
    number_sorted,
)
from tablewright.operators.sequences import asof_join
from tablewright.sources.filesystem import Location
from tablewright.workspace import estimate_size_bytes, materialize

log = logging.getLogger(__name__)

CSV_FILE_GLOB = "*.[cC][sS][vV]{,.gz,.bz2,.zst,.lz4,.snappy,.deflate}"
# Each record is assembled in a single task, so a record that exceeds this limit fails the read.
MAX_RECORD_LINES = 1_000_000

_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_QUOTED_FIELD = f'"{_QUOTED_CONTENT}"'
_STRICT_FIELD = f'(?:{_QUOTED_FIELD}|[^",]*+)'
_PARSABLE_FIELD = f'(?:{_QUOTED_FIELD}|(?!")[^,]*+)'
_LENIENT_FIELD = rf"(?:{_QUOTED_FIELD})?+[^,\n]*+"
_RECORD = rf"(?!\r?(?:\n|\z)){_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+"
_PARSABLE_RECORD = rf"^{_PARSABLE_FIELD}(?:,{_PARSABLE_FIELD})*+\z"
# Matches a line with no stray quotes. Its last field may continue on the next line.
_WELL_FORMED_LINE = (
    rf'^(?:{_STRICT_FIELD},)*+(?:{_STRICT_FIELD}\r?|"{_QUOTED_CONTENT})\z'
)
_ENDS_IN_OPEN_QUOTE = rf'^(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
_NOT_EMPTY = r"text NOT IN ('', '\r')"
_SMALL_TABLE_BYTES = 1 << 20
_MAX_CELL_BYTES = 2 << 30


def _decode_high_bytes(encoding: str) -> str:
    """Return the characters for bytes 128 to 255 in an ASCII-compatible single-byte encoding."""
    characters = [
        codecs.getincrementaldecoder(encoding)("replace").decode(bytes([code]))
        for code in range(256)
    ]
    if characters[:128] != list(map(chr, range(128))) or set(map(len, characters)) != {
        1
    }:
        raise InputError(
            f"unsupported encoding {encoding}: use UTF-8 or a single-byte one, such as Latin-1"
        )
    return "".join(characters[128:])


def _decode_sql(content: str, encoding: str, is_file_start: str = "true") -> str:
    """Build SQL that decodes bytes to a string. Invalid UTF-8 is preserved so that it can be detected later."""
    try:
        codec = codecs.lookup(encoding).name
    except LookupError:
        raise InputError(f"unknown encoding {encoding}") from None
    has_bom = f"{is_file_start} AND substring({content}, 1, 3) = X'EFBBBF'"
    without_bom = f"IF({has_bom}, substring({content}, 4), {content})"
    if codec in ("utf-8", "utf-8-sig"):
        return f"string({without_bom})"
    # Latin-1 is the only single-byte encoding that Spark decodes, so the others are translated from it.
    text = f"decode({without_bom}, 'ISO-8859-1')"
    latin1_chars, codec_chars = (
        string_literal(_decode_high_bytes(name)) for name in ("latin-1", codec)
    )
    return (
        text
        if codec_chars == latin1_chars
        else f"translate({text}, {latin1_chars}, {codec_chars})"
    )


def _strip_trailing_cr_sql(text: str) -> str:
    return rf"IF(endswith({text}, '\r'), string(substring(binary({text}), 1, octet_length({text}) - 1)), {text})"


def _fields_sql(record: str) -> str:
    raw_fields = rf"regexp_extract_all(concat({record}, ','), r'\G({_QUOTED_FIELD}(?=,)|[^,]*+),', 1)"
    unquoted = """replace(substring(_field, 2, length(_field) - 2), '""', '"')"""
    return rf"""
        IF(contains({record}, '"'),
           transform({raw_fields}, _field -> IF(_field RLIKE r'^{_QUOTED_FIELD}\z', {unquoted}, _field)),
           split({record}, ','))"""


def _split_fields(records: DataFrame) -> DataFrame:
    defect_sql = f"""
        CASE WHEN NOT decodable AND contains(text, '\N{REPLACEMENT CHARACTER}') THEN 'encoding'
             WHEN contains(text, '"') AND NOT text RLIKE r'{_PARSABLE_RECORD}' THEN 'quoting'
        END"""
    parsed_records = records.withColumn(
        "text", expr(_strip_trailing_cr_sql("text"))
    ).selectExpr(
        "file_no",
        "bigint(record_no) AS record_no",
        "header",
        f"{_fields_sql('text')} AS fields",
        f"{defect_sql} AS defect",
    )
    return with_optimizer_barrier(parsed_records, "fields")


def parse_records_from_table(files: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """Parse CSV records from a DataFrame with one whole file per row, in columns ``file_no`` and ``file_bytes``."""
    records = (
        files.selectExpr("file_no", f"{_decode_sql('file_bytes', encoding)} AS text")
        .selectExpr(
            "file_no",
            "is_valid_utf8(text) AS decodable",
            f"regexp_extract_all(make_valid_utf8(text), r'{_RECORD}', 0) AS records",
        )
        .withColumn(
            "header", expr(_fields_sql(_strip_trailing_cr_sql("get(records, 0)")))
        )
        .selectExpr(
            "file_no",
            "decodable",
            "header",
            "posexplode_outer(records) AS (record_no, text)",
        )
        .filter("record_no IS NOT NULL")
    )
    # One task splits each file into records. If a large file could cause skew, repartition before parsing fields.
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if _SMALL_TABLE_BYTES < estimate_size_bytes(files) < parallelism * _MAX_CELL_BYTES:
        records = records.repartition(parallelism, "file_no", "record_no")
    return _split_fields(records)


def _read_lines(
    spark: SparkSession, path: str, encoding: str, pattern: str
) -> DataFrame:
    """Read every line with its ``path`` and a ``line_no`` that is consecutive across all files."""
    location = Location(spark, path).require("CSV input")
    reader = spark.read.option("lineSep", "\n")
    if not location.is_file():
        reader = reader.option("pathGlobFilter", pattern)
        if (skipped_count := location.count("[!._]*") - location.count(pattern)) > 0:
            log.warning(
                "skipping %d entries of %s that do not match %s",
                skipped_count,
                location.path,
                pattern,
            )
    scan = reader.text(location.path)
    if scan.filter(r"value NOT IN ('', '\r')").isEmpty():
        raise InputError(f"no CSV content found at {location.path}")
    lines = with_file_row_number(
        scan.selectExpr("binary(value) AS content", "_metadata.file_path AS path"),
        "line_no",
    )
    file_starts = lines.groupBy("path").agg(F.min("line_no").alias("first_line_no"))
    text = _decode_sql("content", encoding, "line_no = first_line_no")
    return lookup_join(
        lines, number_sorted(file_starts, "first_line_no", "file_no"), "path", "inner"
    ).selectExpr(
        "path",
        "file_no",
        "line_no",
        f"is_valid_utf8({text}) AS decodable",
        f"make_valid_utf8({text}) AS text",
    )


def _pair_boundaries(boundaries: DataFrame) -> DataFrame:
    """Pair consecutive boundary lines into spans. ``sound`` marks pairs that open and close a field in one file."""
    is_valid_span = "count(*) = 2 AND min(path) = max(path) AND min_by(opens, line_no) AND max_by(closes, line_no)"
    return materialize(
        number_sorted(boundaries, "line_no", "edge_no")
        .groupBy(expr("(edge_no + 1) DIV 2 AS span_no"))
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            min_by("path", "line_no").alias("path"),
            expr(is_valid_span).alias("sound"),
            bool_and("regular").alias("regular"),
        )
    )


def _resolve_quote_boundaries(candidates: DataFrame) -> DataFrame:
    """Return the candidate lines that actually open or close a quoted field, given the quote state before them.

    A line that can only open or only close a field determines the state. Each later line that can do both toggles it.
    """
    boundaries = number_sorted(candidates, "line_no", "edge_no").withColumn(
        "everywhere", lit(0)
    )
    anchors = boundaries.filter("opens <> closes").withColumn(
        "edge_no", expr("edge_no + 1")
    )
    with_prior_anchor = asof_join(
        boundaries, anchors, "everywhere", "edge_no", "line_no", "prior"
    )
    in_quotes = "(coalesce(int(prior.opens) - prior.edge_no, -1) + edge_no) % 2 = 1"
    return with_prior_anchor.filter(f"IF({in_quotes}, closes, opens)").select(
        *candidates.columns
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Find the first and last line of each record that has a newline inside a quoted field.

    Without stray quotes, only these boundary lines contain an odd number of quotes, so they can be paired in
    order. Otherwise every line that contains a quote has to be considered.
    """
    continuation = """concat('"', text)"""
    quoted_lines = lines.filter("""contains(text, '"')""").selectExpr(
        "path",
        "line_no",
        """(octet_length(text) - octet_length(replace(text, '"'))) % 2 = 1 AS odd""",
        f"text RLIKE r'{_WELL_FORMED_LINE}' OR {continuation} RLIKE r'{_WELL_FORMED_LINE}' AS regular",
        f"text RLIKE r'{_ENDS_IN_OPEN_QUOTE}' AS opens",
        f"NOT {continuation} RLIKE r'{_ENDS_IN_OPEN_QUOTE}' AS closes",
    )
    spans = _pair_boundaries(quoted_lines.filter("odd OR NOT regular"))
    if spans.filter("NOT (sound AND regular)").isEmpty():
        return spans
    if quoted_lines.filter("opens").isEmpty():
        return spans.limit(0)
    return _pair_boundaries(
        _resolve_quote_boundaries(quoted_lines.filter("opens OR closes"))
    )


def _merge_multiline_records(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge the lines of each span into one row that keeps the first line's ``line_no``."""
    span_lines = spans.selectExpr(
        "first_line_no", "explode(sequence(first_line_no, last_line_no)) AS line_no"
    )
    merged_records = (
        lines.join(span_lines, "line_no")
        .groupBy("file_no", col("first_line_no").alias("line_no"))
        .agg(
            bool_and("decodable").alias("decodable"),
            expr(
                r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n') AS text"
            ),
        )
    )
    return lines.join(span_lines, "line_no", "left_anti").unionByName(merged_records)


def _assemble_records(lines: DataFrame) -> tuple[DataFrame, InputError | None]:
    """Assemble lines into records up to the first invalid span. Return the records and that span's error, if any."""
    spans, error = _find_multiline_spans(lines), None
    if spans.isEmpty():
        return lines.drop("path").filter(_NOT_EMPTY), None
    invalid_spans = spans.filter(
        f"NOT sound OR last_line_no - first_line_no >= {MAX_RECORD_LINES}"
    )
    if first := invalid_spans.orderBy("span_no").first():
        reason = (
            f"a record of more than {MAX_RECORD_LINES} lines"
            if first.sound
            else "unbalanced quotes"
        )
        error = InputError(f"{reason} in {first.path}")
        lines = lines.filter(f"line_no < {first.first_line_no}")
        spans = spans.filter(f"span_no < {first.span_no}")
    return (
        materialize(
            _merge_multiline_records(lines.drop("path"), spans).filter(_NOT_EMPTY)
        ),
        error,
    )


def _take_first_records(lines: DataFrame, at_least: int | None) -> DataFrame:
    """Return all records, or parse growing prefixes of the lines until ``at_least`` data records are found."""
    if at_least is None:
        records, error = _assemble_records(lines)
    else:
        line_count, line_limit = lines.count(), 0
        while line_limit < line_count:
            line_limit = max(4 * line_limit, 2 * at_least + 2)
            records, error = _assemble_records(lines.filter(f"line_no <= {line_limit}"))
            if records.selectExpr("count(*) - count(DISTINCT file_no)").first()[
                0
            ] >= max(at_least, 1):
                return records
    if error:
        raise error
    return records


def read_csv_records(
    spark: SparkSession,
    path: str,
    encoding: str = "utf-8",
    per_file: bool = True,
    at_least: int | None = None,
    pattern: str = CSV_FILE_GLOB,
) -> DataFrame:
    """Read records from a CSV file or a directory of CSV files. Files of any size are read in parallel splits.

    Args:
        per_file: restart ``record_no`` in each file. If false, it increases across all files with gaps, which
            preserves record order and avoids a shuffle; headers keep number 0. Files are numbered from 1 by name.
        at_least: stop parsing at some point after this many data records, so that later ones cannot fail the read.
        pattern: glob for the files to read in a directory. The number of skipped entries is logged as a warning.

    Raises:
        InputError: if there is no CSV file, a quoted field is never closed, or a record has too many lines.
    """
    records = _take_first_records(_read_lines(spark, path, encoding, pattern), at_least)
    if per_file:
        records = materialize(
            with_row_number(records, "line_no", "number").drop("line_no")
        )
    else:
        records = records.withColumnRenamed("line_no", "number")

    header_positions = records.groupBy("file_no").agg(F.min("number").alias("number"))
    headers = records.join(header_positions, ["file_no", "number"]).selectExpr(
        "file_no",
        "number AS header_number",
        f"{_fields_sql(_strip_trailing_cr_sql('text'))} AS header",
    )
    record_no_sql = (
        "number - header_number"
        if per_file
        else "IF(number = header_number, 0, number)"
    )
    records_with_header = lookup_join(records, materialize(headers), "file_no", "inner")
    return _split_fields(
        records_with_header.withColumn("record_no", expr(record_no_sql))
    )
