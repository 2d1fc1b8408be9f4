"""Tests for CSV reading and writing, checked against Python's csv module. The malformed files are synthetic."""

import csv
import gzip
import io
import random
import re
from contextlib import suppress
from datetime import datetime

import pytest

from tablewright.errors import InputError
from tablewright.operators.frames import inline_table
from tablewright.plans.catalog.schema import CATALOG_FORMAT
from tablewright.plans.deliveries.append import (
    WARD_STAYS,
    append_by_header,
    append_files,
    file_log,
)
from tablewright.plans.deliveries.export import export_and_read_back
from tablewright.plans.hospital.schema import CORE_COLUMNS, HOSPITAL_FORMAT
from tablewright.plans.recipes.storage import csv_scan_text
from tablewright.plans.sales.schema import SALES_FORMAT
from tablewright.sources.csv_columns import DEFAULT_NULL_VALUES
from tablewright.sources.csv_records import read_csv_records, parse_records_from_table
from tablewright.sources.store import open_store
from tests import odd_rows
from tests.support import (
    to_multiset,
    create_single_column_df,
    create_input_df,
    parse_csv,
    read_rows,
    write_csv_file,
)


def _random_text(rng):
    return "".join(
        rng.choices(
            ['"', '"', ",", "\n", "\r\n", "\\", " ", "a", "é"], k=rng.randrange(5)
        )
    )


def _random_files():
    rng = random.Random(3)
    for line_terminator in ("\n", "\r\n", "\r\n", "\n"):
        buffer = io.StringIO()
        records = [
            [_random_text(rng) for _ in range(rng.randrange(5))] for _ in range(150)
        ]
        csv.writer(buffer, lineterminator=line_terminator).writerows(
            [["a", "b\nc", "d"], *records]
        )
        yield buffer.getvalue().encode(
            "utf-8-sig" if line_terminator == "\n" else "utf-8"
        )


def _read_feed_records(data_dir, feed, encoding="utf-8-sig"):
    """Yield (file_no, record_no, header, values) for each valid record in a feed."""
    for file in read_rows(data_dir, "csv_files"):
        if file["feed"] == feed:
            header, *records = parse_csv(file["file_bytes"], encoding)
            for record_no, fields in enumerate(records, start=1):
                values = [
                    None if field in DEFAULT_NULL_VALUES else field for field in fields
                ]
                if len(fields) <= len(header):
                    yield file["file_no"], record_no, header, values + [None] * (
                        len(header) - len(fields)
                    )


def _is_number(text):
    return re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII
    )


@pytest.mark.parametrize("held_in", ["table", "folder"])
def test_records_match_python_csv_reader(spark, configure, tmp_path, held_in):
    files = dict(enumerate(_random_files(), start=1))
    if held_in == "table":
        records_df = parse_records_from_table(
            inline_table(spark, files.items(), "file_no bigint, file_bytes binary")
        )
    else:
        # Use small input splits so that split boundaries fall inside quoted fields.
        configure({"spark.sql.files.maxPartitionBytes": "600"})
        for file_no, content in files.items():
            (tmp_path / f"file {file_no}.csv").write_bytes(content)
        records_df = read_csv_records(spark, str(tmp_path))

    assert sorted(map(tuple, records_df.collect())) == [
        (file_no, record_no, ["a", "b\nc", "d"], fields, None)
        for file_no, content in files.items()
        for record_no, fields in enumerate(parse_csv(content))
    ]


def test_quotes_in_unquoted_fields_are_literal_and_do_not_merge_lines(spark, tmp_path):
    lines = [
        '1,PLATTER 9"',
        '9" PLATTER,2',
        'A 7",3',
        '4,"two\nlines"',
        '"\n",5',
        '6,"\nx\n"',
        '7,"a,b"',
    ]
    lines += [
        '9" PLATE,"two\nlines"',
        'PLATE 9","two\n""\nlines"',
        '"two\nlines",9" PLATE',
        '"a\nb",8","c\nd"',
    ]
    content = "\n".join(
        ["a,b", *lines, *random.Random(4).choices(lines, k=200)]
    ).encode()
    (tmp_path / "strays.csv").write_bytes(content)
    files_df = inline_table(spark, [(1, content)], "file_no bigint, file_bytes binary")

    for records_df in (
        parse_records_from_table(files_df),
        read_csv_records(spark, str(tmp_path)),
    ):
        assert [
            record.fields for record in records_df.orderBy("record_no").collect()
        ] == parse_csv(content)


def test_large_quoted_field_is_not_truncated(spark):
    field = 'line, "quoted"\n' * 50_000
    content = ('a\n"' + field.replace('"', '""') + '"').encode()
    records_df = parse_records_from_table(
        inline_table(spark, [(1, content)], "file_no bigint, file_bytes binary")
    )

    assert records_df.filter("record_no = 1").first().fields == [field]


@pytest.mark.parametrize(
    ("encoding", "text"), [("cp1252", "€ Œuf"), ("koi8-r", "Чай"), ("latin-1", "£\x85")]
)
def test_decodes_single_byte_encodings(spark, encoding, text):
    files_df = inline_table(
        spark, [(1, text.encode(encoding))], "file_no bigint, file_bytes binary"
    )

    assert parse_records_from_table(files_df, encoding).first().fields == [text]


@pytest.mark.parametrize("encoding", ["utf-16", "shift-jis", "no-such-encoding"])
def test_rejects_unsupported_encodings(spark, encoding):
    with pytest.raises(InputError, match="encoding"):
        parse_records_from_table(create_input_df(spark, "csv_files", []), encoding)


def _infer_column_type(values):
    if values and all(
        re.fullmatch(r"[+-]?[0-9]+", text.strip()) and abs(int(text)) < 2**63
        for text in values
    ):
        return "bigint"
    if all(map(_is_number, values)):
        return "double"
    return (
        "boolean"
        if all(text.lower() in ("true", "false") for text in values)
        else "string"
    )


def test_malformed_records_beyond_row_limit_are_ignored(spark, tmp_path):
    (tmp_path / "lines.csv").write_bytes(
        b'a,b,c,d,e,f,g,h\n"1' + b"\n" * 9 + b'"\n2\n,,,,,,,,,\n"never closed\n'
    )

    head_df = SALES_FORMAT.read(spark, str(tmp_path), limit=2)

    assert to_multiset(head_df.select("invoice_no")) == to_multiset(
        [("1" + "\n" * 9,), ("2",)]
    )


def _parse_stay_file(content):
    """Yield the parsed rows of a ward stay file, raising if the file is malformed."""

    def parse_timestamp(text):
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")

    parsers = {
        "patient_id": int,
        "room_number": str,
        "admitted_at": parse_timestamp,
        "discharged_at": parse_timestamp,
        "reason": str,
    }
    header, *records = csv.reader(
        io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
    )
    for record in records:
        parsed = {
            name: parsers[name](text) if text else None
            for name, text in zip(header, record, strict=True)
        }
        yield tuple(map({"reason": "Medicina General", **parsed}.get, parsers))


def test_stay_files_are_appended_atomically(spark, dirty_dir):
    expected = []
    for file in sorted(
        read_rows(dirty_dir, "csv_files"), key=lambda file: file["file_no"]
    ):
        if file["feed"] == "stays":
            with suppress(ValueError, KeyError, csv.Error):
                expected += [
                    (file["file_no"], *stay)
                    for stay in _parse_stay_file(file["file_bytes"])
                ]
    first_id = max(stay["stay_id"] for stay in read_rows(dirty_dir, "ward_stays")) + 1

    assert to_multiset(append_by_header(spark, dirty_dir)) == to_multiset(
        (n, *row) for n, row in enumerate(expected, first_id)
    )


def test_append_logs_rejection_reasons_and_is_idempotent(spark, tmp_path):
    files_df = create_input_df(spark, "csv_files", odd_rows.CSV_FILES).filter(
        "feed = 'stays'"
    )
    store = append_files(
        append_files(open_store(spark, tmp_path), WARD_STAYS, files_df),
        WARD_STAYS,
        files_df,
    )

    assert to_multiset(store[WARD_STAYS.name].select("stay_id")) == to_multiset(
        [(1,), (2,), (3,), (4,)]
    )
    assert [
        row.reason
        for row in store[file_log(WARD_STAYS).refused].orderBy("file_no").collect()
    ] == [
        "admitted_at is not a timestamp_ntz",
        "patient_id is not a bigint",
        "unknown or repeated header name",
        "wrong number of fields",
        "broken quoting",
        "broken encoding",
    ]


def test_export_round_trips_through_own_reader_and_python_csv(spark, tmp_path):
    rng = random.Random(5)
    values = ["NA", "null", "\r", "#", "\x00", "value", "x" * 100_000, None]
    values += [_random_text(rng) for _ in range(300)]
    round_trip_df = export_and_read_back(
        create_single_column_df(spark, values), str(tmp_path), "t"
    )

    assert to_multiset(round_trip_df) == to_multiset(
        enumerate(value or None for value in values)
    )
    parts = [parse_csv(part.read_bytes()) for part in tmp_path.rglob("part-*.csv")]
    assert {tuple(part[0]) for part in parts} == {("position", "value")}
    assert to_multiset(record for part in parts for record in part[1:]) == to_multiset(
        (str(n), v or "") for n, v in enumerate(values)
    )


def test_csv_source_matches_equivalent_table(spark, sample_dir, tmp_path):
    rows = sorted(
        read_rows(sample_dir, "raw_encounters"), key=lambda row: row["row_no"]
    )
    header = list(reversed(rows[0]))
    path = write_csv_file(
        tmp_path / "encounters.csv", header, [map(row.get, header) for row in rows]
    )

    actual_df = (
        HOSPITAL_FORMAT.read(spark, path, limit=300).orderBy("row_no").drop("row_no")
    )

    values = ([row[name] for name in CORE_COLUMNS] for row in rows)
    expected = [
        tuple(None if str(value) in DEFAULT_NULL_VALUES else value for value in row)
        for row in values
    ]
    assert list(map(tuple, actual_df.collect())) == expected[:300]


@pytest.mark.parametrize(
    ("layout", "content", "complaint"),
    [
        (CATALOG_FORMAT, None, "catalog input not found"),
        (CATALOG_FORMAT, b"", "no CSV content"),
        (
            CATALOG_FORMAT,
            b"show_id,title\ns1,x\n",
            "lacks the columns type, director, cast",
        ),
        (SALES_FORMAT, b"a,b\n1,2\n", "does not have 8 columns"),
        (
            SALES_FORMAT,
            b"a,b,c,d,e,f,g,h\n\n,,,,,,,,\n",
            "more fields than its header at line 3",
        ),
        (SALES_FORMAT, b'a,b,c,d,e,f,g,h\n1,"never closed\n2,3\n', "unbalanced quotes"),
        (
            SALES_FORMAT,
            b'a,b,c,d,e,f,g,h\n1,"closed"early\n',
            "does not end properly at line 2",
        ),
        (
            HOSPITAL_FORMAT,
            ",".join(CORE_COLUMNS).encode() + b"\n\xff\n",
            "not valid utf-8",
        ),
    ],
)
def test_invalid_csv_source_raises_input_error(
    spark, tmp_path, layout, content, complaint
):
    if content is not None:
        (tmp_path / "source.csv").write_bytes(content)

    with pytest.raises(InputError, match=complaint):
        layout.read(spark, str(tmp_path / "source.csv"))


def test_missing_required_column_raises_input_error(spark):
    with pytest.raises(InputError, match="lacks the columns rating"):
        CATALOG_FORMAT.read(
            spark, create_input_df(spark, "raw_titles", []).drop("rating")
        )
