"""Append delivered CSV files to a typed table, mapping columns by header name. Each file loads atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from tablewright.functions import parsing
from tablewright.functions.text import string_literal
from tablewright.operators.integrity import violated_rules
from tablewright.operators.joins import lookup_join
from tablewright.operators.numbering import number_sorted
from tablewright.plans.deliveries.feeds import read_feed
from tablewright.plans.hospital.normalize import GENERAL_MEDICINE
from tablewright.plans.requests import IS_INSERTED, RequestLog
from tablewright.schema import Field, Table, define_serial_table
from tablewright.sources.csv_columns import EMPTY_ONLY_NULL_VALUES, get_field_by_header
from tablewright.sources.csv_records import parse_records_from_table
from tablewright.sources.loading import insert_rows, get_last_serial_id
from tablewright.sources.store import Snapshot, create_scratch_store
from tablewright.sources.tables import read_table
from tablewright.workspace import materialize

WARD_STAYS = define_serial_table(
    "ward_stays",
    "Admissions reported by the wards.",
    "stay_id",
    Field(
        "file_no",
        "bigint",
        comment="The delivered file that the stay came from, if any.",
    ),
    Field("patient_id", "bigint"),
    Field("room_number"),
    Field("admitted_at", "timestamp_ntz"),
    Field("discharged_at", "timestamp_ntz"),
    Field("reason", default=string_literal(GENERAL_MEDICINE)),
)

_STRICT_PARSERS = {
    "string": col,
    "bigint": parsing.integer,
    "int": lambda column: parsing.integer(column).try_cast("int"),
    "double": parsing.number,
    "boolean": parsing.boolean,
    "date": parsing.date,
    "timestamp_ntz": parsing.strict_timestamp,
}


def file_log(table: Table) -> RequestLog:
    """Return the table's ingestion log, which records each file as ``inserted``, or ``rejected`` with a reason."""
    return RequestLog(f"{table.name}_files", "file_no")


def _parse_records(records: DataFrame, table: Table) -> DataFrame:
    """Cast records to the table's schema, with each record's first validation error, if any, in ``_problem``."""
    fields = [
        field for field in table.fields if field.name not in (table.id, "file_no")
    ]
    matched_headers = array_intersect(
        "_record.header", lit([field.name for field in fields])
    )
    error_conditions = {
        "broken encoding": expr("_record.defect = 'encoding'"),
        "broken quoting": expr("_record.defect = 'quoting'"),
        "unknown or repeated header name": size(matched_headers)
        < size("_record.header"),
        "wrong number of fields": expr("size(_record.fields) <> size(_record.header)"),
    }
    typed_columns = []
    for field in fields:
        parsed_value = _STRICT_PARSERS[field.type](field.name)
        parse_failed = (
            expr("record_no > 0") & isnotnull(field.name) & isnull(parsed_value)
        )
        error_conditions[f"{field.name} is not a {field.type}"] = parse_failed
        in_header = array_contains("_record.header", field.name)
        typed_columns.append(
            when(in_header, parsed_value)
            .otherwise(expr(field.default or "NULL"))
            .alias(field.name)
        )

    raw_df = records.select(
        "file_no",
        "record_no",
        struct("header", "fields", "defect").alias("_record"),
        *(
            get_field_by_header(field.name, EMPTY_ONLY_NULL_VALUES).alias(field.name)
            for field in fields
        ),
    )
    return raw_df.select(
        "file_no",
        "record_no",
        get(violated_rules(error_conditions), 0).alias("_problem"),
        *typed_columns,
    )


def append_files(store: Snapshot, table: Table, files: DataFrame) -> Snapshot:
    """Append UTF-8 files (``file_no``, ``file_bytes``) to a table with a serial id, skipping processed files.

    Only empty fields are read as null, and columns missing from the header get their defaults. Ids continue
    the existing sequence in file and record order. Any validation error rejects the entire file, and the
    reason is logged.
    """
    log = file_log(table)
    records = materialize(
        _parse_records(parse_records_from_table(log.unseen(store, files)), table)
    )
    file_outcomes = materialize(
        records.groupBy("file_no")
        .agg(expr("min_by(_problem, IF(_problem IS NULL, NULL, record_no)) AS reason"))
        .selectExpr(
            "file_no", "IF(reason IS NULL, 'inserted', 'rejected') AS outcome", "reason"
        )
    )
    valid_df = lookup_join(
        records.filter("record_no > 0"),
        file_outcomes.filter(IS_INSERTED),
        "file_no",
        "left_semi",
    )
    numbered_df = number_sorted(
        valid_df, ["file_no", "record_no"], table.id, get_last_serial_id(store, table)
    )
    return log.commit(store, file_outcomes, {table.name: table.conform(numbered_df)})


def append_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered stay files to the ward stays and return the appended rows."""
    store = insert_rows(
        create_scratch_store(spark, "stays"),
        WARD_STAYS,
        read_table(spark, data_dir, "ward_stays").distinct(),
    )
    updated_store = append_files(store, WARD_STAYS, read_feed(spark, data_dir, "stays"))
    return updated_store[WARD_STAYS.name].filter("file_no IS NOT NULL")
