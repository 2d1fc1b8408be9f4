"""Maintain catalog tables from a stream of exports that may be late, out of order or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, count, explode
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.text import tokens
from tablewright.operators.dimensions import find_new_members
from tablewright.operators.grouping import last_per_key
from tablewright.operators.lists import join_sorted_distinct
from tablewright.plans.catalog.normalize import filter_keyed_records, title_attributes
from tablewright.plans.catalog.schema import PEOPLE, TITLE_GENRES, TITLES, list_columns
from tablewright.plans.catalog.updates import EXPORT_ORDER
from tablewright.sources.store import Snapshot, open_store
from tablewright.sources.tables import read_table_stream
from tablewright.streaming.sinks import (
    BATCH_COLUMN,
    get_latest_rows,
    run_available_now,
    create_store_writer,
)
from tablewright.workspace import new_scratch_path

MENTIONS = "person_mentions"


def current_titles(store: Snapshot) -> dict[str, DataFrame]:
    """Return the latest row of each title written by ``titles_writer``, and its genre rows from the same batch."""
    titles = get_latest_rows(store, TITLES.name, "show_id")
    genres = store[TITLE_GENRES.name].join(
        titles, ["show_id", BATCH_COLUMN], "left_semi"
    )
    return {TITLES.name: titles, TITLE_GENRES.name: genres}


def _stage_titles(store: Snapshot, titles: DataFrame) -> Snapshot:
    genres = titles.select("show_id", BATCH_COLUMN, explode("genres").alias("genre"))
    return store.stage(
        append={TITLES.name: titles.drop("genres"), TITLE_GENRES.name: genres}
    )


def titles_writer(updates: DataFrame, root: str) -> DataStreamWriter:
    """Create a writer that upserts titles and replaces their genre rows. Streaming state holds each title's
    latest export, so a stale export can never overwrite it.
    """
    records = filter_keyed_records(updates).select(
        "show_id",
        "update_no",
        "exported_at",
        *(column.alias(name) for name, column in title_attributes().items()),
        array_distinct(tokens("listed_in")).alias("genres"),
    )
    return create_store_writer(
        last_per_key(records, "show_id", EXPORT_ORDER),
        root,
        _stage_titles,
        current_titles,
    )


def current_people(store: Snapshot) -> dict[str, DataFrame]:
    """Return the append-only people dimension and the latest mention counts written by ``people_writer``."""
    return {
        MENTIONS: get_latest_rows(store, MENTIONS, "nombre_completo"),
        PEOPLE.name: store[PEOPLE.name],
    }


def _stage_people(store: Snapshot, mentions: DataFrame) -> Snapshot:
    new_people = find_new_members(
        store.or_empty(PEOPLE.name, PEOPLE.ddl), mentions, "nombre_completo", PEOPLE.id
    )
    return store.stage(append={PEOPLE.name: new_people, MENTIONS: mentions})


def people_writer(updates: DataFrame, root: str) -> DataStreamWriter:
    """Create a writer that assigns stable, gapless surrogate keys to new names and counts exports per name."""
    name_col = explode(array_distinct(tokens(*list_columns(PEOPLE)))).alias(
        "nombre_completo"
    )
    mentions = (
        filter_keyed_records(updates)
        .dropDuplicates(["update_no"])
        .select("update_no", name_col)
        .groupBy("nombre_completo")
        .agg(
            F.min("update_no").alias("first_update_no"),
            count("*").alias("update_count"),
        )
    )
    return create_store_writer(mentions, root, _stage_people, current_people)


def read_titles_with_genres(store: Snapshot) -> DataFrame:
    """Return the current titles joined with their sorted genres."""
    tables = current_titles(store)
    genres = (
        tables[TITLE_GENRES.name]
        .groupBy("show_id")
        .agg(join_sorted_distinct("genre").alias("genres"))
    )
    titles = tables[TITLES.name].drop(
        "fecha_agregado", "anio_estreno", "descripcion", BATCH_COLUMN
    )
    return titles.join(genres, "show_id", "left")


def read_people_with_mentions(store: Snapshot) -> DataFrame:
    """Return each person with their ID, first export number and export count."""
    tables = current_people(store)
    return (
        tables[PEOPLE.name].join(tables[MENTIONS], "nombre_completo").drop(BATCH_COLUMN)
    )


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exports into the titles table and its genre bridge table, and return the joined result."""
    root = new_scratch_path(spark, "titles")
    run_available_now(
        titles_writer(read_table_stream(spark, data_dir, "title_updates"), root)
    )
    return read_titles_with_genres(open_store(spark, root))


def stream_people_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exports into an empty people table and return it."""
    root = new_scratch_path(spark, "people")
    run_available_now(
        people_writer(read_table_stream(spark, data_dir, "title_updates"), root)
    )
    return read_people_with_mentions(open_store(spark, root))
