"""Operations on the flat catalog that do not require full normalization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, inline

from tablewright.functions.labels import decode_label
from tablewright.functions.text import tokens
from tablewright.operators.cleaning import trim_strings
from tablewright.operators.frames import union_all
from tablewright.operators.joins import lookup_join
from tablewright.operators.lists import explode_list
from tablewright.operators.numbering import limit_by_position
from tablewright.plans.catalog.edits import filter_edits
from tablewright.plans.catalog.normalize import (
    filter_keyed_records,
    number_records,
    read_keyed_records,
    title_attributes,
)
from tablewright.plans.catalog.schema import LIST_ENTITIES, PEOPLE, ROLES, list_columns
from tablewright.sources.tables import read_table
from tablewright.workspace import new_scratch_path

SAMPLE_SIZES = (50, 5_000, 100_000)

# Partition value for each content type. Invalid types share a default partition to bound the partition count.
_TYPE_PARTITIONS = {"Movie": "movies", "TV Show": "series"}
_DEFAULT_PARTITION = "other"

_FAMILY_TITLES_FILTER = """
    (type_folder = 'movies' AND rating IN ('G', 'PG') AND release_year >= 2015)
    OR (type_folder = 'series' AND rating IN ('TV-Y', 'TV-Y7', 'TV-G'))"""


def explode_list_columns(records: DataFrame) -> DataFrame:
    """Explode the four list columns into one row per token, with its ``list_name`` and ``token_no``."""
    unpivoted = records.unpivot(
        ["row_no", "show_id"], [role.column for role in ROLES], "list_name", "list"
    )
    exploded = explode_list(unpivoted, "list", ["row_no", "list_name", "show_id"])
    return exploded.select("row_no", "list_name", "token_no", "show_id", "token")


def write_partitioned_by_type(records: DataFrame, path: str) -> DataFrame:
    """Write the titles to a new Parquet directory, partitioned by type, and read them back.

    Files are sorted by rating and year so that filters can use min/max statistics to skip most of them.
    """
    titles = trim_strings(number_records(records), ["show_type", "rating"]).select(
        "id_titulo",
        "show_id",
        "show_type",
        title_attributes()["titulo"].alias("titulo"),
        "rating",
        "release_year",
        decode_label("show_type", _TYPE_PARTITIONS, _DEFAULT_PARTITION).alias(
            "type_folder"
        ),
    )
    clustered = titles.sortWithinPartitions("type_folder", "rating", "release_year")
    clustered.write.partitionBy("type_folder").parquet(path)
    return records.sparkSession.read.schema(titles.schema).parquet(path)


def count_entities_by_limit(
    raw: DataFrame, limits: Sequence[int] = SAMPLE_SIZES
) -> DataFrame:
    """Count the titles and people that normalizing the first N rows would produce, for each N in ``limits``."""
    columns = list_columns(PEOPLE)
    head = limit_by_position(
        raw.select("row_no", "show_id", *columns), "row_no", max(limits), "place"
    )
    people = filter_keyed_records(head).select(
        "place", explode(tokens(*columns)).alias("name")
    )
    first_occurrences = people.groupBy("name").agg(F.min("place").alias("place"))
    combined = union_all(
        [
            head.selectExpr("place", "row_no", "show_id IS NOT NULL AS is_title"),
            first_occurrences.selectExpr(
                "place", "NULL AS row_no", "false AS is_title"
            ),
        ]
    )
    counts_sql = ", ".join(
        f"""struct(
            {limit} AS row_limit,
            count_if(place <= {limit} AND row_no IS NOT NULL) AS rows_read,
            max(IF(place <= {limit}, row_no, NULL)) AS last_row_no,
            count_if(place <= {limit} AND is_title) AS titles,
            count_if(place <= {limit} AND row_no IS NULL) AS people)"""
        for limit in limits
    )
    return combined.agg(expr(f"array({counts_sql}) AS trials")).select(inline("trials"))


def find_deletion_anomalies(records: DataFrame, ids_to_delete: DataFrame) -> DataFrame:
    """Find the people, countries and genres that occur only in records whose ``show_id`` is in ``ids_to_delete``."""
    flagged = lookup_join(
        records,
        ids_to_delete.distinct().selectExpr("show_id", "true AS doomed"),
        "show_id",
    )
    # Give all retained records a null id so that they are deduplicated before the shuffle.
    members = (
        flagged.select(
            expr("IF(doomed, show_id, NULL) AS doomed_id"),
            *(
                tokens(*list_columns(table)).alias(entity)
                for entity, table in LIST_ENTITIES.items()
            ),
        )
        .unpivot("doomed_id", list(LIST_ENTITIES), "entity", "names")
        .select("doomed_id", "entity", explode("names").alias("member_name"))
        .distinct()
    )
    member_counts = members.groupBy("entity", "member_name").agg(
        count("doomed_id").alias("title_count"),
        expr("bool_or(doomed_id IS NULL) AS survives"),
    )
    return member_counts.filter("NOT survives").drop("survives")


def explode_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the four comma-separated list columns to first normal form, with one row per entry."""
    return explode_list_columns(read_keyed_records(spark, data_dir))


def catalog_filtered_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the titles partitioned by type, then read back recent family films and children's series."""
    partitioned = write_partitioned_by_type(
        read_keyed_records(spark, data_dir), new_scratch_path(spark, "titles-by-type")
    )
    return partitioned.filter(_FAMILY_TITLES_FILTER).drop("type_folder")


def head_rows_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles and people in the first 50, 5,000 and 100,000 rows."""
    return count_entities_by_limit(read_table(spark, data_dir, "raw_titles"))


def deletion_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension members that would be lost by deleting the requested titles from the flat file."""
    deletes = filter_edits(
        read_table(spark, data_dir, "catalog_edits"), "delete", "title"
    )
    return find_deletion_anomalies(
        read_keyed_records(spark, data_dir), deletes.selectExpr("old_name AS show_id")
    )
