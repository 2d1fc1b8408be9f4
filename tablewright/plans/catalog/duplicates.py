"""Near-duplicate detection for people and titles."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tablewright.functions.text import folded
from tablewright.operators.grouping import majority_vote
from tablewright.operators.joins import lookup_join
from tablewright.operators.lists import explode_all_tokens, explode_list
from tablewright.operators.similarity import jaccard_similarity_join
from tablewright.plans.catalog.normalize import read_keyed_records
from tablewright.plans.catalog.schema import PEOPLE, list_columns
from tablewright.workspace import materialize

CAST_SIMILARITY_THRESHOLD = Fraction(4, 5)
MIN_CAST_SIZE = 4


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Return names that differ only in case or accents, with the most credited spelling as the canonical name."""
    credit_counts = (
        explode_all_tokens(records, list_columns(PEOPLE), "nombre_completo")
        .groupBy("nombre_completo")
        .count()
    )
    names = materialize(
        credit_counts.toDF("nombre_completo", "credits").withColumn(
            "folded", folded("nombre_completo")
        )
    )
    groups = names.groupBy("folded").agg(
        majority_vote("nombre_completo", "credits").alias("canonical_name"),
        count("*").alias("spellings"),
    )
    variants = lookup_join(names, groups.filter("spellings > 1"), "folded", "inner")
    return variants.select("nombre_completo", "canonical_name", "credits", "spellings")


def find_titles_with_similar_casts(
    records: DataFrame,
    threshold: Fraction = CAST_SIMILARITY_THRESHOLD,
    min_cast_size: int = MIN_CAST_SIZE,
) -> DataFrame:
    """Return all pairs of titles whose casts have a Jaccard similarity of at least ``threshold``."""
    casts = explode_list(records, "cast_names", ["show_id"]).select("show_id", "token")
    return jaccard_similarity_join(casts, threshold, min_cast_size).selectExpr(
        "item_a AS show_id_a",
        "item_b AS show_id_b",
        "int(in_both) AS shared_names",
        "int(in_either) AS all_names",
    )


def person_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people entered under multiple spellings and choose a canonical name for each."""
    return find_spelling_variants(read_keyed_records(spark, data_dir))


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate titles with different ids, based on cast similarity."""
    return find_titles_with_similar_casts(read_keyed_records(spark, data_dir))
