"""Aggregate reports over the normalized catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, count_if, expr, lit

from tablewright.operators.joins import lookup_join
from tablewright.plans.catalog.normalize import normalized_tables
from tablewright.plans.catalog.schema import (
    COUNTRIES,
    GENRES,
    PEOPLE,
    TITLE_CAST,
    TITLE_COUNTRIES,
    TITLE_DIRECTORS,
    TITLE_GENRES,
    TITLES,
)
from tablewright.schema import Tables
from tablewright.workspace import materialize, materialize_all


def build_filmographies(tables: Tables) -> DataFrame:
    """Count each person's titles as director, actor, both and lead actor, with the range of valid release years."""
    directed = tables[TITLE_DIRECTORS.name].withColumn("directs", lit(True))
    acted = tables[TITLE_CAST.name].withColumn("acts", lit(True))
    years = (
        tables[TITLES.name]
        .filter(TITLES["anio_estreno"].check)
        .select(TITLES.id, "anio_estreno")
    )
    join_inputs = {
        "credits": directed.unionByName(acted, allowMissingColumns=True),
        "years": years,
    }
    credits, years = materialize_all(years.sparkSession, join_inputs).values()
    person_titles = (
        lookup_join(credits, years, TITLES.id)
        .groupBy(PEOPLE.id, TITLES.id)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("directs", "acts", "orden_credito", "anio_estreno")
            )
        )
    )
    person_stats = person_titles.groupBy(PEOPLE.id).agg(
        expr("count_if(directs) AS directed"),
        expr("count_if(acts) AS acted"),
        expr("count_if(directs AND acts) AS both_roles"),
        expr("count_if(orden_credito = 1) AS lead_roles"),
        F.min("anio_estreno").alias("first_year"),
        F.max("anio_estreno").alias("last_year"),
    )
    return tables[PEOPLE.name].join(person_stats, PEOPLE.id).drop(PEOPLE.id)


def _encode_bitsets(bridge: DataFrame, id_column: str, prefix: str) -> DataFrame:
    """Encode each title's member ids as 64-bit masks in ``<prefix>_bits``, indexed by ``<prefix>_word``."""
    grouped = bridge.groupBy(
        TITLES.id, expr(f"shiftright({id_column}, 6) AS {prefix}_word")
    )
    return grouped.agg(
        expr(f"bit_or(shiftleft(1L, int({id_column} & 63))) AS {prefix}_bits")
    )


def _decode_bitsets(df: DataFrame, prefix: str, id_column: str) -> DataFrame:
    set_bits = df.withColumn("bit", expr("explode(sequence(0, 63))")).filter(
        f"bit_get({prefix}_bits, bit) = 1"
    )
    return set_bits.withColumn(id_column, expr(f"{prefix}_word * 64 + bit")).drop("bit")


def aggregate_by_genre_and_country(tables: Tables) -> DataFrame:
    """Count titles, coproductions and distinct actors per genre and production country.

    Genres and countries are encoded as bitsets to avoid fan-out in the join with the cast bridge table. The bitsets
    are decoded only after being deduplicated per actor, and the exploded rows are never shuffled.
    """
    inputs = {
        "countries": _encode_bitsets(
            tables[TITLE_COUNTRIES.name], COUNTRIES.id, "country"
        ),
        "genres": _encode_bitsets(tables[TITLE_GENRES.name], GENRES.id, "genre"),
        "cast": tables[TITLE_CAST.name].select(*TITLE_CAST.key),
    }
    countries, genres, cast = materialize_all(
        inputs["cast"].sparkSession, inputs
    ).values()
    coproduction_flags = countries.groupBy(TITLES.id).agg(
        expr("sum(bit_count(country_bits)) > 1 AS coproduced")
    )
    titles = materialize(
        countries.join(coproduction_flags, TITLES.id).join(genres, TITLES.id)
    )

    actor_bitsets = (
        lookup_join(cast, titles, TITLES.id, "inner")
        .drop(TITLES.id, "coproduced")
        .distinct()
        .repartition(PEOPLE.id)
    )
    actor_groups = _decode_bitsets(actor_bitsets, "country", COUNTRIES.id).groupBy(
        PEOPLE.id, COUNTRIES.id, "genre_word"
    )
    # Pre-aggregate titles and actors by genre bitset before decoding the genres.
    partial_counts = (
        _decode_bitsets(titles, "country", COUNTRIES.id)
        .unionByName(
            actor_groups.agg(bit_or("genre_bits").alias("genre_bits")),
            allowMissingColumns=True,
        )
        .groupBy(COUNTRIES.id, "genre_word", "genre_bits")
        .agg(
            count(TITLES.id).alias("title_count"),
            count_if("coproduced").alias("coproduction_count"),
            count(PEOPLE.id).alias("actor_count"),
        )
    )
    totals = _decode_bitsets(partial_counts, "genre", GENRES.id).groupBy(
        COUNTRIES.id, GENRES.id
    )
    totals = totals.agg(
        *(
            F.sum(name).alias(name)
            for name in ("title_count", "coproduction_count", "actor_count")
        )
    )
    totals = lookup_join(
        totals, tables[GENRES.name].toDF(GENRES.id, "genre"), GENRES.id
    )
    totals = lookup_join(
        totals, tables[COUNTRIES.name].toDF(COUNTRIES.id, "country"), COUNTRIES.id
    )
    return totals.select(
        "genre", "country", "title_count", "coproduction_count", "actor_count"
    )


def person_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each person's directing and acting credits."""
    return build_filmographies(
        normalized_tables(spark, data_dir, PEOPLE, TITLES, TITLE_DIRECTORS, TITLE_CAST)
    )


def genre_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct titles and actors per genre and production country."""
    required_tables = (GENRES, COUNTRIES, TITLE_GENRES, TITLE_COUNTRIES, TITLE_CAST)
    return aggregate_by_genre_and_country(
        normalized_tables(spark, data_dir, *required_tables)
    )
