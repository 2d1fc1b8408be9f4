"""Impute missing or invalid audience ratings."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tablewright.functions.text import tokens_sql, trim_sql, trim_whitespace
from tablewright.operators.cleaning import drop_null_keys
from tablewright.operators.imputation import (
    ImputationResult,
    Stage,
    add_columns_stage,
    fit_classification,
    fit_imputer,
)
from tablewright.plans.catalog.schema import RATING_LABELS
from tablewright.sources.tables import read_table
from tablewright.workspace import new_scratch_path

_FEATURE_COLUMNS = ("show_type", "listed_in", "description")
_NUM_HASH_FEATURES = 1 << 14


def _build_stages() -> list[Stage]:
    type_term = f"concat('type:', coalesce({trim_sql('show_type')}, ''))"
    genre_terms = f"transform({tokens_sql('listed_in')}, _genre -> concat({type_term}, ':', _genre))"
    description_terms = r"array_distinct(regexp_extract_all(lower(coalesce(description, '')), r'\p{L}+', 0))"
    return [
        add_columns_stage(
            f"concat(array({type_term}), {genre_terms}, {description_terms}) AS terms"
        ),
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        NaiveBayes(modelType="multinomial"),
    ]


def _fit_rating_model(train: DataFrame) -> PipelineModel:
    return fit_classification(train, _build_stages)


def impute_ratings(raw: DataFrame, output: str) -> ImputationResult:
    """Predict a rating for each record with a ``show_id``, saving the model and holdout accuracy under ``output``."""
    rating = trim_whitespace("rating")
    label = when(rating.isin(*RATING_LABELS), rating)
    return fit_imputer(
        drop_null_keys(raw, "show_id"),
        "row_no",
        label,
        _FEATURE_COLUMNS,
        _fit_rating_model,
        output,
    )


def learned_rating_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's known rating and the rating predicted from its type, genres and description."""
    result = impute_ratings(
        read_table(spark, data_dir, "raw_titles"),
        new_scratch_path(spark, "rating-model"),
    )
    return result.rows.toDF("row_no", "split", "known_rating", "predicted_rating")
