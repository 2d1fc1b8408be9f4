"""Model-based imputation of encounter age and body system, instead of the defaults (40 and general medicine).

Both models are fitted from aggregate statistics in a single pass, with no iterative optimization.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif

from tablewright.functions.text import trim_sql, trim_whitespace
from tablewright.operators.imputation import (
    ImputationResult,
    Stage,
    add_columns_stage,
    fit_classification,
    fit_regression,
    fit_imputer,
)
from tablewright.plans.hospital.normalize import FILL_VALUES
from tablewright.sources.tables import read_table
from tablewright.workspace import new_scratch_path

# Physically possible range of each measurement. Out-of-range values, such as a risk of -1, are treated as missing.
MEASUREMENT_RANGES = {
    "weight_kg": (0, 700),
    "heart_rate": (0, 400),
    "mean_pressure": (0, 400),
    "resp_rate": (0, 150),
    "temp_c": (10, 50),
    "creatinine": (0, 50),
    "risk_prob": (0, 1),
}
AGE_RANGE = (0, 130)

_IMPUTED_COLUMNS = [f"{name}_filled" for name in MEASUREMENT_RANGES]


def _mean_imputation_exprs(train: DataFrame) -> list[str]:
    """Return SQL expressions that replace missing or out-of-range measurements with the training set mean."""
    valid_exprs = [
        f"IF({name} BETWEEN {low} AND {high}, {name}, NULL)"
        for name, (low, high) in MEASUREMENT_RANGES.items()
    ]
    means = train.selectExpr(
        *(f"coalesce(avg({expr}), 0)" for expr in valid_exprs)
    ).first()
    return [
        f"coalesce({expr}, {mean:.6f}D) AS {name}"
        for expr, mean, name in zip(valid_exprs, means, _IMPUTED_COLUMNS)
    ]


def _fit_age_model(train: DataFrame) -> PipelineModel:
    """Fit a linear regression on the measurements, with an offset per body system since illness also affects them."""

    def build_stages() -> list[Stage]:
        system_expr = f"coalesce({trim_sql('apache_3j_bodysystem')}, '')"
        return [
            # Hash each body system twice so that two systems remain distinguishable if one hash bucket collides.
            add_columns_stage(
                *_mean_imputation_exprs(train),
                f"array({system_expr}, concat({system_expr}, '#')) AS system_terms",
            ),
            HashingTF(
                inputCol="system_terms", outputCol="system_vector", numFeatures=128
            ),
            VectorAssembler(
                inputCols=[*_IMPUTED_COLUMNS, "system_vector"], outputCol="features"
            ),
            LinearRegression(solver="normal", regParam=0.01),
        ]

    return fit_regression(train, build_stages, *AGE_RANGE, fallback=FILL_VALUES["age"])


def _fit_body_system_model(train: DataFrame) -> PipelineModel:
    """Fit a Gaussian naive Bayes classifier, which models the distribution of measurements per body system."""

    def build_stages() -> list[Stage]:
        return [
            add_columns_stage(*_mean_imputation_exprs(train)),
            VectorAssembler(inputCols=_IMPUTED_COLUMNS, outputCol="features"),
            NaiveBayes(modelType="gaussian"),
        ]

    return fit_classification(train, build_stages)


def impute_ages(encounters: DataFrame, output_dir: str) -> ImputationResult:
    """Predict every encounter's age, saving the model and its holdout error under ``output_dir``."""
    feature_columns = [*MEASUREMENT_RANGES, "apache_3j_bodysystem"]
    return fit_imputer(
        encounters,
        "row_no",
        F.expr("nanvl(age, NULL)"),
        feature_columns,
        _fit_age_model,
        output_dir,
    )


def impute_body_systems(encounters: DataFrame, output_dir: str) -> ImputationResult:
    """Predict every encounter's body system, saving the model and its holdout accuracy under ``output_dir``."""
    label = nullif(trim_whitespace("apache_3j_bodysystem"), lit(""))
    return fit_imputer(
        encounters,
        "row_no",
        label,
        list(MEASUREMENT_RANGES),
        _fit_body_system_model,
        output_dir,
    )


def learned_age_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed and predicted age for each encounter."""
    result = impute_ages(
        read_table(spark, data_dir, "raw_encounters"),
        new_scratch_path(spark, "age-model"),
    )
    return result.rows.toDF("row_no", "split", "known_age", "predicted_age")


def learned_specialty_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed and predicted body system for each encounter."""
    result = impute_body_systems(
        read_table(spark, data_dir, "raw_encounters"),
        new_scratch_path(spark, "system-model"),
    )
    return result.rows.toDF("row_no", "split", "known_system", "predicted_system")
