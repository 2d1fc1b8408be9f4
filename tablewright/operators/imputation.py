"""Impute a column's missing values with a model trained on the rows where it is populated.

Rows with a known value are split by position: every fifth row is held out for evaluation, and the rest
form the training set. The saved model is a Spark ML ``PipelineModel`` that takes the raw columns as input,
so later files need no preprocessing.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, desc, expr

from tablewright.errors import InputError
from tablewright.functions.text import string_literal
from tablewright.sources.filesystem import Location
from tablewright.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5

Stage = Estimator | Transformer


@dataclass(frozen=True)
class ImputationResult:
    """The predictions and evaluation metrics of a fitted imputer.

    Attributes:
        rows: the position column, ``split`` (``train``, ``test`` or ``missing``), ``known`` and ``predicted``.
        report: the test scores of the model and of a baseline that always predicts the training mean or mode.
    """

    rows: DataFrame
    report: dict[str, str | float | None]


def add_columns_stage(*expressions: str) -> SQLTransformer:
    """Create a pipeline stage that adds columns, each given as ``<SQL> AS <name>``."""
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")


def fit_regression(
    train_df: DataFrame,
    build_stages: Callable[[], Sequence[Stage]],
    min_value: float,
    max_value: float,
    fallback: float,
) -> PipelineModel:
    """Fit stages that estimate ``label`` as ``prediction``, clamping results between ``min_value`` and ``max_value``.

    Known values outside that range are invalid and excluded from training. If no rows remain, predict ``fallback``.
    """
    train_df = train_df.filter(col("known").between(min_value, max_value))
    if train_df.isEmpty():
        return PipelineModel([add_columns_stage(f"{fallback}D AS predicted")])
    # Round predictions because the last digits of a coefficient depend on task completion order.
    clamp_stage = add_columns_stage(
        f"least(greatest(round(nanvl(prediction, {fallback}D), 4), {min_value}D), {max_value}D) AS predicted"
    )
    return Pipeline(stages=[*build_stages(), clamp_stage]).fit(
        train_df.withColumn("label", col("known"))
    )


def fit_classification(
    train_df: DataFrame,
    build_stages: Callable[[], Sequence[Stage]],
    max_classes: int = 1_000,
) -> PipelineModel:
    """Fit stages that estimate the class index ``label`` as ``prediction``. With no training rows, predict null.

    Each distinct known value is a class, and all rows are used for training.

    Raises:
        InputError: if there are more than ``max_classes`` distinct values, as model size grows with the class count.
    """
    class_counts = (
        train_df.groupBy("known")
        .count()
        .orderBy(desc("count"), "known")
        .take(max_classes + 1)
    )
    if len(class_counts) > max_classes:
        raise InputError(
            f"the column to fill has more than {max_classes} values; clean it or raise max_classes"
        )
    classes = [string_literal(row.known) for row in class_counts]
    if len(classes) < 2:
        return PipelineModel(
            [
                add_columns_stage(
                    f"string({classes[0] if classes else 'NULL'}) AS predicted"
                )
            ]
        )
    classes_sql = f"array({', '.join(classes)})"
    decode_stage = add_columns_stage(f"{classes_sql}[int(prediction)] AS predicted")
    labelled_df = train_df.withColumn(
        "label", expr(f"array_position({classes_sql}, known) - 1D")
    )
    return Pipeline(stages=[*build_stages(), decode_stage]).fit(labelled_df)


def _evaluate_predictions(predictions_df: DataFrame) -> dict[str, str | float | None]:
    train_df = predictions_df.filter("split = 'train'")
    test_df = predictions_df.filter("split = 'test'")
    if dict(predictions_df.dtypes)["known"] == "string":
        metric = "accuracy"
        metric_template = "avg(int(known <=> {}))"
        baseline_df = (
            train_df.groupBy("known")
            .count()
            .orderBy(desc("count"), "known")
            .select("known")
            .limit(1)
        )
    else:
        metric = "mean_absolute_error"
        metric_template = "avg(abs(known - {}))"
        baseline_df = train_df.agg(avg("known"))
    metrics_df = test_df.withColumn("typical", baseline_df.scalar()).selectExpr(
        "count(*) AS test_rows",
        f"{metric_template.format('predicted')} AS model",
        f"{metric_template.format('typical')} AS baseline",
    )
    return {"metric": metric, **metrics_df.first().asDict()}


def fit_imputer(
    df: DataFrame,
    position_col: str,
    target: Column,
    feature_cols: Sequence[str],
    fit_model: Callable[[DataFrame], PipelineModel],
    output_path: str,
) -> ImputationResult:
    """Fit a model on the ``feature_cols`` of the training split, then predict for every row.

    Held-out rows are never passed to ``fit_model``. The model is saved to ``<output_path>/model``, which must
    not already exist, and its test metrics to ``<output_path>/report.json``.
    """
    spark = df.sparkSession
    holdout_condition = f"{position_col} % {HOLD_OUT_EVERY} = 0"
    split_sql = f"CASE WHEN known IS NULL THEN 'missing' WHEN {holdout_condition} THEN 'test' ELSE 'train' END"
    examples_df = df.select(
        position_col, target.alias("known"), *feature_cols
    ).withColumn("split", expr(split_sql))
    model = fit_model(
        examples_df.filter("split = 'train'").select("known", *feature_cols)
    )

    def predict_and_evaluate() -> ImputationResult:
        predictions_df = materialize(
            model.transform(examples_df).select(
                position_col, "split", "known", "predicted"
            )
        )
        return ImputationResult(predictions_df, _evaluate_predictions(predictions_df))

    result = run_concurrently(
        spark,
        {
            "save": lambda: model.save(f"{output_path}/model"),
            "score": predict_and_evaluate,
        },
    )["score"]
    Location(spark, f"{output_path}/report.json").create_json(result.report)
    log.info("model saved to %s: %s", output_path, result.report)
    return result


def apply_saved_imputer(
    df: DataFrame, output_path: str, prediction_col: str = "predicted"
) -> DataFrame:
    """Add predictions from the model that ``fit_imputer`` saved under ``output_path``, without retraining."""
    predictions_df = PipelineModel.load(f"{output_path}/model").transform(df)
    return predictions_df.select(*df.columns, col("predicted").alias(prediction_col))
