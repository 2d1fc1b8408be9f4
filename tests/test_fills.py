"""Tests that imputation models beat their baselines on held-out rows and are never trained on those rows."""

import json
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import expr

from tablewright.errors import InputError
from tablewright.operators.imputation import apply_saved_imputer, fit_classification
from tablewright.plans.catalog.fills import learned_rating_fill
from tablewright.plans.hospital.fills import (
    impute_ages,
    impute_body_systems,
    learned_age_fill,
    learned_specialty_fill,
)
from tablewright.sources.tables import read_table
from tests.support import to_multiset, create_input_df, read_rows


def filter_by_split(rows, split):
    return [
        (label, prediction)
        for _, row_split, label, prediction in rows
        if row_split == split
    ]


def test_age_imputer_beats_mean_baseline_and_stays_in_range_on_dirty_data(
    spark, dirty_dir
):
    rows = learned_age_fill(spark, dirty_dir).collect()
    train, test = (
        [pair for pair in filter_by_split(rows, split) if pair[0] <= 130]
        for split in ("train", "test")
    )
    mean_age = mean(label for label, _ in train)

    assert len(rows) == len(read_rows(dirty_dir, "raw_encounters"))
    assert all(0 <= row.predicted_age <= 130 for row in rows)
    assert mean(abs(label - prediction) for label, prediction in test) <= 0.75 * mean(
        abs(label - mean_age) for label, _ in test
    )


@pytest.mark.parametrize(
    ("query", "margin"), [(learned_specialty_fill, 0.25), (learned_rating_fill, 0.15)]
)
def test_classifiers_beat_majority_class_baseline(
    spark, larger_sample_dir, query, margin
):
    rows = query(spark, larger_sample_dir).collect()
    class_counts = Counter(label for label, _ in filter_by_split(rows, "train"))
    test = filter_by_split(rows, "test")
    ((majority_class, _),) = class_counts.most_common(1)

    assert {row[3] for row in rows} <= class_counts.keys()
    assert (
        mean(label == prediction for label, prediction in test)
        >= mean(label == majority_class for label, _ in test) + margin
    )


def test_saved_model_reproduces_predictions_and_held_out_labels_do_not_leak(
    spark, sample_dir, tmp_path
):
    encounters_df = read_table(spark, sample_dir, "raw_encounters")
    result = impute_ages(encounters_df, str(tmp_path / "a"))
    altered_result = impute_ages(
        encounters_df.withColumn("age", expr("IF(row_no % 5 = 0, 1, age)")),
        str(tmp_path / "b"),
    )
    reloaded_df = apply_saved_imputer(encounters_df.drop("age"), str(tmp_path / "a"))

    predictions = to_multiset(result.rows.select("row_no", "predicted"))
    assert to_multiset(altered_result.rows.select("row_no", "predicted")) == predictions
    assert to_multiset(reloaded_df.select("row_no", "predicted")) == predictions
    report = json.loads((tmp_path / "a" / "report.json").read_text())
    assert report["model"] == pytest.approx(
        mean(
            abs(label - prediction)
            for label, prediction in filter_by_split(result.rows.collect(), "test")
        )
    )
    assert report["model"] < report["baseline"]


def test_out_of_range_training_ages_do_not_degrade_model(spark, sample_dir, tmp_path):
    invalid_age_expr = (
        "CASE row_no WHEN 1 THEN 1e30 WHEN 2 THEN double('-inf') ELSE age END"
    )
    encounters_df = read_table(spark, sample_dir, "raw_encounters").withColumn(
        "age", expr(invalid_age_expr)
    )

    assert impute_ages(encounters_df, str(tmp_path)).report["model"] < 10


@pytest.mark.parametrize(
    ("row_no", "age", "system"),
    [(5, 40, None), (1, 70, "Heart")],
    ids=["no rows", "one row"],
)
def test_handles_insufficient_training_data(spark, tmp_path, row_no, age, system):
    rows = [
        {"row_no": row_no, "age": 70.0, "apache_3j_bodysystem": " Heart"},
        {"row_no": 2},
    ]
    encounters_df = create_input_df(spark, "raw_encounters", rows)

    assert {
        row.predicted
        for row in impute_ages(encounters_df, str(tmp_path / "a")).rows.collect()
    } == {age}
    assert {
        row.predicted
        for row in impute_body_systems(
            encounters_df, str(tmp_path / "b")
        ).rows.collect()
    } == {system}


def test_too_many_classes_raises_instead_of_dropping_classes(spark):
    with pytest.raises(InputError, match="more than 1000 values"):
        fit_classification(spark.range(1_001).selectExpr("string(id) AS known"), list)
