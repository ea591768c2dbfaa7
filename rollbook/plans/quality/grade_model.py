"""Predict a grade level for students whose grade is missing or not recognized by the feeds.

The model is naive Bayes, with a student's half-year of birth and class names as features. Training is a
single aggregation and the weights stay in a DataFrame, so it scales to any number of distinct class names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import GRADE_CODES
from rollbook.functions.dates import parse_date
from rollbook.functions.text import normalize_for_matching
from rollbook.operators.holdout import build_holdout_condition
from rollbook.operators.joins import lookup_join
from rollbook.plans.roster.people import STUDENT_KEY
from rollbook.sources.tables import Roster
from rollbook.storage.delivery import report_score
from rollbook.storage.workspace import (
    materialize,
    with_size_stats,
    resolve_output_folder,
)

GRADES = list(GRADE_CODES)

# Pseudocount added to each feature, distributed according to the grade priors, to avoid overfitting rare features.
SMOOTHING = 4.0
# Log weights are summed as fixed-point integers (millionths) so the result does not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


def suggest_grades(roster: Roster) -> DataFrame:
    """Train the model and return each student's ``known_grade``, ``held_out`` flag and ``predicted_grade``."""
    dob = parse_date("details.dob")
    students_df = roster.students.select(
        *STUDENT_KEY,
        F.when(F.col("details.grade").isin(GRADES), F.col("details.grade")).alias(
            "known_grade"
        ),
        F.concat(
            F.lit("born "),
            F.year(dob),
            F.when(F.month(dob) > 6, " late").otherwise(" early"),
        ).alias("clue"),
    )
    is_labelled = F.isnotnull("known_grade")
    students_df = students_df.withColumn(
        "held_out",
        is_labelled
        & build_holdout_condition(students_df.where(is_labelled), STUDENT_KEY),
    )
    is_train = is_labelled & ~F.col("held_out")

    label_counts = dict(
        students_df.where(is_train).groupBy("known_grade").count().collect()
    )
    priors = [
        (label_counts.get(grade, 0) + 1) / (sum(label_counts.values()) + len(GRADES))
        for grade in GRADES
    ]

    class_features_df = roster.student_classes.select(
        *STUDENT_KEY,
        F.concat(F.lit("takes "), normalize_for_matching("class_name")).alias("clue"),
    )
    features_df = materialize(
        students_df.unionByName(
            lookup_join(
                class_features_df.distinct(), students_df.drop("clue"), STUDENT_KEY
            )
        )
    )
    weighted_df = lookup_join(
        features_df,
        with_size_stats(_compute_feature_weights(features_df.where(is_train), priors)),
        ["clue"],
        "left",
    )

    scores = F.array(
        *(
            F.coalesce(F.sum(F.col("evidence")[index]), F.lit(0))
            + _fixed_point_log(F.lit(prior))
            for index, prior in enumerate(priors)
        )
    )
    scored_df = weighted_df.groupBy(
        "student_id", "school_id", "known_grade", "held_out"
    ).agg(scores.alias("scores"))
    prediction = F.element_at(
        F.lit(GRADES), F.array_position("scores", F.array_max("scores")).cast("int")
    )
    return scored_df.withColumn(
        "predicted_grade", F.when(F.lit(bool(label_counts)), prediction)
    ).drop("scores")


def _compute_feature_weights(train_df: DataFrame, priors: list[float]) -> DataFrame:
    """Compute the fixed-point log of the smoothed lift, P(grade | feature) / P(grade), for each feature and grade."""
    lifts = [
        (F.count_if(F.col("known_grade") == grade) / prior + SMOOTHING)
        / (F.count("*") + SMOOTHING)
        for grade, prior in zip(GRADES, priors)
    ]
    return train_df.groupBy("clue").agg(
        F.array(*map(_fixed_point_log, lifts)).alias("evidence")
    )


def _fixed_point_log(ratio: Column) -> Column:
    return (F.log(ratio) * _FIXED_POINT_SCALE).cast("bigint")


def missing_grade_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a grade level for every student and report accuracy on the holdout set."""
    predictions_df = materialize(suggest_grades(Roster.read(spark, data_dir)))
    is_correct = (F.col("predicted_grade") == F.col("known_grade")).cast("int")
    report_score(
        predictions_df.where("held_out"),
        "accuracy",
        is_correct,
        resolve_output_folder(spark, output_dir, "grades"),
    )
    return predictions_df
