"""Predict provisional percentiles for preliminary results with a model trained on final results.

Percentiles never decrease as points increase, so an isotonic regression is fitted per level. Totals have at
most three digits, so each level's training data aggregates to under a thousand means regardless of input size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.scores import parse_unsigned_int
from rollbook.functions.text import null_string
from rollbook.operators.holdout import build_holdout_condition
from rollbook.operators.joins import lookup_join
from rollbook.plans.exams.analysis import load_attended_exams
from rollbook.session import register_module_by_value
from rollbook.storage.delivery import report_score
from rollbook.storage.workspace import materialize, resolve_output_folder

register_module_by_value(__name__)

MAX_POINTS = 999
POOLED_PRIOR_WEIGHT = 20.0


def predict_percentiles(
    results: DataFrame, prior_weight: float = POOLED_PRIOR_WEIGHT
) -> DataFrame:
    """Add ``held_out`` and ``predicted_percentile`` to results with ``Level``, ``points`` and a nullable label.

    Each prediction is a weighted average of the level's curve and the pooled curve for all levels. The level's
    curve is weighted by its number of training examples, and the pooled curve by ``prior_weight``.
    """
    is_labelled = F.isnotnull("known_percentile")
    is_held_out = build_holdout_condition(
        results.where(is_labelled), ["file_path", "row_no"]
    )
    results = results.withColumn("held_out", is_labelled & is_held_out)

    curves = materialize(_fit_curves(results.where(is_labelled & ~F.col("held_out"))))
    pooled = curves.where(F.isnull("Level")).select(
        "points", F.col("percentile").alias("pooled")
    )
    predicted = lookup_join(
        lookup_join(results, curves, ["Level", "points"], "left"),
        pooled,
        ["points"],
        "left",
    )
    level_weight = F.col("examples") / (F.col("examples") + prior_weight)
    blended = level_weight * F.col("percentile") + (1 - level_weight) * F.col("pooled")
    return predicted.select(
        *results.columns, F.coalesce(blended, "pooled").alias("predicted_percentile")
    )


def _fit_curves(training_data: DataFrame) -> DataFrame:
    """Fit a points-to-percentile curve per level, plus a pooled curve for all levels with a null ``Level``."""
    level_and_pooled = F.explode(F.array_distinct(F.array("Level", null_string())))
    point_stats = (
        training_data.withColumn("Level", level_and_pooled)
        .groupBy("Level", "points")
        .agg(F.sum("known_percentile").alias("total"), F.count("*").alias("examples"))
    )
    levels = point_stats.groupBy("Level").agg(
        F.sort_array(F.collect_list(F.array("points", "total", "examples"))).alias(
            "means"
        ),
        F.sum("examples").alias("examples"),
    )
    curve = F.arrow_udf(_fit_isotonic_curves, "array<double>")("means")
    return levels.select(
        "Level", "examples", F.posexplode(curve).alias("points", "percentile")
    )


def _fit_isotonic_curves(levels: pa.Array) -> pa.Array:
    return pa.array(
        [_fit_isotonic_curve(point_stats) for point_stats in levels.to_pylist()],
        pa.list_(pa.float64()),
    )


def _fit_isotonic_curve(point_stats: list[list[int]]) -> np.ndarray:
    """Run the pool adjacent violators algorithm (PAVA), then interpolate between the block centroids."""
    blocks: list[np.ndarray] = []
    for points, label_sum, count in point_stats:
        block = np.array([points * count, label_sum, count], dtype=float)
        while blocks and blocks[-1][1] / blocks[-1][2] > block[1] / block[2]:
            block += blocks.pop()
        blocks.append(block)
    weighted_points, label_sums, counts = np.array(blocks).T
    return np.interp(
        np.arange(MAX_POINTS + 1), weighted_points / counts, label_sums / counts
    )


def exam_percentile_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a percentile for every result and report the mean absolute error on held-out final results."""
    label = F.when(
        F.col("report_kind") == "final", parse_unsigned_int("Percentile", max_digits=2)
    )
    results = load_attended_exams(spark, data_dir).select(
        "file_path",
        "row_no",
        "report_kind",
        "Level",
        "points",
        label.alias("known_percentile"),
    )
    predictions = predict_percentiles(materialize(results))
    absolute_error = F.abs(F.col("predicted_percentile") - F.col("known_percentile"))
    folder = resolve_output_folder(spark, output_dir, "percentiles")
    report_score(
        predictions.where("held_out"), "mean_absolute_error", absolute_error, folder
    )
    return predictions
