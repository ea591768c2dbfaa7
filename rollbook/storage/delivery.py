"""Publish job output along with its notices and evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rollbook.operators.joins import find_unreferenced_rows
from rollbook.session import run_concurrently
from rollbook.sources.tables import SchoolIds, filter_by_schools
from rollbook.storage.csv_writer import (
    SchoolFile,
    parse_file_stem,
    write_csv,
    write_school_files,
)
from rollbook.storage.filesystem import (
    list_completed_folders,
    join,
    mark_done,
    parent_of,
    unique_name,
)
from rollbook.storage.notices import Outcome, build_notices, write_notices

log = logging.getLogger(__name__)

MANIFESTS_FOLDER = "manifests"


def write_result(df: DataFrame, notices: Iterable[DataFrame], path: str) -> None:
    """Write a result as CSV to ``path``, and write its notices under the parent folder."""
    run_concurrently(
        df.sparkSession,
        lambda: write_csv(df, path),
        lambda: write_notices(notices, parent_of(path)),
    )


def publish_school_files(
    files: Sequence[SchoolFile],
    schools: DataFrame,
    notices: Iterable[DataFrame],
    output_dir: str,
    school_ids: SchoolIds = None,
) -> DataFrame:
    """Write each school's files and the run's notices, and return the manifest of written files.

    The manifest is stored under ``manifests``. If a previous run wrote these files for a school in ``school_ids``
    that has no output in this run, they are left in place and reported as stale.
    """
    spark = schools.sparkSession
    manifests_dir = join(output_dir, MANIFESTS_FOLDER)
    notices = list(notices)
    if previous_manifests := list_completed_folders(spark, manifests_dir):
        previous_df = filter_by_schools(
            parse_file_stem(spark.read.parquet(*previous_manifests)), school_ids
        )
        matching_df = previous_df.where(
            F.col("file_name").isin([file.name for file in files])
        )
        stale_df = find_unreferenced_rows(
            matching_df.select("school_id", "file_path").distinct(),
            schools,
            ["school_id"],
        )
        notices.append(
            build_notices(stale_df, Outcome.WARNING, "stale_file", "file_path")
        )

    manifest_path = join(manifests_dir, unique_name())
    manifest_df, _ = run_concurrently(
        spark,
        lambda: write_school_files(files, schools, output_dir, manifest_path),
        lambda: write_notices(notices, output_dir),
    )
    mark_done(spark, manifest_path)
    return manifest_df


def report_score(
    holdout_df: DataFrame, metric: str, row_score: Column, output_dir: str
) -> None:
    """Log the mean of ``row_score`` over the holdout set and write it under ``<output_dir>/scores``."""
    observation = Observation()
    score_df = holdout_df.agg(
        F.lit(metric).alias("measure"),
        F.avg(row_score).alias("value"),
        F.count("*").alias("rows"),
    )
    observed_df = score_df.observe(
        observation, F.max("value").alias("value"), F.max("rows").alias("rows")
    )
    write_csv(observed_df, join(output_dir, "scores", unique_name()))
    log.info(
        "Held-out %s: %s over %s rows",
        metric,
        observation.get["value"],
        observation.get["rows"],
    )
