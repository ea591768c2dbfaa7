"""Data quality notices for a job's input: rejected schools, quarantined rows and warnings.

Bad data never fails a job and is never dropped silently. Each run writes its notices as CSV to a new
subfolder of ``notices`` next to its output, so notices from previous runs remain as an audit trail.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import ColumnOrName, as_column, null_string
from rollbook.operators.keyed import union_by_name
from rollbook.storage.csv_writer import write_csv
from rollbook.storage.filesystem import (
    list_completed_folders,
    join,
    mark_done,
    unique_name,
)

log = logging.getLogger(__name__)

NOTICES_FOLDER = "notices"
NOTICE_SCHEMA = (
    "school_id bigint, outcome string, reason string, subject string, detail string"
)


class Outcome(StrEnum):
    """How the subject of a notice was handled."""

    REFUSED = "refused"
    QUARANTINED = "quarantined"
    SKIPPED = "skipped"
    WARNING = "warning"


def build_notices(
    df: DataFrame,
    outcome: Outcome | Column,
    reason: str | Column,
    subject: ColumnOrName = "school_id",
    detail: ColumnOrName | None = None,
) -> DataFrame:
    """Build one notice per row. ``subject`` identifies the school, person or record; ``detail`` holds the data."""
    return df.select(
        "school_id",
        F.lit(outcome).alias("outcome"),
        F.lit(reason).alias("reason"),
        as_column(subject).cast("string").alias("subject"),
        (null_string() if detail is None else as_column(detail).cast("string")).alias(
            "detail"
        ),
    )


def write_notices(notices: Iterable[DataFrame], output_dir: str) -> None:
    notices_df = union_by_name(notices)
    run_dir = join(output_dir, NOTICES_FOLDER, unique_name())
    write_csv(notices_df, run_dir)
    mark_done(notices_df.sparkSession, run_dir)
    log.info("Notices of this run are in %s", run_dir)


def read_notices(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the notices from the latest completed run in ``output_dir``."""
    run_dirs = list_completed_folders(spark, join(output_dir, NOTICES_FOLDER))
    if not run_dirs:
        raise FileNotFoundError(f"no run has filed notices in {output_dir}")
    return spark.read.csv(
        run_dirs[-1], NOTICE_SCHEMA, header=True, escape='"', multiLine=True
    )
