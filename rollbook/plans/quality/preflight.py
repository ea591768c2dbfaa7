"""Notice summaries for feed dry runs and completed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.operators.keyed import union_by_name
from rollbook.plans.feeds import v21
from rollbook.sources.tables import Roster, SchoolIds
from rollbook.storage.notices import Outcome, read_notices


def summarize_notices(notices: DataFrame, strict: bool = False) -> DataFrame:
    """Count notices by school, outcome and reason. With ``strict``, raise on any refused or quarantined record."""
    if strict and (
        rejected := notices.where(
            F.col("outcome").isin(Outcome.REFUSED, Outcome.QUARANTINED)
        ).first()
    ):
        raise ValueError(
            f"{rejected.subject} of school {rejected.school_id} is {rejected.outcome}: {rejected.reason}"
        )
    return notices.groupBy("school_id", "outcome", "reason").agg(
        F.count("*").alias("notices"), F.min("subject").alias("example")
    )


def feed_preflight(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Summarize the v2.1 feed's notices without writing it. With ``strict``, raise on any rejected record."""
    return summarize_notices(
        union_by_name(
            v21.build_feed_notices(Roster.read(spark, data_dir, schools), site)
        ),
        strict,
    )


def job_notices(
    spark: SparkSession, output_dir: str, *, strict: bool = False
) -> DataFrame:
    """Summarize notices from the last job to write ``output_dir``. With ``strict``, raise on any rejected record."""
    return summarize_notices(read_notices(spark, output_dir), strict)
