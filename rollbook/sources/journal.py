"""Checkpoint a crawl's replies so that an interrupted crawl can resume with only the pending requests."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import null_safe_join
from rollbook.sources.replies import validate_replies, add_digest
from rollbook.sources.service import REQUEST_KEYS, ReplySource
from rollbook.sources.tables import TABLE_SCHEMAS
from rollbook.storage.filesystem import (
    list_completed_folders,
    is_done,
    join,
    mark_done,
    list_subfolders,
    utc_timestamp,
    unique_name,
)

JOURNAL_LABEL = "crawl"
_SCHEMA = (
    f"{TABLE_SCHEMAS['api_replies']}, usable boolean, typed_body string, digest binary"
)


@dataclass(frozen=True)
class Journal:
    """A checkpoint directory with one subdirectory per crawl stage, each with one Parquet table per batch of replies.

    A batch is committed once it is marked done. Replies are persisted before they are read, so downstream steps and
    executor loss never trigger repeat API calls. Backoffs requested by the API are stored alongside them.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def unfinished(
        cls, spark: SparkSession, parent_dir: str, max_age: timedelta
    ) -> Journal | None:
        """Return the latest journal in ``parent_dir`` if it is still open and was started within ``max_age``."""
        cutoff_name = f"{JOURNAL_LABEL}-{utc_timestamp(max_age)}"
        for folder in list_subfolders(spark, parent_dir)[-1:]:
            if posixpath.basename(folder) > cutoff_name and not is_done(spark, folder):
                return cls(spark, folder)
        return None

    def continued(self, pulls_df: DataFrame) -> DataFrame:
        """Return one pull per school, reusing the ``pull_id`` of any pull already started in this journal."""
        started_df = (
            self._read(self._portions("roots"))
            .groupBy("school_id")
            .agg(F.max("pull_id").alias("begun"))
        )
        pull_id = F.coalesce("begun", "pull_id").alias("pull_id")
        return pulls_df.join(started_df, "school_id", "left").select(
            "school_id", pull_id
        )

    def fetch(
        self,
        source: ReplySource,
        requests_df: DataFrame,
        stage: str,
        entities: Sequence[str],
    ) -> DataFrame:
        """Return all replies for ``entities``, validated and with digests. Only pending requests are sent."""
        pending_df = requests_df
        existing_paths = self._portions(stage)
        if existing_paths:
            completed_df = (
                self._read(existing_paths).where("usable").select(*REQUEST_KEYS)
            )
            pending_df = null_safe_join(
                requests_df, completed_df, REQUEST_KEYS, "left_anti"
            )
        new_paths = []
        for replies_df in source.answer(pending_df, join(self.folder, "waits")):
            new_paths.append(join(self.folder, stage, unique_name()))
            add_digest(
                validate_replies(replies_df.where(F.col("entity").isin(*entities)))
            ).write.parquet(new_paths[-1])
            mark_done(self.spark, new_paths[-1])
        replies_df = self._read(existing_paths + new_paths)
        return (
            null_safe_join(replies_df, requests_df, REQUEST_KEYS, "left_semi")
            if existing_paths
            else replies_df
        )

    def close(self) -> None:
        """Mark the crawl as complete so that later runs do not resume from it."""
        mark_done(self.spark, self.folder)

    def _portions(self, stage: str) -> list[str]:
        return list_completed_folders(self.spark, join(self.folder, stage))

    def _read(self, batch_paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(*batch_paths)
