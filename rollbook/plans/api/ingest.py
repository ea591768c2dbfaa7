"""Ingest live or recorded REST API replies into a cached snapshot, and build feeds and roster tables from it."""

from __future__ import annotations

import logging
import math
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.operators.joins import find_unreferenced_rows
from rollbook.plans.api.stored_layout import (
    DuplicatePolicy,
    materialize_roster,
    get_or_create_roster_folder,
    snapshot_to_roster,
)
from rollbook.plans.directory.account_list import build_account_list, write_account_list
from rollbook.plans.feeds import classic, v21
from rollbook.plans.quality.rules import validate
from rollbook.plans.reports.registration import write_registrations
from rollbook.plans.roster.schools import get_sole_principals
from rollbook.sources.cache import (
    RETAINED_SNAPSHOTS,
    SnapshotCache,
    refresh_cached_snapshot,
)
from rollbook.sources.crawl import crawl
from rollbook.sources.service import (
    HttpTransport,
    LiveService,
    RecordedReplySource,
    ReplySource,
)
from rollbook.sources.snapshot import Snapshot
from rollbook.sources.tables import Roster, SchoolIds, filter_by_schools
from rollbook.sources.written_files import read_written_lines, read_written_rows
from rollbook.storage.filesystem import get_folder_size_bytes, join, unique_name
from rollbook.storage.notices import Outcome, build_notices, write_notices
from rollbook.storage.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

TOKEN_ENV_VAR = "ROLLBOOK_API_TOKEN"
# Replaces the teacher password in previews of the classic feed.
PLACEHOLDER_PASSWORD = "example-only"


def _build_incomplete_pull_notices(
    source: ReplySource, snapshot: Snapshot
) -> DataFrame:
    missing_schools = find_unreferenced_rows(
        source.schools(), snapshot.schools(), ["school_id"]
    )
    return build_notices(missing_schools, Outcome.REFUSED, "no_complete_pull")


def write_feed_from_source(
    spark: SparkSession,
    source: ReplySource,
    output_dir: str | None,
    cache_dir: str | None,
    reload: bool = False,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write the version 2.1 feed from the cached snapshot of a source, and return the rows of the users files."""
    cache_dir = resolve_output_folder(spark, cache_dir, "cache")
    output_dir = resolve_output_folder(spark, output_dir, "feed-v21")
    snapshot = refresh_cached_snapshot(spark, source, cache_dir, reload)
    roster = materialize_roster(snapshot_to_roster(snapshot, site, schools))
    written_files = v21.write_feed(
        roster, output_dir, site, (_build_incomplete_pull_notices(source, snapshot),)
    )
    return read_written_rows(
        written_files.where(F.col("file_name") == "users"), v21.USER_COLUMNS
    )


def live_service(
    spark: SparkSession,
    base_url: str,
    schools: Sequence[int],
    connections: int,
    requests_per_second: float,
) -> LiveService:
    """Create a live API source. The access token is read from the environment to keep it out of shell history and job listings."""
    if not os.environ.get(TOKEN_ENV_VAR):
        raise ValueError(
            f"put the service's access token into the environment variable {TOKEN_ENV_VAR}"
        )
    transport = HttpTransport(base_url, os.environ[TOKEN_ENV_VAR].strip())
    return LiveService(spark, schools, transport, connections, requests_per_second)


def fetch_snapshot(
    spark: SparkSession,
    base_url: str,
    cache_dir: str,
    *,
    schools: Sequence[int],
    reload: bool = False,
    connections: int = 8,
    requests_per_second: float = math.inf,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Fetch schools from the live API into a cache. The ``data_dir`` column holds the input path for downstream jobs.

    A fetch into this cache that was interrupted within the last day is resumed, sending only its unanswered requests.
    """
    source = live_service(spark, base_url, schools, connections, requests_per_second)
    snapshot = refresh_cached_snapshot(spark, source, cache_dir, reload)
    return filter_by_schools(snapshot.summary(), schools).withColumn(
        "data_dir", F.lit(get_or_create_roster_folder(snapshot, site))
    )


def fetch_roster_feed(
    spark: SparkSession,
    base_url: str,
    cache_dir: str,
    output_dir: str,
    *,
    schools: Sequence[int],
    reload: bool = False,
    connections: int = 8,
    requests_per_second: float = math.inf,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write the version 2.1 feed from the live API, fetching only the schools that are not cached."""
    source = live_service(spark, base_url, schools, connections, requests_per_second)
    return write_feed_from_source(
        spark, source, output_dir, cache_dir, reload, schools, site
    )


def cache_inventory(
    spark: SparkSession, cache_dir: str, *, keep: int = RETAINED_SNAPSHOTS
) -> DataFrame:
    """List the versions and journals in a cache, with their sizes and whether they are still ``needed``.

    Unneeded folders can be deleted without affecting the latest ``keep`` snapshots. This job deletes nothing.
    """
    folders = SnapshotCache(spark, cache_dir, keep).folders()
    rows = [
        (path, needed, get_folder_size_bytes(spark, path))
        for path, needed in folders.items()
    ]
    return spark.createDataFrame(rows, "folder string, needed boolean, bytes bigint")


def api_crawl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schools: SchoolIds = None,
) -> DataFrame:
    """Replay every recorded pull, store the fetched replies, and return the outcome of each request."""
    folder = resolve_output_folder(spark, output_dir, "crawl")
    source = RecordedReplySource.read(spark, data_dir, schools)
    crawl_result = crawl(source, source.pulls(), join(folder, "crawls", unique_name()))
    write_notices([crawl_result.request_notices()], folder)
    return crawl_result.requests.fillna("", ["parent_id"])


def snapshot_ingest(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    *,
    reload: bool = False,
    schools: SchoolIds = None,
) -> DataFrame:
    """Store each school's latest complete recorded pull as sixteen typed tables, and return their record counts."""
    source = RecordedReplySource.read(spark, data_dir, schools)
    snapshot = refresh_cached_snapshot(
        spark, source, resolve_output_folder(spark, cache_dir, "cache"), reload
    )
    return filter_by_schools(snapshot.summary(), schools)


def api_to_roster_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cache_dir: str | None = None,
    reload: bool = False,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write the version 2.1 feed from recorded replies, and return the rows of the written users files."""
    source = RecordedReplySource.read(spark, data_dir, schools)
    return write_feed_from_source(
        spark, source, output_dir, cache_dir, reload, schools, site
    )


def api_registration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cache_dir: str | None = None,
    reload: bool = False,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write the registration reports from recorded replies, using the same cache as the feed."""
    source = RecordedReplySource.read(spark, data_dir, schools)
    snapshot = refresh_cached_snapshot(
        spark, source, resolve_output_folder(spark, cache_dir, "cache"), reload
    )
    roster = materialize_roster(snapshot_to_roster(snapshot, site, schools))
    return write_registrations(
        roster, resolve_output_folder(spark, output_dir, "registrations"), site
    )


def api_to_classic_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cache_dir: str | None = None,
    reload: bool = False,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
    teacher_password: str | None = None,
) -> DataFrame:
    """Write the classic feed from recorded replies, and return all records read back from the output files.

    A school needs a current year, exactly one school record and exactly one record of an employee who is their
    own manager. Prefer setting the initial teacher password via the ROLLBOOK_TEACHER_PASSWORD environment variable.
    ``line_no`` is 0 for headers and null for the records of the unsorted sections file.
    """
    source = RecordedReplySource.read(spark, data_dir, schools)
    cache_dir = resolve_output_folder(spark, cache_dir, "cache")
    output_dir = resolve_output_folder(spark, output_dir, "feed-classic")
    snapshot = refresh_cached_snapshot(spark, source, cache_dir, reload)
    if (password := classic.resolve_password(spark, teacher_password)) is None:
        log.warning(
            "No password was given for the teachers, so that column stays empty."
        )

    base_roster = materialize_roster(snapshot_to_roster(snapshot, site, schools))
    single_record_schools = (
        snapshot.table("school").groupBy("school_id").count().where(F.col("count") == 1)
    )
    valid_schools, invalid_schools = (
        base_roster.schools.join(single_record_schools, "school_id", how)
        for how in ("left_semi", "left_anti")
    )
    roster = materialize_roster(
        Roster(
            lambda name: valid_schools if name == "schools" else base_roster.load(name),
            schools,
        ),
        ["schools"],
    )
    principals = get_sole_principals(
        snapshot_to_roster(snapshot, site, schools, DuplicatePolicy.ALL)
    )
    notices = [
        _build_incomplete_pull_notices(source, snapshot),
        build_notices(invalid_schools, Outcome.REFUSED, "no_single_school_record"),
    ]
    lines = read_written_lines(
        classic.write_feed(roster, principals, output_dir, site, password, notices), "|"
    )
    has_stable_line_no = (F.col("file_name") != "sections") | (F.col("line_no") == 0)
    return lines.withColumn("line_no", F.when(has_stable_line_no, F.col("line_no")))


def classic_feed_preview(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return the records that ``api_to_classic_feed`` would write, with a placeholder password. No files are retained."""
    return api_to_classic_feed(
        spark, data_dir, schools=schools, teacher_password=PLACEHOLDER_PASSWORD
    )


def api_to_account_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cache_dir: str | None = None,
    reload: bool = False,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write each school's student account list from recorded replies, as the input roster for the directory jobs.

    Students are deduplicated by keeping their last record. A school without a complete pull gets no file,
    rather than an empty one.
    """
    source = RecordedReplySource.read(spark, data_dir, schools)
    cache_dir = resolve_output_folder(spark, cache_dir, "cache")
    output_dir = resolve_output_folder(spark, output_dir, "accounts")
    snapshot = refresh_cached_snapshot(spark, source, cache_dir, reload)
    roster = materialize_roster(
        snapshot_to_roster(snapshot, site, schools, DuplicatePolicy.LAST), ["students"]
    )
    accounts = materialize(build_account_list(roster, site))
    target_schools = filter_by_schools(snapshot.schools(), schools)
    write_account_list(
        accounts,
        roster,
        output_dir,
        target_schools,
        [_build_incomplete_pull_notices(source, snapshot)],
    )
    return accounts


def api_to_validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cache_dir: str | None = None,
    reload: bool = False,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Validate recorded replies against the nine data-quality rules. Duplicate records are each validated separately."""
    source = RecordedReplySource.read(spark, data_dir, schools)
    cache_dir = resolve_output_folder(spark, cache_dir, "cache")
    output_dir = resolve_output_folder(spark, output_dir, "validation")
    snapshot = refresh_cached_snapshot(spark, source, cache_dir, reload)
    write_notices([_build_incomplete_pull_notices(source, snapshot)], output_dir)
    families = snapshot_to_roster(snapshot, site, schools).families
    return validate(
        snapshot_to_roster(snapshot, site, schools, DuplicatePolicy.ALL),
        site,
        families=families,
    )
