"""Change detection for the student information system: between two pulls, or against the stored roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.functions.text import empty_as_null
from rollbook.operators.diff import (
    explode_field_changes,
    diff_records,
    diff_tables,
    find_changed_keys,
    symmetric_difference,
)
from rollbook.operators.joins import lookup_join, null_safe_join
from rollbook.operators.keyed import union_by_name
from rollbook.operators.ordering import collapse_runs
from rollbook.plans.api.stored_layout import snapshot_to_roster
from rollbook.plans.feeds import v21
from rollbook.plans.roster.people import STUDENT_KEY
from rollbook.plans.roster.schools import has_current_year
from rollbook.sources.cache import SnapshotCache, list_snapshots
from rollbook.sources.crawl import CrawlResult, crawl
from rollbook.sources.entities import ENTITIES
from rollbook.sources.replies import (
    HTTP_OK,
    REPLY_ORDER,
    extract_flat_records,
    get_latest_usable_replies,
    parse_records,
    filter_child_replies,
    extract_student_observations,
)
from rollbook.sources.service import REQUEST_KEYS, RecordedReplySource
from rollbook.sources.snapshot import (
    RECORD_METADATA_COLUMNS,
    REPLY_KEYS,
    ReplyEntityTables,
    Snapshot,
)
from rollbook.sources.tables import Roster, SchoolIds, filter_by_schools, read_table
from rollbook.storage.workspace import materialize, with_size_stats, scratch_path

COMPARED_USER_COLUMNS = tuple(
    column for column in v21.USER_COLUMNS if column not in ("sourcedId", "sms")
)
# Maximum number of changed school IDs to push down as a scan filter. Above this, a join does the filtering.
MOST_LISTED_SCHOOLS = 1000

_CHANGES_SCHEMA = """
    school_id bigint, entity string, parent_id string, record_key string, field string, change string,
    old_value string, new_value string"""


def diff_pulls(crawl_result: CrawlResult) -> DataFrame:
    """Return the field-level changes between each school's two latest complete pulls.

    Most replies are identical in both pulls, so only the journal's digests are shuffled to match them,
    and only bodies whose digests differ are parsed.
    """
    latest_pulls = crawl_result.newest_complete_pulls(2)
    comparable_pulls = latest_pulls.join(
        latest_pulls.where(F.col("age") == 2).select("school_id"),
        "school_id",
        "left_semi",
    )

    def latest_reply(age: int) -> Column:
        return F.max(
            F.when(F.col("age") == age, F.struct(*REPLY_ORDER, "pull_id", "digest"))
        )

    reply_pairs = (
        crawl_result.usable_replies(comparable_pulls)
        .groupBy(*REPLY_KEYS)
        .agg(latest_reply(2).alias("old"), latest_reply(1).alias("new"))
    )
    changed_pairs = reply_pairs.where(
        ~F.col("old.digest").eqNullSafe(F.col("new.digest"))
    )
    unpivoted = changed_pairs.unpivot(list(REPLY_KEYS), ["old", "new"], "side", "reply")
    changed_replies = materialize(
        unpivoted.select(*REPLY_KEYS, "side", "reply.pull_id", "reply.digest")
    )

    changed_entities = [
        row.entity for row in changed_replies.select("entity").distinct().collect()
    ]
    ok_replies = crawl_result.replies.where(
        (F.col("http_status") == HTTP_OK) & F.col("entity").isin(changed_entities)
    )
    bodies = null_safe_join(
        ok_replies.select(*REQUEST_KEYS, "digest", "body"),
        changed_replies,
        [*REQUEST_KEYS, "digest"],
    )
    return _diff_fields(
        extract_flat_records(bodies), F.col("side") == "new", F.col("record_no")
    )


def diff_snapshots(old: Snapshot, new: Snapshot) -> DataFrame:
    """Diff two snapshots like ``diff_pulls``, but only on the fields stored in their typed tables.

    Digests are compared top-down. Tables of unchanged entities are not read, and only records from changed
    replies are flattened into fields.
    """
    changed_entities = [
        name
        for name in ENTITIES
        if old.layout.digests.get(name) != new.layout.digests.get(name)
    ]
    if not changed_entities:
        return old.spark.createDataFrame([], _CHANGES_SCHEMA)
    changed_manifest_keys = find_changed_keys(
        old.manifest(), new.manifest(), ["school_id", "entity"]
    )
    changed_schools = (
        changed_manifest_keys.select("school_id")
        .distinct()
        .take(MOST_LISTED_SCHOOLS + 1)
    )
    schools = (
        [row.school_id for row in changed_schools]
        if len(changed_schools) <= MOST_LISTED_SCHOOLS
        else None
    )
    reply_digests = (
        filter_by_schools(snapshot.digests(), schools).where(
            F.col("entity").isin(changed_entities)
        )
        for snapshot in (old, new)
    )
    changed_replies = materialize(find_changed_keys(*reply_digests, REPLY_KEYS))

    def serialize_changed_records(entity: str, is_new: bool) -> DataFrame:
        records = filter_by_schools((new if is_new else old).table(entity), schools)
        record = F.struct(*records.drop(*RECORD_METADATA_COLUMNS).columns)
        wrapper_key = ENTITIES[entity].records_under
        body = F.to_json(
            F.struct(record.alias(wrapper_key)) if wrapper_key else record
        ).alias("body")
        join_keys = (
            ["school_id", "parent_id"] if ENTITIES[entity].parent else ["school_id"]
        )
        records = records.join(
            changed_replies.where(F.col("entity") == entity), join_keys, "left_semi"
        )
        return records.select(
            *RECORD_METADATA_COLUMNS,
            F.lit(entity).alias("entity"),
            F.lit(is_new).alias("is_new"),
            body,
        )

    records = extract_flat_records(
        union_by_name(
            serialize_changed_records(entity, is_new)
            for entity in changed_entities
            for is_new in (False, True)
        )
    )
    return _diff_fields(records, F.col("is_new"), F.col("source_pos"))


def _diff_fields(records: DataFrame, is_new: Column, position: Column) -> DataFrame:
    key_columns = ["school_id", "entity", "parent_id", "record_key"]
    return explode_field_changes(
        diff_records(records, key_columns, is_new, "fields", position), key_columns
    ).fillna("", ["parent_id"])


def diff_users(old_users: DataFrame, new_users: DataFrame) -> DataFrame:
    def nullify_empty_strings(users: DataFrame) -> DataFrame:
        return users.withColumns(
            {column: empty_as_null(column) for column in v21.USER_COLUMNS}
        )

    comparable_old_users = lookup_join(
        old_users,
        with_size_stats(new_users.select("school_id").distinct()),
        ["school_id"],
        "left_semi",
    )
    diff = diff_tables(
        nullify_empty_strings(comparable_old_users),
        nullify_empty_strings(new_users),
        ["school_id", "sourcedId"],
        COMPARED_USER_COLUMNS,
    )
    changed_columns = F.array_intersect(
        F.lit(list(COMPARED_USER_COLUMNS)), F.map_keys("differences")
    )
    return diff.select(
        "school_id",
        "sourcedId",
        "change",
        F.array_join(changed_columns, ",").alias("changed_columns"),
        F.col("old")["username"].alias("old_username"),
        F.col("new")["username"].alias("new_username"),
    )


def diff_timetables(stored_enrollments: DataFrame, replies: DataFrame) -> DataFrame:
    latest_replies = get_latest_usable_replies(
        filter_child_replies(replies, "student_classes"), ["school_id", "parent_id"]
    )
    timetables = materialize(
        latest_replies.select(
            "school_id",
            F.col("parent_id").alias("student_id"),
            F.col("fetched_at").alias("seen_at"),
            parse_records("student_classes", "struct<ID string>")["ID"].alias(
                "class_ids"
            ),
        )
    )
    diff_inputs = {
        "added": timetables.withColumn("class_id", F.explode("class_ids")).where(
            F.isnotnull("class_id")
        ),
        "dropped": lookup_join(
            stored_enrollments, timetables.drop("class_ids"), STUDENT_KEY
        ),
    }
    changes = symmetric_difference(
        diff_inputs, [*STUDENT_KEY, "class_id", "seen_at"], "change"
    )
    return changes.select(*STUDENT_KEY, "class_id", "change", "seen_at")


def build_grade_history(replies: DataFrame) -> DataFrame:
    observations = (
        extract_student_observations(replies)
        .select(*STUDENT_KEY, *REPLY_ORDER, F.col("Grade").alias("grade"))
        .distinct()
    )
    return collapse_runs(observations, STUDENT_KEY, REPLY_ORDER, "grade").select(
        *STUDENT_KEY,
        F.col("run_no").cast("int").alias("version"),
        "grade",
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("run_length").alias("observations"),
    )


def _replay_crawl(
    spark: SparkSession, data_dir: str, schools: SchoolIds
) -> CrawlResult:
    source = RecordedReplySource.read(spark, data_dir, schools)
    return crawl(source, source.pulls(), scratch_path(spark, "crawl"))


def snapshot_diff(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return added and removed records and changed fields between each school's two latest complete pulls."""
    return diff_pulls(_replay_crawl(spark, data_dir, schools))


def cached_snapshot_diff(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Return the field-level changes between the two latest snapshots in a cache."""
    snapshots = list_snapshots(spark, cache_dir, newest=2)
    if len(snapshots) < 2:
        raise ValueError(f"{cache_dir} does not hold two snapshots yet")
    return diff_snapshots(*snapshots)


def api_cache_diff(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return the field-level changes from applying each school's latest recorded pull to a cache of its previous one.

    If a school has no earlier complete pull, all of its records are reported as added.
    """
    crawl_result = _replay_crawl(spark, data_dir, schools)
    cache = SnapshotCache(spark, scratch_path(spark, "cache"))
    pulls = materialize(crawl_result.newest_complete_pulls(2))
    return diff_snapshots(
        *(
            cache.store(
                ReplyEntityTables.of(crawl_result, pulls.where(F.col("age") == age))
            )
            for age in (2, 1)
        )
    )


def roster_feed_delta(
    spark: SparkSession,
    data_dir: str,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return the users that a feed built from the latest replies would add, remove or change relative to the stored roster."""
    new_roster = snapshot_to_roster(
        ReplyEntityTables.of(_replay_crawl(spark, data_dir, schools)), site
    )
    eligible_schools = new_roster.schools.where(has_current_year()).select("school_id")
    new_users = materialize(
        lookup_join(
            v21.users(new_roster, site), eligible_schools, ["school_id"], "left_semi"
        )
    )
    return diff_users(v21.users(Roster.read(spark, data_dir, schools), site), new_users)


def enrollment_changes(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return enrollments added or dropped relative to the stored roster. A failed request is never treated as a drop."""
    stored_enrollments = read_table(spark, data_dir, "student_classes", schools)
    return diff_timetables(
        stored_enrollments, read_table(spark, data_dir, "api_replies", schools)
    )


def student_grade_history(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return each student's grade history (SCD Type 2). Students are excluded from the feeds while their grade is null."""
    return build_grade_history(read_table(spark, data_dir, "api_replies", schools))
