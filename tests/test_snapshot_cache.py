"""Test snapshot cache compaction, version cleanup, bucketing and digests using synthetic school data."""

import json
import math
import random
import re
from dataclasses import replace
from datetime import UTC, datetime
from itertools import product
from pathlib import Path

import pytest

from rollbook.plans.api import changes
from rollbook.plans.api.changes import api_cache_diff, snapshot_diff, diff_snapshots
from rollbook.plans.api.ingest import cache_inventory
from rollbook.plans.api.stored_layout import snapshot_to_roster
from rollbook.sources import cache as caching
from rollbook.sources.cache import MAX_PARTS, SnapshotCache, select_retained_parts
from rollbook.sources.entities import ROOT_ENTITIES
from rollbook.sources.replies import validate_replies, add_digest
from rollbook.sources.snapshot import ReplyEntityTables, SnapshotPart
from rollbook.sources.tables import TABLE_SCHEMAS
from rollbook.storage.workspace import materialize
from tests.support import to_multiset, executed_plan, make_df, rows_of, write_tables


def answers(spark, grades_by_school: dict[int, str]) -> ReplyEntityTables:
    """Build reply tables with five students per school, assigning the given grade to the first student."""
    pages = []
    for school_id, grade in grades_by_school.items():
        pages += [
            (school_id, "school", None, {}),
            (
                school_id,
                "students",
                None,
                [{"ID": student_id} for student_id in range(5)],
            ),
        ]
        pages += [
            (
                school_id,
                "student_details",
                str(student_id),
                {"Grade": "1st" if student_id else grade},
            )
            for student_id in range(5)
        ]
    replies = [
        (0, school_id, 1, entity, parent_id, None, 200, json.dumps(page))
        for school_id, entity, parent_id, page in pages
    ]
    return ReplyEntityTables(
        materialize(
            add_digest(
                validate_replies(
                    make_df(spark, TABLE_SCHEMAS["api_replies"], replies).coalesce(1)
                )
            )
        )
    )


def get_first_student_grades(snapshot) -> list[tuple]:
    students_df = snapshot_to_roster(snapshot).students
    return sorted(
        rows_of(
            students_df.where("student_id = '0'").select("school_id", "details.grade")
        )
    )


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Cache six schools, reload some in a second run, and return the directory, second cache and all snapshots."""
    cache_dir = str(tmp_path_factory.mktemp("cache"))
    snapshots = [
        SnapshotCache(spark, cache_dir).store(
            answers(spark, dict.fromkeys(range(6), "old"))
        )
    ]
    second_run_cache = SnapshotCache(spark, cache_dir)
    for reloaded_grades in ({0: "first"}, {1: "old"}, {0: "second"}, {2: "third"}):
        snapshots.append(second_run_cache.store(answers(spark, reloaded_grades)))
    return cache_dir, second_run_cache, snapshots


@pytest.mark.parametrize("reloads", [50, 3000])
def test_single_school_reloads_keep_part_count_and_write_amplification_bounded(reloads):
    rng = random.Random(1)
    sizes = [int(20 * rng.paretovariate(1.2)) for _ in range(2000)]
    parts, school_versions, total_fetched, total_written = (
        [SnapshotPart("base", sum(sizes), sum(sizes))],
        ["base"] * len(sizes),
        0,
        0,
    )
    for new_version in map(str, range(reloads)):
        reloaded_school_id = rng.randrange(len(sizes))
        parts = [
            replace(
                part,
                live=part.live
                - sizes[reloaded_school_id]
                * (part.version == school_versions[reloaded_school_id]),
            )
            for part in parts
        ]
        parts = select_retained_parts(parts, sizes[reloaded_school_id])
        new_part_size, retained_versions = sum(sizes) - sum(
            part.live for part in parts
        ), {part.version for part in parts}
        school_versions = [
            (
                version
                if version in retained_versions and school_id != reloaded_school_id
                else new_version
            )
            for school_id, version in enumerate(school_versions)
        ]
        parts.append(SnapshotPart(new_version, new_part_size, new_part_size))
        total_fetched = total_fetched + sizes[reloaded_school_id]
        total_written = total_written + new_part_size
        assert len(parts) <= MAX_PARTS and sum(part.stored for part in parts) < 2 * sum(
            sizes
        )
    assert total_written < total_fetched * math.log2(2 * reloads)


def test_each_version_has_latest_records_for_every_school(history):
    _, _, snapshots = history
    assert [len(snapshot.versions) for snapshot in snapshots] == [1, 2, 2, 2, 1]
    assert get_first_student_grades(snapshots[3]) == list(
        enumerate(["second", *["old"] * 5])
    )
    assert get_first_student_grades(snapshots[4]) == list(
        enumerate(["second", "old", "third", *["old"] * 3])
    )
    details_summary_df = snapshots[3].summary().where("entity = 'student_details'")
    assert to_multiset(details_summary_df.select("requests", "records")) == {(5, 5): 6}
    assert {row.version for row in snapshots[3].manifest().collect()} == set(
        snapshots[3].versions
    )


def test_student_details_join_avoids_shuffle(spark, history, many_tasks):
    plan = executed_plan(snapshot_to_roster(history[2][3]).students)
    assert "Join" in plan and "Exchange" not in plan
    assert not spark.catalog.listTables(pattern="rollbook_*")


@pytest.mark.parametrize("most_listed", [1000, 0])
def test_diff_snapshots_scans_only_changed_entities(
    history, configure, monkeypatch, most_listed
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(changes, "MOST_LISTED_SCHOOLS", most_listed)
    diff_df = diff_snapshots(*history[2][3:])
    assert rows_of(diff_df) == [
        (2, "student_details", "0", "0", "Grade", "changed", "old", "third")
    ]
    plan = executed_plan(diff_df)
    assert set(re.findall(r"snapshots/[^/]+/(\w+)", plan)) == {"student_details"}
    assert ("EqualTo(school_id,2)" in plan) == bool(most_listed)


def test_identical_replies_have_equal_digests_across_parts(history):
    before, after = history[2][1:3]
    assert (
        before.layout.parts != after.layout.parts
        and before.layout.digests == after.layout.digests
    )
    diff_df = diff_snapshots(before, after)
    assert diff_df.isEmpty() and not diff_df.inputFiles()


def test_cleanup_deletes_own_obsolete_versions_and_only_lists_those_of_other_runs(
    spark, history
):
    cache_dir, second_run_cache, snapshots = history
    incomplete_version_dir = Path(cache_dir, "snapshots", "version-9999")
    incomplete_version_dir.mkdir()
    second_run_cache.free()
    inventory = dict(
        rows_of(cache_inventory(spark, cache_dir, keep=1).select("folder", "needed"))
    )
    assert inventory == {snapshots[index].folder: index == 4 for index in (0, 3, 4)} | {
        str(incomplete_version_dir): True
    }
    SnapshotCache(spark, cache_dir, keep=1).free()
    assert len(get_first_student_grades(snapshots[3])) == 6


def test_part_with_too_many_superseded_schools_is_compacted_and_rebucketed(
    spark, tmp_path, monkeypatch
):
    cache = SnapshotCache(spark, str(tmp_path / "a cache's 100%"))
    cache.store(answers(spark, dict.fromkeys(range(9), "old")))
    monkeypatch.setattr(caching, "MOST_SUPERSEDED", 1)
    monkeypatch.setattr(caching, "REPLIES_PER_BUCKET", 9)
    snapshot = cache.store(answers(spark, {0: "new", 1: "new"}))
    assert (len(snapshot.versions), snapshot.layout.buckets) == (1, 7)
    assert get_first_student_grades(snapshot) == list(
        enumerate(["new"] * 2 + ["old"] * 7)
    )


def test_cache_diff_matches_raw_reply_diff(spark, sample_dir):
    raw_changes = rows_of(snapshot_diff(spark, sample_dir))
    compared_schools = {row[0] for row in raw_changes}
    cached_changes = rows_of(api_cache_diff(spark, sample_dir))
    assert raw_changes and to_multiset(
        [row for row in cached_changes if row[0] in compared_schools]
    ) == to_multiset(raw_changes)
    assert {row[5] for row in cached_changes if row[0] not in compared_schools} <= {
        "added"
    }


def test_snapshot_diff_compares_digests_and_reads_only_changed_bodies(
    spark, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    names_by_pull = {
        (1, 1): ["Oldest"],
        (1, 2): ["Old"],
        (1, 3): ["Old", "New", "New"],
        (2, 1): ["Same"],
        (2, 2): ["Same"],
    }
    pages = [
        (*pull, entity, [])
        for pull, entity in product(names_by_pull, ROOT_ENTITIES)
        if entity != "school"
    ]
    pages += [
        (*pull, "school", {"Name": name})
        for pull, names in names_by_pull.items()
        for name in names
    ]
    timestamp = datetime(2025, 9, 1, tzinfo=UTC)
    replies = [
        (reply_id, *request, None, timestamp, 200, json.dumps(page))
        for reply_id, (*request, page) in enumerate(pages)
    ]
    data_dir = write_tables(tmp_path, api_replies=replies)

    diff_df = snapshot_diff(spark, data_dir)
    assert rows_of(diff_df) == [(1, "school", "", "1", "Name", "changed", "Old", "New")]
    body_scans = [
        line for line in executed_plan(diff_df).splitlines() if "body:string" in line
    ]
    assert body_scans and all("EqualTo(entity,school)" in scan for scan in body_scans)
    assert "body:string" not in executed_plan(
        snapshot_diff(spark, data_dir, schools=[2])
    )
