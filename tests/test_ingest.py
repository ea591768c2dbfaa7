"""Tests for API ingestion, the snapshot cache and its downstream jobs."""

import io
import json
import re
import urllib.error
import urllib.request
from pathlib import Path

import pytest

from rollbook import Roster
from rollbook.plans.api import ingest
from rollbook.plans.api.changes import cached_snapshot_diff
from rollbook.plans.api.details_upsert import student_details_upsert
from rollbook.plans.api.stored_layout import COLUMN_NAMES, resolve_data_folder
from rollbook.sources.cache import refresh_cached_snapshot, list_snapshots
from rollbook.sources.crawl import crawl
from rollbook.sources.entities import CHILD_ENTITIES, ENTITIES, ROOT_ENTITIES
from rollbook.sources.replies import validate_replies
from rollbook.sources.service import HttpTransport, LiveService, RecordedReplySource
from rollbook.sources.snapshot import ReplyEntityTables
from rollbook.sources.tables import TABLE_SCHEMAS
from tests.support import (
    to_multiset,
    executed_plan,
    make_df,
    read_notice_keys,
    read_csv_file,
    rows_of,
    read_table_rows,
)

# Dummy access token and synthetic school data for these tests.
TOKEN = "made-up-token"
PAGES = {
    "/School/1": {"Name": "First School"},
    "/School/1/Years": [{"ID": "y0", "Current": "0"}, {"ID": "y1", "Current": 1}],
    "/School/1/Years/y1": {
        "Name": "2025",
        "EndDate": "2026-06-01",
        "Q1": {"StartDate": "2025-09-01"},
        "Q3": "",
    },
    "/School/1/Families": [{"ID": "f/1", "Code": "LEE1000", "ZIP": "02134"}],
    "/Family/f%2F1/Contacts": {"ID": 31, "FirstName": "Kim", "PrimaryParent": "1"},
    "/Family/f%2F1/Students": [{"ID": "21"}, {"ID": "20"}],
    "/School/1/Students": [
        {"ID": "21", "LastName": "Old"},
        {"ID": "21", "LastName": "Lee", "FamilyID": "f/1"},
    ],
    "/Student/21": {"FirstName": "Ann", "Grade": "1st"},
    "/Student/21/Classes?quarter=0&format=1": [{"ID": "51", "Name": "Choir"}],
    "/Student/21/Statistics": {
        "Local": {"General": [{"Name": "Allergies", "Value": "nuts"}]}
    },
    "/School/1/Classes?quarter=0": {
        "Period": [{"ID": "51", "Name": "Choir", "PrimaryStaffID": "41"}]
    },
    "/School/1/Classes/51": {"Facility": {"Name": "Hall"}},
    "/Class/51/Directory": [{"ID": "21"}],
    "/School/1/Employees": [
        {"ID": "41", "Email1": "pat@school.example", "Active": "1"}
    ],
    "/School/2": {"Name": "Second School"},
}


def service(spark, schools, log_path: Path, responses=PAGES, failing=()):
    """Create a fake service that logs each request to a file and returns 503 for the first ``/School/1`` request."""

    def fake_transport(path):
        with log_path.open("a+") as file:
            file.seek(0)
            is_first_attempt = path not in file.read().splitlines()
            file.write(path + "\n")
        if path in failing or (path == "/School/1" and is_first_attempt):
            return 503, None
        return (200, json.dumps(responses[path])) if path in responses else (204, "")

    return LiveService(spark, schools, fake_transport, connections=2, backoff_seconds=0)


def test_only_failed_requests_are_retried(spark, tmp_path):
    source = service(spark, [1], tmp_path / "log", failing=["/Student/21"])
    crawl_result = crawl(source, source.pulls(), str(tmp_path / "crawl"))
    requests = {
        (row.entity, row.parent_id): (row.attempts, row.outcome)
        for row in crawl_result.requests.collect()
    }
    assert len(requests) == 7 + 3 + 3 + 2 + 2
    assert requests["school", None] == (2, "data") and requests["contacts", None] == (
        1,
        "no_data",
    )
    assert requests["student_details", "21"] == (3, "failed")
    assert (
        len((tmp_path / "log").read_text().splitlines())
        == crawl_result.replies.count()
        == len(requests) + 3
    )
    assert crawl_result.newest_complete_pulls().isEmpty()


def test_cache_is_reused_extended_and_reloaded_per_school(spark, tmp_path):
    log_path = tmp_path / "log"
    cache_dir = str(tmp_path / "cache")

    def get_school_names(snapshot):
        return dict(rows_of(snapshot.table("school").select("school_id", "Name")))

    first = refresh_cached_snapshot(spark, service(spark, [1], log_path), cache_dir)
    assert {path.name for path in Path(first.folder).iterdir()} >= set(ENTITIES)
    initial_log = log_path.read_text()
    assert (
        refresh_cached_snapshot(spark, service(spark, [1], log_path), cache_dir)
        == first
        and log_path.read_text() == initial_log
    )

    assert get_school_names(
        refresh_cached_snapshot(spark, service(spark, [1, 2], log_path), cache_dir)
    ) == {1: "First School", 2: "Second School"}
    assert "/School/1" not in log_path.read_text().removeprefix(initial_log)

    updated_responses = PAGES | {
        "/School/1": {"Name": "Renamed"},
        "/School/2": {"Name": "Renamed"},
    }
    flaky_service = service(
        spark, [1, 2], log_path, updated_responses, failing=["/Student/21"]
    )
    assert get_school_names(
        refresh_cached_snapshot(spark, flaky_service, cache_dir, reload=True)
    ) == {1: "First School", 2: "Renamed"}
    latest = list_snapshots(spark, cache_dir)[-1]
    assert latest.versions == [Path(first.folder).name, Path(latest.folder).name]
    rewritten_df = spark.read.schema("school_id bigint").parquet(
        *(f"{latest.folder}/{entity}" for entity in ENTITIES)
    )
    assert set(rows_of(rewritten_df)) == {(2,)}
    assert (1, "incomplete_pull", str(flaky_service.pull_id)) in read_notice_keys(
        spark, tmp_path / "cache"
    )
    expected_change = (
        2,
        "school",
        "",
        "2",
        "Name",
        "changed",
        "Second School",
        "Renamed",
    )
    assert rows_of(cached_snapshot_diff(spark, cache_dir)) == [expected_change]


def test_entity_table_prunes_reply_partitions(spark, messy_dir, tmp_path):
    source = RecordedReplySource.read(spark, messy_dir)
    entity_tables = ReplyEntityTables.of(crawl(source, source.pulls(), str(tmp_path)))
    assert re.search(
        r"PartitionFilters: \[[^]]*= employees",
        executed_plan(entity_tables.table("employees")),
    )


def test_flags_accept_any_whole_number_format(spark):
    body = '[{"Active": 1.0}, {"Active": "01"}, {"Active": 1e0}, {"Active": 1.5}, {"Active": true}, {"Active": 0}]'
    reply = {"entity": "employees", "http_status": 200, "body": body}
    employees_df = ReplyEntityTables(
        validate_replies(make_df(spark, TABLE_SCHEMAS["api_replies"], [reply]))
    ).table("employees")
    assert [flag for (flag,) in rows_of(employees_df.select("Active"))] == [
        1,
        1,
        1,
        None,
        None,
        0,
    ]


def test_snapshot_loads_as_roster(spark, tmp_path):
    refresh_cached_snapshot(
        spark, service(spark, [1], tmp_path / "log"), str(tmp_path / "cache")
    )
    roster = Roster.read(spark, resolve_data_folder(spark, str(tmp_path / "cache")))
    (school,), (family,), (student,) = (
        roster.schools.collect(),
        roster.families.collect(),
        roster.students.collect(),
    )
    assert school.school_years == [
        ("y0", "0", None, None, None, None),
        ("y1", "1", "2025", "2025-09-01", None, "2026-06-01"),
    ]
    assert (family.family_id, family.zip, family.student_ids) == (
        "f/1",
        "02134",
        ["21", "20"],
    )
    assert (student.last_name, student.details.grade, student.custom_fields) == (
        "Lee",
        "1st",
        [("Allergies", "nuts")],
    )
    assert rows_of(
        roster.family_contacts.select("contact_id", "family_id", "primary_parent")
    ) == [("31", "f/1", 1)]
    assert rows_of(
        roster.classes.select("class_id", "facility.room", "directory_ids")
    ) == [("51", "Hall", ["21"])]
    assert rows_of(
        roster.student_classes.select("student_id", "class_id", "class_name")
    ) == [("21", "51", "Choir")]
    assert rows_of(roster.employees.select("email", "is_active", "is_current")) == [
        ("pat@school.example", 1, None)
    ]


def build_school_replies(data_dir: str, school: int):
    """Yield (entity, parent ID, body) for the API replies that would produce a school's stored tables."""

    def read_school_rows(table: str) -> list[dict]:
        rows_by_position = {
            row.get("source_pos", id(row)): row
            for row in read_table_rows(data_dir, table)
            if row["school_id"] == school
        }
        return [rows_by_position[position] for position in sorted(rows_by_position)]

    def to_api_record(entity: str, row: dict, id_column: str) -> dict:
        return {"ID": row[id_column]} | {
            field: row[column] for field, column in COLUMN_NAMES[entity].items()
        }

    def build_child_body(entity: str, row: dict) -> list | dict:
        if entity == "family_contacts":
            return [
                to_api_record(entity, contact, "contact_id")
                for contact in contacts
                if contact["family_id"] == row["family_id"]
            ]
        if entity == "student_classes":
            return [
                to_api_record(entity, enrollment, "class_id")
                for enrollment in enrollments
                if enrollment["student_id"] == row["student_id"]
            ]
        if entity == "student_custom_fields":
            custom_fields = [
                dict(zip(["Name", "Value"], field.values()))
                for field in row["custom_fields"] or []
                if field
            ]
            return {"Local": {"General": custom_fields}}
        return (
            {"Facility": {"Name": (row["facility"] or {}).get("room")}}
            if entity == "class_details"
            else []
        )

    contacts = read_school_rows("family_contacts")
    enrollments = read_school_rows("student_classes")
    id_columns = {
        "families": "family_id",
        "students": "student_id",
        "classes": "class_id",
        "employees": "employee_id",
    }
    for root in ROOT_ENTITIES:
        rows = read_school_rows(root) if root in id_columns else []
        records = [to_api_record(root, row, id_columns[root]) for row in rows]
        yield root, None, {"Period": records} if root == "classes" else records
        for child in CHILD_ENTITIES.get(root, []):
            yield from (
                (child, row[id_columns[root]], build_child_body(child, row))
                for row in rows
            )


@pytest.mark.parametrize("argument", ["output_dir", "cache_dir"])
def test_directory_arguments_reject_file_paths(spark, messy_dir, tmp_path, argument):
    (tmp_path / "file").write_text("")
    with pytest.raises(NotADirectoryError):
        ingest.api_to_roster_feed(
            spark, messy_dir, **{argument: str(tmp_path / "file")}
        )


def test_token_appears_only_in_authorization_header(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        if request.full_url.endswith("/refused"):
            raise urllib.error.HTTPError(
                request.full_url,
                401,
                "",
                {"Retry-After": "7"},
                io.BytesIO(TOKEN.encode()),
            )
        if request.full_url.endswith("/slow"):
            raise TimeoutError
        return urllib.request.addinfourl(
            io.BytesIO("[ü]".encode()), {}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("https://service.example/v1/", TOKEN)
    responses = [transport(path) for path in ("/fine", "/refused", "/slow")]
    assert responses == [(200, "[ü]", None), (401, None, 7), (None, None, None)]
    assert sent_requests[0].full_url == "https://service.example/v1/fine"
    assert sent_requests[0].unredirected_hdrs == {"Authorization": f"Bearer {TOKEN}"}
    assert TOKEN not in repr(transport)


@pytest.mark.parametrize(
    ("scheme", "token"), [("http", TOKEN), ("https", f"{TOKEN}\nmore")]
)
def test_insecure_transport_config_is_rejected_without_exposing_token(scheme, token):
    with pytest.raises(ValueError) as exc_info:
        HttpTransport(f"{scheme}://service.example", token)
    assert TOKEN not in str(exc_info.value)


def test_fetch_roster_feed_end_to_end(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        ingest, "live_service", lambda *_: service(spark, [1, 2], tmp_path / "log")
    )
    directories = str(tmp_path / "cache"), str(tmp_path / "out")
    ingest.fetch_roster_feed(
        spark, "https://service.example", *directories, schools=[1, 2]
    )
    enrollments = read_csv_file(tmp_path / "out" / "1" / "enrollments.csv")[1:]
    assert sorted(enrollments) == [["51", "21", "student"], ["51", "41", "teacher"]]
    assert (2, "no_current_year", "2") in read_notice_keys(spark, tmp_path / "out")


def test_live_service_requires_token(spark, monkeypatch, tmp_path):
    monkeypatch.delenv(ingest.TOKEN_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=ingest.TOKEN_ENV_VAR):
        ingest.fetch_snapshot(
            spark, "https://service.example", str(tmp_path), schools=[1]
        )


def test_student_details_upsert_is_idempotent(spark, messy_dir, tmp_path):
    first_run_df = student_details_upsert(spark, messy_dir, str(tmp_path))
    second_run_df = student_details_upsert(spark, messy_dir, str(tmp_path))
    assert to_multiset(second_run_df.drop("action")) == to_multiset(
        first_run_df.drop("action")
    )
    assert set(rows_of(second_run_df.select("action"))) == {("unchanged",)}
    assert {reason for _, reason, _ in read_notice_keys(spark, tmp_path)} == {
        "timed_out",
        "malformed_body",
        "error_status",
    }
