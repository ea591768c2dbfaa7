"""Test jobs that read raw API replies against hand-computed results. All people and passwords are fictional."""

import json
import logging
from itertools import count

import pytest

from rollbook import Roster
from rollbook.plans.api import ingest
from rollbook.plans.api.changes import roster_feed_delta, snapshot_diff
from rollbook.plans.api.class_lists import api_to_class_directory
from rollbook.plans.feeds import classic
from rollbook.sources.entities import CHILD_ENTITIES, ROOT_ENTITIES
from tests.messy_district import START
from tests.support import (
    to_multiset,
    read_notice_keys,
    read_csv_file,
    rows_of,
    write_tables,
)

PRINCIPAL = {
    "ID": "40",
    "FirstName": "Pat",
    "LastName": "Head",
    "Email1": "pat@school.example",
    "ManagerID": "40",
}
TEACHER = {
    "ID": "41",
    "FirstName": "Tom",
    "LastName": "Ray",
    "Position": "Teacher",
    "Active": 1.0,
    "Current": "1",
}
PERSONAL_EMAIL_EMPLOYEE = {"ID": "42", "Email1": "al@home.example", "Active": "2"}
PRIMARY_PARENT = {
    "ID": "31",
    "FirstName": " Kim",
    "LastName": "Lee",
    "Email": "kim@home.example",
    "PrimaryParent": 1,
}
READY_SCHOOL_PAGES = {
    "school": {"Name": "First School"},
    "years": [
        {"ID": "1", "Current": 0},
        {"ID": "2", "Current": 1},
        {"ID": "3", "Current": 1},
    ],
    ("years_details", "2"): {
        "Q1": {"StartDate": "2025-09-01"},
        "Q3": {"StartDate": "2026-02-01"},
    },
    "employees": [PRINCIPAL],
}
FULL_SCHOOL_PAGES = READY_SCHOOL_PAGES | {
    "employees": [PRINCIPAL, TEACHER, PERSONAL_EMAIL_EMPLOYEE, PERSONAL_EMAIL_EMPLOYEE],
    "families": [
        {"ID": "10", "Name": "Lee"},
        {"ID": "11", "Name": "Gone"},
        {"ID": "10", "Name": "Lee"},
    ],
    ("family_contacts", "10"): [
        PRIMARY_PARENT | {"CellPhone": "555-0100", "Relation": "Aunt"},
        {"FirstName": " No id"},
    ],
    ("family_students", "10"): [{"ID": "21"}],
    "students": [
        {"ID": "21", "FirstName": "Ann ", "StudentCode": "old"},
        {"ID": "21", "FirstName": "Ann", "FamilyID": "10", "StudentCode": "LEE-1"},
        {"ID": "100"},
        {"ID": "23"},
        {"FirstName": " No id"},
    ],
    ("student_details", "21"): {
        "FirstName": "Ann",
        "LastName": "Lee",
        "Grade": "1st",
        "DOB": "2019-3-4",
        "Code": "c",
    },
    ("student_details", "100"): [
        {"FirstName": "Bo", "LastName": "Lee", "Grade": ""},
        {"FirstName": "Bo"},
    ],
    ("student_classes", "21"): [{"ID": "51"}],
    ("student_classes", "100"): [{"ID": "52"}, {"ID": "52"}],
    "classes": [
        {"ID": "51", "Name": "Choir", "PrimaryStaffID": "41", "TermLength": "First"},
        {"ID": "52", "Name": "Art"},
    ],
}
PAGES_BY_SCHOOL = {
    1: FULL_SCHOOL_PAGES,
    2: READY_SCHOOL_PAGES | {"employees": [PRINCIPAL, PRINCIPAL]},
    3: READY_SCHOOL_PAGES | {"school": [{"Name": "One"}, {"Name": "Other"}]},
    4: READY_SCHOOL_PAGES | {"years": []},
}


def write_recorded_replies(data_dir, pulls, extra_replies=(), **tables):
    """Write a data directory with a reply (JSON page or HTTP status) for each request. Missing pages default to 204."""
    replies, reply_ids = [], count()
    for (school_id, pull_id), pages in pulls.items():
        for root in ROOT_ENTITIES:
            child_requests = {
                (child, record.get("ID"))
                for child in CHILD_ENTITIES.get(root, [])
                for record in pages.get(root, [])
            }
            for entity, parent_id in [
                (root, None),
                *(request for request in child_requests if request[1]),
            ]:
                page = pages.get((entity, parent_id) if parent_id else entity)
                body = json.dumps({"Period": page} if entity == "classes" else page)
                status = 204 if page is None else page if isinstance(page, int) else 200
                replies.append(
                    (
                        next(reply_ids),
                        school_id,
                        pull_id,
                        entity,
                        parent_id,
                        START,
                        status,
                        body,
                    )
                )
    return write_tables(
        data_dir, api_replies=[*replies, *replies[:20], *extra_replies], **tables
    )


@pytest.fixture(scope="module")
def replies_dir(spark, tmp_path_factory):
    incomplete_pull_reply = (-1, 5, 1, "school", None, START, 200, "{}")
    return write_recorded_replies(
        tmp_path_factory.mktemp("replies"),
        {(school_id, 1): pages for school_id, pages in PAGES_BY_SCHOOL.items()},
        [incomplete_pull_reply],
    )


@pytest.fixture(scope="module")
def cache_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("cache"))


def test_account_list_matches_across_cold_cached_and_reloaded_runs(
    spark, replies_dir, cache_dir, tmp_path
):
    expected_account = ("Ann.Lee@student.school.example", "LEE-1", "Lee", "Ann")
    for reload in (False, False, True):
        accounts_df = ingest.api_to_account_list(
            spark, replies_dir, str(tmp_path), cache_dir=cache_dir, reload=reload
        )
        assert rows_of(accounts_df) == [(1, *expected_account)]
    accounts_by_school = {
        path.parent.name: read_csv_file(path)[1:]
        for path in tmp_path.glob("*/student_accounts.csv")
    }
    assert accounts_by_school == {
        "1": [list(expected_account)],
        "2": [],
        "3": [],
        "4": [],
    }
    assert read_notice_keys(spark, tmp_path) == {
        (1, "student_without_grade", "100"),
        (1, "student_without_details", "23"),
        (5, "no_complete_pull", "5"),
    }


def test_validation_checks_every_record_and_deduplicates_replies(
    spark, replies_dir, cache_dir, tmp_path
):
    findings_df = ingest.api_to_validation_report(
        spark, replies_dir, str(tmp_path), cache_dir=cache_dir
    )
    assert to_multiset(findings_df.drop("context")) == to_multiset(
        [
            (1, "student_padding", "students", "21", "first_name", "Ann "),
            *[(1, "staff_domain", "employees", "42", "email", "al@home.example")] * 2,
            (1, "contact_padding", "family_contacts", "31", "first_name", " Kim"),
            (1, "empty_family", "families", "11", "family_name", "Gone"),
            (1, "empty_class", "classes", "52", "class_name", "Art"),
        ]
    )
    assert read_notice_keys(spark, tmp_path) == {(5, "no_complete_pull", "5")}


def test_classic_feed_produces_expected_lines_and_notices(
    spark, replies_dir, cache_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "rollbook")
    options = {"cache_dir": cache_dir, "teacher_password": "day-one"}
    lines_df = ingest.api_to_classic_feed(spark, replies_dir, str(tmp_path), **options)
    assert to_multiset(lines_df.where("line_no IS DISTINCT FROM 0")) == to_multiset(
        [
            (
                1,
                "schools",
                1,
                "1|First School|1|Prekindergarten|12|Pat Head|pat@school.example",
            ),
            (1, "students", 1, "100|1|Bo.Lee||||||Bo|Lee|||"),
            (1, "students", 2, "21|1|Ann.Lee||03/04/2019|1|||Ann|Lee|||c"),
            (
                1,
                "sections",
                None,
                "51|1|41|Choir|S1|09/01/2025|01/25/2026|Choir|Language|GP|Active",
            ),
            (1, "sections", None, "52|1||Art||09/01/2025||Art|Language|GP|Active"),
            (1, "teachers", 1, "41|1|Tom.Ray|Tom.Ray|Teacher|Ray|Tom|day-one"),
            (1, "enrollments", 1, "1|51|21"),
            (1, "enrollments", 2, "1|52|100"),
            (1, "user", 1, "kim@home.example|Kim|Lee|5550100|31"),
            (1, "guardianrelationship", 1, "21|kim@home.example|Relative"),
        ]
    )
    headers = rows_of(lines_df.where("line_no = 0"))
    assert (
        len(headers) == 7
        and (1, "guardianrelationship", 0, "SIS ID|Email|Role") in headers
    )
    assert {
        (school_id, reason)
        for school_id, reason, _ in read_notice_keys(spark, tmp_path)
        if school_id > 1
    } == {
        (2, "no_single_principal"),
        (3, "no_single_school_record"),
        (4, "no_current_year"),
        (5, "no_complete_pull"),
    }
    assert "day-one" not in caplog.text


def test_teacher_password_is_empty_when_not_configured(
    spark, replies_dir, cache_dir, monkeypatch
):
    monkeypatch.delenv(classic.PASSWORD_ENV_VAR, raising=False)
    lines_df = ingest.api_to_classic_feed(spark, replies_dir, cache_dir=cache_dir)
    assert (1, "teachers", 1, "41|1|Tom.Ray|Tom.Ray|Teacher|Ray|Tom|") in rows_of(
        lines_df
    )


def test_class_directory_skips_only_classes_with_failed_requests(spark, tmp_path):
    student_details = {"FirstName": "Ann", "LastName": "Day", "Code": "LEE1000-1"}
    pull = {
        "employees": 500,
        "families": [
            {"ID": "10", "Code": "OLD"},
            {"ID": "10", "Code": "LEE1000"},
            {"Code": "LEE1000"},
        ],
        ("family_contacts", "10"): [
            PRIMARY_PARENT,
            PRIMARY_PARENT | {"ID": None, "PrimaryParent": "1"},
        ],
        "students": [{"ID": "21"}, {"ID": "22"}],
        ("student_details", "21"): [{"FirstName": "Overruled"}, student_details],
        ("student_details", "22"): student_details,
        ("student_custom_fields", "22"): 503,
        "classes": [
            {"ID": class_id, "Name": "Choir", "PrimaryTeacher": "Tom Ray"}
            for class_id in ("51", "52", "53")
        ],
        ("class_students", "51"): [{"ID": "99"}, {}, {"ID": "21"}],
        ("class_students", "52"): [{"ID": "21"}, {"ID": "22"}],
        ("class_students", "53"): [{"ID": "21"}],
        ("class_details", "53"): 500,
    }
    unusable_pull = pull | {("family_contacts", "10"): 500}
    older_pull = pull | {
        ("family_contacts", "10"): [PRIMARY_PARENT | {"FirstName": "Former"}] * 3
    }
    data_dir = write_recorded_replies(
        tmp_path,
        {
            (1, 1): older_pull,
            (1, 2): pull,
            (1, 3): unusable_pull,
            (2, 1): {},
            (3, 1): unusable_pull,
        },
    )
    directory_df = api_to_class_directory(spark, data_dir, str(tmp_path / "out"))
    actual_df = directory_df.select(
        *directory_df.columns[:5],
        "StudentName",
        "TeacherName",
        "Parent2FirstName",
        "Nikolaus"
    )
    assert rows_of(actual_df) == [
        (1, 2, "51", 3, "21", "Day, Ann", "Ray, Tom", "Kim", "None")
    ]
    csv_row_counts = {
        path.parent.name: len(read_csv_file(path))
        for path in tmp_path.glob("out/*/class_lists.csv")
    }
    assert csv_row_counts == {"1": 2, "2": 1}
    assert read_notice_keys(spark, tmp_path / "out") == {
        *((1, "entry_without_student", entry) for entry in ("51#1", "51#2")),
        *((1, "class_with_unanswered_request", class_id) for class_id in ("52", "53")),
        (1, "class_without_room", "51"),
        (3, "no_fitting_pull", "3"),
    }


def test_password_from_env_var_is_not_exposed_in_query_plan(
    spark, messy_dir, monkeypatch, capsys
):
    monkeypatch.setenv(classic.PASSWORD_ENV_VAR, "day-one")
    teachers_df = classic.build_teachers(
        Roster.read(spark, messy_dir), password=classic.resolve_password(spark, None)
    )
    assert {row.Password for row in teachers_df.collect()} == {"day-one"}
    teachers_df.explain(extended=True)
    assert "day-one" not in capsys.readouterr().out


def test_snapshot_diff_compares_only_latest_two_pulls_per_school(spark, tmp_path):
    old_contacts = [{"ID": "1", "a": None, "b": "x", "c": "same"}, {"ID": "2"}]
    new_contacts = [
        {"ID": "1", "c": "overruled"},
        {"ID": "1", "b": "X", "c": "same", "d": ""},
        {"ID": "3"},
    ]
    pulls = {
        (1, 1): {"contacts": [{"ID": "9"}]},
        (1, 2): {"contacts": old_contacts},
        (1, 3): {"contacts": new_contacts},
    }
    assert to_multiset(
        snapshot_diff(
            spark,
            write_recorded_replies(
                tmp_path, pulls | {(2, 4): {"contacts": old_contacts}}
            ),
        )
    ) == to_multiset(
        [
            (1, "contacts", "", "1", "b", "changed", "x", "X"),
            (1, "contacts", "", "1", "d", "changed", None, ""),
            (1, "contacts", "", "2", "", "removed", None, None),
            (1, "contacts", "", "3", "", "added", None, None),
        ]
    )


def test_roster_feed_delta_reports_added_removed_and_changed_users(spark, tmp_path):
    base_employee = {
        "school_id": 1,
        "job_position": "Teacher",
        "is_active": 1,
        "is_current": 1,
        "first_name": "Tom",
    }
    employees = [
        base_employee | {"employee_id": employee_id, "last_name": "Fox"}
        for employee_id in ("41", "43")
    ]
    pull = READY_SCHOOL_PAGES | {"employees": [TEACHER, TEACHER | {"ID": "44"}]}
    old_username = "Tom.Fox@school.example"
    new_username = "Tom.Ray@school.example"
    assert sorted(
        rows_of(
            roster_feed_delta(
                spark,
                write_recorded_replies(tmp_path, {(1, 1): pull}, employees=employees),
            )
        )
    ) == [
        (
            1,
            "41",
            "changed",
            "username,familyName,activeDirectoryMatchId,email",
            old_username,
            new_username,
        ),
        (1, "43", "removed", None, old_username, None),
        (1, "44", "added", None, None, new_username),
    ]
