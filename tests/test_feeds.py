"""Tests for the output files of feed and sheet jobs, compared with the reference SQL for each table."""

import pytest
from pyspark.sql import functions as F

from rollbook import Roster, Site
from rollbook.plans.directory.account_list import student_account_list
from rollbook.plans.feeds import classic, v21
from rollbook.plans.reports.class_directory import class_directory_report
from rollbook.plans.reports.registration import registration_report
from tests.support import to_multiset, expected, read_csv_file, rows_of

V21_FILE_QUERIES = {
    name: f"v21_{name}"
    for name in (
        "orgs",
        "users",
        "roles",
        "classes",
        "enrollments",
        "courses",
        "relationships",
    )
}
V21_FILE_QUERIES["academicSessions"] = "v21_sessions"
CLASSIC_FILE_QUERIES = {
    name: name
    for name in ("schools", "students", "sections", "teachers", "enrollments")
}
CLASSIC_FILE_QUERIES |= {
    "user": "guardian_users",
    "guardianrelationship": "guardian_links",
}


def build_expected_file(data_dir, query, school, excluded_columns):
    """Return the expected CSV header and records for one school from a reference query."""
    table = expected(data_dir, query)
    school_column = next(
        name
        for name in table.column_names
        if name.lower() in ("school_key", "school_id")
    )
    output_columns = [
        name for name in table.column_names if name not in excluded_columns
    ]
    rows = sorted(
        (row for row in table.to_pylist() if row[school_column] == school),
        key=lambda row: row.get("line_no", 0),
    )
    header = [
        name.replace("_", " ") if "guardian" in query else name
        for name in output_columns
    ]
    return header, [
        ["" if row[name] is None else str(row[name]) for name in output_columns]
        for row in rows
    ]


def check_feed(data_dir, output_dir, summary_df, schools, queries):
    assert schools and {path.name for path in output_dir.iterdir()} == {
        "manifests",
        "notices",
        *map(str, schools),
    }
    expected_summary = []
    for school in schools:
        assert {path.name for path in (output_dir / str(school)).iterdir()} == {
            f"{name}.csv" for name in queries
        }
        for name, query in queries.items():
            header, records = build_expected_file(
                data_dir, query, school, {"school_id", "school_key", "line_no"}
            )
            written_rows = read_csv_file(output_dir / str(school) / f"{name}.csv")
            normalize_order = (
                list if "line_no" in expected(data_dir, query).column_names else sorted
            )
            assert (written_rows[0], normalize_order(written_rows[1:])) == (
                header,
                normalize_order(records),
            )
            non_empty_count = sum(cell != "" for record in records for cell in record)
            expected_summary.append(
                (school, name, ",".join(header), len(records), non_empty_count)
            )
    assert to_multiset(summary_df) == to_multiset(expected_summary)


def ready_schools(data_dir, flag_column):
    return [
        row["school_id"]
        for row in expected(data_dir, "school_readiness").to_pylist()
        if row[flag_column]
    ]


CONVERTED_FILE_QUERIES = {
    name: f"convert_{table}" for name, table in CLASSIC_FILE_QUERIES.items()
}


def test_feed_uses_configured_site_domains(spark, messy_dir):
    users_df = v21.v21_users(
        spark,
        messy_dir,
        site=Site(staff_domain="staff.example", student_domain="pupils.example"),
    )
    domains = {
        name.rsplit("@", 1)[1]
        for (name,) in rows_of(
            users_df.where("userNumber IS NOT NULL").select("username")
        )
    }
    assert domains == {"staff.example", "pupils.example"}


def test_teachers_use_caller_supplied_password(spark, messy_dir):
    # Dummy password for this test.
    teachers_df = classic.build_teachers(
        Roster.read(spark, messy_dir), password=F.lit("first-day")
    )
    assert set(rows_of(teachers_df.select("Password"))) == {("first-day",)}
