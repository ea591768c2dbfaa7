"""Test input validation and idempotency of directory plans and directory sync."""

import pytest

from rollbook.plans.directory import reconcile
from rollbook.plans.directory.sync import sync_directory
from tests.support import read_notice_keys, rows_of


def test_rejects_school_missing_group_unless_group_is_none(spark, messy_dir, tmp_path):
    with_group = reconcile.account_creation_plan(spark, messy_dir, str(tmp_path))
    assert read_notice_keys(spark, tmp_path) == {
        (3, "unknown_group", "3"),
        (9, "unknown_group", "9"),
    }
    assert {row.school_id for row in with_group.collect()} == {1, 2}
    without_group = reconcile.account_creation_plan(spark, messy_dir, group=None)
    assert set(rows_of(without_group.select("school_id", "group_id"))) == {
        (school, None) for school in (1, 2, 3, 9)
    }


def write_list(folder, csv_text):
    (folder / "1").mkdir(parents=True)
    (folder / "1" / "student_accounts.csv").write_text(csv_text)
    return str(folder)


def test_edited_roster_skips_and_reports_emails_outside_student_domain(
    spark, messy_dir, tmp_path
):
    # Names and codes are synthetic.
    roster_dir = write_list(
        tmp_path / "list",
        "FirstName,LastName,SourceId,EmailAddress\n"
        "Ann,Lee,CODE-1,ANN.LEE@student.school.example\n"
        "New,Kid,CODE-2,new.kid@student.school.example\n"
        "Ann,Lee,CODE-3,ann.lee@school.example\n",
    )
    plan = reconcile.password_reset_plan(
        spark, messy_dir, str(tmp_path), roster_csv=roster_dir
    )
    assert set(rows_of(plan.select("first_name", "action"))) == {
        ("Ann", "reset"),
        ("New", "missing"),
    }
    assert "CODE" not in str(rows_of(plan))
    assert read_notice_keys(spark, tmp_path) == {
        (1, "outside_student_domain", "ann.lee@school.example"),
        (2, "empty_roster", "2"),
        (5, "empty_roster", "5"),
    }


def test_single_roster_file_requires_explicit_school(spark, messy_dir, tmp_path):
    path = tmp_path / "pupils.csv"
    path.write_text(
        "EmailAddress,SourceId,LastName,FirstName\nNew.Kid@student.school.example,,Kid,New\n"
    )
    plan = reconcile.account_creation_plan(
        spark, messy_dir, roster_csv=str(path), schools=[2]
    )
    assert rows_of(plan.select("school_id", "mail_nickname", "display_name")) == [
        (2, "new.kid", "New Kid")
    ]
    with pytest.raises(ValueError, match="name the one school"):
        reconcile.account_creation_plan(spark, messy_dir, roster_csv=str(path))


def test_rejects_roster_missing_required_columns(spark, messy_dir, tmp_path):
    with pytest.raises(ValueError, match="needs the columns"):
        reconcile.account_status_plan(
            spark, messy_dir, roster_csv=write_list(tmp_path, "Email,Name\na,b\n")
        )


def test_rejects_empty_group_prefix(spark, messy_dir):
    with pytest.raises(ValueError, match="empty prefix"):
        reconcile.group_cleanup_plan(spark, messy_dir, prefix="")
