"""Test physical plans for scan pruning, predicate pushdown, shuffle counts and JVM-only execution."""

import re

import pytest

from rollbook import Roster
from rollbook.plans.directory.reconcile import group_cleanup_plan
from rollbook.plans.feeds import classic, conversion, v21
from rollbook.plans.quality import audits, links, rules
from rollbook.plans.reports.class_directory import class_lists
from rollbook.plans.reports.registration import registrations
from rollbook.plans.roster import people
from rollbook.sources.csv_exports import CsvExports, ParsedExports
from rollbook.sources.tables import read_table
from tests.support import executed_plan

pytestmark = pytest.mark.usefixtures("many_tasks")

# Maximum number of shuffles allowed per table when no input is small enough to broadcast.
SHUFFLE_BUDGETS = {
    v21.users: 1,
    v21.roles: 1,
    v21.enrollments: 3,
    v21.relationships: 4,
    classic.students: 0,
    classic.guardian_users: 2,
    registrations: 12,
    class_lists: 10,
    rules.validate: 10,
    audits.audit_families: 3,
    links.family_routes: 7,
}


@pytest.mark.parametrize("table", SHUFFLE_BUDGETS)
def test_roster_tables_use_only_equi_joins_and_no_python_udfs(spark, messy_dir, table):
    plan = executed_plan(table(Roster.read(spark, messy_dir)))
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|SinglePartition|Broadcast", plan
    )
    assert plan.count("Exchange hashpartitioning") <= SHUFFLE_BUDGETS[table]


def test_csv_files_are_parsed_in_single_scan_without_shuffle(spark, messy_dir):
    plan = executed_plan(
        conversion.build_sections(
            CsvExports.parse(read_table(spark, messy_dir, "export_files"))
        )
    )
    assert (
        not re.search("Exchange|Python|InArrow", plan) and plan.count("FileScan") == 1
    )


def test_school_filter_is_pushed_down_and_nested_fields_are_pruned(
    spark, messy_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(
        people.get_graded_students(Roster.read(spark, messy_dir, schools=[2])).select(
            "student_id"
        )
    )
    assert "EqualTo(school_id,2)" in plan
    assert "details:struct<first_name:string,last_name:string,grade:string>>" in plan


def test_group_prefix_filter_is_pushed_down(spark, messy_dir):
    assert "StringStartsWith(display_name,Exp0824_)" in executed_plan(
        group_cleanup_plan(spark, messy_dir)
    )


def test_conversion_scans_only_relevant_partitions_of_parsed_exports(spark, messy_dir):
    parsed_exports = ParsedExports(
        CsvExports.read(spark, messy_dir), conversion.INPUT_FILES
    )
    plan = executed_plan(conversion.guardian_links(parsed_exports))
    assert "file_text" not in plan and re.search(
        r"PartitionFilters: \[[^]]*= students", plan
    )
    assert "file_text" not in executed_plan(
        conversion.find_missing_inputs(CsvExports.read(spark, messy_dir))
    )
