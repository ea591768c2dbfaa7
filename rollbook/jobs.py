"""Registry of the jobs exposed by the CLI. Each job takes a SparkSession as its first argument and returns a DataFrame."""

import inspect
from collections.abc import Callable

from rollbook.plans.api import bodies, changes, class_lists, details_upsert, ingest
from rollbook.plans.directory import account_list, reconcile, sync
from rollbook.plans.exams import analysis, percentile_model, scores
from rollbook.plans.exports import catalog, merging, querying, reshaping, shop
from rollbook.plans.feeds import classic, conversion, v21
from rollbook.plans.quality import (
    audits,
    duplicates,
    grade_model,
    links,
    phone_plans,
    preflight,
    rules,
    vocabulary,
)
from rollbook.plans.reports import class_directory, networks, reach, registration
from rollbook.plans.roster import families, people, schools
from rollbook.streaming import orders, replies

JOBS_BY_TOPIC = {
    "REST service": (
        bodies.reply_fields_flat,
        bodies.reply_escape_repair,
        changes.snapshot_diff,
        changes.cached_snapshot_diff,
        changes.api_cache_diff,
        changes.roster_feed_delta,
        changes.enrollment_changes,
        changes.student_grade_history,
        details_upsert.student_details_upsert,
        ingest.fetch_snapshot,
        ingest.fetch_roster_feed,
        ingest.cache_inventory,
        ingest.api_crawl,
        ingest.snapshot_ingest,
        ingest.api_to_roster_feed,
        ingest.api_to_classic_feed,
        ingest.classic_feed_preview,
        ingest.api_to_account_list,
        ingest.api_to_validation_report,
        ingest.api_registration_report,
        class_lists.fetch_class_directory,
        class_lists.api_to_class_directory,
    ),
    "Feeds": (
        classic.roster_feed_classic,
        classic.classic_schools,
        classic.classic_students,
        classic.classic_sections,
        classic.classic_teachers,
        classic.classic_enrollments,
        classic.classic_guardian_users,
        classic.classic_guardian_links,
        conversion.convert_export_folder,
        conversion.flat_export_conversion,
        conversion.convert_schools,
        conversion.convert_teachers,
        conversion.convert_enrollments,
        conversion.convert_sections,
        conversion.convert_students,
        conversion.convert_guardian_users,
        conversion.convert_guardian_links,
        v21.roster_feed_v21,
        v21.v21_orgs,
        v21.v21_users,
        v21.v21_roles,
        v21.v21_classes,
        v21.v21_enrollments,
        v21.v21_sessions,
        v21.v21_courses,
        v21.v21_relationships,
    ),
    "Reports": (
        class_directory.class_directory_report,
        networks.household_groups,
        networks.staff_reporting_chains,
        reach.approx_guardian_reach,
        registration.registration_report,
        registration.class_head_counts,
    ),
    "Roster": (
        families.family_parent_slots,
        families.family_ranked_contacts,
        families.family_mailing_addresses,
        people.student_addresses,
        people.staff_addresses,
        people.contact_phone_cleanup,
        people.student_form_fields,
        schools.school_readiness,
    ),
    "Data quality": (
        audits.family_contact_audit,
        audits.class_setup_audit,
        duplicates.address_collisions,
        duplicates.duplicate_students,
        duplicates.near_duplicate_families,
        grade_model.missing_grade_model,
        links.failed_lookups,
        links.feed_dangling_references,
        links.user_id_clashes,
        links.family_route_conflicts,
        links.class_list_mismatches,
        phone_plans.phone_numbering_plan_check,
        phone_plans.form_phone_check,
        preflight.feed_preflight,
        preflight.job_notices,
        rules.validation_report,
        rules.single_class_students,
        vocabulary.unmapped_values,
    ),
    "Directory": (
        account_list.student_account_list,
        reconcile.account_creation_plan,
        reconcile.account_status_plan,
        reconcile.password_reset_plan,
        reconcile.group_cleanup_plan,
        sync.sync_directory,
    ),
    "Exams": (
        analysis.exam_results_for_parents,
        analysis.exam_raw_final_mismatches,
        analysis.approx_exam_quantiles,
        percentile_model.exam_percentile_model,
        scores.convert_exam_reports,
        scores.exam_scores_raw,
        scores.exam_scores_final,
        scores.html_table_cells,
    ),
    "CSV exports": (
        catalog.csv_table_catalog,
        catalog.csv_column_types,
        catalog.drop_folder_files,
        merging.merge_csv_files,
        merging.csv_merge_left,
        merging.csv_merge_inner,
        merging.csv_merge_typed,
        merging.csv_merge_all_columns,
        reshaping.reshape_csv_files,
        shop.csv_user_functions,
        querying.query_csv_files,
        shop.csv_sql_user_query,
        shop.csv_sql_filter_project,
        shop.csv_sql_unpaid_orders,
        shop.csv_sql_top_products,
        shop.csv_sql_missing_volunteers,
        shop.csv_sql_units_by_price,
    ),
    "Streams": (
        orders.watch_order_folder,
        orders.stream_order_files,
        replies.stream_latest_replies,
        replies.stream_fetch_health,
        replies.stream_student_findings,
        replies.stream_new_accounts,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}


def takes_only_data_dir(job: Callable) -> bool:
    """Return whether ``spark`` and ``data_dir`` are the job's only required parameters."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
