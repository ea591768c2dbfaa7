"""Recurring sync that exports the account list and reconciles a stored copy of the directory with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.plans.directory.account_list import (
    ACCOUNT_LIST_COLUMNS,
    build_account_list,
    write_account_list,
)
from rollbook.plans.directory.reconcile import ChangePlan, Reconciliation
from rollbook.session import run_concurrently
from rollbook.sources.tables import (
    TABLE_SCHEMAS,
    Roster,
    SchoolIds,
    filter_by_schools,
    read_table,
)
from rollbook.sources.written_files import read_written_rows
from rollbook.storage.filesystem import join
from rollbook.storage.keyed_table import KeyedTable, make_keep_latest_merge
from rollbook.storage.workspace import materialize, resolve_output_folder

ACCOUNT_KEY = ("school_id", "user_principal_name")


def open_directory_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the directory table, which stores each account's latest ``change`` and its ``sync`` version."""
    schema = f"{TABLE_SCHEMAS['directory_users']}, change string, sync int"
    return KeyedTable(
        spark, path, schema, make_keep_latest_merge(ACCOUNT_KEY, ["sync"])
    )


def build_sync_plan(reconciliation: Reconciliation) -> ChangePlan:
    """Combine account creations and status changes. New accounts start enabled, so the two never overlap."""
    status_plan = reconciliation.status()
    inserts = reconciliation.creation().changes.select(
        *ACCOUNT_KEY, F.lit(True), F.lit("created")
    )
    updates = status_plan.changes.select(
        *ACCOUNT_KEY, F.col("action") == "enable", F.concat("action", F.lit("d"))
    )
    return ChangePlan(
        inserts.union(updates).toDF(*ACCOUNT_KEY, "account_enabled", "change"),
        status_plan.notices,
    )


def sync_directory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    apply: bool = False,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return the post-sync directory with each account's change. This is a dry run unless ``apply`` is set.

    The table is initialized from the directory users in ``data_dir``. Each sync is a single upsert, so an
    interrupted run leaves no partial changes and the next run recomputes its plan from the stored state.
    """
    folder = resolve_output_folder(spark, output_dir, "directory-sync")
    table = open_directory_table(spark, join(folder, "directory"))
    roster = Roster.read(spark, data_dir, schools)
    initial_users = read_table(spark, data_dir, "directory_users").withColumns(
        {"change": F.lit("none"), "sync": F.lit(0)}
    )
    written_files, _ = run_concurrently(
        spark,
        lambda: write_account_list(
            build_account_list(roster, site), roster, join(folder, "roster")
        ),
        lambda: table.upsert(initial_users, version=0, one_per_key=True),
    )
    accounts = materialize(
        read_written_rows(written_files, ACCOUNT_LIST_COLUMNS).hint("rebalance")
    )

    before = table.read()
    sync_version = table.version() + 1
    plan = build_sync_plan(
        Reconciliation(accounts, filter_by_schools(before, schools), site)
    )
    changes = plan.report(folder).withColumn("sync", F.lit(sync_version))
    if apply:
        table.upsert(changes, sync_version, one_per_key=True)
    after = table.read() if apply else table.merge(before.unionByName(changes))
    change = F.when(F.col("sync") == sync_version, F.col("change")).otherwise("none")
    return after.select(*ACCOUNT_KEY, "account_enabled", change.alias("change"))


def directory_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the sync for all schools and return the updated directory table."""
    return sync_directory(spark, data_dir, output_dir, apply=True)
