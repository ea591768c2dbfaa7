"""Build change plans for the identity directory. The directory is only read, so every plan is a dry run.

Accounts are matched on school and lowercase email address. Plans never include passwords or the student
codes used to derive initial passwords.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.functions.names import full_name, in_student_domain, mail_nickname
from rollbook.functions.text import null_string
from rollbook.operators.joins import (
    lookup_join,
    lookup_required,
    find_unreferenced_rows,
)
from rollbook.plans.directory.account_list import build_account_list, read_account_list
from rollbook.sources.tables import Roster, SchoolIds, read_table
from rollbook.storage.notices import Outcome, build_notices, write_notices
from rollbook.storage.workspace import (
    materialize,
    with_size_stats,
    resolve_output_folder,
)

ADDRESS_KEY = ("school_id", "address")


@dataclass(frozen=True)
class ChangePlan:
    changes: DataFrame
    notices: list[DataFrame]

    def report(self, output_dir: str | None) -> DataFrame:
        """Write the notices and return the planned changes."""
        write_notices(
            self.notices,
            resolve_output_folder(
                self.changes.sparkSession, output_dir, "directory-plan"
            ),
        )
        return self.changes


@dataclass(frozen=True)
class Reconciliation:
    """Reconciles an account list with the directory's users."""

    accounts: DataFrame
    users: DataFrame
    site: Site = DEFAULT_SITE

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        roster_csv: str | None,
        schools: SchoolIds,
        site: Site,
    ) -> Reconciliation:
        """Read the account list from ``roster_csv`` if provided, otherwise build it from the student roster."""
        if roster_csv:
            accounts = read_account_list(spark, roster_csv, schools)
        else:
            accounts = build_account_list(Roster.read(spark, data_dir, schools), site)
        return cls(
            materialize(accounts),
            read_table(spark, data_dir, "directory_users", schools),
            site,
        )

    def creation(
        self, groups: DataFrame | None = None, group_name: str | None = None
    ) -> ChangePlan:
        """Plan new accounts for listed students who do not have one.

        Students are deduplicated by address, keeping the name of the one with the lowest student code.
        If ``group_name`` is set, schools without a group of that name are rejected.
        """
        first_student = F.min(
            F.struct(F.isnull("SourceId"), "SourceId", "LastName", "FirstName")
        )
        deduplicated = (
            self._listed()
            .groupBy(*ADDRESS_KEY)
            .agg(first_student.alias("first"), F.count("*").alias("claimants"))
        )
        missing = deduplicated.join(self._existing(), list(ADDRESS_KEY), "left_anti")
        notices = [self._outside_domain()]
        if group_name is None:
            missing = missing.withColumn("group_id", null_string())
        else:
            matching_groups = groups.where(F.col("display_name") == group_name)
            target_groups = matching_groups.groupBy("school_id").agg(
                F.min("group_id").alias("group_id")
            )
            missing = lookup_join(missing, target_groups, ["school_id"])
            rejected_schools = lookup_required(
                self._listed_schools(), target_groups, ["school_id"]
            ).missing
            notices.append(
                build_notices(
                    rejected_schools,
                    Outcome.REFUSED,
                    "unknown_group",
                    detail=F.lit(group_name),
                )
            )
        changes = missing.select(
            "school_id",
            F.col("address").alias("user_principal_name"),
            full_name("first.FirstName", "first.LastName").alias("display_name"),
            F.col("first.FirstName").alias("given_name"),
            F.col("first.LastName").alias("surname"),
            mail_nickname("address").alias("mail_nickname"),
            F.lit(self.site.student_license).alias("license"),
            F.lit(self.site.age_group).alias("age_group"),
            F.lit(self.site.usage_location).alias("usage_location"),
            "group_id",
            "claimants",
        )
        return ChangePlan(changes, notices)

    def status(self) -> ChangePlan:
        """Plan which student accounts to enable or disable.

        Schools with an empty account list are rejected to avoid disabling all of their student accounts.
        """
        student_accounts = self._existing().where(
            in_student_domain("address", self.site)
        )
        in_scope = lookup_join(
            student_accounts,
            with_size_stats(self._listed_schools()),
            ["school_id"],
            "left_semi",
        )
        changes = (
            _with_match_flag(in_scope, self._listed(), "is_listed")
            .where(~F.col("account_enabled").eqNullSafe(F.col("is_listed")))
            .select(
                "school_id",
                "user_principal_name",
                F.col("account_enabled").alias("was_enabled"),
                F.when(F.col("is_listed"), "enable")
                .otherwise("disable")
                .alias("action"),
            )
        )
        return ChangePlan(changes, [self._empty_lists()])

    def password_reset(self) -> ChangePlan:
        """Plan a password reset for each listed student, flagging those without an account as missing."""
        changes = _with_match_flag(
            self._listed(), self._existing(), "has_account"
        ).select(
            "school_id",
            F.col("address").alias("user_principal_name"),
            F.col("FirstName").alias("first_name"),
            F.col("LastName").alias("last_name"),
            F.when(F.col("has_account"), "reset").otherwise("missing").alias("action"),
        )
        return ChangePlan(changes, [self._outside_domain(), self._empty_lists()])

    def _listed(self) -> DataFrame:
        students = self.accounts.where(in_student_domain("EmailAddress", self.site))
        return students.withColumn("address", F.lower("EmailAddress"))

    def _existing(self) -> DataFrame:
        return self.users.withColumn("address", F.lower("user_principal_name"))

    def _listed_schools(self) -> DataFrame:
        return self._listed().select("school_id").distinct()

    def _outside_domain(self) -> DataFrame:
        out_of_domain = self.accounts.where(
            ~in_student_domain("EmailAddress", self.site).eqNullSafe(True)
        )
        return build_notices(
            out_of_domain, Outcome.SKIPPED, "outside_student_domain", "EmailAddress"
        )

    def _empty_lists(self) -> DataFrame:
        unlisted_schools = find_unreferenced_rows(
            self.users.select("school_id").distinct(), self._listed(), ["school_id"]
        )
        return build_notices(unlisted_schools, Outcome.REFUSED, "empty_roster")


def _with_match_flag(df: DataFrame, lookup: DataFrame, flag_column: str) -> DataFrame:
    """Flag rows whose address key exists in ``lookup``. Duplicate lookup keys do not duplicate rows."""
    lookup_keys = lookup.select(*ADDRESS_KEY, F.lit(True).alias(flag_column)).distinct()
    return lookup_join(df, lookup_keys, ADDRESS_KEY, "left").withColumn(
        flag_column, F.isnotnull(flag_column)
    )


def find_expired_groups(groups: DataFrame, prefix: str) -> DataFrame:
    if not prefix:
        raise ValueError("an empty prefix would match every group")
    return groups.where(F.col("display_name").startswith(prefix))


def account_creation_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group: str | None = "New Students",
    roster_csv: str | None = None,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return the accounts to create for students without one, including their license and optional group."""
    groups = read_table(spark, data_dir, "directory_groups", schools) if group else None
    plan = Reconciliation.read(spark, data_dir, roster_csv, schools, site).creation(
        groups, group or None
    )
    return plan.report(output_dir)


def account_status_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    roster_csv: str | None = None,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return the student accounts to enable or disable so that exactly the listed students can sign in."""
    return (
        Reconciliation.read(spark, data_dir, roster_csv, schools, site)
        .status()
        .report(output_dir)
    )


def password_reset_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    roster_csv: str | None = None,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return the start-of-year password resets for listed students, flagging missing accounts."""
    return (
        Reconciliation.read(spark, data_dir, roster_csv, schools, site)
        .password_reset()
        .report(output_dir)
    )


def group_cleanup_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = "Exp0824_",
    schools: SchoolIds = None,
) -> DataFrame:
    """Return the expired groups to delete. The sync service marks them by adding ``prefix`` to their names."""
    return find_expired_groups(
        read_table(spark, data_dir, "directory_groups", schools), prefix
    )
