"""Crawl all of a school's data: fetch the root lists first, then the child entities of each listed record."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import null_string, string_array_literal
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import last_row_per_key, top_rows_per_key, union_by_name
from rollbook.sources.entities import CHILD_ENTITIES, ROOT_ENTITIES
from rollbook.sources.journal import Journal
from rollbook.sources.replies import HTTP_OK, REPLY_ORDER, parse_records
from rollbook.sources.service import PULL_KEYS, REQUEST_KEYS, ReplySource
from rollbook.storage.filesystem import join, unique_name
from rollbook.storage.notices import Outcome, build_notices
from rollbook.storage.workspace import with_size_stats, store


@dataclass(frozen=True)
class CrawlResult:
    """The persisted result of a crawl.

    ``replies`` holds every raw reply with a ``usable`` flag. ``requests`` has one row per request, with its
    ``attempts``, the latest usable ``reply_id``, and an ``outcome`` of data, no_data, failed or missing.
    """

    replies: DataFrame
    requests: DataFrame

    def pulls(self) -> DataFrame:
        """Return each pull with its ``unanswered`` request count. A pull is complete when the count is zero."""
        return self.requests.groupBy(*PULL_KEYS).agg(
            F.count_if(F.isnull("reply_id")).alias("unanswered")
        )

    def newest_complete_pulls(self, count: int = 1) -> DataFrame:
        """Return up to ``count`` of the latest complete pulls per school, ranked by ``age`` (1 is the latest)."""
        complete_pulls = self.pulls().where(F.col("unanswered") == 0).select(*PULL_KEYS)
        return top_rows_per_key(
            complete_pulls, ["school_id"], [F.desc("pull_id")], count, place="age"
        )

    def usable_replies(self, pulls: DataFrame) -> DataFrame:
        """Return the usable replies for the given pulls, including the columns of ``pulls``."""
        return lookup_join(
            self.replies.where("usable"), with_size_stats(pulls), PULL_KEYS
        )

    def answers(self, pulls: DataFrame) -> DataFrame:
        """Return the latest usable reply for each request in the given pulls."""
        reply_keys = lookup_join(
            self.requests.select(*PULL_KEYS, "reply_id"), pulls, PULL_KEYS, "left_semi"
        )
        replies = lookup_join(
            self.replies.where("usable"),
            with_size_stats(reply_keys),
            reply_keys.columns,
            "left_semi",
        )
        return last_row_per_key(replies, REQUEST_KEYS, REPLY_ORDER)

    def request_notices(self) -> DataFrame:
        unanswered = self.requests.where(F.isnull("reply_id"))
        request_key = F.concat_ws("/", "pull_id", "entity", "parent_id")
        return build_notices(
            unanswered,
            Outcome.WARNING,
            F.concat(F.lit("request_"), "outcome"),
            request_key,
        )

    def pull_notices(self) -> DataFrame:
        incomplete_pulls = self.pulls().where(F.col("unanswered") > 0)
        detail = F.format_string("%d requests unanswered", "unanswered")
        return build_notices(
            incomplete_pulls, Outcome.REFUSED, "incomplete_pull", "pull_id", detail
        )


def build_requests(
    df: DataFrame, entities: Sequence[str], parent_column: str | None = None
) -> DataFrame:
    """Build one request per row and entity, scoped to the ID in ``parent_column`` if given, otherwise to the school."""
    parent_id = F.col(parent_column) if parent_column else null_string()
    return df.select(
        *PULL_KEYS,
        F.explode(string_array_literal(entities)).alias("entity"),
        parent_id.alias("parent_id"),
    )


def crawl(source: ReplySource, pulls: DataFrame, folder: str) -> CrawlResult:
    """Fetch root entities, then child entities, for the given pulls and record the replies in the journal in ``folder``.

    If the journal holds an interrupted crawl of these pulls, only its unanswered requests are sent.
    """
    journal = Journal(pulls.sparkSession, folder)
    root_requests = build_requests(pulls, ROOT_ENTITIES)
    root_replies = journal.fetch(source, root_requests, "roots", ROOT_ENTITIES)
    child_requests = _build_child_requests(root_replies)
    child_replies = journal.fetch(
        source, child_requests, "children", list(chain(*CHILD_ENTITIES.values()))
    )
    replies = root_replies.unionByName(child_replies)
    outcomes = _summarize_request_outcomes(
        union_by_name([root_requests, child_requests, replies])
    )
    return CrawlResult(
        replies, store(outcomes, join(folder, "requests", unique_name()))
    )


def _build_child_requests(root_replies: DataFrame) -> DataFrame:
    entity = F.col("entity")
    parent_ids = F.coalesce(
        *(
            F.when(entity == root, parse_records(root, "struct<ID string>")["ID"])
            for root in CHILD_ENTITIES
        )
    )
    child_entities = F.coalesce(
        *(
            F.when(entity == root, F.lit(names))
            for root, names in CHILD_ENTITIES.items()
        )
    )
    list_replies = root_replies.where(F.col("usable") & entity.isin(*CHILD_ENTITIES))
    return (
        last_row_per_key(
            list_replies.select(*REQUEST_KEYS, *REPLY_ORDER, parent_ids.alias("ids")),
            REQUEST_KEYS,
            REPLY_ORDER,
        )
        .select(
            *PULL_KEYS, "entity", F.explode(F.array_distinct("ids")).alias("parent_id")
        )
        .where(F.isnotnull("parent_id"))
        .select(*PULL_KEYS, F.explode(child_entities).alias("entity"), "parent_id")
    )


def _summarize_request_outcomes(requests_and_replies: DataFrame) -> DataFrame:
    deduplicated = requests_and_replies.select(
        *REQUEST_KEYS, *REPLY_ORDER, "http_status", "usable"
    ).distinct()
    summary = deduplicated.groupBy(*REQUEST_KEYS).agg(
        F.count("reply_id").alias("attempts"),
        F.max(F.when(F.col("usable"), F.struct(*REPLY_ORDER, "http_status"))).alias(
            "latest"
        ),
    )
    outcome = (
        F.when(F.col("attempts") == 0, "missing")
        .when(F.isnull("latest"), "failed")
        .when(F.col("latest.http_status") == HTTP_OK, "data")
        .otherwise("no_data")
    )
    return summary.select(
        *REQUEST_KEYS, "attempts", "latest.reply_id", outcome.alias("outcome")
    )
