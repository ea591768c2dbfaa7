"""Streaming results must match a single batch run across incremental input, restarts and batch replays."""

import pyarrow.parquet as pq
import pytest

from rollbook.streaming import orders, replies
from tests.support import to_multiset, expected, rows_of

STREAMS = {
    replies.stream_latest_replies: "api_replies",
    replies.stream_fetch_health: "api_replies",
    replies.stream_student_findings: "api_replies",
    replies.stream_new_accounts: "api_replies",
    orders.stream_order_files: "export_files",
}


def test_reply_id_state_is_stored_in_rocksdb(spark, messy_dir, tmp_path):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(provider_key)
    replies.stream_fetch_health(spark, messy_dir, str(tmp_path))
    assert (
        "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
        and spark.conf.get(provider_key) == original_provider
    )


def test_each_unusable_reply_is_quarantined_once(spark, messy_dir, tmp_path):
    replies.stream_latest_replies(spark, messy_dir, str(tmp_path))
    unusable_ids = [
        (row["reply_id"],)
        for row in expected(messy_dir, "read_replies").to_pylist()
        if not row["usable"]
    ]
    assert to_multiset(
        replies.unusable_replies_table(spark, str(tmp_path)).read().select("reply_id")
    ) == to_multiset(unusable_ids)


def test_late_arriving_export_inserts_orders_without_overwriting_newer_ones(
    spark, tmp_path
):
    landing_dir = tmp_path / "drop" / "12"
    state_dir = str(tmp_path / "state")
    landing_dir.mkdir(parents=True)
    (landing_dir / "Orders_01-02-2026-080000.csv").write_text(
        "Order Number,Total Amount\n1,first\n1,amended\n,lost\n"
    )
    orders.watch_order_folder(spark, str(tmp_path / "drop"), state_dir)
    (landing_dir / "Orders_12-31-2025-080000.csv").write_text(
        "Total Amount,Order Number\nstale,1\nadded,2\nragged\n"
    )
    for invalid_timestamp in (
        "02-30-2026-080000",
        "03-01-2026-240000",
        "03-01-2026-235960",
    ):
        (landing_dir / f"Orders_{invalid_timestamp}.csv").write_text(
            "Order Number,Total Amount\n1,wrong\n"
        )

    orders_df = orders.watch_order_folder(spark, str(tmp_path / "drop"), state_dir)
    assert to_multiset(
        orders_df.select("school_id", "OrderNumber", "TotalAmount")
    ) == to_multiset([(12, "1", "amended"), (12, "2", "added")])
    rejected_df = (
        orders.rejected_orders_table(spark, state_dir).read().select("reason", "detail")
    )
    assert sorted(rows_of(rejected_df)) == [
        ("no_order_number", ",lost"),
        ("ragged_record", "ragged"),
    ]
