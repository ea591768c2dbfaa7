"""Test jobs that run Python code on workers that cannot import the package. The API is stubbed."""

import os
import subprocess
import sys
from pathlib import Path

import rollbook

JOBS = """
import sys
from concurrent.futures import ThreadPoolExecutor

sys.path.insert(0, sys.argv[1])
from rollbook import build_session
from rollbook.jobs import JOBS
from rollbook.sources.crawl import crawl
from rollbook.sources.service import LiveService


def live_crawl(spark, _):
    source = LiveService(spark, [1], lambda path: (200, "[]"), connections=2)
    return crawl(source, source.pulls(), "crawl").requests


def saved_pages(spark, _):
    JOBS["convert_exam_reports"](spark, ["pages"], "scores/sheet.csv")
    return JOBS["job_notices"](spark, "scores")


settings = {"spark.sql.shuffle.partitions": "2", "spark.default.parallelism": "2", "spark.driver.memory": "2g"}
settings["spark.driver.extraJavaOptions"] = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
spark = build_session("local[4]", settings)
names = "reply_fields_flat csv_user_functions csv_sql_units_by_price near_duplicate_families exam_percentile_model"
jobs = [live_crawl, saved_pages, JOBS["roster_feed_v21"], *(JOBS[name] for name in names.split())]
assert all(ThreadPoolExecutor(4).map(lambda job: job(spark, sys.argv[2]).collect(), jobs))
"""


def test_jobs_run_without_package_on_workers(data_root, tmp_path):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "empty.html").touch()
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        JOBS,
        str(Path(rollbook.__file__).parents[1]),
        str(data_root / "sf0.001"),
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, "\n".join(
        line for line in result.stderr.splitlines() if not line.startswith("\tat ")
    )
