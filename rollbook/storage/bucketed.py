"""Read and write bucketed Parquet directories, so joins and aggregations on the bucket keys avoid a shuffle.

Spark only tracks bucketing for catalog tables, so a directory is registered as an external table while it is written
or opened, and the table is dropped afterwards. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.text import quoted_name, sql_literal
from rollbook.storage.filesystem import qualify_path


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"rollbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write a new directory with one sorted file per bucket."""
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=qualify_path(df.sparkSession, path)
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read a directory, or a glob of directories, written by ``write_bucketed`` with the same keys and bucket count."""
    bucket_spec = (
        f"CLUSTERED BY ({', '.join(map(quoted_name, keys))}) INTO {num_buckets} BUCKETS"
    )
    location = sql_literal(qualify_path(spark, path))
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION {location}"
        )
        return spark.table(table_name)
