"""Apply user-defined functions to a DataFrame without leaking session state.

A function is any callable that takes columns and returns a column: a vectorized ``pandas_udf`` or ``arrow_udf``,
or plain Python that builds a Spark expression.
"""

from __future__ import annotations

import re
import runpy
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager, nullcontext

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.udtf import UserDefinedTableFunction

from rollbook.functions.text import column_named
from rollbook.operators.columns import insert_column

Step = Callable[[DataFrame], DataFrame]
SqlFunctions = Mapping[str, Callable[..., Column] | UserDefinedTableFunction]

# Function names are session-wide, so blocks that register functions must run one at a time.
_NAMES_IN_USE = threading.RLock()


def _to_columns(df: DataFrame, columns: tuple[str, ...]) -> list[Column]:
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(
            f"a function asks for a column that is not there: {', '.join(missing)}"
        )
    return [column_named(name) for name in columns]


def _validate_new_column_names(df: DataFrame, *names: str) -> None:
    if collisions := [
        name for name in names if name.lower() in map(str.lower, df.columns)
    ]:
        raise ValueError(f"there is a column {', '.join(collisions)} already")


def keep_rows(predicate: Callable[..., Column], *columns: str) -> Step:
    """Return a step that filters rows by applying ``predicate`` to ``columns``. A null result drops the row."""
    return lambda df: df.where(predicate(*_to_columns(df, columns)))


def add_derived(
    name: str, function: Callable[..., Column], *columns: str, after: str | None = None
) -> Step:
    """Return a step that derives a new column from ``columns`` and inserts it last, or after the ``after`` column."""

    def step(df: DataFrame) -> DataFrame:
        _validate_new_column_names(df, name)
        return insert_column(
            df, name, function(*_to_columns(df, columns)), after or df.columns[-1]
        )

    return step


def expand_rows(
    function: Callable[..., pd.DataFrame], added_ddl: str, *columns: str
) -> Step:
    """Return a step that expands each row into zero or more rows, appending the columns declared in ``added_ddl``.

    The function receives each batch as one Series per column. The index of the DataFrame it returns identifies each
    output row's source row, as it does after ``explode``. The original columns are never round-tripped through
    pandas, which would lose precision on large integers in columns that contain nulls.
    """

    def step(df: DataFrame) -> DataFrame:
        added_schema = StructType.fromDDL(added_ddl)
        _to_columns(df, columns)
        _validate_new_column_names(df, *added_schema.names)

        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                result = function(
                    *(batch[name].to_pandas().rename(name) for name in columns)
                )
                if len(result):
                    source = batch.take(result.index.to_numpy("int64"))
                    added = pa.RecordBatch.from_pandas(
                        result, to_arrow_schema(added_schema), preserve_index=False
                    )
                    yield pa.record_batch(
                        source.columns + added.columns,
                        names=source.column_names + added_schema.names,
                    )

        return df.mapInArrow(expand_batches, StructType([*df.schema, *added_schema]))

    return step


@contextmanager
def registered(spark: SparkSession, functions: SqlFunctions) -> Iterator[None]:
    """Register UDFs and UDTFs for use in SQL for the duration of a ``with`` block.

    A query built inside the block can still run after it exits. Names already in use are rejected, because the
    existing function could not be restored.
    """
    with _NAMES_IN_USE if functions else nullcontext(), ExitStack() as cleanup:
        for name, function in functions.items():
            if not re.fullmatch(
                r"[A-Za-z_][A-Za-z0-9_]*", name
            ) or spark.catalog.functionExists(name):
                raise ValueError(f"the function name {name!r} is taken or not plain")
            (
                spark.udtf
                if isinstance(function, UserDefinedTableFunction)
                else spark.udf
            ).register(name, function)
            cleanup.callback(spark.sql, f"DROP TEMPORARY FUNCTION `{name}`")
        yield


def load_from_python_file(python_file: str, name: str) -> object:
    """Run a Python file and return its global ``name``. Its functions are serialized with the tasks that call them."""
    namespace = runpy.run_path(str(python_file))
    if name not in namespace:
        raise ValueError(f"{python_file} does not define {name}")
    return namespace[name]
