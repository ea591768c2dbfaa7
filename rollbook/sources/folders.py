"""Read files from directories into DataFrames. Each file belongs to a school."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.functions.csv_text import BYTE_ORDER_MARK, ends_in_quotes
from rollbook.operators.joins import lookup_join
from rollbook.storage.workspace import materialize

NO_SCHOOL = 0

_SPLIT_KEYS = ["file_path", "split"]


def resolve_school_id(roots: Sequence[str], school_id: int | None) -> Column:
    """Return ``school_id`` if given, otherwise parse it from the file's first directory below the root."""
    if school_id is not None:
        return F.lit(school_id).cast("bigint")
    school_dir_pattern = (
        "^(?:" + "|".join(rf"\Q{root}\E" for root in roots) + r")/(\d+)/"
    )
    return F.coalesce(
        F.regexp_extract("file_path", school_dir_pattern, 1).try_cast("bigint"),
        F.lit(NO_SCHOOL),
    )


def read_lines(
    spark: SparkSession, paths: Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Read one row per ``line`` of the files ``list_files`` finds. ``split`` and ``position`` give the line order."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    lines_df = reader.text([str(path) for path in paths], lineSep="\n")
    return lines_df.select(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(
            "file_path"
        ),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )


def assemble_csv_records(lines_df: DataFrame) -> DataFrame:
    """Assemble ``read_lines`` output into CSV records: ``file_path``, zero-based ``record_no`` and ``record`` text.

    Spark's CSV reader cannot both split a file across tasks and allow multiline cells. To support both, each split
    is parsed speculatively for two start states: outside and inside a quoted cell. One summary row per split then
    determines the actual start state.
    """
    states_df = materialize(_add_quote_states(lines_df))
    resolved_df = lookup_join(
        states_df, _compute_split_start_states(states_df), _SPLIT_KEYS
    ).withColumn("way", F.col("ways")[F.col("starts_open")])
    is_unterminated = F.col("position").eqNullSafe(F.col("unterminated"))
    text = (
        F.when(is_unterminated, F.col("line"))
        .when(F.col("way.ends_open"), F.concat("line", F.lit("\n")))
        .otherwise(F.regexp_replace("line", r"\r\z", ""))
    )
    # A carriage return not followed by a line feed is data, even if it is the only character on the last line.
    is_lone_cr = is_unterminated & ~F.col("way.continues") & (F.col("line") == "\r")
    record_no = (
        F.col("records_before") + F.col("way.records") - 1 + is_lone_cr.cast("int")
    )
    is_single_line = ~F.col("way.continues") & ~F.col("way.ends_open")
    fragments_df = resolved_df.withColumns({"record": text, "record_no": record_no})

    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("split", "position", "record"))
    )["record"]
    multiline_df = (
        fragments_df.where(~is_single_line)
        .groupBy("file_path", "record_no")
        .agg(F.array_join(sorted_fragments, "").alias("record"))
    )
    return (
        fragments_df.where(is_single_line & (F.col("record") != ""))
        .select(*multiline_df.columns)
        .union(multiline_df)
    )


def _add_quote_states(lines_df: DataFrame) -> DataFrame:
    """Add ``ways``, the parser state for each possible split start state, and the cumulative state transition."""
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("position")
    from_outside = ends_in_quotes("line", False)
    from_inside = ends_in_quotes("line", True)
    transitions_df = _accumulate_state_transitions(
        lines_df.withColumns(
            {"resets": from_outside == from_inside, "opens": from_outside}
        ),
        split_window,
    )

    def build_state(ends_open: Column, starts_open: bool) -> Column:
        return F.struct(
            ends_open.alias("ends_open"),
            F.lag(ends_open, 1, starts_open).over(split_window).alias("continues"),
        )

    def add_record_count(state: Column) -> Column:
        starts_record = ~state["continues"] & ~F.col("line").isin("", "\r")
        return state.withField("records", F.count_if(starts_record).over(split_window))

    ends_open_from_inside = F.col("opens") == F.col("resets")
    states_df = transitions_df.withColumns(
        {
            "outside": build_state(F.col("opens"), False),
            "inside": build_state(ends_open_from_inside, True),
        }
    )
    candidate_states = F.array(
        add_record_count(F.col("outside")), add_record_count(F.col("inside"))
    )
    return states_df.withColumn("ways", candidate_states).drop("outside", "inside")


def _compute_split_start_states(states_df: DataFrame) -> DataFrame:
    """Compute each split's initial quote state, record offset and the position of any unterminated last line."""
    splits_df = states_df.groupBy(*_SPLIT_KEYS, "file_size").agg(
        F.max(F.struct("position", "resets", "opens", "ways")).alias("last"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy("file_path").orderBy("split")
    transitions_df = _accumulate_state_transitions(
        splits_df.select("*", "last.*"), file_window
    )
    start_states_df = transitions_df.withColumn(
        "starts_open", F.lag("opens", 1, False).over(file_window).cast("int")
    )
    record_count = F.col("ways")[F.col("starts_open")]["records"]
    # Spark exposes neither a byte-order mark nor a missing trailing newline, so infer them from the file size.
    extra_bytes = F.sum("bytes").over(file_window) - F.col("file_size")
    lacks_line_feed = F.lead("split").over(file_window).isNull() & extra_bytes.isin(
        1, 1 - len(BYTE_ORDER_MARK.encode())
    )
    return start_states_df.select(
        *_SPLIT_KEYS,
        "starts_open",
        (F.sum(record_count).over(file_window) - record_count).alias("records_before"),
        F.when(lacks_line_feed, F.col("position")).alias("unterminated"),
    )


def _accumulate_state_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Replace each row's quote-state transition with the cumulative transition through that row.

    If ``resets`` is true, a transition sets the in-quotes state to ``opens``. Otherwise ``opens`` toggles the state.
    """
    toggle_counts_df = transitions_df.withColumn(
        "flips", F.count_if("opens").over(window)
    )
    toggles_before_reset = F.max(
        F.when(F.col("resets"), F.col("flips") - F.col("opens").cast("int"))
    ).over(window)
    opens = (F.col("flips") - F.coalesce(toggles_before_reset, F.lit(0))) % 2 == 1
    return toggle_counts_df.withColumns(
        {"resets": toggles_before_reset.isNotNull(), "opens": opens}
    ).drop("flips")
