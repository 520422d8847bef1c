"""Read text files into DataFrames of numbered lines or records for the log and CSV operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideload.frames import materialize, with_columns_evaluated_once
from tideload.functions.csv import (
    DELIMITERS,
    LENIENT,
    QUOTED_TEXT,
    any_of_pattern,
    count_occurrences,
)
from tideload.functions.text import full_match
from tideload.operators.joins import join_lookup
from tideload.operators.sequence import with_running_aggregate
from tideload.storage import spark_uri

# Quotes more than this many lines apart do not enclose a field. Their lines are not merged and count as misquoted.
MAX_RECORD_LINES = 1 << 20


def read_log_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the files at `paths` into one row per line: `log_file`, `line_no` (1-based) and `line_text`."""
    return _read_numbered_lines(spark, paths).select(
        F.col("file").alias("log_file"),
        "line_no",
        F.regexp_replace("text", r"\r\z", "").alias("line_text"),
    )


def read_csv_records(
    spark: SparkSession,
    *paths: str,
    delimiters: Sequence[str] = tuple(DELIMITERS.values()),
    multiline: bool = True,
) -> DataFrame:
    """Read the files at `paths` into one row per record: `file_name`, `record_no` (its first line) and `raw_text`.

    If `multiline` is set, lines are merged where a quoted field contains line breaks. An unclosed quote
    corrupts only its own line, not the rest of the file.
    """
    lines_df = _read_numbered_lines(spark, paths)
    records_df = lines_df.withColumnRenamed("line_no", "record_no")
    if (
        multiline
        and not (
            boundaries_df := materialize(
                _find_record_boundary_lines(lines_df, delimiters)
            )
        ).isEmpty()
    ):
        span_line_no = F.explode(F.sequence("record_no", "line_no")).alias("line_no")
        span_lines_df = materialize(
            _spans(boundaries_df).select("file", "record_no", span_line_no)
        )
        sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))
        lines_by_record = lines_df.join(span_lines_df, ["file", "line_no"]).groupBy(
            "file", "record_no"
        )
        single_line_df = lines_df.join(
            span_lines_df, ["file", "line_no"], "anti"
        ).withColumnRenamed("line_no", "record_no")
        records_df = single_line_df.unionByName(
            lines_by_record.agg(F.array_join(sorted_lines["text"], "\n").alias("text"))
        )
    text = F.col("text")
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return records_df.select(
        F.col("file").alias("file_name"), "record_no", stripped_text.alias("raw_text")
    )


def _read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and number each file's lines, offsetting each input split by the line count of the preceding splits."""
    lines_df = materialize(
        spark.read.text(list(map(spark_uri, paths)), lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("text"),
        )
    )
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.zeroifnull(F.sum("lines").over(preceding_splits)) + 1 - F.col("first_id")
    splits_df = lines_df.groupBy("file", "split").agg(
        F.count("*").alias("lines"), F.min("row_id").alias("first_id")
    )
    joined_df = join_lookup(
        lines_df,
        splits_df.select("file", "split", offset.alias("shift")),
        ["file", "split"],
        ["row_id"],
    )
    return joined_df.select(
        "file", (F.col("row_id") + F.col("shift")).alias("line_no"), "text"
    )


def _find_record_boundary_lines(
    lines_df: DataFrame, delimiters: Sequence[str]
) -> DataFrame:
    """Return the lines that may start, end or invalidate a multiline record.

    Parsed from outside quotes, a line `opens` if it ends inside them. Parsed from inside quotes, it `closes` if it
    ends outside and `continues` if it ends inside. If it does neither, its quoting is malformed.
    """
    text = F.col("text")
    field_regex = LENIENT.field_pattern(*delimiters)
    sep_regex = any_of_pattern([*delimiters, "\r"])
    leading_fields = f"(?:(?:{field_regex}){sep_regex})*+"
    unclosed_field = f'"{QUOTED_TEXT}'
    flagged_df = with_columns_evaluated_once(
        lines_df.where(text.contains('"')),
        opens=full_match(text, leading_fields + unclosed_field),
        closes=full_match(
            text, f'{QUOTED_TEXT}"(?:{sep_regex}{leading_fields}(?:{field_regex}))?'
        ),
        continues=full_match(
            text, f'{QUOTED_TEXT}(?:"{sep_regex}{leading_fields}{unclosed_field})?'
        ),
    )
    has_unmatched_quote = (count_occurrences(text, '"') % 2 == 1) & ~F.col("continues")
    return flagged_df.where(
        F.col("opens") | F.col("closes") | has_unmatched_quote
    ).drop("text")


def _spans(boundaries_df: DataFrame) -> DataFrame:
    """Return the first line (`record_no`) and last line (`line_no`) of each multiline record.

    Most boundary lines determine whether a quoted field is open after them. A line that both opens and closes is
    ambiguous and toggles the previous state, so the parity of such lines since the last unambiguous one decides.
    """
    line_no, opens, closes = map(F.col, ("line_no", "opens", "closes"))
    toggle_counts_df = materialize(
        with_running_aggregate(
            boundaries_df,
            "file",
            "line_no",
            F.sum,
            (opens & closes).cast("bigint"),
            "unclear",
        )
    )
    known_state = F.when(
        ~(opens & closes),
        F.struct(line_no, (opens.cast("int") + F.col("unclear")).alias("parity")),
    )
    quote_state_df = with_running_aggregate(
        toggle_counts_df, "file", "line_no", F.max, known_state, "last_clear"
    )
    is_open = (F.zeroifnull("last_clear.parity") + F.col("unclear")) % 2 == 1

    # A new span starts after each line that leaves no field open, and at each line that cannot be inside a field.
    flagged_df = materialize(
        quote_state_df.withColumns(
            {"ends": ~is_open, "begins": ~(closes | F.col("continues"))}
        )
    )
    break_count = F.col("ends").cast("bigint") + F.col("begins").cast("bigint")
    numbered_df = with_running_aggregate(
        flagged_df, "file", "line_no", F.sum, break_count, "breaks"
    )
    spans_df = numbered_df.groupBy(
        "file", F.col("breaks") - F.col("ends").cast("bigint")
    ).agg(
        F.min(line_no).alias("record_no"),
        F.max(F.when(F.col("ends"), line_no)).alias("line_no"),
    )
    return spans_df.where((line_no - F.col("record_no")).between(1, MAX_RECORD_LINES))
