"""Reports on log lines with columns `log_file`, `line_no` and `line_text`.

An entry is a line of the form `time | level | logger | message`, the format the CLI uses to log its own
runs. No report shuffles a whole file to one partition, so heavily skewed file sizes are safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideload.frames import materialize, with_columns_evaluated_once
from tideload.functions import text
from tideload.functions.columns import case_when
from tideload.functions.faults import classify_error
from tideload.operators.joins import materialize_with_size, with_join_strategy
from tideload.operators.sequence import with_running_aggregate

# Entry format for Python's logging module.
LOG_FORMAT = "%(asctime)s | %(levelname)-8s | %(name)s | %(message)s"
LOG_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"

COUNTED_LEVELS = ("ERROR", "WARNING", "INFO")
ALL_LEVELS = "ALL"
TIMED_STAGES = ("count", "sample", "summary", "write")

# Entry structure and run lifecycle messages.
_SEPARATOR = " | "
_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_TIMESTAMP_PREFIX_PATTERN = rf"\A{text.DATE} {text.TIME} \| "
_RUN_STARTED = "Run started: "
_RUN_FINISHED = "Run finished: "
_ROW_COUNT_PATTERN = r"(?:N/A|,*+(?:\d,*+){1,18}) rows"
_RUN_ABORTED = "Run aborted:"
_STAGE_DURATION_PREFIX = "Stage {} took "
_SECONDS_PATTERN = r"\d+\.\d+s"
_CONNECT_FAILED = "Connect failed:"


class Search(NamedTuple):
    """A filter for lines containing the uppercased `level` (unless it is ALL) and `term` (case-insensitive)."""

    level: str = ALL_LEVELS
    term: str = ""


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse log entries into `logged_at`, `log_level`, `logger` and `message`, dropping all other lines."""
    level, after_level = _split_at_separator(_strip_timestamp())
    logger, message = _split_at_separator(after_level)
    entries = with_columns_evaluated_once(lines, logged_at=_logged_at()).where(
        F.col("logged_at").isNotNull()
    )
    return entries.withColumns(
        {"log_level": F.trim(level), "logger": logger, "message": message}
    )


def _split_at_separator(value: Column) -> tuple[Column, Column]:
    """Return the text before and after the first separator. The second part is empty if there is no separator.

    Avoids `split`, which would recompile its regex for every line.
    """
    first_field = F.substring_index(value, _SEPARATOR, 1)
    return first_field, _strip_leading_field(value, F.octet_length(first_field))


def _strip_timestamp() -> Column:
    return _strip_leading_field(F.col("line_text"), F.lit(_TIME_LENGTH))


def _strip_leading_field(value: Column, field_bytes: Column) -> Column:
    """Remove the first field and its separator. Slicing bytes avoids counting the remaining characters."""
    return F.substr(value.cast("binary"), field_bytes + (len(_SEPARATOR) + 1)).cast(
        "string"
    )


def _logged_at() -> Column:
    """Return the entry's timestamp, or null if the line is not an entry."""
    line, (_, after_level) = F.col("line_text"), _split_at_separator(_strip_timestamp())
    has_all_fields = line.rlike(_TIMESTAMP_PREFIX_PATTERN) & after_level.contains(
        _SEPARATOR
    )
    return F.when(
        has_all_fields, line.substr(1, _TIME_LENGTH).try_cast("timestamp_ntz")
    )


def count_levels(lines: DataFrame) -> DataFrame:
    """Count each file's total lines and the lines that contain each log level anywhere in their text."""
    line = F.col("line_text")
    level_counts = [
        F.count_if(line.contains(level)).alias(f"{level.lower()}_lines")
        for level in COUNTED_LEVELS
    ]
    return lines.groupBy("log_file").agg(
        F.count("*").alias("total_lines"), *level_counts
    )


def search(lines: DataFrame, searches: Sequence[Search], limit: int = 100) -> DataFrame:
    """Return the latest `limit` matches per search (numbered from 1) and file, with `recency` and total `match_count`.

    All searches share two scans: one counts the matches, and in the other each task emits only its latest matches.
    """
    line = F.col("line_text")

    def tag_match(search_no: int, query: Search) -> Column:
        has_level = (
            F.lit(True)
            if query.level == ALL_LEVELS
            else line.contains(query.level.upper())
        )
        return F.when(
            has_level & F.lower(line).contains(F.lower(F.lit(query.term))), search_no
        )

    match_tags = F.explode(
        F.array(
            *[
                tag_match(search_no, query)
                for search_no, query in enumerate(searches, start=1)
            ]
        )
    )
    matches = lines.withColumn("search_no", match_tags).where(
        F.col("search_no").isNotNull()
    )
    group_keys = ["search_no", "log_file"]
    recency = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("line_no"))
    )
    return (
        matches.withColumn("recency", recency)
        .where(F.col("recency") <= limit)
        .join(
            matches.groupBy(*group_keys).agg(F.count("*").alias("match_count")),
            group_keys,
        )
        .select(*group_keys, "line_no", "recency", "line_text", "match_count")
    )


def parse_multiline_entries(lines: DataFrame) -> DataFrame:
    """Return one row per entry, with its continuation lines (such as a stack trace) joined into `detail`."""
    is_continuation = F.col("loose_text").isNotNull()
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "loose_text")))
    details = (
        with_running_aggregate(
            _select_multiline_candidates(lines),
            "log_file",
            "line_no",
            F.max,
            F.when(~is_continuation, F.col("line_no")),
            "entry_no",
        )
        .where(is_continuation & F.col("entry_no").isNotNull())
        .groupBy("log_file", "entry_no")
        .agg(F.array_join(sorted_lines["loose_text"], "\n").alias("detail"))
        .withColumnRenamed("entry_no", "line_no")
    )
    entries = parse_entries(lines).select(
        "log_file", "line_no", "logged_at", "log_level", "logger", "message"
    )
    return entries.join(
        with_join_strategy(*materialize_with_size(details)),
        ["log_file", "line_no"],
        "left",
    )


def _select_multiline_candidates(lines: DataFrame) -> DataFrame:
    """Select continuation lines, with their text in `loose_text`, and the entries they may belong to.

    Most entries are directly followed by another entry and so have no continuation lines. To avoid shuffling
    them as rows, the entries in each block of 64 lines are packed into a bitmask.
    """
    line_no = F.col("line_no")
    is_entry = F.col("is_entry")
    entry_bits = F.col("entry_bits")
    line_bit = F.expr("shiftleft(1L, int(line_no & 63))")
    packed = (
        with_columns_evaluated_once(lines, is_entry=_logged_at().isNotNull())
        .groupBy(
            "log_file",
            F.when(is_entry, line_no.bitwiseAND(~63))
            .otherwise(line_no)
            .alias("first_no"),
            F.when(~is_entry, F.col("line_text")).alias("loose_text"),
        )
        .agg(F.bit_or(F.when(is_entry, line_bit)).alias("entry_bits"))
    )
    candidate_bits = entry_bits.bitwiseAND(
        F.bitwise_not(F.shiftrightunsigned(entry_bits, 1))
    )
    offsets = F.when(entry_bits.isNull(), F.lit([0])).otherwise(
        F.sequence(F.lit(0), F.lit(63))
    )
    return materialize(
        packed.withColumn("place", F.explode(offsets))
        .where(entry_bits.isNull() | (F.bit_get(candidate_bits, "place") == 1))
        .select(
            "log_file",
            (F.col("first_no") + F.col("place")).alias("line_no"),
            "loose_text",
        )
    )


def extract_run_timings(lines: DataFrame) -> DataFrame:
    """Return one row per run with its job, `outcome`, `row_count` and stage durations, using the first message for each."""
    event = F.col("event")
    is_start = F.col("job_name").isNotNull()
    start = F.when(is_start, F.struct(F.col("line_no").alias("start_line"), "job_name"))
    # The running maximum scans its input twice, so parse the text first and materialize only the events.
    parsed = materialize(_extract_run_events(lines)).where(is_start | event.isNotNull())
    events = with_running_aggregate(parsed, "log_file", "line_no", F.max, start, "run")

    def get_first_value(value: Column, *event_types: str) -> Column:
        return F.min_by(value, F.when(event.isin(*event_types), F.col("line_no")))

    has_finished = get_first_value(event == "finished", "finished", "aborted")
    return (
        events.where(F.col("run").isNotNull())
        .groupBy("log_file", "run.start_line", "run.job_name")
        .agg(
            F.when(has_finished, "finished")
            .when(~has_finished, "aborted")
            .otherwise("unfinished")
            .alias("outcome"),
            get_first_value(F.col("row_count"), "finished", "aborted").alias(
                "row_count"
            ),
            *[
                F.zeroifnull(get_first_value(F.col("seconds"), stage)).alias(
                    f"{stage}_s"
                )
                for stage in TIMED_STAGES
            ],
        )
    )


def _extract_run_events(lines: DataFrame) -> DataFrame:
    """Parse candidate run lifecycle lines. Start lines have a `job_name`; `event` is `finished`, `aborted` or a stage."""
    line = F.col("line_text")
    message = F.col("message")
    event = F.col("event")

    def message_matches(prefix: str, pattern: str) -> Column:
        return message.startswith(prefix) & text.full_match(
            strip_prefix(prefix), pattern
        )

    def strip_prefix(prefix: str) -> Column:
        return F.substr(message, F.lit(len(prefix) + 1))

    messages = lines.where(
        line.contains("| Run ") | line.contains("| Stage ")
    ).withColumn("message", line)
    for _ in ("time", "level", "logger"):
        messages = messages.withColumn("message", _split_at_separator(message)[1])
    event_cases = [
        (message.startswith(_RUN_ABORTED), "aborted"),
        (message_matches(_RUN_FINISHED, _ROW_COUNT_PATTERN), "finished"),
        *(
            (
                message_matches(_STAGE_DURATION_PREFIX.format(stage), _SECONDS_PATTERN),
                stage,
            )
            for stage in TIMED_STAGES
        ),
    ]
    digits = F.replace(
        F.substring_index(strip_prefix(_RUN_FINISHED), " ", 1), F.lit(",")
    )
    seconds = F.substring_index(F.substring_index(message, " ", -1), "s", 1)
    return messages.withColumn("event", case_when(event_cases)).select(
        "log_file",
        "line_no",
        event,
        F.when(message.startswith(_RUN_STARTED), strip_prefix(_RUN_STARTED)).alias(
            "job_name"
        ),
        F.when(
            (event == "finished") & ~message.contains("N/A"), digits.cast("bigint")
        ).alias("row_count"),
        F.when(event.isin(*TIMED_STAGES), seconds.cast("double")).alias("seconds"),
    )


def compute_stage_shares(runs: DataFrame) -> DataFrame:
    """Sum stage durations per job over finished runs from `extract_run_timings`, with the `slowest_stage` and its share."""
    totals = [F.col(f"{stage}_s") for stage in TIMED_STAGES]
    max_s = F.greatest(*totals)
    overall_s = sum(totals)
    slowest = case_when(
        ((total == max_s) & (max_s > 0), stage)
        for stage, total in zip(TIMED_STAGES, totals)
    )
    # Sum as decimals so that the totals, and therefore the slowest stage, do not depend on row order.
    sums = [
        F.sum(F.col(f"{stage}_s").try_cast("decimal(24,6)")).alias(f"{stage}_s")
        for stage in TIMED_STAGES
    ]
    per_job = (
        runs.where(F.col("outcome") == "finished")
        .groupBy("job_name")
        .agg(F.count("*").alias("runs"), *sums)
    )
    durations = per_job.withColumns(
        {
            f"{stage}_s": total.cast("double")
            for stage, total in zip(TIMED_STAGES, totals)
        }
    )
    return durations.withColumns(
        {"slowest_stage": slowest, "slowest_share": F.try_divide(max_s, overall_s)}
    )


def count_connection_failures(lines: DataFrame) -> DataFrame:
    """Count failed database connections by day and error class."""
    candidates = parse_entries(
        lines.where(F.col("line_text").contains(_CONNECT_FAILED))
    )
    return (
        candidates.where(F.col("message").startswith(_CONNECT_FAILED))
        .groupBy(
            F.col("logged_at").cast("date").alias("log_day"),
            classify_error(F.col("message")).alias("error_class"),
        )
        .agg(F.count("*").alias("failures"))
    )


def count_hourly_levels(lines: DataFrame) -> DataFrame:
    """Count entries by hour and log level. Supports both batch and streaming DataFrames."""
    hour = F.substring("line_text", 1, len("yyyy-MM-dd HH"))
    counts = (
        parse_entries(lines)
        .groupBy(hour.alias("hour"), "log_level")
        .agg(F.count("*").alias("entries"))
    )
    # Avoid date_trunc, which would convert the timestamp_ntz to a timestamp in the session time zone.
    hour_start = F.concat("hour", F.lit(":00:00")).cast("timestamp_ntz")
    return counts.select(hour_start.alias("hour_start"), "log_level", "entries")
