"""Tests for the command-line interface."""

import json

import pytest

from tests.support import collect_sorted_rows
from tideload.cli import main
from tideload.databases import connect
from tideload.operators.logs import extract_run_timings
from tideload.sources.lines import read_log_lines


@pytest.fixture
def command(spark, tmp_path, derby, capsys):
    """Provide a CLI runner that replaces JOBS, STATE and LOG with paths and returns the exit code and output."""
    spark.range(10).write.parquet(str(tmp_path / "source"))
    copy_job = {
        "source": {
            "type": "parquet",
            "path": str(tmp_path / "source"),
            "incremental_key": "id",
        },
        "target": {"type": "csv", "path": str(tmp_path / "target")},
        "options": {"sample_rows": 3},
    }
    extract_job = copy_job | {
        "source": {"type": "database", "conn": derby, "object": "t"}
    }
    by_day_job = {
        "source": copy_job["source"]
        | {"columns": ["id", "date_add(DATE '2024-01-01', int(id DIV 5)) AS day"]},
        "target": {
            "type": "parquet",
            "path": str(tmp_path / "days"),
            "partition_by": "day",
            "unique_key": "id",
        },
    }
    (tmp_path / "jobs.json").write_text(
        json.dumps(
            {
                "pipelines": {
                    "copy": copy_job,
                    "extract": extract_job,
                    "by_day": by_day_job,
                }
            }
        )
    )
    paths = {
        "JOBS": tmp_path / "jobs.json",
        "STATE": tmp_path / "state",
        "LOG": tmp_path / "run.log",
    }

    def run_command(line):
        exit_code = main([str(paths.get(arg, arg)) for arg in line.split()], spark)
        output = capsys.readouterr()
        return exit_code, (
            output.err
            if exit_code
            else [json.loads(record) for record in output.out.splitlines()]
        )

    return run_command


def test_run_reports_row_count_timings_and_throughput(command):
    exit_code, [report] = command(
        "run JOBS copy --state STATE --set sample_rows=2 --set compute_summary=true"
    )
    assert (
        exit_code,
        report["rows"],
        len(report["preview"]),
        report["profile"][0]["max_value"],
    ) == (0, 10, 2, "9")
    assert report["rows_per_s"] == 10 / report["timings"]["total_s"]
    assert {"count_s", "sample_s", "summary_s", "write_s"} < set(report["timings"])
    assert [row["watermark"] for row in command("watermarks --state STATE")[1]] == ["9"]
    assert [
        (row["row_count"], row["status"]) for row in command("history --state STATE")[1]
    ] == [(10, "SUCCESS")]


def test_preview_profile_and_check_are_read_only(command):
    command("run JOBS copy --state STATE --set up_to=7")
    assert sorted(
        row["id"] for row in command("preview JOBS copy --state STATE")[1]
    ) == [8, 9]
    assert [
        column["row_count"] for column in command("profile JOBS copy --state STATE")[1]
    ] == [2]
    expected_report = {
        "job": "copy",
        "keeps_stored_rows": True,
        "added_columns": [],
        "widened_columns": [],
    }
    assert command("check JOBS copy")[1] == [expected_report]
    assert [
        report["rows"]
        for report in command("catch-up JOBS copy --state STATE --rows-per-run 1")[1]
    ] == [1, 1]


@pytest.mark.parametrize(
    "line, code, message",
    [
        ("run JOBS other --state STATE", 2, "Unknown job 'other'"),
        (
            "run JOBS copy --state STATE --set sample_rows=100001",
            2,
            "sample_rows must be from 1 to 100000",
        ),
        ("run JOBS extract --state STATE", 1, "Source table t does not exist"),
    ],
)
def test_failures_set_the_exit_code(command, line, code, message):
    exit_code, stderr = command(line)
    assert exit_code == code
    assert message in stderr


def test_lists_tables_in_job_database(spark, command, derby):
    connect(spark, "database", derby).execute(
        ["CREATE TABLE s.b (x INT, y INT)", "CREATE TABLE s.a (x INT)"]
    )
    _, tables = command("tables JOBS extract")
    assert [(row["qualified_name"], row["column_count"]) for row in tables] == [
        ("S.A", 1),
        ("S.B", 2),
    ]


def test_log_reports_parse_real_run_logs(spark, command, tmp_path):
    for job in ("copy", "extract", "copy --set compute_counts=false"):
        command(f"--log-file LOG run JOBS {job} --state STATE")
    runs_df = extract_run_timings(read_log_lines(spark, str(tmp_path / "run.log")))
    actual_runs = collect_sorted_rows(
        runs_df.selectExpr(
            "start_line", "job_name", "outcome", "row_count", "write_s > 0"
        )
    )
    assert [run[1:] for run in actual_runs] == [
        ("copy", "finished", 10, True),
        ("extract", "aborted", None, False),
        ("copy", "finished", None, True),
    ]
    assert [
        row["match_count"]
        for row in command("logs LOG --level ERROR --term ABORTED")[1]
    ] == [1]


def test_backfill_loads_missing_rows_reported_by_reconcile(command):
    command("run JOBS by_day --state STATE --set up_to=6")
    assert command("reconcile JOBS by_day") == (0, [{"problem": "missing", "count": 3}])
    assert (
        command("backfill JOBS by_day --first 2024-01-02 --last 2024-01-02")[1][0][
            "rows"
        ]
        == 5
    )
    assert command("compact JOBS by_day") == (0, [{"job": "by_day", "rows": 10}])
    assert command("reconcile JOBS by_day") == (0, [])


def test_rerunning_follow_loads_each_file_once(command):
    assert [command("follow JOBS by_day --checkpoint STATE")[0] for _ in range(2)] == [
        0,
        0,
    ]
    assert command("reconcile JOBS by_day") == (0, [])


def test_watermark_can_be_set_manually(command):
    command("run JOBS copy --state STATE")
    assert command("set-watermark JOBS copy --state STATE --to 07") == (
        0,
        [{"job": "copy", "watermark": "7"}],
    )
    assert command("set-watermark JOBS copy --state STATE --to soon")[0] == 2
    assert command("run JOBS copy --state STATE")[1][0]["rows"] == 2


def test_lists_and_extracts_tables_without_job_config(spark, command, derby, tmp_path):
    connect(spark, "database", derby).execute(
        ["CREATE TABLE s.b (x INT)", "CREATE TABLE s.a (x INT)"]
    )
    assert command(f"connect database {derby}") == (
        0,
        [{"connected": True, "tables": ["S.A", "S.B"]}],
    )
    assert {
        run["job"] for run in command(f"extract-all database {derby} {tmp_path}/all")[1]
    } == {"S.A", "S.B"}
    assert command("connect database jdbc:nothing:")[0] == 1


def test_run_all_continues_after_job_failure_and_exits_nonzero(command):
    assert command("run-all JOBS --state STATE")[0] == 1
    assert {row["job_name"] for row in command("watermarks --state STATE")[1]} == {
        "copy",
        "by_day",
    }


def test_lists_replaced_directories_except_latest(command):
    command("run JOBS by_day --state STATE")
    for _ in range(3):
        command("compact JOBS by_day")
    assert len(command("replaced JOBS by_day --keep 1")[1]) == 2
