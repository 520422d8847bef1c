"""Tests for multiline log parsing, checked against a line-by-line reference on synthetic logs."""

import random

import pytest

from tests.support import sort_rows, collect_sorted_rows
from tideload.frames import create_local_df
from tideload.operators import logs, sequence


@pytest.mark.parametrize("loose_share", [0.02, 0.5, 0.98])
def test_continuation_lines_attach_to_preceding_entry(spark, monkeypatch, loose_share):
    monkeypatch.setattr(sequence, "BLOCK_BITS", 4)
    rng = random.Random(6)
    lines = []
    details_by_entry = {}
    for log_file, increments in (
        ("dense", [1]),
        ("with gaps", [1, 1, 1, 2, 63, 64, 500]),
    ):
        line_no, continuation_lines = -300, []
        for _ in range(800):
            line_no += rng.choice(increments)
            if rng.random() < loose_share:
                continuation_lines.append(rng.choice(["", f"  at line {line_no}"]))
                lines.append((log_file, line_no, continuation_lines[-1]))
            else:
                continuation_lines = details_by_entry[log_file, line_no] = []
                lines.append(
                    (
                        log_file,
                        line_no,
                        "2024-01-01 00:00:00 | INFO     | loader | text",
                    )
                )
    rng.shuffle(lines)
    result_df = logs.parse_multiline_entries(
        create_local_df(
            spark, lines, "log_file string, line_no bigint, line_text string"
        )
    )
    expected = [
        (*entry, "\n".join(details) if details else None)
        for entry, details in details_by_entry.items()
    ]
    assert collect_sorted_rows(
        result_df.select("log_file", "line_no", "detail")
    ) == sort_rows(expected)
