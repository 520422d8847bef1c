"""Tests for run history compaction."""

from datetime import datetime

import pytest

from tests.support import collect_sorted_rows
from tideload import RunHistory
from tideload.cli import main
from tideload.storage import Location


@pytest.fixture
def history(spark, state):
    return RunHistory(spark, state)


@pytest.fixture
def record_on(history, monkeypatch):
    """Return a helper that records three runs per given day of January 2024 and freezes the clock on the last day."""

    def record_runs(*days):
        for day in days:
            monkeypatch.setattr(
                "tideload.plans.state._utc_now", lambda: datetime(2024, 1, day, 12)
            )
            for run_no in range(3):
                history.record("job", run_no, 1.0, "SUCCESS")

    return record_runs


def test_compaction_reduces_file_count_without_losing_or_duplicating_runs(
    history, record_on
):
    assert history.compact() == []
    record_on(1, 2, 3, 4, 5)
    runs_before = collect_sorted_rows(history.runs())
    compacted_folders = history.compact()
    assert [folder.name for folder in compacted_folders] == [
        "2024-01-01",
        "2024-01-02",
        "2024-01-03",
    ]
    assert (collect_sorted_rows(history.runs()), len(history.runs().inputFiles())) == (
        runs_before,
        1 + 6,
    )
    assert history.compact() == compacted_folders

    record_on(4, 9)
    history.compact()
    assert (history.runs().count(), len(history.runs().inputFiles())) == (21, 1 + 3)


def test_failed_compaction_preserves_history_and_can_be_retried(
    spark, state, history, record_on, monkeypatch, capsys
):
    def raise_disk_full(*args):
        raise OSError("no space left")

    record_on(1, 5)
    with monkeypatch.context() as patch:
        patch.setattr(Location, "move_to", raise_disk_full)
        assert main(["compact-history", "--state", state], spark) == 1
    assert history.runs().count() == 6
    assert main(["compact-history", "--state", state], spark) == 0
    assert "history/2024-01-01" in capsys.readouterr().out
    assert history.runs().count() == 6
