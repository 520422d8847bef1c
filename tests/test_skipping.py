"""Data skipping for TIMESTAMP_NTZ watermarks, verified with scan metrics."""

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import collect_sorted_rows
from tideload import Job, Source, Target, WatermarkStore, open_target
from tideload.frames import create_local_df
from tideload.operators.watermarks import Watermark
from tideload.plans.fan_out import run_per_owner
from tideload.plans.runner import read_next_batch
from tideload.plans.state import SAVES_SCHEMA
from tideload.targets.base import TargetStore

ROWS = 100_000
START = datetime(2024, 1, 1)
STEP = timedelta(seconds=40)


def watermark_for_row(row_index: int) -> Watermark:
    return Watermark("timestamp", f"{START + row_index * STEP:%Y-%m-%d %H:%M:%S.%f}")


@pytest.fixture(scope="module", params=["flat", "by day"])
def target(request, spark, tmp_path_factory):
    df = spark.range(0, ROWS, 1, 40).selectExpr(
        "id", f"TIMESTAMP_NTZ '{START}' + id * INTERVAL 40 SECONDS AS at"
    )
    calendar_column = "at" if request.param == "by day" else None
    target = Target(
        "parquet",
        str(tmp_path_factory.mktemp("ordered") / "rows"),
        calendar_column=calendar_column,
    )
    if calendar_column:
        open_target(spark, target).load(df)
    else:
        df.write.parquet(target.path)
    return target


@pytest.fixture
def rows_scanned(spark, settings, monkeypatch):
    """Return a callable that sums scan output rows over all collect() calls so far, including the library's own."""
    settings("spark.sql.adaptive.enabled", "false")
    df_class, counts = type(spark.range(0)), []
    original_collect = df_class.collect

    def collect_with_metrics(df):
        rows = original_collect(df)
        scans = df._jdf.queryExecution().executedPlan().collectLeaves()
        counts.extend(
            scans.apply(i).metrics().apply("numOutputRows").value()
            for i in range(scans.size())
        )
        return rows

    monkeypatch.setattr(df_class, "collect", collect_with_metrics)
    return lambda: sum(counts)


def test_small_batch_skips_data_with_additional_filters(spark, target, rows_scanned):
    source = Source(
        "parquet",
        target.path,
        incremental_key="at",
        lookback_window="1 hour",
        where="id >= 0",
    )
    assert (
        len(read_next_batch(spark, source, watermark_for_row(ROWS - 11)).collect())
        == 100
    )
    assert 100 <= rows_scanned() <= ROWS / 10


@pytest.mark.parametrize("after", [None, 50_000])
def test_backlog_chunk_scans_only_its_range(spark, target, rows_scanned, after):
    source = Source("parquet", target.path, incremental_key="at")
    first_id = 0 if after is None else after + 1
    chunk_df = read_next_batch(
        spark,
        source,
        after and watermark_for_row(after),
        up_to=watermark_for_row(first_id + 99).value,
    )
    assert collect_sorted_rows(chunk_df.select("id")) == [
        (row_id,) for row_id in range(first_id, first_id + 100)
    ]
    assert rows_scanned() <= ROWS / 10


def test_target_read_from_watermark_skips_older_data(spark, target, rows_scanned):
    assert (
        len(
            open_target(spark, target)
            .read_from("at", watermark_for_row(ROWS - 100))
            .collect()
        )
        == 100
    )
    assert rows_scanned() <= ROWS / 10


@pytest.mark.parametrize("units", [("ms", "us"), ("ms", "us", "ns")])
def test_no_rows_lost_with_mixed_time_units_column_case_or_missing_statistics(
    spark, tmp_path, units
):
    timestamps = [
        datetime(1970, 1, 1),
        None,
        datetime(1970, 1, 1, 0, 0, 1),
        START,
        START + STEP,
    ]
    files = [(unit, "at", True) for unit in units] + [
        ("us", "AT", True),
        ("us", "at", False),
    ]
    for i, (unit, column_name, has_statistics) in enumerate(files):
        table = pa.table({column_name: pa.array(timestamps, pa.timestamp(unit))})
        pq.write_table(
            table,
            tmp_path / f"{i}.parquet",
            row_group_size=1,
            write_statistics=has_statistics,
        )
    source = Source("parquet", str(tmp_path), incremental_key="at")
    assert collect_sorted_rows(
        read_next_batch(spark, source, watermark_for_row(0))
    ) == [(START + STEP,)] * len(files)
    assert read_next_batch(
        spark, source, Watermark("timestamp", "1970-01-01 00:00:00.000000")
    ).count() == 3 * len(files)
    assert read_next_batch(spark, source, None, up_to="1970-01-01").count() == 2 * len(
        files
    )
    assert read_next_batch(spark, source, watermark_for_row(1)).isEmpty()


def test_reads_date_column_declared_as_timestamp(spark, tmp_path):
    pq.write_table(
        pa.table({"at": [(START + timedelta(1)).date()]}), tmp_path / "a.parquet"
    )
    source = Source(
        "parquet", str(tmp_path), incremental_key="at", schema="at timestamp_ntz"
    )
    assert collect_sorted_rows(
        read_next_batch(spark, source, watermark_for_row(0))
    ) == [(START + timedelta(1),)]


def test_skips_row_groups_within_single_file(spark, tmp_path, rows_scanned):
    pq.write_table(
        pa.table({"at": [START + i * STEP for i in range(ROWS)]}),
        tmp_path / "a",
        row_group_size=2000,
    )
    source = Source("parquet", str(tmp_path), incremental_key="at")
    assert (
        len(read_next_batch(spark, source, watermark_for_row(ROWS - 101)).collect())
        == 100
    )
    assert rows_scanned() == 2000


def test_run_per_owner_skips_old_files_and_defers_files_added_mid_run(
    spark, tmp_path, state, monkeypatch
):
    def write_source_file(index):
        pq.write_table(
            pa.table({"owner": ["a", "b"], "at": [START + index * STEP] * 2}),
            tmp_path / "in" / f"{index}",
        )

    def write_file_then_prepare(*args):
        write_source_file(10)
        return original_prepare(*args)

    def load_spy(store, df, *args):
        input_file_ids.extend(
            int(uri.rpartition("/")[2]) for uri in df.inputFiles() if "/in/" in uri
        )
        return original_load(store, df, *args)

    (tmp_path / "in").mkdir()
    for i in range(10):
        write_source_file(i)
    watermark_rows = [
        (i, owner, "timestamp", watermark_for_row(i).value, START)
        for owner, i in (("a", 7), ("b", 8))
    ]
    WatermarkStore(spark, state).add_saves(
        create_local_df(spark, watermark_rows, SAVES_SCHEMA)
    )
    source = Source("parquet", str(tmp_path / "in"), incremental_key="at")
    job = Job("owners", source, Target("parquet", str(tmp_path / "out")))
    input_file_ids = []
    original_prepare = WatermarkStore.prepare_many
    original_load = TargetStore.load
    with monkeypatch.context() as patch:
        patch.setattr(WatermarkStore, "prepare_many", write_file_then_prepare)
        patch.setattr(TargetStore, "load", load_spy)
        run_per_owner(spark, job, state, "owner")
    assert sorted(input_file_ids) == [7, 8, 9, 10]
    run_per_owner(spark, job, state, "owner")
    expected = [
        (owner, START + i * STEP)
        for owner, first_index in (("a", 8), ("b", 9))
        for i in range(first_index, 11)
    ]
    assert collect_sorted_rows(open_target(spark, job.target).read()) == expected
