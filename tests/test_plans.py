"""Tests for the physical plan properties that large loads depend on."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tideload.queries import (
    history,
    inbound_csv,
    logs,
    profiles,
    reconciliation,
    upserts,
    watermarks,
)
from tideload.queries.service import table
from tideload.storage import checkpoint_dir, new_workspace_uri
from tideload.targets.displacement import ByKey

REPORTS = [
    upserts.latest_by_key,
    upserts.upsert_dry_run,
    upserts.unique_key_check,
    watermarks.missed_rows_audit,
    watermarks.lookback_sizing,
    inbound_csv.csv_type_inference,
    inbound_csv.csv_reject_report,
    profiles.column_profile,
    profiles.frequent_values,
    reconciliation.reconcile_rows,
    reconciliation.reconcile_columns,
    history.job_freshness,
    logs.log_search,
    logs.log_run_timings,
]


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_avoids_python_udfs_and_cartesian_joins(spark, small_dir, report):
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop",
        get_physical_plan(report(spark, small_dir)),
    )


def test_latest_by_key_uses_partial_aggregation_and_single_shuffle(spark, small_dir):
    plan = get_physical_plan(upserts.latest_by_key(spark, small_dir))
    assert "partial_max" in plan
    assert len(re.findall(r"\d\) Exchange", plan)) == 1
    assert "Window" not in plan


def test_upsert_key_lookup_prunes_columns_and_pushes_down_key_range(spark, small_dir):
    keys_df = spark.range(100, 200)
    key_stats = keys_df.agg(*ByKey.figures(keys_df.schema.fields)).first().asDict()
    matched_df = ByKey(keys_df, key_stats, "add").leaving(
        table(spark, small_dir, "change_feed")
    )
    plan = get_physical_plan(matched_df.agg(F.count("*")))
    assert "GreaterThanOrEqual(id,100), LessThanOrEqual(id,199)" in plan
    assert "BroadcastHashJoin LeftSemi" in plan
    assert get_scanned_columns(plan) == [["id"]]


@pytest.mark.parametrize("key_bytes", [100 << 20, 1 << 40])
def test_upsert_uses_skew_join_for_hot_key_in_target(spark, settings, key_bytes):
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    settings("spark.sql.shuffle.partitions", "32")
    target_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id) AS id", "sha1(string(id)) AS payload"
    )
    retained_df = ByKey(spark.range(90_000), {"key_bytes": key_bytes}, "add").staying(
        target_df
    )
    assert len(retained_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(retained_df)


def test_profile_reads_each_column_once(spark, small_dir):
    scans = get_scanned_columns(
        get_physical_plan(profiles.column_profile(spark, small_dir))
    )
    assert sorted(name for scan in scans for name in scan) == sorted(
        table(spark, small_dir, "change_feed").columns
    )


def test_csv_reject_report_does_not_shuffle(spark, small_dir):
    assert not re.search(
        r"\d\) Exchange",
        get_physical_plan(inbound_csv.csv_reject_report(spark, small_dir)),
    )


def test_log_search_limits_matches_before_shuffle(spark, small_dir):
    assert re.search(
        r"row_number\(\), 100, Partial",
        get_physical_plan(logs.log_search(spark, small_dir)),
    )


def test_intermediate_tables_are_stored_in_checkpoint_dir(spark):
    assert checkpoint_dir(spark).removeprefix("file:") in new_workspace_uri(
        spark, "table"
    )


def test_log_run_timings_does_not_rescan_log_text(spark, small_dir):
    assert not any(
        "line_text" in scan
        for scan in get_scanned_columns(
            get_physical_plan(logs.log_run_timings(spark, small_dir))
        )
    )
