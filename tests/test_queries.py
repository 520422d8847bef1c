"""Tests that compare the built-in loads and reports with their reference SQL."""

import pytest

from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    connect_to_tables,
    sort_rows,
    collect_sorted_rows,
)
from tideload.queries import (
    chains,
    copies,
    definitions,
    history,
    inbound_csv,
    incremental,
    logs,
    profiles,
    reconciliation,
    upserts,
    watermarks,
)

EXACT_MATCH_QUERIES = {
    copies.parquet_copy_overwrite: copies.ALL_SUBSCRIBERS_SQL,
    copies.object_store_round_trip: copies.ALL_SUBSCRIBER_UPDATES_SQL,
    copies.query_top_order_per_customer: copies.TOP_ORDER_PER_CUSTOMER_SQL,
    copies.partitioned_export_by_day: copies.TOTALS_BY_DAY_PARTITION_SQL,
    incremental.incremental_append: incremental.APPENDED_BATCHES_SQL,
    incremental.incremental_delta_export: incremental.LAST_BATCH_SQL,
    incremental.incremental_run_with_profile: incremental.BATCH_PROFILE_SQL,
    incremental.incremental_run_ledger: incremental.RUN_LEDGER_SQL,
    incremental.scheduled_incremental_loads: incremental.LOADS_BY_DELIVERY_SQL,
    incremental.full_refresh_overwrite: incremental.REFRESHED_TARGET_SQL,
    incremental.full_refresh_append: incremental.COPIES_AFTER_RELOAD_SQL,
    incremental.append_without_future_rows: incremental.LOADED_UP_TO_NOW_SQL,
    incremental.incremental_query_upsert: incremental.UPSERTED_TOTALS_SQL,
    incremental.watermark_key_types: incremental.WATERMARKS_BY_KEY_SQL,
    incremental.catch_up_in_chunks: incremental.CHUNKS_SQL,
    incremental.resume_from_saved_watermarks: incremental.LOADS_BY_TENANT_SQL,
    watermarks.current_watermarks: watermarks.CURRENT_WATERMARKS_SQL,
    watermarks.missed_rows_audit: watermarks.MISSED_ROWS_SQL,
    watermarks.lookback_sizing: watermarks.LOOKBACK_COSTS_SQL,
    watermarks.watermark_setbacks: watermarks.WATERMARK_REGRESSIONS_SQL,
    upserts.latest_by_key: upserts.LATEST_VERSIONS_SQL,
    upserts.upsert_composite_key: upserts.UPSERTED_BY_TENANT_AND_ID_SQL,
    upserts.upsert_partitioned_target: upserts.UPSERTED_INTO_DAY_PARTITIONS_SQL,
    upserts.lookback_upsert: upserts.UPSERTED_WITH_LOOKBACK_SQL,
    upserts.upsert_dry_run: upserts.UPSERT_OUTCOMES_SQL,
    upserts.unique_key_check: upserts.KEY_UNIQUENESS_SQL,
    inbound_csv.csv_dialect_detection: inbound_csv.FILE_DIALECTS_SQL,
    inbound_csv.csv_type_inference: inbound_csv.COLUMN_TYPES_SQL,
    inbound_csv.csv_reject_report: inbound_csv.REJECTED_RECORDS_SQL,
    inbound_csv.csv_to_parquet: inbound_csv.LOADED_RECORDS_SQL,
    profiles.null_profile: profiles.NULL_COUNTS_SQL,
    profiles.profile_drift_by_delivery: profiles.DRIFT_SQL,
    reconciliation.reconcile_daily_counts: reconciliation.DAILY_COUNTS_SQL,
    reconciliation.reconcile_rows: reconciliation.ROW_MISMATCHES_SQL,
    reconciliation.reconcile_columns: reconciliation.COLUMN_DIFFERENCES_SQL,
    definitions.job_definition_check: definitions.DEFINITION_PROBLEMS_SQL,
    definitions.target_write_conflicts: definitions.SHARED_TARGETS_SQL,
    definitions.job_key_check: definitions.MISSING_KEY_COLUMNS_SQL,
    definitions.job_run_order: definitions.JOB_WAVES_SQL,
    definitions.failed_job_impact: definitions.STALE_JOBS_SQL,
    chains.chained_jobs_run: chains.REPORT_AFTER_TWO_CALLS_SQL,
    definitions.list_database_tables: definitions.AVAILABLE_TABLES_SQL,
    definitions.catalog_schema_diff: definitions.SCHEMA_DIFFERENCES_SQL,
    definitions.schema_preflight: definitions.PREDICTED_OUTCOMES_SQL,
    history.recent_runs: history.RECENT_RUNS_SQL,
    logs.log_level_counts: logs.LEVEL_COUNTS_SQL,
    logs.log_search: logs.SEARCH_HITS_SQL,
    logs.log_entries_to_table: logs.ENTRIES_SQL,
    logs.log_run_timings: logs.LOGGED_RUNS_SQL,
    logs.connection_error_classes: logs.CONNECTION_FAULTS_SQL,
}

FLOAT_TOLERANCE_QUERIES = {
    copies.query_to_parquet: copies.REVENUE_BY_REGION_SQL,
    profiles.numeric_profile: profiles.NUMERIC_STATS_SQL,
    profiles.exact_quartiles: profiles.QUARTILES_SQL,
    history.job_throughput: history.THROUGHPUT_SQL,
    history.job_freshness: history.FRESHNESS_SQL,
    history.run_duration_model: history.DURATION_FITS_SQL,
    history.slow_runs: history.SLOW_RUNS_SQL,
    logs.stage_time_shares: logs.STAGE_SHARES_SQL,
}

LOOKUP_QUERIES = [
    incremental.resume_from_saved_watermarks,
    watermarks.missed_rows_audit,
    inbound_csv.csv_dialect_detection,
    inbound_csv.csv_reject_report,
    history.job_freshness,
    history.slow_runs,
    definitions.job_run_order,
    definitions.failed_job_impact,
    upserts.upsert_composite_key,
]

TIME_BASED_QUERIES = [
    incremental.incremental_append,
    incremental.incremental_query_upsert,
    incremental.scheduled_incremental_loads,
    incremental.catch_up_in_chunks,
    watermarks.missed_rows_audit,
    watermarks.lookback_sizing,
    upserts.lookback_upsert,
    upserts.upsert_partitioned_target,
    copies.partitioned_export_by_day,
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", EXACT_MATCH_QUERIES, ids=name_of)
def test_result_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXACT_MATCH_QUERIES[query], data_dir)


@pytest.mark.parametrize("query", FLOAT_TOLERANCE_QUERIES, ids=name_of)
def test_result_matches_sql_within_tolerance(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), FLOAT_TOLERANCE_QUERIES[query], data_dir, tolerance=1e-9
    )


@pytest.mark.parametrize("query", LOOKUP_QUERIES, ids=name_of)
def test_result_matches_sql_with_broadcast_disabled(
    spark, small_dir, no_broadcast, query
):
    assert_matches_sql(
        query(spark, small_dir),
        (EXACT_MATCH_QUERIES | FLOAT_TOLERANCE_QUERIES)[query],
        small_dir,
        tolerance=1e-9,
    )


@pytest.mark.parametrize("query", TIME_BASED_QUERIES, ids=name_of)
def test_result_matches_sql_with_all_null_timestamps(spark, small_dir, tmp_path, query):
    data_dir = odd_tables.write(
        {"change_feed": odd_tables.NULL_TIMESTAMP_FEED}, small_dir, tmp_path
    )
    assert_matches_sql(query(spark, data_dir), EXACT_MATCH_QUERIES[query], data_dir)


def test_named_job_reports_only_enabled_stages(spark, data_dir):
    [(row_count,)] = (
        connect_to_tables(data_dir).sql("SELECT count(*) FROM subscribers").fetchall()
    )
    report = collect_sorted_rows(copies.named_job_report(spark, data_dir))
    assert [row[:5] for row in report] == [
        ("all_off", None, None, None, row_count),
        ("all_on", row_count, min(row_count, 200), 10, row_count),
        ("defaults", row_count, min(row_count, 50), None, row_count),
    ]
    for _, reported_count, *_, duration_s, rows_per_s in report:
        assert duration_s > 0
        assert rows_per_s == (
            None if reported_count is None else row_count / duration_s
        )


def test_compression_codecs_preserve_data(spark, data_dir):
    totals_sql = "SELECT count(*), sum(amount), sum(length(val)) FROM change_feed"
    [totals] = connect_to_tables(data_dir).sql(totals_sql).fetchall()
    report = collect_sorted_rows(copies.parquet_codec_writes(spark, data_dir))
    assert [row[:4] for row in report] == [
        (codec, *totals) for codec in ("gzip", "none", "snappy", "zstd")
    ]
    assert all(row[4] > 0 for row in report)


def test_preview_returns_rows_from_pending_batch(spark, data_dir):
    batch = sort_rows(
        connect_to_tables(data_dir)
        .sql("FROM change_feed WHERE updated_at > '2024-01-15'")
        .fetchall()
    )
    preview = collect_sorted_rows(incremental.preview_rows(spark, data_dir))
    assert len(preview) == min(50, len(batch))
    assert all(preview.count(row) <= batch.count(row) for row in preview)


def test_connection_test_reports_status_for_every_connection(spark, data_dir):
    connections = connect_to_tables(data_dir).sql(
        "SELECT kind, conn, count(DISTINCT job_name) FROM (SELECT job_name, "
        "unnest([source_type, target_type]) AS kind, unnest([source_conn, target_conn]) AS conn FROM load_jobs) "
        "WHERE kind IN ('postgres', 'snowflake') AND conn <> '' GROUP BY ALL"
    )
    expected = sort_rows(
        (*connection, "missing_driver") for connection in connections.fetchall()
    )
    assert (
        collect_sorted_rows(definitions.connection_test(spark, data_dir).drop("detail"))
        == expected
    )
