"""Run many incremental jobs that share a source, target and state store as one Spark job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from tideload.errors import InvalidJob
from tideload.frames import materialize, scratch_tables
from tideload.functions.columns import column
from tideload.functions.text import as_text, from_text
from tideload.operators.joins import join_lookup
from tideload.operators.schema import get_field
from tideload.operators.watermarks import (
    Watermark,
    filter_above_watermark,
    get_key_type,
    subtract_lookback,
)
from tideload.plans.job import Job, Source
from tideload.plans.runner import read_next_batch
from tideload.plans.state import WatermarkStore
from tideload.sources import read_source
from tideload.targets import open_target


def run_per_owner(
    spark: SparkSession, job: Job, state_dir: str, owner_column: str
) -> DataFrame:
    """Treat each non-null value of `owner_column` as a job of that name, with its own watermark.

    Watermarks are joined to the source rows, so any number of tenants needs only one write and one commit.
    They are saved after the commit, or recovered by the next run if this one crashes in between.
    Returns `watermark_before`, `rows_loaded` and `watermark_after` for each `job_name`.
    """
    if not job.source.incremental_key:
        raise InvalidJob("Running per owner needs an incremental_key")
    store = open_target(spark, job.ordered_target)
    state = WatermarkStore(spark, state_dir)
    with state.exclusive(job.name, job.target.wait_s), store.exclusive():
        state.recover(job.name, store.has_commit)
        source_df = _with_owners(read_source(spark, job.source), owner_column)
        key = get_field(source_df.schema, job.source.incremental_key, "incremental key")
        if isinstance(key.dataType, (FloatType, DoubleType)):
            raise InvalidJob("Running per owner needs an exact key type, not a float")
        watermark = F.col("_saved")
        max_key = F.col("greatest")
        commit_id = uuid.uuid4().hex
        is_new = watermark.isNull() | (
            column(key.name)
            > subtract_lookback(watermark, key.dataType, job.source.lookback_window)
        )

        with scratch_tables(spark) as persist:
            source_df = (
                source_df if job.source.type == "parquet" else persist(source_df)
            )
            stats_df = materialize(
                _with_saved_watermarks(source_df, state, key)
                .groupBy("_job", "_saved")
                .agg(
                    F.count_if(is_new).alias("rows_loaded"),
                    F.max(F.when(is_new, column(key.name))).alias("greatest"),
                )
            )
            watermark_updates_df = stats_df.where(max_key.isNotNull()).select(
                F.col("_job").alias("job_name"),
                F.lit(get_key_type(key.dataType)).alias("key_type"),
                as_text(max_key, key.dataType).alias("watermark"),
            )
            pending = state.prepare_many(job.name, watermark_updates_df, commit_id)
            bounds_df = stats_df.where(F.col("rows_loaded") > 0).select(
                "_job", "_saved", max_key.alias("_next"), F.lit(True).alias("_loads")
            )
            candidates_df = _filter_above_min_watermark(
                source_df, bounds_df, job.source, key, owner_column
            )
            joined_df = join_lookup(candidates_df, bounds_df, ["_job"], [key.name])
            # Rows above the next watermark arrived after the count; loading them now would duplicate them next run.
            is_in_range = column(key.name).isNull() | (
                column(key.name) <= F.col("_next")
            )
            store.load(
                joined_df.where(F.col("_loads") & is_new & is_in_range).drop(
                    *bounds_df.columns
                ),
                commit_id,
            )
            state.confirm(pending)
    new_watermark = F.coalesce(max_key, watermark).alias("watermark_after")
    return stats_df.select(
        F.col("_job").alias("job_name"),
        watermark.alias("watermark_before"),
        "rows_loaded",
        new_watermark,
    )


def _with_owners(df: DataFrame, owner_column: str) -> DataFrame:
    owner = column(get_field(df.schema, owner_column, "owner column").name).cast(
        "string"
    )
    return df.withColumn("_job", owner).where(F.col("_job").isNotNull())


def _filter_above_min_watermark(
    df: DataFrame,
    bounds_df: DataFrame,
    source: Source,
    key: StructField,
    owner_column: str,
) -> DataFrame:
    """Filter the full-row scan by the minimum watermark, unless an owner with new rows has no watermark.

    Parquet sources are re-read because only the Parquet reader can skip data on a TIMESTAMP_NTZ key.
    """
    min_watermark = bounds_df.agg(
        F.when(
            F.count("_saved") == F.count("*"), as_text(F.min("_saved"), key.dataType)
        )
    ).first()[0]
    if min_watermark is None or source.type != "parquet":
        return filter_above_watermark(
            df, key.name, min_watermark, source.lookback_window
        )
    return _with_owners(
        read_next_batch(
            df.sparkSession, source, Watermark.of(min_watermark, key.dataType)
        ),
        owner_column,
    )


def _with_saved_watermarks(
    df: DataFrame, state: WatermarkStore, key: StructField
) -> DataFrame:
    """Add a `_saved` column with the watermark for each row's `_job`, cast to the key's type."""
    # The store may hold far more jobs than there are owners; filter those out so the watermarks can be broadcast.
    watermarks_df = (
        state.current()
        .where(F.col("key_type") == get_key_type(key.dataType))
        .select(
            F.col("job_name").alias("_job"),
            from_text(F.col("watermark"), key.dataType).alias("_saved"),
        )
        .join(df.select("_job").distinct(), "_job", "semi")
    )
    return join_lookup(df, watermarks_df, ["_job"], [key.name])
