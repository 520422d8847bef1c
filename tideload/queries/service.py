"""Shared helpers for reading the service's tables and running jobs against them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tideload import Job, RunOptions, RunResult, Source, Target, open_target, run_job
from tideload.storage import new_workspace_uri, spark_uri

# Sort key for changes to the same record; higher values are more recent.
CHANGE_ORDER_COLUMNS = ("updated_at", "change_no", "delivery")
COLUMNS_WITH_UPDATE_DAY = ("*", "CAST(updated_at AS DATE) AS update_day")

# Inclusive upper bound on `delivery` for each run; None includes all deliveries.
DELIVERY_CUTOFFS = (4, 8, None)

# Skip sampling because the previews of these runs are never used.
NO_SAMPLE_OPTIONS = RunOptions(sample_data=False)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(spark_uri(f"{data_dir}/{name}.parquet"))


def build_table_source(data_dir: str, name: str, **options: Any) -> Source:
    """Build a job source for the named Parquet table in `data_dir`."""
    return Source("parquet", f"{data_dir}/{name}.parquet", **options)


def build_incremental_feed_source(data_dir: str, **options: Any) -> Source:
    """Build a change feed source with `updated_at` as its incremental key."""
    return build_table_source(
        data_dir, "change_feed", incremental_key="updated_at", **options
    )


def limit_job_to_delivery(job: Job, delivery: int | None) -> Job:
    """Return the job with its sources filtered up to and including `delivery`, or unchanged if `delivery` is None."""

    def apply_cutoff(source: Source) -> Source:
        if source.inputs:
            return replace(
                source,
                inputs={
                    name: apply_cutoff(child) for name, child in source.inputs.items()
                },
            )
        return replace(source, where=f"delivery <= {delivery}")

    return job if delivery is None else replace(job, source=apply_cutoff(job.source))


class Workspace:
    """A new directory that holds the targets and state for a group of related runs."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_workspace_uri(spark, label)
        self.state = f"{self.root}/state"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def parquet(self, name: str = "target", **options: Any) -> Target:
        """Build a Parquet target in the workspace."""
        return Target("parquet", self.path(name), **options)

    def run(self, job: Job, delivery: int | None = None, **overrides: Any) -> RunResult:
        """Run the job once on deliveries up to and including `delivery`, or on all deliveries if it is None."""
        return run_job(
            self.spark, limit_job_to_delivery(job, delivery), self.state, **overrides
        )

    def read(self, target: Target) -> DataFrame:
        """Read the target's current contents."""
        return open_target(self.spark, target).read()

    def load(
        self,
        job: Job,
        delivery_cutoffs: Sequence[int | None] = (None,),
        **overrides: Any,
    ) -> DataFrame:
        """Run the job once per delivery cutoff and return the target's contents."""
        for delivery in delivery_cutoffs:
            self.run(job, delivery, **overrides)
        return self.read(job.target)
