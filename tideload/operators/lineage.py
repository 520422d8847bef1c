"""Dependency graph of load jobs: a job depends on every other job that writes a dataset it reads.

A dataset with multiple writers becomes an intermediate node, so it needs writers + readers edges instead of
writers * readers. A node ID is a one-letter type prefix followed by the node's name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.operators.chains import longest_paths, shortest_paths
from tideload.operators.history import find_failing_jobs
from tideload.operators.joins import join_lookup

_JOB = "j"
_FILE = "f"
_TABLE = "t"
_FILE_AND_TABLE = "b"


def compute_run_order(jobs: DataFrame) -> DataFrame:
    """Compute each job's `upstream_jobs` count and earliest execution `wave` (null if in or downstream of a cycle)."""
    usage = _get_dataset_usage(jobs)
    # Inclusion-exclusion: add the other writers of the source file and table, then subtract those that write both.
    other_writers = F.col("writers") - F.col("writes").cast("int")
    signed_count = F.when(
        F.col("data_set").startswith(_FILE_AND_TABLE), -other_writers
    ).otherwise(other_writers)
    upstream_counts = usage.where("reads").select(
        _job_name("job"), signed_count.alias("upstream_jobs")
    )
    depths = (
        longest_paths(_build_edges(usage))
        .where(F.col("node").startswith(_JOB))
        .select(_job_name("node"), "distance")
    )

    upstream_jobs = F.zeroifnull(F.sum("upstream_jobs"))
    wave = F.when(upstream_jobs == 0, 1).otherwise(F.max("distance") + 1).cast("int")
    return (
        jobs.select("job_name")
        .unionByName(upstream_counts, allowMissingColumns=True)
        .unionByName(depths, allowMissingColumns=True)
        .groupBy("job_name")
        .agg(upstream_jobs.alias("upstream_jobs"), wave.alias("wave"))
    )


def compute_failure_impact(jobs: DataFrame, history: DataFrame) -> DataFrame:
    """Return jobs whose last run failed and their downstream jobs, with the nearest `failed_job` and the `hops` to it.

    Ties between equally near failed jobs are broken by name, ascending.
    """
    failing = jobs.join(find_failing_jobs(history), "job_name", "semi")
    start_nodes = failing.select(
        _job_node().alias("node"),
        F.lit(0).alias("distance"),
        F.col("job_name").alias("origin"),
    )
    return (
        shortest_paths(
            _build_edges(_get_dataset_usage(jobs)).unionByName(
                start_nodes, allowMissingColumns=True
            )
        )
        .where(F.col("node").startswith(_JOB))
        .select(
            _job_name("node"),
            F.col("distance").cast("int").alias("hops"),
            F.col("origin").alias("failed_job"),
        )
    )


def _job_node() -> Column:
    return F.concat(F.lit(_JOB), "job_name")


def _job_name(node: str) -> Column:
    return F.substr(node, F.lit(2)).alias("job_name")


def _build_dataset_nodes(*location_cols: str) -> dict[str, Column]:
    """Build the file, table and combined node IDs of a source or target; null where a setting is null or empty."""

    def build_node_id(prefix: str, first: Column, second: Column) -> Column:
        return F.concat(
            F.lit(prefix), F.length(first).cast("string"), F.lit(":"), first, second
        )

    path, conn, table_name = (F.nullif(name, F.lit("")) for name in location_cols)
    table = build_node_id(_TABLE, conn, table_name)
    return {
        _FILE: F.concat(F.lit(_FILE), path),
        _TABLE: table,
        _FILE_AND_TABLE: build_node_id(_FILE_AND_TABLE, path, table),
    }


def _get_dataset_usage(jobs: DataFrame) -> DataFrame:
    """Return one row per `job` and `data_set` with `reads` and `writes` flags, for datasets both read and written.

    Each row includes the dataset's number of `writers` and one representative `writer`, and the same for its
    `rewriters` (jobs that both read and write it).
    """

    def build_usage(dataset: Column, reads: bool, writes: Column) -> Column:
        return F.struct(
            dataset.alias("data_set"),
            F.lit(reads).alias("reads"),
            writes.alias("writes"),
        )

    sources = _build_dataset_nodes("source_path", "source_conn", "source_object")
    targets = _build_dataset_nodes("target_path", "target_conn", "target_table")
    node_cols, structs = {"job": _job_node()}, []
    for node_type in sources:
        node_cols |= {
            f"source_{node_type}": sources[node_type],
            f"target_{node_type}": targets[node_type],
        }
        source = F.col(f"source_{node_type}")
        target = F.col(f"target_{node_type}")
        same_dataset = source.eqNullSafe(target)
        structs += [
            build_usage(source, True, same_dataset),
            build_usage(F.when(~same_dataset, target), False, F.lit(True)),
        ]
    usage = (
        jobs.withColumns(node_cols)
        .select("job", F.inline(F.array(*structs)))
        .where(F.col("data_set").isNotNull())
    )

    job = F.col("job")
    reads = F.col("reads")
    writes = F.col("writes")
    datasets = usage.groupBy("data_set").agg(
        F.count_if(writes).alias("writers"),
        F.min(F.when(writes, job)).alias("writer"),
        F.count_if(reads & writes).alias("rewriters"),
        F.min(F.when(reads & writes, job)).alias("rewriter"),
        F.bool_or(reads).alias("is_read"),
    )
    intermediate_datasets = datasets.where(F.col("is_read") & (F.col("writers") > 0))
    return join_lookup(usage, intermediate_datasets, ["data_set"], ["job"]).where(
        "is_read"
    )


def _build_edges(usage: DataFrame) -> DataFrame:
    def build_edge(
        condition: Column, node: str, predecessor: str, distance: int
    ) -> Column:
        fields = (
            F.col(node).alias("node"),
            F.col(predecessor).alias("via"),
            F.lit(distance).alias("distance"),
        )
        return F.when(condition, F.struct(*fields))

    reads, writes = F.col("reads"), F.col("writes")
    is_multi_writer = F.col("writers") > 1
    has_one_rewriter = F.col("rewriters") == 1
    edges = F.array(
        build_edge(reads & ~writes & ~is_multi_writer, "job", "writer", 1),
        build_edge(writes & is_multi_writer, "data_set", "job", 0),
        # A sole rewriter would depend on itself through the dataset node, so link the other writers to it directly.
        build_edge(
            reads & is_multi_writer & ~(writes & has_one_rewriter), "job", "data_set", 1
        ),
        build_edge(writes & ~reads & has_one_rewriter, "rewriter", "job", 1),
    )
    return (
        usage.where(~F.col("data_set").startswith(_FILE_AND_TABLE))
        .select(F.inline(edges))
        .where(F.col("node").isNotNull())
    )
