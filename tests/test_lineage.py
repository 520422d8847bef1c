"""Tests for job lineage, checked against a brute-force search over all job pairs."""

import random
from datetime import datetime

import pytest

from tests.support import sort_rows, collect_sorted_rows
from tideload.frames import create_local_df
from tideload.operators import chains, lineage

JOBS = (
    "job_name string, source_path string, source_conn string, source_object string, "
    "target_path string, target_conn string, target_table string"
)


def random_jobs(seed, num_jobs, id_span):
    rng = random.Random(seed)

    def make_endpoint(base_id):
        dataset_ids = [str(base_id + rng.randrange(id_span)) for _ in range(2)]
        return (
            rng.choice([None, "", dataset_ids[0], dataset_ids[0]]),
            rng.choice(["", "db", "db"]),
            rng.choice([None, dataset_ids[1]]),
        )

    return [
        (f"job {i}", *make_endpoint(i // 3), *make_endpoint(i // 3 + id_span // 2))
        for i in range(num_jobs)
    ]


def make_copy_job(name, source, target):
    return name, source, None, None, target, None, None


def chain(length):
    return [
        make_copy_job(f"link {i}", f"link {i}", f"link {i + 1}") for i in range(length)
    ]


def braid(levels):
    """Build a DAG with one file-writing and one table-writing job per level, each reading both outputs of the previous level."""
    return [
        (f"{target_kind} {level}", f"f{level}", "db", f"t{level}", *target)
        for level in range(levels)
        for target_kind, target in (
            ("file", (f"f{level + 1}", None, None)),
            ("table", (None, "db", f"t{level + 1}")),
        )
    ]


GRAPHS = {
    "braid": braid(40),
    "tangled": random_jobs(1, 60, 3),
    "sparse": random_jobs(2, 90, 6),
    "deep": random_jobs(3, 150, 2),
    "long chain": chain(300),
    "ring with a tail": [
        *chain(40),
        ("back", "link 25", None, None, "link 5", None, None),
    ],
    "chain with a shortcut": [
        *chain(40),
        ("shortcut", "link 3", None, None, "link 30", None, None),
    ],
    "one job rewrites a shared set": [
        *chain(6),
        make_copy_job("rewrite", "link 3", "link 3"),
    ],
    "two jobs rewrite one set": [
        *chain(6),
        *(make_copy_job(name, "link 3", "link 3") for name in "ab"),
    ],
    "names that run together": [
        ("a", None, None, None, None, "db", "1:t"),
        ("b", None, "db1", ":t", "a", None, None),
    ],
}


def get_upstream_jobs(jobs):
    def depends_on(job, other):
        return job is not other and (
            job[1] and job[1] == other[4] or all(job[2:4]) and job[2:4] == other[5:]
        )

    return {
        job[0]: [other[0] for other in jobs if depends_on(job, other)] for job in jobs
    }


@pytest.mark.parametrize("graph", GRAPHS)
def test_run_order(spark, graph):
    upstream, waves = get_upstream_jobs(GRAPHS[graph]), {}
    for _ in upstream:
        ready_jobs = {
            name: parents
            for name, parents in upstream.items()
            if set(parents) <= set(waves)
        }
        waves = {
            name: 1 + max(map(waves.get, parents), default=0)
            for name, parents in ready_jobs.items()
        }
    expected = [
        (name, len(parents), waves.get(name)) for name, parents in upstream.items()
    ]
    assert collect_sorted_rows(
        lineage.compute_run_order(create_local_df(spark, GRAPHS[graph], JOBS))
    ) == sort_rows(expected)


@pytest.mark.parametrize("graph", GRAPHS)
def test_failure_impact(spark, graph):
    upstream = get_upstream_jobs(GRAPHS[graph])
    failed_jobs = [name for i, name in enumerate(upstream) if i in (1, 2, 33, 34, 70)]
    impacted = {name: (0, name) for name in failed_jobs}
    for _ in upstream:
        for name, parents in upstream.items():
            candidates = [
                (impacted[parent][0] + 1, impacted[parent][1])
                for parent in parents
                if parent in impacted
            ]
            if candidates and name not in failed_jobs:
                impacted[name] = min(candidates)
    runs = [(datetime(2024, 1, 1), name, "FAILED") for name in failed_jobs]
    history_df = create_local_df(
        spark, runs, "finished_at timestamp_ntz, job_name string, status string"
    )
    result_df = lineage.compute_failure_impact(
        create_local_df(spark, GRAPHS[graph], JOBS), history_df
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (name, *nearest_failure) for name, nearest_failure in impacted.items()
    )


@pytest.mark.parametrize(
    "jobs, strands", [(chain(1_000), 1), (braid(200), 2)], ids=["plain", "braided"]
)
def test_long_chain_converges_in_few_iterations(spark, monkeypatch, jobs, strands):
    original_jump, jump_calls = chains._jump, []

    def record_jump(graph, best):
        jump_calls.append(graph)
        return original_jump(graph, best)

    monkeypatch.setattr(chains, "_jump", record_jump)
    run_order_df = lineage.compute_run_order(create_local_df(spark, jobs, JOBS))
    assert sorted(job.wave for job in run_order_df.collect()) == [
        i // strands + 1 for i in range(len(jobs))
    ]
    assert len(jump_calls) <= 11
