"""Test source mixing: targets against exact proportions, and sampling against a full sort by sampling key."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENT_SCHEMA
from tests.support import collect_sorted_rows
from tideload.frames import create_local_df
from tideload.llm import mixing
from tideload.llm.mixing import mix_sources, sample_documents, assign_cyclic_weights

# Document count per source, listed in weight assignment order.
COUNTS = {"B": 2, "a": 30, "é": 900, "～": 300, "😀": 500, None: 400}


@pytest.fixture
def docs(spark):
    sources = [source for source, count in COUNTS.items() for _ in range(count)]
    return create_local_df(
        spark,
        [
            (doc_id, "w " * (1 + doc_id % 19), "en", source)
            for doc_id, source in enumerate(sources)
        ],
        DOCUMENT_SCHEMA,
    )


def test_weights_cycle_in_code_point_order_across_partitions(docs, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert dict(assign_cyclic_weights(docs, [5, 2, 1]).collect()) == dict(
        zip(COUNTS, [5, 2, 1] * 2)
    )


def test_sources_are_sampled_to_target_size_in_key_order(docs):
    sampling_keys = dict(
        mixing._with_sampling_keys(docs, None, 0).select("row.doc_id", "key").collect()
    )
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, [5, 2, 1]))
    rows_by_source = defaultdict(list)
    for row in sorted(mixed_df.collect(), key=lambda row: sampling_keys[row.doc_id]):
        rows_by_source[row.source].append(row)

    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    budget_per_weight = (
        sum(sizes.values()) - 3 * (sizes["B"] + sizes["a"] + sizes["～"])
    ) / (1 + 2 + 1)
    for source, weight in zip(COUNTS, [5, 2, 1] * 2):
        target = min(3 * sizes[source], weight * budget_per_weight)
        epochs, remaining_budget = divmod(target, sizes[source])
        for row in rows_by_source[source]:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (row.copies, row.taken) == (
                epochs + (remaining_budget > row.size / 2),
                row.copies * row.size,
            )
            remaining_budget -= row.size


def test_sampling_is_quality_weighted_and_deterministic(spark, docs):
    weights_df = create_local_df(
        spark,
        [("é", 1.0), ("a", float("nan")), ("elsewhere", 9.0)],
        "source string, weight double",
    )
    quality = F.when(F.col("doc_id") % 3 == 0, 9).when(F.col("doc_id") % 3 == 1, 1)

    def collect_sample(df, seed):
        return collect_sorted_rows(
            sample_documents(df, weights_df, budget=1500, quality=quality, seed=seed)
        )

    sample = collect_sample(docs, 0)
    assert sample == collect_sample(docs.repartition(5), 0) != collect_sample(docs, 1)
    assert {(source, doc_id % 3) for doc_id, *_, source in sample} == {
        ("é", 0),
        ("é", 1),
    }
    assert sum(doc_id % 3 == 0 for doc_id, *_ in sample) > 0.75 * len(sample)
