"""Test the corpus queries and pipeline on the sample data against reference SQL or held-out labels."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import collect_sorted_by_id, make_corpus, random_text
from tests.llm.test_repeated_spans import brute_force
from tests.support import assert_matches_sql
from tideload.llm import queries


def read_column_by_id(data_dir, table, column):
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=["exact", "near", "urls"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), sql, medium_dir)


def test_removed_bytes_match_brute_force(spark, small_dir):
    texts = [
        text
        for _, text in sorted(read_column_by_id(small_dir, "documents", "text").items())
    ]
    actual = [
        (row.n_bytes - row.n_removed, row.n_spans)
        for row in collect_sorted_by_id(queries.repeated_spans(spark, small_dir))
    ]
    assert actual == [
        (len(remaining), len(spans))
        for remaining, spans in brute_force(texts, 400, keep_first=False)
    ]


def test_reports_passages_over_50_words_even_below_removal_threshold(spark, tmp_path):
    over_50, exactly_50 = (
        " ".join(f"{prefix}{n}" for n in range(count))
        for prefix, count in (("a", 51), ("b", 50))
    )
    passages = [over_50, over_50, exactly_50, exactly_50, ""]
    texts = [
        f"{random_text(80, n)}{n} {passage} {n}{random_text(80, n + 10)}"
        for n, passage in enumerate(passages)
    ]
    make_corpus(spark, [*texts, None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_sorted_by_id(queries.repeated_spans(spark, str(tmp_path)))
    assert [(row.n_removed, row.n_passages, row.n_passage_words) for row in rows] == [
        (0, 1, 51)
    ] * 2 + [(0, 0, 0)] * 4


def test_toxicity_accuracy_on_held_out_documents(spark, medium_dir):
    toxicity_labels = read_column_by_id(medium_dir, "labels", "toxic")
    scored_rows = queries.toxicity_scores(spark, medium_dir).collect()
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in toxicity_labels
    ]
    assert sum(
        row.predicted == toxicity_labels[row.doc_id] for row in held_out_rows
    ) >= 0.92 * len(held_out_rows)
    assert any(row.predicted for row in held_out_rows)


def test_quality_verdicts_agree_with_labels(spark, medium_dir):
    quality_labels = read_column_by_id(medium_dir, "labels", "quality")
    labelled_rows = [
        row
        for row in queries.quality_verdicts(spark, medium_dir).collect()
        if row.doc_id in quality_labels
    ]
    assert sum(
        row.kept == quality_labels[row.doc_id] or row.base_failed
        for row in labelled_rows
    ) >= 0.98 * len(labelled_rows)


def test_pipeline_removes_duplicates_and_most_toxic_documents(
    spark, medium_dir, tokenizer
):
    texts = read_column_by_id(medium_dir, "documents", "text")
    toxicity_labels = read_column_by_id(medium_dir, "labels", "toxic")
    rows = corpus_pipeline.run(spark, medium_dir).collect()
    doc_ids = {row.doc_id for row in rows}
    assert len(rows) > len(doc_ids) > len(texts) / 2
    assert len({" ".join(texts[doc_id].split()) for doc_id in doc_ids}) == len(doc_ids)
    assert sum(toxicity_labels.get(doc_id, 0) for doc_id in doc_ids) <= 0.15 * sum(
        toxicity_labels.values()
    )
    assert [row.ids for row in rows] == tokenizer.normalizer.encode(
        [texts[row.doc_id] for row in rows]
    )
