"""Test every operator and pipeline stage on edge-case inputs. All data, including the email address, is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, random_text
from tests.support import sort_rows, collect_sorted_rows
from tideload.frames import create_local_df
from tideload.llm import lookups
from tideload.llm.exact_dedup import find_exact_duplicates
from tideload.llm.licenses import build_license_index, scan_licenses
from tideload.llm.mixing import mix_sources, assign_cyclic_weights
from tideload.llm.near_dedup import find_near_duplicates
from tideload.llm.personal_data import find_personal_data, fit_tagger
from tideload.llm.pieces import encode_pieces
from tideload.llm.quality import fit_quality, evaluate_quality
from tideload.llm.queries import load_tokenizer
from tideload.llm.repeated_spans import remove_repeated_spans
from tideload.llm.toxicity import fit_toxicity, score_toxicity
from tideload.llm.url_filter import filter_urls

TEXT = random_text(120, 1)
OTHER = random_text(120, 2)
LONG_TEXT = random_text(400_000, 3) + " All rights reserved. ann@example.org"

ROWS = [
    (1, TEXT, "en", "web"),
    (2, TEXT, None, None),
    (3, None, None, None),
    (4, "", "en", "web"),
    *[(5, OTHER, "en", "web")] * 2,
    (6, TEXT, "en", "web"),
    (6, "another text", "en", "web"),
    (None, TEXT, "en", "web"),
    (None, None, None, None),
    (2**63 - 1, LONG_TEXT, "en", "web"),
]

# Names that collide (case-insensitively) with operator output or intermediate columns, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "kept Score keep_id group_size component_id spans ids labels size key threshold rejected row word bits count "
    "origin host rule n_words group `a.b`"
).split()


def make_labels(spark):
    rows = [(1, 1, 0), (1, 1, 0), (2, None, None), (None, 0, 1), (99, 0, 1)]
    return create_local_df(spark, rows, "doc_id bigint, quality int, toxic int")


def urls(docs):
    rules_df = create_local_df(
        docs.sparkSession,
        [("web", "/", "block")],
        "host string, path string, verdict string",
    )
    return filter_urls(
        docs.withColumn("url", F.concat(F.lit("x://"), "source", F.lit("/"), "text")),
        rules_df,
    )


# Operator name -> (operator, SQL expression to check, expected value for each row in ROWS).
OPERATORS = {
    "exact": (
        find_exact_duplicates,
        "keep_id",
        [1, 1, 3, 3, 5, 5, 6, 6, None, None, 2**63 - 1],
    ),
    "near": (
        find_near_duplicates,
        "component_id",
        [1, 1, 3, 4, 5, 5, 6, 6, None, None, 2**63 - 1],
    ),
    "spans": (remove_repeated_spans, "size(spans)", [0, 1, *[0] * 9]),
    "pieces": (
        lambda docs: encode_pieces(
            docs, load_tokenizer(docs.sparkSession), verify=True
        ),
        "round_trip",
        [True] * 11,
    ),
    "toxicity": (
        lambda docs: score_toxicity(
            docs, fit_toxicity(docs, make_labels(docs.sparkSession))
        ),
        "rejected",
        [False] * 11,
    ),
    "quality": (
        lambda docs: evaluate_quality(
            docs, fit_quality(docs, make_labels(docs.sparkSession))
        ),
        "int(kept)",
        [1, 1, 0, 0, 1, 1, 1, 0, 1, 0, 1],
    ),
    "licenses": (
        lambda docs: scan_licenses(docs, build_license_index(docs)),
        "labels",
        [""] * 10 + ["reserved"],
    ),
    "personal": (
        lambda docs: find_personal_data(docs, fit_tagger(docs)),
        "size(spans)",
        [0] * 10 + [1],
    ),
    "urls": (urls, "int(verdict = 'block')", [1, 0, 0, 1, 1, 1, 1, 1, 1, 0, 1]),
    "mixing": (
        lambda docs: mix_sources(
            docs, assign_cyclic_weights(docs, [1]), budget=1e9, max_epochs=2
        ),
        "copies",
        [2, 2, 0, 0, 2, 2, 2, 2, 2, 0, 2],
    ),
}


def with_conflicting_columns(docs):
    return docs.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows(spark, name):
    operator, result_expr, expected_values = OPERATORS[name]
    result_df = operator(
        with_conflicting_columns(create_local_df(spark, ROWS, DOCUMENT_SCHEMA))
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    expected_rows = [
        (row[0], len(row[1] or ""), "mine", value)
        for row, value in zip(ROWS, expected_values, strict=True)
    ]
    assert collect_sorted_rows(
        result_df.selectExpr("doc_id", "zeroifnull(length(text))", "`a.b`", result_expr)
    ) == sort_rows(expected_rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(spark, name):
    operator, result_expr, _ = OPERATORS[name]
    assert (
        operator(create_local_df(spark, [], DOCUMENT_SCHEMA))
        .selectExpr(result_expr)
        .collect()
        == []
    )


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("toxicity", range(11)),
        ("exact_dedup", [0, 2, 4, 6, 7, 8, 9, 10]),
        ("near_dedup", [0, 2, 3, 4, 6, 7, 8, 9, 10]),
    ],
)
def test_filter_stage_preserves_schema_and_row_values(spark, tmp_path, stage, kept):
    make_labels(spark).write.parquet(str(tmp_path / "labels.parquet"))
    docs = with_conflicting_columns(create_local_df(spark, ROWS, DOCUMENT_SCHEMA))
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path))
    assert result_df.dtypes == docs.dtypes
    assert collect_sorted_rows(result_df) == sort_rows(
        (*ROWS[index], *["mine"] * len(CONFLICTING_COLUMNS)) for index in kept
    )


def test_mixing_and_encoding_stages_handle_edge_case_rows(spark):
    docs = with_conflicting_columns(create_local_df(spark, ROWS, DOCUMENT_SCHEMA))
    mixed_df = corpus_pipeline.mix(spark, docs, "")
    assert mixed_df.dtypes == docs.dtypes
    assert (
        mixed_df.where("source IS NULL AND size = 'mine'").select("doc_id").collect()
        == [(2,)] * 3
    )
    assert corpus_pipeline.encode(spark, docs, "").where("round_trip").count() == len(
        ROWS
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    create_local_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_labels(spark).limit(0).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "broadcast_bytes, filter_bits",
    [(1 << 20, 1 << 20), (0, 1 << 20), (0, 128), (0, 64)],
)
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_all_join_strategies_return_same_rows(
    spark, monkeypatch, how, broadcast_bytes, filter_bits
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookups, "FILTER_BITS", filter_bits)
    docs = with_conflicting_columns(
        spark.range(100).selectExpr("int(nullif(id, 3)) AS doc_id")
    )
    lookup_df = spark.range(0, 150, 3).selectExpr("id AS doc_id", "-id AS found")
    assert collect_sorted_rows(
        lookups.join_to_documents(docs, lookup_df, how)
    ) == collect_sorted_rows(docs.join(lookup_df, "doc_id", how))
