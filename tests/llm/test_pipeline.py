"""Test that each stage's output propagates to the packed sequences, using synthetic documents."""

import numpy as np

import corpus_pipeline
from fareweather.llm import queries
from fareweather.session import materialize
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents,
    generate_text,
    perturb_text,
)


def run_all_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        yield docs


def test_removes_toxic_and_duplicate_content_and_keeps_clean_documents(
    spark, corpus, plain_tokenizer
):
    original_text = generate_text(1, 400)
    unique_text = generate_text(2, 300)
    overlapping_text = f"{unique_text} {' '.join(original_text.split()[100:170])}"
    toxic_text = f"{generate_text(3, 30)} idiot {generate_text(4, 9)} worthless moron"
    docs = make_documents(
        spark,
        [
            original_text,
            toxic_text,
            original_text,
            perturb_text(original_text, 1, 3),
            overlapping_text,
        ],
    )
    *stage_dfs, packed_df = run_all_stages(spark, docs, corpus)
    assert all(df.schema == docs.schema for df in stage_dfs)
    filtered_rows, deduplicated_rows, trimmed_rows, mixed_rows = (
        sorted(df.collect()) for df in stage_dfs
    )
    assert [row.doc_id for row in filtered_rows] == [0, 2, 3, 4]
    assert [row.doc_id for row in deduplicated_rows] == [0, 4]
    assert [(row.text, row.n_chars) for row in trimmed_rows] == [
        (original_text, len(original_text)),
        (f"{unique_text} ", len(unique_text) + 1),
    ]
    assert len(mixed_rows) == 3 and set(mixed_rows) == set(trimmed_rows)
    ids = [
        np.frombuffer(chunk.ids, "<u4").tolist()
        for chunk in sorted(packed_df.collect())
    ]
    assert ids == [
        [*plain_tokenizer(queries.TRAINING_VOCABULARY)(row.text), 2]
        for row in mixed_rows
    ]


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, no_corpus):
    docs = make_edge_case_documents(spark)
    *stage_dfs, packed_df = run_all_stages(spark, docs, no_corpus)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    assert {chunk.doc_id for chunk in packed_df.select("doc_id").collect()} == {
        2,
        3,
        None,
    }


def test_empty_corpus_produces_no_chunks(spark, no_corpus):
    assert corpus_pipeline.run(spark, no_corpus).collect() == []
