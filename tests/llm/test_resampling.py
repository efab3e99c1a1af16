"""Test importance weights, the sampling distribution, and agreement with held-out labels."""

import math

import pytest

from fareweather.llm import queries
from fareweather.llm.resampling import compute_log_ratios, ngram_counts, resample
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_documents, make_documents


def test_weight_is_target_to_raw_likelihood_ratio(spark):
    # The target has 3 n-grams: "a", "b" and their bigram. The corpus adds "a", "!" and their bigram.
    docs = make_documents(spark, ["a b", "a!"]).coalesce(1)
    log_ratios = compute_log_ratios(
        ngram_counts(docs.filter("doc_id = 0")), ngram_counts(docs), smoothing=1
    )
    rows = sorted(resample(docs, log_ratios, 0.5).collect())
    assert [row.n_ngrams for row in rows] == [3, 3]
    assert [row.log_weight for row in rows] == pytest.approx(
        [2 * math.log(2 / 1.5), 2 * math.log(1 / 1.5)]
    )


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    docs = make_documents(spark, ["heavy", "light"] * 20_000)
    log_ratios = math.log(3) * ngram_counts(make_documents(spark, ["heavy"]))
    sampled_df = resample(docs, log_ratios, 0.02).filter("kept")
    assert sampled_df.count() == 800
    assert sampled_df.filter("doc_id % 2 = 0").count() == pytest.approx(600, abs=45)
    assert_same_rows(
        resample(docs.repartition(5), log_ratios, 0.02).filter("kept"), sampled_df
    )


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(
    spark, large_corpus
):
    labels_df = spark.read.parquet(f"{large_corpus}/labels.parquet")
    held_out_df = (
        queries.importance_sample(spark, large_corpus)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    keep_rate_by_quality = dict(
        held_out_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_quality[1] > 0.95
    assert keep_rate_by_quality[0] < 0.1


def test_edge_case_rows_get_unique_ranks_with_empty_documents_last(spark):
    docs = make_edge_case_documents(spark)
    log_ratios = compute_log_ratios(ngram_counts(docs.limit(0)), ngram_counts(docs))
    rows = resample(docs, log_ratios, 0.7).orderBy("rank").collect()
    assert [(row.rank, row.kept) for row in rows] == [(n, n <= 5) for n in range(1, 8)]
    assert [row.doc_id for row in rows[5:]] == [0, 1]
    assert {row.log_weight for row in rows} == {0}
