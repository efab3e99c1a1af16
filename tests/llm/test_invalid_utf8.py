"""Test that invalid UTF-8 bytes are decoded as U+FFFD. The corrupted text is synthetic."""

import pytest
from pyspark.sql.functions import col, expr, lit

from fareweather.llm import (
    fertility,
    fingerprints,
    mixing,
    near_duplicates,
    packing,
    repeated_spans,
    resampling,
    token_counts,
    toxicity,
)
from fareweather.llm.lexicon import Lexicon
from fareweather.llm.vocabularies import Vocabulary
from tests.llm.corpora import generate_text

CORRUPTED = generate_text(1, 60).encode() + b" you idiot \xff stray and cut \xe2\x82"


def table(spark, content: bytes):
    rows = list(enumerate([content, None, generate_text(2, 60).encode(), content]))
    return (
        spark.createDataFrame(rows, "doc_id long, text binary")
        .coalesce(1)
        .select(
            "doc_id",
            col("text").cast("string"),
            lit("en").alias("lang"),
            lit("web").alias("source"),
        )
    )


def scored(docs, vocabulary):
    return toxicity.score_toxicity(
        docs, toxicity.ToxicityModel(Lexicon({"idiot": 0.9}))
    )


def judged(docs, vocabulary):
    return fertility.evaluate_fertility(docs, {"bytes": vocabulary})


def weighed(docs, vocabulary):
    target_counts, raw_counts = map(
        resampling.ngram_counts, (docs.filter("doc_id = 0"), docs)
    )
    resampled_df = resampling.resample(
        docs, resampling.compute_log_ratios(target_counts, raw_counts), 0.5
    )
    return resampled_df.select("doc_id", "n_ngrams", "log_weight")


def edited(docs, vocabulary):
    edits = expr("array(named_struct('start', 9999, 'removed', 0, 'inserted', ' x'))")
    return token_counts.apply_edits(
        token_counts.build_token_trees(docs, vocabulary), edits, vocabulary
    )


def fingerprinted(docs, vocabulary):
    return fingerprints.fingerprint_documents(docs)


def grouped(docs, vocabulary):
    return near_duplicates.duplicate_groups(docs)


def cut(docs, vocabulary):
    return repeated_spans.remove_repeated_spans(docs).withColumn(
        "text", col("text").cast("binary")
    )


def sized(docs, vocabulary):
    return mixing.allocate_word_budget(docs).select("doc_id", "size", "target")


@pytest.mark.parametrize(
    "operator",
    [
        scored,
        judged,
        weighed,
        edited,
        fingerprinted,
        grouped,
        cut,
        sized,
        packing.cut_documents,
    ],
)
def test_invalid_utf8_is_treated_as_replacement_characters(spark, operator):
    vocabulary = Vocabulary.load(spark, "byte_bpe_50k.tiktoken")
    sanitized = CORRUPTED.decode(errors="replace").encode()
    actual, expected = (
        sorted(operator(table(spark, content), vocabulary).collect())
        for content in (CORRUPTED, sanitized)
    )
    assert actual == expected and len(actual) == 4
