"""Test fertility metrics against a pure-Python reference and filter decisions against labels."""

import math
import re
from collections import Counter

import pytest

from fareweather.llm import queries
from fareweather.llm.fertility import evaluate_fertility
from fareweather.llm.vocabularies import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    generate_text,
    words_of,
)

TOKENIZER_NAME = "piece_bpe_32k.model"
HIGH_BYTE_TOKEN_IDS = range(3 + 128, 3 + 256)


@pytest.fixture(scope="module")
def vocabularies(spark):
    return {"v": Vocabulary.load(spark, TOKENIZER_NAME)}


def reference_counts(text):
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in text.split("\n") if words_of(line)]
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_entropy(ids):
    window_size = min(len(ids), 64)
    windows = [
        ids[min(start, len(ids) - window_size) :][:window_size]
        for start in range(0, len(ids), 64)
    ]
    probabilities = [
        count / window_size for window in windows for count in Counter(window).values()
    ]
    return (
        -sum(p * math.log(p, window_size) for p in probabilities) / len(windows)
        if window_size > 1
        else 0
    )


def test_metrics_match_reference_implementation(spark, vocabularies, plain_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a a a",
        "x|y\n \nx|y\n \nx|y \n#",
        "a b c d a b c",
        generate_text(1, 300),
    ]
    for row in evaluate_fertility(
        make_documents(spark, texts).coalesce(1), vocabularies
    ).collect():
        text = texts[row.doc_id] or ""
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == reference_counts(text)
        assert row.kept == (not row.base_failed) == (row.n_words >= 50)
        metrics = row.v_chars_per_token, row.v_fallback_share, row.v_entropy
        if ids := plain_tokenizer(TOKENIZER_NAME)(text):
            fallback_count = sum(token in HIGH_BYTE_TOKEN_IDS for token in ids)
            assert metrics == pytest.approx(
                (
                    len(text) / len(ids),
                    fallback_count / len(ids),
                    reference_entropy(ids),
                )
            )
        else:
            assert metrics == (None, None, None)


def test_thresholds_are_per_script_and_unaffected_by_duplicates(spark, vocabularies):
    to_thai = {
        code_point: 0xE01 + code_point % 40 for code_point in range(ord("a"), 0x100)
    }
    latin_texts = [generate_text(n, 200) for n in range(20)]
    thai_texts = [text.translate(to_thai) for text in latin_texts]
    uppercase_outlier = generate_text(30, 200).upper().replace(" ", "!! ")
    docs = make_documents(
        spark,
        [
            *latin_texts,
            *thai_texts,
            generate_text(31, 200).translate(to_thai),
            *[uppercase_outlier] * 50,
        ],
        lang=["en"] * 20 + [None] * 19 + ["rare"] + ["en"] * 51,
    )
    rows = sorted(evaluate_fertility(docs, vocabularies).collect())
    assert [row.kept for row in rows] == [True] * 40 + [False] * 51
    assert (rows[0].script, rows[20].script) == ("Latin", "Thai")
    assert "v_chars_per_token" in rows[-1].outside


def test_filter_decisions_agree_with_unseen_labels(spark, corpus):
    labels_df = spark.read.parquet(f"{corpus}/labels.parquet")
    labeled_df = (
        queries.fertility_verdicts(spark, corpus)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    keep_rate_by_quality = dict(
        labeled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_quality[1] > 0.98
    assert keep_rate_by_quality[0] < 0.05


def test_every_edge_case_row_gets_a_filter_decision(spark, vocabularies):
    decisions = (
        evaluate_fertility(make_edge_case_documents(spark), vocabularies)
        .select("doc_id", "kept")
        .collect()
    )
    assert Counter(decisions) == {
        (0, False): 1,
        (1, False): 1,
        (2, True): 1,
        (3, True): 3,
        (None, True): 1,
    }
