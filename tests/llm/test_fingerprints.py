"""Test signature similarity estimates against the exact Jaccard similarity of phrase sets."""

import pytest

from fareweather.llm.fingerprints import (
    signature_to_hex,
    fingerprint_documents,
    estimate_jaccard,
    phrase_fingerprint,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    generate_text,
    perturb_text,
)


def extract_phrases(text):
    data = (text or "").encode()
    phrases = set()
    start = 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.add(data[start:end])
            start = end
    return phrases


@pytest.mark.parametrize(("size", "error"), [(10_000, 1e-9), (128, 0.15)])
def test_estimate_approximates_exact_jaccard_similarity(spark, size, error):
    text = generate_text(1, 600)
    pairs = [(text, perturb_text(text, n, n * n)) for n in range(20)]
    pairs += [
        (left, right) for left in EDGE_CASE_TEXTS for right in [*EDGE_CASE_TEXTS, text]
    ]
    fingerprints_df = spark.createDataFrame(
        pairs, "one string, other string"
    ).withColumns(
        {"a": phrase_fingerprint("one", size), "b": phrase_fingerprint("other", size)}
    )
    similarity_col = estimate_jaccard("a.signature", "b.signature", size)
    for left, right, phrase_count, estimate in fingerprints_df.select(
        "one", "other", "a.n_phrases", similarity_col
    ).collect():
        left_phrases = extract_phrases(left)
        right_phrases = extract_phrases(right)
        assert phrase_count == len(left_phrases)
        exact = (
            len(left_phrases & right_phrases) / len(left_phrases | right_phrases)
            if left_phrases | right_phrases
            else 1
        )
        assert estimate == pytest.approx(exact, abs=error)


def test_handles_edge_case_rows_and_empty_input(spark):
    signatures_df = fingerprint_documents(make_edge_case_documents(spark)).select(
        signature_to_hex("signature")
    )
    signatures = [signature for (signature,) in signatures_df.collect()]
    assert signatures[:2] == ["", ""] and len(signatures[2]) == 8 * 128
    assert signatures[3] == signatures[4] and len(set(signatures)) == 5
    assert (
        fingerprint_documents(make_edge_case_documents(spark).limit(0)).collect() == []
    )
