"""Test compacted-graph span removal against a brute-force sliding-window lookup."""

import random

import pytest

from fareweather.llm.repeated_spans import (
    remove_repeated_spans,
    find_repeated_spans,
    deduplicate_substrings,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    generate_text,
    perturb_text,
    words_of,
)


def brute_force_span_removal(texts, k):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        windows = [
            tuple(words[start : start + k]) for start in range(len(words) - k + 1)
        ]
        removed_indices = {
            n
            for start, window in enumerate(windows)
            if window in seen
            for n in range(start, start + k)
        }
        seen.update(windows)
        yield doc_id, len(words), len(removed_indices), [
            word for n, word in enumerate(words) if n not in removed_indices
        ]


def run_span_removal(spark, texts, k):
    rows = sorted(remove_repeated_spans(make_documents(spark, texts), k).collect())
    return [(*row[:3], words_of(row.text)) for row in rows]


def test_long_span_removal_matches_brute_force(spark, either_join):
    rng = random.Random(6)
    passage = generate_text(1, 300)
    words = passage.split()
    texts = [perturb_text(passage, n, n % 5) for n in range(40)]
    texts += [
        f"{generate_text(n, n)}\n{'  '.join(words[n : 2 * n])} {generate_text(n + 99, 9)}"
        for n in range(45, 70)
    ]
    texts += ["la " * n for n in (49, 50, 51, 400)] + [
        "la li " * 60,
        "li la " * 25,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    assert run_span_removal(spark, texts, 50) == list(
        brute_force_span_removal(texts, 50)
    )


@pytest.mark.parametrize("k", [1, 12])
def test_highly_branching_graph_matches_brute_force(spark, k):
    rng = random.Random(k)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    assert run_span_removal(spark, texts, k) == list(brute_force_span_removal(texts, k))


def test_spans_reference_source_document_and_removal_preserves_whitespace(spark):
    docs = make_documents(
        spark, ["a b c d", "X\ty\n a b\nc  d \n Z\n", "b c d", "x a b c", None]
    )
    spans_df = find_repeated_spans(docs, k=3).filter("doc_id > 1")
    assert sorted(spans_df.collect()) == [(2, 0, 3, 0), (3, 1, 4, 0)]
    deduplicated_df = deduplicate_substrings(docs, k=3).select("doc_id", "text")
    assert sorted(deduplicated_df.collect()) == [
        (0, "a b c d"),
        (1, "X\ty\n Z\n"),
        (3, "x "),
        (4, None),
    ]


def test_rows_with_same_or_null_id_are_not_deduplicated_against_each_other(spark):
    docs = make_edge_case_documents(spark)
    docs = docs.union(docs.filter("doc_id IS NULL"))
    assert_same_rows(deduplicate_substrings(docs), docs)
