"""Test lexicon matching against edit distance, and scoring on held-out labels. Insults are synthetic."""

import itertools
import random

import pyarrow as pa
import pytest

from fareweather.llm import queries
from fareweather.llm.lexicon import Lexicon, max_edit_distance
from fareweather.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    train_model,
    score_toxicity,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    generate_text,
)

MODEL = ToxicityModel(
    Lexicon({"idiot": 0.95, "worthless": 0.95, "scum*": 0.9}, frozenset({"idiom"}))
)
LABELS_SCHEMA = "doc_id long, toxic int"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def compute_scores(spark, texts, model=MODEL):
    return [
        row.score
        for row in sorted(score_toxicity(make_documents(spark, texts), model).collect())
    ]


def test_automaton_matches_only_words_within_max_edit_distance():
    rng = random.Random(3)
    terms = {"".join(rng.choices("abé", k=3 + n % 8)): rng.random() for n in range(24)}
    words = ["", *("".join(rng.choices("aabbéé東", k=n % 13)) for n in range(3000))]

    def expected_weight(word):
        distances = {term: edit_distance(word, term) for term in terms}
        match_weights = [
            terms[term] * 0.5**n
            for term, n in distances.items()
            if n <= max_edit_distance(term)
        ]
        return max([*match_weights, 0.3 * word.startswith("éab")])

    weights = Lexicon(terms | {"éab*": 0.3}, per_edit=0.5).weigh(pa.array(words))
    assert weights.tolist() == pytest.approx(list(map(expected_weight, words)))


def test_flags_abuse_regardless_of_spelling_or_position(spark):
    abusive = [
        "What an IDIOT!",
        "you idi0t",
        "such a w0rthless id!ot",
        "go away,scumbag",
        "don't be an idiot, it's sad",
        'He left "early" — idiot…',
        generate_text(1, 100_000) + " idiot",
    ]
    assert min(compute_scores(spark, abusive)) >= 0.5


def test_does_not_flag_mentions_or_similar_words(spark):
    benign = [
        'The sign read "you idiot" in red',
        "Il a écrit « idiot » au tableau",
        "> worthless\nI disagree with that",
        "the word idiot comes from Greek",
        "you know that idiom, your idiom",
        "you idol",
    ]
    assert max(compute_scores(spark, benign)) < 0.5
    assert set(compute_scores(spark, EDGE_CASE_TEXTS)) == {0}


def test_context_does_not_leak_across_documents(spark):
    baseline = compute_scores(spark, ["idi0t"])[0]
    docs = make_documents(spark, ['you said "', "idi0t", "idi0t", '" you']).coalesce(1)
    assert [row.score for row in score_toxicity(docs, MODEL).collect()] == [
        0,
        baseline,
        baseline,
        0,
    ]


def test_training_requires_distinct_contexts_and_ignores_null_labels(spark):
    clean = [generate_text(n, 40) for n in range(200)]
    toxic = [
        f"{generate_text(n, 20)} dunderhead {generate_text(-n, 20)}"
        for n in range(200, 212)
    ]
    duplicates = [
        f"dunderhead {generate_text(300, 9)} bystander {generate_text(301, 9)}"
    ] * 12
    labels = [
        *zip(itertools.count(), [0] * 200 + [1] * 24),
        (None, 1),
        (0, None),
        (200, 0),
    ]
    model = train_model(
        make_documents(spark, clean + toxic + duplicates),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    scores = compute_scores(
        spark, ["a Dunderhead.", "you dunderhed", "a bystander", '"dunderhead"'], model
    )
    assert [score >= 0.5 for score in scores] == [True, True, False, False]


def test_oversized_token_is_scored_but_not_added_to_lexicon(spark):
    long_token = "xq" * 50_000
    toxic = [
        f"{generate_text(n, 9)} {long_token} {generate_text(-n, 9)} dunderhead"
        for n in range(200, 212)
    ]
    docs = make_documents(spark, [generate_text(n, 40) for n in range(200)] + toxic)
    labels = spark.createDataFrame(list(enumerate([0] * 200 + [1] * 12)), LABELS_SCHEMA)
    terms = train_model(docs, labels).lexicon.terms
    assert "dunderhead" in terms and max(map(len, terms)) <= 64
    assert compute_scores(spark, [f"scum{long_token}"])[0] >= 0.5


def test_classifies_held_out_documents_accurately(spark, large_corpus):
    labels = spark.read.parquet(f"{large_corpus}/labels.parquet")
    scored = (
        queries.toxicity_scores(spark, large_corpus)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    flag_rate_by_label = dict(scored.groupBy("toxic").avg("predicted").collect())
    assert flag_rate_by_label[1] > 0.9
    assert flag_rate_by_label[0] < 0.01


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    assert_same_rows(drop_toxic(docs, MODEL), docs)
    assert score_toxicity(docs, MODEL).filter("score = 0").count() == 7
    empty_model = train_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert compute_scores(spark, ["idiot"], empty_model) == [0]
    assert score_toxicity(docs.limit(0), empty_model).collect() == []
