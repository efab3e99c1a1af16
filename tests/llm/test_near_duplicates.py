"""Test LSH forest deduplication against a brute-force all-pairs comparison."""

import itertools
import random
import string

import pytest

from fareweather.llm import components, near_duplicates
from fareweather.llm.components import connected_components
from fareweather.llm.near_duplicates import (
    LSHForestConfig,
    drop_near_duplicates,
    duplicate_groups,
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

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_clusters(texts, shingle_size, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = words_of((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingle_sets[n]), labels[n], labels[n] == n)
        for n in range(len(shingle_sets))
    ]


def test_duplicate_groups_match_brute_force(spark, either_join, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_NODES", 8)
    monkeypatch.setattr(near_duplicates, "_SORTED_TOGETHER", 40)
    template = generate_text(1, 200)
    other_template = generate_text(2, 300)
    template_variants = [perturb_text(template, n, n % 9) for n in range(250)]
    borderline_texts = [
        perturb_text(perturb_text(other_template, n % 2, 4), n, n % 3)
        for n in range(60)
    ]
    # Each variant drops different words from the same text, so none has a unique shingle.
    words = generate_text(4, 70).split()
    for n in range(300):
        dropped_indices = random.Random(n).sample(range(0, 70, 4), 3 + n % 3)
        borderline_texts.append(
            " ".join(word for i, word in enumerate(words) if i not in dropped_indices)
        )
    chained_texts = list(
        itertools.accumulate(
            range(40), lambda t, n: perturb_text(t, n, 4), initial=generate_text(3, 200)
        )
    )
    short_texts = [
        "Two words",
        "two  WORDS",
        "Él dijo",
        "él dijo",
        "a b c",
        "a b c a b c a b c",
        "b c a b c",
    ]
    texts = [
        *template_variants,
        *borderline_texts,
        *chained_texts,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(n, n) for n in range(9, 60)),
    ]
    random.Random(1).shuffle(texts)
    groups_df = duplicate_groups(
        make_documents(spark, texts), LSHForestConfig(shingle_words=3, percent=85)
    )
    assert sorted(groups_df.collect()) == brute_force_clusters(texts, 3, 85)


def test_similarity_threshold_is_inclusive(spark):
    text_specs = ("a", 104), ("a", 84), ("b", 104), ("b", 83)
    texts = [
        " ".join(f"{prefix}{n}" for n in range(word_count))
        for prefix, word_count in text_specs
    ]
    deduplicated_df = drop_near_duplicates(make_documents(spark, texts))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3]


def test_connected_components_handles_long_chains_and_hubs_across_tasks(spark):
    nodes = random.Random(5).sample(range(-500, 500), 150)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=40
    )
    labels = reference_connected_components(nodes, edges)
    assert sorted(components_df.collect()) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_connected_components_converges_quickly_with_edges_duplicated_across_tasks(
    spark, either_join, monkeypatch
):
    iteration_counter = itertools.count(1)
    small_star = components._small_star

    def counting_small_star(edges_df):
        assert next(iteration_counter) <= 5
        return small_star(edges_df)

    monkeypatch.setattr(components, "_small_star", counting_small_star)
    edges = [*itertools.combinations(range(20), 2), *[(31, 30)] * 50]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=12
    )
    assert sorted(components_df.collect()) == [
        *((node, 0) for node in range(1, 20)),
        (31, 30),
    ]


def test_edge_case_rows_are_deduplicated_with_columns_preserved(spark):
    docs = make_edge_case_documents(spark)
    assert_same_rows(drop_near_duplicates(docs), docs.distinct())


def test_non_null_doc_id_is_preferred_as_group_id(spark):
    docs = make_documents(
        spark, ["same text", "same text", "other"], doc_id=[None, 7, None]
    )
    assert set(duplicate_groups(docs).collect()) == {
        (None, 1, 7, False),
        (7, 1, 7, True),
        (None, 1, None, True),
    }


def test_tree_depth_satisfies_false_negative_bound():
    for percent in 50, 80, 85, 95:
        config = LSHForestConfig(percent=percent)
        assert (
            1 - (percent / 100) ** config.depth
        ) ** config.trees <= config.miss_chance
    with pytest.raises(ValueError, match="more trees"):
        LSHForestConfig(percent=10)
