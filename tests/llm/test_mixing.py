"""Test mixing targets against hand-computed values and positions against schedule integrals."""

import pytest

from fareweather.llm.mixing import MixConfig, allocate_word_budget, build_curriculum
from tests.comparing import assert_same_rows, explain_plan
from tests.llm.corpora import make_edge_case_documents, make_documents, generate_text


def make_uniform_corpus(spark, counts):
    """Create the given number of ten-word documents for each source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    return make_documents(
        spark, [generate_text(n, 10) for n in range(len(sources))], source=sources
    )


def test_excess_budget_of_capped_sources_is_redistributed_by_weight(spark, either_join):
    # A 3,000-word budget is split by weights 3, 1, 2, 3. Source "B" hits its cap immediately;
    # the null source only hits its cap once B's excess is redistributed.
    docs = make_uniform_corpus(spark, {"B": 5, "a": 70, "é": 65, None: 60})
    allocation_df = allocate_word_budget(docs)
    totals = (
        allocation_df.groupBy("source", "source_size", "target").sum("taken").collect()
    )
    targets = {row.source: row.target for row in totals}
    assert targets == pytest.approx(
        {"B": 100, "a": 1700 / 3, "é": 3400 / 3, None: 1200}
    )
    assert all(abs(allocated - target) <= 5 for _, _, target, allocated in totals)
    assert allocation_df.where("taken > 2 * size").isEmpty()
    assert_same_rows(allocate_word_budget(docs.repartition(7)), allocation_df)


def test_positions_follow_the_integral_of_each_schedule(spark):
    docs = make_uniform_corpus(
        spark, {"rising": 200, "late": 100, "flat": 200, "unnamed": 9}
    )
    config = MixConfig(
        {"rising": (0, 2), "late": (0, 0, 2), "flat": (1,)}, budget=5000 / 5090
    )
    cdf_by_source = {
        "rising": lambda t: t * t,
        "late": lambda t: (2 * t - 1) ** 2,
        "flat": lambda t: t,
    }
    rows = allocate_word_budget(docs, config).collect()
    for source, cdf in cdf_by_source.items():
        positions = sorted(
            p for row in rows if row.source == source for p in row.positions
        )
        midpoints = [(n + 0.5) / len(positions) for n in range(len(positions))]
        assert list(map(cdf, positions)) == pytest.approx(midpoints)
    expected_order = sorted(
        (p, row.source, row.doc_id) for row in rows for p in row.positions
    )
    assert len(expected_order) == 500
    assert [row.doc_id for row in build_curriculum(docs, config).collect()] == [
        entry[2] for entry in expected_order
    ]


def test_mixing_edge_case_rows_preserves_columns_and_avoids_python_udfs(spark):
    docs = make_edge_case_documents(spark)
    mixed_df = build_curriculum(docs, MixConfig(budget=5))
    assert not any(
        name in explain_plan(mixed_df) for name in ("Python", "Pandas", "InArrow")
    )
    non_empty_df = docs.where("length(text) > 0")
    assert_same_rows(mixed_df, non_empty_df.union(non_empty_df))


def test_corpus_without_words_has_zero_targets(spark):
    allocation_df = allocate_word_budget(make_documents(spark, [None, " "])).select(
        "size", "target", "taken"
    )
    assert allocation_df.collect() == [(0, 0, 0)] * 2


@pytest.mark.parametrize("schedules", [[], [()], {"a": (1, -1)}])
def test_rejects_invalid_schedules(schedules):
    with pytest.raises(ValueError, match="schedules"):
        MixConfig(schedules)
