"""Tests for source mixing: hand-computed targets and document sampling."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from freshet.llm import mixing, queries
from tests.builders import make_df, explain_plan, collect_records
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 100, "b": 300, "c": 0, "é": 290, None: 300}
    rows = [(None, "w " * size or None, source) for source, size in sizes.items()]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    plan_rows = collect_records(
        mixing.plan_mix(docs, mixing.round_robin_weights([5, 2, 1]), 1.5, 2)
    )
    # With a 1,500-word budget, B and c are capped first, then a, then é; the other two split 700.
    assert {row["source"]: (row["weight"], row["target"]) for row in plan_rows} == {
        "B": (5, 20),
        "a": (2, 200),
        "b": (1, 350),
        "c": (5, 0),
        "é": (2, 580),
        None: (1, 350),
    }


def test_oversized_budget_fills_only_weighted_sources_to_their_cap(spark):
    docs = make_df(
        spark, "source string, tokens long", [("a", 7), ("a", None), ("b", 5)]
    )
    plan_df = mixing.plan_mix(
        docs, mixing.weights_by_name({"a": 1}), 9, 2, col("tokens")
    )
    assert [row["target"] for row in collect_records(plan_df, "source")] == [14, 0]


def test_copy_count_is_floor_or_ceiling_of_rate_regardless_of_partitioning(spark):
    rows = [(doc_id, "a b c", "hot" if doc_id % 3 else None) for doc_id in range(9000)]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    plan_df = mixing.plan_mix(docs, mixing.weights_by_name({"hot": 1}, others=3))
    assert {row["source"]: row["rate"] for row in collect_records(plan_df)} == {
        "hot": 0.375,
        None: 2.25,
    }

    def count_copies(mixed_df) -> Counter:
        return Counter(
            row["doc_id"] for row in collect_records(mixed_df.select("doc_id"))
        )

    copy_counts = count_copies(mixing.mix_sources(docs, plan_df))
    for source, rate in (("hot", 0.375), (None, 2.25)):
        source_counts = [
            copy_counts[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert set(source_counts) == {int(rate), int(rate) + 1}
        assert sum(source_counts) / len(source_counts) == pytest.approx(rate, abs=0.03)
    assert (
        count_copies(
            mixing.mix_sources(docs.repartition(5), plan_df, broadcast_bytes=0)
        )
        == copy_counts
    )
    assert count_copies(mixing.mix_sources(docs, plan_df, seed=1)) != copy_counts
    assert "hashpartitioning" not in explain_plan(mixing.mix_sources(docs, plan_df))


def test_mixes_edge_case_rows(spark):
    rows = [
        (None, "a", None),
        (1, None, None),
        (2, "w " * 100_000, None),
        *[(3, "", None)] * 2,
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, (4, " ", "wordless")]), "copy", "rate"
    )
    plan_df = mixing.plan_mix(docs, mixing.round_robin_weights([1]), total_rate=2)
    mixed_rows = collect_records(mixing.mix_sources(docs, plan_df))
    assert_conflicting_columns_preserved(mixed_rows)
    assert Counter(tuple(row.values())[:3] for row in mixed_rows) == Counter(rows * 2)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(queries.training_mix(make_df(spark, DOCUMENTS_SCHEMA, [])))
        == []
    )


def test_sample_mix_is_within_tolerance_of_targets(spark, archive):
    rows = collect_records(queries.source_mix(spark, archive))
    sampled_words = defaultdict(int)
    for row in rows:
        assert row["taken"] == row["n_copies"] * row["size"] <= 2 * row["size"]
        sampled_words[row["source_size"], row["target"]] += row["taken"]
    budget = 1.5 * sum(row["size"] for row in rows)
    assert sum(target for _, target in sampled_words) == pytest.approx(budget)
    assert (
        sum(abs(n_words - target) for (_, target), n_words in sampled_words.items())
        < 0.08 * budget
    )
