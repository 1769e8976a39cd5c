"""Tests for the quality rule ledger. The low-quality and insulting texts are synthetic test data."""

import random
import re

import pytest

from freshet.llm import quality_rules, queries
from freshet.llm.corpus import read_documents
from freshet.sources.workspace import materialize
from tests.builders import explain_plan, collect_records
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    random_words,
    with_conflicting_columns,
)

WORDS = random_words(random.Random(1), 500)
CASES = {
    " ".join(WORDS[:20]): [],
    " ".join(WORDS[:19]): ["too_short"],
    " ".join(WORDS[:85] + WORDS[:15]): [],
    " ".join(WORDS[:84] + WORDS[:15]): ["repeated_words"],
    " ".join(WORDS[:100]) + "#" * 25: [],
    " ".join(WORDS[:100]) + "#" * 26: ["symbols"],
    "\n".join(f"{word}\nclick here" for word in WORDS[:30]): ["repeated_lines"],
    " ".join(word * 5 for word in WORDS[:30]): ["word_length"],
    " ".join(f"{word}123456" for word in WORDS[:30]): ["few_letters"],
    " ".join(WORDS).upper(): ["shouting"],
    " ".join(WORDS[:5]).upper(): ["too_short", "shouting"],
    " ".join([*WORDS[:499], "Idiot!"]): [],
    " ".join([*WORDS[:498], "Idiot!"]): ["insults"],
    " ".join([*WORDS[:30], "oxymoron"]): [],
}


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(
        quality_rules.build_ledger(make_documents(spark, list(CASES))).drop("text")
    )


def test_each_rule_flags_expected_documents(ledger):
    rows = collect_records(quality_rules.apply_policy(ledger), "doc_id")
    assert [row["failed_rules"] for row in rows] == list(CASES.values())
    assert [row["kept"] for row in rows] == [
        not failed_rules for failed_rules in CASES.values()
    ]


def test_ablation_matches_leave_one_out_policy_evaluation(ledger):
    def count_passing(rules: set[str]) -> int:
        return sum(rules.isdisjoint(failed_rules) for failed_rules in CASES.values())

    policies = {policy.version: set(policy.rules) for policy in quality_rules.POLICIES}
    rows = collect_records(quality_rules.compute_rule_ablation(ledger))
    assert len(rows) == sum(map(len, policies.values()))
    for row in rows:
        rules = policies[row["policy"]]
        assert row["n_kept"] == count_passing(rules)
        assert row["n_regained"] == count_passing(
            rules - {row["rule"]}
        ) - count_passing(rules)
        assert row["n_failed"] == len(CASES) - count_passing({row["rule"]})
    overlaps = {
        row["policy"]: row["overlap_bits"] for row in rows if row["rule"] == "too_short"
    }
    assert overlaps == {"v1": 0, "v2": 1 << 6, "v3": 1 << 6}


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a, ", "b\n", "\n", " \r\n", "😀<"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        " ".join(random_words(rng, 30_000) * 2),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "n_words", "failure_bits"
    )
    rows = collect_records(quality_rules.build_ledger(docs))
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert brute_force.compute_base_metrics(row["text"]).items() <= row.items()


def test_ledger_plan_has_no_python_udfs_or_shuffles(spark, small_archive):
    plan = explain_plan(
        quality_rules.build_ledger(read_documents(spark, small_archive))
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_ablation_of_empty_ledger_returns_no_rows(spark):
    assert (
        collect_records(
            quality_rules.compute_rule_ablation(
                quality_rules.build_ledger(make_documents(spark, []))
            )
        )
        == []
    )


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError):
        quality_rules.build_ledger(
            make_documents(spark, []), quality_rules.RULES[:1] * 2
        )


def test_drops_low_quality_and_keeps_clean_sample_documents(spark, archive):
    labels_df = spark.read.parquet(f"{archive}/labels.parquet")
    rows = collect_records(
        queries.quality_verdicts(spark, archive).join(labels_df, "doc_id")
    )
    low_quality_kept = [row["kept"] for row in rows if not row["quality"]]
    clean_kept = [
        row["kept"]
        for row in rows
        if row["quality"] > row["toxic"] and not row["base_failed"]
    ]
    assert (
        sum(low_quality_kept) <= 0.05 * len(low_quality_kept)
        and sum(clean_kept) >= 0.99 * len(clean_kept) > 0
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows)
