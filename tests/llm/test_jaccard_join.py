"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from freshet.llm import jaccard_join, queries
from freshet.llm.batches import lengths_to_offsets
from freshet.llm.corpus import read_documents
from freshet.llm.divide_skip import InvertedIndex, required_overlap
from tests.builders import make_df, collect_records
from tests.llm import brute_force
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_documents,
    replace_random_words,
    random_words,
    with_conflicting_columns,
)

# Small enough that every cluster in the `drifting` fixture spans multiple shards.
SMALL_SHARD_SETTINGS = jaccard_join.JaccardConfig(
    shingle_words=3, min_percent=80, shard_shingles=1500
)


@pytest.fixture(scope="module")
def drifting() -> dict[int, str]:
    """Return chains of near-duplicates in which many documents are only transitively connected."""
    rng, word_lists = random.Random(1), []
    for _ in range(3):
        cluster = [random_words(rng, 60)]
        for _ in range(70):
            cluster.append(
                replace_random_words(rng, rng.choice(cluster), rng.randint(0, 3))[
                    rng.randrange(3) :
                ]
            )
        word_lists += cluster
    # Threshold boundary cases: pairs with similarities of exactly 40 / 50 and 40 / 51.
    for length in (52, 53):
        words = random_words(rng, length)
        word_lists += [words[:42], words]
    rng.shuffle(word_lists)
    return dict(enumerate(map(" ".join, word_lists)))


@pytest.mark.parametrize("percent", [10, 50, 85, 100])
def test_divide_skip_finds_all_sets_with_required_overlap(percent):
    rng = random.Random(percent)
    weights = [1 / rank for rank in range(1, 41)]
    sets = [
        {*rng.choices(range(40), weights, k=rng.randint(1, 150))} for _ in range(150)
    ]
    sets.sort(key=len)
    shingles = np.array(
        [shingle for shingle_set in sets for shingle in sorted(shingle_set)]
    )
    index = InvertedIndex(
        shingles, lengths_to_offsets([len(shingle_set) for shingle_set in sets])
    )
    for query in [*sets, {-1, 0, 99}]:
        min_overlaps = required_overlap(index.sizes + len(query), percent)
        candidate_mask = bytearray(rng.random() < 0.9 for _ in sets)
        assert list(
            index.search(np.array(sorted(query)), min_overlaps, candidate_mask)
        ) == [
            (set_id, len(candidate & query))
            for set_id, candidate in enumerate(sets)
            if candidate_mask[set_id]
            and 100 * len(candidate & query) >= percent * len(candidate | query)
        ]


def test_components_are_exact_when_clusters_span_multiple_shards(spark, drifting):
    rows = collect_records(
        jaccard_join.with_components(
            make_documents(spark, drifting), SMALL_SHARD_SETTINGS
        )
    )
    expected = brute_force.cluster_documents(drifting, 3, 80)
    assert {row["doc_id"]: row["component_id"] for row in rows} == expected
    assert 20 < len(set(expected.values())) < 150


def test_similar_pairs_of_distinct_sets_are_returned_exactly_once(spark, drifting):
    first_ids, duplicate_pairs = {}, {}
    for doc_id, text in drifting.items():
        first_id = first_ids.setdefault(brute_force.word_shingles(text, 3), doc_id)
        if first_id != doc_id:
            duplicate_pairs[first_id, doc_id] = 1.0
    expected = (
        brute_force.links(
            {doc_id: shingles for shingles, doc_id in first_ids.items()}, 80
        )
        | duplicate_pairs
    )
    rows = collect_records(
        jaccard_join.find_similar_pairs(
            make_documents(spark, drifting), SMALL_SHARD_SETTINGS
        )
    )
    actual = [
        (tuple(sorted((row["left_id"], row["right_id"]))), row["jaccard"])
        for row in rows
    ]
    assert sorted(actual) == sorted(expected.items())


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(2), 40_004))
    cases = [
        (1, None, 0, 1, True),
        (2, " \n", 0, 2, True),
        (3, "Two Words", 1, 3, True),
        (4, "two\twords", 1, 3, False),
        (None, "two words", 1, 3, False),
        (None, "without an id", 1, None, True),
        (5, "École", 1, 5, True),
        (5, "école", 1, 5, True),
        (6, "la " * 50, 1, 6, True),
        (7, long_text, 40_000, 7, True),
        (8, f"{long_text} more", 40_001, 7, False),
    ]
    input_rows = [(position, *case[:2]) for position, case in enumerate(cases)]
    docs = with_conflicting_columns(
        make_df(spark, "place int, doc_id long, text string", input_rows)
    )
    rows = collect_records(jaccard_join.with_components(docs), "place")
    assert_conflicting_columns_preserved(rows)
    assert [(row["n_shingles"], row["component_id"]) for row in rows] == [
        c[2:4] for c in cases
    ]

    deduplicated_df = jaccard_join.drop_near_duplicates(
        docs.union(docs.filter("doc_id IN (4, 6)"))
    )
    assert deduplicated_df.columns == docs.columns
    expected_positions = [position for position, case in enumerate(cases) if case[4]]
    assert [
        row["place"] for row in collect_records(deduplicated_df, "place")
    ] == expected_positions


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(jaccard_join.with_components(make_documents(spark, []))) == []
    )


def test_sample_components_match_brute_force(spark, small_archive):
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_records(read_documents(spark, small_archive))
    }
    expected = brute_force.cluster_documents(texts, 4, 85)
    rows = collect_records(queries.jaccard_components(spark, small_archive), "doc_id")
    assert [tuple(row.values()) for row in rows] == [
        (doc_id, len(brute_force.word_shingles(texts[doc_id], 4)), expected[doc_id])
        for doc_id in sorted(texts)
    ]
