"""Tests for seed-and-extend substring deduplication against brute-force window counting."""

import hashlib
import random

import numpy as np
import pytest

from freshet.llm import queries, substring_dedup
from freshet.llm.corpus import read_documents
from freshet.llm.winnowing import sliding_window_argmin
from tests.builders import collect_column, make_df, collect_records
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    replace_random_words,
    random_words,
    with_conflicting_columns,
)


def assert_matches_brute_force(
    rows: list[dict], texts: list[str | None], min_words: int
) -> None:
    repeated_positions = brute_force.find_repeated_positions(texts, min_words)
    for row, text, removed in zip(rows, texts, repeated_positions, strict=True):
        words = brute_force.split_words(text)
        expected_words = [word for pos, word in enumerate(words) if pos not in removed]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert brute_force.split_words(row["text"]) == expected_words
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        stops = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        assert [tuple(span.values()) for span in row["repeats"]] == list(
            zip(starts, stops)
        )


@pytest.mark.parametrize("width", [1, 2, 5, 8, 28])
def test_sliding_window_argmin_returns_first_index_on_ties(width):
    values = np.random.default_rng(1).integers(9, size=60)
    expected = [
        start + values[start : start + width].argmin() for start in range(61 - width)
    ]
    assert sliding_window_argmin(values, width).tolist() == expected


def test_two_word_vocabulary_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(60)]
    deduplicated_df = substring_dedup.remove_repeats(
        make_documents(spark, texts), min_words=14, anchor_words=3
    )
    assert_matches_brute_force(collect_records(deduplicated_df, "doc_id"), texts, 14)


def test_shared_passages_near_duplicates_and_edge_cases_match_brute_force(spark):
    rng = random.Random(3)
    original = random_words(rng, 150)
    long_text = random_words(rng, 60_000)
    passages = [random_words(rng, length) for length in (34, 35, 36, 90)]
    word_lists = [
        replace_random_words(rng, original, rng.randrange(6)) for _ in range(40)
    ]
    word_lists += [
        random_words(rng, rng.randrange(9)) + passage + random_words(rng, 3)
        for passage in passages * 5
    ]
    word_lists += [
        long_text + long_text[100:140],
        ["echo"] * 5_000,
        ["ping", "pong"] * 19,
        ["solo"] * 35,
    ]
    duplicate_text = " ".join(random_words(rng, 40))
    texts = [
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists),
        *EDGE_CASE_TEXTS,
    ]
    texts += [duplicate_text, duplicate_text]
    ids = [None, None, 2, 2, *range(4, len(texts) - 2), -1, -1]

    docs = make_df(
        spark, "place int, doc_id long, text string", zip(range(len(ids)), ids, texts)
    )
    rows = collect_records(
        substring_dedup.remove_repeats(with_conflicting_columns(docs, "repeats"), 35),
        "place",
    )
    assert_conflicting_columns_preserved(rows)
    assert_matches_brute_force(rows, texts, 35)
    assert all(
        row["text"] == (text or "")
        for row, text in zip(rows, texts)
        if not row["repeats"]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(substring_dedup.remove_repeats(make_documents(spark, []))) == []
    )


def test_sample_digests_match_brute_force(spark, small_archive):
    texts = collect_column(read_documents(spark, small_archive), "text", "doc_id")
    expected_texts = [
        " ".join(
            word
            for pos, word in enumerate(brute_force.split_words(text))
            if pos not in removed
        )
        for text, removed in zip(texts, brute_force.find_repeated_positions(texts, 35))
    ]
    digests = collect_column(
        queries.repeated_passages(spark, small_archive), "kept_sha256", "doc_id"
    )
    assert digests == [
        hashlib.sha256(text.encode()).hexdigest() for text in expected_texts
    ]
