"""Tests for Unigram token counts against the tokenizers library and hand-computed values."""

import math
import os

import pyarrow as pa
import pytest
import tokenizers

from freshet.llm import queries, token_counts
from freshet.llm.corpus import read_documents
from freshet.llm.token_counts import WORD_BOUNDARY_MARKER, PrefixTrie
from tests.builders import collect_column, explain_plan, collect_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def pieces():
    return token_counts.read_pieces(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def library_count(pieces):
    min_score = min(pieces.values())
    fallback_pieces = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    model = tokenizers.models.Unigram([*fallback_pieces, *pieces.items()], 0, True)

    def count_tokens(text: str | None) -> int:
        return (
            sum(
                len(model.tokenize(WORD_BOUNDARY_MARKER + word))
                for word in text.split(" ")
            )
            if text
            else 0
        )

    return count_tokens


def test_sample_counts_match_tokenizers_unigram_model(
    spark, small_archive, library_count
):
    texts = collect_column(read_documents(spark, small_archive), "text", "doc_id")
    counts_df = queries.unigram_token_counts(spark, small_archive)
    assert collect_column(counts_df, "n_tokens", "doc_id") == [
        library_count(text) for text in texts
    ]
    assert "Exchange" not in explain_plan(counts_df)


def test_counts_edge_case_texts_without_truncation(spark, pieces, library_count):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "\U00013000",
        "ab" * 30_000,
        "word " * 30_000,
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "n_tokens")
    rows = collect_records(token_counts.count_tokens(docs.union(docs), pieces))
    assert_conflicting_columns_preserved(rows)
    assert [row["n_tokens"] for row in rows] == [
        library_count(row["text"]) for row in rows
    ]
    assert (
        collect_records(token_counts.count_tokens(make_documents(spark, []), pieces))
        == []
    )


def test_piece_ranks_are_normalized_to_probabilities(pieces):
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)


def test_selects_most_likely_segmentation_and_breaks_ties_by_fewest_tokens():
    trie = PrefixTrie(
        {WORD_BOUNDARY_MARKER: -1, "a": -1, "b": -1, "c": -1, "ab": -3, "bc": -2}
    )
    rows = trie.measure(pa.array(["ab", "bc", "abc é"])).to_pylist()
    assert [tuple(row.values()) for row in rows] == [
        (1, 3, -3),
        (1, 2, -3),
        (2, 6, -18),
    ]


def test_shared_prefixes_are_scored_once_and_node_limit_does_not_affect_counts(pieces):
    texts = pa.array(["walk walked walking walk", "walker walked"])
    default_trie = PrefixTrie(pieces)
    small_trie = PrefixTrie(pieces, max_nodes=3)
    assert default_trie.measure(texts) == small_trie.measure(texts)
    assert default_trie.n_nodes == len(
        WORD_BOUNDARY_MARKER + "walk" + "ed" + "ing" + "r"
    )
