"""Tests that results do not depend on how a batch of texts is sliced."""

import os
import random
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from freshet.llm import (
    batches,
    jaccard_join,
    language,
    masked_lm,
    queries,
    substring_dedup,
    token_counts,
)
from tests.builders import collect_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_words,
)


def test_slices_contain_each_row_exactly_once(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    texts = pa.array(["a", "", "bcdefghijk", "l", "mn", None, "o"])
    slices = [
        chunk.to_pylist()
        for chunk in batches.slice_batches([texts, texts[:0], texts[5:]])
    ]
    assert slices == [["a", "", "bcdefghijk"], ["l"], ["mn", None, "o"], [None, "o"]]


def identify(docs):
    labelled_df = docs.withColumn(
        "lang", when(col("doc_id") % 2 == 0, "en").otherwise("de")
    )
    return partial(
        language.identify_languages, model=language.fit_language_model(labelled_df)
    )


def score(docs):
    model = masked_lm.fit_masked_model(
        docs, masked_lm.MaskedLMConfig(head_words=64, own_embeddings=64)
    )
    return partial(masked_lm.score_documents, model=model)


def count(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.SENTENCEPIECE_MODEL_FILE)
    return partial(token_counts.count_tokens, pieces=token_counts.read_pieces(path))


def encode(docs):
    return queries.token_digests


def cut_repeats(docs):
    return partial(substring_dedup.remove_repeats, min_words=10)


def join(docs):
    return jaccard_join.with_components


@pytest.mark.parametrize("prepare", [identify, score, count, encode, cut_repeats, join])
def test_results_are_independent_of_slice_size(spark, monkeypatch, prepare):
    rng = random.Random(1)
    originals = [random_words(rng, 90) for _ in range(6)]
    texts = [
        " ".join(replace_random_words(rng, words, num_edits))
        for words in originals
        for num_edits in (0, 1, 9)
    ]
    docs = make_documents(
        spark, rng.sample([*texts, *EDGE_CASE_TEXTS], len(texts) + len(EDGE_CASE_TEXTS))
    )
    operator = prepare(docs)
    expected_rows = collect_records(operator(docs), "doc_id")
    monkeypatch.setattr(batches, "SLICE_BYTES", 1000)
    for row, expected in zip(
        collect_records(operator(docs), "doc_id"), expected_rows, strict=True
    ):
        for name, value in expected.items():
            assert row[name] == (
                pytest.approx(value, rel=1e-5) if type(value) is float else value
            )
