"""Tests for the BPE lexicon and for encode/decode parity with the tokenizers library."""

import hashlib
import os
import random
import sys

import pyarrow as pa
import pytest
import tokenizers

from freshet.llm import bpe, queries
from freshet.llm.byte_pairs import BytePairTokenizer
from freshet.llm.corpus import read_documents
from freshet.llm.transducer import Lexicon, compile_lexicon
from tests.builders import collect_column, make_df, collect_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    random_words,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return tokenizers.Tokenizer.from_file(tokenizer_file)


def encode_with_library(tokenizer, texts: list[str | None]) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    fragments = [
        "'",
        "s",
        "re",
        "ll",
        "'d",
        " ",
        "  ",
        "\n",
        "a",
        "aaa",
        "7",
        "é",
        "\xa0",
        "!",
        " the",
    ]
    fragments += ["<|endoftext|>", "<|", "😀"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(3000)
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x32400), sys.maxunicode]
    unicode_text = "".join(
        f"a{chr(code_point)}1 " for code_point in rng.sample(code_points, 20_000)
    )
    long_words = ["a" * 5001, " " * 300 + "x", "".join(random_words(rng, 4_000))]
    return [*EDGE_CASE_TEXTS, *fuzz_texts, unicode_text, *long_words]


@pytest.mark.parametrize("lexicon_words", [0, 500])
def test_token_ids_match_library_for_any_lexicon_size(
    spark, tokenizer_file, library, lexicon_words
):
    texts = make_edge_case_texts()
    docs = with_conflicting_columns(make_documents(spark, texts), "ids")
    codec = bpe.prepare_codec(docs, tokenizer_file, lexicon_words)
    rows = collect_records(bpe.decode(bpe.encode(docs, codec), codec), "doc_id")
    assert_conflicting_columns_preserved(rows)
    assert [row["ids"] for row in rows] == encode_with_library(library, texts)
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer_file, library):
    empty_df = make_documents(spark, [])
    codec = bpe.prepare_codec(empty_df, tokenizer_file)
    rng = random.Random(2)
    assert collect_records(bpe.encode_and_decode(empty_df, codec)) == []

    id_lists = [rng.choices([*range(300), 50256, 99_999], k=size) for size in range(60)]
    ids_df = make_df(
        spark, "place int, ids array<int>", enumerate([*id_lists, None, [None, -1, 64]])
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_column(bpe.decode(ids_df, codec), "decoded", "place") == [
        *expected,
        "",
        "a",
    ]


def test_sample_digests_match_library(spark, small_archive, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = collect_column(read_documents(spark, small_archive), "text", "doc_id")
    rows = collect_records(queries.bpe_digests(spark, small_archive), "doc_id")
    assert [
        (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) for row in rows
    ] == [
        (len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for ids, text in zip(encode_with_library(library, texts), texts)
    ]


def test_lexicon_shares_suffixes_and_matches_only_exact_words(tmp_path):
    stems = {b"walk": [1], b"talk": [2], b"jump": [3, 4]}
    suffixes = {b"": [], b"ed": [8], b"ing": [9]}
    words = {
        stem + suffix: ids + suffix_ids
        for stem, ids in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(compile_lexicon(words))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    # Arcs: three initial letters, "alk", "ump", the suffixes, and two end-of-word arcs.
    assert lexicon.n_arcs == 3 + 3 + 3 + 5 + 2

    query_words = [*words, b"", b"wal", b"walke", b"walkeds", b"jalk"]
    is_known, ids, word_indices = lexicon.look_up(pa.array(query_words))
    assert is_known.tolist() == [word in words for word in query_words]
    ids_per_word = [ids[word_indices == i].tolist() for i in range(len(query_words))]
    assert ids_per_word == [words.get(word, []) for word in query_words]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        BytePairTokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
