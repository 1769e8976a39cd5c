"""Tests for fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from string import ascii_lowercase

from freshet.llm import line_dedup
from freshet.llm.line_dedup import LineDedupConfig
from tests.builders import make_df, explain_plan, collect_records
from tests.builders import settings as spark_settings
from tests.llm import brute_force
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_documents,
    replace_random_words,
    random_words,
    with_conflicting_columns,
)

# With one hash per band, even low-similarity lines share an LSH bucket.
EXHAUSTIVE_SETTINGS = LineDedupConfig(bands=8, rows=1)


def run_line_dedup(
    spark, texts: dict[int, str], config: LineDedupConfig
) -> dict[int, str]:
    rows = collect_records(line_dedup.dedup_lines(make_documents(spark, texts), config))
    return {row["doc_id"]: row["text"] for row in rows}


def test_large_buckets_match_brute_force(spark):
    rng, lines = random.Random(1), []
    for _ in range(3):
        cluster = [random_words(rng, 40)]
        for _ in range(80):
            cluster.append(
                replace_random_words(rng, rng.choice(cluster), rng.randint(0, 4))
            )
        lines += map(" ".join, cluster)
    # Threshold boundary cases: pairs with similarities of exactly 40 / 50 and 40 / 51.
    for length in (58, 59):
        letters = "".join(random_words(rng, 30))
        lines += [letters[:48], letters[:length]]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::50]) for doc_id in range(50)}
    expected = brute_force.remove_duplicate_lines(texts, 9, 80)
    assert run_line_dedup(spark, texts, EXHAUSTIVE_SETTINGS) == expected
    assert 30 < sum(len(text.splitlines()) for text in expected.values()) < 150


def test_default_bands_have_high_recall_near_threshold(spark):
    rng = random.Random(2)
    originals = [random_words(rng, 48) for _ in range(300)]
    near_duplicates = [replace_random_words(rng, words, 2) for words in originals]
    texts = dict(enumerate(map(" ".join, originals + near_duplicates)))
    duplicate_ids = {
        doc_id
        for doc_id, text in brute_force.remove_duplicate_lines(texts, 9, 80).items()
        if not text
    }
    removed_ids = {
        doc_id
        for doc_id, text in run_line_dedup(spark, texts, LineDedupConfig()).items()
        if not text
    }
    assert (
        removed_ids <= duplicate_ids
        and len(removed_ids) >= 0.98 * len(duplicate_ids) > 200
    )


def test_default_bands_have_high_recall_on_short_lines(spark):
    rng, texts, trials = random.Random(5), {}, 1000
    # Each line and its prefix have a similarity between 0.8 and 0.9.
    lengths = [
        (15, 16),
        (16, 18),
        (17, 18),
        (20, 23),
        (24, 28),
        (28, 33),
        (32, 38),
        (40, 48),
    ]
    for doc_id, (prefix_len, line_len) in enumerate(lengths * trials):
        line = "".join(rng.choices(ascii_lowercase, k=line_len))
        texts[doc_id] = f"{line[:prefix_len]}\n{line}"
    deduplicated = run_line_dedup(spark, texts, LineDedupConfig())
    assert all(
        deduplicated[doc_id] in (text, text.split()[0])
        for doc_id, text in texts.items()
    )
    hits_by_length = Counter(
        len(text) for text in deduplicated.values() if "\n" not in text
    )
    assert all(
        hits_by_length[prefix_len] >= 0.97 * trials for prefix_len, _ in lengths
    ), hits_by_length
    assert hits_by_length[17] >= 0.995 * trials


def test_handles_edge_case_rows(spark):
    long_line = " ".join(random_words(random.Random(3), 30_000))
    cases = [
        (None, "menu\nonly without id", "only without id", 2, 1),
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (3, "menu\n\n \nmenu\r\n\t menu\né😀\n", "menu\n\n \né😀\n", 4, 2),
        (4, "twice the row\né😀", "twice the row", 2, 1),
        (4, "twice the row\né😀", "twice the row", 2, 1),
        (4, "menu\nother text, same id", "other text, same id", 2, 1),
        (5, long_line, long_line, 1, 0),
        (6, f"{long_line} more", "", 1, 1),
        (7, "menu\n" * 20_000 + "end", "end", 20_001, 20_000),
    ]
    input_rows = [(position, *case[:2]) for position, case in enumerate(cases)]
    docs = with_conflicting_columns(
        make_df(spark, "place int, doc_id long, text string", input_rows), "n_lines"
    )
    deduplicated_df = line_dedup.dedup_lines(docs)
    rows = collect_records(deduplicated_df, "place")
    assert_conflicting_columns_preserved(rows)
    actual = [(row["text"], row["n_lines"], row["n_removed"]) for row in rows]
    assert actual == [case[2:] for case in cases]
    assert not re.search("Python|Arrow", explain_plan(deduplicated_df))


def test_removes_interleaved_duplicate_lines_from_long_document(spark):
    rng = random.Random(4)
    lines = [" ".join(random_words(rng, 20)) for _ in range(200)]
    texts = {
        1: "\n".join(lines[::3] + [f"{line}!" for line in lines[1::3]]),
        2: "\n".join(lines),
    }
    assert run_line_dedup(spark, texts, EXHAUSTIVE_SETTINGS) == {
        1: texts[1],
        2: "\n".join(lines[2::3]),
    }


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # The corrupted texts are synthetic test data.
    rows = [(1, b"broken \xff line\nfirst"), (2, b"broken \xfe line\nsecond")]
    docs = make_df(spark, "doc_id long, raw binary", rows).selectExpr(
        "doc_id", "string(raw) AS text"
    )
    actual = [
        row["text"] for row in collect_records(line_dedup.dedup_lines(docs), "doc_id")
    ]
    assert actual == ["broken \ufffd line\nfirst", "second"]


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, {}, LineDedupConfig()) == {}


def test_lsh_bucketing_skips_overflow_checks_and_preserves_session_conf(spark):
    original_conf = spark.conf.getAll
    lines_df = make_df(
        spark, "key long, line string", enumerate(["abc" * 4, "abc" * 40, "abd" * 4])
    )
    bucketed_df = line_dedup._with_lsh_buckets(lines_df, LineDedupConfig())
    assert spark.conf.getAll == original_conf
    with spark_settings(spark, {"adaptive.enabled": False}):
        generated_code = explain_plan(bucketed_df, "codegen")
    assert "XXH64" in generated_code and "multiplyExact" not in generated_code
    short, same_shingles, other = (
        row["buckets"] for row in collect_records(bucketed_df, "key")
    )
    assert short == same_shingles != other
