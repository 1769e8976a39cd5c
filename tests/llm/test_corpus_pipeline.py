"""Stage-by-stage tests of the corpus pipeline, using synthetic documents."""

import random

import corpus_pipeline
from freshet.sources.workspace import materialize
from tests.builders import make_df, collect_records
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    random_words,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    original_text, unique_text, boilerplate, null_id_text = (
        " ".join(random_words(rng, 60)) for _ in range(4)
    )
    rewrapped_text = "\n".join(
        " ".join(original_text.split()[start:][:20]) for start in (0, 20, 40)
    )
    rows = [
        (1, original_text, "en", "web", None),
        (2, boilerplate, "en", "web", None),
        (3, f"{unique_text}\n{boilerplate} today", None, "web", 0),
        (4, boilerplate, "en", "web", None),
        (5, rewrapped_text, "en", "web", None),
        (6, "123 456", "en", "web", 7),
        (7, None, None, None, None),
        (8, "", "en", "web", 0),
        *[(None, null_id_text, None, "web", None)] * 2,
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        "score",
        "n_lines",
        "rate",
        "copy",
        "ids",
    )
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        stage_outputs[name] = sorted(
            collect_records(docs), key=lambda row: row["doc_id"] or 0
        )

    def get_doc_ids(stage_name: str) -> list[int | None]:
        return [row["doc_id"] for row in stage_outputs[stage_name]]

    assert get_doc_ids("language_id") == [None, None, 1, 2, 3, 4, 5]
    assert get_doc_ids("line_dedup") == [None, None, 1, 2, 3, 5]
    assert get_doc_ids("jaccard_join") == [None, 1, 2, 3]
    deduplicated_doc = stage_outputs["jaccard_join"][3]
    assert (deduplicated_doc["text"], deduplicated_doc["n_chars"]) == (
        unique_text,
        len(unique_text),
    )
    assert all(
        1 <= get_doc_ids("source_mix").count(doc_id) <= 2
        for doc_id in get_doc_ids("jaccard_join")
    )
    assert_conflicting_columns_preserved(stage_outputs["source_mix"])
    assert {(row["score"], row["copy"]) for row in stage_outputs["source_mix"]} == {
        ("score", "copy")
    }
    assert get_doc_ids("bpe_encoding") == get_doc_ids("source_mix")
    assert all(
        row["n_tokens"] == len(row["ids"]) > 60 for row in stage_outputs["bpe_encoding"]
    )


def test_language_filter_keeps_documents_with_letters_when_unlabelled(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "word", None, None, None), (2, "42", None, None, None)],
    )
    (row,) = collect_records(corpus_pipeline.keep_known_languages(spark, docs, ""))
    assert row["doc_id"] == 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == []
