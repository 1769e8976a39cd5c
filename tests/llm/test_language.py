"""Tests for language identification. The generated corpus uses synthetic languages."""

import random

import pytest

from freshet.llm import language, queries
from freshet.llm.corpus import read_documents
from tests.builders import make_df, collect_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)

# Languages in the same family share all but two syllables.
SYLLABLES = {
    "da": "sk ol en ba ri ve øj gt",
    "sv": "sk ol en ba ri ve äx ck",
    "es": "mu ta lo pi de ca ñe ll",
    "pt": "mu ta lo pi de ca ão nh",
    "xx": "жу ри ко да",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_text(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = ["da"] * 300 + [*SYLLABLES] * 25
    rows = [
        (doc_id, generate_text(rng, lang, 30), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [(None, None, "da"), (None, "123", "zz"), (7, "word", None)]
    return language.fit_language_model(
        make_df(spark, LABELLED_SCHEMA, rows), docs_per_language=40
    )


def test_fits_one_classifier_per_language_pair_within_each_family(model):
    assert model.between.classes == ("germanic", "other", "romance")
    assert len(model.between.machines) == 3
    by_family = {
        family: (clf.classes, len(clf.machines)) for family, clf in model.within.items()
    }
    assert by_family == {
        "germanic": (("da", "sv"), 1),
        "romance": (("es", "pt"), 1),
        "other": (("xx",), 0),
    }


def test_distinguishes_related_languages_using_full_text(spark, model):
    rng, langs = random.Random(2), [*SYLLABLES] * 20
    texts = [generate_text(rng, lang, 15) for lang in langs]
    long_text = f"{generate_text(rng, 'es', 5_000)} {generate_text(rng, 'sv', 100_000)}"
    rows = collect_records(
        language.identify_languages(make_documents(spark, [*texts, long_text]), model),
        "doc_id",
    )
    assert [row["lang_pred"] for row in rows] == [*langs, "sv"]


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS * 2), "score")
    rows = collect_records(language.identify_languages(docs, model), "doc_id")
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter


def test_tie_returns_first_language_code_with_zero_score(spark, model):
    classifier = model.within["romance"]
    classifier = classifier._replace(machines={(0, 1): 0 * classifier.machines[0, 1]})
    tied_model = model._replace(within=model.within | {"romance": classifier})
    (row,) = collect_records(
        language.identify_languages(
            make_documents(spark, ["mutalo pideca"]), tied_model
        )
    )
    assert (row["lang_pred"], row["score"]) == ("es", 0)


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    empty_model = language.fit_language_model(empty_df)
    assert collect_records(language.identify_languages(empty_df, empty_model)) == []
    (row,) = collect_records(
        language.identify_languages(make_documents(spark, ["word"]), empty_model)
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_accuracy_on_held_out_sample_documents(spark, archive):
    predictions_df = queries.language_id(spark, archive).join(
        read_documents(spark, archive), "doc_id"
    )
    rows = collect_records(
        predictions_df.filter("held_out").select("lang", "lang_pred")
    )
    assert len(rows) > 200
    assert sum(row["lang"] == row["lang_pred"] for row in rows) >= 0.99 * len(rows)
