"""Hierarchical language identification: predict the family, then the language within it.

Each stage is an ensemble of one-vs-one linear support vector machines (SVMs) over hashed character
n-grams. A classifier that only separates two closely related languages can devote all its weights
to the few features that distinguish them.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    create_map,
    lit,
    posexplode,
    shiftright,
    size,
)

from freshet.llm.batches import (
    apply_arrow_kernel,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    record,
    segment_sums,
    split_words,
)
from freshet.llm.corpus import (
    seeded_uniform,
    sanitized_text,
    with_struct_fields,
    extract_words,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# ISO 639-1 codes by language family. Unlisted labels are grouped under OTHER_FAMILY.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "ms", "tl"),
}
OTHER_FAMILY = "other"

_FEATURE_BITS = 14
_MAX_NGRAM_LENGTH = 4
# Word counts of the passages trained on alongside each full text, to help with short documents.
_PASSAGE_WORDS = (1, 3, 10)


def _extract_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each word's letter runs, padding each run with spaces.

    Returns a flat feature array and per-word offsets. A word with no letters has no features.
    """
    lowered = pc.utf8_lower(words)
    joined = " ".join(lowered.to_numpy(zero_copy_only=False))
    characters = to_code_points(f" {joined}{' ' * _MAX_NGRAM_LENGTH}")
    is_letter = np.strings.isalpha(characters.view("U1"))
    characters = np.where(is_letter, characters, ord(" "))
    starts = lengths_to_offsets(pc.utf8_length(lowered).to_numpy() + 1)

    n_chars = starts[-1]
    features = np.empty((n_chars, _MAX_NGRAM_LENGTH), np.uint16)
    is_ngram = np.empty((n_chars, _MAX_NGRAM_LENGTH), bool)
    hashes = np.zeros(n_chars, np.uint32)
    has_letter = np.zeros(n_chars, bool)
    is_contiguous = np.ones(n_chars, bool)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes ^ (hashes >> 15) ^ characters[offset:][:n_chars]) * np.uint32(
            0x9E3779B1
        )
        has_letter |= is_letter[offset:][:n_chars]
        features[:, offset] = hashes >> (32 - _FEATURE_BITS)
        is_ngram[:, offset] = has_letter & is_contiguous
        if offset:
            is_contiguous &= is_letter[offset:][:n_chars]
    ngram_indices = np.flatnonzero(is_ngram)
    return features.ravel()[ngram_indices], np.searchsorted(
        ngram_indices, starts * _MAX_NGRAM_LENGTH
    )


def _vectorize_texts(texts: pa.Array) -> pa.Array:
    """Return each text's n-gram counts as a packed, L2-normalized sparse vector."""
    words = split_words(texts)
    features, offsets = _extract_word_features(words.distinct)
    lengths = np.diff(offsets)
    indices, values = [], []
    for word_ids in np.split(words.indices, words.offsets[1:-1]):
        counts = np.bincount(
            features[concat_ranges(offsets[word_ids], lengths[word_ids])]
        )
        indices.append(np.flatnonzero(counts).astype(np.int16))
        values.append((counts[indices[-1]] / np.linalg.norm(counts)).astype(np.float32))
    return record(indices=list(map(bytes, indices)), values=list(map(bytes, values)))


class _TrainingExample(NamedTuple):
    indices: np.ndarray
    values: np.ndarray


def _fit_svm(
    positive: Sequence[_TrainingExample],
    negative: Sequence[_TrainingExample],
    cost: float = 2.0,
    epochs: int = 6,
) -> np.ndarray:
    """Fit a linear SVM (hinge loss, no bias) by dual coordinate descent and return its weights."""
    examples = [
        *positive,
        *(_TrainingExample(indices, -values) for indices, values in negative),
    ]
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            dual = min(max(duals[i] + 1 - float(weights[indices] @ values), 0.0), cost)
            if dual != duals[i]:
                weights[indices] += (dual - duals[i]) * values
                duals[i] = dual
    return weights


class Tournament(NamedTuple):
    """One-vs-one classifier with an SVM per class pair. A positive margin favours the first class."""

    classes: tuple[str, ...]
    machines: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(cls, examples: Mapping[str, Sequence[_TrainingExample]]) -> "Tournament":
        """Train one SVM per pair of classes, using only the examples of those two classes."""
        classes = tuple(sorted(examples))
        svm_weights = {
            (first, second): _fit_svm(
                examples[classes[first]], examples[classes[second]]
            )
            for first, second in combinations(range(len(classes)), 2)
        }
        return cls(classes, svm_weights)

    def decide(self, texts: "_FeaturedTexts") -> tuple[np.ndarray, np.ndarray]:
        """Return each text's class with the highest minimum pairwise margin, and that margin."""
        min_margins = np.full((len(self.classes), len(texts.n_grams)), np.inf)
        for (first, second), weights in self.machines.items():
            margin = texts.margins(weights)
            min_margins[first] = np.minimum(min_margins[first], margin)
            min_margins[second] = np.minimum(min_margins[second], -margin)
        return np.array(self.classes, object)[
            min_margins.argmax(axis=0)
        ], min_margins.max(axis=0)


class _FeaturedTexts:
    """Featurized texts that let a linear model score each distinct word only once."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = split_words(texts)
        features, self._offsets = _extract_word_features(self._words.distinct)
        self._features = features.astype(np.intp)
        self.n_grams = self._per_text(np.diff(self._offsets))

    def _per_text(self, word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values[self._words.indices], self._words.offsets)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's summed weights over sqrt(n-gram count), so margins grow with length."""
        word_scores = segment_sums(
            weights.astype(np.float64)[self._features], self._offsets
        )
        return self._per_text(word_scores) / np.sqrt(np.maximum(self.n_grams, 1))


class LanguageModel(NamedTuple):
    """A family classifier (``between``) and one language classifier per family (``within``)."""

    between: Tournament
    within: dict[str, Tournament]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict the language, confidence score and family of each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        families = languages.copy()
        margins = np.zeros(len(texts))
        if self.within:
            featurized = _FeaturedTexts(texts)
            families, family_margins = self.between.decide(featurized)
            families[featurized.n_grams == 0] = UNDETERMINED
            for family in self.within.keys() & set(families):
                in_family = families == family
                predictions, language_margins = self.within[family].decide(featurized)
                languages[in_family] = predictions[in_family]
                margins[in_family] = np.minimum(family_margins, language_margins)[
                    in_family
                ]
        margins = np.maximum(margins, 0)
        return record(
            lang_pred=languages, score=margins / (1 + margins), family=families
        )


def _sample_training_docs(labelled: DataFrame, docs_per_language: int) -> DataFrame:
    """Draw a stratified sample of about ``docs_per_language`` documents per language.

    The total is capped at ``docs_per_language`` times the number of languages.
    """
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    if not counts:
        return labelled.withColumn("turn", lit(0.0))
    count_by_lang = create_map(*(lit(value) for row in counts for value in row))
    sample_rank = seeded_uniform("doc_id", "text") * count_by_lang[col("lang")]
    sampled = labelled.withColumn("turn", sample_rank).filter(
        col("turn") < docs_per_language
    )
    return sampled.orderBy("turn", "lang").limit(docs_per_language * len(counts))


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 500,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a language classifier on the ``text`` of documents with a non-null ``lang``.

    The SVMs are fitted on a hash-based sample of the whole table, capped at ``docs_per_language``
    documents times the number of languages. Only the sample's feature vectors, which are bounded in
    size, are collected to the driver. Texts with no letters are ignored. With no usable training
    data, the model always predicts ``und``.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "doc_id", sanitized_text().alias("text"), col("lang").cast("string")
    )
    sample = _sample_training_docs(labelled, docs_per_language).withColumn(
        "words", extract_words("text")
    )
    passages = [
        array_join(F.slice("words", shiftright(size("words"), shift) + 1, length), " ")
        for shift, length in enumerate(_PASSAGE_WORDS, 1)
    ]
    texts = sample.select("lang", "turn", posexplode(array("text", *passages)))
    vector_schema = "indices binary, values binary"
    vectors = with_struct_fields(
        texts, apply_arrow_kernel(lambda: _vectorize_texts, vector_schema, col("col"))
    )
    training_df = vectors.filter(F.length("indices") > 0).select(
        "turn", "pos", "lang", "indices", "values"
    )

    family_by_lang = {
        code: family for family, codes in families.items() for code in codes
    }
    examples: dict[str, dict[str, list[_TrainingExample]]] = {}
    for _, _, language, indices, values in sorted(training_df.collect()):
        example = _TrainingExample(
            np.frombuffer(indices, np.int16), np.frombuffer(values, np.float32)
        )
        examples_by_lang = examples.setdefault(
            family_by_lang.get(language, OTHER_FAMILY), {}
        )
        examples_by_lang.setdefault(language, []).append(example)
    examples_by_family = {
        family: [
            example
            for language in sorted(examples_by_lang)
            for example in examples_by_lang[language]
        ]
        for family, examples_by_lang in examples.items()
    }
    lang_classifiers = {
        family: Tournament.fit(examples_by_lang)
        for family, examples_by_lang in examples.items()
    }
    return LanguageModel(Tournament.fit(examples_by_family), lang_classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``family`` and a ``score`` from 0 to 1, based only on the text.

    The score increases with the smaller of the family and language margins. A text that is null or
    has no letters gets ``und`` with score 0. Ties resolve to the alphabetically first code, also
    with score 0.
    """
    result_schema = "lang_pred string, score double, family string"
    return with_struct_fields(
        docs, apply_arrow_kernel(lambda: model.predict, result_schema, sanitized_text())
    )
