"""Document scoring by masked language model pseudo-likelihood.

A small network predicts each word from its left and right context. The sum of these conditional
log-probabilities is high for text that resembles the corpus, and low for junk or shuffled words.

The softmax is class-factored: the network predicts a word's frequency class, and corpus counts give
the word's probability within that class. Both the counts and the network are fit on all documents.

Words are identified by 64-bit hashes and counted exactly, in a table that grows with the corpus.
Tasks hold only the most frequent words (the head); the other counts (the tail) are joined to the
documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, struct, xxhash64

from freshet.llm.batches import (
    apply_arrow_kernel,
    hash_strings,
    slice_batches,
    record,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
)
from freshet.llm.corpus import (
    unique_column_name,
    sanitized_text,
    with_struct_fields,
    join_lookup,
)
from freshet.llm.staging import run_staged
from freshet.sources.workspace import materialize, scratch_scope

_MAX_REPLICAS = 4096
_AVERAGING_GROUP_SIZE = 256


@dataclass(frozen=True)
class MaskedLMConfig:
    """Model dimensions and training hyperparameters."""

    head_words: int = 1 << 20
    """Maximum number of word counts sent to every task instead of joined. Does not affect scores."""
    own_embeddings: int = 2048
    """Number of most frequent words with a dedicated embedding; others use their class embedding."""
    ending_embeddings: int = 2048
    """Number of suffix embeddings. Each word adds one, selected by hashing its last characters."""
    ending_chars: int = 3
    classes: int = 64
    reach: int = 2
    """Number of context words on each side of the masked word."""
    embedding_size: int = 12
    hidden_size: int = 32
    batch_words: int = 1024
    learning_rate: float = 0.01
    epochs: int = 1
    averages_per_epoch: int = 3
    replica_words: int = 1_000_000
    """Target number of words each replica trains on between parameter averaging rounds."""
    seed: int = 0


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return signed 64-bit hashes of the words, sensitive to case and punctuation."""
    return hash_strings(words).view(np.int64)


def _search_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted array, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    # Searching for the keys in sorted order improves CPU cache locality on large arrays.
    order = np.argsort(keys)
    indices = np.empty(len(keys), np.intp)
    indices[order] = np.searchsorted(sorted_values[:-1], keys[order])
    return np.where(sorted_values[indices] == keys, indices, -1)


def _fallback_tokens_for_counts(
    token_counts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the last token with each count, shared by all words without a dedicated token."""
    return np.searchsorted(-token_counts, -counts, side="right") - 1


def _bucketize_by_mass(mass: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign class ids to contiguous, non-empty ranges of roughly equal mass."""
    cumulative = np.concatenate([[0], np.cumsum(mass)])
    word_class = np.empty(len(mass), np.int16)
    start = 0
    for class_id in range(n_classes):
        remaining = n_classes - class_id
        target = cumulative[start] + (cumulative[-1] - cumulative[start]) / remaining
        stop = (
            max(np.searchsorted(cumulative, target) - 1, start + 1)
            if remaining > 1
            else len(mass)
        )
        stop = min(stop, len(mass) - remaining + 1)
        word_class[start:stop], start = class_id, stop
    return word_class


class Vocabulary(NamedTuple):
    """Tokens in descending frequency order, with a token lookup for the sorted ``head`` words.

    A word with a dedicated embedding has its own token. Other words share one token per distinct
    count, so a corpus of n words adds at most sqrt(2n) tokens. The last tokens represent
    out-of-vocabulary (OOV) words.
    """

    head: np.ndarray
    head_tokens: np.ndarray
    counts: np.ndarray
    """Corpus frequency of a single word of each token, excluding OOV tokens."""
    sizes: np.ndarray
    """Number of distinct words each token represents."""
    embedding: np.ndarray
    word_class: np.ndarray
    log_share: np.ndarray
    """Log-probability of a single word of each token, given its class."""

    @classmethod
    def from_counts(
        cls, word_counts: DataFrame, settings: MaskedLMConfig
    ) -> "Vocabulary":
        """Build the vocabulary, bucketing words by frequency into classes of roughly equal mass."""
        histogram = (
            word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        )
        freqs = histogram["n"].to_numpy()
        n_words = histogram["count"].to_numpy()
        top_words = (
            word_counts.orderBy(desc("n"), "word")
            .limit(settings.own_embeddings)
            .toArrow()
        )
        n_others = np.clip(np.cumsum(n_words) - len(top_words), 0, n_words)
        counts = np.concatenate([top_words["n"].to_numpy(), freqs[n_others > 0]])
        sizes = np.concatenate(
            [np.ones(len(top_words), np.int64), n_others[n_others > 0]]
        )

        max_tail_count = freqs[np.cumsum(n_words) > settings.head_words].max(initial=0)
        frequent = word_counts.filter(col("n") > int(max_tail_count)).toArrow()
        head_hashes = np.concatenate(
            [top_words["word"].to_numpy(), frequent["word"].to_numpy()]
        )
        tokens = np.append(
            np.arange(len(top_words)),
            _fallback_tokens_for_counts(counts, frequent["n"].to_numpy()),
        )
        head, first_idx = np.unique(head_hashes, return_index=True)

        # OOV words share the rarest words' class, and fill any classes a tiny corpus leaves empty.
        n_used_classes = min(settings.classes, len(counts))
        oov_classes = np.arange(
            max(n_used_classes - 1, 0), settings.classes, dtype=np.int16
        )
        word_class = np.append(
            _bucketize_by_mass(counts * sizes, n_used_classes), oov_classes
        )
        # Their total mass equals that of the words seen once (the Good-Turing estimate). It is spread
        # over twice as many words as were seen, so that each is less likely than any seen word.
        oov_mass = max(n_words[freqs == 1].sum(), 1) / len(oov_classes)
        mass = np.append(counts * sizes, np.full(len(oov_classes), oov_mass))
        sizes = np.append(
            sizes, np.full(len(oov_classes), 2 * n_words.sum() // len(oov_classes) + 1)
        )
        in_class_prob = mass / sizes / np.bincount(word_class, mass)[word_class]

        embedding = settings.own_embeddings + word_class.astype(np.int32)
        embedding[: len(top_words)] = np.arange(len(top_words))
        head_tokens = tokens[first_idx].astype(np.int32)
        log_share = np.log(in_class_prob).astype(np.float32)
        return cls(head, head_tokens, counts, sizes, embedding, word_class, log_share)

    def tokens(self, word_hashes: np.ndarray, tail: pa.StructArray) -> np.ndarray:
        """Map word hashes to tokens. ``tail`` has ``word`` and ``n`` for seen non-head words."""
        tokens = len(self.counts) + word_hashes % (len(self.sizes) - len(self.counts))
        tail_hashes, first_idx = np.unique(
            tail.field("word").to_numpy(), return_index=True
        )
        tail_tokens = _fallback_tokens_for_counts(
            self.counts, tail.field("n").to_numpy()[first_idx]
        )
        for known_hashes, known_tokens in (
            (self.head, self.head_tokens),
            (tail_hashes, tail_tokens),
        ):
            indices = _search_sorted(known_hashes, word_hashes)
            tokens[indices >= 0] = known_tokens[indices[indices >= 0]]
        return tokens


def _layer_shapes(settings: MaskedLMConfig) -> list[tuple[int, int]]:
    """Return shapes for the embeddings (word, class, padding, suffix) and two layers with biases."""
    n_embeddings = (
        settings.own_embeddings + settings.classes + 1 + settings.ending_embeddings
    )
    return [
        (n_embeddings, settings.embedding_size),
        (settings.hidden_size, 2 * settings.reach * settings.embedding_size),
        (settings.hidden_size, 1),
        (settings.classes, settings.hidden_size),
        (settings.classes, 1),
    ]


class WindowNetwork:
    """A network with context embeddings, one ReLU hidden layer and a softmax over word classes.

    The layers are views into the flat ``parameters`` vector. Activations have one column per word.
    A window may hold several embedding ids per context position; their embeddings are summed.
    """

    def __init__(self, parameters: np.ndarray, settings: MaskedLMConfig) -> None:
        shapes = _layer_shapes(settings)
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        )
        self.parameters = parameters
        self._width = 2 * settings.reach
        (
            self._embeddings,
            self._hidden,
            self._hidden_bias,
            self._output,
            self._output_bias,
        ) = (part.reshape(shape) for part, shape in zip(parts, shapes))

    def _parts(self, windows: np.ndarray) -> np.ndarray:
        return windows.reshape(len(windows), -1, self._width).swapaxes(0, 1)

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = sum(
            self._embeddings.take(part, axis=0) for part in self._parts(windows)
        )
        inputs = inputs.reshape(len(windows), -1)
        hidden = np.maximum(self._hidden @ inputs.T + self._hidden_bias, 0)
        logits = self._output @ hidden
        logits += self._output_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits

    def log_probabilities(self, windows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the log-probability of each masked word's class, given its context window."""
        logits = self._forward(windows)[2]
        return logits[classes, np.arange(len(classes))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def gradient(self, windows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss, in the layout of ``parameters``."""
        inputs, hidden, logits = self._forward(windows)
        grad_logits = np.exp(logits, out=logits)
        grad_logits /= grad_logits.sum(axis=0) * len(classes)
        grad_logits[classes, np.arange(len(classes))] -= 1 / len(classes)
        grad_hidden = (self._output.T @ grad_logits) * (hidden > 0)
        grad_inputs = (self._hidden.T @ grad_hidden).reshape(
            self._width, -1, len(windows)
        )
        embedding_ids = [part.T.ravel() for part in self._parts(windows)]
        grad_embeddings = [
            sum(
                np.bincount(ids, component.ravel(), len(self._embeddings))
                for ids in embedding_ids
            )
            for component in grad_inputs.swapaxes(0, 1).astype(np.float64, order="C")
        ]
        grads = [
            np.stack(grad_embeddings, axis=1),
            grad_hidden @ inputs,
            grad_hidden.sum(axis=1),
            grad_logits @ hidden.T,
            grad_logits.sum(axis=1),
        ]
        return np.concatenate(
            [grad.ravel() for grad in grads], dtype=self.parameters.dtype
        )


class _Adam:
    """The Adam optimiser with the standard decay rates."""

    def __init__(self, parameters: np.ndarray, learning_rate: float) -> None:
        self._parameters = parameters
        self._learning_rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        # The offset keeps the moments of unused embeddings from decaying into slow subnormals.
        gradient = gradient + 1e-15
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient * gradient - self._square)
        step_size = (
            self._learning_rate
            * math.sqrt(1 - 0.999**self._steps)
            / (1 - 0.9**self._steps)
        )
        self._parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)


class MaskedLanguageModel(NamedTuple):
    """A trained masked language model for scoring documents."""

    settings: MaskedLMConfig
    vocabulary: Vocabulary
    parameters: np.ndarray
    word_counts: DataFrame | None
    """Materialized counts of all words. Set to None in the copy of the model sent to tasks."""

    def windows(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the embedding ids of each token's context within its text, excluding itself."""
        return self._neighbours(self.vocabulary.embedding[tokens], offsets)

    def _endings(self, words: pa.Array) -> np.ndarray:
        """Return each word's suffix embedding id, which distinguishes equally frequent words."""
        settings = self.settings
        suffixes = pc.utf8_slice_codeunits(
            words, -settings.ending_chars
        ).dictionary_encode()
        buckets = _hash_words(suffixes.dictionary) % settings.ending_embeddings
        return (
            settings.own_embeddings
            + settings.classes
            + 1
            + buckets[suffixes.indices.to_numpy()]
        )

    def _neighbours(self, embedding_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        radius = self.settings.reach
        pad_id = self.settings.own_embeddings + self.settings.classes
        positions = np.arange(len(embedding_ids)) + radius * (
            offsets_to_segment_ids(offsets) + 1
        )
        padded = np.full(len(embedding_ids) + radius * len(offsets), pad_id)
        padded[positions] = embedding_ids
        shifts = [*range(-radius, 0), *range(1, radius + 1)]
        return np.stack([padded[positions + shift] for shift in shifts], axis=1)

    def examples(
        self, rows: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build per-word tokens and windows, and per-text offsets, from ``text`` and ``tail``."""
        words = split_words(rows.field("text"))
        tokens = self.vocabulary.tokens(
            _hash_words(words.distinct), rows.field("tail").flatten()
        )
        tokens = tokens[words.indices]
        suffix_windows = self._neighbours(
            self._endings(words.distinct)[words.indices], words.offsets
        )
        return (
            tokens,
            np.hstack([self.windows(tokens, words.offsets), suffix_windows]),
            words.offsets,
        )

    def score(self, rows: pa.StructArray) -> pa.Array:
        """Return each text's word count, pseudo-log-likelihood and pseudo-perplexity."""
        network = WindowNetwork(self.parameters, self.settings)
        tokens, windows, offsets = self.examples(rows)
        classes = self.vocabulary.word_class[tokens]
        log_probs = self.vocabulary.log_share[tokens].astype(np.float64)
        for start in range(0, len(tokens), self.settings.batch_words):
            batch = slice(start, start + self.settings.batch_words)
            log_probs[batch] += network.log_probabilities(
                windows[batch], classes[batch]
            )
        n_words = np.diff(offsets)
        log_likelihood = segment_sums(log_probs, offsets)
        perplexity = pa.array(
            np.exp(-log_likelihood / np.maximum(n_words, 1)), mask=n_words == 0
        )
        return record(
            n_words=n_words, log_likelihood=log_likelihood, perplexity=perplexity
        )


def count_vocabulary(docs: DataFrame) -> DataFrame:
    """Return each hashed ``word`` in the ``text`` column with its total occurrence count ``n``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slice_batches(batch["text"] for batch in batches):
            words = split_words(texts)
            counts = np.bincount(words.indices, minlength=len(words.distinct))
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {"word": _hash_words(words.distinct)[seen], "n": counts[seen]}
            )

    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "word long, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


def _with_tail_word_counts(
    docs: DataFrame, model: MaskedLanguageModel, tail_col: str
) -> DataFrame:
    """Materialize the documents with ``tail_col``, an array of non-head ``word`` and ``n`` pairs.

    Counts are looked up by word, so collisions in the document hash (``lot``) are harmless.
    """
    head = model.vocabulary.head

    def extract_tail_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(batch.to_struct_array() for batch in batches):
            words = split_words(rows.field("text"))
            word_hashes = _hash_words(words.distinct)
            in_tail = (_search_sorted(head, word_hashes) < 0)[words.indices]
            doc_hashes = rows.field("lot").to_numpy()[
                offsets_to_segment_ids(words.offsets)[in_tail]
            ]
            yield pa.record_batch(
                {"lot": doc_hashes, "word": word_hashes[words.indices[in_tail]]}
            )

    def join_tail_counts() -> DataFrame:
        texts = docs.select(
            sanitized_text().alias("text"), _document_hash().alias("lot")
        )
        tail_counts = texts.mapInArrow(extract_tail_words, "lot long, word long").join(
            model.word_counts.hint("merge"), "word"
        )
        doc_tails = tail_counts.groupBy("lot").agg(
            collect_set(struct("word", "n")).alias("tail")
        )
        hash_col = unique_column_name(docs, "lot")
        lookup = materialize(doc_tails).hint("shuffle_hash")
        joined = join_lookup(
            docs.withColumn(hash_col, _document_hash()),
            {"lot": col(hash_col)},
            lookup,
            tail_col,
        )
        return joined.withColumn(tail_col, col(tail_col)["tail"]).drop(hash_col)

    return run_staged(docs.sparkSession, join_tail_counts)


def _train_replicas(shards: DataFrame, model: MaskedLanguageModel) -> np.ndarray:
    """Train one replica per partition and average their parameters, weighted by word count."""
    model = model._replace(word_counts=None)
    settings = model.settings
    parameters = model.parameters

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(parameters.copy(), settings)
        optimiser = _Adam(network.parameters, settings.learning_rate)
        rng = np.random.default_rng(settings.seed)
        n_words = 0
        for rows in slice_batches(batch.to_struct_array() for batch in batches):
            tokens, windows, _ = model.examples(rows)
            classes = model.vocabulary.word_class[tokens]
            order = rng.permutation(len(tokens))
            for start in range(0, len(tokens), settings.batch_words):
                batch = order[start : start + settings.batch_words]
                optimiser.step(
                    network.gradient(windows.take(batch, axis=0), classes[batch])
                )
            n_words += len(tokens)
        if n_words:
            offsets = [
                *range(0, len(parameters), _AVERAGING_GROUP_SIZE),
                len(parameters),
            ]
            values = pa.ListArray.from_arrays(offsets, network.parameters)
            weights = np.full(len(values), n_words)
            yield pa.record_batch(
                {"start": offsets[:-1], "weight": weights, "values": values}
            )

    def average_block(group: pa.Table) -> pa.Table:
        values = pc.list_flatten(group["values"]).to_numpy().reshape(len(group), -1)
        mean = np.average(values, axis=0, weights=group["weight"].to_numpy())
        return pa.table(
            {"start": group["start"][:1], "values": [mean.astype(np.float32)]}
        )

    replica_blocks = shards.mapInArrow(
        train_partition, "start long, weight long, values array<float>"
    )
    means = replica_blocks.groupBy("start").applyInArrow(
        average_block, "start long, values array<float>"
    )
    blocks = means.toArrow().sort_by("start")
    return pc.list_flatten(blocks["values"]).to_numpy() if len(blocks) else parameters


def _init_model(docs: DataFrame, settings: MaskedLMConfig) -> MaskedLanguageModel:
    """Count all words and return a model with randomly initialised parameters."""
    counts = run_staged(docs.sparkSession, lambda: count_vocabulary(docs))
    n_parameters = sum(math.prod(shape) for shape in _layer_shapes(settings))
    parameters = (
        np.random.default_rng(settings.seed)
        .normal(0, 0.1, n_parameters)
        .astype(np.float32)
    )
    return MaskedLanguageModel(
        settings, Vocabulary.from_counts(counts, settings), parameters, counts
    )


def _train_model(
    docs: DataFrame, model: MaskedLanguageModel, tail_col: str
) -> MaskedLanguageModel:
    """Train on every word of every document.

    Each epoch splits the documents by hash into ``averages_per_epoch`` rounds. In each round,
    replicas train in parallel on separate partitions, and their average initialises the next round.
    Partitioning and row order depend only on the data, so task retries are deterministic.
    """
    texts = docs.select(
        sanitized_text().alias("text"),
        col(tail_col).alias("tail"),
        _document_hash().alias("lot"),
    )
    settings = model.settings
    counts = model.vocabulary.counts
    n_words = int(counts @ model.vocabulary.sizes[: len(counts)])
    n_rounds = settings.averages_per_epoch
    n_replicas = min(n_words // (n_rounds * settings.replica_words) + 1, _MAX_REPLICAS)
    for step in range(settings.epochs * n_rounds):
        round_texts = texts.filter(pmod("lot", lit(n_rounds)) == step % n_rounds)
        shards = round_texts.repartition(n_replicas, "lot").sortWithinPartitions("lot")
        model = model._replace(parameters=_train_replicas(shards, model))
    return model


def _score_documents(
    docs: DataFrame, model: MaskedLanguageModel, tail_col: str
) -> DataFrame:
    model = model._replace(word_counts=None)
    rows = struct(sanitized_text().alias("text"), col(tail_col).alias("tail"))
    result_type = "n_words long, log_likelihood double, perplexity double"
    return with_struct_fields(
        docs, apply_arrow_kernel(lambda: model.score, result_type, rows)
    ).drop(tail_col)


def fit_masked_model(
    docs: DataFrame, settings: MaskedLMConfig = MaskedLMConfig()
) -> MaskedLanguageModel:
    """Fit a model on every word of every document. Word counts are stored in a scratch table."""
    model = _init_model(docs, settings)
    with scratch_scope():
        return _train_model(
            _with_tail_word_counts(docs.select("doc_id", "text"), model, "tail"),
            model,
            "tail",
        )


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Add ``n_words``, the summed ``log_likelihood`` of the words, and their ``perplexity``.

    Out-of-vocabulary words get a small, non-zero probability. A text without words has a
    log-likelihood of 0 and a null perplexity.
    """
    tail_col = unique_column_name(docs, "tail")
    return _score_documents(
        _with_tail_word_counts(docs, model, tail_col), model, tail_col
    )


def fit_and_score(
    docs: DataFrame, settings: MaskedLMConfig = MaskedLMConfig()
) -> DataFrame:
    """Fit a model on the documents and score them, joining the word counts only once."""
    model = _init_model(docs, settings)
    tail_col = unique_column_name(docs, "tail")
    docs_with_counts = _with_tail_word_counts(docs, model, tail_col)
    return _score_documents(
        docs_with_counts, _train_model(docs_with_counts, model, tail_col), tail_col
    )
