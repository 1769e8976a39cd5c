"""Byte-level BPE encoding and decoding that matches the tokenizers library.

The corpus's most frequent pre-tokens are merged once and compiled into a lexicon, which tasks
memory-map. Only pre-tokens missing from the lexicon are merged during encoding, so its size
affects speed but never the token ids.
"""

import uuid
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from freshet.llm.batches import (
    apply_arrow_kernel,
    slice_batches,
    lengths_to_offsets,
    record,
)
from freshet.llm.byte_pairs import BytePairTokenizer
from freshet.llm.corpus import sanitized_text, with_struct_fields
from freshet.llm.pre_tokens import PreTokenizer
from freshet.llm.transducer import MAX_WORD_BYTES, Lexicon, compile_lexicon
from freshet.sources import files
from freshet.sources.workspace import materialize, create_scratch_folder, scratch_scope


class Codec(NamedTuple):
    """Tokenizer state sent to tasks: the merges and the name of the distributed lexicon file."""

    pairs: BytePairTokenizer
    lexicon_name: str


def _group_ids_by_word(
    ids: np.ndarray, word_indices: np.ndarray, n_words: int
) -> pa.ListArray:
    """Group token ids into one list per word."""
    offsets = lengths_to_offsets(np.bincount(word_indices, minlength=n_words))
    grouped_ids = ids[np.argsort(word_indices, kind="stable")]
    return pa.ListArray.from_arrays(offsets, grouped_ids.astype(np.int32))


class Encoder:
    """Encodes batches of texts within one task."""

    def __init__(self, tokenizer: BytePairTokenizer, lexicon: Lexicon) -> None:
        self._pairs, self._lexicon = tokenizer, lexicon
        self._splitter = PreTokenizer(tokenizer.special)

    @classmethod
    def of(cls, codec: Codec) -> "Encoder":
        """Create an encoder from the local copy of the codec's lexicon."""
        return cls(codec.pairs, Lexicon(SparkFiles.get(codec.lexicon_name)))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        pre_tokens, offsets = self._splitter.split(texts)
        words = pre_tokens.dictionary_encode()
        is_hit, hit_ids, hit_word_indices = self._lexicon.look_up(words.dictionary)
        misses = np.flatnonzero(~is_hit)
        miss_ids, miss_positions = self._pairs.merge(words.dictionary.take(misses))
        word_indices = np.concatenate([hit_word_indices, misses[miss_positions]])
        id_lists = _group_ids_by_word(
            np.concatenate([hit_ids, miss_ids]), word_indices, len(is_hit)
        )
        pre_token_ids = id_lists.take(words.indices)
        return pa.ListArray.from_arrays(
            pre_token_ids.offsets.take(offsets), pre_token_ids.values
        )

    def encode_and_decode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text and the text decoded from them."""
        ids = self.encode(texts)
        return record(ids=ids, decoded=self._pairs.decode(ids))


def find_frequent_words(
    docs: DataFrame, tokenizer: BytePairTokenizer, limit: int
) -> pa.Array:
    """Return up to ``limit`` of the most frequent pre-tokens that are short enough to compile.

    The cutoff comes from a frequency histogram, so no task sees more words than are selected.
    Words with equal frequency are either all included or all excluded.
    """
    special_tokens = list(tokenizer.special)

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(special_tokens)
        for texts in slice_batches(batch["text"] for batch in batches):
            words, counts = pre_tokenizer.split(texts)[0].value_counts().flatten()
            yield pa.record_batch({"word": words.cast(pa.binary()), "n": counts})

    texts_df = docs.select(sanitized_text().alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_pre_tokens, "word binary, n long")
    short_words_df = partial_counts_df.filter(length("word") <= MAX_WORD_BYTES)
    with scratch_scope():
        counts_df = materialize(
            short_words_df.groupBy("word").agg(F.sum("n").alias("n"))
        )
        histogram = counts_df.groupBy("n").count().orderBy(desc("n")).take(limit + 1)
        cumulative_words = accumulate(size for _, size in histogram)
        cutoff = next(
            (row["n"] for row, n in zip(histogram, cumulative_words) if n > limit), 0
        )
        return counts_df.filter(col("n") > cutoff).toArrow()["word"].combine_chunks()


def build_lexicon(words: pa.Array, tokenizer: BytePairTokenizer) -> bytes:
    """Compile a lexicon from the given pre-tokens and the tokenizer's special tokens."""
    entries = dict(
        zip(
            words.to_pylist(),
            _group_ids_by_word(*tokenizer.merge(words), len(words)).to_pylist(),
        )
    )
    entries |= {
        token.encode(): [token_id] for token, token_id in tokenizer.special.items()
    }
    return compile_lexicon(entries)


def prepare_codec(
    docs: DataFrame, tokenizer_file: str, lexicon_words: int = 1 << 16
) -> Codec:
    """Build a codec whose lexicon holds up to ``lexicon_words`` of the most frequent pre-tokens.

    The lexicon is kept in the shared folder until the application ends. Every executor fetches it
    from there, including replacements for lost executors.
    """
    spark = docs.sparkSession
    tokenizer = BytePairTokenizer(tokenizer_file)
    file_name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = f"{create_scratch_folder(spark)}/{file_name}"
    files.write_bytes(
        spark,
        path,
        build_lexicon(find_frequent_words(docs, tokenizer, lexicon_words), tokenizer),
    )
    spark.sparkContext.addFile(files.to_uri(spark, path))
    return Codec(tokenizer, file_name)


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add an ``ids`` column with each text's token ids; empty for null or empty text.

    No special tokens are inserted, but any that appear literally in the text get their id.
    """
    ids = apply_arrow_kernel(
        lambda: Encoder.of(codec).encode, "array<int>", sanitized_text()
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, codec: Codec) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    Null lists count as empty, null or unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    ids = col("ids").cast("array<long>")
    return df.withColumn(
        "decoded", apply_arrow_kernel(lambda: codec.pairs.decode, "string", ids)
    )


def encode_and_decode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Run ``encode`` followed by ``decode`` in one Python worker instead of two."""
    result_type = "ids array<int>, decoded string"
    round_trip = apply_arrow_kernel(
        lambda: Encoder.of(codec).encode_and_decode, result_type, sanitized_text()
    )
    return with_struct_fields(docs, round_trip)
