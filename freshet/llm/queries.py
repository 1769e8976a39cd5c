"""Jobs that run each text operator on a full corpus folder with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, crc32, sha2, size

from freshet.functions.values import null_to_false
from freshet.llm import (
    bpe,
    jaccard_join,
    language,
    line_dedup,
    masked_lm,
    mixing,
    neighbours,
    quality_rules,
    substring_dedup,
    token_counts,
)
from freshet.llm.corpus import read_documents, read_embeddings, extract_words
from freshet.sources.workspace import materialize

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` of training for evaluation."""
    is_held_out = null_to_false(crc32(col("doc_id").cast("string")) % 4 == 2)
    docs = read_documents(spark, folder).withColumn("held_out", is_held_out)
    model = language.fit_language_model(docs.filter(~col("held_out")))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family")


def masked_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the masked language model on all documents and score each one."""
    scored = masked_lm.fit_and_score(
        read_documents(spark, folder).select("doc_id", "text")
    )
    return scored.select("doc_id", "n_words", "log_likelihood", "perplexity")


def unigram_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    pieces = token_counts.read_pieces(
        _resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    counts = token_counts.count_tokens(read_documents(spark, folder), pieces)
    return counts.select("doc_id", "n_pre_tokens", "n_tokens", "log_probability")


def _materialize_ledger(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_documents(spark, folder).select("doc_id", "text")
    return materialize(quality_rules.build_ledger(docs).drop("text"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the quality ledger and evaluate it against the base and current policies."""
    return quality_rules.apply_policy(_materialize_ledger(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "policy", "failure_bits", "failed_rules"),
    )


def quality_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per policy and rule, the documents that fail the rule and those that fail only it."""
    return quality_rules.compute_rule_ablation(_materialize_ledger(spark, folder))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = line_dedup.dedup_lines(read_documents(spark, folder))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's token ``ids``, token count, and checksums of the ids and decoded text."""
    codec = bpe.prepare_codec(
        docs, _resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    return bpe.encode_and_decode(docs, codec).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return checksums of both results."""
    return token_digests(read_documents(spark, folder), tokenizer_dir).drop("ids")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 35+ words; return word counts and a checksum of what remains."""
    deduplicated = substring_dedup.remove_repeats(
        read_documents(spark, folder), min_words=35
    )
    checksum = sha2(concat_ws(" ", extract_words(col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", checksum.alias("kept_sha256")
    )


def training_mix(docs: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Sample 150% of the corpus with round-robin source weights 5, 2, 1, capped at 2x a source."""
    plan = mixing.plan_mix(
        docs, mixing.round_robin_weights([5, 2, 1]), total_rate=1.5, max_rate=2
    )
    return mixing.mix_sources(docs, plan, keep_unused=keep_unused)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to the training mix, including repeated copies."""
    docs = read_documents(spark, folder).withColumn("size", mixing.word_count())
    copies_by_doc = training_mix(docs, keep_unused=True).groupBy(
        "doc_id", "size", "source_size", "target"
    )
    return copies_by_doc.agg(
        (count("copy") * col("size")).alias("taken"), count("copy").alias("n_copies")
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, factor: float = 2.0
) -> DataFrame:
    """Find the 10 nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_embeddings(spark, folder)
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), queries, 10, factor
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    config = jaccard_join.JaccardConfig(shingle_words=4, min_percent=85)
    components = jaccard_join.with_components(read_documents(spark, folder), config)
    return components.select("doc_id", "n_shingles", "component_id")
