"""Five-stage pipeline from raw documents to training token ids, materialized between stages.

Every stage takes the Spark session, the previous stage's output, and the corpus folder.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from freshet.llm import jaccard_join, language, line_dedup, queries
from freshet.llm.corpus import read_documents
from freshet.sources.workspace import materialize

# Below this score, the margin between the top two languages is too small to trust.
MIN_LANGUAGE_SCORE = 0.05


def _pack_original_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select the input columns plus the full row as struct ``original``, to avoid name clashes."""
    return docs.select(*input_cols, struct("*").alias("original"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous.

    The language model is fitted on the labelled documents. If there are none, language filtering
    is skipped and every document that contains a letter is kept.
    """
    model = language.fit_language_model(docs)
    if not model.within:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified_df = language.identify_languages(_pack_original_row(docs, "text"), model)
    return identified_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("original.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, drop documents with no lines left, and recompute ``n_chars``."""
    packed_df = _pack_original_row(docs, "doc_id", "text")
    original = col("original")
    single_text_df = packed_df.withColumn(
        "original", original.withField("text", lit(""))
    )
    deduplicated_df = line_dedup.dedup_lines(single_text_df)
    updated_row = original.withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    non_empty_df = deduplicated_df.filter(col("n_removed") < col("n_lines"))
    return non_empty_df.select(updated_row.alias("renewed")).select("renewed.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    config = jaccard_join.JaccardConfig(shingle_words=5, min_percent=80)
    return jaccard_join.drop_near_duplicates(docs, config)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight. Copies keep their ``doc_id``."""
    mixed_df = queries.training_mix(
        _pack_original_row(docs, "doc_id", "text", "source")
    )
    return mixed_df.select("original.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each row, with checksums of the ids and of the decoded text."""
    return queries.token_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each reads its input from Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
