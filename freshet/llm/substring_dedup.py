"""Substring deduplication: remove long repeated passages from a corpus using seed-and-extend.

Winnowing guarantees that identical windows share an anchor, so only positions with the same anchor
are compared. Matches are extended left and right from the anchor, and those that reach the length
threshold are merged into maximal repeats.

An anchor shared by thousands of documents is never expanded into all pairs. Seeds with the same
context match in full and are deduplicated. Every other context is extended against the anchor's
most frequent context (the leader). Windows outside those matches can only recur among non-leader
contexts and are found with a group-by. The result is exact apart from 64-bit hash collisions.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    inline,
    inline_outer,
    isnotnull,
    lit,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from freshet.functions.values import prevent_filter_pushdown
from freshet.llm.batches import (
    apply_arrow_kernel,
    strings_to_buffers,
    lengths_to_offsets,
    record,
    buffers_to_strings,
)
from freshet.llm.corpus import (
    document_key,
    select_keyed_texts,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
    join_lookup,
    extract_words,
)
from freshet.llm.staging import run_staged
from freshet.llm.winnowing import SEEDS_TYPE, find_seeds
from freshet.operators.tables import alias_columns, union_by_name
from freshet.sources.workspace import materialize


def _find_repeated_seeds(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return the seeds whose anchor occurs more than once in the corpus."""
    seed_kernel = partial(find_seeds, window_words=min_words, anchor_words=anchor_words)
    docs_with_seeds = select_keyed_texts(docs).withColumn(
        "seeds", apply_arrow_kernel(lambda: seed_kernel, SEEDS_TYPE, col("text"))
    )
    seeds = materialize(docs_with_seeds.select(*document_key(), inline_outer("seeds")))
    anchor_counts = seeds.groupBy("anchor").agg(F.sum("copies").alias("copies"))
    return seeds.join(
        materialize(anchor_counts.filter(col("copies") > 1)), "anchor", "left_semi"
    )


def _deduplicate_contexts(seeds: DataFrame) -> DataFrame:
    """Return one row per context with its total ``copies`` and one ``example`` location."""
    return seeds.groupBy("anchor", "context", "lead", "length").agg(
        F.sum("copies").alias("copies"),
        F.min(struct(*document_key(), "start")).alias("example"),
    )


def _find_candidate_contexts(contexts: DataFrame, docs: DataFrame) -> DataFrame:
    """Return contexts that share an anchor with another, with their ``passage`` and ``leader``."""
    anchor_stats = contexts.groupBy("anchor").agg(
        F.max(struct("copies", "context"))["context"].alias("leader"),
        count("*").alias("n_rivals"),
    )
    candidates = contexts.join(
        materialize(anchor_stats.filter(col("n_rivals") > 1)), "anchor"
    )
    fields = ("anchor", "context", "lead", "length", "leader", "n_rivals")
    candidates_by_doc = candidates.groupBy("example.doc_id", "example.checksum").agg(
        collect_list(struct(*fields, "example.start")).alias("requests")
    )
    matched_docs = join_lookup(docs, document_key(), candidates_by_doc, "found").filter(
        isnotnull("found")
    )
    tokenized = matched_docs.select(
        "found.requests",
        prevent_filter_pushdown(extract_words(sanitized_text())).alias("words"),
    )
    passage = concat_ws(" ", F.slice("words", col("start") + 1, "length"))
    return tokenized.select("words", inline("requests")).select(
        *fields, passage.alias("passage")
    )


def _common_prefix_length(left_words: Column, right_words: Column) -> Column:
    """Return the length of the longest common prefix of two word arrays."""
    is_equal = zip_with(
        left_words, right_words, lambda left, right: left.eqNullSafe(right)
    )
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _extend_matches(candidates: DataFrame) -> DataFrame:
    """Add each context's match length with its leader, ``left`` and ``right`` of the anchor start."""
    is_leader = col("context") == col("leader")
    leaders = (
        candidates.filter(is_leader).select("anchor", "lead", "passage").distinct()
    )
    pairs = candidates.filter(~is_leader).join(
        leaders.toDF("anchor", "leader_lead", "leader_passage"), "anchor"
    )
    for prefix in ("", "leader_"):
        words = split(f"{prefix}passage", " ")
        anchor_offset = col(f"{prefix}lead")
        pairs = pairs.withColumn(
            f"{prefix}words", prevent_filter_pushdown(words)
        ).withColumns(
            {
                f"{prefix}before": reverse(F.slice(f"{prefix}words", 1, anchor_offset)),
                f"{prefix}after": F.slice(
                    f"{prefix}words", anchor_offset + 1, size(f"{prefix}words")
                ),
            }
        )
    match_lengths = {
        "left": _common_prefix_length(col("before"), col("leader_before")),
        "right": _common_prefix_length(col("after"), col("leader_after")),
    }
    return with_struct_fields(pairs, struct(*alias_columns(match_lengths)))


def _with_unmatched_windows(extended: DataFrame, min_words: int) -> DataFrame:
    """Add ``open``: hashed windows not within the leader match, which may match a third context."""
    match_start = col("lead") - col("left")
    match_stop = col("lead") + col("right")
    starts = sequence(lit(0), col("length") - min_words)
    unmatched_starts = F.filter(
        starts, lambda start: (start < match_start) | (start + min_words > match_stop)
    )

    def hash_window(start: Column) -> Column:
        words = F.slice("words", start + 1, min_words)
        return struct(
            start.alias("first"), xxhash64(concat_ws(" ", words)).alias("window")
        )

    windows = when(col("n_rivals") > 2, transform(unmatched_starts, hash_window))
    return extended.select(
        "context",
        "lead",
        "leader",
        "leader_lead",
        "left",
        "right",
        windows.alias("open"),
    )


def _find_repeated_spans(
    contexts: DataFrame, docs: DataFrame, min_words: int
) -> DataFrame:
    """Return each context's word span ``[first, end)`` covered by matches of ``min_words`` or more."""
    candidates = materialize(_find_candidate_contexts(contexts, docs))
    extended = materialize(
        _with_unmatched_windows(_extend_matches(candidates), min_words)
    )
    matches = extended.filter(col("left") + col("right") >= min_words)
    windows = extended.select("context", inline("open"))
    duplicate_windows = windows.groupBy("window").count().filter(col("count") > 1)
    span_dfs = [
        contexts.filter(col("copies") > 1).selectExpr("context", "0", "length"),
        matches.selectExpr("context", "lead - left", "lead + right"),
        matches.selectExpr("leader", "leader_lead - left", "leader_lead + right"),
        windows.join(materialize(duplicate_windows), "window", "left_semi").select(
            "context", "first", col("first") + min_words
        ),
    ]
    # Every match in a context contains its anchor, so their union is one contiguous span.
    return (
        union_by_name(df.toDF("context", "first", "end") for df in span_dfs)
        .groupBy("context")
        .agg(F.min("first").alias("first"), F.max("end").alias("end"))
    )


def _collect_matches_by_document(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Collect ``matches`` (word ranges that may overlap) for each document that has any."""
    seeds = run_staged(
        docs.sparkSession, lambda: _find_repeated_seeds(docs, min_words, anchor_words)
    )
    contexts = materialize(_deduplicate_contexts(seeds))
    spans = materialize(_find_repeated_spans(contexts, docs, min_words))
    match = struct(
        (col("start") + col("first")).alias("start"),
        (col("stop") - col("length") + col("end")).alias("stop"),
    )
    spans_by_doc = seeds.join(spans, "context").groupBy(*document_key())
    return spans_by_doc.agg(collect_set(match).alias("matches"))


def _remove_repeated_spans(rows: pa.StructArray) -> pa.Array:
    """Merge each text's matches into maximal repeats and remove them with trailing whitespace."""
    data, offsets = strings_to_buffers(rows.field("text"))
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_whitespace = np.concatenate([[True], is_whitespace])
    follows_whitespace[offsets] = True
    word_starts = np.flatnonzero(
        np.append(follows_whitespace[:-1] & ~is_whitespace, True)
    )
    word_offsets = np.searchsorted(word_starts, offsets)

    matches = rows.field("matches")
    row_indices = pc.list_parent_indices(matches).to_numpy()
    # Pad each text by one word so that repeats in adjacent texts are never merged.
    padded_offsets = word_offsets + np.arange(len(word_offsets))
    starts, stops = (
        np.sort(bounds.to_numpy() + padded_offsets[row_indices])
        for bounds in matches.flatten().flatten()
    )
    is_new_span = starts > np.concatenate([[-1], stops])[:-1]
    row_indices = row_indices[is_new_span]
    starts = starts[is_new_span] - padded_offsets[row_indices]
    stops = stops[np.roll(is_new_span, -1)] - padded_offsets[row_indices]

    byte_starts = word_starts[word_offsets[row_indices] + starts]
    byte_stops = np.minimum(
        word_starts[word_offsets[row_indices] + stops], offsets[row_indices + 1]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_stops]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    cleaned_texts = buffers_to_strings(
        data[keep_mask],
        offsets - lengths_to_offsets(byte_stops - byte_starts)[span_offsets],
    )
    return record(
        text=cleaned_texts.cast(pa.string()),
        n_words=np.diff(word_offsets),
        n_removed=np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
        repeats=pa.ListArray.from_arrays(
            span_offsets, record(start=starts, stop=stops)
        ),
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 8
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` or more words that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document or in
    duplicate rows. Repeats are detected in the input only, not in the text left after removal.
    Adds ``n_words`` (before removal), ``n_removed``, and the maximal ``repeats`` as zero-based word
    ranges ``[start, stop)``. Null text becomes empty. ``anchor_words`` only affects performance.
    """
    if min(min_words, anchor_words) < 1 or min_words > 10_000:
        raise ValueError("lengths must lie between 1 and 10,000 words")
    texts, anchor_words = docs.select("doc_id", "text"), min(anchor_words, min_words)
    matches = run_staged(
        docs.sparkSession,
        lambda: _collect_matches_by_document(texts, min_words, anchor_words),
    )
    lookup_col = unique_column_name(docs, "found")
    kernel_input = struct(
        sanitized_text().alias("text"), col(lookup_col)["matches"].alias("matches")
    )
    result_schema = "text string, n_words long, n_removed long, repeats array<struct<start: long, stop: long>>"
    joined = join_lookup(docs, document_key(), matches, lookup_col)
    return with_struct_fields(
        joined,
        apply_arrow_kernel(lambda: _remove_repeated_spans, result_schema, kernel_input),
    ).drop(lookup_col)
