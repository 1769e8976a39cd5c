"""Exact similarity self-join of documents, using Jaccard similarity over word shingles.

Documents with identical shingle sets collapse into one set, identified by a 64-bit ``key``. Sets
with too many unique shingles to meet the threshold are pruned. The rest are partitioned into shards
of bounded size, whose inverted indexes are searched with DivideSkip. Two similar sets must share
one of their rarest shingles (prefix filtering), so a set only probes the shards that hold part of
its prefix.

When only connected components are needed, clusters of near-duplicates are not expanded into pairs.
Each set first probes the lowest-numbered shard of each prefix shingle, which merges such clusters.
Then only sets outside a shingle's largest component probe its remaining shards. No edge between two
components is missed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from freshet.functions.values import null_to_false, null_to_zero
from freshet.llm.batches import (
    SpanHasher,
    apply_arrow_kernel,
    lengths_to_offsets,
    concat_ranges,
    record,
    segment_sums,
    split_words,
)
from freshet.llm.corpus import (
    document_key,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
    join_lookup,
)
from freshet.llm.divide_skip import InvertedIndex, required_overlap
from freshet.llm.staging import prepare_for_skew_join, run_staged, materialize_compact
from freshet.llm.union_find import connected_components, with_root
from freshet.operators.tables import alias_columns, get_task_count
from freshet.sources.workspace import materialize

# Fixed weight added to each set's shingle count. This also bounds the number of sets per shard.
_PER_SET_OVERHEAD = 64


@dataclass(frozen=True)
class JaccardConfig:
    """Join settings. Documents match if their Jaccard similarity is at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80
    shard_shingles: int = 250_000
    """Target size of each task's index. Affects performance only, never the result."""

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be 1 to 100 percent"
            )


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int, hash_share: float
) -> pa.Array:
    """Return the key, size and sorted hashes of each text's shingle set.

    Only hashes in the lowest ``hash_share`` of the hash range are returned.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    hashes = SpanHasher(words)(starts, starts + np.repeat(widths, counts))
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_distinct = hashes != np.roll(hashes, 1)
    is_distinct[offsets[:-1][counts > 0]] = True
    hashes = hashes[is_distinct]
    offsets = lengths_to_offsets(is_distinct)[offsets]

    is_sampled = hashes <= max(round(hash_share * 2**64) - 1, 0) - 2**63
    return record(
        key=pa.array(segment_sums(hashes, offsets), mask=counts == 0),
        size=np.diff(offsets),
        shingles=pa.ListArray.from_arrays(
            lengths_to_offsets(is_sampled)[offsets], hashes[is_sampled]
        ),
    )


def _with_shingle_sets(
    docs: DataFrame, settings: JaccardConfig, hash_share: float
) -> DataFrame:
    kernel = partial(
        _compute_shingle_sets,
        shingle_words=settings.shingle_words,
        hash_share=hash_share,
    )
    sets = apply_arrow_kernel(
        lambda: kernel, "key long, size long, shingles array<long>", sanitized_text()
    )
    return with_struct_fields(
        docs.select(*alias_columns(document_key()), "text"), sets
    ).drop("text")


def _max_missing_shingles(settings: JaccardConfig) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    return floor(col("size") * (100 - settings.min_percent) / 100)


def _deduplicate_sets(members: DataFrame) -> DataFrame:
    """Return one row per non-empty set, with its ``first`` document (smallest ID, nulls last)."""
    document = struct(isnull("doc_id").alias("has_no_id"), *document_key(), "n_rows")
    grouped = members.filter(isnotnull("key")).groupBy("key", "size")
    return grouped.agg(F.min(document).alias("first"))


def _find_candidate_docs(
    docs: DataFrame, members: DataFrame, settings: JaccardConfig
) -> DataFrame:
    """Return one document per set, pruning sets with too many unique shingles to have a match.

    Unique shingles are counted across all documents, within a fraction of the hash range twice as
    large as the fraction of shingles allowed to be missing. The count is a lower bound, so pruning
    causes no false negatives.
    """
    sampled_sets = _with_shingle_sets(
        docs, settings, min(2 * (100 - settings.min_percent) / 100, 1)
    )
    postings = sampled_sets.select("key", explode("shingles").alias("shingle"))
    key_ranges = postings.groupBy("shingle").agg(
        F.min("key").alias("key"), F.max("key").alias("last")
    )
    unique_counts = key_ranges.filter(col("key") == col("last")).groupBy("key").count()
    sets = _deduplicate_sets(members).join(unique_counts, "key", "left")
    return sets.filter(null_to_zero("count") <= _max_missing_shingles(settings)).select(
        "first.doc_id", "first.checksum"
    )


def _compute_prefixes(sets: DataFrame, settings: JaccardConfig) -> DataFrame:
    """Compute each set's prefix: its rarest shingles, one more than are allowed to be missing.

    Shingles unique to the set count toward the prefix length but are omitted. ``n_shared`` is the
    number of shingles that also occur in other sets, and ``family`` is their smallest hash.
    """
    postings = sets.select("key", explode("shingles").alias("shingle"))
    shared_counts = materialize(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    ranked = (
        postings.join(shared_counts, "shingle")
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "rarest"
            )
        )
    )
    n_shared = size("rarest")
    prefix_length = (
        _max_missing_shingles(settings) + 1 - (col("size") - n_shared)
    ).cast("int")
    output_cols = {
        "prefix": F.slice("rarest", 1, prefix_length),
        "n_shared": n_shared,
        "family": array_min("rarest"),
        "weight": col("size") + _PER_SET_OVERHEAD,
    }
    with_sizes = ranked.join(sets.select("key", "size"), "key")
    return with_sizes.filter(prefix_length > 0).select(
        "key", *alias_columns(output_cols)
    )


def _split_groups_by_capacity(
    df: DataFrame, group_col: str, output_col: str, capacity: int
) -> DataFrame:
    """Hash-partition each group of sets into parts of total weight up to roughly ``capacity``."""
    part_counts = df.groupBy(group_col).agg(
        ceil(F.sum("weight") / capacity).alias("n_parts")
    )
    part = pmod(xxhash64(lit(output_col), "key"), "n_parts")
    return (
        df.join(prepare_for_skew_join(part_counts), group_col)
        .withColumn(output_col, part)
        .drop("n_parts")
    )


def _build_sharded_sets(
    docs: DataFrame, members: DataFrame, settings: JaccardConfig
) -> DataFrame:
    """Assign each candidate set to a ``shard``, co-locating each ``family`` if it fits in one."""
    candidates = materialize_compact(_find_candidate_docs(docs, members, settings))
    texts = join_lookup(docs, document_key(), candidates, "found").filter(
        isnotnull("found")
    )
    sets = materialize(
        _with_shingle_sets(texts, settings, 1)
        .select("key", "size", "shingles")
        .distinct()
    )
    prefixes = materialize(_compute_prefixes(sets, settings))
    n_shards = (
        prefixes.agg(null_to_zero(F.sum("weight"))).first()[0]
        // settings.shard_shingles
        + 1
    )
    parts = _split_groups_by_capacity(
        prefixes, "family", "part", settings.shard_shingles
    )
    shard = pmod(xxhash64("family", "part"), lit(n_shards))
    return parts.withColumn("shard", shard).drop("family", "part").join(sets, "key")


def _search_block(rows: pa.Table, min_percent: int, all_links: bool) -> pa.Table:
    """Index a shard's sets and search them for a block of query sets, flagged by ``is_visitor``.

    Unless ``all_links`` is true, sets in the query's own component are skipped, including those
    merged into it during the search.
    """
    index_sets = rows.filter(~pc.field("is_visitor"))
    index_sets = index_sets.sort_by([("size", "ascending"), ("key", "ascending")])
    keys = index_sets["key"].to_numpy()
    n_shared = index_sets["n_shared"].to_numpy()
    offsets = lengths_to_offsets(index_sets["size"].to_numpy())
    index = InvertedIndex(pc.list_flatten(index_sets["shingles"]).to_numpy(), offsets)

    # Query the sets with the most shared shingles first. They are likely the originals, and their
    # edges let later queries skip work.
    query_sets = rows.filter(pc.field("is_visitor"))
    query_sets = query_sets.sort_by([("n_shared", "descending"), ("key", "ascending")])
    roots = np.concatenate(
        [index_sets["root"].to_numpy(), query_sets["root"].to_numpy()]
    )
    candidate_mask = bytearray(len(keys))
    mask_view = np.frombuffer(candidate_mask, bool)
    edges = []
    queries = zip(
        query_sets["key"].to_numpy(),
        query_sets["n_shared"].to_numpy(),
        query_sets["shingles"],
    )
    for query_id, (key, query_n_shared, shingles) in enumerate(queries, len(keys)):
        min_overlaps = required_overlap(index.sizes + len(shingles), min_percent)
        mask_view[:] = min_overlaps <= np.minimum(n_shared, query_n_shared)
        mask_view &= keys > key if all_links else roots[: len(keys)] != roots[query_id]
        for set_id, overlap in index.search(
            shingles.values.to_numpy(), min_overlaps, candidate_mask
        ):
            edges.append((key, keys[set_id], overlap))
            if not all_links:
                to_merge = roots == roots[set_id]
                roots[to_merge], mask_view[to_merge[: len(keys)]] = (
                    roots[query_id],
                    False,
                )
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 3).T), ["left", "right", "overlap"]
    )


def _search_shards(
    sets: DataFrame, probes: DataFrame, settings: JaccardConfig, all_links: bool
) -> DataFrame:
    """Return the edges found by ``(key, shard)`` probes, split into blocks for hot shards."""
    blocks = materialize_compact(
        _split_groups_by_capacity(
            probes, "shard", "block", settings.shard_shingles // 2 + 1
        )
    )
    index_keys = sets.select("shard", "key").join(
        blocks.select("shard", "block").distinct(), "shard"
    )
    assignments = blocks.select(
        "shard", "block", "key", lit(True).alias("is_visitor")
    ).unionByName(index_keys.withColumn("is_visitor", lit(False)))
    rows = assignments.join(
        sets.select("key", "root", "size", "n_shared", "shingles"), "key"
    )

    def search(block: pa.Table) -> pa.Table:
        return _search_block(block, settings.min_percent, all_links)

    grouped = rows.repartition(get_task_count(rows), "shard", "block").groupBy(
        "shard", "block"
    )
    return grouped.applyInArrow(search, "left long, right long, overlap long")


def _prefix_postings(sets: DataFrame) -> DataFrame:
    return sets.select(
        "key", "root", "weight", "shard", explode("prefix").alias("shingle")
    )


def _route_probes(postings: DataFrame, shingle_shards: DataFrame) -> DataFrame:
    """Route each set in ``postings`` to the shards that ``shingle_shards`` maps its shingles to."""
    routes = prepare_for_skew_join(shingle_shards.select("shingle", "shard").distinct())
    probes = postings.drop("shard").join(routes, "shingle")
    return probes.select("key", "weight", "shard").distinct()


def _find_components(sets: DataFrame, settings: JaccardConfig) -> DataFrame:
    """Compute the connected components of the sharded sets."""
    singletons = sets.withColumn("root", col("key"))
    postings = _prefix_postings(singletons)
    initial_probes = _route_probes(
        postings, postings.groupBy("shingle").agg(F.min("shard").alias("shard"))
    )
    forest = connected_components(
        _search_shards(singletons, initial_probes, settings, all_links=False)
    )

    labelled = with_root(sets, forest, "key", "root")
    postings = _prefix_postings(labelled)
    component_sizes = postings.groupBy("shingle", "root").count()
    largest_roots = component_sizes.groupBy("shingle").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    outside_largest = postings.join(
        prepare_for_skew_join(largest_roots), "shingle"
    ).filter("root <> largest")
    remaining_probes = _route_probes(outside_largest, postings).join(
        initial_probes, ["key", "shard"], "left_anti"
    )
    return connected_components(
        _search_shards(labelled, remaining_probes, settings, all_links=False), forest
    )


def _build_members_and_sets(
    docs: DataFrame, settings: JaccardConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping with ``n_rows``, and the sharded candidate sets."""
    docs = docs.select("doc_id", "text")
    grouped = _with_shingle_sets(docs, settings, 0).groupBy(
        *document_key(), "key", "size"
    )
    members = materialize_compact(grouped.agg(count("*").alias("n_rows")))
    return members, run_staged(
        docs.sparkSession, lambda: _build_sharded_sets(docs, members, settings)
    )


def _assign_components(docs: DataFrame, settings: JaccardConfig) -> DataFrame:
    """Return each document's ``size``, ``n_rows``, ``component_id`` and ``is_first`` flag."""

    def build_assignments() -> DataFrame:
        members, sets = _build_members_and_sets(docs, settings)
        labelled = with_root(
            _deduplicate_sets(members), _find_components(sets, settings), "key", "root"
        )
        first_docs = prepare_for_skew_join(
            labelled.groupBy("root").agg(F.min("first").alias("first"))
        )
        joined = members.join(
            labelled.select("key", "root").join(first_docs, "root"), "key", "left"
        )
        is_first = struct(*document_key()) == struct("first.doc_id", "first.checksum")
        return joined.select(
            *(*document_key(), "size", "n_rows"),
            coalesce("first.doc_id", "doc_id").alias("component_id"),
            (isnull("key") | is_first).alias("is_first"),
        )

    return run_staged(docs.sparkSession, build_assignments)


def with_components(
    docs: DataFrame, settings: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Words are compared after ASCII lowercasing. A text shorter than one shingle yields a single
    shingle. A text with no words has no shingles and matches nothing. ``component_id`` is null only
    if every ID in the component is null.
    """
    group_col = unique_column_name(docs, "group")
    output_cols = {
        "n_shingles": col(group_col)["size"],
        "component_id": col(group_col)["component_id"],
    }
    joined = join_lookup(
        docs, document_key(), _assign_components(docs, settings), group_col
    )
    return joined.withColumns(output_cols).drop(group_col)


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep exactly one row per component, from the document with the smallest ID."""
    group_col = unique_column_name(docs, "group")
    joined = join_lookup(
        docs, document_key(), _assign_components(docs, settings), group_col
    )
    first_docs = joined.filter(null_to_false(col(group_col)["is_first"]))
    has_duplicates = col(group_col)["n_rows"] > 1
    deduplicated = first_docs.filter(has_duplicates).dropDuplicates([group_col])
    return first_docs.filter(~has_duplicates).union(deduplicated).drop(group_col)


def find_similar_pairs(
    docs: DataFrame, settings: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return all matching pairs as ``left_id``, ``right_id`` and their ``jaccard`` similarity.

    Documents with identical shingle sets are represented by the first one, and the rest are paired
    only with that representative. A cluster of n near-duplicates can produce O(n^2) pairs;
    ``with_components`` avoids generating them.
    """

    def build_pairs() -> DataFrame:
        members, sets = _build_members_and_sets(docs, settings)
        sets = sets.withColumn("root", col("key"))
        postings = _prefix_postings(sets)
        distinct_sets = _deduplicate_sets(members)
        edges = _search_shards(
            sets, _route_probes(postings, postings), settings, all_links=True
        )
        for side in ("left", "right"):
            endpoints = distinct_sets.select("key", "first.doc_id", "size")
            edges = edges.join(endpoints.toDF(side, f"{side}_id", f"{side}_size"), side)
        jaccard = col("overlap") / (
            col("left_size") + col("right_size") - col("overlap")
        )
        similar_pairs = edges.select("left_id", "right_id", jaccard.alias("jaccard"))
        duplicates = members.join(distinct_sets, "key").filter(
            ~expr("doc_id <=> first.doc_id")
        )
        return similar_pairs.union(
            duplicates.select("first.doc_id", "doc_id", lit(1.0))
        )

    return run_staged(docs.sparkSession, build_pairs)
