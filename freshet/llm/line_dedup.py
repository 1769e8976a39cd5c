"""Exact and near-duplicate line removal across a corpus, using MinHash LSH on character shingles.

Lines whose signatures match in a band share a bucket. Candidate pairs are verified by exact Jaccard
similarity and merged with union-find, and the first line of each connected component is kept.

A bucket is never expanded into all its pairs. Its lines are first compared with a single pivot,
which merges a cluster of near-duplicates in linear time. Then only lines outside the bucket's
largest component are compared with the rest. The resulting components are the same as if all pairs
had been verified. This module uses only Spark built-in functions.
"""

import random
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    encode,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from freshet.functions.values import prevent_filter_pushdown, null_to_zero
from freshet.llm.corpus import document_key, unique_column_name, join_lookup
from freshet.llm.staging import (
    prepare_for_skew_join,
    run_staged,
    materialize_compact,
    wrapping_arithmetic,
)
from freshet.llm.union_find import connected_components, with_root
from freshet.operators.tables import (
    alias_columns,
    explode_records,
    union_by_name,
    get_task_count,
)
from freshet.sources.workspace import materialize

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
# An aggregate update costs several times as much as a hash, so batch several shingles per row.
_SIGNATURE_SHINGLES_PER_ROW = 32
_COLLECTED_SHINGLES_PER_ROW = 32
# Sample one in this many lines to detect hot buckets. This only affects partitioning.
_LINES_PER_PROBE = 256
_MAX_HOT_BUCKETS = 10_000
# More 64-bit words would prune more pairs, but make each comparison in the join more expensive.
_PARITY_COLUMNS = [f"parity_{i}" for i in range(20)]


@dataclass(frozen=True)
class LineDedupConfig:
    """Similarity threshold and LSH parameters for line deduplication.

    Lines with similarity s share a bucket with probability about 1 - (1 - s**rows)**bands. With the
    defaults, recall is 98.5% at 0.8, 99.7% at 0.85 and 99.98% at 0.9, however few shingles the
    lines have. Exact duplicates are always found.
    """

    shingle_chars: int = 9
    min_percent: int = 80
    bands: int = 8
    rows: int = 4

    def __post_init__(self) -> None:
        if min(self.bands, self.rows) < 1:
            raise ValueError("bands and rows must be positive")


def _trim_line(line: Column) -> Column:
    """Strip surrounding whitespace. Trimming scans the whole line, so unpadded lines skip it."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE_CHARS)
    )
    return when(is_padded, btrim(line, lit(_WHITESPACE_CHARS))).otherwise(line)


def _is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace.

    Whitespace sorts before all visible characters, so most lines short-circuit on the first byte.
    """
    return (line < "!") & (btrim(line, lit(_WHITESPACE_CHARS)) == "")


def _lines() -> Column:
    """Split ``text`` into lines. Splitting decodes it, replacing invalid UTF-8 with U+FFFD."""
    return split(coalesce(col("text").cast("string"), lit("")), "\n")


def _join_document_entry(
    docs: DataFrame, entries: DataFrame, output_col: str
) -> DataFrame:
    """Join each document's entry as struct ``output_col``. Texts are hashed once, never sorted."""
    key_exprs = document_key()
    temp_cols = {field: unique_column_name(docs, f"own_{field}") for field in key_exprs}
    keyed = docs.withColumns(
        {temp_cols[field]: expr for field, expr in key_exprs.items()}
    )
    join_key = {field: col(column) for field, column in temp_cols.items()}
    return join_lookup(keyed, join_key, entries.hint("shuffle_hash"), output_col).drop(
        *temp_cols.values()
    )


def _aggregate_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank ``line`` with its hash ``key``, ``count`` and first location."""
    keyed = docs.select(*alias_columns(document_key()), "text")
    exploded = keyed.select(*document_key(), posexplode(_lines()))
    lines = exploded.withColumn(
        "line", prevent_filter_pushdown(_trim_line(col("col")))
    ).filter("line <> ''")
    distinct_lines = lines.groupBy(xxhash64("line").alias("key")).agg(
        count("*").alias("count"),
        F.min(_line_location()).alias("place"),
        F.min("line").alias("line"),
    )
    return distinct_lines.select(
        "key", "count", "place.doc_id", "place.checksum", "place.pos", "line"
    )


def _line_location() -> Column:
    return struct(isnull("doc_id").alias("has_no_id"), *document_key(), "pos")


def _explode_shingle_hashes(
    lines: DataFrame, settings: LineDedupConfig, hashes_per_row: int
) -> tuple[DataFrame, list[str]]:
    """Explode each ``line`` into rows of shingle hashes; also return the hash column names.

    Unlike a higher-order function over an array, this benefits from code generation. The last row
    is padded with repeated hashes, and a line shorter than a shingle is treated as one shingle.
    """
    passthrough_cols = lines.drop("line").columns
    shingle_bytes = 2 * settings.shingle_chars
    # UTF-16 allows slicing a shingle by byte offset without scanning the preceding characters.
    encoded = lines.select(
        *passthrough_cols,
        prevent_filter_pushdown(encode("line", "UTF-16LE")).alias("units"),
    )
    with_last_offset = encoded.withColumn(
        "last", greatest(length("units") - shingle_bytes + 1, lit(1))
    )
    exploded = with_last_offset.withColumn(
        "at", explode(sequence(lit(1), "last", lit(2 * hashes_per_row)))
    )
    hash_cols = [f"hash_{i}" for i in range(hashes_per_row)]
    hash_exprs = (
        f"xxhash64(substring(units, least(at + {2 * i}, last), {shingle_bytes})) AS {name}"
        for i, name in enumerate(hash_cols)
    )
    with wrapping_arithmetic(lines.sparkSession):
        return exploded.selectExpr(*passthrough_cols, *hash_exprs), hash_cols


def _with_lsh_buckets(lines: DataFrame, settings: LineDedupConfig) -> DataFrame:
    """Replace each ``line`` with its LSH ``buckets``, one per band of its MinHash signature.

    Each signature value is the minimum over all the line's shingles under a separate permutation,
    so the bands of a short line are as independent as those of a long one. A permutation multiplies
    32 bits of a shingle's hash by a random odd number, modulo 2**32.
    """
    passthrough_cols = lines.drop("line").columns
    hashed, hash_cols = _explode_shingle_hashes(
        lines, settings, _SIGNATURE_SHINGLES_PER_ROW
    )
    truncated = hashed.withColumns(
        {name: shiftrightunsigned(name, 32) for name in hash_cols}
    )

    def compute_minhash(seed: int) -> Column:
        """Build one MinHash aggregate, shifting the multiplier so products wrap modulo 2**32."""
        multiplier = int(random.Random(seed).random() * (1 << 31)) | 1
        permuted = ", ".join(f"{name} * {multiplier << 32}L" for name in hash_cols)
        return F.expr(f"min(least({permuted}))")

    signature_cols = [f"value_{i}" for i in range(settings.bands * settings.rows)]
    minhashes = [
        compute_minhash(seed).alias(name) for seed, name in enumerate(signature_cols)
    ]
    with wrapping_arithmetic(lines.sparkSession):
        signatures = truncated.groupBy(*passthrough_cols).agg(*minhashes)
    bands = (signature_cols[band :: settings.bands] for band in range(settings.bands))
    buckets = (xxhash64(lit(band), *band_cols) for band, band_cols in enumerate(bands))
    return signatures.select(*passthrough_cols, struct(*buckets).alias("buckets"))


def _find_shared_buckets(bucketed_lines: DataFrame) -> DataFrame:
    """Return the ``bucket`` and ``key`` of each line that shares a bucket with another line.

    Bucket sizes are counted in a single shuffle. Hot buckets are already known to be shared from a
    sample, so their rows are salted across all tasks to avoid skew.
    """
    entries = bucketed_lines.select(explode(array("buckets.*")).alias("bucket"), "key")
    sample_counts = (
        entries.filter(col("key") % _LINES_PER_PROBE == 0).groupBy("bucket").count()
    )
    hot_buckets = sample_counts.filter(col("count") > 1).orderBy(
        desc("count"), "bucket"
    )
    flagged = entries.join(
        broadcast(hot_buckets.limit(_MAX_HOT_BUCKETS)), "bucket", "left"
    )
    partition_key = when(isnull("count"), col("bucket")).otherwise(
        xxhash64("bucket", "key")
    )
    salted = flagged.select("bucket", "key", partition_key.alias("group"))
    with_sizes = salted.withColumn("size", count("*").over(Window.partitionBy("group")))
    is_shared = (col("size") > 1) | (col("group") != col("bucket"))
    return with_sizes.filter(is_shared).select("bucket", "key")


def _with_line_text(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up each candidate's ``line`` text in the document where it first occurs."""
    requests = candidates.groupBy(*document_key()).agg(
        collect_list(struct(*candidates.drop("buckets").columns)).alias("requests")
    )
    matched_docs = _join_document_entry(docs, requests, "found").filter(
        isnotnull("found")
    )
    with_lines = matched_docs.withColumn("lines", prevent_filter_pushdown(_lines()))
    exploded = with_lines.select("lines", inline("found.requests"))
    return (
        exploded.withColumn("line", _trim_line(F.expr("lines[pos]")))
        .drop("lines")
        .distinct()
    )


def _explode_distinct_shingles(
    lines: DataFrame, settings: LineDedupConfig
) -> DataFrame:
    """Explode each ``line`` and its ``side`` (0 or 1) into one row per distinct ``shingle``.

    The hashes of two lines that match on all other columns are sorted together, with the side in
    the lowest bit. Equal shingles end up adjacent, which is far cheaper than building hash sets.
    ``is_shared`` is true for a shingle on side 1 that also occurs on side 0.
    """
    group_cols = lines.drop("line", "side").columns
    hashed, hash_cols = _explode_shingle_hashes(
        lines, settings, _COLLECTED_SHINGLES_PER_ROW
    )
    tagged_hashes = array(
        *(F.expr(f"shiftleft({name}, 1) | side") for name in hash_cols)
    )
    grouped = hashed.withColumn("run", prevent_filter_pushdown(tagged_hashes)).groupBy(
        group_cols
    )
    sorted_hashes = grouped.agg(
        sort_array(flatten(collect_list("run"))).alias("ordered")
    )
    entries = sorted_hashes.select("*", posexplode("ordered").alias("at", "entry"))
    xor_with_prev = F.expr("coalesce(entry ^ get(ordered, at - 1), -1)")
    shingle = shiftrightunsigned("entry", 1).alias("shingle")
    with wrapping_arithmetic(lines.sparkSession):
        return entries.filter(xor_with_prev != 0).select(
            *group_cols, shingle, (xor_with_prev == 1).alias("is_shared")
        )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: LineDedupConfig
) -> DataFrame:
    """Return edges for ``(key, other)`` pairs whose exact Jaccard similarity meets the threshold."""
    edge_cols = {"left": least("key", "other"), "right": greatest("key", "other")}
    edges = pairs.select(*alias_columns(edge_cols)).distinct()
    sides = edges.select(*edge_cols, posexplode(array(*edge_cols)).alias("side", "key"))
    lines = sides.join(texts.select("key", "line"), "key").drop("key")
    shingles = _explode_distinct_shingles(
        lines.repartition(get_task_count(edges), *edge_cols), settings
    )
    overlap_counts = shingles.groupBy(*edge_cols).agg(
        count_if("is_shared").alias("in_both"),
        count_if(~col("is_shared")).alias("in_either"),
    )
    is_similar = 100 * col("in_both") >= settings.min_percent * col("in_either")
    return overlap_counts.filter(is_similar).select(*edge_cols)


def _build_pivot_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pair each line with its most frequent pivot and the pivot it shares the most buckets with.

    A bucket's pivot is its most frequent line, which is likely the original.
    """
    with_counts = members.join(texts.select("key", "count"), "key")
    pivots = with_counts.groupBy("bucket").agg(
        F.max(struct("count", "key")).alias("pivot")
    )
    line_pivots = members.join(prepare_for_skew_join(pivots), "bucket").filter(
        "key <> pivot.key"
    )
    pivot_keys = array(F.max("pivot"), F.max(struct("count", "pivot"))["pivot"])["key"]
    pivots_per_line = (
        line_pivots.groupBy("key", "pivot")
        .count()
        .groupBy("key")
        .agg(pivot_keys.alias("others"))
    )
    return pivots_per_line.select("key", explode("others").alias("other"))


def _compute_parity_bitmaps(texts: DataFrame, settings: LineDedupConfig) -> DataFrame:
    """Compute each line's shingle count (``size``) and a bitmap where each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    """
    lines = texts.select("key", "line", lit(0).alias("side"))
    shingles = _explode_distinct_shingles(
        lines.repartition(get_task_count(texts), "key"), settings
    )
    word_index = (shiftrightunsigned("shingle", 6) % len(_PARITY_COLUMNS)).alias("word")
    bitmap_words = shingles.groupBy("key", word_index).agg(
        count("*").alias("size"),
        F.expr("bit_xor(shiftleft(1L, int(shingle & 63))) AS bits"),
    )
    parity_cols = {
        name: bit_xor(when(col("word") == i, col("bits")).otherwise(0))
        for i, name in enumerate(_PARITY_COLUMNS)
    }
    return bitmap_words.groupBy("key").agg(
        F.sum("size").alias("size"), *alias_columns(parity_cols)
    )


def _find_unresolved_members(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Return lines in multi-component buckets; ``is_stray`` marks those outside the largest one."""
    labelled = with_root(members, forest, "key", "root")
    component_sizes = labelled.groupBy("bucket", "root").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        count("*").alias("n_roots"),
    )
    unresolved = labelled.join(
        prepare_for_skew_join(bucket_stats.filter(col("n_roots") > 1)), "bucket"
    )
    is_outside_largest = col("root") != col("largest")
    return unresolved.select(
        "bucket", "key", "root", is_outside_largest.alias("is_stray")
    )


def _build_cross_component_pairs(
    unresolved: DataFrame, texts: DataFrame, settings: LineDedupConfig
) -> DataFrame:
    """Pair lines outside a bucket's largest component with its lines from other components.

    Pairs whose parity bitmaps or sizes rule out a match are pruned.
    """
    bitmaps = _compute_parity_bitmaps(
        texts.join(unresolved, "key", "left_semi"), settings
    )
    materialized = materialize_compact(unresolved.join(bitmaps, "key"))
    # Materialized columns are nullable, which would add a null check per word for every pair.
    lines = materialized.withColumns(
        {name: null_to_zero(name) for name in _PARITY_COLUMNS}
    )
    outside_largest = lines.filter("is_stray").alias("a")
    all_lines = lines.alias("b")
    min_distance = sum(
        F.expr(f"bit_count(a.{name} ^ b.{name})") for name in _PARITY_COLUMNS
    )
    min_distance = greatest(min_distance, F.abs(col("a.size") - col("b.size")))
    size_sum = col("a.size") + col("b.size")
    min_percent = settings.min_percent
    return (
        outside_largest.join(all_lines, "bucket")
        .filter(~col("b.is_stray") | (col("a.root") < col("b.root")))
        .filter((100 + min_percent) * min_distance <= (100 - min_percent) * size_sum)
        .select("a.key", col("b.key").alias("other"))
    )


def _find_components(
    members: DataFrame, texts: DataFrame, settings: LineDedupConfig
) -> DataFrame:
    """Compute the connected components of the lines that share a bucket."""
    forest = connected_components(
        _verify_pairs(_build_pivot_pairs(members, texts), texts, settings)
    )
    unresolved = materialize_compact(_find_unresolved_members(members, forest))
    return connected_components(
        _verify_pairs(
            _build_cross_component_pairs(unresolved, texts, settings), texts, settings
        ),
        forest,
    )


def _xor_positions(locations: DataFrame) -> DataFrame:
    """Return each document's ``positions`` that occur an odd number of times in ``locations``.

    Positions are shuffled as bitmaps of 64 lines, so a typical document needs only one row.
    """
    blocks = locations.groupBy(*document_key(), F.expr("pos & -64 AS start")).agg(
        F.expr("bit_xor(shiftleft(1L, pos & 63)) AS bits"), F.max("pos").alias("end")
    )
    set_positions = F.expr(
        "filter(sequence(start, end), pos -> getbit(bits, pos & 63) = 1)"
    )
    return blocks.groupBy(*document_key()).agg(
        flatten(collect_list(set_positions)).alias("positions")
    )


def _find_first_line_positions(docs: DataFrame, settings: LineDedupConfig) -> DataFrame:
    """Return each document's ``positions`` of the lines that come first in their component."""
    bucketed_lines = materialize(
        _with_lsh_buckets(_aggregate_distinct_lines(docs), settings)
    )
    members = materialize_compact(_find_shared_buckets(bucketed_lines))
    colliding_lines = bucketed_lines.join(
        members.hint("shuffle_hash"), "key", "left_semi"
    )
    candidates = materialize(_with_line_text(colliding_lines, docs))
    labelled = with_root(
        candidates, _find_components(members, candidates, settings), "key", "root"
    )
    first_lines = (
        labelled.groupBy("root")
        .agg(F.min(_line_location()).alias("first"))
        .select("first.*")
    )
    # A line with no bucket collision appears in one of these tables, a near-duplicate in two and a
    # retained candidate in all three, so XOR leaves exactly the lines to keep.
    tables = (bucketed_lines, candidates, first_lines)
    return _xor_positions(
        union_by_name(df.select(*document_key(), "pos") for df in tables)
    )


def dedup_lines(
    docs: DataFrame, settings: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate and near-duplicate lines from ``text``; add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared without surrounding whitespace. Only the first line
    of each component is kept, ordered by ``doc_id`` (nulls last) and then by position. Blank lines
    are preserved and not counted, and a null text stays null. Rows with the same ID and text are
    treated as one document and get the same result. Lines are identified by 64-bit hashes and
    shingles by 63-bit hashes. A character above U+FFFF counts as two.
    """
    texts = docs.select("doc_id", "text")
    first_positions = run_staged(
        docs.sparkSession, lambda: _find_first_line_positions(texts, settings)
    )
    lookup_col = unique_column_name(docs, "firsts")
    lines_col = unique_column_name(docs, "lines")
    joined = _join_document_entry(docs, first_positions, lookup_col).withColumn(
        lines_col, prevent_filter_pushdown(_lines())
    )

    lines = col(lines_col)
    retained_positions = coalesce(col(lookup_col)["positions"], array())
    blank_positions = array_compact(
        transform(lines, lambda line, pos: when(_is_blank(line), pos))
    )
    output_lines = transform(
        sort_array(concat(retained_positions, blank_positions)), lambda pos: lines[pos]
    )
    n_lines = (size(lines) - size(blank_positions)).cast("long")
    output_cols = {
        "text": when(col("text").isNotNull(), concat_ws("\n", output_lines)),
        "n_lines": n_lines,
        "n_removed": n_lines - size(retained_positions),
    }
    return joined.withColumns(output_cols).drop(lookup_col, lines_col)
