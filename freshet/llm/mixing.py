"""Mixing sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from freshet.functions.values import null_to_zero
from freshet.llm.corpus import (
    WORD_PATTERN,
    count_matches,
    seeded_uniform,
    unique_column_name,
    sanitized_text,
    join_lookup,
)
from freshet.operators.ranking import with_row_number
from freshet.sources.workspace import materialize

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``."""

BROADCAST_THRESHOLD_BYTES = 8 << 20
_PLAN_ROW_BYTES = 64
_DOCS_PER_SALT_BUCKET = 10_000


def weights_by_name(
    weights: Mapping[str, float], others: float = 0.0
) -> WeightFunction:
    """Return a function that weights sources by name; unlisted or null sources get ``others``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source") == name, float(value)) for name, value in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(others))))

    return add_weights


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin, in source code point order, null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, "place", [asc_nulls_last("source")])
        weights = lit([float(weight) for weight in cycle])
        weight_index = ((col("place") - 1) % len(cycle)).cast("int")
        return ranked.withColumn("weight", weights[weight_index]).drop("place")

    return add_weights


def word_count() -> Column:
    """Return a document's word count, the default size measure. A null text counts as 0."""
    return count_matches(sanitized_text(), WORD_PATTERN)


def _solve_size_per_weight(
    sources: DataFrame, total_rate: float, max_rate: float
) -> float:
    """Return the target size per unit of weight after redistributing the excess of capped sources.

    The set of capped sources can only grow, so the loop terminates, usually in a few iterations.
    """
    size = col("source_size")
    weight = col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight > size * max_rate
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            null_to_zero(F.sum(when(is_capped, size))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return size_per_weight
        next_estimate = (
            total_rate * total_size - max_rate * capped_size
        ) / uncapped_weight
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    total_rate: float = 1.0,
    max_rate: float = 4.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute ``n_docs``, ``source_size``, ``weight``, ``target`` and ``rate`` per ``source``.

    A budget of ``total_rate`` times the corpus size is allocated by weight. Each target is capped
    at ``max_rate`` times its source size, and the excess is redistributed by weight among any
    uncapped sources. Size is the word count unless ``size`` is given, e.g. a token count column.
    Documents with a null source form one source. A source of size 0 has target and rate 0.
    """
    if total_rate < 0 or max_rate < 0:
        raise ValueError("rates cannot be negative")
    size = word_count() if size is None else size
    source_sizes = docs.groupBy(col("source").cast("string").alias("source")).agg(
        count("*").alias("n_docs"), null_to_zero(F.sum(size)).alias("source_size")
    )
    sources = materialize(weight_fn(materialize(source_sizes)))
    size_per_weight = _solve_size_per_weight(sources, total_rate, max_rate)
    target = least(
        col("weight") * size_per_weight, col("source_size") * float(max_rate)
    )
    rate = null_to_zero(try_divide(target, "source_size"))
    return sources.withColumns({"target": target, "rate": rate})


def _join_plan(
    docs: DataFrame, plan: DataFrame, plan_col: str, broadcast_bytes: int
) -> DataFrame:
    """Join the plan on ``source``, using a broadcast join if it is small, else a salted join."""
    join_keys = {"source": col("source").cast("string")}
    row_bytes = null_to_zero(octet_length("source")) + _PLAN_ROW_BYTES
    plan_bytes, max_docs = plan.agg(
        null_to_zero(F.sum(row_bytes)), F.max("n_docs")
    ).first()
    if plan_bytes <= broadcast_bytes:
        return join_lookup(docs, join_keys, broadcast(plan), plan_col)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = min(max_docs // _DOCS_PER_SALT_BUCKET + 1, n_partitions)
    salted_plan = plan.withColumn("lane", explode(sequence(lit(0), lit(n_salts - 1))))
    join_keys["lane"] = pmod(F.hash("doc_id", "text"), lit(n_salts))
    return join_lookup(docs, join_keys, salted_plan, plan_col)


def mix_sources(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 0,
    keep_unused: bool = False,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability rate - floor(rate).

    Adds ``source_size``, ``target``, ``rate`` and a 1-based ``copy`` number. The extra copy is
    sampled from a hash of ``seed`` and ``doc_id`` (or the text, if the id is null), so the result
    is consistent across reruns, task retries and duplicate rows. Documents that are not sampled, or
    whose source is not in the plan, are dropped, or get a null ``copy`` if ``keep_unused`` is set.
    """
    plan_col = unique_column_name(docs, "plan")
    plan_fields = {
        field: col(plan_col)[field] for field in ("source_size", "target", "rate")
    }
    docs_with_rate = (
        _join_plan(docs, plan, plan_col, broadcast_bytes)
        .withColumns(plan_fields)
        .drop(plan_col)
    )

    sampling_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    base_copies = floor("rate")
    n_copies = base_copies + (
        seeded_uniform(lit(seed), sampling_key) < col("rate") - base_copies
    ).cast("int")
    copy_numbers = when(n_copies > 0, sequence(lit(1), n_copies.cast("int")))
    return docs_with_rate.withColumn(
        "copy", (explode_outer if keep_unused else explode)(copy_numbers)
    )
