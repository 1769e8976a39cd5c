"""Document quality rules, evaluated once and stored in a ledger table.

The ledger holds each document's text metrics and a bitmask of the rules it fails. A policy is a
mask over those bits, so applying another policy or running a rule ablation never rescans the text.
Only Spark built-in functions are used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from freshet.functions.values import prevent_filter_pushdown, null_to_zero
from freshet.llm.corpus import (
    WORD_PATTERN,
    count_matches,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
    extract_words,
)
from freshet.operators.tables import alias_columns, explode_records

REPEAT_WINDOW = 8

# Common English insults.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)


class Rule(NamedTuple):
    """A quality rule, defined by a SQL predicate on the metrics that is true when a document fails.

    Stored ledgers depend on ``bit``, so assign a new bit whenever a rule changes.
    """

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "100 * n_symbols > 25 * n_words"),
    Rule(3, "repeated_lines", "100 * dup_line_chars > 30 * word_chars"),
    Rule(4, "word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule(5, "few_letters", "100 * n_letters < 60 * word_chars"),
    Rule(6, "shouting", "100 * n_capitals > 30 * n_letters"),
    Rule(7, "insults", "500 * n_insults > n_words"),
)


class Policy(NamedTuple):
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        """Return the bitmask of this policy's rules. Raises ``KeyError`` for an unknown rule."""
        bit_by_name = {rule.name: rule.bit for rule in rules}
        return sum({1 << bit_by_name[name] for name in self.rules})

    def keeps(self, rules: Sequence[Rule] = RULES) -> Column:
        """Return a boolean column that is true for ledger rows that pass this policy."""
        return col("failure_bits").bitwiseAND(self.mask(rules)) == 0


BASE_POLICY = Policy("v1", ("too_short", "repeated_words"))
JUNK_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "word_length",
        "few_letters",
        "shouting",
    ),
)
CURRENT_POLICY = Policy("v3", (*JUNK_POLICY.rules, "insults"))
POLICIES = (BASE_POLICY, JUNK_POLICY, CURRENT_POLICY)


def _word_ngrams(words: Column) -> Column:
    """Return all ``REPEAT_WINDOW``-word n-grams as strings, zipping to avoid interpreted lambdas."""
    n_ngrams = greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
    shifted = (F.slice(words, offset + 1, n_ngrams) for offset in range(REPEAT_WINDOW))
    return arrays_zip(*shifted).cast("array<string>")


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def count_covered_words(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_entries, index - 1)
            next_entry = get(sorted_entries, index + 1)
            return (entry["words"] == prev_entry["words"]) | (
                entry["words"] == next_entry["words"]
            )

        starts = F.filter(sorted_entries, is_duplicate)["start"]
        spans = transform(
            starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
        )
        return size(array_distinct(flatten(spans)))

    starts = sequence(lit(1), size(ngrams))
    entries = arrays_zip(ngrams, starts).cast(
        "array<struct<words: string, start: int>>"
    )
    # Bind the sorted array to a lambda variable via a one-element array to avoid a sort per entry.
    count = transform(array(sort_array(entries)), count_covered_words)[0]
    return when(size(array_distinct(ngrams)) < size(ngrams), count).otherwise(0)


def _count_characters(strings: Column) -> Column:
    return length(concat_ws("", strings))


def measure(docs: DataFrame, insults: Sequence[str] = INSULTS) -> DataFrame:
    """Add the metric columns used by the rules. All are 0 for null or empty text.

    Adds ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (any of ``#*$%&|<>``);
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line); ``dup_line_chars``
    (characters in those lines); ``n_repeat_words`` (words in any repeated 8-gram); ``n_letters``;
    ``n_capitals``; and ``n_insults`` (case-insensitive whole-word matches of ``insults``).
    """
    temp_cols = [
        unique_column_name(docs, name) for name in ("words", "windows", "lines")
    ]
    words, ngrams, lines = map(col, temp_cols)
    text = sanitized_text()
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    for name, array_col in zip(
        temp_cols, (extract_words(text), _word_ngrams(words), non_blank_lines)
    ):
        docs = docs.withColumn(name, prevent_filter_pushdown(array_col))

    insult_pattern = "|".join(rf"\Q{insult}\E" for insult in insults) or "(?!)"
    metrics = {
        "n_words": size(words),
        "word_chars": _count_characters(words),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "dup_line_chars": _count_characters(lines)
        - _count_characters(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(ngrams),
        "n_letters": length(regexp_replace(text, r"\P{L}+", "")),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_insults": count_matches(text, rf"(?iU)\b(?:{insult_pattern})\b"),
    }
    long_metrics = {name: metric.cast("long") for name, metric in metrics.items()}
    return with_struct_fields(docs, struct(*alias_columns(long_metrics))).drop(
        *temp_cols
    )


def build_ledger(
    docs: DataFrame, rules: Sequence[Rule] = RULES, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Add the metric columns and ``failure_bits``. Rows are evaluated independently (no shuffle).

    Null or empty text fails ``too_short``. To persist the ledger, drop the text and write the rest.
    """
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    rule_bits = (
        when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    )
    failure_bits = sum(rule_bits, lit(0).cast("long"))
    return measure(docs, insults).withColumn("failure_bits", failure_bits)


def apply_policy(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag, and the names of the ``failed_rules``."""
    failed_bits = col("failure_bits").bitwiseAND(policy.mask(rules))
    failed_names = (
        when(failed_bits.bitwiseAND(1 << rule.bit) != 0, rule.name) for rule in rules
    )
    return ledger.withColumns(
        {
            "policy": lit(policy.version),
            "kept": policy.keeps(rules),
            "failed_rules": array_compact(array(*failed_names)),
        }
    )


def compute_rule_ablation(
    ledger: DataFrame,
    policies: Sequence[Policy] = POLICIES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Compute ablation statistics per policy and rule from one aggregation by ``failure_bits``.

    ``n_kept`` counts documents that pass the policy and ``n_failed`` those that fail the rule.
    ``n_regained`` and ``words_regained`` count the documents and words that fail only this rule and
    would be kept without it. ``overlap_bits`` is the bitmask of the policy's other rules that are
    failed by at least one document that fails this rule.
    """
    counts_by_bitmask = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    policy_rule_pairs = explode_records(
        {
            "policy": lit(policy.version),
            "rule": lit(rule.name),
            "own": lit(1 << rule.bit).cast("long"),
            "failed": col("failure_bits").bitwiseAND(policy.mask(rules)),
        }
        for policy in policies
        for rule in rules
        if rule.name in policy.rules
    )
    rule_mask = col("own")
    failed_bits = col("failed")
    fails_rule = failed_bits.bitwiseAND(rule_mask) != 0

    def sum_if(condition: Column, column: str) -> Column:
        return null_to_zero(F.sum(when(condition, col(column))))

    aggregations = {
        "n_kept": sum_if(failed_bits == 0, "n_docs"),
        "n_failed": sum_if(fails_rule, "n_docs"),
        "n_regained": sum_if(failed_bits == rule_mask, "n_docs"),
        "words_regained": sum_if(failed_bits == rule_mask, "n_words"),
        "overlap_bits": null_to_zero(
            bit_or(when(fails_rule, failed_bits.bitwiseXOR(rule_mask)))
        ),
    }
    return (
        counts_by_bitmask.select("*", policy_rule_pairs)
        .groupBy("policy", "rule")
        .agg(*alias_columns(aggregations))
    )
