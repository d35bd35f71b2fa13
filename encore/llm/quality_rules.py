"""Quality rules kept as a ledger of failure bits, to which versioned policies are applied.

Every rule is evaluated once per document. The ledger stores the measurements behind the rules and one
`failures` bitmask, in which bit i is set when rule i fails. A policy is a mask of the rules that reject a
document, so changing a policy, comparing two, or asking what a rule costs reads the ledger and never the texts.

All measurements are row-local SQL expressions over the whole text: no shuffle, no Python in the tasks.
Texts that are null or empty have no words and fail the rule `few_words`. Other columns of the input pass
through; measurement columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.work_tables import let

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A named test on the measurements; `fails` is true for documents that break the rule."""

    name: str
    fails: Callable[[], Column]


@dataclass(frozen=True)
class Policy:
    """A version of the decision: the rules that reject a document."""

    version: str
    rules: tuple[str, ...]


#: The position of a rule is its bit in the ledger: append new rules, never reorder.
RULES = (
    Rule("few_words", lambda: F.col("n_words") < 10),
    Rule("repeated_windows", lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    Rule("symbols", lambda: 5 * F.col("n_symbols") > F.col("n_words")),
    Rule("repeated_lines", lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines")),
    Rule("capitals", lambda: 10 * F.col("n_capitals") > 3 * F.col("word_chars")),
    Rule("long_words", lambda: F.col("word_chars") > 20 * F.col("n_words")),
)
BASE_POLICY = Policy("base", ("few_words", "repeated_windows"))
STANDARD_POLICY = Policy("standard-1", ("few_words", "repeated_windows", "symbols", "repeated_lines", "capitals",
                                        "long_words"))


def mask_of(policy: Policy, rules: tuple[Rule, ...] = RULES) -> int:
    """The bitmask of the policy's rules."""
    bits = {rule.name: 1 << i for i, rule in enumerate(rules)}
    return sum(bits[name] for name in set(policy.rules))


def _covered_by_repeats(keys: Column) -> Column:
    """Number of words inside windows whose key occurs twice or more; `keys` has one key per window start."""

    def covered(ranked: Column) -> Column:
        def repeated(i: Column) -> Column:
            key = F.get(ranked, i)["key"]
            return (F.coalesce(key == F.get(ranked, i - 1)["key"], F.lit(False))
                    | F.coalesce(key == F.get(ranked, i + 1)["key"], F.lit(False)))

        at = F.filter(F.sequence(F.lit(0), F.size(ranked) - 1), repeated)
        starts = F.sort_array(F.transform(at, lambda i: F.get(ranked, i)["at"]))
        return let(starts, lambda s: F.aggregate(
            F.zip_with(s, F.slice(s, F.lit(2), F.size(s)),
                       lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n))

    ranked = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(let(ranked, covered))


def _repeat_words(words: Column) -> Column:
    def key(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    return F.when(F.size(words) > WINDOW, let(F.transform(starts, key), _covered_by_repeats)).otherwise(F.lit(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of every whole text, all bigint.

    n_words; word_chars (code points in words); n_symbols; n_lines (lines with a word); n_dup_lines (of those,
    lines equal to an earlier one); n_repeat_words (words in 5-word windows that occur twice or more, compared
    by 64-bit hash); n_capitals (letters A-Z).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    counts = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.aggregate(w, F.lit(0), lambda n, word: n + F.char_length(word)).alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words")))
    lines = let(F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != ""), lambda w: F.struct(
        F.size(w).alias("n_lines"), (F.size(w) - F.size(F.array_distinct(w))).alias("n_dup_lines")))
    measured = docs.withColumns({
        "_counts": counts, "_lines": lines,
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)), "n_capitals": F.regexp_count(whole, F.lit("[A-Z]"))})
    return measured.withColumns({
        **{name: F.col("_counts")[name].cast("bigint") for name in ("n_words", "word_chars", "n_repeat_words")},
        **{name: F.col("_lines")[name].cast("bigint") for name in ("n_lines", "n_dup_lines")},
        **{name: F.col(name).cast("bigint") for name in ("n_symbols", "n_capitals")}}).drop("_counts", "_lines")


def ledger(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with their measurements and the bitmask `failures` of the rules that they break."""
    bits = [F.when(rule.fails(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, rule in enumerate(rules)]
    return measure(docs, text).withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def kept_by(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask_of(policy, rules)).cast("bigint")) == 0


def ablations(ledger_rows: DataFrame, policies: list[Policy], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule does in each policy: one row per policy and rule of it.

    `n_failed` documents break the rule, `n_only` are rejected by it alone and would come back without it,
    `n_rejected` are rejected by the whole policy. Documents are first counted by bitmask, so at most
    2^rules rows are compared with the policies, whatever the number of documents.
    """
    spark = ledger_rows.sparkSession
    bits = [(p.version, mask_of(p, rules), rule.name, 1 << i)
            for p in policies for i, rule in enumerate(rules) if rule.name in p.rules]
    tests = spark.createDataFrame(bits, "policy string, mask bigint, rule string, bit bigint")
    patterns = ledger_rows.groupBy("failures").agg(F.count("*").alias("n"))
    hit = F.col("failures").bitwiseAND(F.col("mask"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    matched = tests.join(patterns, hit != 0, "left")
    return matched.groupBy("policy", "rule").agg(
        total(hit.bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        total(hit == F.col("bit")).alias("n_only"), total(hit != 0).alias("n_rejected"))
