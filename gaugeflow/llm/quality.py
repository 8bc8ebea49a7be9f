"""Quality rules for documents, kept in a ledger of failure bits.

Every rule is evaluated once. The ledger stores what was measured and one bit for each failed
rule. A policy is a set of rules with a version; applying another one, or asking what each rule
of a policy contributes, reads the ledger and never the texts again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.expressions import SPACE, let, replaced, words_of

#: Rules in the order of their bits: a document fails where the condition holds.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars > 15 * n_words or word_chars < 2 * n_words",
}


class Policy(NamedTuple):
    """A version of the rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard", tuple(RULES))


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur twice or more in the text."""
    least = F.lit(5)

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        equal = let(placed, lambda s: F.flatten(F.zip_with(
            s, F.slice(s, 2, F.size(s)),
            lambda a, b: F.when(a["x"] == b["x"], F.array(a["i"], b["i"]))
            .otherwise(F.array().cast("array<int>")))))
        return F.aggregate(
            F.sort_array(F.array_distinct(equal)), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda sofar, i: F.struct((i + least).alias("end"),
                                      (sofar["n"] + F.least(least, i + least - sofar["end"])).alias("n")),
            lambda sofar: sofar["n"])

    def windows(h: Column) -> Column:
        n = F.size(h)
        two = let(F.zip_with(h, F.slice(h, 2, n), lambda a, b: F.xxhash64(a, b)),
                   lambda p: F.zip_with(p, F.slice(p, 3, n), lambda a, b: F.xxhash64(a, b)))
        return F.zip_with(F.slice(two, 1, n - 4), F.slice(h, 5, n), lambda a, b: F.xxhash64(a, b))

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > 5, let(let(hashes, windows), count)).otherwise(0)


def ledger(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep`` with the measurements of each whole text and ``failures``, a bit per rule.

    Words are separated by ASCII white space. A null or empty text has no words, and fails the
    rule on few words only. Repeated rows are measured each on its own.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    counted = let(words_of(content), lambda w: F.struct(F.size(w).alias("n_words"),
                                             _repeated_words(w).alias("n_repeat_words")))
    listed = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (
        F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    measured = docs.select(
        *keep, counted.alias("_words"), listed.alias("_lines"),
        F.length(replaced(content, SPACE)).cast("long").alias("word_chars"),
        (F.length(content) - F.length(replaced(content, "#*$%&|<>"))).cast("long")
        .alias("n_symbols"))
    nested = [F.col(x).cast("long").alias(x.split(".")[1]) for x in (
        "_words.n_words", "_lines.n_lines", "_lines.n_dup_lines", "_words.n_repeat_words")]
    measured = measured.select(*keep, "word_chars", "n_symbols", *nested)
    bits = [F.when(F.expr(rule), 1 << k).otherwise(0) for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger_rows: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """What each rule of a policy does: ``version, rule, failed, failed_alone``.

    ``failed_alone`` counts the documents that would pass without this rule. Rows are first
    counted by their failure bits, so only a few combinations are compared with the rules.
    """
    counts = ledger_rows.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")
                                 ).agg(F.count("*").alias("rows"))
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                      for k, rule in enumerate(RULES) if rule in policy.rules))
    each = counts.select("bits", "rows", F.inline(rules))
    return (each.groupBy(F.lit(policy.version).alias("version"), "rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("rows")).otherwise(0))
        .alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("rows")).otherwise(0))
        .alias("failed_alone")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of every document under the standard policy."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return ledger(docs, keep=("doc_id",)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"), "n_lines", "failures")
