"""Rule-based quality filter kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule; policies are named sets of rules applied to the
bits later, so a changed policy or an ablation never reads the texts again.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from linkledger.llm.tokens import SPACES
from linkledger.sources.tables import read_table

# Rule name -> condition on the measurements under which a document fails it.
# The position of a rule is its bit, so new rules are added at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 4 * n_lines",
    "stutter": "10 * n_stutter > 3 * n_words",
    "capitals": "2 * n_capitals > word_chars",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

# Policy version -> the rules that reject a document under it.
POLICIES = {
    "v1": ["too_few_words", "repeated_passages"],
    "v2": list(RULES),
}


def policy_mask(version: str) -> int:
    """The bits of the rules that a policy applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def _removed(text: str, pattern: str) -> Column:
    """Number of characters of ``text`` that match a one-character pattern."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def measurements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 *others: str) -> DataFrame:
    """Counts per document that the rules are written in, beside ``others``.

    ``n_repeat_words`` counts the words covered by runs of five words that
    occur more than once in the text: run hashes are sorted with their
    positions, so equal runs are neighbours, and each repeated run adds the
    words that the one before it doesn't cover. Only texts in which some run
    repeats take that path.
    """
    base = docs.select(F.col(id_col).alias("doc_id"), *others,
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    words = base.select(
        "doc_id", *others, "text",
        F.transform(F.array_remove(F.split("text", SPACES), ""), lambda w: F.xxhash64(w)).alias("h"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = words.select(
        "doc_id", *others, "h",
        F.size("h").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
        _removed("text", r"[#*$%&|<>]").alias("n_symbols"),
        _removed("text", r"[A-Z]").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("h", lambda w, i: (i > 0) & (w == F.get("h", i - 1)))).cast("long")
        .alias("n_stutter"),
        F.when(F.size("h") >= 5, F.transform(
            F.slice("h", 1, F.greatest(F.size("h") - 4, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("h", i + 1), F.get("h", i + 2),
                                    F.get("h", i + 3), F.get("h", i + 4))))
        .otherwise(F.array().cast("array<bigint>")).alias("runs"))
    kept = [c for c in counted.columns if c not in ("h", "runs")]
    repeating = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = counted.select(*kept, F.when(repeating, F.sort_array(F.transform(
        "runs", lambda r, i: F.struct(r.alias("r"), i.alias("i"))))).alias("s"))
    same = lambda x, other: F.coalesce(x["r"] == other["r"], F.lit(False))
    starts = placed.select(*kept, F.sort_array(F.transform(
        F.filter("s", lambda x, i: same(x, F.get("s", i - 1)) | same(x, F.get("s", i + 1))),
        lambda x: x["i"])).alias("p"))
    covered = F.size("p") + F.aggregate(
        F.transform("p", lambda x, i: F.least(
            F.coalesce(F.get("p", i + 1) - x, F.lit(5)), F.lit(5)) - 1),
        F.lit(0), lambda total, x: total + x)
    return starts.select(*kept, F.when(F.col("p").isNotNull(), covered)
                         .otherwise(0).cast("long").alias("n_repeat_words"))


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   *others: str) -> DataFrame:
    """Measurements and failure bits of every document, one row per input row.

    A null text counts as empty. Null ids and repeated rows are judged like
    any other row. Of the other columns only those in ``others`` come along.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measurements(docs, id_col, text_col, *others).withColumn("failed", failed.cast("long"))


def apply_policy(ledger: DataFrame, version: str) -> DataFrame:
    """Add ``kept``: whether a document fails none of the policy's rules."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy_mask(version))) == 0)


def passing(docs: DataFrame, version: str = "v2", id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """The documents that a policy keeps, with all their columns."""
    whole = docs.select(id_col, text_col, F.struct(*docs.columns).alias("whole_row"))
    judged = apply_policy(quality_ledger(whole, id_col, text_col, "whole_row"), version)
    # The row number ties the filter to this place: pushed below the
    # measurements, it would repeat their expressions many times over.
    return (judged.withColumn("place", F.monotonically_increasing_id())
            .filter("kept and place >= 0").select("whole_row.*"))


def ablation(ledger: DataFrame) -> DataFrame:
    """Per policy and rule: documents that fail the rule, and those that only
    this rule rejects, which the policy would keep without it."""
    patterns = ledger.groupBy("failed").count()
    names = list(RULES)
    cases = [F.struct(F.lit(version).alias("policy"), F.lit(rule).alias("rule"),
                      F.lit(1 << names.index(rule)).cast("long").alias("bit"),
                      F.lit(policy_mask(version)).cast("long").alias("mask"))
             for version, rules in POLICIES.items() for rule in rules]
    hit = F.col("failed").bitwiseAND(F.col("mask"))
    zero = F.lit(0).cast("long")
    return (patterns.select("failed", "count", F.inline(F.array(*cases)))
            .groupBy("policy", "rule")
            .agg(F.sum(F.when(hit.bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(zero))
                 .alias("n_failed"),
                 F.sum(F.when(hit == F.col("bit"), F.col("count")).otherwise(zero))
                 .alias("n_only_this")))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of the whole ``documents`` table with the verdict of the
    current policy; ``base_failed`` is the verdict of the first one."""
    ledger = quality_ledger(read_table(spark, root, "documents"))
    base = F.col("failed").bitwiseAND(F.lit(policy_mask("v1"))) != 0
    return apply_policy(ledger, "v2").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "failed", "n_lines", "n_stutter", "n_capitals")
