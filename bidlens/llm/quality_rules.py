"""Quality rules as a ledger: every rule is evaluated once, policies are masks over the failure bits.

``quality_ledger`` measures each text and sets one bit per failed rule.  A
policy names the rules that reject a document, so a new policy version or an
ablation reads the ledger and never the texts.  Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space that separates words.
SPACE = "\\x20\\x09-\\x0D"
#: Limits of the rules, in bit order: name -> (condition over the measurements).
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
BASE = ("few_words", "repeated_words")
#: Policy versions: the rules that reject a document.
POLICIES = {"v1": BASE, "v2": tuple(RULES)}


def policy_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << k for k, name in enumerate(RULES) if name in rules)


def _sorted_windows(words: Column) -> Column:
    """Hash and position of every three-word window, sorted.

    Equal windows become neighbours, so finding repeats stays near-linear for
    very long texts.
    """
    n = F.size(words)
    window = lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")
    )
    return F.when(n >= 4, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), window)))


def quality_ledger(docs: DataFrame, id: str = "doc_id", text: str = "text", carry: str | None = None) -> DataFrame:
    """One row per input row: the id, the measurements and ``failed_bits``.

    With ``carry``, the whole input row comes along as a struct of that name,
    so that a filter needs no join.

    Null and empty texts have no words and fail ``few_words``.  Repeated rows
    and ties each get their own row; other columns are ignored.
    """
    row = [F.struct(*docs.columns).alias(carry)] if carry else []
    rest = [carry] if carry else []
    source = docs.select(*row, F.col(id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    # one pass per measurement; the word array is built once per row and read by later steps
    words = source.select(*rest, "id", "text", F.filter(F.split("text", f"[{SPACE}]+"), lambda w: w != "").alias("words"))
    windows = words.select(
        *rest,
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0).alias("lines"),
        _sorted_windows(F.col("words")).alias("windows"),
    )
    # neighbours in sorted order with equal hashes are repeats; their positions go back into text order
    beside = lambda name: F.slice(name, F.lit(2), F.greatest(F.size(name), F.lit(1)))
    pairs = F.zip_with("windows", beside("windows"), lambda a, b: F.when(a["h"] == b["h"], F.struct(a["i"].alias("a"), b["i"].alias("b"))))
    windows = windows.withColumn("repeats", F.filter(pairs, lambda p: p.isNotNull()))
    at = F.sort_array(F.array_union(F.col("repeats")["a"], F.col("repeats")["b"]))
    measured = windows.select(
        *rest,
        "id",
        "n_words",
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(at, F.array().cast("array<int>")).alias("at"),
    )
    # a window covers three words less those that the next repeated window covers too
    steps = F.zip_with("at", beside("at"), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, part: total + part)
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    # a filter above explode() can't move below it, where it would measure each text again for every use of a measure
    measured = measured.withColumn("n_repeat_words", covered).select(*rest, "id", F.explode(F.array(F.struct(*names))).alias("m")).select(*rest, "id", "m.*")
    bits = sum((F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failed_bits", bits.cast("long")).withColumnRenamed("id", id)


def apply_policy(ledger: DataFrame, version: str) -> DataFrame:
    """Add ``kept``: whether no rule of the policy version rejects the document."""
    return ledger.withColumn("kept", F.col("failed_bits").bitwiseAND(F.lit(policy_mask(POLICIES[version]))) == 0)


def passing_documents(docs: DataFrame, version: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that a policy version keeps, unchanged."""
    return apply_policy(quality_ledger(docs, id, text, carry="document"), version).where("kept").select("document.*")


def rule_ablation(ledger: DataFrame, version: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects."""
    rules = POLICIES[version]
    failed = F.col("failed_bits").bitwiseAND(F.lit(policy_mask(rules)))
    patterns = ledger.groupBy(failed.alias("bits")).agg(F.count("*").alias("n"))
    rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).alias("bit")) for r in rules]))
    hit = F.col("bits").bitwiseAND(F.col("rule.bit")) != 0
    return (
        patterns.select("bits", "n", rule.alias("rule"))
        .groupBy(F.col("rule.rule").alias("rule"))
        .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"), F.sum(F.when(F.col("bits") == F.col("rule.bit"), F.col("n")).otherwise(0)).alias("failed_alone"))
    )
