"""Group spelling variants: words of a corpus that differ by one letter.

Candidates come from asymmetric chunks.  One word of a pair is cut into two
disjoint chunks, and one edit leaves one of them whole.  The other word gives
its positional grams of the same length, for partners one letter shorter, as
long and one letter longer; since lengths differ by one at most, a chunk that
survived lies at its own place or one further.  An equality join brings both
together, and the edit distance confirms each pair.

Where very many words share a chunk, the rest of the word is cut again, so that
the key covers more and more of it.  In the end the key is all but one letter,
and every list is as short as the alphabet allows.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.session import materialize, materialize_only

#: What counts as a letter: ASCII and Latin-1 letters.
RUN = "[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Pairs that one key may give before its words are cut further.
PAIRS = 100_000


def count_words(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n``: runs of letters with A-Z in lower case, and how often each occurs in all texts.

    Shorter words and rarer ones are left out.  Null and empty texts have none.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(RUN), F.lit(0))).alias("run"))
    words = runs.where(F.length("run") >= least_length).select(F.translate("run", _UPPER, _UPPER.lower()).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _key(level: int) -> Column:
    """Hash of a word without its piece number ``hole`` of ``2 ** level``, as a partner of ``length`` letters is cut."""
    begin = F.floor(F.col("hole") * F.col("length") / 2**level).cast("int")
    end = F.floor((F.col("hole") + 1) * F.col("length") / 2**level).cast("int") + F.length("word") - F.col("length")
    return F.xxhash64("length", "hole", F.substring("word", F.lit(1), begin), F.substring("word", end + 1, F.length("word")))


def near_pairs(words: DataFrame, word: str = "word") -> DataFrame:
    """``word, near``: every ordered pair of distinct words with one letter inserted, deleted or replaced."""
    words = words.select(F.col(word).alias("word"))
    holes = F.explode(F.array(F.lit(0), F.lit(1))).alias("hole")
    chunks = words.select("word", F.length("word").alias("length"), holes)
    around = F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: F.length("word") + d)).alias("length")
    grams = words.select("word", around).select("word", "length", holes)
    longest = words.agg(F.max(F.length("word")).alias("n")).first()["n"] or 1
    found, level = None, 1
    while True:
        chunks, grams = chunks.withColumn("key", _key(level)), grams.withColumn("key", _key(level))
        crowded = None
        if 2**level < longest:
            counts = chunks.groupBy("key").agg(F.count("*").alias("c")).join(grams.groupBy("key").agg(F.count("*").alias("g")), "key")
            crowded = materialize(counts.where(F.col("c") * F.col("g") > PAIRS).select("key"), "crowded")
            crowded = None if crowded.isEmpty() else crowded
        left, right = chunks, grams
        if crowded is not None:
            left, right = (side.join(crowded, "key", "left_anti") for side in (chunks, grams))
        pairs = left.select("key", "word").join(right.select("key", F.col("word").alias("near")), "key")
        pairs = pairs.where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near")
        found = pairs if found is None else found.unionByName(pairs)
        if crowded is None:
            return found.distinct()
        halves = F.explode(F.array(F.col("hole") * 2, F.col("hole") * 2 + 1)).alias("hole")
        chunks, grams = (
            materialize(side.join(crowded, "key", "left_semi").select("word", "length", halves), "crowded-words") for side in (chunks, grams)
        )
        level += 1


def spelling_variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``word, n``.

    A word's form is the most frequent word that differs from it by one letter
    (on a tie the first in code-point order), if it occurs at least ``ratio``
    times as often, else null.  ``root`` follows the forms to the last one and
    is the word itself without a form.  ``n_near`` counts the words one letter
    away.  Words must be distinct; rows with a null word are left out.
    """
    if ratio < 2:
        raise ValueError("a form must occur at least twice as often as its variant")
    spark = counts.sparkSession
    counts = materialize(counts.where("word is not null").select("word", "n"), "words")

    def with_forms() -> DataFrame:
        near = near_pairs(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
        rows = counts.join(best, "word", "left")
        form_n = -F.col("best.less")
        common = form_n >= ratio * F.col("n")
        return rows.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, form_n).alias("form_n"))

    words = materialize_only(spark, "forms", with_forms)
    # each form is `ratio` times as frequent, so chains are short, and every step doubles how far a row has followed its own
    most = words.agg(F.max("n").alias("n")).first()["n"] or 1
    steps = max(1, int(log(most, ratio))).bit_length()
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
