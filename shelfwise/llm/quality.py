"""Document quality by weak supervision.

Simple rules vote *good* or *bad* or abstain.  Nobody says how reliable they are:
expectation-maximisation estimates each rule's accuracy and the share of good
documents from how the votes agree, and a document stays if its posterior
probability of being good is high enough.  One odd rule cannot reject a document
that the others support.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import materialise

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Votes: share measured, at least this is bad, at most this is good.
RULES = {
    "symbols": ("n_symbols / word_chars", 0.10, 0.03),
    "repeated_words": ("n_repeat_words / n_words", 0.50, 0.15),
    "repeated_lines": ("n_dup_lines / n_lines", 0.30, 0.05),
    "capitals": ("n_capitals / word_chars", 0.40, 0.15),
    "long_words": ("word_chars / n_words", 15.0, 10.0),
    "few_words": ("20 / n_words", 0.5, 0.2),
}


def _size_without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def measure(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of each text that the rules use; null counts as empty.

    Repeated words are found by sorting the hashes of all three-word windows with
    their positions packed into the low bits.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = F.translate(text, SPACES[1:], " " * (len(SPACES) - 1))
    table = documents.select(F.col(id_col).alias("id"), text.alias("text"),
                             F.filter(F.split(plain, " "), lambda w: w != "").alias("words"))
    table = table.withColumn("bits", F.ceil(F.log2(F.size("words") + F.lit(2))).cast("int"))
    words, bits = F.col("words"), F.col("bits")
    table = table.withColumn("windows", F.sort_array(F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.call_function("shiftleft", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), bits)
        .bitwiseOR(i.cast("long")))))
    windows = F.col("windows")

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(F.call_function("shiftright", a, bits) == F.call_function("shiftright", b, bits), F.lit(False))

    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    table = table.withColumn("places", F.sort_array(F.transform(
        F.filter(windows, lambda x, i: same(x, F.get(windows, i + 1)) | same(x, F.get(windows, i - 1))),
        lambda x: x.bitwiseAND(low))))
    places = F.col("places")
    covered = F.aggregate(F.transform(places, lambda p, i: F.least(F.lit(3).cast("long"),
                                                                 F.coalesce(F.get(places, i + 1) - p, F.lit(3).cast("long")))),
                          F.lit(0).cast("long"), lambda total, x: total + x)
    table = table.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: _size_without(line, SPACES) > 0))
    return table.select(
        "id", F.size("words").cast("long").alias("n_words"),
        _size_without(F.col("text"), SPACES).cast("long").alias("word_chars"),
        (F.char_length("text") - _size_without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", r"\p{Lu}", ""))).cast("long").alias("n_capitals"))


def vote(measured: DataFrame) -> DataFrame:
    """Add ``votes``: 1 good, -1 bad, 0 abstains, in the order of ``RULES``."""
    def one(share: str, bad: float, good: float) -> Column:
        part, whole = share.split(" / ")
        part, whole = (F.expr(x).cast("double") for x in (part, whole))
        value = F.try_divide(part, whole)
        return F.when(value >= bad, -1).when(value <= good, 1).otherwise(0)
    return measured.withColumn("votes", F.array(*(one(*rule) for rule in RULES.values())))


#: For each vote, how often a good and a bad document get it before anything is learned.
START = {1: (0.80, 0.70), -1: (0.003, 0.50)}

#: Rules are written so that they blame at most this share of good documents.
MOST_BLAMED = 0.005


def _posterior(prior: float, chances: list[dict[int, tuple[float, float]]]) -> Column:
    """P(good | votes) from log odds; an abstaining rule says nothing."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for k, chance in enumerate(chances):
        said = F.col("votes")[k]
        weight = {v: math.log(good / bad) for v, (good, bad) in chance.items()}
        odds = odds + F.when(said == 1, weight[1]).when(said == -1, weight[-1]).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def learn_accuracies(votes: DataFrame, rounds: int = 12) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Share of good documents, and how often good and bad ones get each vote, by expectation-maximisation.

    Works on the count of each vote pattern, at most 3 ** rules rows.  Every
    estimate starts from ten documents that behave as in ``START``.
    """
    patterns = materialise(votes.groupBy("votes").count(), "vote-patterns")
    prior, chances = 0.85, [dict(START) for _ in RULES]
    for _ in range(rounds):
        good, weight = _posterior(prior, chances), F.col("count").cast("double")
        sums = [F.sum(weight * good), F.sum(weight * (1 - good))]
        for k in range(len(RULES)):
            for said in START:
                sums += [F.sum(F.when(F.col("votes")[k] == said, weight * part)) for part in (good, 1 - good)]
        n_good, n_bad, *rest = (x or 0.0 for x in patterns.agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first())
        prior = (n_good + 8.5) / (n_good + n_bad + 10)
        found = iter(rest)
        chances = [{said: (min((next(found) + 10 * start[0]) / (n_good + 10), MOST_BLAMED if said < 0 else 1.0),
                           (next(found) + 10 * start[1]) / (n_bad + 10))
                    for said, start in START.items()} for _ in RULES]
    return prior, chances


def judge_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Measured counts, votes, ``quality`` (posterior) and ``good`` for each row.

    Rows are judged one by one, so repeated rows and null ids are kept.  A null or
    empty text has no shares to judge but too few words.
    """
    votes = materialise(vote(measure(documents, id_col, text_col)), "quality-votes")
    quality = _posterior(*learn_accuracies(votes))
    return votes.withColumn("quality", quality).withColumn("good", F.col("quality") >= least)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts, the fixed limits on length and repetition, and the verdict."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "quality")
