"""Document quality by rules that vote, weighed by how far they agree.

Each rule votes good, bad or abstains. No rule decides alone: expectation
maximisation estimates from the votes of all documents how often each rule
gives each vote on good and on bad documents, and a document is kept if its
posterior probability of being good is at least one half. A fixed base check
for short and repetitive texts comes first.

All of it runs in Spark's own functions. The text is read once, no step moves
it, and the estimation works on the table of vote patterns, which has at most
3 ** number of rules rows. Equal three-word windows are found by their 64-bit
hashes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import documents, staged, words

SYMBOLS = r"[#*$%&|<>]"
SENTENCE_END = r"[.!?](?=[\x20\x09-\x0D]|$)"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

GOOD, ABSTAIN, BAD = 1, 0, -1

# For each rule a measure per document, the range of it that speaks for a good
# text, and the range outside of which the text is bad. Between them it abstains.
RULES = {
    "symbols": ("n_symbols / n_words", (0.0, 0.02), (0.0, 0.1)),
    "symbol_runs": ("n_symbol_runs / n_words", (0.0, 0.02), (0.0, 0.2)),
    "repeated_words": ("n_repeat_words / n_words", (0.0, 0.15), (0.0, 0.3)),
    "repeated_lines": ("n_dup_lines / n_lines", (0.0, 0.1), (0.0, 0.4)),
    "word_length": ("word_chars / n_words", (3.5, 7.0), (2.5, 10.0)),
    "sentence_ends": ("n_sentence_ends / n_words", (0.02, 0.25), (0.01, 0.4)),
}

TOLERANCE = 1e-4
SMOOTHING = 1.0
START_ACCURACY = 0.8
START_GOOD_SHARE = 0.8


def _hash_pair(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _same_window(a: Column, b: Column) -> Column:
    return F.coalesce(a["window"] == b["window"], F.lit(False))


def _count(pattern: str) -> Column:
    return F.regexp_count("body", F.lit(pattern)).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and counts over the whole text of every row; a NULL text has no words."""
    w, windows, order, starts = F.col("w"), F.col("windows"), F.col("in_order"), F.col("starts")
    hashes, last = F.col("hashes"), F.greatest(F.size("hashes") - 2, F.lit(0))
    first, second, third = (F.slice(hashes, F.lit(i), last) for i in (1, 2, 3))
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body")).withColumn("w", words(F.col("body")))
    found = found.withColumn("lines", F.filter(F.split("body", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")))
    found = found.withColumn("hashes", F.transform(w, lambda word: F.xxhash64(word)))
    found = found.withColumn("windows", F.zip_with(F.zip_with(first, second, _hash_pair), third, _hash_pair))
    # Only texts with a repeated window pay for sorting their windows.
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    found = found.withColumn("in_order", F.when(repeats, F.sort_array(
        F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))))))
    found = found.withColumn("starts", F.sort_array(F.transform(F.filter(
        order, lambda at, i: _same_window(at, F.get(order, i + 1)) | _same_window(at, F.get(order, i - 1))), lambda at: at["start"])))
    covered = F.aggregate(F.transform(starts, lambda at, i: F.least(F.lit(3), F.get(starts, i + 1) - at)),
                          F.lit(0).cast("long"), lambda total, width: total + width)
    return found.select(
        "doc_id", F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"), _count(SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        _count(SYMBOLS + "+").alias("n_symbol_runs"), _count(SENTENCE_END).alias("n_sentence_ends"))


def fails_base_check() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def rule_vote(measure: str, good: tuple[float, float], fair: tuple[float, float]) -> Column:
    """GOOD inside the good range, BAD outside the fair one, else ABSTAIN; a text without words gets ABSTAIN."""
    value = F.when(F.col("n_words") > 0, F.expr(measure))
    return (F.when(value.between(*good), GOOD).when(~value.between(*fair), BAD).otherwise(ABSTAIN)).cast("int")


def _log_odds(good_share: float, given: dict[tuple[str, int], tuple[float, float]], rules: list[str]) -> Column:
    """Log odds that a document is good, from its votes and each vote's probability on good and bad documents."""
    odds = F.lit(math.log(good_share / (1 - good_share)))
    for rule in rules:
        weight = {v: math.log(given[rule, v][0] / given[rule, v][1]) for v in (GOOD, ABSTAIN, BAD)}
        odds = odds + F.when(F.col(rule) == GOOD, weight[GOOD]).when(F.col(rule) == BAD, weight[BAD]).otherwise(
            weight[ABSTAIN])
    return odds


def _posterior(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def vote_model(spark: SparkSession, votes: DataFrame, rules: list[str]) -> Column:
    """The posterior probability of a good document as a column over votes.

    votes has one column per rule. The estimation starts from rules that are
    right in START_ACCURACY of their votes and stops when no probability moves
    by more than TOLERANCE; the likelihood rises in every step, so it ends.
    Without rows the starting values stay.
    """
    patterns = staged(spark, votes.groupBy(*rules).count().coalesce(1), "vote_patterns")
    right, wrong = START_ACCURACY * 0.8, (1 - START_ACCURACY) * 0.8
    share = START_GOOD_SHARE
    given = {(r, v): p for r in rules for v, p in ((GOOD, (right, wrong)), (ABSTAIN, (0.2, 0.2)), (BAD, (wrong, right)))}
    good = F.col("count") * F.col("good")
    sums = [F.sum("count").alias("all"), F.sum(good).alias("good")]
    for rule, vote in given:
        cast = F.col(rule) == vote
        sums += [F.sum(F.when(cast, good).otherwise(0.0)).alias(f"{rule} {vote} good"),
                 F.sum(F.when(cast, F.col("count")).otherwise(0)).alias(f"{rule} {vote} all")]
    while True:
        row = patterns.withColumn("good", _posterior(_log_odds(share, given, rules))).agg(*sums).first()
        if not row["all"]:
            break
        n_good, n_bad = row["good"], row["all"] - row["good"]
        new_share = (n_good + SMOOTHING) / (row["all"] + 2 * SMOOTHING)
        new = {}
        for rule, vote in given:
            of_good, of_all = row[f"{rule} {vote} good"], row[f"{rule} {vote} all"]
            new[rule, vote] = ((of_good + SMOOTHING) / (n_good + 3 * SMOOTHING),
                               (max(of_all - of_good, 0.0) + SMOOTHING) / (n_bad + 3 * SMOOTHING))
        moved = max(abs(new_share - share), *(abs(a - b) for k in given for a, b in zip(new[k], given[k])))
        share, given = new_share, new
        if moved <= TOLERANCE:
            break
    return _posterior(_log_odds(share, given, rules))


def judge_quality(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of docs with its counts, votes, posterior and verdict.

    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words: see
    text_measures. base_failed: fewer than MIN_WORDS words, or more than
    MAX_REPEAT_PERCENT percent of them in repeated three-word windows. kept is
    false for these, else whether good_probability is at least one half. NULL
    and empty texts fail the base check. Documents that fail it take no part
    in the estimation. Only doc_id and text are read.
    """
    measured = text_measures(docs).withColumn("base_failed", fails_base_check())
    votes = staged(spark, measured.withColumns({name: rule_vote(*rule) for name, rule in RULES.items()}), "votes")
    good = vote_model(spark, votes.where("NOT base_failed").select(*RULES), list(RULES))
    return (votes.withColumn("good_probability", good)
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "good_probability", *RULES))


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of docs whose text is kept; rows without doc_id can't be told apart and go."""
    return docs.join(judge_quality(spark, docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    return judge_quality(spark, documents(spark, base))
