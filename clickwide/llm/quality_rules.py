"""Quality rules whose cutoffs are certified to refuse few good texts.

Each rule refuses a text when a ratio is over a cutoff. Labelled good texts show how many
of them a cutoff would refuse; only cutoffs whose true rate of false refusals is below the
allowed risk, by an exact binomial test corrected for the number of tests, are used.
Everything here runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwide.session import checkpoint_root

SYMBOLS = "#*$%&|<>"
#: Words in the windows whose repeats are counted.
REPEATED = 5
CUTOFFS = (0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5)
#: Most strata whose cutoffs are sent to every task; for more, the texts are shuffled by stratum.
MAX_SENT = 100_000


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts for every row of ``docs``, from its whole text.

    Returns doc_id, stratum (the language, '' for null), n_words, word_chars, n_symbols,
    n_lines and n_dup_lines (lines with a word; those equal to an earlier one) and
    n_repeat_words (words in 5-word windows that the text holds twice or more). A null text
    counts as empty. Words are runs of anything but ASCII white space.
    """
    text = F.coalesce("text", F.lit(""))
    plain = text
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    spaces = r"[\x20\x09-\x0D]+"
    split = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("stratum"),
        (F.octet_length(text) - F.octet_length(plain)).cast("long").alias("n_symbols"),
        F.array_remove(F.split(text, spaces), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = split.select(
        "doc_id", "stratum", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    last = F.size("hashes") - (REPEATED - 1)
    windows = hashed.withColumn("windows", F.when(last >= 2, F.transform(
        F.sequence(F.lit(0), last - 1), lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(REPEATED))))).otherwise(
        F.array().cast("array<bigint>"))).drop("hashes")
    # Only texts with a repeat need their windows in order.
    ordered = windows.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))).drop("windows")
    again = ordered.withColumn("again", F.sort_array(F.transform(F.filter(
        "ordered", lambda x, j: (F.get("ordered", j - 1)["hash"] == x["hash"]) | (F.get("ordered", j + 1)["hash"] == x["hash"])),
        lambda x: x["at"]))).drop("ordered")
    covered = F.aggregate(
        F.transform("again", lambda at, j: F.least(F.lit(REPEATED), F.coalesce(F.get("again", j + 1) - at, F.lit(REPEATED)))),
        F.lit(0), lambda total, n: total + n)
    return again.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("again")


def ratios() -> dict[str, Column]:
    """What the rules look at, by name."""
    return {
        "symbols": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeats": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    }


def binomial_at_most(x: Column, n: Column, p: Column) -> Column:
    """The exact probability of ``x`` or fewer successes in ``n`` trials, summed in logs."""
    odds = F.log(p / (1 - p))
    none = n * F.log1p(-p)
    start = F.struct(none.alias("term"), none.alias("total"))

    def add(state, k):
        term = state["term"] + F.log((n - k + 1) / k) + odds
        high, low = F.greatest(term, state["total"]), F.least(term, state["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    counts = F.when(x >= 1, F.sequence(F.lit(1).cast("long"), x)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(counts, start, add, lambda state: state["total"]))


def certified_cutoffs(measures: DataFrame, good: DataFrame, risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """The lowest certified cutoff of every rule, as (stratum, symbols, dup_lines, repeats).

    ``good`` has the doc_id of texts labelled good. With probability 1 - ``doubt`` all used
    cutoffs together refuse less than ``risk`` of the good texts in each stratum. The rules
    share the risk evenly, and the tests of all strata, rules and cutoffs share the doubt.
    A rule without a certified cutoff is null, that is, unused.
    """
    rules = ratios()
    held = measures.join(good.select("doc_id").distinct(), "doc_id", "left_semi")
    counts = held.groupBy("stratum").agg(F.count("*").alias("n"), *(
        F.count_if(ratio > cutoff).alias(f"{name}_{k}") for name, ratio in rules.items() for k, cutoff in enumerate(CUTOFFS)))
    tests = counts.select("stratum", "n", F.inline(F.array(*(
        F.struct(F.lit(name).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"{name}_{k}").alias("refused"))
        for name in rules for k, cutoff in enumerate(CUTOFFS)))))
    share = risk / len(rules)
    strata = counts.agg(F.count("*").alias("strata"))
    passed = tests.join(F.broadcast(strata)).where(F.col("refused") < F.col("n") * share).where(
        binomial_at_most(F.col("refused"), F.col("n"), F.lit(share)) <= doubt / (F.col("strata") * len(rules) * len(CUTOFFS)))
    return passed.groupBy("stratum").agg(*(F.min(F.when(F.col("rule") == name, F.col("cutoff"))).alias(name) for name in rules))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, risk: float = 0.02) -> DataFrame:
    """Measure and judge every row of ``docs`` (doc_id, text, lang).

    Returns doc_id and the counts of ``text_measures`` with base_failed (under 10 words, or
    over a fifth of them repeated) and kept: false if base_failed or if a certified rule of
    the text's language refuses it. Labels are ``labels.quality``; without enough of them
    only the base rules apply. Repeated rows are judged one by one.
    """
    checkpoint_root(docs.sparkSession)
    measures = text_measures(docs).checkpoint()
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measures = measures.withColumn("base_failed", base)
    cutoffs = certified_cutoffs(measures.where(~base), labels.where("quality = 1"), risk).checkpoint()
    if cutoffs.count() <= MAX_SENT:
        cutoffs = F.broadcast(cutoffs)
    rules = ratios()
    refused = F.lit(False)
    for name, ratio in rules.items():
        refused = refused | F.coalesce(ratio > F.col(f"cutoffs.{name}"), F.lit(False))
    return measures.join(cutoffs.alias("cutoffs"), "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~refused).alias("kept"))
