"""Quality rules whose cutoffs come with a guarantee.

Each text is measured by a few rates: symbols per word, lines that repeat
an earlier line, words in repeated passages, capital letters.  A rule
rejects a text whose rate is above a cutoff.  Cutoffs are chosen for each
stratum (language) from labelled documents: for every candidate cutoff,
an exact binomial test asks whether the true share of good documents that
it rejects can still be as large as the allowed risk.  The tests share one
error budget over all strata and rules (Bonferroni), and within a rule the
test gets only harder as the cutoff falls, so all cutoffs that pass hold at
once and the most useful of them may be taken.

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.functions.joins import bounded_broadcast
from tillroll.llm.tables import stored
from tillroll.llm.text import let, word_array

RULES = ("symbols", "duplicate_lines", "repeated_words", "capitals")
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Share of a stratum's good documents that all rules together may reject ...
RISK = 0.05
# ... and the chance, over all strata, that any chosen cutoff breaks that promise.
ERROR = 0.05
# Cutoffs tried: hundredths of each rate.
LEVELS = 100
# A good document rejected weighs as much as so many bad ones.
GOOD_WEIGHT = 3
NO_STRATUM = ""


def repeated_words(words: Column) -> Column:
    """Words inside any window of five words that occurs twice or more, the first time included.

    Windows are packed into one long each, hash above and position below,
    so a primitive sort brings equal windows together.
    """
    def repeats(w, above):
        packed = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(
            *[F.get(w, i + k) for k in range(WINDOW)]).bitwiseAND(above).bitwiseOR(i.cast("long")))

        def covered(s):
            same = lambda x, y: x.bitwiseXOR(y).bitwiseAND(above) == 0
            found = F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | ((i > 0) & same(x, F.get(s, i - 1))))
            starts = F.sort_array(F.transform(found, lambda x: x.bitwiseAND(F.bitwise_not(above))))
            return F.aggregate(starts, F.struct(F.lit(-WINDOW).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
                               lambda a, p: F.struct(p.alias("last"), (a.n + F.least(F.lit(WINDOW), p - a["last"])).alias("n")),
                               lambda a: a.n)

        return F.when(F.size(w) > WINDOW, let(F.sort_array(packed), covered)).otherwise(F.lit(0).cast("long"))

    # All bits above those that the last position needs.
    above = lambda w: F.bitwise_not(F.pow(F.lit(2.0), F.length(F.bin(F.size(w)))).cast("long") - 1)
    return let(words, lambda w: let(above(w), lambda bits: repeats(w, bits)))


def measures(text: str = "text") -> dict[str, Column]:
    """Counts of a text by name; a null text counts as an empty one."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w):
        return F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        repeated_words(w).alias("n_repeat_words"))

    def of_lines(found):
        return F.struct(F.size(found).cast("long").alias("n_lines"),
                        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"))

    return {"words": let(word_array(F.col(text)), of_words), "lines": let(lines, of_lines),
            "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_capitals": F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long")}


def measure(documents: DataFrame, keep: list[Column]) -> DataFrame:
    """The columns ``keep``, then the stratum, the counts, and each rule's rate in hundredths (at most 100)."""
    counted = documents.select(*keep, F.coalesce("lang", F.lit(NO_STRATUM)).alias("stratum"),
                               *[c.alias(name) for name, c in measures().items()])
    kept = counted.columns[:len(keep)]
    flat = counted.select(*kept, "stratum", "words.*", "lines.*", "n_symbols", "n_capitals")
    rate = lambda part, whole: F.least(F.lit(LEVELS), F.coalesce(F.ceil(LEVELS * F.try_divide(part, whole)), F.lit(0))).cast("int")
    rates = {"symbols": rate(F.col("n_symbols"), F.col("n_words")), "duplicate_lines": rate(F.col("n_dup_lines"), F.col("n_lines")),
             "repeated_words": rate(F.col("n_repeat_words"), F.col("n_words")), "capitals": rate(F.col("n_capitals"), F.col("word_chars"))}
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return flat.select("*", *[rates[r].alias(r) for r in RULES], failed.alias("base_failed"))


def log_factorial(x: Column) -> Column:
    """ln x! by Stirling's series, taken seven steps up, where it is exact to about 1e-10."""
    z = x + 8.0
    above = math.prod([x + float(k) for k in range(2, 8)], start=x + 1.0)
    return ((z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
            + 1 / (1260 * z * z * z * z * z) - F.log(above))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X of Binomial(n, p); 1 where k is not below the mean.

    The largest term comes from factorials and the others from it, downwards;
    terms further than 12 standard deviations add nothing a double can hold.
    """
    k, n = k.cast("double"), n.cast("double")
    top = log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    reach = F.least(k, F.ceil(12 * F.sqrt(n * p * (1 - p))) + 60).cast("int")
    down = lambda a, i: (k - i + 1) * (1 - p) / ((n - k + i) * p) * a.term
    below = F.aggregate(F.when(reach > 0, F.sequence(F.lit(1), reach)).otherwise(F.array().cast("array<int>")),
                        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
                        lambda a, i: F.struct(down(a, i).alias("term"), (a.total + down(a, i)).alias("total")), lambda a: a.total)
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(top) * below)


def choose_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``stratum`` and one column for each rule: the level above which texts are rejected (null: no rule).

    ``measured`` comes from :func:`measure` with ``doc_id`` kept.  Labels
    that are null or contradict each other for one id are left out.  Of the
    cutoffs that pass the test, the one with the most bad documents
    rejected, less ``GOOD_WEIGHT`` for each good one, is taken, and none if
    that is not above zero.
    """
    labels = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("_most")) \
        .filter("good = _most").select("doc_id", "good")
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("level")) for r in RULES])).alias("r")
    counts = measured.select("doc_id", "stratum", *RULES).join(labels, "doc_id").select("stratum", "good", rules) \
        .groupBy("stratum", "r.rule", "r.level").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    counts = stored(counts, "rule-levels")
    tests = max(1, counts.select("stratum", "rule").distinct().count())
    every = W.partitionBy("stratum", "rule")
    above = every.orderBy(F.desc("level")).rowsBetween(W.unboundedPreceding, -1)
    tried = counts.select("stratum", "rule", "level", F.sum("good").over(every).alias("all_good"),
                          F.coalesce(F.sum("good").over(above), F.lit(0)).alias("good"),
                          F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("bad"))
    gain = F.col("bad") - GOOD_WEIGHT * F.col("good")
    passed = tried.filter((gain > 0) &
                          (binomial_tail(F.col("good"), F.col("all_good"), risk / len(RULES)) <= error / tests))
    best = passed.groupBy("stratum", "rule").agg(F.max_by("level", F.struct(gain, "level")).alias("cutoff"))
    return best.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff")) \
        .select("stratum", *[F.col(r).alias(f"max_{r}") for r in RULES])


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: false for texts that fail the base rules or are above a cutoff of their stratum."""
    # One number instead of a conjunction, parts of which would be pushed down and measure every text again.
    faults = F.greatest(F.col("base_failed").cast("int"), *[F.coalesce(F.col(r) > F.col(f"max_{r}"), F.lit(False)).cast("int") for r in RULES])
    return measured.join(bounded_broadcast(cutoffs), "stratum", "left").withColumn("kept", faults == 0).drop(*cutoffs.columns[1:])


def document_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each row of ``documents``: its counts, rates and whether the rules keep it."""
    measured = stored(measure(documents, [F.col("doc_id")]), "rule-measures")
    return judge(measured, stored(choose_cutoffs(measured, labels), "rule-cutoffs"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, unchanged.

    Texts are measured twice, once to choose the cutoffs and once to apply
    them in place, so that no text has to be shuffled.
    """
    cutoffs = stored(choose_cutoffs(measure(documents, [F.col("doc_id")]), labels), "rule-cutoffs")
    rows = measure(documents.select(F.struct("*").alias("row"), "text", "lang"), [F.col("row")])
    return judge(rows, cutoffs).filter("kept").select("row.*")
