"""Allow or block URLs: by a list of host and path rules, and by token combinations mined from labelled URLs.

A list rule such as ``example.com/en/`` fits its host and all subdomains where
the path starts with the rule's; of several that fit, the longest decides.

URLs that no list rule fits are judged by association rules.  FP-growth finds
the token combinations that are frequent among labelled URLs; a combination
becomes a rule if nearly all its URLs have the same label and no part of it
says so as surely.  Each rule is posted under its rarest token, so a URL meets
only the rules posted under its own tokens.  URLs with equal tokens are judged
once.  Without a matching rule a URL is allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.joins import bounded_broadcast
from tillroll.llm.tables import stored

MIN_SUPPORT = 0.001
# A combination seen in fewer URLs says nothing, however few URLs are labelled.
MIN_URLS = 20
MIN_CONFIDENCE = 0.9
# Words next to the top-level domain, and directories from the root, that become tokens.  Frequent
# combinations can be as many as the subsets of a URL's tokens, so their number has to stay small.
HOST_WORDS = 6
DIRECTORIES = 2

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    found = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """Struct ``(length, rule, verdict)`` of the longest of ``(rule, verdict)`` that fits, or null.

    Each rule is a host followed by the start of a path.  They are compared
    with every URL one by one, which suits a list of up to some hundreds.
    """
    fitting = []
    for rule, verdict in rules:
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length: int, rule: string, verdict: string>")


def tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL in order: words of its host, its first directories, and the ending of its file name.

    Tokens say where they come from.  Names made of digits are numbers of pages and left out.
    """
    words = F.filter(F.split(host, r"[.-]"), lambda w: w != "")
    words = F.when(F.size(words) > HOST_WORDS, F.slice(words, -HOST_WORDS, HOST_WORDS)).otherwise(words)
    folders = F.filter(F.split(F.regexp_replace(path, r"[^/]*$", ""), "/"), lambda d: ~d.rlike(r"^[0-9]*$"))
    ending = F.regexp_extract(path, r"\.([A-Za-z][A-Za-z0-9]{0,9})/?$", 1)
    tagged = F.concat(
        F.transform(words, lambda w: F.concat(F.lit("host:"), w)),
        F.transform(F.slice(folders, 1, DIRECTORIES), lambda d: F.concat(F.lit("dir:"), d)),
        F.when(ending != "", F.array(F.concat(F.lit("file:"), ending))).otherwise(F.array().cast("array<string>")))
    return F.array_sort(F.array_distinct(tagged))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``(tokens, verdict, urls, confidence, posted)`` from ``labelled(tokens, verdict)``.

    ``urls`` counts the labelled URLs with these tokens and this verdict;
    ``posted`` is the rarest of the tokens.  Rows without a verdict are ignored.
    """
    labelled = stored(labelled.filter("verdict is not null and size(tokens) > 0").select("tokens", "verdict"), "labelled-urls")
    rows = labelled.count()
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("="), F.col("verdict"))).alias("items"))
    support = min(1.0, max(min_support, MIN_URLS / max(rows, 1)))
    sets = stored(FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets, "frequent-tokens")
    is_verdict = lambda item: item.startswith("=")
    sets = sets.select(F.array_sort(F.filter("items", lambda i: ~is_verdict(i))).alias("tokens"),
                       F.substring(F.get(F.filter("items", is_verdict), F.lit(0)), 2, 1 << 20).alias("verdict"), F.col("freq").alias("urls"))
    every = sets.filter("verdict is null").select("tokens", F.col("urls").alias("all_urls"))
    rules = stored(sets.filter("verdict is not null and size(tokens) > 0").join(every, "tokens")
                   .withColumn("confidence", F.col("urls") / F.col("all_urls")).filter(F.col("confidence") >= min_confidence), "rules")
    # A rule adds nothing if it stays as sure without one of its tokens.
    shorter = rules.select("verdict", F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"))
    parts = rules.filter("size(tokens) > 1").select("tokens", "verdict", "confidence", F.explode(
        F.transform("tokens", lambda t: F.array_remove("tokens", t))).alias("part"))
    needless = parts.join(shorter, ["verdict", "part"]).filter("part_confidence >= confidence").select("tokens", "verdict").distinct()
    rules = rules.join(needless, ["tokens", "verdict"], "left_anti")
    count = every.filter("size(tokens) = 1").select(F.col("tokens")[0].alias("token"), F.col("all_urls").alias("token_urls"))
    rarest = rules.select("tokens", "verdict", F.explode("tokens").alias("token")).join(count, "token") \
        .groupBy("tokens", "verdict").agg(F.min(F.struct("token_urls", "token")).token.alias("posted"))
    return rules.join(rarest, ["tokens", "verdict"]).select("tokens", "verdict", "urls", "confidence", "posted")


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``tokens`` that a rule matches: ``mined_verdict``, ``confidence`` and ``mined_rule`` of the surest.

    Of equally sure rules the one seen in more URLs decides, then the later in order.
    """
    index = bounded_broadcast(rules.select(F.col("posted").alias("token"), F.col("tokens").alias("rule"), "verdict", "urls", "confidence"))
    met = token_sets.select("tokens").distinct().withColumn("token", F.explode("tokens")).join(index, "token") \
        .filter(F.size(F.array_except("rule", "tokens")) == 0)
    best = F.max(F.struct("confidence", "urls", "rule", "verdict")).alias("best")
    return met.groupBy("tokens").agg(best).select(
        "tokens", F.col("best.verdict").alias("mined_verdict"), F.col("best.confidence").alias("confidence"),
        F.array_join("best.rule", " ").alias("mined_rule"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame | None = None) -> DataFrame:
    """``pages(page_id, url)`` with host, path, the list rule that fits, and a verdict, one row for each row.

    ``labelled(url, verdict)`` teaches the mined rules.  Without it, the URLs
    that the list decides do.  Null URLs and URLs without ``://`` have an empty host
    and path and are allowed, as are all URLs where nothing is labelled.
    """
    parts = lambda df: df.withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))
    listed = longest_rule(rules, F.col("host"), F.col("path"))
    read = parts(pages.select("page_id", "url")).withColumn("listed", listed).withColumn("tokens", tokens(F.col("host"), F.col("path")))
    if labelled is None:
        lessons = read.select("tokens", "listed.verdict")
    else:
        lessons = parts(labelled.select("url", "verdict")).select(tokens(F.col("host"), F.col("path")).alias("tokens"), "verdict")
    mined = stored(mine_rules(lessons), "url-rules")
    verdicts = stored(match_rules(read.filter("listed is null"), mined), "url-verdicts")
    judged = read.join(bounded_broadcast(verdicts), "tokens", "left")
    open_only = lambda name: F.when(F.col("listed").isNull(), F.col(name)).alias(name)
    return judged.select("page_id", "host", "path", F.col("listed.rule").alias("rule"),
                         F.coalesce("listed.verdict", "mined_verdict", F.lit("allow")).alias("verdict"),
                         open_only("mined_rule"), open_only("confidence"))
