"""Blocking urls by mined token rules, with listed host and path rules in front.

Labelled urls become sets of tokens: the labels of the host and the words of the path. Spark's
FP-growth finds the token combinations that are frequent among them, and association rules
give the share of bad urls under each. Rules with enough support and confidence stay, without
those that a shorter rule already covers. An inverted index holds each rule under one of its
tokens, so a url meets only rules that it shares a token with.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.tables import pick, settled

#: A rule holds for this share of the labelled urls at least, and so many of them are bad.
SUPPORT = 0.002
CONFIDENCE = 0.6
_BAD = "\x00bad"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: str | Column) -> Column:
    """What follows the first ``://``, A-Z in lower case; empty for null and other texts."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path(url: str | Column) -> Column:
    """The path after the host, without query and fragment; empty for null and other texts."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def tokens(url: str | Column) -> Column:
    """Distinct host labels and path words; numbers, which tell single pages apart, are left out."""
    words = F.concat(F.transform(F.split(host(url), r"\."), lambda x: F.concat(F.lit("host:"), x)),
                     F.transform(F.split(F.lower(path(url)), r"[^\p{L}]+"), lambda x: F.concat(F.lit("path:"), x)))
    return F.array_distinct(F.filter(words, lambda x: F.length(x) > 5))


def mine(labelled: DataFrame, url_col: str = "url", bad_col: str = "bad",
         support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Columns (key, needs): rules for bad urls, each under one token of its combination.

    Rows with a null url or label are not used. Without labelled rows there are no rules.
    """
    bad = F.when(F.col("bad"), F.array(F.lit(_BAD))).otherwise(F.array().cast("array<string>"))
    baskets = (pick(labelled, url=url_col, bad=bad_col).where("url is not null and bad is not null")
               .select(F.concat(tokens("url"), bad).alias("items")).where(F.size("items") > 0))
    baskets = settled(baskets)
    if baskets.isEmpty():
        return baskets.select(F.lit("").alias("key"), F.col("items").alias("needs"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = (model.associationRules.where(F.array_contains("consequent", _BAD))
             .select(F.sort_array("antecedent").alias("needs")))
    rules = settled(rules.select(F.element_at("needs", 1).alias("key"), "needs"))
    # A longer rule adds nothing where part of its combination is a rule already.
    shorter = rules.select(F.col("key").alias("token"), F.col("needs").alias("part"))
    covered = (rules.select("needs", F.explode("needs").alias("token")).join(shorter, "token")
               .where((F.size("part") < F.size("needs")) & (F.size(F.array_except("part", "needs")) == 0))
               .select("needs").distinct())
    return settled(rules.join(covered, "needs", "left_anti").select("key", "needs"))


def listed(url_host: Column, url_path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (length, rule, verdict) of the longest fitting rule (verdict, host, path), or null."""
    fits = [F.when(((url_host == h) | url_host.endswith(f".{h}")) & url_path.startswith(p),
                   F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"),
                            F.lit(verdict).alias("verdict"))) for verdict, h, p in rules]
    return F.array_max(F.array(*fits))


def judged(pages: DataFrame, mined: DataFrame, rules: list[tuple[str, str, str]],
           id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Columns (id, host, path, rule, verdict), one row per page.

    The longest listed rule decides; a rule fits its host, all subdomains and every path that
    begins with its own. Other urls are blocked if they hold all tokens of a mined rule and
    allowed if not; null urls are allowed. ``rules`` must not be empty.
    """
    pages = pick(pages, id=id_col, url=url_col).select(
        "id", "url", host("url").alias("host"), path("url").alias("path"))
    hit = (pages.select("url").distinct().select("url", tokens("url").alias("tokens"))
           .select("url", "tokens", F.explode("tokens").alias("key")).join(mined, "key")
           .where(F.size(F.array_except("needs", "tokens")) == 0)
           .select("url").distinct().withColumn("hit", F.lit("block")))
    found = pages.join(hit, "url", "left").withColumn("listed", listed(F.col("host"), F.col("path"), rules))
    return found.select("id", "host", "path", F.col("listed.rule").alias("rule"),
                        F.coalesce("listed.verdict", "hit", F.lit("allow")).alias("verdict"))
