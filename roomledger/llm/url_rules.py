"""Allow and block rules for URLs, found by hash look-up instead of testing every rule on every URL.

Each URL is expanded into the expressions a rule for it could have: every suffix of its host by labels with every
prefix of its path, as far as the rules' own shapes reach.  Expressions meet rules in an equi-join on the first eight
digits of their SHA-256 digests; the whole digest confirms a match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://`` or for a null URL."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)), F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``(url, host, path, rule, verdict)`` for each distinct value of the column ``url``.

    ``rules(host, path, verdict)``: a rule fits its host and all subdomains where the URL's path starts with the
    rule's.  The longest rule wins; among equally long ones that with the longer host, then ``block``.  ``rule`` is
    its host and path as one string, null where none fits and ``default`` is the verdict.  Rules without host or
    verdict are ignored; a null path is an empty one.  Null URLs are one value like any other.
    """
    rules = (rules.where("host is not null and verdict is not null")
             .select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict"))
    shape = rules.agg(F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
                      F.collect_set(F.length("rule_path")).alias("lengths")).first()
    host, path = host_and_path(F.col("url"))
    urls = urls.select("url").distinct().select("url", host.alias("host"), path.alias("path"))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - (shape.labels or 1) + 1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*map(F.lit, sorted(shape.lengths))).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = F.flatten(F.transform(suffixes, lambda suffix: F.transform(
        lengths, lambda n: F.concat(suffix, F.lit("\n"), F.substr("path", F.lit(1), n)))))
    digest = F.sha2("expression", 256)
    expanded = (urls.select("url", F.explode(expressions).alias("expression"))
                .select("url", digest.alias("digest"), F.substring(digest, 1, 8).alias("short")))
    known = (rules.withColumn("expression", F.concat("rule_host", F.lit("\n"), "rule_path"))
             .withColumn("rule_digest", digest).withColumn("short", F.substring("rule_digest", 1, 8)))
    rank = F.struct(F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), F.col("verdict") == "block", "rule_host")
    decided = (expanded.join(known, "short").where("digest = rule_digest")
               .groupBy("url").agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), rank).alias("best")))
    return (urls.join(decided.withColumnRenamed("url", "decided_url"), F.col("url") == F.col("decided_url"), "left")
            .select("url", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
