"""Allow and block lists for URLs.

Every URL is expanded into the expressions a rule could be written for: each
suffix of its host with each prefix of its path. Expressions meet rules in an
equi-join on a short prefix of their digest; the full digest confirms a match,
and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Hex digits of the digest that are joined on.
PREFIX = 8

#: Rows of rules broadcast at most; beyond it both sides are shuffled.
BROADCAST_ROWS = 500_000


def host(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    rest = F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict; columns of these names give way.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains, on paths that start with its own. The rule with the most
    characters wins, on a tie the longer host, then ``block``. URLs that no rule
    fits, and NULL or malformed ones, get ``default`` and no rule.
    """
    made = ("host", "path", "rule", "verdict")
    keep = [c for c in pages.columns if c not in made]
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest")).distinct()
    lengths = sorted(r[0] for r in rules.select(F.length("rule_path")).distinct().collect())
    if rules.count() <= BROADCAST_ROWS:
        rules = F.broadcast(rules)

    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("page"), host(url).alias("host"), path(url).alias("path"))
    # Few URLs are written in many ways, so each (host, path) is judged once.
    asked = rows.select("host", "path").where("host <> ''").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    asked = asked.select("*", F.explode(suffixes).alias("suffix")).select("*", F.explode(fits).alias("n"))
    digest = _digest(F.col("suffix"), F.substring(F.col("path"), F.lit(1), F.col("n")))
    asked = asked.select("host", "path", digest.alias("digest"))
    met = asked.join(rules, (F.substring("digest", 1, PREFIX) == F.substring("rule_digest", 1, PREFIX)) & (F.col("digest") == F.col("rule_digest")))
    order = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("rule_verdict") == "block", "rule_host", "rule_path")
    best = met.groupBy("host", "path").agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")), order).alias("best"))
    return rows.join(best, ["host", "path"], "left").select("page.*", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
