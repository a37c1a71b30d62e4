"""Document quality as a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents; every path from a root to a
node becomes a conjunctive rule; a lasso logistic regression keeps the few
rules that carry weight; and those are compiled into one Spark column, so
scoring a corpus is a projection without Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from tidewater import paths

#: Classes of characters whose share of the text is a statistic.
SHARES = {"capitals": "[A-Z]+", "digits": "[0-9]+", "symbols": r"[!#$%&*+/<=>@\\^_`{|}~]+", "stops": "[.,;:?]+"}

STATISTICS = ("chars", "words", "word_length", "distinct_words", "capitals", "digits", "symbols", "stops", "line_length")

Condition = tuple[str, str, float]


@dataclass(frozen=True)
class RuleModel:
    """``intercept`` plus the weights of the rules that hold give the log-odds
    of label 1. A rule is a conjunction of (statistic, ``<=`` or ``>``, bound)."""

    intercept: float
    rules: dict[tuple[Condition, ...], float] = field(default_factory=dict)

    def score(self) -> Column:
        """The probability of label 1, over the columns of :func:`with_statistics`."""
        odds = F.lit(self.intercept)
        for rule, weight in self.rules.items():
            odds = odds + F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def _holds(rule: tuple[Condition, ...]) -> Column:
    held = F.lit(True)
    for name, side, bound in rule:
        held = held & ((F.col(_stat(name)) <= bound) if side == "<=" else (F.col(_stat(name)) > bound))
    return held


def _stat(name: str) -> str:
    return f"__stat_{name}"


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one double column per entry of STATISTICS, taken over the
    whole text. NULL counts as the empty text, whose statistics are all 0."""
    t, w = F.coalesce(F.col(text), F.lit("")), F.col("__words")
    out = docs.withColumn("__words", F.split(F.trim(t), r"\s+"))
    n = F.greatest(F.length(t), F.lit(1))
    without = lambda pattern: F.length(t) - F.length(F.regexp_replace(t, pattern, ""))
    made = {
        "chars": F.length(t), "words": F.when(t == "", 0).otherwise(F.size(w)), "word_length": F.length(t) / F.size(w),
        "distinct_words": F.when(t == "", 0).otherwise(F.size(F.array_distinct(w)) / F.size(w)),
        "line_length": F.length(t) / (1 + F.length(t) - F.length(F.replace(t, F.lit("\n"), F.lit("")))),
    } | {name: without(pattern) / n for name, pattern in SHARES.items()}
    # Behind a generator each is computed once a row, though every rule and filter reads it.
    once = F.inline(F.array(F.struct(*(made[s].cast("double").alias(_stat(s)) for s in STATISTICS))))
    return out.select("*", once).drop("__words")


def tree_rules(debug_string: str, names: tuple[str, ...] = STATISTICS) -> list[tuple[Condition, ...]]:
    """The paths of a Spark tree ensemble, from its ``toDebugString``, to every
    node but the roots. Conditions on the same side of a statistic are merged."""
    rules: dict[tuple[Condition, ...], None] = {}
    path: list[Condition] = []
    for line in debug_string.splitlines():
        if re.match(r"\s*Tree \d+", line):
            path = []
        elif m := re.match(r"(\s*)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [c for c in path if c[3] < depth] + [(names[int(m[3])], m[4], float(m[5]), depth)]
            tightest: dict[tuple[str, str], float] = {}
            for name, side, bound, _ in path:
                held = tightest.get((name, side), bound)
                tightest[name, side] = min(held, bound) if side == "<=" else max(held, bound)
            rules[tuple(sorted((n, s, b) for (n, s), b in tightest.items()))] = None
    return list(rules)


def fit(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality",
        max_rows: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.001, seed: int = 7) -> RuleModel:
    """Learn the rules from the labelled documents.

    At most ``max_rows`` labelled rows are used, those with the smallest hash
    of their key, so the sample is the same on every run; the bound is also
    what makes their broadcast safe. Rows with a NULL key or label are left
    out. Without any label the score is 0.5 everywhere, and with one class
    only it is that class's smoothed share.
    """
    run = paths.new_run_dir(docs.sparkSession, "quality")
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .select(F.col(key).alias("__key"), F.col(label).cast("double").alias("__label")).distinct()
              .orderBy(F.xxhash64("__key"), "__key", "__label").limit(max_rows))
    chosen = paths.materialise(chosen, run, "labels")
    known = docs.select(F.col(key).alias("__key"), F.col(text).alias("__text")).join(F.broadcast(chosen), "__key")
    rows = paths.materialise(with_statistics(known, "__text").select("__label", *map(_stat, STATISTICS)), run, "rows")
    # The sample is bounded and small: one partition spares each of many short passes its shuffle.
    rows = rows.coalesce(1)
    n, ones = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("__label"), F.lit(0.0))).first()
    if ones in (0, n):
        return RuleModel(math.log((ones + 1) / (n - ones + 1)))

    stats = VectorAssembler(inputCols=[_stat(s) for s in STATISTICS], outputCol="stats").transform(rows)
    forest = RandomForestClassifier(featuresCol="stats", labelCol="__label", numTrees=trees, maxDepth=depth,
                                    minInstancesPerNode=5, seed=seed).fit(stats)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleModel(math.log((ones + 1) / (n - ones + 1)))
    held = rows.select("__label", *(_holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="rules").transform(held)
    lasso = LogisticRegression(featuresCol="rules", labelCol="__label", elasticNetParam=1.0, regParam=penalty,
                               standardization=False, maxIter=100).fit(held)
    return RuleModel(float(lasso.intercept), {r: float(w) for r, w in zip(rules, lasso.coefficients) if w})


def score(docs: DataFrame, model: RuleModel, text: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with ``output``, the probability that a document is of quality,
    for every row; an existing column of that name is replaced."""
    scored = with_statistics(docs, text).withColumn("__score", model.score())
    return scored.drop(*map(_stat, STATISTICS), output).withColumnRenamed("__score", output)
