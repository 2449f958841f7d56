"""A quality classifier made of sparse rules over text statistics.

Small decision trees propose rules: each path from a root is a conjunction such as
``upper_share > 0.4 AND distinct_words <= 0.6``. A logistic model with an L1 penalty
keeps few of them. The result is one Spark column expression, so scoring a corpus
needs no Python on the executors.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.llm.worktables import stored, unused
from qualitymeter.tables import read_table

Condition = tuple[str, str, float]
KEEP_FROM = 0.3


def text_statistics(text: Column) -> dict[str, Column]:
    """What the rules look at; all defined for NULL and empty texts."""
    text = F.coalesce(text, F.lit(""))
    length = F.length(text)
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    lines = F.split(text, "\n")

    def share(pattern: str) -> Column:
        rest = F.length(F.regexp_replace(text, pattern, ""))
        return F.coalesce(F.try_divide(length - rest, length), F.lit(0.0))

    def distinct(parts: Column) -> Column:
        return F.coalesce(F.try_divide(F.size(F.array_distinct(parts)), F.size(parts)), F.lit(1.0))

    return {
        "log_length": F.log1p(length.cast("double")),
        "upper_share": share(r"\p{Lu}+"),
        "symbol_share": share(r"[^\p{L}\p{N}\s]+"),
        "digit_share": share(r"\p{N}+"),
        "distinct_words": distinct(words),
        "distinct_lines": distinct(lines),
        "mean_word": F.coalesce(F.try_divide(length, F.size(words)), F.lit(0.0)),
        "mean_line": F.log1p(length / F.size(lines)),
    }


@dataclass
class RuleModel:
    """Weighted rules and an intercept on the log-odds scale."""

    intercept: float
    rules: list[tuple[float, list[Condition]]]

    def score(self, statistics: str) -> Column:
        """Probability of label 1 from a struct column of text statistics."""
        weighted = (F.when(_holds(rule, statistics), weight).otherwise(0.0)
                    for weight, rule in self.rules)
        odds = reduce(lambda a, b: a + b, weighted, F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def _holds(rule: list[Condition], statistics: str) -> Column:
    tests = (F.col(f"{statistics}.{name}") <= bound if sign == "<=" else
             F.col(f"{statistics}.{name}") > bound for name, sign, bound in rule)
    return reduce(lambda a, b: a & b, tests)


def tree_rules(description: str, names: list[str]) -> list[list[Condition]]:
    """The path to every node of a tree, read from Spark's description of it."""
    rules, path = [], []
    for spaces, feature, sign, bound in re.findall(
            r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        while path and path[-1][0] >= len(spaces):
            path.pop()
        path.append((len(spaces), (names[int(feature)], sign, float(bound))))
        rules.append(_shortened([condition for _, condition in path]))
    return rules


def _shortened(path: list[Condition]) -> list[Condition]:
    """Keep the tightest bound of each statistic and direction, in a fixed order."""
    tightest: dict[tuple[str, str], float] = {}
    for name, sign, bound in path:
        pick = min if sign == "<=" else max
        tightest[name, sign] = pick(bound, tightest.get((name, sign), bound))
    return [(name, sign, bound) for (name, sign), bound in sorted(tightest.items())]


def fit_rules(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
              label: str = "quality", max_rows: int = 20_000, trees: int = 20, depth: int = 3,
              penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Learn rules from the labelled documents.

    ``labels`` has one row per key with 0 or 1. Fitting uses at most ``max_rows``
    labelled rows, chosen by a hash of the key; scoring has no such bound. If only one
    label occurs, every score is its share smoothed by one row of each label.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64(F.lit(seed), key), key).limit(max_rows))
    statistics = text_statistics(F.col(text))
    rows = stored(docs.select(key, text).join(F.broadcast(chosen), key)
                  .select(key, "label", *(c.alias(n) for n, c in statistics.items())), "labelled-statistics")
    counts = dict(rows.groupBy("label").count().collect())
    ones, zeros = counts.get(1.0, 0), counts.get(0.0, 0)
    if not ones or not zeros:
        return RuleModel(_log_odds(ones + 1, zeros + 1), [])
    names = list(statistics)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label",
                                    featuresCol="features", featureSubsetStrategy="onethird")
    grown = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    found = {tuple(rule): rule for tree in grown.trees for rule in tree_rules(tree.toDebugString, names)}
    rules = [found[rule] for rule in sorted(found)]
    held = rows.select("label", F.struct(*names).alias("s")).select(
        "label", *(_holds(rule, "s").cast("double").alias(f"r{i}") for i, rule in enumerate(rules)))
    table = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))],
                            outputCol="features").transform(held).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50,
                               standardization=False, labelCol="label").fit(table)
    kept = [(float(w), rule) for w, rule in zip(lasso.coefficients, rules) if w]
    return RuleModel(float(lasso.intercept), kept)


def _log_odds(ones: int, zeros: int) -> float:
    return math.log(ones / zeros)


def score_documents(docs: DataFrame, model: RuleModel, *, text: str = "text",
                    output: str = "score") -> DataFrame:
    """Add the score of every whole text, between 0 and 1. NULL texts count as empty."""
    statistics = F.struct(*(c.alias(n) for n, c in text_statistics(F.col(text)).items()))
    between = unused(docs, "_statistics")
    return docs.withColumn(between, statistics).withColumn(output, model.score(between)).drop(between)


def held_out(key: str) -> Column:
    """A fifth of all keys, left out of fitting so that accuracy can be measured on it."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_quality_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with rules learnt from the labels outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scored = score_documents(docs.select("doc_id", "text"), fit_rules(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
