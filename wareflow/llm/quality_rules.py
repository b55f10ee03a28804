"""Document quality by a sparse ensemble of readable rules.

Statistics of each text are computed by Spark's functions. Shallow trees are
grown on labelled documents; each path from a root to a node is a rule, a
conjunction of thresholds. A logistic regression with an L1 penalty gives most
rules weight zero. What remains is compiled into one column expression, so
scoring runs without a model object, in the same pass as any other query.

At most ``SAMPLE`` labelled documents, chosen by a hash of their id, are used to
fit; all documents are scored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm.columns import own_names
from wareflow.session import work_root
from wareflow.sources.tables import read_table

SAMPLE = 20_000
THRESHOLD = 0.3


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text column; all are 0 for null, empty and blank texts."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1)).cast("double")
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    n = F.greatest(F.size(words), F.lit(1)).cast("double")
    without = lambda signs: (F.char_length(text) - F.char_length(F.translate(text, signs, ""))) / chars
    lines = F.split(text, "\n")
    return {
        "words": F.log1p(F.size(words).cast("double")),
        "word_length": F.char_length(F.array_join(words, "")) / n,
        "distinct_words": F.size(F.array_distinct(words)) / n,
        "capitals": without("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "digits": without("0123456789"),
        "stops": without(".,;:"),
        "shouts": without("!?"),
        "signs": without("#$%&*+<=>@[]\\^_`{|}~/"),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines).cast("double"),
        "line_length": F.log1p(chars / F.size(lines)),
    }


class Rule(NamedTuple):
    """``conditions`` of (statistic, at most?, limit), and the rule's weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        tests = [F.col(name) <= limit if low else F.col(name) > limit for name, low, limit in self.conditions]
        out = tests[0]
        for test in tests[1:]:
            out = out & test
        return out


def _paths(node, names: list[str], above: tuple = ()) -> list[Rule]:
    """Every path from the root to another node of a fitted tree."""
    found = [Rule(above)] if above else []
    if node.subtreeDepth():
        name, limit = names[node.split().featureIndex()], node.split().threshold()
        found += _paths(node.leftChild(), names, (*above, (name, True, limit)))
        found += _paths(node.rightChild(), names, (*above, (name, False, limit)))
    return found


def fit(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002,
        seed: int = 7) -> tuple[float, list[Rule]]:
    """Intercept and weighted rules from ``labelled(text, label)``, label 0 or 1.

    Without rows of both labels there is nothing to learn: no rules, and an
    intercept for the only label there is (0 without any)."""
    names = list(statistics(F.col("text")))
    rows = labelled.select(F.col("label").cast("double").alias("label"),
                           *[c.alias(n) for n, c in statistics(F.col("text")).items()]).checkpoint()
    seen = {r[0] for r in rows.select("label").distinct().collect()}
    if len(seen) < 2:
        return (8.0 if seen == {1.0} else -8.0 if seen else 0.0), []
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=5,
                                    featureSubsetStrategy="0.5").fit(vectors)
    rules = sorted({r for tree in forest._java_obj.trees() for r in _paths(tree.rootNode(), names)})
    held = rows.select("label", *[r.holds().cast("double").alias(f"r{k}") for k, r in enumerate(rules)])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(held)
    return float(lasso.intercept), [Rule(r.conditions, float(w)) for r, w in zip(rules, lasso.coefficients) if w]


def with_score(docs: DataFrame, intercept: float, rules: list[Rule]) -> DataFrame:
    """``docs`` with ``score``, the likelihood of label 1; a column of that name
    is replaced."""
    docs = docs.drop("score")
    found = statistics(F.col("text"))
    names = dict(zip(found, own_names(*found)))
    stats = {names[n]: c for n, c in found.items()}
    held = [Rule(tuple((names[n], low, limit) for n, low, limit in r.conditions), r.weight) for r in rules]
    parts = F.array(F.lit(intercept), *[F.when(r.holds(), r.weight).otherwise(0.0) for r in held])
    total = F.aggregate(parts, F.lit(0.0), lambda s, x: s + x)
    # One generated row per document: filters on the score stay above it, so the
    # statistics are computed once and not again in every condition of a rule.
    return docs.withColumns(stats).select(*[f"`{c}`" for c in docs.columns],
                                          F.explode(F.array(1 / (1 + F.exp(-total)))).alias("score"))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Up to about ``SAMPLE`` labelled texts outside the held-out fifth."""
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max("quality").alias("label"))
    share = min(1.0, SAMPLE / max(known.count(), 1))
    return docs.join(known.where(bucket < int(share * 1_000_000)), "doc_id").select("text", "label")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each of the ``documents``, learnt from ``labels``."""
    work_root(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(labelled_sample(docs, read_table(spark, folder, "labels")))
    return with_score(docs, *model).select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                                           "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
