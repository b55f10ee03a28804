import os
import random

import numpy as np
from pyspark.sql import functions as F

from wareflow.llm import similar_lines
from wareflow.llm.similar_lines import document_lines, drop_similar_lines
from tests.llm.texts import ODD_TEXTS, odd_documents, word_list


def brute_force(texts):
    """``{doc_id: text}`` without later matches of earlier lines."""
    seen, out = [], {}
    exact = set()
    for i in sorted(texts):
        if texts[i] is None:
            out[i] = None
            continue
        kept = []
        for line in texts[i].split("\n"):
            s = frozenset(word_list(line))
            if s and (s in exact or any(4 * min(len(s), len(o)) >= 3 * max(len(s), len(o))
                                        and 100 * len(s & o) >= 75 * len(s | o) for o in seen)):
                if s not in exact:
                    exact.add(s)
                    seen.append(s)
                continue
            if s:
                exact.add(s)
                seen.append(s)
            kept.append(line)
        out[i] = "\n".join(kept)
    return out


def result(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_documents_match_brute_force(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()
    assert result(document_lines(spark, sf001)) == brute_force({r.doc_id: r.text for r in docs})


def variants():
    rng = random.Random(5)
    base = [[f"b{k}-{j}" for j in range(12)] for k in range(3)]
    texts = {}
    for i in range(400):
        lines = []
        for line in base:
            line = list(line)
            for _ in range(rng.randrange(0, 5)):
                line[rng.randrange(12)] = f"v{rng.randrange(300)}"
            lines.append(" ".join(rng.sample(line, len(line))))
        texts[i] = "\n".join([*lines, f"own{i} line{i} words{i}", "the of and", "the of and to"])
    return texts


def test_many_variants_of_lines(spark):
    texts = variants()
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert result(drop_similar_lines(df)) == brute_force(texts)


def test_lines_whose_likely_match_proves_wrong_are_compared_again(spark, monkeypatch):
    texts, real, calls = variants(), similar_lines._matched, []

    def first_without_likely(pairs, docs):
        calls.append(pairs.where("more").count())
        return real(pairs.where("NOT more"), docs)

    monkeypatch.setattr(similar_lines, "_matched", first_without_likely)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert result(drop_similar_lines(df)) == brute_force(texts)
    assert calls[0] > 0 and calls[1:] == [0]


def python_steps(plan, above=0):
    """The most steps in Python that one task of a physical plan has."""
    name = plan.nodeName()
    if name.startswith("AdaptiveSparkPlan"):
        return python_steps(plan.executedPlan(), above)
    here = 0 if "Exchange" in name else above + ("Arrow" in name or "Python" in name)
    below = plan.children()
    return max([above, here, *(python_steps(below.apply(k), here) for k in range(below.size()))])


def test_tasks_have_one_step_in_python(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d e")], "doc_id long, text string")
    pairs = spark.createDataFrame([(1, 0, 2, 0)], "old_doc long, old_line long, new_doc long, new_line long")
    places = pairs.select(F.col("new_doc").alias("doc"), F.col("new_line").alias("line"))
    # Small tables are joined without an exchange, which large ones need.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for df in (similar_lines._matched(pairs, docs), similar_lines._line_counts(places, docs),
                   drop_similar_lines(docs).where("text <> ''")):
            assert python_steps(df._jdf.queryExecution().executedPlan()) == 1
            assert df.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_common_words_differ_in_rarity():
    rarity = similar_lines._rarity(np.array([0, 1, 2, 127, 150, 255, 1000, 10_000, 100_000, 1 << 40])).tolist()
    assert rarity[:4] == [0, 1, 2, 127] and rarity[-1] == 255
    assert rarity == sorted(rarity) and len(set(rarity)) == len(rarity)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    out = drop_similar_lines(docs)
    assert out.columns == [*docs.columns, "n_removed"]
    assert result(out) == brute_force(dict(enumerate(ODD_TEXTS)))
    assert drop_similar_lines(docs.limit(0)).count() == 0
    assert drop_similar_lines(docs.union(docs)).count() == 2 * len(ODD_TEXTS)
