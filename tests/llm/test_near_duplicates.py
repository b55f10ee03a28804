import os
import random

from wareflow.llm.near_duplicates import document_near_duplicates, near_duplicates
from tests.llm.texts import ODD_TEXTS, components, odd_documents, shingle_set


def brute_force(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    ids = sorted(sets)
    pairs = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:]
             if sets[a] and sets[b] and min(len(sets[a]), len(sets[b])) * 4 >= max(len(sets[a]), len(sets[b])) * 3
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in components(ids, pairs).items()}


def result(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def test_documents_match_brute_force(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()
    assert result(document_near_duplicates(spark, sf001)) == brute_force({r.doc_id: r.text for r in docs})


def test_chains_and_groups_of_edited_copies(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(10_000)}" for _ in range(300)]
    texts = {}
    for i in range(120):  # a group around one text, each with its own edits
        copy = list(base)
        for _ in range(rng.randrange(1, 14)):
            copy[rng.randrange(300)] = f"e{i}"
        texts[i * 7 % 997] = " ".join(copy)
    chain = [f"c{k}" for k in range(200)]
    for i in range(40):  # a chain: neighbours are similar, its ends are not
        chain = chain[8:] + [f"c{i}-{k}" for k in range(8)]
        texts[2000 - i] = " ".join(chain)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert result(near_duplicates(df)) == brute_force(texts)


def test_odd_rows(spark):
    assert result(near_duplicates(odd_documents(spark))) == brute_force(dict(enumerate(ODD_TEXTS)))
    assert near_duplicates(odd_documents(spark).limit(0)).count() == 0
    repeated = near_duplicates(odd_documents(spark).union(odd_documents(spark)))
    assert repeated.count() == 2 * len(ODD_TEXTS)
