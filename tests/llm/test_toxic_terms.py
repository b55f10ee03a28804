import random

import pytest

from tests.llm.texts import ODD_TEXTS, odd_documents
from wareflow.llm import toxic_terms as tt

#: Made up for the tests.
LEXICON = {"grobnik*": 4.0, "flurp": 3.0, "zwackel": 2.0}


def distance(a, b):
    """Edits between two words, by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def plain_weight(word):
    best = 0.0
    for entry, weight in LEXICON.items():
        stem = entry.rstrip("*")
        forms = [word[:n] for n in range(len(word) + 1)] if entry.endswith("*") else [word]
        least = min(distance(stem, f) for f in forms)
        if least == 0 or least == 1 and len(stem) >= tt.LEAST_MISSPELLED:
            best = max(best, weight * (tt.MISSPELLED_SHARE if least else 1))
    return best


@pytest.mark.parametrize("most", [100_000, 20])
def test_automaton_equals_full_comparison(monkeypatch, most):
    monkeypatch.setattr(tt, "MOST_STATES", most)
    rng = random.Random(2)
    automaton = tt.Automaton(LEXICON)
    for _ in range(4000):
        word = rng.choice([e.rstrip("*") for e in LEXICON]) + rng.choice(["", "", "en", "s"])
        for _ in range(rng.randrange(4)):
            k = rng.randrange(len(word) + 1)
            word = word[:k] + rng.choice(["", "a", "k", "r"]) + word[k + rng.randrange(2):]
        assert automaton.weight(word) == plain_weight(word), word


def test_quoted_terms_are_no_abuse():
    weight = tt.Automaton(LEXICON).weight
    assert tt.abuse("You flurp, you grobnikking zwackel!", weight) == (5, [3.0, 4.0, 2.0])
    assert tt.abuse('Never write "flurp" in a letter.', weight) == (6, [])
    assert tt.abuse("He called them a flurp.", weight)[1] == []
    far = "a " * 20
    assert tt.abuse(f"word {far}flurp {far}word", weight)[1] == [3.0]
    assert tt.abuse('You "flurp", you grobnik, you zwackel, you flurp', weight)[1] == [3.0, 4.0, 2.0, 3.0]


def documents(rng, n):
    """Made-up prose in which some documents hold made-up insults."""
    plain = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    for i in range(n):
        words = [rng.choice(plain) for _ in range(rng.randrange(20, 200))]
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "flurps", "zwackel"]))
        yield i, " ".join(words), int(i % 4 == 0)


def test_held_out_documents_and_misspelled_insults(spark):
    rng = random.Random(8)
    rows = list(documents(rng, 600))
    model = tt.fit(spark.createDataFrame(rows[:400], "doc_id long, text string, label int"))
    assert {"grobnik*", "flurps*", "zwackel*"} <= set(model.lexicon)
    slips = {"grobnik": "grobnick", "flurps": "flurpz", "zwackel": "zwakel"}
    table = []
    for i, text, label in rows[400:]:
        for right, wrong in slips.items():
            text = text.replace(right, wrong) if i % 8 == 0 else text
        table.append((i, text, label))
    scored = tt.with_toxicity(spark.createDataFrame(table, "doc_id long, text string, features int"), model)
    right = [(r.toxicity >= tt.THRESHOLD) == (r.features == 1) for r in scored.collect()]
    assert sum(right) >= 0.97 * len(right)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    one = tt.fit(docs.selectExpr("text", "0 AS label"))
    assert one.forest is None and {r.toxicity for r in tt.with_toxicity(docs, one).collect()} == {0.0}
    assert tt.fit(docs.limit(0).selectExpr("text", "0 AS label")).label == 0.0
    insults = [("flurp " * 3, 1)] * 5 + [(t, 0) for t in ODD_TEXTS]
    scored = tt.with_toxicity(docs, tt.fit(spark.createDataFrame(insults, "text string, label int")))
    assert scored.columns == [*docs.columns, "toxicity"] and scored.count() == len(ODD_TEXTS)
    assert all(0 <= r.toxicity <= 1 for r in scored.collect())
    assert tt.with_toxicity(docs.limit(0), one).collect() == []
