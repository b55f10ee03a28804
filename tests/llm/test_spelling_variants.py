import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import odd_documents
from wareflow.llm import spelling_variants as sv


def edits(word, alphabet):
    """Every text that is one inserted, deleted or replaced letter away."""
    out = {word[:k] + word[k + 1:] for k in range(len(word))}
    out |= {word[:k] + c + word[k:] for k in range(len(word) + 1) for c in alphabet}
    out |= {word[:k] + c + word[k + 1:] for k in range(len(word)) for c in alphabet}
    return out - {word}


def plain_groups(uses, least=6, count=5, ratio=5):
    counts = {w: n for w, n in Counter(w for w in uses if w and len(w) >= least).items() if n >= count}
    alphabet = {c for w in counts for c in w}
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in edits(word, alphabet) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= ratio * n:
            forms[word] = best
        rows[word] = (n, len(near))
    out = set()
    for word, (n, near) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        out.add((word, form, root, n, near, counts.get(form)))
    return out


def made_up_uses(seed, words=300):
    """Uses of made-up words and of misspelled forms of them."""
    rng = random.Random(seed)
    letters = "abcdeéÀÿ"
    uses = [None, "", "short"] * 9
    for _ in range(words):
        word = "".join(rng.choice(letters) for _ in range(rng.choice([6, 6, 7, 8, 12])))
        n = rng.choice([5, 6, 30, 200])
        while n >= 4:
            uses += [word] * n
            word, n = rng.choice(sorted(edits(word, letters))), n // rng.choice([1, 5, 6])
            if rng.random() < 0.3:
                break
    return uses


@pytest.mark.parametrize("cell", [4096, 40])
def test_groups_equal_a_search_through_all_edits(spark, monkeypatch, cell):
    monkeypatch.setattr(sv, "CELL_WORDS", cell)
    uses = made_up_uses(cell)
    table = spark.createDataFrame([(w, 1) for w in uses], "word string, n int")
    found = [tuple(r) for r in sv.group_spellings(table).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    want = plain_groups(uses)
    assert len(found) == len(want) and set(found) == want
    assert sum(1 for r in want if r[2] not in (r[0], r[1])) > 0


def test_tree_search_finds_all_vectors_in_range():
    rng = np.random.default_rng(5)
    held, asked = rng.integers(0, 3, (500, 6)), rng.integers(0, 4, (200, 6))
    apart = np.abs(asked[:, None] - held[None]).sum(2)
    for fitted in (True, False):
        tree = sv.grow(held, 10, fitted)
        for reach in (0, 1, 2):
            found = {(i, j) for box, rows in sv.within(tree, asked, reach) for i in rows for j in box.rows}
            assert found >= set(zip(*np.nonzero(apart <= reach)))
            assert len(found) < len(held) * len(asked) / 2
    homes = [i for _, rows in sv.within(tree, asked, 0) for i in rows]
    assert sorted(homes) == list(range(len(asked)))


def test_words_of_odd_documents(spark):
    docs = odd_documents(spark)
    runs = sv.letter_runs(docs).groupBy("word").count().collect()
    assert {tuple(r) for r in runs} == {("x" * 200_000, 1)}
    table = docs.limit(0)
    assert sv.group_spellings(sv.letter_runs(table)).collect() == []
    assert [r.word for r in sv.letter_runs(spark.createDataFrame(
        [(1, "Straße ÀBCDEF-abcdeF ×ÿÿÿÿÿ abcde7fghijk")], "doc_id long, text string")).collect()] == [
        "straße", "Àbcdef", "abcdef", "×ÿÿÿÿÿ", "fghijk"]
