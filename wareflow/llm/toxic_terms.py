"""Toxicity of documents, from a learnt lexicon that also catches misspelled terms.

The lexicon holds whole words and word beginnings (``idiot*``) that labelled
toxic texts use more than others do. It is kept as a trie and met by an automaton
that accepts every word within one edit of an entry; its states are built when a
text first needs them, so a word costs a table lookup per letter, and most end
after two or three. A window around each match then tells quotation from abuse:
quotation marks and reporting words speak for the one, more such terms for the
other. Quoted terms don't count. The rest gives six numbers per text, judged by a
small forest.

At most about ``SAMPLE`` labelled documents, chosen by a hash of their id, are
learnt from; all texts are scored whole. Null and empty texts, and texts without
words, have no matches and get the score of harmless ones.
"""

from __future__ import annotations

import heapq
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from wareflow.session import work_root
from wareflow.sources.tables import read_table

SAMPLE = 10_000
THRESHOLD = 0.3
#: Lengths of the word beginnings that can be entries.
STEMS = range(4, 11)
#: An entry occurs in so many toxic texts at least, and in such a share of them,
#: and the lower bound of its log odds ratio is above the limit.
LEAST_TEXTS = 4
LEAST_SHARE = 0.03
LEAST_ODDS = 1.0
#: Shorter entries have to be spelled right.
LEAST_MISSPELLED = 5
MISSPELLED_SHARE = 0.5
#: Words on either side of a match that are its context.
WINDOW = 10
REPORTING = frozenset("said says called calls wrote writes word term quote quoted insult insults".split())
#: States kept by an automaton before it starts anew.
MOST_STATES = 100_000

_WORD = re.compile(r"[^\W_]+(?:[*@$][^\W_]+)*")
_QUOTATION = re.compile('"[^"]{1,1000}"|“[^”]{1,1000}”|«[^»]{1,1000}»|„[^“”]{1,1000}[“”]')


class Automaton:
    """Finds the lexicon entry that a word is, or is one edit away from.

    A state is a set of trie nodes, each with the edits made to get there, and
    the best entry passed on the way, which only a word beginning can be."""

    def __init__(self, lexicon: dict[str, float]):
        self.below: list[dict[str, int]] = [{}]
        self.depth, self.whole, self.stem = [0], [0.0], [0.0]
        for entry, weight in lexicon.items():
            node = 0
            for letter in entry.rstrip("*"):
                if letter not in self.below[node]:
                    self.below[node][letter] = len(self.below)
                    self.below.append({})
                    self.depth.append(self.depth[node] + 1)
                    self.whole.append(0.0)
                    self.stem.append(0.0)
                node = self.below[node][letter]
            (self.stem if entry.endswith("*") else self.whole)[node] = weight
        self._restart()

    def _restart(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.steps: list[dict[str, int]] = []
        self.ends: list[float] = []
        self._number({0: 0}, 0.0)

    def _worth(self, weight: float, node: int, edits: int) -> float:
        if not edits:
            return weight
        return weight * MISSPELLED_SHARE if self.depth[node] >= LEAST_MISSPELLED else 0.0

    def _number(self, nodes: dict[int, int], passed: float) -> int:
        # A letter of the entry may be missing from the word.
        for node, edits in list(nodes.items()):
            if edits == 0:
                for after in self.below[node].values():
                    nodes.setdefault(after, 1)
        for node, edits in nodes.items():
            passed = max(passed, self._worth(self.stem[node], node, edits))
        key = (frozenset(nodes.items()), passed)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append((nodes, passed))
            self.steps.append({})
            self.ends.append(max([passed, *(self._worth(self.whole[n], n, e) for n, e in nodes.items())]))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        nodes, passed = self.states[state]
        after: dict[int, int] = {}
        for node, edits in nodes.items():
            if letter in self.below[node]:
                at = self.below[node][letter]
                after[at] = min(edits, after.get(at, 1))
            if edits == 0:
                after.setdefault(node, 1)                # a letter too many
                for at in self.below[node].values():     # another letter
                    after.setdefault(at, 1)
        self.steps[state][letter] = found = self._number(after, passed)
        return found

    def weight(self, word: str) -> float:
        """Weight of the best entry for ``word``, 0 without one."""
        if len(self.states) > MOST_STATES:
            self._restart()
        state = 0
        for letter in word:
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if not self.states[state][0]:
                break
        return self.ends[state]


def abuse(text: str, weight: Callable[[str], float]) -> tuple[int, list[float]]:
    """Number of words in the text, and the weights of its terms that are no
    quotation."""
    text = text.lower()
    words = _WORD.findall(text)
    terms = {w: v for w in set(words) if (v := weight(w))}
    if not terms:
        return len(words), []
    hits = [k for k, w in enumerate(words) if w in terms]
    quotations = [m.span() for m in _QUOTATION.finditer(text)]
    if not quotations and REPORTING.isdisjoint(words):
        return len(words), [terms[words[k]] for k in hits]
    starts = [m.start() for m in _WORD.finditer(text)]
    opens, found = [a for a, _ in quotations], []
    reports = [k for k, w in enumerate(words) if w in REPORTING]
    for k in hits:
        near = [bisect_right(places, k + WINDOW) - bisect_left(places, k - WINDOW) for places in (hits, reports)]
        at = bisect_right(opens, starts[k]) - 1
        quoted = at >= 0 and starts[k] < quotations[at][1]
        # The match itself is one of the terms near it.
        if near[0] - 2 * quoted - (near[1] > 0) > 0:
            found.append(terms[words[k]])
    return len(words), found


def measures(text: str | None, weight: Callable[[str], float]) -> list[float]:
    """What the forest judges by: how much abuse there is, in all, by word and
    in between, its two strongest terms (one alone may be chance), and the length
    of the text."""
    n, found = abuse(text or "", weight)
    total, n = sum(found), max(n, 1)
    strongest = heapq.nlargest(2, [*found, 0.0, 0.0])
    return [math.log1p(total), total / n, total / math.sqrt(n), *strongest, math.log(n)]


def _measure(lexicon: dict[str, float]) -> Callable[[Column], Column]:
    kept: list[Automaton] = []

    @F.arrow_udf(ArrayType(DoubleType()))
    def measured(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(Automaton(lexicon))
        return pa.array([measures(t.as_py(), kept[0].weight) for t in texts], pa.list_(pa.float64()))
    return measured


def _entries(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return {w[:n] + "*" for w in words for n in STEMS if len(w) >= n} | {w for w in words if len(w) >= 3}


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Entries and weights from ``labelled(text, label)``, label 1 for toxic."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                held[label.as_py()].update(_entries(text.as_py() or ""))
        entries = list(held[0].keys() | held[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *(
            pa.array([side[e] for e in entries], pa.int64()) for side in held)], ["entry", "harmless", "toxic"])

    sizes = {r.label: r.n for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, harmless = sizes.get(1, 0), sizes.get(0, 0)
    counted = labelled.select("text", F.col("label").cast("int").alias("label")).mapInArrow(
        count, "entry string, harmless long, toxic long").groupBy("entry").agg(
        F.sum("harmless").alias("b"), F.sum("toxic").alias("a")).where(
        F.col("a") >= max(LEAST_TEXTS, LEAST_SHARE * toxic))
    cells = [F.col("a") + 0.5, F.lit(toxic + 0.5) - F.col("a"), F.col("b") + 0.5, F.lit(harmless + 0.5) - F.col("b")]
    odds = F.log(cells[0] / cells[1]) - F.log(cells[2] / cells[3])
    spread = F.sqrt(sum(1 / c for c in cells))
    rows = counted.select("entry", "a", (odds - 2 * spread).alias("odds")).where(F.col("odds") > LEAST_ODDS).collect()
    texts, weights = {r.entry: r.a for r in rows}, {r.entry: r.odds for r in rows}

    # A beginning that nearly always goes on in one way is left to the longer entry.
    longer: dict[str, int] = {}
    for entry, n in texts.items():
        word = entry.rstrip("*")
        for size in range(min(STEMS), len(word)):
            longer[word[:size] + "*"] = max(longer.get(word[:size] + "*", 0), n)
    lexicon: dict[str, float] = {}
    for entry in sorted(weights, key=lambda e: (len(e.rstrip("*")), not e.endswith("*"), e)):
        if entry.endswith("*") and longer.get(entry, 0) >= 0.9 * texts[entry]:
            continue
        word = entry.rstrip("*")
        above = max((lexicon.get(word[:size] + "*", 0.0) for size in range(min(STEMS), len(word) + 1)), default=0.0)
        if weights[entry] > above:
            lexicon[entry] = weights[entry]
    return lexicon


class Model(NamedTuple):
    """``forest`` is None if only one label was seen, which ``label`` then is."""

    lexicon: dict[str, float]
    forest: RandomForestClassificationModel | None
    label: float


def fit(labelled: DataFrame, trees: int = 30, depth: int = 5, seed: int = 1) -> Model:
    """A model of ``labelled(text, label)``. Without rows of both labels nothing
    is learnt: the only label there is stands for all texts (0 without any)."""
    labelled = labelled.select("text", F.col("label").cast("int").alias("label")).checkpoint()
    seen = {r.label for r in labelled.select("label").distinct().collect()}
    if len(seen) < 2:
        return Model({}, None, float(max(seen, default=0)))
    lexicon = learn_lexicon(labelled)
    rows = labelled.select(F.col("label").cast("double").alias("label"),
                           array_to_vector(_measure(lexicon)(F.col("text"))).alias("features"))
    return Model(lexicon, RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows), 0.0)


def with_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``, the likelihood that the text is toxic; a column
    of that name is replaced."""
    docs = docs.drop("toxicity")
    if model.forest is None:
        return docs.withColumn("toxicity", F.lit(model.label))
    measured = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                           array_to_vector(_measure(model.lexicon)(F.col("text"))).alias("features"))
    return model.forest.transform(measured).select("doc.*", vector_to_array("probability")[1].alias("toxicity"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never learnt from; never those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each of the ``documents``, learnt from ``labels``."""
    work_root(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    known = (read_table(spark, folder, "labels").where("toxic IN (0, 1) AND doc_id IS NOT NULL")
             .where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("label")))
    share = min(1.0, SAMPLE / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    model = fit(docs.join(F.broadcast(sample), "doc_id").select("text", "label"))
    return with_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
