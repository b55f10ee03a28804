"""Spellings of one word grouped under the commonest of them.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such an edit changes the counts of two letters at most, so near words
lie close together as vectors of letter counts: at an L1 distance of 2 if they
are equally long, else of 1. K-d trees over those vectors find what lies within
that range, one search for each pair of lengths, and leave out every box that is
further away. Only words found so are compared letter by letter.

An upper tree, grown on a bounded sample of the words, deals all words out into
cells of a few thousand. Each word is also sent to the cells within its range,
and every cell is searched by a task of its own with a tree of its own. The
sample decides where cells end, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.session import work_root

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A form is at least so many times as common as its variant.
RATIO = 5
CELL_WORDS = 4096
SAMPLE_WORDS = 200_000
#: Fewest sampled words by which a cell is still split.
LEAST_SAMPLE = 16
BUCKET_WORDS = 48
#: Letters share counters when their codes agree in the low five bits, which
#: brings vectors closer together and never further apart.
COUNTERS = 32


class Box(NamedTuple):
    """Part of a k-d tree: two parts below it, or the rows of a last part."""

    low: np.ndarray
    high: np.ndarray
    below: tuple[Box, Box] | None
    rows: np.ndarray
    number: int


def codes(words: list[str]) -> np.ndarray:
    """Code points of equally long words, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    n = len(letters)
    at = np.arange(n)[:, None] * COUNTERS + (letters & (COUNTERS - 1))
    return np.bincount(at.ravel(), minlength=n * COUNTERS).reshape(n, COUNTERS).astype(np.int32)


def grow(vectors: np.ndarray, most: int, fitted: bool = True) -> Box:
    """A k-d tree whose last parts hold up to ``most`` vectors, or equal ones.

    Boxes are fitted to the vectors, or else cover all space between them, so
    that any other vector falls into exactly one."""
    last = 0

    def part(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Box:
        nonlocal last
        held = vectors[rows]
        if fitted and len(rows):
            low, high = held.min(0), held.max(0)
        if len(rows) > most:
            axis = int(held.var(0).argmax())
            values = np.sort(held[:, axis])
            # The cut next to the middle that leaves both sides some vectors.
            cuts = np.flatnonzero(values[1:] > values[:-1])
            if len(cuts):
                cut = values[cuts[np.abs(cuts + 1 - len(values) / 2).argmin()]]
                lower = held[:, axis] <= cut
                left, right = high.copy(), low.copy()
                left[axis], right[axis] = cut, cut + 1
                return Box(low, high, (part(rows[lower], low, left), part(rows[~lower], right, high)), rows[:0], -1)
        last += 1
        return Box(low, high, None, rows, last - 1)

    size = vectors.shape[1]
    return part(np.arange(len(vectors)), np.zeros(size, np.int32), np.full(size, np.iinfo(np.int32).max, np.int32))


def within(box: Box, vectors: np.ndarray, reach: int, rows: np.ndarray | None = None) -> Iterator[tuple[Box, np.ndarray]]:
    """Last parts of a tree, with the rows of ``vectors`` that lie within
    ``reach`` of their boxes."""
    rows = np.arange(len(vectors)) if rows is None else rows
    held = vectors[rows]
    outside = np.maximum(np.maximum(box.low - held, held - box.high), 0).sum(1)
    rows = rows[outside <= reach]
    if not len(rows):
        return
    if box.below is None:
        yield box, rows
        return
    for part in box.below:
        yield from within(part, vectors, reach, rows)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in each row differ by exactly one edit; those of ``b``
    are as long as those of ``a`` or one letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    same_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return same_start + same_end >= a.shape[1]


def near_pairs(words: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``words`` and of ``others``, as long or one letter longer, that
    are one edit apart."""
    reach = 2 if words.shape[1] == others.shape[1] else 1
    asked, held = letter_counts(words), letter_counts(others)
    for box, rows in within(grow(held, BUCKET_WORDS), asked, reach):
        # A last part of equal vectors can be larger than the others.
        step = max(1, (1 << 17) // len(box.rows))
        for at in range(0, len(rows), step):
            some = rows[at:at + step]
            apart = np.abs(asked[some][:, None] - held[box.rows][None]).sum(2)
            i, j = np.nonzero(apart <= reach)
            i, j = some[i], box.rows[j]
            near = one_edit(words[i], others[j])
            yield i[near], j[near]


_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near_word", pa.string())])


def _search_cell(cell: pa.Table) -> pa.Table:
    """For each word of a cell or sent to it, how many near words this search
    found and the commonest of them."""
    rows = sorted(zip(cell["word"].to_pylist(), cell["n"].to_pylist(), cell["asks"].to_pylist()),
                  key=lambda r: (-r[1], r[0]))
    home = [r for r in rows if not r[2]]
    out = []
    if home:
        length = len(home[0][0])
        others = codes([r[0] for r in home])
        for size in (length - 1, length):
            asking = [r for r in rows if r[2] and len(r[0]) == size]
            if not asking:
                continue
            # Rows are sorted by rank, so the best near word is the one with the smallest place.
            sides = [(asking, home, np.zeros(len(asking), np.int64), np.full(len(asking), len(home))),
                     (home, asking, np.zeros(len(home), np.int64), np.full(len(home), len(asking)))]
            for i, j in near_pairs(codes([r[0] for r in asking]), others):
                for (_, _, count, best), at, near in zip(sides, (i, j), (j, i)):
                    np.add.at(count, at, 1)
                    np.minimum.at(best, at, near)
            # Equally long words ask for each other, so one side holds both answers.
            for own, near, count, best in sides[:1] if size == length else sides:
                out += [(own[k][0], int(count[k]), near[best[k]][1], near[best[k]][0]) for k in np.flatnonzero(count)]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 4, _FOUND)], schema=_FOUND)


def _upper_trees(words: DataFrame) -> dict[int, Box]:
    """A tree for each length that more than one cell's words have."""
    length = F.char_length("word")
    large = {r[0]: r[1] for r in words.groupBy(length).count().where(F.col("count") > CELL_WORDS).collect()}
    share = min(1.0, SAMPLE_WORDS / max(sum(large.values()), 1))
    chosen = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample: dict[int, list[str]] = {}
    for (word,) in words.where(length.isin(list(large)) & chosen).select("word").collect():
        sample.setdefault(len(word), []).append(word)
    return {size: grow(letter_counts(codes(found)), max(LEAST_SAMPLE, int(CELL_WORDS * share)), fitted=False)
            for size, found in sample.items()}


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near_n, near_word)`` of each of the distinct ``words(word,
    n)`` that has near words: their number, and the commonest, the first by code
    points in a tie."""
    trees = _upper_trees(words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = np.array(batch["word"].to_pylist(), object), batch["n"].to_numpy()
            sizes = np.array([len(w) for w in found])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors = letter_counts(codes(list(found[rows])))
                for target, reach, asks in ((size, 0, False), (size, 2, True), (size + 1, 1, True)):
                    tree = trees.get(int(target))
                    places = ((box.number, at) for box, at in within(tree, vectors, reach)) if tree else [(0, slice(None))]
                    for cell, at in places:
                        sent = rows[at]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(sent), target, np.int32)), pa.array(np.full(len(sent), cell, np.int32)),
                             pa.array(np.full(len(sent), asks)), pa.array(found[sent], pa.string()), pa.array(counts[sent])],
                            ["length", "cell", "asks", "word", "n"])

    dealt = words.select("word", "n").mapInArrow(deal, "length int, cell int, asks boolean, word string, n long")
    found = dealt.groupBy("length", "cell").applyInArrow(
        _search_cell, "word string, n_near long, near_n long, near_word string")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near_word"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.rank")).alias("near_n"), "best.near_word")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the links of ``forms(word, form)`` end. Counts
    rise with each link, so no chain is long and none returns."""
    ends = forms.select("word", F.col("form").alias("root"))
    while True:
        after = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = ends.join(after, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                         F.col("further").isNotNull().alias("moved")).checkpoint()
        if joined.where("moved").isEmpty():
            return joined.drop("moved")
        ends = joined.drop("moved")


def letter_runs(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``(doc_id, word)`` of each run of ``least`` or more letters in the texts,
    A to Z as a to z. Null texts have none; repeated documents count again."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(f"([{LETTERS}]{{{least},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def group_spellings(occurrences: DataFrame) -> DataFrame:
    """Spelling groups of the words in ``occurrences(word)``, a row for each use.

    Words of fewer than ``LEAST_LETTERS`` letters or ``LEAST_COUNT`` uses, and
    nulls, are left out. Returns ``word``, ``form`` (its commonest near word if
    that is ``RATIO`` times as common, else null), ``root`` (where following the
    forms ends; the word itself without one), ``n``, ``n_near`` and ``form_n``. Of
    an empty table nothing is returned; other columns are not read."""
    work_root(occurrences.sparkSession)
    words = (occurrences.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word")
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT).checkpoint())
    is_form = F.col("near_n") >= RATIO * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_word")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")).checkpoint()
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
