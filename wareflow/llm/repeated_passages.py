"""Removal of passages that repeat across documents, found by shared anchors.

An anchor is a run of ``GRAM`` bytes whose hash is the smallest among ``WINDOW``
neighbouring runs. Which runs are anchors depends on the text around them alone,
so any two places that share ``MIN_BYTES`` bytes share an anchor. The first place
of an anchor, in order of document id and position, is kept. Every other place is
compared with it byte by byte in both directions, and what agrees there is a
repeat. Repeats that touch or overlap form a passage; passages of ``MIN_BYTES`` at
least are removed, in whole words where the text has white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from wareflow.llm import textbytes
from wareflow.llm.columns import own_names
from wareflow.llm.membership import id_filter
from wareflow.session import work_root
from wareflow.sources.tables import read_table

GRAM = 81
#: No more than ``GRAM``, so that neighbouring anchors leave no gap between them.
WINDOW = 80
MIN_BYTES = GRAM + WINDOW - 1
_WHITE = b" \t\n\v\f\r"
_NONE = np.uint64((1 << 64) - 1)
_RESULT = StructType([StructField("text", StringType()), StructField("n_removed", LongType()),
                      StructField("n_shared", LongType()), StructField("first_docs", ArrayType(LongType()))])
_RUN = StructType([StructField("start", LongType()), StructField("end", LongType())])
_REACH = StructType([StructField("left", LongType()), StructField("right", LongType())])


def _over_window(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` of each ``WINDOW`` neighbouring values, by their first."""
    size = 1
    while size < WINDOW:
        step = min(size, WINDOW - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and digests of the anchors of all texts."""
    if len(data) < MIN_BYTES:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    starts = np.arange(len(data) - GRAM + 1)
    digests = np.minimum(textbytes.span_hashes(data, starts, starts + GRAM), _NONE - np.uint64(1))
    least = _over_window(digests, np.minimum)
    # Windows that reach into the next text say nothing.
    room = np.repeat(offsets[1:], np.diff(offsets))[:len(least)] - np.arange(len(least))
    least[room < MIN_BYTES] = 0
    edge = np.zeros(WINDOW - 1, np.uint64)
    at = np.flatnonzero(digests == _over_window(np.concatenate([edge, least, edge]), np.maximum))
    # A text that repeats itself at short distances has the same anchor over and over: a few will do.
    found, owner = digests[at], np.searchsorted(offsets, at, "right")
    new = np.ones(len(at), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    part = (at - at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]) // (WINDOW // 2)
    new[1:] |= part[1:] != part[:-1]
    return at[new], found[new]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in textbytes.text_slices(batch.column(1)):
            starts, digests = _anchors(data, offsets)
            owner = np.searchsorted(offsets, starts, "right") - 1
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(first + owner)), pa.array(starts - offsets[owner]),
                pa.array(digests.view(np.int64))], ["doc_id", "start", "digest"])


def anchors(docs: DataFrame) -> DataFrame:
    """Anchors ``(doc_id, start, digest)`` of ``docs(doc_id, text)``, in bytes."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _find, "doc_id long, start long, digest long")


@F.arrow_udf(ArrayType(_RUN))
def _runs(starts: pa.Array) -> pa.Array:
    """Stretches that anchors at the same distance from their first places cover."""
    out = []
    for found in starts.to_pylist():
        runs = []
        for at in sorted(found):
            if runs and at <= runs[-1]["end"]:
                runs[-1]["end"] = at + GRAM
            else:
                runs.append({"start": at, "end": at + GRAM})
        out.append(runs)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def _agree(a: bytes, b: bytes) -> int:
    """Length of the common beginning; one less if only one text has a word that
    ends there, so that this word is not taken for a common one."""
    n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    ends = [n == len(s) or s[n] in _WHITE for s in (a, b)]
    return n - (n < WINDOW and ends[0] != ends[1] and not (n and a[n - 1] in _WHITE))


@F.arrow_udf(_REACH)
def _reach(before: pa.Array, first_before: pa.Array, after: pa.Array, first_after: pa.Array) -> pa.Array:
    """How many bytes agree on either side."""
    sides = zip(*(c.to_pylist() for c in (before, first_before, after, first_after)))
    return pa.array([{"left": _agree(a[::-1], b[::-1]), "right": _agree(c, d)} for a, b, c, d in sides],
                    pa.struct([("left", pa.int64()), ("right", pa.int64())]))


def repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, end, first_doc, first)``: stretches of bytes that an
    earlier place holds, and with ``first`` = 1 those places themselves."""
    found = anchors(docs)
    place = F.struct("doc_id", "start")
    first = found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Within a document, a place that overlaps the first one is part of it.
    apart = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") >= F.col("first.start") + GRAM)
    runs = (found.join(first, "digest").where(apart)
            .groupBy("doc_id", F.col("first.doc_id").alias("first_doc"), (F.col("start") - F.col("first.start")).alias("shift"))
            .agg(_runs(F.collect_set("start")).alias("runs")).select("doc_id", "first_doc", "shift", F.inline("runs"))
            .withColumns({"first_start": F.col("start") - F.col("shift"), "first_end": F.col("end") - F.col("shift")})
            .checkpoint())
    # Anything that agrees further than a window away has an anchor of its own there.
    own, other = ["doc_id", "start", "end"], ["first_doc", "first_start", "first_end"]
    spots = runs.select(own).union(runs.select(other)).distinct()
    texts = docs.where(id_filter(runs.select("doc_id").union(runs.select("first_doc")))(F.col("doc_id").cast("bigint"))).select(
        F.col("doc_id").cast("bigint"), F.encode(F.col("text").cast("string"), "UTF-8").alias("data"))
    cut = lambda at, size: F.substring("data", (at + 1).cast("int"), size.cast("int"))
    around = (spots.join(texts, "doc_id").select(
        *own, cut(F.greatest(F.col("start") - WINDOW, F.lit(0)), F.least("start", F.lit(WINDOW))).alias("before"),
        cut(F.col("end"), F.lit(WINDOW)).alias("after"))
        .groupBy(own).agg(F.min(F.struct("before", "after")).alias("around")).checkpoint())
    there = around.withColumnsRenamed(dict(zip(own, other)) | {"around": "first_around"})
    reach = (runs.join(around, own).join(there, other)
             .withColumn("reach", _reach("around.before", "first_around.before", "around.after", "first_around.after")))
    left = F.when(F.col("doc_id") == F.col("first_doc"), F.least("reach.left", F.col("shift") - GRAM)).otherwise(F.col("reach.left"))
    reach = reach.select("doc_id", "first_doc", "first_start", (F.col("start") - left).alias("start"),
                         (F.col("end") + F.col("reach.right")).alias("end"), "shift").checkpoint()
    # All stretches with the same anchor overlap, so their union is one.
    firsts = reach.groupBy("first_doc", "first_start").agg(
        F.min(F.col("start") - F.col("shift")).alias("start"), F.max(F.col("end") - F.col("shift")).alias("end"))
    return (reach.select(*own, "first_doc", F.lit(0).cast("bigint").alias("first"))
            .unionByName(firsts.select(F.col("first_doc").alias("doc_id"), "start", "end", "first_doc",
                                       F.lit(1).cast("bigint").alias("first"))))


def _passages(spans: list) -> list:
    """``[start, end, documents]`` of overlapping or touching ``spans``."""
    out = []
    for start, end, docs in sorted(spans, key=lambda s: s[:2]):
        if out and start <= out[-1][1]:
            out[-1] = [out[-1][0], max(end, out[-1][1]), out[-1][2] | docs]
        else:
            out.append([start, end, docs])
    return out


def _whole_words(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The whole words of a stretch; whole characters if no word ends near by."""
    opens = lambda i: i == 0 or data[i - 1] in _WHITE
    closes = lambda i: i == len(data) or data[i - 1] in _WHITE or data[i] in _WHITE
    start = next((i for i in range(start, min(start + GRAM // 2, end)) if opens(i)), start)
    end = next((i for i in range(end, max(end - GRAM // 2, start), -1) if closes(i)), end)
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


@F.arrow_udf(_RESULT)
def _cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
    """Texts without their repeated passages. ``marks`` lists start, end, the
    first document and whether this is the first place, for each stretch."""
    out = []
    for text, found in zip(texts.to_pylist(), marks.to_pylist()):
        data, spans = (text or "").encode(), ([], [])
        for start, end, doc, first in zip(*[iter(found)] * 4):
            spans[first].append((start, end, {doc}))
        gone, firsts = ([[*_whole_words(data, a, b), docs] for a, b, docs in _passages(s) if b - a >= MIN_BYTES] for s in spans)
        kept, at = [], 0
        for start, end, _ in gone:
            kept.append(data[at:start])
            at = end
        kept = b"".join([*kept, data[at:]]).decode()
        chars = lambda rs: sum(len(data[a:b].decode()) for a, b, _ in rs)
        out.append({"text": text if not gone else kept, "n_removed": chars(gone), "n_shared": chars(_passages(gone + firsts)),
                    "first_docs": sorted(set().union(*(docs for _, _, docs in gone)))})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_removed", pa.int64()), ("n_shared", pa.int64()),
                                    ("first_docs", pa.list_(pa.int64()))]))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without passages that an earlier document or place holds.

    Keeps every row and column and adds ``n_removed`` (characters taken out),
    ``n_shared`` (characters in passages that occur elsewhere too, first places
    included) and ``first_docs`` (ids of the documents that keep what was taken
    out). Null texts stay null. Rows with a null doc_id are left as they are;
    rows that repeat a doc_id are read as one place and keep their passages.
    """
    work_root(docs.sparkSession)
    added = ["n_removed", "n_shared", "first_docs"]
    columns = [f"`{c}`" for c in docs.columns if c not in added]
    doc, spans, near, new = own_names("doc", "spans", "near", "new")
    marks = (repeats(docs.where("doc_id IS NOT NULL")).groupBy(F.col("doc_id").alias(doc))
             .agg(F.flatten(F.collect_set(F.array("start", "end", "first_doc", "first"))).alias(spans)).checkpoint())
    touched = F.coalesce(id_filter(marks.select(doc))(F.col("doc_id").cast("bigint")), F.lit(False))
    split = docs.select(columns).withColumn(near, touched)
    cut = (split.where(near).join(marks, F.col("doc_id") == F.col(doc), "left")
           .withColumn(new, _cut(F.col("text"), F.coalesce(spans, F.array().cast("array<bigint>"))))
           .withColumns({"text": F.col(f"{new}.text")} | {c: F.col(f"{new}.{c}") for c in added}))
    rest = split.where(~F.col(near)).withColumns({
        "n_removed": F.lit(0).cast("bigint"), "n_shared": F.lit(0).cast("bigint"),
        "first_docs": F.array().cast("array<bigint>")})
    return cut.select(*columns, *added).unionByName(rest.select(*columns, *added))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without passages repeated across documents."""
    return drop_repeated_passages(read_table(spark, folder, "documents"))
