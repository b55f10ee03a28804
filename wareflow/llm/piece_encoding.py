"""Encoding of texts into the pieces of a SentencePiece BPE model, and back.

A text is cut into words where no piece can reach across: before each run of
spaces and around line ends. The pieces of a word are the edges of a lattice over
its characters. Spark builds the lattices of the ``FREQUENT`` most common words
of the corpus relationally: it explodes each word's substrings up to the longest
piece, joins them with the piece table and groups the edges by word. A fold over
each lattice then joins, again and again, the neighbours whose union is the
best-scored edge. That is how a BPE model segments; the path of the highest total
score, which unigram models take, gives other pieces.

The finished words go to every task, as their number is bounded. Rarer words are
segmented where they occur, by the same rule. Characters without a piece become
one piece per byte. Encoding a null text gives null, an empty text no pieces;
decoding gives the text back unchanged. Repeated rows are encoded alike, and an
empty table gives an empty one.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from wareflow.llm.textbytes import text_slices
from wareflow.sources.tables import read_table

FREQUENT = 50_000
#: Longer words are left to the tasks, as the fold takes quadratic time.
LONGEST = 40
#: Words whose pieces a task remembers.
KEPT_WORDS = 400_000
#: Text encoded at a time.
PART_BYTES = 1 << 20
SPACE = "▁"


class Pieces(NamedTuple):
    """Ids and scores of a model's ordinary pieces, and ids of its 256 bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    bytes: list[int]

    @classmethod
    def load(cls, path: str) -> Pieces:
        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ids = {model.id_to_piece(i): i for i in plain}
        return cls(ids, {p: model.get_score(i) for p, i in ids.items()},
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def spell(self, parts: list[str]) -> list[int]:
        out = []
        for part in parts:
            if part in self.ids:
                out.append(self.ids[part])
            else:
                out += [self.bytes[b] for b in part.encode()]
        return out

    def spellings(self) -> pa.Array:
        """The bytes that each id stands for."""
        spelled = {i: p.encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(self.bytes)}
        return pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.binary())

    def segment(self, word: str) -> list[int]:
        """Ids of one word: join the best-scored neighbours, leftmost first."""
        if len(word) > LONGEST:
            return self.segment_long(word)
        parts, score, none = list(word), self.scores.get, float("-inf")
        scores = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > none:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], none)
        return self.spell(parts)

    def segment_long(self, word: str) -> list[int]:
        """The same with a queue of joins, whose time grows little with length."""
        parts, after, before = list(word), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        queue = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (score := self.scores.get(parts[i] + parts[j])) is not None:
                heapq.heappush(queue, (-score, i, j, len(parts[i]) + len(parts[j])))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, size = heapq.heappop(queue)
            if not parts[i] or not parts[j] or after[i] != j or len(parts[i]) + len(parts[j]) != size:
                continue
            parts[i] += parts[j]
            parts[j] = ""
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return self.spell([p for p in parts if p])


class Dictionary:
    """Words with their pieces, in arrays: ``sizes[k]`` ids from ``items[starts[k]]``
    on are those of word ``k``, in which a space stands for ``SPACE``.

    New words are segmented many at once by the rule of ``Pieces.segment``: those of
    equal length form a table with a row for each word, and every step joins the
    best-scored neighbours of each row, which leaves a table one column narrower.
    Words beyond ``KEPT_WORDS`` push out all but the first ones."""

    def __init__(self, pieces: Pieces, words: dict[str, list[int]]) -> None:
        ids = pieces.ids
        self.pieces, self.first = pieces, len(words)
        self.words = pa.array([w.replace(SPACE, " ") for w in words], pa.string())
        self.items = np.array([i for found in words.values() for i in found], np.int32)
        self.sizes = np.array([len(found) for found in words.values()], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.full(0x110000, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        self.letters[ord(" ")] = self.letters[ord(SPACE)]
        rank = {x: k for k, x in enumerate(sorted(set(pieces.scores.values())))}
        made = sorted((ids[p[:k]] << 32 | ids[p[k:]], rank[pieces.scores[p]] << 32 | i)
                      for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        # The last pair is above all that occur.
        self.pairs, self.made = np.array([*made, (np.iinfo(np.int64).max, -1)], np.int64).T.copy()

    def encode(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and where those of each word begin,
        with the end of the last."""
        if len(self.words) > KEPT_WORDS:
            self.words, self.starts, self.sizes = (x[:self.first] for x in (self.words, self.starts, self.sizes))
            self.items = self.items[:self.sizes.sum()]
        place = pc.index_in(words.dictionary, self.words)
        new = place.is_null()
        place = place.fill_null(0).to_numpy().astype(np.int64)
        place[np.flatnonzero(new)] = len(self.words) + np.arange(new.true_count)
        self.add(words.dictionary.filter(new))
        order = place[words.indices.to_numpy()]
        size = self.sizes[order]
        ends = np.concatenate([[0], np.cumsum(size)])
        return self.items[np.arange(ends[-1]) + np.repeat(self.starts[order] - ends[:-1], size)], ends

    def made_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and id of the piece that each two pieces make, -1 for none."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.made[at], -1)

    def add(self, words: pa.Array) -> None:
        letters = self.letters[np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)]
        length = pc.utf8_length(words).to_numpy().astype(np.int64)
        first = np.cumsum(length) - length
        # Long words, and those with letters that are no pieces, go one by one.
        alone = length > LONGEST
        alone[np.searchsorted(first, np.flatnonzero(letters < 0), "right") - 1] = True
        starts, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        found, held = [self.items], len(self.items)

        def finish(at: np.ndarray, ids: np.ndarray, size: np.ndarray) -> None:
            nonlocal held
            sizes[at], starts[at] = size, held + np.cumsum(size) - size
            found.append(ids)
            held += len(ids)

        lists = [self.pieces.segment(w.replace(" ", SPACE)) for w in words.filter(pa.array(alone)).to_pylist()]
        finish(np.flatnonzero(alone), np.array([i for ids in lists for i in ids], np.int32),
               np.array([len(ids) for ids in lists], np.int64))
        row, parts, joins = np.zeros(0, np.int64), np.zeros((0, LONGEST), np.int32), np.zeros((0, LONGEST - 1), np.int64)
        for n in range(LONGEST, 0, -1):
            fresh = np.flatnonzero((length == n) & ~alone)
            if len(fresh):
                cut = letters[first[fresh][:, None] + np.arange(n)]
                row, parts = np.concatenate([row, fresh]), np.concatenate([parts, cut])
                joins = np.concatenate([joins, self.made_of(cut[:, :-1], cut[:, 1:])])
            if n == 1:
                finish(row, parts.ravel(), np.ones(len(row), np.int64))
                break
            each, best = np.arange(len(row)), (joins >> 32).argmax(axis=1)
            made = joins[each, best]
            on = made >= 0
            finish(row[~on], parts[~on].ravel(), np.full(len(row) - on.sum(), n))
            row, parts, joins, best, each = row[on], parts[on], joins[on], best[on], each[:on.sum()]
            parts[each, best] = made[on] & 0xFFFFFFFF
            parts, joins = _without(parts, best + 1), _without(joins, best)
            for at in (best - 1, best):
                on = np.flatnonzero((at >= 0) & (at < n - 2))
                joins[on, at[on]] = self.made_of(parts[on, at[on]], parts[on, at[on] + 1])
        self.words = pa.concat_arrays([self.words, words])
        self.items = np.concatenate(found)
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])


def _without(table: np.ndarray, column: np.ndarray) -> np.ndarray:
    """``table`` without one value of each row."""
    keep = np.ones(table.shape, bool)
    keep[np.arange(len(table)), column] = False
    return table[keep].reshape(len(table), table.shape[1] - 1)


def lattices(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``words(word)`` with ``edges``: start, end and score of each piece in it."""
    spark = words.sparkSession
    table = F.broadcast(spark.createDataFrame(list(pieces.scores.items()), "piece string, score double"))
    longest = max(map(len, pieces.scores))
    last = F.char_length("word")
    spans = F.flatten(F.transform(F.sequence(F.lit(0), last - 1), lambda i: F.transform(
        F.sequence(i + 1, F.least(i + longest, last)), lambda j: F.struct(i.alias("start"), j.alias("end")))))
    edges = words.where("word <> ''").select("word", F.explode(spans).alias("span"))
    edges = edges.withColumn("piece", F.expr("substring(word, span.start + 1, span.end - span.start)"))
    return edges.join(table, "piece").groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("span"), F.col("score")))).alias("edges"))


def fold(word: Column, edges: Column) -> Column:
    """Ends of the parts into which the best joins leave a word."""
    def join_best(cuts: Column, _: Column) -> Column:
        score = lambda i: F.try_element_at(edges, F.struct(F.get(cuts, i).alias("start"), F.get(cuts, i + 2).alias("end")))
        best = F.array_max(F.filter(F.transform(
            F.sequence(F.lit(0), F.size(cuts) - 3), lambda i: F.struct(score(i).alias("score"), (-i).alias("back"))),
            lambda x: x["score"].isNotNull()))
        joined = F.concat(F.slice(cuts, F.lit(1), 1 - best["back"]), F.slice(cuts, 3 - best["back"], F.size(cuts)))
        return F.when(F.size(cuts) > 2, F.coalesce(joined, cuts)).otherwise(cuts)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(word)), F.sequence(F.lit(0), F.char_length(word)), join_best)


def frequent_words(docs: DataFrame, pieces: Pieces) -> dict[str, list[int]]:
    """The ids of the ``FREQUENT`` most common words of ``docs(text)``."""
    words = docs.select(F.explode(F.split(F.translate("text", "\n", " "), " ")).alias("word"))
    top = (words.where(F.char_length("word") < LONGEST).groupBy("word").agg(F.count("*").alias("n"))
           .orderBy(F.desc("n"), "word").limit(FREQUENT)
           .repartition(docs.sparkSession.sparkContext.defaultParallelism, "word")
           .select(F.concat(F.lit(SPACE), "word").alias("word")))
    cuts = lattices(top, pieces).select("word", fold(F.col("word"), F.col("edges")).alias("cuts"))
    return {w: pieces.spell([w[a:b] for a, b in zip(c, c[1:])]) for w, c in cuts.toLocalIterator()}


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts`` in one array, each with the spaces before it,
    and where those of each text begin and end. The first word of a text has one
    space more than the text; null and empty texts have no words."""
    full = [f" {t.replace(SPACE, ' ')}".encode() if t else b"" for t in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, full)])
    text = b"".join(full)
    data = np.frombuffer(text, np.uint8)
    line, space = data == ord("\n"), data == ord(" ")
    opens = line | space
    opens[1:] &= ~(space[1:] & space[:-1])
    opens[1:] |= line[:-1]
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.append(np.flatnonzero(opens), len(data)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(text))
    return words, np.searchsorted(starts, offsets)


def decoded(ids: np.ndarray, ends: np.ndarray, spelled: pa.Array) -> list[str]:
    """The texts whose pieces are ``ids`` between two of ``ends`` each."""
    parts = spelled.take(pa.array(ids))
    text = (parts.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
    at = np.frombuffer(parts.buffers()[1], np.int32)[ends].tolist() if len(ids) else [0] * len(ends)
    return [text[a:b].decode().replace(SPACE, " ")[1:] for a, b in zip(at, at[1:])]


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``pieces``, the ids of ``text``, and ``decoded``, the text
    that they give back. Columns of these names are replaced."""
    pieces = Pieces.load(model_file)
    known = docs.sparkSession.sparkContext.broadcast(Dictionary(pieces, frequent_words(docs, pieces)))

    docs = docs.drop("pieces", "decoded")
    at = docs.columns.index("text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known.value
        spelled = words.pieces.spellings()
        for batch in batches:
            # About a megabyte of text at a time, so that a task never holds the
            # pieces and the decoded texts of a whole batch.
            for first, _, offsets in text_slices(batch.column(at), PART_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                found, bounds = cut_words(part.column(at))
                flat, ends = words.encode(found.dictionary_encode())
                ends = ends[bounds]
                gone = part.column(at).is_null()
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat), mask=gone)
                texts = pa.array(decoded(flat, ends, spelled), pa.string(), mask=gone.to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([*part.columns, pieces, texts], [*part.schema.names, "pieces", "decoded"])

    schema = StructType([*docs.schema.fields, StructField("pieces", ArrayType(IntegerType())), StructField("decoded", StringType())])
    return docs.mapInArrow(work, schema)


def encode_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``docs`` encoded with the piece model in the folder ``tokenizers``, by
    default the one that the environment variable TOKENIZER_DIR names."""
    return encode(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of the ``documents``, and whether they give the text back."""
    found = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("pieces").cast("bigint").alias("n_pieces"), "pieces",
                        (F.col("decoded") == F.col("text")).alias("round_trip"))
