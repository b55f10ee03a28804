"""Removal of lines that repeat or nearly repeat an earlier line.

The token set of a line is its distinct words (``textbytes``). A line is removed
when an earlier line of the corpus, in order of document id and line number, has
the same token set or one of Jaccard similarity 0.75 or more. Blank lines stay.

The join is exact. All lines order their tokens by one global order, rarest
first. Two similar sets of sizes ``m <= n`` must share a token among the first
``m - ceil(6/7 m) + 1`` tokens of the smaller and the first
``n - ceil(3/4 n) + 1`` of the larger, so only these prefixes are compared. Sizes
that differ too much, and positions that leave too few tokens to share, are
dropped before the sets are compared in full.

Rarity comes from a table of ``BUCKETS`` one-byte counters by token hash, which
rise ever slower, so that the commonest words stay out of the prefixes. Its size
is fixed, so it can be sent to every task; since any common order is valid,
tokens that share a counter cost time at most, never a match. Each line also
carries the parity of its token hashes in 128 bits: sets that differ in few
tokens differ in few of these bits, which rules out most chance candidates.

Lines with equal token sets form a class, placed at its first line. The prefixes
are dealt into parts by token, many to a row, and each part is compared in one
task. Where many lines share a token, they are first compared with ``HUBS`` early
ones, and only lines without a likely match there with all others, so a line with
thousands of variants doesn't expand into all pairs of them. If the match proves
wrong, the line is compared again with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wareflow.llm import textbytes
from wareflow.llm.columns import own_names
from wareflow.llm.membership import id_filter
from wareflow.llm.storage import stored
from wareflow.session import work_root
from wareflow.sources.tables import read_table

BUCKETS = 1 << 24
BLOCK = 1 << 18
PERCENT = 75
#: Texts split into lines at a time.
TEXTS = 1 << 10
#: Early lines of a frequent token that its other lines are first compared with.
HUBS = 8
#: A token that more lines share is frequent.
FREQUENT = 64
#: Share of the difference allowed up to which a match by parities is likely.
SURE = 0.5
#: Prefix tokens of one part, and those that a task gathers before it deals them.
PART_ROWS = 1 << 19
GATHERED = 1 << 18
#: One prefix token of a line; ``id`` tells lines with other token sets apart.
PREFIX = np.dtype([("token", "<u4"), ("size", "<u4"), ("at", "<u4"), ("parity", "<u8"), ("parity2", "<u8"),
                   ("id", "<u4"), ("line", "<u4"), ("doc_id", "<i8"), ("open", "u1")])
_CLASSES = "doc_id long, line long, set_id long, size long, block int, counts binary"
_PAIR = "old_doc long, old_line long, new_doc long, new_line long, more boolean"


def _lines(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, textbytes.Words]]:
    """``(texts' indices, line numbers, words)`` of all lines, in slices."""
    for first in range(0, len(texts), TEXTS):
        split = pc.split_pattern(pc.fill_null(texts.slice(first, TEXTS).cast(pa.string()), ""), "\n")
        lines, owner = split.flatten(), np.asarray(pc.list_parent_indices(split))
        offsets = np.asarray(split.offsets)
        numbers = np.arange(len(lines)) - (offsets[:-1] - offsets[0])[owner]
        for found in textbytes.words(lines):
            part = slice(found.first, found.first + len(found.bounds) - 1)
            yield owner[part] + first, numbers[part], found


def _sets(found: textbytes.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(line, token)`` sorted by both without repeats, and the start and
    digest of each line that has tokens."""
    line = np.repeat(np.arange(len(found.bounds) - 1, dtype=np.uint64), np.diff(found.bounds))
    # The line in the high bits and most of the hash below sort both at once.
    packed = np.sort((line << np.uint64(44)) | (found.hashes >> np.uint64(20)))
    packed = packed[np.diff(packed, prepend=packed[:1] + np.uint64(1)) != 0]
    line, token = (packed >> np.uint64(44)).astype(np.int64), packed & np.uint64((1 << 44) - 1)
    starts = np.flatnonzero(np.diff(line, prepend=-1))
    if not len(starts):
        return line, token, starts, token
    size = np.diff(starts, append=len(line)).astype(np.uint64)
    return line, token, starts, textbytes.mix(np.add.reduceat(textbytes.mix(token), starts) + size)


def _packed(rows: np.ndarray) -> bytes:
    """``rows`` compressed byte by byte of their fields, as most high bytes are zero."""
    return pa.compress(rows.view(np.uint8).reshape(len(rows), -1).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: np.dtype, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * kind.itemsize, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, n).T).view(kind).ravel()


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set digest of each line, then the partition's token counters in blocks."""
    counts = np.zeros(BUCKETS, dtype=np.uint16)
    names = ["doc_id", "line", "set_id", "size", "block", "counts"]
    for batch in batches:
        for owner, numbers, found in _lines(batch.column(1)):
            line, token, starts, digest = _sets(found)
            bucket, seen = np.unique(token >> np.uint64(20), return_counts=True)
            counts[bucket] = np.minimum(counts[bucket] + seen, 65535)
            rows = line[starts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(owner[rows])), pa.array(numbers[rows]),
                pa.array(digest.view(np.int64)), pa.array(np.diff(starts, append=len(line))), pa.nulls(len(rows), pa.int32()),
                pa.nulls(len(rows), pa.binary())], names)
    blocks = [k for k in range(BUCKETS // BLOCK) if counts[k * BLOCK:(k + 1) * BLOCK].any()]
    if blocks:
        empty = pa.nulls(len(blocks), pa.int64())
        yield pa.RecordBatch.from_arrays([
            empty, empty, empty, empty, pa.array(blocks, pa.int32()),
            pa.array([_packed(counts[k * BLOCK:(k + 1) * BLOCK]) for k in blocks], pa.binary())], names)


def _rarity(counts: np.ndarray) -> np.ndarray:
    """Counts in one byte: exact below 128, then six steps for each doubling."""
    steps = 128 + np.floor(6 * np.log2(np.maximum(counts, 128) / 128))
    return np.where(counts < 128, counts, np.minimum(steps, 255)).astype(np.uint8)


def _add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BLOCK, dtype=np.int64)
    for batch in batches:
        for table in batch.column("counts"):
            total += _unpacked(table.as_py(), np.dtype(np.uint16), BLOCK)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([_rarity(total).tobytes()], pa.binary())],
                                     ["block", "counts"])


def token_counts(blocks: DataFrame) -> np.ndarray:
    """The counters of all partitions added up, as ``BUCKETS`` bytes of ``_rarity``."""
    counts = np.zeros(BUCKETS, dtype=np.uint8)
    for block, table in blocks.groupBy("block").applyInArrow(_add_up, "block int, counts binary").toLocalIterator():
        counts[block * BLOCK:(block + 1) * BLOCK] = np.frombuffer(table, np.uint8)
    return counts


def _deal(rows: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """One row per part with its share of ``rows``."""
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    shares = np.split(rows[order], starts[1:])
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array([len(x) for x in shares], pa.int32()),
                                       pa.array([_packed(x) for x in shares], pa.binary())], ["part", "n", "rows"])


def prefixes(docs: DataFrame, counts, parts: int, wanted=None) -> DataFrame:
    """Prefix tokens of the lines, without tokens that no other line has, dealt
    into ``parts``. Of lines with equal sets in one partition later ones may be
    left out. With ``wanted`` counters, only tokens counted there are taken, and
    lines whose numbers are in the third column of ``docs`` are marked as open."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sets seen last and where, by the low bits of their digest. A repeat
        # missed here costs a few rows.
        done, place = np.zeros(1 << 16, dtype=np.uint64), np.zeros((1 << 16, 2), dtype=np.int64)
        waiting, held = [], 0
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for owner, numbers, found in _lines(batch.column(1)):
                line, token, starts, digest = _sets(found)
                if not len(starts):
                    continue
                size, doc, number = np.diff(starts, append=len(line)), ids[owner[line[starts]]], numbers[line[starts]]
                slot = (digest & np.uint64(len(done) - 1)).astype(np.int64)
                before = (place[slot, 0] < doc) | ((place[slot, 0] == doc) & (place[slot, 1] < number))
                fresh = ~((done[slot] == digest) & before) & (size > 2)
                done[slot], place[slot] = digest, np.stack([doc, number], axis=1)
                bit = np.uint64(1) << (token & np.uint64(63))
                half = (token & np.uint64(64)) > 0
                parity = np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), starts)
                parity2 = np.bitwise_xor.reduceat(np.where(half, np.uint64(0), bit), starts)
                seen = counts.value[token >> np.uint64(20)]
                row = np.repeat(np.arange(len(starts)), size)
                order = np.argsort((row.astype(np.uint64) << np.uint64(40)) | (seen.astype(np.uint64) << np.uint64(32))
                                   | (token >> np.uint64(12)), kind="stable")
                at = np.arange(len(line)) - starts[row]
                keep = (at <= size[row] - -(-size[row] * PERCENT // 100)) & (seen[order] > 1) & fresh[row]
                if wanted:
                    keep &= wanted.value[token[order] >> np.uint64(20)] > 0
                row, at, token = row[keep], at[keep], token[order[keep]]
                rows = np.zeros(len(row), PREFIX)
                rows["token"], rows["size"], rows["at"], rows["id"] = token >> np.uint64(12), size[row], at, digest[row] >> np.uint64(32)
                rows["parity"], rows["parity2"], rows["doc_id"], rows["line"] = parity[row], parity2[row], doc[row], number[row]
                if wanted:
                    lists = batch.column(2).to_pylist()
                    rows["open"] = np.array([n in (lists[k] or ()) for k, n in zip(owner[line[starts]], number)])[row]
                waiting.append((rows, (textbytes.mix(token) % np.uint64(parts)).astype(np.int32)))
                held += len(rows)
                if held >= GATHERED:
                    yield _deal(*(np.concatenate(x) for x in zip(*waiting)))
                    waiting, held = [], 0
        if held:
            yield _deal(*(np.concatenate(x) for x in zip(*waiting)))

    return docs.mapInArrow(find, "part int, n int, rows binary")


def _close(rows: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs ``rows[a], rows[b]`` with a common token have sizes,
    positions and parities that leave them similar enough."""
    m, n, i, j = rows["size"][a], rows["size"][b], rows["at"][a], rows["at"][b]
    least, most, total = np.minimum(m, n), np.maximum(m, n), m + n
    # A common token of the smaller set's first seventh exists in any similar pair.
    short = np.where(m <= n, i, j) <= least - -(-least * (2 * PERCENT) // (100 + PERCENT))
    on = np.flatnonzero(short & (least * 100 >= most * PERCENT) & (np.minimum(m - i, n - j) * (100 + PERCENT) >= total * PERCENT))
    out = np.zeros(len(a), dtype=bool)
    out[on] = _differ(rows, a[on], b[on]) * (100 + PERCENT) <= total[on] * (100 - PERCENT)
    return out


def _differ(rows: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits the parities of two lines differ."""
    return sum(np.bitwise_count(rows[p][a] ^ rows[p][b]).astype(np.int64) for p in ("parity", "parity2"))


def _with_hubs(rows: dict[str, np.ndarray], group: np.ndarray, starts: np.ndarray, early: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest of the early lines of each frequent token for the lines
    after them, and the lines that have one. ``early`` sorts rows by group and place."""
    size = np.diff(starts, append=len(group))
    lines = np.flatnonzero(size[group] > FREQUENT)
    best, hub = np.full(len(lines), 1 << 30), np.zeros(len(lines), dtype=np.int64)
    rank = np.empty(len(group), dtype=np.int64)
    rank[early] = np.arange(len(group)) - starts[group[early]]
    for k in range(HUBS):
        other = early[starts[group[lines]] + k]
        ok = np.flatnonzero(rank[lines] > k)
        ok = ok[_close(rows, lines[ok], other[ok])]
        differ = _differ(rows, lines[ok], other[ok])
        better = differ < best[ok]
        best[ok[better]], hub[ok[better]] = differ[better], other[ok[better]]
    # Differing tokens that cancel out in the parities count as well.
    differ = np.log1p(-np.minimum(best, 63) / 64) / np.log1p(-1 / 64)
    total = rows["size"][lines] + rows["size"][hub]
    found = (best < 1 << 30) & (differ * (100 + PERCENT) <= SURE * total * (100 - PERCENT))
    return hub[found], lines[found]


def _compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of an earlier and a later line of one part that may be similar."""
    rows = np.concatenate([_unpacked(data.as_py(), PREFIX, n.as_py()) for batch in batches
                           for n, data in zip(batch.column("n"), batch.column("rows"))])
    # Of lines with equal sets the first stays.
    order = np.lexsort((rows["line"], rows["doc_id"], rows["id"], (rows["token"].astype(np.uint64) << np.uint64(32)) | rows["size"]))
    same = np.ones(len(rows), dtype=bool)
    for name in ("token", "size", "id"):
        value = rows[name][order]
        same[1:] &= value[1:] == value[:-1]
    same[0] = False
    order = order[~same]
    # Column by column, so that no sorted copy of all rows is held besides.
    columns = {n: rows[n][order].astype(np.int64 if n in ("size", "at") else rows[n].dtype, copy=False) for n in PREFIX.names}
    n_rows = len(order)
    del rows, order
    starts = np.flatnonzero(np.diff(columns["token"].astype(np.int64), prepend=-1))
    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=n_rows))
    early = np.lexsort((columns["line"], columns["doc_id"], group))
    place = np.empty(n_rows, dtype=np.int64)
    place[early] = np.arange(n_rows)
    found, again = [], columns["open"].any()
    if again:
        settled = columns["open"] == 0
    else:
        settled = np.zeros(n_rows, dtype=bool)
        hub, lines = _with_hubs(columns, group, starts, early)
        settled[lines] = True
        found.append((hub, lines, np.ones(len(hub), dtype=bool)))

    def keep(a: np.ndarray, b: np.ndarray) -> None:
        old, new = np.where(place[a] < place[b], a, b), np.where(place[a] < place[b], b, a)
        on = ~settled[new]
        found.append((old[on], new[on], np.zeros(on.sum(), dtype=bool)))

    # Lines without a hub are compared with the next ones of their group, by
    # size, until the group ends or the sizes differ too much.
    left = np.flatnonzero(~settled)
    size, of = columns["size"][left], group[left]
    low = np.arange(len(left))
    low = low[columns["at"][left] <= size - -(-size * (2 * PERCENT) // (100 + PERCENT))]
    step = 1
    while len(low):
        low = low[:np.searchsorted(low, len(left) - step)]
        low = low[(of[low] == of[low + step]) & (size[low] * 100 >= size[low + step] * PERCENT)]
        close = low[_close(columns, left[low], left[low + step])]
        keep(left[close], left[close + step])
        step += 1
    # Then with the lines that have one.
    others = np.flatnonzero(settled)
    scale = (group[others] << 32) | columns["size"][others]
    first = np.searchsorted(scale, (of << 32) | -(-size * PERCENT // 100))
    last = np.searchsorted(scale, (of << 32) | (size * 100 // PERCENT), "right")
    while len(left):
        on = first < last
        left, first, last = left[on], first[on], last[on]
        close = _close(columns, left, others[first])
        keep(left[close], others[first[close]])
        first = first + 1
    old, new, more = (np.concatenate(x) for x in zip(*found))
    places = [pa.array(columns[c][k].astype(np.int64)) for k in (old, new) for c in ("doc_id", "line")]
    yield pa.RecordBatch.from_arrays([*places, pa.array(more)], ["old_doc", "old_line", "new_doc", "new_line", "more"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(new_doc, new_line, set_id)`` of the new lines whose token sets are
    similar enough to the old ones'. ``set_id`` is the digest of the new set."""
    def sets(lines: pa.Array) -> list[tuple[np.ndarray, int]]:
        out = []
        for found in textbytes.words(lines):
            line, token, starts, digest = _sets(found)
            held = dict(zip(line[starts].tolist(), zip(np.split(token, starts[1:]), digest.view(np.int64).tolist())))
            out += [held.get(k, (token[:0], 0)) for k in range(len(found.bounds) - 1)]
        return out
    for batch in batches:
        result = []
        for (a, digest), (b, _) in zip(sets(batch.column("new_text")), sets(batch.column("old_text"))):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            result.append(digest if shared * 100 >= (len(a) + len(b) - shared) * PERCENT else None)
        found = pa.array(result, pa.int64())
        places = [batch.column(c) for c in ("new_doc", "new_line")]
        yield pa.RecordBatch.from_arrays([*places, found], ["new_doc", "new_line", "set_id"]).filter(found.is_valid())


def _line_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``(doc, line, text)`` of the lines at ``places(doc, line)``, and few others."""
    wanted = id_filter(places.select(F.xxhash64("doc", "line").alias("place")))
    lines = docs.select(F.col("doc_id").alias("doc"), F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
    return lines.withColumn("line", F.col("line").cast("bigint")).where(wanted(F.xxhash64("doc", "line")))


def _matched(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``(new_doc, new_line, set_id)`` of the later lines of ``pairs`` that are
    similar enough to the earlier ones."""
    side = lambda name: [F.col(f"{name}_doc").alias("doc"), F.col(f"{name}_line").alias("line")]
    lines = _line_texts(docs, pairs.select(side("old")).unionByName(pairs.select(side("new"))))
    texts = lambda name: lines.toDF(f"{name}_doc", f"{name}_line", f"{name}_text")
    both = pairs.join(texts("old"), ["old_doc", "old_line"]).join(texts("new"), ["new_doc", "new_line"])
    return both.select("new_doc", "new_line", "new_text", "old_text").mapInArrow(
        _similar, "new_doc long, new_line long, set_id long").distinct()


def _line_counts(places: DataFrame, docs: DataFrame) -> DataFrame:
    """Token counters of the lines at ``places(doc, line)``, in blocks. The lines
    are dealt anew before they are counted: each step in Python holds a process of
    its own, so a task should have one of them only."""
    texts = _line_texts(docs, places).repartition("doc", "line").select(F.col("doc").alias("doc_id"), "text")
    return texts.mapInArrow(_classes, _CLASSES).where("block IS NOT NULL").select("block", "counts")


def similar_sets(docs: DataFrame, counts, parts: int) -> DataFrame:
    """``set_id`` of all token sets that are similar to one of a line before
    their own first line."""
    def pairs(dealt: DataFrame) -> DataFrame:
        found = dealt.groupBy("part").applyInArrow(_compare, _PAIR)
        return found.groupBy("old_doc", "old_line", "new_doc", "new_line").agg(F.max("more").alias("more")).checkpoint()

    new = ["new_doc", "new_line"]
    likely = pairs(prefixes(docs, counts, parts))
    done = _matched(likely, docs).checkpoint()
    # Lines that were compared with hubs only, though no hub is similar after all.
    missed = likely.where("more").select(new).distinct().join(done, new, "left_anti").checkpoint()
    if missed.isEmpty():
        return done.select("set_id").distinct()
    wanted = docs.sparkSession.sparkContext.broadcast(token_counts(_line_counts(missed.toDF("doc", "line"), docs)))
    lines = missed.groupBy(F.col("new_doc").alias("doc_id")).agg(F.collect_set("new_line").alias("open"))
    rest = pairs(prefixes(docs.join(lines, "doc_id", "left").select("doc_id", "text", "open"), counts, parts, wanted))
    return done.unionByName(_matched(rest, docs)).select("set_id").distinct()


@F.arrow_udf(StringType())
def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Texts without the lines listed as number and set digest by turns."""
    drop = [set(zip(r[::2], r[1::2])) for r in removed.to_pylist()]
    gone = [set() for _ in drop]
    for owner, numbers, found in _lines(texts):
        line, _, starts, digest = _sets(found)
        for k, value in zip(line[starts], digest.view(np.int64).tolist()):
            if (int(numbers[k]), value) in drop[owner[k]]:
                gone[owner[k]].add(int(numbers[k]))
    return pa.array([None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in g)
                     for t, g in zip(texts.to_pylist(), gone)], pa.string())


def drop_similar_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, exactly or nearly.

    Keeps every row and column, and adds ``n_removed``, the number of lines
    taken out of ``text``. A null text stays null. A document whose lines are
    all removed has an empty text. Rows with a null doc_id are left as they
    are; rows that repeat a doc_id are read as one place, so equal lines at the
    same number stay in each.
    """
    spark = docs.sparkSession
    work_root(spark)
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    doc, gone, near = own_names("doc", "gone", "near")
    with stored(texts.mapInArrow(_classes, _CLASSES), "line_sets") as seen:
        counts = spark.sparkContext.broadcast(token_counts(seen.where("block IS NOT NULL").select("block", "counts")))
        lines = seen.where("block IS NULL").select("doc_id", "line", "set_id")
        tokens = seen.agg(F.sum(F.floor(F.col("size") * (100 - PERCENT) / 100) + 1)).first()[0] or 0
        place = F.struct("doc_id", "line")
        kept = lines.groupBy("set_id").agg(F.min(place).alias("kept"), F.count("*").alias("n"))
        similar = similar_sets(texts, counts, tokens // PART_ROWS + 1).withColumn("similar", F.lit(True))
        repeats = kept.join(similar, "set_id", "left").where("similar OR n > 1")
        removed = (lines.join(repeats, "set_id").where(F.col("similar") | (place != F.col("kept")))
                   .groupBy(F.col("doc_id").alias(doc))
                   .agg(F.flatten(F.collect_set(F.array("line", "set_id"))).alias(gone)).checkpoint())
    touched = id_filter(removed.select(doc))(F.col("doc_id").cast("bigint"))
    marked = docs.withColumn(near, F.coalesce(touched, F.lit(False)))
    cut = marked.where(near).join(removed, F.col("doc_id") == F.col(doc), "left")
    new = F.when(F.col(gone).isNotNull(), _without(F.col("text"), F.coalesce(gone, F.array().cast("array<bigint>")))).otherwise(F.col("text"))
    # One generated row per document: filters on the text stay above it, so the lines
    # are taken out once and not again in the filter, in another Python process.
    cut = (cut.withColumn("n_removed", F.coalesce(F.size(gone) / 2, F.lit(0)).cast("bigint"))
           .withColumn("text", F.explode(F.array(new))))
    columns = [*(F.col(f"`{c}`") for c in docs.columns if c != "n_removed"), F.col("n_removed")]
    rest = marked.where(~F.col(near)).withColumn("n_removed", F.lit(0).cast("bigint"))
    return cut.select(columns).unionByName(rest.select(columns))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without repeated and nearly repeated lines."""
    return drop_similar_lines(read_table(spark, folder, "documents"))
