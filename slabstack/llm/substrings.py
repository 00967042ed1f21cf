"""Removal of long word sequences that an earlier document already has, by recompression.

Rounds replace runs and pairs of neighbouring symbols by names that are hashes of what they
stand for, so every occurrence of a sequence gets the same names anywhere in the corpus,
except near its ends. A window of 50 words keeps at least one whole symbol whatever
surrounds it. Only stretches of symbols that several texts share can hold a repeated window,
and only their windows are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstack.llm.packing import pack, part_count, run_starts, schema, unpack
from slabstack.llm.words import WordHashes, mix, windows
from slabstack.session import run_folder

WINDOW = 50
PAIR_ROUNDS = 3
#: Words at each end of a repeated sequence whose symbols may depend on what lies outside:
#: a run of two, then a symbol of up to 2, 4 and 8 words in the pair rounds.
EDGE = 2 + sum(2 << r for r in range(PAIR_ROUNDS))
CORE = WINDOW - 2 * EDGE  # 18 words, more than the longest symbol of 16
SYMBOL = {"low": "u4", "high": "u2", "node": "i8", "start": "u4", "size": "u1"}
SHARED = {"node": "i8", "start": "u4", "size": "u1"}
PLACE = {"window": "u8", "doc": "i8", "node": "i8", "start": "u4"}
REPEAT = {"node": "i8", "start": "u4"}
SPANS = "node long, starts binary, ends binary"


def _join(names: np.ndarray, starts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each symbol marked ``first`` and the one after it by one symbol."""
    at = np.flatnonzero(first)
    names = names.copy()
    names[at] = mix(names[at] * np.uint64(3) + mix(names[at + 1]))
    return np.delete(names, at + 1), np.delete(starts, at + 1)


def symbols(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, first words and lengths of the symbols that a sequence of word hashes shrinks to."""
    names, starts = words, np.arange(len(words), dtype=np.uint32)
    equal = np.concatenate(([False], names[1:] == names[:-1], [False]))
    names, starts = _join(names, starts, equal[1:-1] & ~equal[:-2] & ~equal[2:])  # runs of exactly two
    for number in range(PAIR_ROUNDS):
        right = mix(names + np.uint64(number + 1)) >> np.uint64(63) == 1
        names, starts = _join(names, starts, ~right[:-1] & right[1:])
    return names, starts, np.diff(np.append(starts, np.uint32(len(words)))).astype("u1")


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal values together, where each run of them starts, and its length."""
    order = np.argsort(values, kind="stable")
    starts = run_starts(values[order])
    return order, starts, np.diff(np.append(starts, len(order)))


def _several(names: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each symbol's name occurs in at least two texts; one symbol for each such name."""
    order, starts, sizes = _runs(names)
    held = node[order]
    several = np.minimum.reduceat(held, starts) != np.maximum.reduceat(held, starts)
    shared = np.empty(len(names), bool)
    shared[order] = np.repeat(several, sizes)
    return shared, order[starts[several]]


def _settled(table: pa.Table, parts: int) -> bool:
    """Whether a group holds results that were clear before the shuffle, by text."""
    return table.column("part")[0].as_py() >= parts


def _name(parts: int):
    """Name the symbols of each text and send them to the part of their name.

    What several texts of a batch share needs no comparison: it goes to parts by text, numbered
    from ``parts`` on, and one symbol stands for it in the part of its name. So a frequent word
    gives that part one entry a batch, not one for each use.
    """
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, seen = WordHashes(), set()
        for batch in batches:
            rows = []
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if node in seen:  # copies enter once from each task
                    continue
                seen.add(node)
                words = memo.of(text.as_py().encode("utf-8", "replace").split())
                if len(words) >= WINDOW:
                    rows.append((node, *symbols(words)))
            if rows:
                names = np.concatenate([r[1] for r in rows])
                node = np.repeat(np.array([r[0] for r in rows], "i8"), [len(r[1]) for r in rows])
                start, size = (np.concatenate([r[i] for r in rows]) for i in (2, 3))
                shared, ones = _several(names, node)
                part = (((names >> np.uint64(48)) * np.uint64(parts)) >> np.uint64(16)).astype("i8")
                sent = np.concatenate((np.arange(len(names)), ones))
                part = np.concatenate((np.where(shared, parts + node % parts, part), part[ones]))
                names = np.where(part < parts, names[sent], np.uint64(0))  # a settled symbol needs no name
                yield from pack(part, 2 * parts, {
                    "low": names.astype("u4"), "high": (names >> np.uint64(32)).astype("u2"),
                    "node": node[sent], "start": start[sent], "size": size[sent]})
    return name


def _empty(columns: dict[str, str]) -> pa.Table:
    return pa.schema([("part", pa.int32()), *((n, pa.binary()) for n in columns)]).empty_table()


def _shared(parts: int):
    def shared(table: pa.Table) -> pa.Table:
        """The symbols that at least two texts have."""
        low, high, node, start, size = unpack(table, SYMBOL)
        kept = slice(None) if _settled(table, parts) else _several(low | high.astype("u8") << np.uint64(32), node)[0]
        rows = list(pack(node[kept] % parts, parts, {"node": node[kept], "start": start[kept], "size": size[kept]}))
        return pa.Table.from_batches(rows) if rows else _empty(SHARED)
    return shared


def _spans(node: np.ndarray, start: np.ndarray, end: np.ndarray, least: int) -> pa.Table:
    """Per node, the unions of its touching or overlapping spans that have ``least`` words."""
    order = np.lexsort((start, node))
    node, start, end = node[order], start[order].astype("i8"), end[order].astype("i8")
    firsts = run_starts(node)
    # ends only grow within a node once every node's words come after those of the one before
    shift = np.repeat(np.arange(len(firsts)) << 40, np.diff(np.append(firsts, len(node))))
    reach = np.maximum.accumulate(end + shift)
    begins = np.flatnonzero(np.concatenate(([True], start[1:] + shift[1:] > reach[:-1]))) if len(node) else firsts
    low, high, owner = start[begins], (reach - shift)[np.append(begins[1:], len(node)) - 1] if len(node) else start, node[begins]
    long = high - low >= least
    low, high, owner = low[long].astype("u4"), high[long].astype("u4"), owner[long]
    firsts = run_starts(owner)
    bounds = list(zip(firsts, np.append(firsts[1:], len(owner)))) if len(owner) else []
    return pa.table({"node": pa.array(owner[firsts], pa.int64()),
                     "starts": pa.array([low[a:b].tobytes() for a, b in bounds], pa.binary()),
                     "ends": pa.array([high[a:b].tobytes() for a, b in bounds], pa.binary())})


def _regions(table: pa.Table) -> pa.Table:
    """Per text, the stretches of shared symbols long enough for a repeated window."""
    node, start, size = unpack(table, SHARED)
    return _spans(node, start, start + size, CORE)


def _later(window: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each window also starts in a document with a smaller id."""
    order, starts, sizes = _runs(window)
    later = np.empty(len(doc), bool)
    later[order] = doc[order] > np.repeat(np.minimum.reduceat(doc[order], starts), sizes) if len(doc) else False
    return later


def _first_places(parts: int):
    def first_places(table: pa.Table) -> pa.Table:
        """The windows that also start in a document with a smaller id."""
        window, doc, node, start = unpack(table, PLACE)
        kept = slice(None) if _settled(table, parts) else _later(window, doc)
        rows = list(pack(node[kept] % parts, parts, {"node": node[kept], "start": start[kept]}))
        return pa.Table.from_batches(rows) if rows else _empty(REPEAT)
    return first_places


def _repeats(table: pa.Table) -> pa.Table:
    """Per text, the stretches of words that repeated windows cover."""
    node, start = unpack(table, REPEAT)
    return _spans(node, start, start + np.uint32(WINDOW), WINDOW)


def _windows(parts: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordHashes()
        for batch in batches:
            rows = []
            for doc, node, text, starts, ends in zip(*(c.to_pylist() for c in batch.columns)):
                found = windows(memo.of(text.encode("utf-8", "replace").split()), WINDOW)
                possible = np.zeros(len(found), bool)
                for low, high in zip(np.frombuffer(starts, "u4").tolist(), np.frombuffer(ends, "u4").tolist()):
                    possible[max(0, low - EDGE):max(0, high - EDGE - CORE + 1)] = True
                at = np.flatnonzero(possible)
                rows.append((found[at], np.full(len(at), doc), np.full(len(at), node), at.astype("u4")))
            if rows:
                columns = dict(zip(PLACE, map(np.concatenate, zip(*rows))))
                window, doc, node, _ = columns.values()
                # only the first document of a batch with a window may turn out to be the first of all
                later = _later(window, doc)
                part = np.where(later, parts + node % parts, (window % np.uint64(parts)).astype("i8"))
                window[later], doc[later] = 0, 0  # not needed any more
                yield from pack(part, 2 * parts, columns)
    return place


RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept`` for every row of ``docs``.

    A word goes if a window of 50 consecutive words around it also starts in a document with
    a smaller ``doc_id``. ``kept`` is what is left, joined by single spaces (null unless
    ``with_text``). A null text has no words. Repeated rows stay; a window in two rows of one
    id is no repeat. Texts and windows are told apart by 64-bit hashes.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    ids = texts.select("doc_id", "node")
    firsts = ids.groupBy("node").agg(F.min("doc_id").alias("first"))

    parts = part_count((docs.agg(F.sum(F.length("text"))).first()[0] or 0) // 12)
    regions = (texts.select("node", "text").mapInArrow(_name(parts), schema(SYMBOL))
               .groupBy("part").applyInArrow(_shared(parts), schema(SHARED))
               .groupBy("part").applyInArrow(_regions, SPANS))
    marks = (ids.distinct().join(firsts, "node").join(regions, "node", "left")
             .select("doc_id", "node", (F.col("doc_id") > F.col("first")).alias("copy"), "starts", "ends")
             .where("copy or starts is not null"))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish the texts without repeats and whole copies; pass the others on."""
        for batch in batches:
            rows = []
            for doc, node, text, copy, starts, ends in zip(*(c.to_pylist() for c in batch.columns)):
                if starts is not None and not copy:
                    rows.append((doc, None, None, None, None, node, text, starts, ends))
                else:
                    words = text.encode("utf-8", "replace").split()
                    gone = [(0, len(words))] if copy and len(words) >= WINDOW else []
                    rows.append((doc, *_outcome(words, gone, with_text), None, None, None, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else
                                             [pa.array([], t) for t in kinds], names)
    names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept", "node", "text", "starts", "ends"]
    kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64(), pa.string(), pa.binary(), pa.binary()]
    settled = (texts.join(marks, ["doc_id", "node"], "left").select("doc_id", "node", "text", "copy", "starts", "ends")
               .mapInArrow(settle, f"{RESULT}, node long, text string, starts binary, ends binary"))
    folder = run_folder(docs.sparkSession, "repeats")  # Parquet takes less room than a checkpoint
    settled.write.parquet(folder)
    settled = docs.sparkSession.read.parquet(folder)
    open_texts = settled.where("node is not null").select("doc_id", "node", "text", "starts", "ends")

    repeats = (open_texts.select("doc_id", "node", "text", "starts", "ends").mapInArrow(_windows(parts), schema(PLACE))
               .groupBy("part").applyInArrow(_first_places(parts), schema(REPEAT))
               .groupBy("part").applyInArrow(_repeats, SPANS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, starts, ends in zip(*(c.to_pylist() for c in batch.columns)):
                gone = zip(np.frombuffer(starts or b"", "u4").tolist(), np.frombuffer(ends or b"", "u4").tolist())
                rows.append((doc, *_outcome(text.encode("utf-8", "replace").split(), list(gone), with_text)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else
                                             [pa.array([], t) for t in kinds[:5]], names[:5])
    finished = (open_texts.select("doc_id", "node", "text").join(repeats, "node", "left")
                .select("doc_id", "text", "starts", "ends").mapInArrow(cut, RESULT))
    return settled.where("node is null").select(*names[:5]).unionAll(finished)


def _outcome(words: list[bytes], gone: list[tuple[int, int]], with_text: bool) -> tuple[int, int, str, str | None]:
    """Number of words, number removed, and the digest and text of what is kept."""
    kept, at = [], 0
    for low, high in gone:
        kept += words[at:low]
        at = high
    kept += words[at:]
    text = b" ".join(kept)
    return len(words), len(words) - len(kept), hashlib.sha256(text).hexdigest(), text.decode() if with_text else None


def repeated_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), with_text=False).drop("kept")
