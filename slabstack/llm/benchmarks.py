"""Training documents that contain test items, found with BM25 and block-max WAND.

The test items are indexed, and every passage of every document is a query. An item is
retrieved when the passage reaches a set share of the BM25 score that the item's own text
would get. It counts as leaked if the passage also has most of the word triples of both its
question and its answer.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstack.session import checkpoint_dir

K1, B = 1.2, 0.75
THRESHOLD = 0.6
OVERLAP = 0.6
#: Items and characters in one index, a few dozen megabytes; further passes search the rest.
INDEX_ITEMS = 20_000
INDEX_CHARS = 10_000_000
#: The shortest half of a passage, in words.
LEAST_STEP = 16
POSTINGS_BLOCK = 64
#: Words in more items than this only bound a score until the rarer ones are known.
RARE_ITEMS = 8
WORDS = re.compile(r"\w+").findall


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words before the last sentence and those in it; halves if there is one sentence."""
    words = WORDS(text.lower())
    parts = [p for p in map(WORDS, re.split(r"(?<=[.!?])\s+", text.lower())) if p]
    if len(parts) > 1:
        return words[:len(words) - len(parts[-1])], parts[-1]
    return words[:len(words) // 2], words[len(words) // 2:]


def passage_step(words: int) -> int:
    """Half the length of the passages in which an item of so many words is looked for.

    It depends on the item alone. Passages begin every half, so the item stands whole in one.
    """
    return max(LEAST_STEP, 1 << (words - 1).bit_length())


def triples(words: list[str]) -> set[tuple[str, ...]]:
    size = min(3, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()


def overlap(part: list[str], passage: list[str]) -> float:
    """The share of a part's word triples that the passage has; 1 for an empty part."""
    wanted = triples(part)
    if not wanted:
        return 1.0
    size = len(next(iter(wanted)))
    return len(wanted & {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)}) / len(wanted)


class Index:
    """Postings with the share that each word has in its item's highest possible score.

    ``totals`` has the number of all items, their mean length and how many hold each word,
    if ``items`` is only a part of them.
    """

    def __init__(self, items: list[tuple[int, str]], totals: tuple[int, float, dict[str, int]] | None = None):
        words = [(i, text, WORDS(text.lower())) for i, text in items]
        self.items = [(i, *question_and_answer(text)) for i, text, own in words if own]
        counts = [Counter(own) for *_, own in words if own]
        sizes = [sum(c.values()) for c in counts]
        total_items, mean, holders = totals or (
            len(counts), sum(sizes) / max(1, len(sizes)), Counter(word for c in counts for word in c))
        self.postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for number, (count, size) in enumerate(zip(counts, sizes)):
            score = {w: log(1 + (total_items - holders[w] + 0.5) / (holders[w] + 0.5)) * n * (K1 + 1)
                     / (n + K1 * (1 - B + B * size / mean)) for w, n in count.items()}
            total = sum(score.values())
            for word, value in score.items():
                self.postings[word].append((number, value / total))
        self.tops = {w: [max(s for _, s in p[i:i + POSTINGS_BLOCK]) for i in range(0, len(p), POSTINGS_BLOCK)]
                     for w, p in self.postings.items()}
        self.top = {w: max(tops) for w, tops in self.tops.items()}
        self.steps = np.array([passage_step(size) for size in sizes], int)
        rest = np.zeros(len(counts))
        self.rare: dict[str, int] = {}
        for word, posts in self.postings.items():
            if len(posts) <= RARE_ITEMS:
                self.rare[word] = len(self.rare)
            else:
                for number, share in posts:
                    rest[number] += share
        rare = [self.postings[w] for w in self.rare]
        self.first = np.cumsum([0, *map(len, rare)])
        self.number = np.array([n for p in rare for n, _ in p], int)
        self.share = np.array([s for p in rare for _, s in p])
        self.needed = THRESHOLD - rest - 1e-9
        self.always = np.unique(self.steps[self.needed <= 0]).tolist()

    def possible(self, words: list[str]) -> set[tuple[int, int]]:
        """The passages, as step and number, in which the rare words leave some item of that
        step a chance to reach the threshold."""
        passages = {(step, number) for step in self.always for number in range(max(1, -(-len(words) // step)))}
        found = self.rare.get
        hits = [(at, word) for at, word in enumerate(map(found, words)) if word is not None]
        if not hits:
            return passages
        at, word = np.array(hits).T
        sizes = self.first[word + 1] - self.first[word]
        posting = np.repeat(self.first[word], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        items = self.number[posting]
        passage = np.repeat(at, sizes) // self.steps[items]
        key = np.concatenate((passage, passage - 1)) * len(self.items) + np.tile(items, 2)
        keys, where = np.unique(key, return_inverse=True)
        keys = keys[np.bincount(where, np.tile(self.share[posting], 2)) >= self.needed[keys % len(self.items)]]
        steps, numbers = self.steps[keys % len(self.items)], np.maximum(0, keys // len(self.items))
        return passages | set(zip(steps.tolist(), numbers.tolist()))

    def search(self, words: set[str]) -> list[tuple[int, float]]:
        """Every item whose score for the words reaches the threshold, by block-max WAND."""
        lists = [[0, w, self.postings[w]] for w in words if w in self.postings]  # place, word, postings
        found = []
        while lists:
            lists.sort(key=lambda c: c[2][c[0]][0])
            bound = 0.0
            for pivot, cursor in enumerate(lists):
                bound += self.top[cursor[1]]
                if bound >= THRESHOLD - 1e-9:
                    break
            else:
                break
            item = lists[pivot][2][lists[pivot][0]][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][2][lists[pivot + 1][0]][0] == item:
                pivot += 1
            ahead = lists[:pivot + 1]
            for cursor in ahead:  # move up to the pivot's item, block by block
                place, _, posts = cursor
                while place < len(posts) and posts[min(place | POSTINGS_BLOCK - 1, len(posts) - 1)][0] < item:
                    place = (place | POSTINGS_BLOCK - 1) + 1
                cursor[0] = place
            ahead = [c for c in ahead if c[0] < len(c[2])]
            if sum(self.tops[w][place // POSTINGS_BLOCK] for place, w, _ in ahead) >= THRESHOLD - 1e-9:
                score = 0.0
                for cursor in ahead:
                    while cursor[0] < len(cursor[2]) and cursor[2][cursor[0]][0] < item:
                        cursor[0] += 1
                    if cursor[0] < len(cursor[2]) and cursor[2][cursor[0]][0] == item:
                        score += cursor[2][cursor[0]][1]
                if score >= THRESHOLD - 1e-9:
                    found.append((item, score))
            for cursor in ahead:
                while cursor[0] < len(cursor[2]) and cursor[2][cursor[0]][0] <= item:
                    cursor[0] += 1
            lists = [c for c in lists if c[0] < len(c[2])]
        return found

    def leaks(self, text: str) -> dict[int, tuple[float, float, float]]:
        """Score, question overlap and answer overlap of each item that the text contains."""
        words = WORDS(text.lower())
        found: dict[int, tuple[float, float, float]] = {}
        for step, number in self.possible(words):
            passage = words[number * step:(number + 2) * step]
            for item, score in self.search(set(passage)):
                if self.steps[item] != step:
                    continue
                name, question, answer = self.items[item]
                shares = overlap(question, passage), overlap(answer, passage)
                if min(shares) >= OVERLAP:
                    found[name] = max(found.get(name, (0.0, 0.0, 0.0)), (score, *shares))
        return found


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The length of each text and its distinct words."""
    for batch in batches:
        words = [WORDS(text.as_py().lower()) for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(map(len, words), pa.int64()), pa.array([sorted(set(w)) for w in words], pa.list_(pa.string()))],
                                         ["size", "words"])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document (``doc_id``, ``text``) and test item (``item_id``, ``text``) in it.

    Columns are ``doc_id, item_id, score, question_overlap, answer_overlap``, the best passage
    counting. Items and documents without words match nothing; repeated documents give
    repeated rows. An item is looked for in passages whose length follows from its own, with word
    statistics of all items. Only an index of bounded size is on a node at a time.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    spark, result, held = docs.sparkSession, None, []

    def search(index: Index) -> DataFrame:
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc, item, *shares) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for item, shares in shared.value.leaks(text.as_py() or "").items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], pa.int64() if i < 2 else pa.float64()) for i in range(5)],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        return docs.select("doc_id", "text").mapInArrow(run, schema)
    chosen = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = chosen.agg(F.count("text"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    several = size[0] > INDEX_ITEMS or size[1] > INDEX_CHARS
    if several:
        checkpoint_dir(spark)
        counted = chosen.select("text").mapInArrow(_count_words, "size long, words array<string>").where("size > 0")
        number, mean = counted.agg(F.count("size"), F.avg("size")).first()
        holders = counted.select(F.explode("words").alias("word")).groupBy("word").count().checkpoint()

    def index(held: list[tuple[int, str]]) -> Index:
        if not several:
            return Index(held)
        words = spark.createDataFrame([(w,) for w in {w for _, text in held for w in WORDS(text.lower())}], "word string")
        return Index(held, (number, mean, dict(map(tuple, holders.join(words, "word").collect()))))
    chars = 0
    for row in chosen.toLocalIterator():
        held.append((row["item_id"], row["text"]))
        chars += len(row["text"])
        if len(held) == INDEX_ITEMS or chars > INDEX_CHARS:
            result = search(index(held)) if result is None else result.unionAll(search(index(held)))
            held, chars = [], 0
    if held or result is None:
        result = search(index(held)) if result is None else result.unionAll(search(index(held)))
    return result


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every test item that a document contains."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
