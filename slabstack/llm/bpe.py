"""Byte-level BPE encoding and decoding with forced boundaries.

Two neighbouring bytes that stand together inside no token of the vocabulary can never be
merged, so a text may be cut between them. The fragments are encoded on their own, each
once while a worker remembers it, and their ids are concatenated.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Words a worker remembers at once, about 150 bytes each.
MEMO_WORDS = 250_000
#: Bytes up to which a fragment's next merge is found by looking at all its pairs.
SHORT = 100
NO_MERGE = (float("inf"), -1)
#: The words of a text as byte-level BPE sees them: contractions, then letters, digits or
#: other characters with the space before them, then white space.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def _byte_characters() -> dict[str, int]:
    """The printable character by which vocabulary files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec(dict):
    """Encodes and decodes texts; as a dict, it remembers the ids of words."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = _byte_characters()
        raw = {token: bytes(byte_of[c] for c in token) for token in spec["model"]["vocab"]}
        ids = {raw[token]: i for token, i in spec["model"]["vocab"].items()}
        self.bytes_of = {i: token for token, i in ids.items()}
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges.setdefault((ids[raw[left]], ids[raw[right]]), (rank, ids[raw[left] + raw[right]]))
        self.joined = {token[i:i + 2] for token in ids for i in range(len(token) - 1)}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = {text: array("I", [i]).tobytes() for text, i in special.items()}
        self.bytes_of |= {i: text.encode() for text, i in special.items()}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.find = regex.compile(PIECES).findall

    def fragments(self, data: bytes) -> Iterator[bytes]:
        """``data`` cut between all bytes that no token holds side by side."""
        start = 0
        for i in range(1, len(data)):
            if data[i - 1:i + 1] not in self.joined:
                yield data[start:i]
                start = i
        yield data[start:]

    def merge(self, fragment: bytes) -> list[int]:
        """The ids left when the pair of lowest rank, leftmost first, is merged until none is left."""
        ids = [self.byte_ids[b] for b in fragment]
        if len(ids) > SHORT:
            return self._merge_long(ids)
        found = self.merges.get
        ranked = [found(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranked and (best := min(ranked)) is not NO_MERGE:
            i = ranked.index(best)
            ids[i:i + 2] = [best[1]]
            del ranked[i]
            if i:
                ranked[i - 1] = found((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(ranked):
                ranked[i] = found((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int | None]) -> list[int]:
        """The same by a heap of pairs, for fragments too long to search again for each merge."""
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        merges = self.merges
        heap = [(*merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(heap)

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(ids) and (found := merges.get((ids[i], ids[j]))):
                heapq.heappush(heap, (*found, i, (ids[i], ids[j])))
        while heap:
            _, merged, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] is None or j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = merged, None
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [i for i in ids if i is not None]

    def _encode_part(self, text: str) -> bytes:
        ids = array("I")
        for piece in self.find(text):
            for fragment in self.fragments(piece.encode()):
                ids.extend(self.merge(fragment))
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        """The ids of a space and ``word``, remembered by the word alone."""
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = packed = self._encode_part(" " + word)
        return packed

    def encode(self, text: str) -> array:
        """Token ids of a text; the text of a special token becomes that token."""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        packed = []
        for part in parts:
            if part in self.special:
                packed.append(self.special[part])
            elif "  " in part or part.endswith(" "):
                packed.append(self._encode_part(part))
            else:  # a piece begins at every space that is followed by another character
                first, *words = part.split(" ")
                packed.append(self._encode_part(first))
                packed += map(self.__getitem__, words)
        return array("I", b"".join(packed))

    def decode(self, ids: array) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """The codec of a vocabulary file, read once per process."""
    if path not in _loaded:
        _loaded[path] = Codec(path)
    return _loaded[path]


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_texts(docs: DataFrame, vocabulary: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of its text, in place of any column of that name.

    A null text counts as empty and has no ids. The vocabulary file must be on every node.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        own, packed, ends = codec(vocabulary), bytearray(), [0]
        for text in texts:
            packed += own.encode(text.as_py() or "").tobytes()
            ends.append(len(packed) // 4)
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(packed)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
    return docs.withColumn("ids", ids(text_column))


def decode_ids(encoded: DataFrame, vocabulary: str, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with ``text`` made from its token ids; null ids give a null text."""
    @F.pandas_udf("string")
    def text(rows):
        own = codec(vocabulary)
        return rows.map(lambda ids: None if ids is None else own.decode(ids))
    return encoded.withColumn("text", text(ids_column))


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: each text encoded and decoded again.

    Only digests leave the worker, so ids and texts are never written. The ids are hashed
    as little-endian 32-bit numbers, the decoded text as UTF-8.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            counts, packed, texts = [], [], []
            for text in batch.column(1):
                ids = own.encode(text.as_py() or "")
                counts.append(len(ids))
                packed.append(hashlib.sha256(ids.tobytes()).hexdigest())
                texts.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(packed, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document with the 50,000-token byte vocabulary."""
    return round_trip_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary_path())
