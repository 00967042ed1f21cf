"""Token counts of texts for a SentencePiece BPE vocabulary, without producing the tokens.

The adjacent pair of lowest rank is merged until none is left. Pairs wait in a heap, and the
symbols of a text form a linked list, so a text of n characters takes about n log n steps. The
count is the number of initial symbols less the number of merges; no token ids are made.
"""

from __future__ import annotations

import os
import re
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "piece_bpe_32k.model"
#: Tokens that a training example may have.
CONTEXT_TOKENS = 4096
#: The character that stands for a space in the vocabulary.
SPACE = "▁"
#: Half the words a worker remembers at most, about 150 bytes each, and the longest of them.
MEMO_WORDS = 250_000
MEMO_CHARS = 64
#: A heap entry holds a pair's rank and, below it, the position of its left symbol.
POSITIONS = 2**40


class TokenCounter(dict):
    """Counts tokens; as a dict, it remembers the counts of words.

    When it is full, it keeps what it holds as ``older`` and starts again, so the words that
    come up all the time stay.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        super().__init__()
        self.older: dict[str, int] = {}
        self.model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(self.model.get_piece_size())
               if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        order = {score: rank for rank, score in enumerate(sorted({-self.model.get_score(i) for i in ids}))}
        self.ranks = {self.model.id_to_piece(i): order[-self.model.get_score(i)] for i in ids}
        self.known = {piece for piece in self.ranks if len(piece) == 1}
        # no piece goes on after a line end or into a later space, so texts may be cut there
        if any(re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", piece, re.DOTALL) for piece in self.ranks):
            self.parts = re.compile(".+", re.DOTALL).findall
        else:
            self.parts = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+").findall

    def merged(self, symbols: str) -> int:
        """How many tokens are left of ``symbols``; unknown characters count one for each byte."""
        size, rank_of = len(symbols), self.ranks.get
        ends = list(range(1, size + 1))  # where the symbol that begins here ends; 0 once merged away
        before = list(range(-1, size - 1))
        heap = [rank * POSITIONS + i for i in range(size - 1)
                if (rank := rank_of(symbols[i:i + 2])) is not None]
        heapify(heap)
        count = size if self.known.issuperset(symbols) else sum(
            1 if c in self.known else len(c.encode()) for c in symbols)
        while heap:
            rank, i = divmod(heappop(heap), POSITIONS)
            middle = ends[i]
            if not 0 < middle < size or rank_of(symbols[i:ends[middle]]) != rank:
                continue  # one of the two has been merged with another since
            end = ends[i] = ends[middle]
            ends[middle] = 0
            count -= 1
            if end < size:
                before[end] = i
                if (rank := rank_of(symbols[i:ends[end]])) is not None:
                    heappush(heap, rank * POSITIONS + i)
            left = before[i]
            if left >= 0 and (rank := rank_of(symbols[left:end])) is not None:
                heappush(heap, rank * POSITIONS + left)
        return count

    def __missing__(self, part: str) -> int:
        count = self.older.get(part)
        if count is None:
            count = self.merged(part)
        if len(part) <= MEMO_CHARS:
            if len(self) >= MEMO_WORDS:
                self.older = dict(self)
                self.clear()
            self[part] = count
        return count

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.parts(self.model.normalize(text))))


_loaded: dict[str, TokenCounter] = {}


def counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, read once per process."""
    if path not in _loaded:
        _loaded[path] = TokenCounter(path)
    return _loaded[path]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = CONTEXT_TOKENS, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit``, in place of columns so named.

    Begin and end tokens are not counted, and special tokens written out in a text are
    ordinary text. A null text counts as empty: no bytes, no tokens. The vocabulary file must
    be on every node.
    """
    @F.pandas_udf("long")
    def tokens(texts):
        count = counter(vocabulary).count
        return texts.map(count).astype("int64")
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": tokens(text)}) \
        .withColumn("over_limit", F.col("n_tokens") > limit)


def token_count_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which are too long for one training example."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)) \
        .select("doc_id", "n_bytes", "n_tokens", "over_limit")
