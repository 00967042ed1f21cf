"""Token counts against the library that the vocabulary is made for."""

import os
import random

import pytest

from slabstack.llm import token_counts


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)


def test_counts_equal_the_library(vocabulary):
    from sentencepiece import SentencePieceProcessor
    library, counter = SentencePieceProcessor(model_file=vocabulary), token_counts.TokenCounter(vocabulary)
    rng = random.Random(3)
    parts = [*" \n\t\0\r▁.9éß日ﬁÅ", "\U0001f600", "the", "  ", "ing", " of", "<s>", "</s>", "<unk>", "<0x0A>", "　", "é"]
    texts = ["".join(rng.choices(parts, k=rng.choice([0, 1, 2, 5, 40]))) for _ in range(5000)]
    texts += ["a" * 100_000, "=-" * 50_000, " " * 5000, "word " * 50_000]
    assert [counter.count(t) for t in texts] == [len(ids) for ids in library.encode(texts)]


def test_words_are_remembered_within_a_bound(vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "MEMO_WORDS", 10)
    counter = token_counts.TokenCounter(vocabulary)
    text = " ".join(f"word{i} the" for i in range(100))
    assert counter.count(text) == counter.merged(counter.model.normalize(text))
    assert len(counter) <= 10 and len(counter.older) <= 10


def test_null_empty_long_and_repeated_texts(documents, vocabulary):
    rows = [(1, None), (2, ""), (3, "é"), (3, "é"), (4, "the " * 5000)]
    docs = documents(*rows).withColumnRenamed("node", "n_tokens")
    got = token_counts.count_tokens(docs, vocabulary)
    assert got.columns == ["doc_id", "text", "n_tokens", "n_bytes", "over_limit"]
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens > 0, r.over_limit) for r in got.collect()) == [
        (1, 0, False, False), (2, 0, False, False), (3, 2, True, False), (3, 2, True, False), (4, 20000, True, True)]
    assert token_counts.count_tokens(docs.limit(0), vocabulary).count() == 0
