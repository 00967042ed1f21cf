"""Language identification by sparse multinomial logistic regression.

Features are hashed character 1- to 3-grams weighted by TF-IDF. Document frequencies cover
all labelled documents. The weights are learned from a bounded sample of them with
follow-the-regularised-leader steps under an elastic-net penalty, and a temperature fitted
on a part kept out of training turns the scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets that n-grams are hashed to.
FEATURES = 1 << 14
#: About so many documents of each language are trained on, chosen by a hash of their id.
SAMPLE_PER_LANGUAGE = 2_000
EPOCHS = 3
CALIBRATION_SHARE = 5  # one sampled document in so many
UNKNOWN = "und"
#: Characters hashed at once, which bounds the memory that a very long text takes.
CHUNK = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed n-grams of a lower-cased text; None if it has no letter.

    Everything but letters counts as a space, and runs of spaces as one.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, np.uint32(32))
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.concatenate(([np.uint32(32)], codes[keep], [np.uint32(32)])).astype(np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(codes), CHUNK):
        part = codes[start:start + CHUNK + 2]  # n-grams may reach into the next chunk
        one = part * np.uint32(0x9E3779B1)
        two = one[:-1] * np.uint32(31) + part[1:] * np.uint32(0x85EBCA6B)
        three = two[:-1] * np.uint32(31) + part[2:] * np.uint32(0xC2B2AE35)
        for grams in (one[:CHUNK], two[:CHUNK], three[:CHUNK]):
            counts += np.bincount((grams ^ (grams >> np.uint32(15))) & np.uint32(FEATURES - 1), minlength=FEATURES)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # languages x features
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        shares = softmax(self.weights @ weigh(counts, self.idf) / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The TF-IDF vector of unit length."""
    values = np.sqrt(counts) * idf
    return values / max(float(np.sqrt(values @ values)), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max())
    return powers / powers.sum()


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, alpha: float = 1.0,
               beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights (classes x features) from rows of feature indices, values and class.

    Weights whose gradient sum stays within ``l1`` are exactly zero.
    """
    z, n = np.zeros((classes, FEATURES)), np.zeros((classes, FEATURES))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            index, values, label = rows[i]
            z_, n_ = z[:, index], n[:, index]
            w = weights(z_, n_)
            error = softmax(w @ values)
            error[label] -= 1
            gradient = np.outer(error, values)
            squares = n_ + gradient * gradient
            z[:, index] = z_ + gradient - (np.sqrt(squares) - np.sqrt(n_)) / alpha * w
            n[:, index] = squares
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores, from 0.05 to 20, under which the labels are likeliest."""
    def loss(t: float) -> float:
        scaled = scores / t
        top = scaled.max(1)
        return float(np.mean(np.log(np.exp(scaled - top[:, None]).sum(1)) + top - scaled[np.arange(len(labels)), labels]))
    return float(min(np.geomspace(0.05, 20, 121), key=loss)) if len(labels) else 1.0


def _feature_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, documents = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            if (counts := ngram_counts(text.as_py())) is not None:
                total += counts > 0
                documents += 1
    yield pa.RecordBatch.from_arrays([pa.array(range(FEATURES + 1), pa.int32()),
                                      pa.array(np.append(total, documents))], ["feature", "documents"])


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if (counts := ngram_counts(text.as_py())) is not None:
                index = np.flatnonzero(counts)
                rows.append((lang, index.astype(np.uint16).tobytes(), counts[index].astype(np.uint32).tobytes()))
        yield pa.RecordBatch.from_pylist([dict(zip(("lang", "features", "counts"), r)) for r in rows],
                                         pa.schema([("lang", pa.string()), ("features", pa.binary()), ("counts", pa.binary())]))


def train(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model from the columns ``doc_id``, ``text`` and ``lang``.

    Rows without a language or a letter teach nothing; without any others the model knows
    no language and answers ``und``.
    """
    rows = labelled.where(F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    totals = rows.select("text").mapInArrow(_feature_totals, "feature int, documents long") \
        .groupBy("feature").agg(F.sum("documents").alias("documents")).collect()
    seen = np.zeros(FEATURES + 1)
    for r in totals:
        seen[r["feature"]] = r["documents"]
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1
    slots = 1_000_000
    share = F.lit(0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, min(slots, slots * sample_per_language // size + 1)).otherwise(share)
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(slots)) < share).select("lang", "text") \
        .mapInArrow(_sample_rows, "lang string, features binary, counts binary").collect()
    languages = sorted({r["lang"] for r in sample})
    examples = []
    for r in sorted(sample, key=lambda r: (r["lang"], bytes(r["features"]), bytes(r["counts"]))):
        index = np.frombuffer(r["features"], np.uint16).astype(np.int64)
        values = np.sqrt(np.frombuffer(r["counts"], np.uint32)) * idf[index]
        examples.append((index, values / np.sqrt(values @ values), languages.index(r["lang"])))
    kept_out = examples[::CALIBRATION_SHARE]
    weights = train_ftrl([e for i, e in enumerate(examples) if i % CALIBRATION_SHARE] or examples, len(languages))
    scores = np.array([weights[:, index] @ values for index, values, _ in kept_out]).reshape(len(kept_out), len(languages))
    temperature = fit_temperature(scores, np.array([label for *_, label in kept_out], int))
    return LanguageModel(languages, idf, weights, temperature)


def identify(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score``, from its whole ``text``.

    The model is a few hundred kilobytes for each language, whatever the corpus.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*keep, F.col("text").alias("_text"))
    schema = kept.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*keep, "lang_pred", "score"])
    return kept.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """One document in four, by the CRC-32 of its id; the model never learns from these."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train_on_documents(docs: DataFrame) -> LanguageModel:
    return train(docs.where(~held_out(F.col("doc_id"))))


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document and whether the model could learn from it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify(docs, train_on_documents(docs), ["doc_id"]).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score")
