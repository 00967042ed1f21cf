"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps; the last
returns their tokens. ``run`` writes each stage's result as Parquet and reads it for the next,
so a stage that is stopped or loses executors never repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstack.llm import benchmarks, bpe, language, ngram_join, secrets
from slabstack.session import run_folder

#: Documents whose language is less certain than this are rejected.
LEAST_CERTAIN = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language cannot be told."""
    found = language.identify(docs, language.train_on_documents(docs), docs.columns)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_CERTAIN)).select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, which tells apart texts that share an id or have none."""
    return docs.withColumn("_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without an id take part like others and come after those with one. Different
    texts under one id are different documents: each stays unless it is a near duplicate, and
    a hash of the text decides between those of one id.
    """
    keyed = _keyed(docs)
    groups = ngram_join.similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text")) \
        .select(F.col("doc_id").alias("_key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    kept = (keyed.select("doc_id", "_key").distinct().join(groups, "_key")
            .groupBy("component_id").agg(F.min(order).alias("first")).select("first._key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a test item, but not others that share their id."""
    keyed = _keyed(docs)
    leaks = benchmarks.find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"),
                                  spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in each text; every document stays."""
    scanned = secrets.scan_history(docs, run_folder(spark, "secret-ledger"))
    clean = scanned.withColumn("text", secrets.redact(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), bpe.vocabulary_path()) \
        .select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the tokens of the documents that are left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
